"""Arrow batch helpers for processing wide tables without exploding them to one row per cell."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.shipping import ship_package

# Rows per transpose tile, sized so that a tile of wide rows fits in the CPU cache.
_TILE_ROWS = 256


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``function``, which returns a name-to-column mapping, to each non-empty Arrow batch."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)
        # Arrow's pool retains freed pages; release them, as workers compete with the JVM for memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def columns_by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns keyed by name."""
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def transpose_contiguous(matrix: np.ndarray) -> np.ndarray:
    """Return a C-contiguous transposed copy of a tall matrix."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TILE_ROWS):
        transposed[:, start : start + _TILE_ROWS] = matrix[start : start + _TILE_ROWS].T
    return transposed


def to_transposed_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Stack equal-length arrays of doubles as the columns of a matrix; nulls become NaN."""
    return transpose_contiguous(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def as_lists(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list column with one row per array."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts))
