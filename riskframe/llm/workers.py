"""Run vectorised functions on executors over size-limited batches of text."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.shipping import ship_package

# Intermediate arrays use roughly 20 times the memory of the input text.
SLICE_BYTES = 3 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8 aliased to ``text``, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``SLICE_BYTES`` plus one value."""
    lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func``, which returns columns keyed by name, to size-limited slices of text rows."""
    ship_package(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def map_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield pa.RecordBatch.from_pydict(func(batch_slice), output_schema)
                # Arrow would otherwise retain freed pages, and workers share memory with the JVM.
                pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_slices, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a long and the full ``text``, so other columns cannot conflict."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())
