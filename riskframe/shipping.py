"""Distribution of this package to the executors that run its array-processing code."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from riskframe.sources.files import join_path, scratch_folder, write_bytes

_PACKAGE = Path(__file__).resolve().parent
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those added later."""
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was already distributed via --py-files.
        if sc in _shipped_contexts or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(_PACKAGE.rglob("*.py")):
                arcname = module_path.relative_to(_PACKAGE.parent).as_posix()
                archive.writestr(arcname, module_path.read_bytes())
        zip_path = join_path(
            scratch_folder(spark, "code"), f"{_PACKAGE.name}-modules.zip"
        )
        sc.addPyFile(write_bytes(spark, zip_path, zip_buffer.getvalue()))
        _shipped_contexts.add(sc)
