"""Python workers: makes this package importable in them and keeps their memory small."""

from __future__ import annotations

import ctypes
import gc
import os
import tempfile
import zipfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

# Spark's setting for the most bytes in one record batch sent to a Python worker.
BATCH_BOUND = "spark.sql.execution.arrow.maxBytesPerBatch"

_served: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Sends the package to the session's Python workers, once per application, and bounds what they get at once.

    A worker then imports the modules and keeps what they remember from task to
    task.  A package that was itself sent as an archive is already there.  Texts
    differ much in length, so record batches are bounded by bytes, unless the
    session already sets such a bound.
    """
    if BATCH_BOUND not in spark.conf.getAll:
        spark.conf.set(BATCH_BOUND, "4m")
    package = Path(__file__).resolve().parents[1]
    context = spark.sparkContext
    if context.applicationId in _served or not package.is_dir():
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgernest-package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as held:
        for path in sorted(package.rglob("*.py")):
            held.write(path, path.relative_to(package.parent))
    context.addPyFile(archive)
    _served.add(context.applicationId)


def return_freed_memory() -> None:
    """Gives the machine back what earlier tasks of this worker freed, which the allocators would keep."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
        trim(0)
