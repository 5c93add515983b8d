"""Make this package importable where Spark runs Python functions."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()

#: Rows and bytes that Spark hands to a Python function at once, by default and here. Its own
#: defaults are meant for narrow rows; documents are wide, and workers keep what they once needed.
BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": ("64MB", "4MB"),
}


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Python workers then import it by name, and what a module keeps (a loaded vocabulary, say)
    lasts from task to task. Batches are made smaller unless the session sets their size.
    """
    for name, (default, smaller) in BATCH.items():
        if spark.conf.get(name, default) == default:
            spark.conf.set(name, smaller)
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
