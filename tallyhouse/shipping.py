"""Distribute this library so that Python workers on the executors can import it."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallyhouse.filesystem import write_file
from tallyhouse.scratch import make_scratch_path


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, so they don't need it installed."""
    package_dir = Path(__file__).parent
    shipped_files = _get_shipped_files(spark.sparkContext)
    # If the package is not a directory, it was imported from an archive submitted with the job.
    if shipped_files or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    zip_path = make_scratch_path(spark, package_dir.name) + ".zip"
    write_file(spark.sparkContext, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    shipped_files.append(zip_path)


@cache
def _get_shipped_files(context: SparkContext) -> list[str]:
    return []
