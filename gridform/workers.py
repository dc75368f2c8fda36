"""Package distribution, so that Python workers on the executors can import this package."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from gridform.sources.scratch import create_unique_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources to the executors once per SparkContext, so they need not be installed there."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        staging_dir = create_unique_folder(spark, "package")
        staging_dir.remove_at_exit()
        zip_path = staging_dir / "gridform-sources.zip"
        zip_path.create_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _shipped_contexts.add(spark.sparkContext)
