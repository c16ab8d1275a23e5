"""Make this library importable in the executors' Python workers."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Location, new_scratch_dir

_ARCHIVE = "tallyhouse-workers.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library's modules to the executors once per session, unless already supplied via ``--py-files``."""
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_location = Location(spark, new_scratch_dir(spark)) / _ARCHIVE
        archive_location.publish(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_location.path)
