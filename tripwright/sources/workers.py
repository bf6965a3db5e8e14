"""Distribute this package to Spark executors."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripwright.sources.files import HadoopFileSystem
from tripwright.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package as a zip file so executors can import it even if it is installed only on the driver."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{create_scratch_dir(spark, 'library')}/{_PACKAGE_DIR.name}-modules.zip"
    fs = HadoopFileSystem(spark, zip_path)
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    sc.addPyFile(fs.absolute(zip_path))
    _contexts_with_package.add(sc)
