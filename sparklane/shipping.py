"""Distribute this library to the executors so Python workers can import it without installing it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from sparklane.storage.files import ManagedFolder, publish_bytes
from sparklane.storage.workspace import get_shared_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    The archive stays in the shared folder so executors added later can fetch it. This is a no-op if the library was
    imported from an archive, since `--py-files` has then already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = ManagedFolder(spark, get_shared_folder(spark), _PACKAGE_DIR.name)
    publish_bytes(spark, f"{folder.path}/{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")
    _shipped_contexts.add(spark.sparkContext)
