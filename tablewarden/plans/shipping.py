"""Distribution of this package to the Python workers of executors that do not have it installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tablewarden.plans.checkpoints import get_checkpoint_folder
from tablewarden.sources.files import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_folder(spark))
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(folder.uri(archive_name))
    _shipped_contexts.add(sc)
