"""Report storage used by superseded and uncommitted data. Jobs never delete another run's output."""

from pyspark.sql import DataFrame

from tablewarden.sources.datasets import unused_versions
from tablewarden.sources.files import SUPERSEDED_DIR, Folder, Stage, escape_glob
from tablewarden.sources.tables import small_table
from tablewarden.sources.versioned_table import VersionedTable


def leftovers(folder: Folder) -> DataFrame:
    """Return the ``path`` and ``bytes`` of each folder that no visible dataset or table currently references.

    These folders are safe to delete while no job is writing there, unless an older table version is still needed.
    """
    paths, leftover_glob = (
        list(unused_versions(folder)),
        f"{{{SUPERSEDED_DIR},{Stage.root_of('*')}}}",
    )
    for prefix in ("", *(f"{parent}/" for parent in folder.holding(leftover_glob))):
        paths += folder.matching(escape_glob(prefix) + leftover_glob)
    for prefix in (
        "",
        *(f"{parent}/" for parent in folder.holding(VersionedTable.MANIFESTS)),
    ):
        if table := VersionedTable.find(folder.spark, folder / prefix):
            paths += [prefix + path for path in table.unused_folders()]
    return small_table(
        folder.spark,
        [(path, folder.total_bytes(path)) for path in paths],
        "path string, bytes bigint",
    )
