"""Reconciliation of the files in a landing folder against those that a stream has ingested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis, when

from tablewarden.sources.files import Folder, list_data_files, escape_glob


def audit_intake(
    stream_dir: Folder, landing_dir: Folder, tables: Sequence[str]
) -> DataFrame:
    """Return the ingestion ``state`` of each file of ``tables`` that is in ``landing_dir`` or was read from it.

    ``read``: its ``batch_no`` is committed. ``waiting``: not yet ingested. ``removed``: deleted after ingestion.
    ``rewritten``: modified after ingestion. Streams track files by path, so a rewritten file's new content is only
    ingested if it is redelivered under a new name.
    """
    last_committed_batch = max(
        map(int, stream_dir.names("_checkpoint/commits")), default=-1
    )
    landing_files = list_data_files(
        landing_dir, [escape_glob(landing_dir / f"{table}.parquet") for table in tables]
    )
    state = (
        when(
            col("batch_no").isNull() | (col("batch_no") > last_committed_batch),
            "waiting",
        )
        .when(col("modified").isNull(), "removed")
        .when(unix_millis("modified") != col("timestamp"), "rewritten")
        .otherwise("read")
    )
    files = landing_files.join(
        _read_checkpoint_files(stream_dir, landing_dir), "path", "full"
    )
    return files.select("path", state.alias("state"), "batch_no", "bytes")


def _read_checkpoint_files(stream_dir: Folder, landing_dir: Folder) -> DataFrame:
    """Return the files listed in the checkpoint's source logs.

    About every tenth log is compacted and includes all earlier entries, so older logs are skipped.
    """
    log_paths = []
    for source in stream_dir.matching("_checkpoint/sources/[0-9]*"):
        log_names = sorted(
            stream_dir.names(source), key=lambda name: int(name.partition(".")[0])
        )
        start = max(
            (
                index
                for index, name in enumerate(log_names)
                if name.endswith(".compact")
            ),
            default=0,
        )
        log_paths += [
            escape_glob(stream_dir / f"{source}/{name}") for name in log_names[start:]
        ]
    entries = (
        stream_dir.spark.read.schema("path string, timestamp long, batchId long")
        .json(log_paths)
        .dropna()
    )
    return entries.withColumn(
        "path", landing_dir.relative_path(col("path"))
    ).withColumnRenamed("batchId", "batch_no")
