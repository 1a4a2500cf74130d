"""Readers for tables stored at ``<folder>/<name>.parquet``, as either a single file or a directory."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.sources.files import escape_glob
from tablewarden.sources.schemas import FLEET_SCHEMAS, as_struct

# Loads a table by name, e.g. from a Parquet directory, a database, or ``spark.table``.
TableSource = Callable[[str], DataFrame]

# Caps the micro-batch size so that little work is lost if a backlog run is interrupted. Does not affect results.
FILES_PER_BATCH = 1000
# By default, Spark stops tracking files a week older than the newest one and silently skips new files of that age.
_NO_EXPIRY = "10000000d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for fleet tables and inferring it otherwise."""
    reader = (
        spark.read.schema(FLEET_SCHEMAS[name]) if name in FLEET_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def parquet_source(spark: SparkSession, folder: str) -> TableSource:
    return partial(read_table, spark, folder)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | StructType | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, oldest file first. ``schema`` is required except for fleet tables.

    Files are tracked by path and read exactly once regardless of modification time, so restored files and copies with
    preserved timestamps are ingested. Tracking costs about 300 bytes of driver memory per path.
    """
    reader = spark.readStream.schema(schema or FLEET_SCHEMAS[name])
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=_NO_EXPIRY)
    # The file source rejects a single-file path but accepts a glob that matches only that path.
    return reader.parquet(f"{escape_glob(folder)}/{{{name}.parquet}}")


def small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as settings or run records, via Arrow to avoid starting a Python worker."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
