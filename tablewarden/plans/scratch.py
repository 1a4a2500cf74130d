"""Temporary tables for the intermediate results of multi-step jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans.checkpoints import get_checkpoint_folder
from tablewarden.session import temporary_settings
from tablewarden.sources.files import Folder, Stage

# Writes a DataFrame as a table and returns a DataFrame that reads it back.
Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that stores DataFrames in the checkpoint folder until the context exits.

    A stored table survives executor loss and reports its actual size to the planner. Its upstream shuffle
    files are released immediately. Any result used after the context exits must be materialized inside it.
    """
    with Stage(Folder(spark, get_checkpoint_folder(spark))) as stage:

        def store(df: DataFrame) -> DataFrame:
            path = stage / uuid.uuid4().hex
            with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store
