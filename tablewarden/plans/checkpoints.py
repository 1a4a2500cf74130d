"""Intermediate results that survive the loss of an executor."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewarden.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tablewarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, for jobs with no configured output folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    # The projection assigns new expression IDs, so the result can be joined with its source unambiguously.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Write ``rows`` as Parquet to the checkpoint folder and compute the aggregate ``metric`` in the same pass.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which every self-join
    squares; a written table reports its actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_work_folder(spark, "step")
    rows.observe(observation, metric.alias("measure")).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get["measure"]
