"""Read corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tablewarden.llm.quality import MAX_EXAMPLES
from tablewarden.llm.sampling import bounded_sample
from tablewarden.plans.checkpoints import materialize
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import read_table

# Minimum compressed bytes that justify a task, and the typical size of a Parquet row group, which is not splittable.
_TASK_BYTES, _ROW_GROUP_BYTES = 2 << 20, 128 << 20


def read_corpus(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning a single small file so it runs in parallel."""
    df = read_table(spark, directory, table_name)
    file_size = Folder(spark, directory).file_bytes(f"{table_name}.parquet") or 0
    num_partitions = min(
        file_size // _TASK_BYTES + 1, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_size <= _ROW_GROUP_BYTES
        else df
    )


def sample_quality_examples(
    docs: DataFrame, labels: DataFrame, limit: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``quality`` for up to ``limit`` labelled documents, sampling ids to avoid shuffling text."""
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"), limit
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
