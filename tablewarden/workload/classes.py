"""Workload classes: statement digests clustered by frequency, latency and rows examined."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.parallel import run_parallel
from tablewarden.workload.events import PICOS_PER_MICROSECOND, get_timed_statements

MEASURES = ("statement_count", "avg_micros", "avg_rows")


def cluster_workloads(
    events: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each digest with its three fleet-wide measures and its assigned ``cluster_no``.

    Runs k-means on the log-transformed, standardised measures. K-means can converge to a poor local
    optimum, so it is fitted with ``num_runs`` different seeds and the lowest-cost model is used.
    """
    digests = materialize(
        get_timed_statements(
            events.dropna(subset="digest_text"), "digest_text", "rows_examined"
        )
        .groupBy("digest_text")
        .agg(
            count("*").alias("statement_count"),
            (avg("picos") / PICOS_PER_MICROSECOND).alias("avg_micros"),
            avg(zeroifnull("rows_examined")).alias("avg_rows"),
        )
    )
    log_cols = [log1p(name) for name in MEASURES]
    distinct_count, *scaling_stats = digests.agg(
        count_distinct(*log_cols),
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    k = min(num_clusters, distinct_count)
    if k < 2:
        return digests.withColumn("cluster_no", lit(0))

    scaled_features = array(
        *(
            (col - mean) / stddev if stddev else lit(0.0)
            for col, (mean, stddev) in zip(log_cols, scaling_stats)
        )
    )
    features_df = digests.withColumn("features", array_to_vector(scaled_features))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
        ).fit(features_df)

    models = run_parallel(events.sparkSession, range(num_runs), fit).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
