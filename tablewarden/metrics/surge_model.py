"""A model that predicts the onset of a lock-wait surge one scrape ahead."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from tablewarden.functions.clock import timestamp_literal
from tablewarden.metrics.scrapes import (
    LOCK_WAIT_THRESHOLD,
    SCRAPE_KEYS,
    with_running_over_scrapes,
    gauge,
    readings,
)
from tablewarden.metrics.status import THREADS_RUNNING
from tablewarden.operators.running import RunningAggregate
from tablewarden.plans.checkpoints import materialize


def forecast_surges(
    lock_waits: DataFrame,
    status: DataFrame,
    train_before: datetime,
    threshold: int = LOCK_WAIT_THRESHOLD,
) -> DataFrame:
    """Return the predicted probability and actual outcome of a surge at the next scrape.

    Scores scrapes below ``threshold`` from ``train_before`` onward, using a logistic regression trained on
    below-threshold scrapes whose label was known before that cutoff.
    """
    examples = materialize(_build_examples(lock_waits, status, threshold))
    probability = _fit(
        examples.filter(col("next_ts") < timestamp_literal(train_before))
    )
    test_df = examples.filter(col("scrape_ts") >= timestamp_literal(train_before))
    return test_df.select(
        *SCRAPE_KEYS, "surge_next", probability.alias("surge_probability")
    )


def _build_examples(
    lock_waits: DataFrame, status: DataFrame, threshold: int
) -> DataFrame:
    """Build a labeled example for each below-threshold scrape that has a next scrape.

    The ``features`` use only that scrape and earlier ones. Each example is computed on the next scrape's row
    from the rows preceding it, so a single forward pass is enough.
    """
    log_threads = readings(status, THREADS_RUNNING).select(
        *SCRAPE_KEYS, log1p("reading").alias("threads")
    )
    series = materialize(
        gauge(lock_waits, status).join(log_threads, SCRAPE_KEYS, "left")
    )
    history_aggs = {
        "previous": RunningAggregate(
            F.max, struct("scrape_ts", "lock_wait_count", "threads"), inclusive=False
        ),
        "threads_sum": RunningAggregate(F.sum, col("threads"), inclusive=False),
        "threads_count": RunningAggregate(
            F.sum, col("threads").isNotNull().cast("int"), inclusive=False
        ),
    }
    return (
        with_running_over_scrapes(series, history_aggs)
        .filter(col("previous.lock_wait_count") < threshold)
        .select(
            "instance",
            "previous.scrape_ts",
            col("scrape_ts").alias("next_ts"),
            (col("lock_wait_count") >= threshold).alias("surge_next"),
            array(*_build_features(col("previous"))).alias("features"),
        )
    )


def _build_features(scrape: Column) -> list[Column]:
    """Build the feature columns. Servers differ in size, so log thread counts are centered on each server's mean."""
    centered_threads = zeroifnull(
        scrape["threads"] - try_divide("threads_sum", "threads_count")
    )
    return [
        centered_threads,
        greatest(centered_threads, lit(0.0)),
        log1p(scrape["lock_wait_count"]),
    ]


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over ``features``.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    num_surges, num_examples, num_features = train_df.agg(
        count_if("surge_next"), count("*"), F.max(size("features"))
    ).first()
    if num_surges in (0, num_examples):
        return lit((num_surges + 1) / (num_examples + 2))
    labeled_df = train_df.select(
        array_to_vector("features"), col("surge_next").cast("double")
    ).toDF("features", "label")
    # Constrain coefficients to be non-negative: surges are rare, so noise could give a risk factor a negative weight.
    lower_bounds = DenseMatrix(1, num_features, [0.0] * num_features)
    model = LogisticRegression(
        regParam=0.001, tol=1e-4, lowerBoundsOnCoefficients=lower_bounds
    ).fit(labeled_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-(log_odds + model.intercept)))
