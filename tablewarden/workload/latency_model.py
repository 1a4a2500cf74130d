"""Regression model of expected statement latency, used to identify stalled statements."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    log1p,
    median,
    rint,
    when,
    zeroifnull,
)

from tablewarden.functions.clock import timestamp_literal
from tablewarden.operators.combine import join_lookup
from tablewarden.plans.checkpoints import materialize
from tablewarden.workload.events import (
    EVENT_KEY,
    picos_to_seconds,
    get_timed_statements,
)

_MIN_DURATION_SEC = 1e-6
# Shrinkage prior: a digest's effect gets full weight only when its statement count is well above this.
_PRIOR_STATEMENTS = 3
# Caps the residual that one bucket contributes to its digest's effect, on the natural log scale.
_MAX_RESIDUAL = 2.0
# Keeps predictions finite when extrapolating far beyond the training data.
_MAX_LOG_SEC = 50.0


@dataclass(frozen=True)
class LatencyModel:
    """Linear regression of log latency on log rows examined, plus statement kind and digest effects.

    The model is fitted to the median latencies of buckets of similar statements. This takes a single pass
    over the event log and makes the fit robust to the stalls it is meant to detect.
    """

    intercept: float | None
    slope: float
    kind_effects: DataFrame
    digest_effects: DataFrame

    @classmethod
    def fit(cls, statements: DataFrame) -> "LatencyModel":
        """Fit the model on ``event_name``, ``digest_text``, ``rows_examined`` and ``actual_sec``."""
        buckets = materialize(
            statements.groupBy(
                "event_name",
                "digest_text",
                rint(_log_rows_examined()).alias("work_band"),
            ).agg(
                count("*").alias("weight"),
                avg(_log_rows_examined()).alias("work"),
                _approx_median(log("actual_sec")).alias("log_sec"),
            )
        )
        intercept, slope = _fit_weighted_line(buckets)
        residuals = buckets.withColumn(
            "residual", col("log_sec") - (col("work") * slope + lit(intercept))
        )
        kind_effects = residuals.groupBy("event_name").agg(
            _approx_median(col("residual")).alias("kind_effect")
        )
        clipped_residual = _clip(col("residual") - col("kind_effect"), _MAX_RESIDUAL)
        digest_effects = (
            join_lookup(residuals, kind_effects, ["event_name"])
            .groupBy("digest_text")
            .agg(
                (
                    F.sum(clipped_residual * col("weight"))
                    / (F.sum("weight") + _PRIOR_STATEMENTS)
                ).alias("digest_effect")
            )
        )
        return cls(intercept, slope, kind_effects, digest_effects)

    def predict(self, statements: DataFrame) -> DataFrame:
        """Add ``expected_sec``, null if there was no training data. Unseen kinds and digests get an effect of zero."""
        effects = zeroifnull("kind_effect") + zeroifnull("digest_effect")
        log_sec = _log_rows_examined() * self.slope + lit(self.intercept) + effects
        return (
            join_lookup(statements, self.kind_effects, ["event_name"], "left")
            .transform(join_lookup, self.digest_effects, ["digest_text"], "left")
            .select(
                *statements.columns,
                exp(_clip(log_sec, _MAX_LOG_SEC)).alias("expected_sec")
            )
        )


def predict_latencies(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on statements started before ``train_before`` and return actual and expected seconds for the rest."""

    def build_dataset(period_filter: Column) -> DataFrame:
        statements = get_timed_statements(
            events.filter(period_filter), "event_name", "digest_text", "rows_examined"
        )
        return statements.withColumn(
            "actual_sec",
            greatest(picos_to_seconds(col("picos")), lit(_MIN_DURATION_SEC)),
        )

    is_training = col("started_at") < timestamp_literal(train_before)
    model = LatencyModel.fit(build_dataset(is_training))
    return model.predict(build_dataset(~is_training)).select(
        *EVENT_KEY, "actual_sec", "expected_sec"
    )


def _log_rows_examined() -> Column:
    return log1p(zeroifnull("rows_examined"))


def _approx_median(log_value: Column) -> Column:
    """Approximate the median to within 1%. Quantising log durations leaves only a few thousand distinct values."""
    return median(rint(log_value * 100)) / 100


def _clip(value: Column, limit: float) -> Column:
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _fit_weighted_line(buckets: DataFrame) -> tuple[float | None, float]:
    """Return the intercept and slope of ``log_sec`` on ``work``, using least squares weighted by bucket size."""
    x, y = col("work"), col("log_sec")
    means = buckets.agg(
        *(
            F.sum(value * col("weight")) / F.sum("weight")
            for value in (x, y, x * x, x * y)
        )
    )
    mean_x, mean_y, mean_xx, mean_xy = means.first()
    if mean_x is None:
        return None, 0.0
    variance = mean_xx - mean_x**2
    slope = (mean_xy - mean_x * mean_y) / variance if variance > 1e-9 else 0.0
    return mean_y - slope * mean_x, slope
