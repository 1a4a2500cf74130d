"""User-defined SQL metrics, evaluated into a single long-format table."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    unix_millis,
    when,
)

from tablewarden.functions.clock import to_utc_instant
from tablewarden.functions.columns import named
from tablewarden.functions.numbers import plain_number
from tablewarden.metrics.scrapes import SCRAPE_KEYS, scrapes
from tablewarden.operators.combine import union_all
from tablewarden.sources.tables import small_table

DEFAULT_DEFINITIONS = Path(__file__).with_name("definitions.toml")
METRIC_TYPES = ("gauge", "counter")


@dataclass(frozen=True)
class Metric:
    """A metric whose ``query`` returns one row per scrape: ``instance``, ``scrape_ts`` and the ``values`` columns."""

    name: str
    type: str
    help: str
    values: Sequence[str]
    query: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_:][A-Za-z0-9_:]*", self.name):
            raise ValueError(f"{self.name!r} is not a valid metric name")
        if self.type not in METRIC_TYPES:
            raise ValueError(
                f"{self.name}: the type must be one of {METRIC_TYPES}, not {self.type!r}"
            )
        if not self.values:
            raise ValueError(f"{self.name}: no value column is declared")


def load_metrics(path: str | Path | None = None) -> list[Metric]:
    """Load definitions from a TOML file with one section per metric. Defaults to the built-in definitions."""
    sections = tomllib.loads(
        Path(path or DEFAULT_DEFINITIONS).read_text(encoding="utf-8")
    )
    return [Metric(name, **settings) for name, settings in sections.items()]


def build_scrape_tables(
    lock_waits: DataFrame, status: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables available to metric queries. Join from ``scrapes`` to zero-fill scrapes with no waits."""
    return {
        "lock_waits": lock_waits,
        "global_status": status,
        "scrapes": scrapes(lock_waits, status),
    }


def collect_metrics(
    spark: SparkSession, metrics: Sequence[Metric], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per scrape, metric and value. All definitions are validated before any is executed."""
    return union_all([_evaluate_metric(spark, metric, tables) for metric in metrics])


def exposition(metric_values: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Render a metric table as ordered lines in the Prometheus text format, for backfilling a dashboard.

    Each metric's HELP and TYPE lines precede its samples. Metrics with multiple value columns get a
    ``value`` label to distinguish them. Timestamps are Unix epoch milliseconds (UTC).
    """
    headers = [
        (
            metric.name,
            f"# {keyword} {metric.name} "
            + text.replace("\\", "\\\\").replace("\n", "\\n"),
        )
        for metric in metrics
        for keyword, text in (("HELP", metric.help), ("TYPE", metric.type))
    ]
    has_multiple_values = col("metric_name").isin(
        [metric.name for metric in metrics if len(metric.values) > 1]
    )
    labels = concat_ws(
        ",",
        _label("instance", "instance"),
        when(has_multiple_values, _label("value", "value_name")),
    )
    epoch_millis = unix_millis(to_utc_instant(col("scrape_ts"))).cast("string")
    series = concat("metric_name", lit("{"), labels, lit("}"))
    samples = metric_values.dropna(subset="metric_value").withColumn(
        "line", concat_ws(" ", series, plain_number(col("metric_value")), epoch_millis)
    )
    lines = union_all(
        [
            small_table(
                metric_values.sparkSession, headers, "metric_name string, line string"
            ),
            samples,
        ]
    )
    return lines.orderBy(
        "metric_name", "instance", "value_name", "scrape_ts", "line"
    ).select("line")


def _label(name: str, column: str) -> Column:
    escaped = replace(
        regexp_replace(column, r'(["\\])', r"\\$1"), lit("\n"), lit("\\n")
    )
    return concat(lit(f'{name}="'), escaped, lit('"'))


def _evaluate_metric(
    spark: SparkSession, metric: Metric, tables: Mapping[str, DataFrame]
) -> DataFrame:
    # Bind the tables as CTEs so the query neither depends on nor overwrites the session's temp views.
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = metric.query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    result = spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)
    if missing := [
        name for name in (*SCRAPE_KEYS, *metric.values) if name not in result.columns
    ]:
        raise ValueError(f"the query of {metric.name} lacks the columns {missing}")
    metric_values = result.select(
        *SCRAPE_KEYS, *(named(name).cast("double") for name in metric.values)
    )
    return metric_values.unpivot(
        SCRAPE_KEYS, None, "value_name", "metric_value"
    ).select(
        *SCRAPE_KEYS,
        lit(metric.name).alias("metric_name"),
        "value_name",
        lit(metric.type).alias("metric_type"),
        "metric_value",
    )
