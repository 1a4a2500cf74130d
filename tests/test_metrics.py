from dataclasses import replace
from datetime import datetime

import pytest

from tablewarden.metrics import jobs
from tablewarden.metrics.collection import (
    DEFAULT_DEFINITIONS,
    Metric,
    collect_metrics,
    exposition,
)
from tests.support import assert_same_rows, collect_rows

QUEUE_METRIC = Metric(
    "queue", "gauge", "Queue\nlength", ["short", "long"], "SELECT * FROM readings; "
)

EXTRA_DEFINITION = """
[named_tables]
type = "counter"
help = "Waits on tables with short names"
values = ["waits"]
query = '''
WITH short AS (SELECT * FROM lock_waits WHERE object_name RLIKE '^.{1,6}$')
SELECT instance, scrape_ts, count(*) AS waits FROM short GROUP BY ALL -- a closing comment
'''
"""


@pytest.fixture
def tables(table):
    rows = [
        ('db "1"', datetime(1970, 1, 1, 0, 0, second), second, 0.5) for second in (2, 1)
    ]
    return {
        "readings": table(
            rows, "instance string, scrape_ts timestamp_ntz, short int, long double"
        )
    }


def test_adding_a_definition_does_not_affect_other_metrics(spark, odd_dir, tmp_path):
    definitions_path = tmp_path / "metrics.toml"
    definitions_path.write_text(DEFAULT_DEFINITIONS.read_text() + EXTRA_DEFINITION)
    jobs.metric_collection(
        spark, odd_dir, str(tmp_path / "metrics"), str(definitions_path)
    )
    metrics_df = spark.read.parquet(str(tmp_path / "metrics"))
    assert (
        metrics_df.filter(
            "metric_name = 'named_tables' AND metric_type = 'counter'"
        ).count()
        > 0
    )
    assert_same_rows(
        metrics_df.filter("metric_name <> 'named_tables'"),
        jobs.metric_collection(spark, odd_dir),
    )


def test_query_missing_a_declared_value_column_is_rejected(spark, tables):
    with pytest.raises(ValueError, match=r"queue lacks the columns \['medium'\]"):
        collect_metrics(
            spark, [replace(QUEUE_METRIC, values=["short", "medium"])], tables
        )


@pytest.mark.parametrize(
    "change", [{"type": "histogram"}, {"name": "two words"}, {"values": []}]
)
def test_malformed_definitions_are_rejected(change):
    with pytest.raises(ValueError):
        replace(QUEUE_METRIC, **change)


def test_exposition_orders_and_escapes_its_lines(spark, tables):
    lines = [
        line
        for (line,) in collect_rows(
            exposition(collect_metrics(spark, [QUEUE_METRIC], tables), [QUEUE_METRIC])
        )
    ]
    assert lines == [
        r"# HELP queue Queue\nlength",
        "# TYPE queue gauge",
        r'queue{instance="db \"1\"",value="long"} 0.5 1000',
        r'queue{instance="db \"1\"",value="long"} 0.5 2000',
        r'queue{instance="db \"1\"",value="short"} 1 1000',
        r'queue{instance="db \"1\"",value="short"} 2 2000',
    ]
