"""Validate approximate aggregates against exact results, and models against held-out data."""

from datetime import datetime, timedelta
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tablewarden.functions.clock import timestamp_literal
from tablewarden.metrics.jobs import lock_surge_forecast
from tablewarden.metrics.surge_model import forecast_surges
from tablewarden.sources.tables import read_table, read_tables
from tablewarden.workload import jobs
from tablewarden.workload.classes import cluster_workloads
from tablewarden.workload.latency_model import predict_latencies
from tests.support import assert_same_rows, query_rows, collect_rows

NEW_YEAR = datetime(2026, 1, 1)
STATEMENTS_SQL = (
    "(SELECT DISTINCT * FROM perf_events WHERE event_name LIKE 'statement/%')"
)
TIMED_STATEMENTS_SQL = f"(SELECT *, timer_wait::DOUBLE / 1e12 AS sec FROM {STATEMENTS_SQL} WHERE timer_wait < {2**63})"


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = dict(
        query_rows(
            data_dir,
            f"SELECT digest_text, list(sec ORDER BY sec) FROM {TIMED_STATEMENTS_SQL} GROUP BY ALL",
        )
    )
    actual = collect_rows(jobs.digest_latency_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(digest, len(values)) for digest, values in exact.items()],
    )
    for digest, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = max(floor((quantile - 0.005) * count), 1)
            high = min(ceil((quantile + 0.005) * count), count)
            assert (
                exact[digest][low - 1] * (1 - 1e-9)
                <= estimate
                <= exact[digest][high - 1] * (1 + 1e-9)
            )


def test_distinct_counts_are_within_tolerance_for_every_grouping_set(spark, data_dir):
    sql = f"""
        SELECT instance, started_at::DATE AS day, count(*), count(DISTINCT sql_text), count(DISTINCT digest_text)
        FROM {STATEMENTS_SQL} GROUP BY CUBE (instance, day) HAVING count(*) > 0
    """
    exact = {row[:2]: row[2:] for row in query_rows(data_dir, sql)}
    actual = collect_rows(jobs.distinct_statement_counts(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, counts[0]) for group, counts in exact.items()],
    )
    for row in actual:
        for estimate, count in zip(row[3:], exact[row[:2]][1:]):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_every_holdout_statement_gets_a_finite_positive_prediction(spark, data_dir):
    actual = collect_rows(jobs.statement_latency_model(spark, data_dir))
    sql = f"SELECT instance, thread_id, event_id, greatest(sec, 1e-6) FROM {TIMED_STATEMENTS_SQL} WHERE started_at >= '{NEW_YEAR}'"
    assert_same_rows([row[:4] for row in actual], query_rows(data_dir, sql))
    assert all(0 < predicted < np.inf for *_, predicted in actual)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_latency_model_beats_median_baseline_on_holdout(spark, test_data, scale):
    data_dir = str(test_data / scale)
    actual, predicted = np.log(
        [row[3:] for row in collect_rows(jobs.statement_latency_model(spark, data_dir))]
    ).T
    [(median,)] = query_rows(
        data_dir,
        f"SELECT median(sec) FROM {TIMED_STATEMENTS_SQL} WHERE started_at < '{NEW_YEAR}'",
    )
    assert (
        np.abs(actual - predicted).mean()
        <= 0.75 * np.abs(actual - np.log(median)).mean()
    )


def test_holdout_timings_do_not_leak_into_latency_model(spark, test_data):
    events = read_table(spark, str(test_data / "sf0.001"), "perf_events").filter(
        col("timer_wait") < 10**17
    )
    factor = when(col("started_at") >= timestamp_literal(NEW_YEAR), 50).otherwise(1)
    slowed_events = events.withColumn("timer_wait", col("timer_wait") * factor)
    assert_same_rows(
        *(
            predict_latencies(df, NEW_YEAR).drop("actual_sec")
            for df in (events, slowed_events)
        )
    )


def test_predictions_are_null_without_training_data(spark, odd_dir):
    predictions_df = predict_latencies(
        read_table(spark, odd_dir, "perf_events"), datetime(2000, 1, 1)
    )
    assert collect_rows(predictions_df.select("expected_sec").distinct()) == [(None,)]


def test_every_digest_gets_features_and_a_cluster(spark, data_dir):
    actual = collect_rows(jobs.digest_workload_clusters(spark, data_dir))
    sql = f"""
        SELECT digest_text, count(*), avg(sec) * 1e6, avg(coalesce(rows_examined, 0))
        FROM {TIMED_STATEMENTS_SQL} WHERE digest_text NOTNULL GROUP BY ALL
    """
    assert_same_rows([row[:4] for row in actual], query_rows(data_dir, sql))
    assert {row[4] for row in actual} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_workload_clusters_are_compact_and_converged(spark, test_data, scale):
    rows = collect_rows(jobs.digest_workload_clusters(spark, str(test_data / scale)))
    points, labels = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("digests", [["SELECT ?"], ["SELECT ?", "select ?"]])
def test_fewer_digests_than_clusters_yields_one_cluster_per_digest(
    spark, odd_dir, digests
):
    events = read_table(spark, odd_dir, "perf_events").filter(
        col("digest_text").isin(digests)
    )
    assert sorted(
        row.cluster_no for row in cluster_workloads(events).collect()
    ) == list(range(len(digests)))


def test_every_non_surge_holdout_scrape_gets_a_label_and_probability(spark, data_dir):
    sql = f"""
        SELECT instance, scrape_ts, lead(waits) OVER (PARTITION BY instance ORDER BY scrape_ts) >= 10 AS surge_next
        FROM (
            SELECT instance, scrape_ts, count(blocking_trx_id) AS waits
            FROM (FROM lock_waits UNION ALL BY NAME FROM global_status) GROUP BY ALL
        )
        QUALIFY waits < 10 AND surge_next NOTNULL AND scrape_ts >= '{NEW_YEAR}'
    """
    actual = collect_rows(lock_surge_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], query_rows(data_dir, sql))
    assert all(0 <= probability <= 1 for *_, probability in actual)


def test_surge_forecast_meets_minimum_auc_on_holdout(spark, test_data):
    labels, scores = np.array(
        [
            row[2:]
            for row in collect_rows(
                lock_surge_forecast(spark, str(test_data / "sf0.1"))
            )
        ]
    ).T
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    assert (np.sign(differences).mean() + 1) / 2 >= 0.68


def test_surge_forecast_does_not_use_future_data(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "lock_waits", "global_status")
    is_before_cutoff = col("scrape_ts") < timestamp_literal(
        NEW_YEAR + timedelta(days=2)
    )
    early_forecast = forecast_surges(
        *(df.filter(is_before_cutoff) for df in tables), NEW_YEAR
    )
    assert early_forecast.count() > 0
    assert_same_rows(
        forecast_surges(*tables, NEW_YEAR).join(
            early_forecast, ["instance", "scrape_ts"], "semi"
        ),
        early_forecast,
    )
