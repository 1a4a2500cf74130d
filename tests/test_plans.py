"""Test query plans for pushdown, shuffles and hot-key handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tablewarden.extract.jobs import DEFAULT_LOGICAL_TIME
from tablewarden.extract.publish import extract_rows
from tablewarden.extract.strategies import IdIncrement, ExtractScope, YearRangeSnapshot
from tablewarden.jobs import get_all_jobs
from tablewarden.metrics import surge_model
from tablewarden.operators.combine import join_lookup
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.plans.checkpoints import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    new_work_folder,
)
from tablewarden.plans.parallel import PartialFailure, run_parallel
from tablewarden.plans.scratch import scratch_tables
from tablewarden.plans.sizing import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    split_by_hot_keys,
)
from tablewarden.session import temporary_settings
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import read_table
from tablewarden.workload import nesting
from tests.support import assert_same_rows, explain_plan

JOBS = get_all_jobs()
SCOPE = ExtractScope(DEFAULT_LOGICAL_TIME.date(), from_id=100)


def test_extract_predicates_are_pushed_down_to_parquet_scan(spark, sample_dir):
    df = read_table(spark, sample_dir, "sales_contracts")
    assert "GreaterThan(id,100)" in explain_plan(
        extract_rows(df, IdIncrement("id"), SCOPE)
    )
    assert "LessThan(issue_date,20270101)" in explain_plan(
        extract_rows(df, YearRangeSnapshot("issue_date"), SCOPE)
    )


@pytest.mark.parametrize(
    "name",
    ["digest_summary", "peak_concurrency", "incident_runbook", "account_workload"],
)
def test_sql_text_column_is_pruned_when_unused(spark, sample_dir, name):
    assert "sql_text" not in explain_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["recent_thread_history", "recent_server_history", "top_digests"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("cleanse_table", 0),
        ("migration_insert_lines", 0),
        ("lock_wait_gauge", 1),
        ("fragmentation_summary", 1),
    ],
)
def test_shuffle_counts(spark, sample_dir, name, shuffles):
    assert (
        len(
            re.findall(r"\(\d+\) Exchange", explain_plan(JOBS[name](spark, sample_dir)))
        )
        == shuffles
    )


def test_runbook_scans_event_log_once_each_for_timeline_and_baseline(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*event_id",
                explain_plan(JOBS["incident_runbook"](spark, sample_dir)),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("name", "module", "scans"),
    [("event_nesting_rollup", nesting, 1), ("lock_surge_forecast", surge_model, 2)],
)
def test_scan_counts_of_last_materialized_step(
    spark, sample_dir, monkeypatch, name, module, scans
):
    plans = []

    def materialize_spy(df):
        plans.append(explain_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    JOBS[name](spark, sample_dir)
    assert len(re.findall(r"\(\d+\) Scan", plans[-1])) == scans


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(5))
        materialized_df = materialize(scratch_df)
        files = scratch_df.inputFiles()
    assert (
        materialized_df.count() == 5
        and files
        and not any(Folder(spark, file).exists() for file in files)
    )


def test_running_aggregate_spreads_hot_key_across_partitions(spark, every_group_hot):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    result_df = with_running(
        df, ["key"], ["id"], {"total": RunningAggregate(F.sum, col("id"))}
    )
    partition_fractions = (
        result_df.groupBy(spark_partition_id()).agg(count("total") / 20_000).collect()
    )
    assert max(fraction for _, fraction in partition_fractions) < 0.5


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    df = spark.range(0, 90_000, 1, 6).withColumn(
        "key", when(col("id") % 3 == 0, col("id")).otherwise(0)
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in explain_plan(joined_df)


def test_only_groups_above_threshold_are_hot(table, every_group_hot):
    small_df, hot_df = split_by_hot_keys(
        table([("a",)] * 3 + [(None,)] * 4, "key string"), ["key"]
    )
    assert_same_rows(small_df, [("a",)] * 3)
    assert_same_rows(hot_df, [(None,)] * 4)
    assert split_by_hot_keys(small_df, ["key"])[1] is None


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, size, is_broadcast):
    with temporary_settings(
        spark,
        {MAX_BROADCAST_ROWS.name: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(size)), "id")
        assert ("BroadcastHashJoin" in explain_plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


def test_materialized_data_is_independent_of_source_and_executor_storage(
    spark, tmp_path
):
    source_path = str(tmp_path / "source")
    spark.range(10).write.parquet(source_path)
    cached_rdd_count = len(spark.sparkContext._jsc.getPersistentRDDs())
    materialized_df = materialize(spark.read.parquet(source_path).repartition(3))
    spark.range(1).write.mode("overwrite").parquet(source_path)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_count
    assert materialized_df.count() == 10


def test_work_folders_are_unique_and_under_checkpoint_folder(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second and first.startswith(get_checkpoint_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(session)


def test_failures_are_retried_and_reported_after_other_tasks_finish(spark):
    attempts = []

    def run_task(name):
        attempts.append(name)
        if name == "broken" or (name == "flaky" and attempts.count(name) < 3):
            raise OSError("made-up failure")
        return name.upper()

    with pytest.raises(PartialFailure, match="broken failed") as exc_info:
        run_parallel(
            spark, ["broken", "flaky", "sound"], run_task, retries=2, at_once=1
        )
    assert exc_info.value.completed == {"flaky": "FLAKY", "sound": "SOUND"}
    assert attempts == ["broken"] * 3 + ["flaky"] * 3 + ["sound"]
