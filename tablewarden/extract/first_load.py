"""Resumable initial load for tables too large to re-export from scratch after a failure."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract, struct, when

from tablewarden.extract.publish import publish_by_column
from tablewarden.functions.columns import any_of, named
from tablewarden.functions.numbers import sum_or_zero
from tablewarden.operators.cleanse import cleanse
from tablewarden.operators.combine import union_all
from tablewarden.sources.datasets import current_paths, read_exports
from tablewarden.sources.files import Folder
from tablewarden.sources.journal import WriteConflictError, Journal
from tablewarden.sources.key_ranges import balanced_conditions

_PORTION_COLUMN = "first_load_portion"


class PortionPlan(NamedTuple):
    """The split columns and each portion's SQL predicate on them, keyed by portion number."""

    columns: list[str]
    conditions: dict[int, str]

    def number(self, candidates: Sequence[int]) -> Column:
        """Return each row's portion number, assuming the row belongs to one of ``candidates``."""
        cases = [
            (expr(self.conditions[portion_no]), portion_no) for portion_no in candidates
        ]
        return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


@dataclass(frozen=True)
class FirstLoad:
    """Exports ``rows`` by key range as ``<table>/portion-00001.csv`` and so on, deduplicating before cleansing.

    The ranges are persisted as predicates before anything is exported. They are pushed down to the source, which can
    use an index for them, and they cover every possible key, so they stay valid as the source grows.
    """

    rows: DataFrame
    table: str
    output: Folder

    def run(
        self, split_columns: Sequence[str], portions: int, per_scan: int = 8
    ) -> list[int]:
        """Publish any missing portions and return their numbers.

        A restarted load reuses its stored plan regardless of the arguments. Each source scan exports
        ``per_scan`` portions, which limits the work lost to an interruption.
        """
        plan = self.portions() or self._plan(split_columns, portions)
        missing = [
            portion_no
            for portion_no in plan.conditions
            if not current_paths(self.output, self.path(portion_no))
        ]
        for start in range(0, len(missing), per_scan):
            batch = missing[start : start + per_scan]
            batch_df = self.rows.filter(
                any_of(expr(plan.conditions[portion_no]) for portion_no in batch)
            ).distinct()
            cleansed_df = cleanse(
                batch_df.withColumn(_PORTION_COLUMN, plan.number(batch))
            )
            publish_by_column(
                cleansed_df, _PORTION_COLUMN, self.path, self.output, map(str, batch)
            )
        return missing

    def portions(self) -> PortionPlan | None:
        """Return the stored plan, or ``None`` if the load has not started."""
        entry = self._plans.read(self._plans.last_number())
        return (
            PortionPlan(entry["columns"], dict(enumerate(entry["conditions"], 1)))
            if entry
            else None
        )

    def path(self, portion_no: int | str) -> str:
        return f"{self.table}/portion-{int(portion_no):05d}.csv"

    def describe(self) -> DataFrame:
        """Return source and published row counts and the min and max key for each portion of a completed load."""
        plan, spark = self.portions(), self.output.spark
        portion_numbers = list(plan.conditions)
        key = struct(*map(named, plan.columns))
        source_counts_df = self.rows.groupBy(
            plan.number(portion_numbers).alias("portion_no")
        ).agg(count("*").alias("source_rows"))
        file_stats_df = (
            read_exports(self.output, map(self.path, portion_numbers), self.rows.schema)
            .groupBy(col("_metadata.file_path").alias("file"))
            .agg(
                count("*").alias("row_count"),
                F.min(key).alias("first"),
                F.max(key).alias("last"),
            )
            .withColumn(
                "portion_no",
                regexp_extract("file", r".*/portion-([0-9]+)\.csv/", 1).cast("int"),
            )
        )
        all_portions_df = spark.range(
            1, len(portion_numbers) + 1, numPartitions=1
        ).select(col("id").cast("int").alias("portion_no"))
        count_aggs = (
            sum_or_zero(name).alias(name) for name in ("source_rows", "row_count")
        )
        key_bounds = {"first": F.min("first"), "last": F.max("last")}
        key_aggs = (
            bound[name].alias(f"{prefix}_{name}")
            for prefix, bound in key_bounds.items()
            for name in plan.columns
        )
        return (
            union_all([all_portions_df, source_counts_df, file_stats_df])
            .groupBy("portion_no")
            .agg(*count_aggs, *key_aggs)
        )

    @property
    def _plans(self) -> Journal:
        return Journal(self.output, f"{self.table}/_portions")

    def _plan(self, split_columns: Sequence[str], portions: int) -> PortionPlan:
        """Compute and store the plan. If two loads start concurrently, both use the plan that was stored first."""
        conditions = balanced_conditions(self.rows, split_columns, portions)
        with suppress(WriteConflictError):
            self._plans.append(
                0, {"columns": list(split_columns), "conditions": conditions}
            )
        return self.portions()
