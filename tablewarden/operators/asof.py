"""As-of join: aggregate the events that share each probe row's key, up to and including its timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    desc,
    explode_outer,
    least,
    lit,
    when,
)

from tablewarden.functions.clock import period_start
from tablewarden.functions.columns import order_numeric_keys_first
from tablewarden.operators.combine import join_lookup, join_null_safe, union_all
from tablewarden.operators.ranking import top_n
from tablewarden.plans.sizing import fits_broadcast, find_hot_keys

_PERIOD = timedelta(minutes=10)


@dataclass(frozen=True)
class _MaxAggregator:
    """Computes the maximum of each of the given columns."""

    columns: Sequence[str]

    def thin_out(self, events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return events.groupBy(*order_numeric_keys_first(events, group_keys)).agg(
            *(F.max(name).alias(name) for name in self.columns)
        )

    def scan(self, timeline: DataFrame, window: WindowSpec) -> DataFrame:
        return timeline.withColumns(
            {name: F.max(name).over(window) for name in self.columns}
        )

    def as_events(self, results: DataFrame) -> DataFrame:
        return results


@dataclass(frozen=True)
class _TopNAggregator:
    """Computes the top ``n`` distinct values of one column."""

    column: str
    n: int

    def thin_out(self, events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        distinct_df = events.select(*group_keys, self.column).distinct()
        return top_n(
            distinct_df, group_keys, [desc(self.column)], self.n, "_rank"
        ).drop("_rank")

    def scan(self, timeline: DataFrame, window: WindowSpec) -> DataFrame:
        rank_columns = [f"_place_{rank}" for rank in range(self.n)]
        candidate = col(self.column)
        for rank_column in rank_columns:
            # The smaller of the candidate and this rank's current value becomes the candidate for the next rank.
            carry = when(candidate != col(rank_column), least(candidate, rank_column))
            timeline = timeline.withColumn(
                rank_column, F.max(candidate).over(window)
            ).withColumn(self.column, carry)
        return timeline.withColumn(
            self.column, array_compact(array(*rank_columns))
        ).drop(*rank_columns)

    def as_events(self, results: DataFrame) -> DataFrame:
        return results.withColumn(self.column, explode_outer(self.column))


@dataclass(frozen=True)
class _CompositeAggregator:
    """Applies all of a lookup's aggregators to a single timeline."""

    parts: Sequence[_MaxAggregator | _TopNAggregator]

    def thin_out(self, events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return union_all(
            aggregator.thin_out(events, group_keys) for aggregator in self.parts
        )

    def scan(self, timeline: DataFrame, window: WindowSpec) -> DataFrame:
        return reduce(
            lambda df, aggregator: aggregator.scan(df, window), self.parts, timeline
        )

    def as_events(self, results: DataFrame) -> DataFrame:
        return reduce(
            lambda df, aggregator: aggregator.as_events(df), self.parts, results
        )


class TopN(NamedTuple):
    """Specifies an array of the top ``n`` distinct values, in descending order."""

    value: Column
    n: int


class AsOfLookup:
    """Looks up, for each row of ``probes``, the largest values among events with its key at or before its timestamp.

    Values need not be monotonic. Instead of being joined pairwise, probes and events are sorted into one timeline
    per key and scanned once. Events of hot keys are first pre-aggregated in parallel, keeping only those that can
    affect a result. If the probes are skewed, timelines are also partitioned into time buckets.
    """

    def __init__(
        self, probes: DataFrame, keys: Sequence[str], probe_time: str, event_time: str
    ):
        self.probes = probes
        self.keys = list(keys)
        self.time = probe_time
        self.event_time = event_time
        self._has_hot_probes = find_hot_keys(probes, keys) is not None

    def greatest(self, events: DataFrame, **values: Column | TopN) -> DataFrame:
        """Return the probes with the as-of maximum (or top N) of each expression in ``values``, ignoring nulls."""
        max_exprs = {
            name: value for name, value in values.items() if not isinstance(value, TopN)
        }
        top_n_specs = {
            name: spec for name, spec in values.items() if isinstance(spec, TopN)
        }
        aggregators = [
            _TopNAggregator(name, spec.n) for name, spec in top_n_specs.items()
        ] + [_MaxAggregator(list(max_exprs))] * bool(max_exprs)
        columns = max_exprs | {name: spec.value for name, spec in top_n_specs.items()}
        return self._look_up(
            self.probes, events, columns, _CompositeAggregator(aggregators)
        )

    def _look_up(
        self,
        probes: DataFrame,
        raw_events: DataFrame,
        values: Mapping[str, Column],
        aggregator: _CompositeAggregator,
    ) -> DataFrame:
        projected_events = raw_events.withColumns(
            {self.time: col(self.event_time), **values}
        ).select(*self.keys, self.time, *values)
        events = self._with_hot_keys_thinned_out(projected_events, aggregator)
        if not self._has_hot_probes:
            return self._scan(probes, events, self.keys, aggregator)
        events = events.unionByName(
            self._seen_before_each_period(projected_events, aggregator)
        )
        results = self._scan(
            self._with_period(probes),
            self._with_period(events),
            ["_period", *self.keys],
            aggregator,
        )
        return results.drop("_period")

    def _scan(
        self,
        probes: DataFrame,
        events: DataFrame,
        keys: Sequence[str],
        aggregator: _CompositeAggregator,
    ) -> DataFrame:
        timeline = union_all([probes.withColumn("_is_probe", lit(True)), events])
        window = Window.partitionBy(*order_numeric_keys_first(probes, keys)).orderBy(
            self.time, asc_nulls_first("_is_probe")
        )
        aggregated_df = aggregator.scan(
            timeline, window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregated_df.filter("_is_probe").drop("_is_probe")

    def _with_hot_keys_thinned_out(
        self, events: DataFrame, aggregator: _CompositeAggregator
    ) -> DataFrame:
        """Shift hot-key events to the next probe time or bucket end and pre-aggregate them. Results are unaffected."""
        hot_keys = find_hot_keys(events, self.keys)
        if hot_keys is None:
            return events
        probes = join_null_safe(self.probes, hot_keys, self.keys, "semi")
        bucket_keys = [*self.keys, "_period"]
        probe_times = (
            self._with_period(probes)
            .groupBy(*bucket_keys)
            .agg(collect_set(self.time).alias("_times"))
        )
        next_probe_time = array_min(
            F.filter("_times", lambda time: time >= col(self.time))
        )
        shifted_events = (
            self._with_period(join_null_safe(events, hot_keys, self.keys, "semi"))
            .transform(
                join_lookup,
                probe_times,
                bucket_keys,
                "left",
                is_small=fits_broadcast(probes),
            )
            .withColumn(
                self.time, coalesce(next_probe_time, col("_period") + lit(_PERIOD))
            )
            .drop("_period", "_times")
        )
        non_skewed_events = join_null_safe(events, hot_keys, self.keys, "anti")
        return non_skewed_events.unionByName(
            aggregator.thin_out(shifted_events, [self.time, *self.keys])
        )

    def _seen_before_each_period(
        self, events: DataFrame, aggregator: _CompositeAggregator
    ) -> DataFrame:
        """Return carry-forward events that summarize all earlier events at the start of each bucket with probes."""
        start = period_start(col(self.time), _PERIOD)
        bucket_starts = self.probes.select(
            *self.keys, start.alias(self.time)
        ).distinct()
        bucket_aggregates = aggregator.thin_out(
            events.withColumn(self.time, start + lit(_PERIOD)), [self.time, *self.keys]
        )
        return aggregator.as_events(
            self._scan(bucket_starts, bucket_aggregates, self.keys, aggregator)
        )

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_period", period_start(col(self.time), _PERIOD))
