"""Source table profiling for choosing extract keys and validating cleansing rules. Each profile takes one scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
)

from tablewarden.functions import text
from tablewarden.functions.columns import is_string_type, named
from tablewarden.functions.numbers import distinct_sketch
from tablewarden.operators.cleanse import map_string_columns
from tablewarden.operators.profile import profile_columns

# Cleansing outcomes in order of precedence; each value is counted under the first that matches.
CLEANSING_OUTCOMES = (
    "already_null",
    "null_words",
    "zero_dates",
    "blank",
    "trimmed",
    "unchanged",
)

# Keeps the rank error of a split point near 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def profile_cleansing_effects(df: DataFrame) -> DataFrame:
    """Count the values each cleansing rule would change, per string column."""

    def classify_outcome(value: Column) -> Column:
        stripped = text.strip(value)
        conditions = (
            value.isNull(),
            text.is_null_string(stripped),
            text.is_zero_date(stripped),
            stripped == "",
        )
        return array_position(array(*conditions, stripped != value, lit(True)), True)

    def build_metrics(name: str) -> dict[str, Column]:
        outcome_counts = {
            label: count_if(named(name) == code)
            for code, label in enumerate(CLEANSING_OUTCOMES, 1)
        }
        return {"row_count": count("*"), **outcome_counts}

    return profile_columns(
        map_string_columns(df, classify_outcome),
        [f.name for f in df.schema if is_string_type(f.dataType)],
        build_metrics,
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count (within about 1%)."""

    def build_metrics(name: str) -> dict[str, Column]:
        estimate = hll_sketch_estimate(distinct_sketch(named(name)))
        return {
            "row_count": count("*"),
            "null_count": count_if(named(name).isNull()),
            "distinct_estimate": least(estimate, count(named(name))),
        }

    return profile_columns(df, df.columns, build_metrics)


def compute_split_points(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Return approximate quantiles of an integer column that split the table into ``num_ranges`` balanced ranges."""
    key = named(column).cast("long")
    probabilities = lit([i / num_ranges for i in range(1, num_ranges)])
    return (
        df.agg(
            count(key).alias("value_count"),
            kll_sketch_agg_bigint(key, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter(col("value_count") > 0)
        .select(
            "value_count",
            posexplode(kll_sketch_get_quantile_bigint("sketch", probabilities)),
        )
        .select(
            (col("pos") + 1).alias("split_no"),
            "value_count",
            col("col").alias("upper_bound"),
        )
    )
