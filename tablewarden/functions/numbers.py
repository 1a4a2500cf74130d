"""Exact division, aggregates and plain-text formatting of numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    concat_ws,
    greatest,
    hll_sketch_agg,
    lit,
    overlay,
    printf,
    repeat,
    replace,
    rtrim,
    substring_index,
    try_add,
    try_divide,
    try_mod,
    try_multiply,
    when,
    xxhash64,
)

from tablewarden.functions.columns import nested_literal

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a bigint, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_ratio(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide two non-negative integers. Unlike ``div``, the result may exceed 64 bits."""
    decimal_dividend = dividend.cast(INTEGER_DECIMAL_TYPE)
    divisor_col = lit(divisor)
    return try_divide(
        decimal_dividend - try_mod(decimal_dividend, divisor_col), divisor_col
    ).cast("decimal(32,0)")


def rounded_ratio(
    dividend: Column, divisor: Column | int, precision: int, scale: int
) -> Column:
    """Divide two non-negative integers, rounding half up. Return null if the divisor is 0.

    Decimal division rounds to its own result scale, and double rounding can change the last digit. Integer
    arithmetic rounds only once. It uses bigints and falls back to slower decimals only on overflow.
    """
    multiplier = 2 * 10**scale
    divisor_col = lit(divisor)
    long_divisor = divisor_col.try_cast("long")
    long_numerator = try_add(
        try_multiply(dividend.try_cast("long"), lit(multiplier)), long_divisor
    )
    unscaled_value = coalesce(
        div(div(long_numerator, long_divisor), 2),
        floor_ratio(
            dividend.cast(INTEGER_DECIMAL_TYPE) * multiplier + divisor_col,
            divisor_col.cast(INTEGER_DECIMAL_TYPE) * 2,
        ),
    )
    return when(divisor_col != 0, unscaled_value * lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal({precision},{scale})"
    )


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable 16 KB HyperLogLog sketch of the distinct non-null values, with a standard error of 0.8%."""
    # Hash first to support any data type, as well as empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)


def plain_number(value: Column, type_name: str = "double") -> Column:
    """Format a float or double with the fewest digits that round-trip, without an exponent or trailing ``.0``."""
    jvm_string = value.cast("string")
    magnitude = F.abs(value)
    # The JVM's scientific notation may contain redundant digits, so try each precision in turn. Near the type's
    # precision limit, the JVM's rounding can be off by one in the last digit, so also try the adjacent values.
    exact_decimals = 14 if type_name == "double" else 5
    candidates = [
        {"pattern": f"%.{decimals}e", "nudge": delta}
        for decimals in range(exact_decimals + 4)
        for delta in ((0, -1, 1) if decimals >= exact_decimals else (0,))
    ]
    shortest = aggregate(
        nested_literal(candidates, "array<struct<pattern:string,nudge:int>>"),
        lit(""),
        lambda acc, candidate: when(
            acc.try_cast(type_name) == magnitude, acc
        ).otherwise(
            _adjust_last_digit(
                printf(candidate["pattern"], magnitude), candidate["nudge"]
            )
        ),
        _expand_scientific_notation,
    )
    text = when(
        jvm_string.contains("E"), concat(when(value < 0, "-").otherwise(""), shortest)
    ).otherwise(jvm_string)
    return rtrim(rtrim(text, lit("0")), lit("."))


def _adjust_last_digit(scientific: Column, by: Column) -> Column:
    """Add ``by`` to the last mantissa digit of a number such as ``1.250e-03``."""
    digits = (
        replace(substring_index(scientific, "e", 1), lit(".")).try_cast("long") + by
    )
    mantissa = overlay(digits.cast("string"), lit("."), 2, 0)
    return when(by == 0, scientific).otherwise(
        concat_ws("e", mantissa, substring_index(scientific, "e", -1))
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert ``1.250e-03`` to ``0.001250``. The result always contains a decimal point."""
    exponent = substring_index(scientific, "e", -1).try_cast("int")
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    padded = concat(repeat(lit("0"), -exponent), digits, repeat(lit("0"), exponent))
    return overlay(padded, lit("."), greatest(exponent, lit(0)) + 2, 0)
