"""Merge successive batches of a table into its current state."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.types import StructType

from tablewarden.operators.ranking import greatest_per_key
from tablewarden.sources.keyed_table import KeyedTable


def latest_version_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    version_columns: Sequence[Column | str],
) -> KeyedTable:
    """Return a stored table that keeps the row with the greatest ``version_columns`` for each key. Nulls sort lowest.

    Pass each batch to ``upsert``. Precedence depends on row values rather than arrival order, so batches
    can be applied out of order or more than once.
    """
    return KeyedTable(
        spark,
        path,
        schema,
        partial(greatest_per_key, keys=keys, by=version_columns),
        keys,
    )
