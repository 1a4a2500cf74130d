"""Ingest a CSV export into a typed table, quarantining rows that do not match the schema."""

import posixpath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tablewarden.functions.columns import named
from tablewarden.functions.text import parse_date
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.csv import csv_reader
from tablewarden.sources.datasets import published_paths
from tablewarden.sources.files import Folder, publish_parquet
from tablewarden.sources.schemas import as_struct

_MALFORMED_RECORD_COLUMN = "_malformed_record"


class IngestResult(NamedTuple):
    """The two tables written by an ingest. Every input record appears in exactly one of them."""

    loaded: DataFrame
    # All fields as strings, plus ``quarantine_reason`` and the first invalid value in ``bad_value``.
    quarantined: DataFrame


def ingest(export_path: str, schema: StructType | str, output: Folder) -> IngestResult:
    """Write an export's valid rows to ``output/loaded`` and its invalid rows to ``output/quarantined``.

    A row is invalid if it has the wrong number of fields or a value that cannot be cast to its declared type. A
    header that does not match ``schema`` fails the whole ingest.
    """
    schema = as_struct(schema)
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema.names, _MALFORMED_RECORD_COLUMN)
        ]
    )
    reader = (
        csv_reader(output.spark)
        .schema(string_schema)
        .options(
            enforceSchema=False, columnNameOfCorruptRecord=_MALFORMED_RECORD_COLUMN
        )
    )
    field_count_error = _problem(
        col(_MALFORMED_RECORD_COLUMN).isNotNull(),
        "wrong number of fields",
        col(_MALFORMED_RECORD_COLUMN),
    )
    parent, name = posixpath.split(export_path.rstrip("/"))
    paths = published_paths(Folder(output.spark, parent or "."), name)
    records_df = reader.csv(paths).withColumn(
        "_problem", coalesce(field_count_error, *map(_check_field_type, schema))
    )

    is_valid = col("_problem").isNull()
    tables = {
        "loaded": records_df.filter(is_valid).select(
            *(_cast_field(field).alias(field.name) for field in schema)
        ),
        "quarantined": records_df.filter(~is_valid).select(
            *map(named, schema.names), "_problem.*"
        ),
    }
    return IngestResult(
        **run_parallel(
            output.spark,
            tables,
            lambda name: publish_parquet(tables[name], output / name),
        )
    )


def _cast_field(field: StructField) -> Column:
    raw_value = named(field.name)
    return (
        parse_date(raw_value)
        if isinstance(field.dataType, DateType)
        else raw_value.try_cast(field.dataType)
    )


def _check_field_type(field: StructField) -> Column:
    raw_value = named(field.name)
    reason = f"{field.name} is not of type {field.dataType.simpleString()}"
    return _problem(
        raw_value.isNotNull() & _cast_field(field).isNull(), reason, raw_value
    )


def _problem(condition: Column, reason: str, value: Column) -> Column:
    return when(
        condition,
        struct(lit(reason).alias("quarantine_reason"), value.alias("bad_value")),
    )
