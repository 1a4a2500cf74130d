"""The CSV dialect for all exports: UTF-8, a header in every part file, doubled quotes and nulls as empty fields."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"

# Multiline CSV files are not splittable, so each file must be small enough for one task to read.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"'}


def write_csv(
    df: DataFrame, path: str, bom: bool = True, partition_by: str | None = None
) -> None:
    """Write ``df`` as CSV, preserving row order. ``path`` must not already contain CSV files.

    Without ``partition_by``, an empty DataFrame still produces one header-only file.
    """
    columns = [name for name in df.columns if name != partition_by]
    if bom:
        # The writer has no UTF-8 encoding that emits a BOM, so prepend it to the first column name.
        if header_line(columns, bom=False).startswith('"'):
            raise ValueError(
                f"a byte-order mark cannot precede the quoted column name {columns[0]!r}"
            )
        df = df.withColumnRenamed(columns[0], BYTE_ORDER_MARK + columns[0])
    # With a single column, an unquoted empty field would be a blank line, which readers skip.
    empty_value = '""' if len(columns) == 1 else ""
    writer = df.write.mode("append").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue=empty_value,
        emptyValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def header_line(columns: Sequence[str], bom: bool = True) -> str:
    """Return the CSV header line, which is the full content of an empty export."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return (BYTE_ORDER_MARK if bom else "") + buffer.getvalue()


def csv_reader(spark: SparkSession, detect_line_ends: bool = False) -> DataFrameReader:
    """Return a reader for the export dialect. Set ``detect_line_ends`` to also accept CRLF line endings."""
    # charToEscapeQuoteEscaping defaults to NUL, which would strip NUL characters from quoted values.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, charToEscapeQuoteEscaping='"'
    )
    return reader if detect_line_ends else reader.option("lineSep", "\n")


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV exports with the given schema. A mismatched header or a malformed value fails the read."""
    return (
        csv_reader(spark)
        .schema(schema)
        .options(enforceSchema=False, mode="FAILFAST")
        .csv(paths)
    )
