"""Generate load scripts that contain a database's rows as batched ``INSERT ALL`` statements."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from tablewarden.functions.columns import named, row_hash
from tablewarden.functions.numbers import div
from tablewarden.migration.catalog import TableLayout
from tablewarden.migration.render import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    render_insert_lines,
    insert_lines,
    render_dump_line,
)
from tablewarden.operators.combine import union_all
from tablewarden.operators.ranking import number_rows
from tablewarden.sources.files import publish_text
from tablewarden.sources.tables import TableSource, small_table

BATCH_SIZE = 500

# Script boilerplate. An extra newline is appended to each fragment on write.
PREAMBLE = f"""\
SET DEFINE OFF;
WHENEVER SQLERROR EXIT SQL.SQLCODE;
ALTER SESSION SET NLS_DATE_FORMAT='{DATE_FORMAT}';
ALTER SESSION SET NLS_TIMESTAMP_FORMAT='{TIMESTAMP_FORMAT}';
"""
SEPARATOR_LINE = "-- " + "=" * 68
BANNER = SEPARATOR_LINE + "\n-- TABLE: {table}\n" + SEPARATOR_LINE + "\n"
BATCH_HEADER = "INSERT ALL"
BATCH_FOOTER = "SELECT 1 FROM DUAL;\n"
COMMIT = "COMMIT;"

# Part file numbers have five digits; beyond that, filename order would no longer match script order.
_MAX_FILES = 99_999


class LoadScript:
    """A SQL load script: a preamble, a banner and insert batches for each table, and a final commit.

    Construction reads each table once and numbers its rows without repartitioning. Batch boundaries are derived
    from the row numbers, so the script is written without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: TableSource,
        layouts: Sequence[TableLayout],
        batch_size: int = BATCH_SIZE,
    ):
        self._batch_size = _validate_batch_size(batch_size)

        def create_text_df(text: str) -> DataFrame:
            return small_table(spark, [(text,)], "line string")

        sections = [("preamble", None, create_text_df(PREAMBLE))]
        for layout in layouts:
            sections.append(
                (
                    "banner",
                    layout.name,
                    create_text_df(BANNER.format(table=layout.name)),
                )
            )
            sections.append(
                ("batch", layout.name, insert_lines(source(layout.name), layout))
            )
        sections.append(("commit", None, create_text_df(COMMIT)))

        lines_df = union_all(
            df.withColumn("section", lit(index))
            for index, (_, _, df) in enumerate(sections)
        )
        numbered_df, row_counts = number_rows(lines_df, "section")

        section_metadata, next_block = [], 1
        for index, (kind, table, _) in enumerate(sections):
            section_metadata.append((index, kind, table, row_counts[index], next_block))
            next_block += ceil(row_counts[index] / batch_size)
        schema = "section int, kind string, table_name string, section_rows bigint, first_block bigint"
        self._contents = small_table(spark, section_metadata, schema)
        # Safe to broadcast: the metadata has two rows per table, regardless of table size.
        self._lines = numbered_df.join(broadcast(self._contents), "section")

    def table_sizes(self) -> DataFrame:
        """Return the number of rows the script inserts into each table."""
        tables_df = self._contents.filter(col("kind") == "batch")
        return tables_df.select("table_name", col("section_rows").alias("row_count"))

    def blocks(self) -> DataFrame:
        """Return one row per preamble, banner, batch and commit, numbered in script order."""
        block_no = col("first_block") + div(col("position"), self._batch_size)
        return (
            self._framed_lines()
            .groupBy(block_no.alias("block_no"), "kind", "table_name")
            .agg(
                count_if(col("kind") == "batch").alias("row_count"),
                _concat_batch_lines().alias("script_text"),
            )
        )

    def write(self, path: str) -> None:
        """Atomically publish the script as a directory of UTF-8 files to be concatenated in filename order."""
        lines_df = self._framed_lines()
        if lines_df.rdd.getNumPartitions() > _MAX_FILES:
            sort_keys = ["section", "position"]
            lines_df = lines_df.repartitionByRange(
                _MAX_FILES, *sort_keys
            ).sortWithinPartitions(*sort_keys)
        publish_text(lines_df.select("line"), path)

    def _framed_lines(self) -> DataFrame:
        batch_line = _add_batch_delimiters(col("section_rows"), self._batch_size)
        return self._lines.withColumn(
            "line", when(col("kind") == "batch", batch_line).otherwise(col("line"))
        )


def build_keyed_batches(
    df: DataFrame, layout: TableLayout, key: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Build a table's insert statements in ``key`` order, with the key range of each batch.

    Batching is deterministic, so an interrupted load can resume from a known ``batch_no``.
    """
    formatted_df = render_dump_line(
        df.orderBy(named(key), row_hash(df)), layout, named(key).alias("_key")
    )
    lines_df, row_counts = number_rows(
        formatted_df.select("_key", render_insert_lines(layout).alias("line"))
    )
    return (
        lines_df.withColumn(
            "line",
            _add_batch_delimiters(
                lit(row_counts.total()), _validate_batch_size(batch_size)
            ),
        )
        .groupBy((div(col("position"), batch_size) + 1).alias("batch_no"))
        .agg(
            count("*").alias("row_count"),
            F.min("_key").alias("first_key"),
            F.max("_key").alias("last_key"),
            _concat_batch_lines().alias("statement_text"),
        )
    )


def _validate_batch_size(batch_size: int) -> int:
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    return batch_size


def _add_batch_delimiters(row_count: Column, batch_size: int) -> Column:
    """Return ``line`` with the header prepended on a batch's first row and the footer appended on its last."""
    position = col("position")
    header = when(position % batch_size == 0, BATCH_HEADER)
    footer = when(
        ((position + 1) % batch_size == 0) | (position + 1 == row_count), BATCH_FOOTER
    )
    return concat_ws("\n", header, "line", footer)


def _concat_batch_lines() -> Column:
    """Concatenate a batch's lines in order, each ending in a newline. The batch size bounds the collected list."""
    sorted_lines = sort_array(collect_list(struct("position", "line")))["line"]
    return concat(array_join(sorted_lines, "\n"), lit("\n"))
