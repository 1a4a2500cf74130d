from datetime import date
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from tablewarden.extract.first_load import FirstLoad
from tests.support import (
    assert_same_rows,
    read_csv_records,
    inject_read_failure,
    read_published_ids,
    read_visible_files,
)

KEY_SCHEMA = "owner long, id long"


def nulls_first(key):
    return [(value is not None, value) for value in key]


def make_skewed_keys():
    """Generate skewed (owner, id) keys: a third of the rows share one owner, and a fifth share one full key."""
    rng = Random(1)
    random_keys = [
        (rng.choice([None, *range(-5, 200)]), rng.choice([None, *range(99)]))
        for _ in range(1400)
    ]
    return [*random_keys, *((7, row_id) for row_id in range(1000)), *[(50, 3)] * 600]


def test_resumed_load_keeps_chunk_boundaries_and_skips_completed_chunks(spark, output):
    df = spark.range(40).withColumn("note", lit("x"))
    with pytest.raises(Exception, match="made-up failure"):
        FirstLoad(inject_read_failure(df, col("id") == 35), "items", output).run(
            ["id"], portions=4, per_scan=2
        )
    completed_files = read_visible_files(output.path)
    resumed_load = FirstLoad(
        spark.range(50).withColumn("note", lit("x")), "items", output
    )
    assert (
        resumed_load.run(["id"], portions=9) == [3, 4]
        and resumed_load.run(["id"], portions=9) == []
    )
    assert (
        completed_files
        and completed_files.items() <= read_visible_files(output.path).items()
    )
    expected = [
        list(range(start, end))
        for start, end in ((0, 10), (10, 20), (20, 30), (30, 50))
    ]
    assert [
        read_published_ids(output, resumed_load.path(chunk_no))
        for chunk_no in (1, 2, 3, 4)
    ] == expected


def test_chunks_are_deduplicated_before_cleansing_and_have_header_when_empty(
    table, output
):
    df = table(
        [(None, " a "), (1, "NULL"), (1, "none"), (1, "none")], "id long, note string"
    )
    load = FirstLoad(df, "items", output)
    load.run(["id"], portions=3)
    assert [
        read_csv_records(output / load.path(chunk_no)) for chunk_no in (1, 2, 3)
    ] == [[["", "a"]], [["1", ""]] * 2, []]
    assert [content[:11] for content in read_visible_files(output.path).values()] == [
        b"\xef\xbb\xbfid,note\n"
    ] * 3
    assert_same_rows(
        load.describe(), [(1, 1, 1, None, None), (2, 3, 2, 1, 1), (3, 0, 0, None, None)]
    )
