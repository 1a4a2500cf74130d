"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from tablewarden.llm.warc import read_archives, resolve_revisits, write_archives
from tablewarden.llm.warc_format import READ_BYTES, encode_gzip_member, read_records
from tablewarden.session import temporary_settings
from tests.support import assert_same_rows, inject_read_failure, collect_rows

SCHEMA = "page_id long, url string, html string"
HUGE_PAGE = "long page " * 2_000_000
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/é", "<p>same</p>"),
    (1, "http://a.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, None, None),
    (5, "http://c.example/\r\nWARC-Type: forged", ""),
    (6, "http://d.example/", "🙂\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (-7, "http://e.example/", HUGE_PAGE),
]


def label(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(payload, **fields):
    return encode_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": label(payload), **fields},
        payload,
    )


def read(content, chunk_size=1 << 30):
    chunks = (
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    )
    return [record.error or record.payload for record in read_records(chunks, 1 << 30)]


@pytest.fixture(scope="module")
def folder(crowded, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "crawl one")
    write_archives(crowded(PAGES, SCHEMA), path)
    return path


def test_all_pages_round_trip(spark, folder):
    records_df = read_archives(spark, folder)
    original_ids = {1: 3, None: 3, 4: 5}
    expected = [
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            len(body),
            label(body),
            None,
        )
        for page_id, body in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    ]
    columns = (
        "page_id",
        "record_type",
        "original_page_id",
        "payload_bytes",
        "payload_digest",
        "error",
    )
    assert_same_rows(resolve_revisits(records_df).select(*columns), expected)
    stored = {
        row[0]: row[1:]
        for row in collect_rows(
            records_df.select("page_id", "url", col("payload").cast("string"))
        )
    }
    assert all(stored[page[0]] == page[1:] for page in PAGES if page[0] in (3, 6, -7))
    assert stored[5] == ("http://c.example/%0D%0AWARC-Type: forged", "") and stored[
        4
    ] == (None, None)


def test_archives_are_standard_gzip_with_a_member_at_each_record_offset(spark, folder):
    for archive, offset in collect_rows(
        read_archives(spark, folder).select("archive", "offset")
    ):
        content = gzip.decompress(
            Path(folder, archive.rpartition("/")[2]).read_bytes()[offset:]
        )
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: re") and content.endswith(
            b"\r\n\r\n"
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, crowded, tmp_path
):
    pages_df = crowded(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=3)
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    assert collect_rows(
        records_df.filter("record_type = 'revisit'").select("page_id")
    ) == [(3,)]
    orphans_df = resolve_revisits(records_df.filter("page_id < 4")).dropna(
        subset="error"
    )
    assert collect_rows(orphans_df.select("page_id", "error")) == [
        (3, "revisit of a missing record")
    ]


def test_failed_write_leaves_no_output(table, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        write_archives(
            inject_read_failure(table(PAGES[:2], SCHEMA), col("page_id") == 3),
            str(tmp_path / "crawl"),
        )
    assert not list(tmp_path.iterdir())


def test_reads_gzip_members_across_buffer_boundaries():
    random_bytes = Random(1).randbytes(3 * READ_BYTES)
    for size in range(READ_BYTES - 330, READ_BYTES - 100):
        assert read(member(random_bytes[:size]) + member(b"next")) == [
            random_bytes[:size],
            b"next",
        ]
    assert read(member(random_bytes) + member(b"")) == [random_bytes, b""]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"\r\n\r\nbody", b"\r\n\r\nbodY", "wrong block digest"),
        (b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A", "wrong payload digest"),
        (b"Length: 4", b"Length: 3", "Content-Length does not frame the block"),
        (b"Length: 4", b"Length: 400", "Content-Length does not frame the block"),
        (b"Length: 4", b"Length: four", "Content-Length does not frame the block"),
        (b"WARC/1.1", b"HTTP/1.1", "not a WARC record"),
    ],
)
def test_invalid_record_is_reported_and_reading_continues(old, new, error):
    invalid_member = gzip.compress(gzip.decompress(member(b"body")).replace(old, new))
    assert read(invalid_member + member(b"next")) == [error, b"next"]


@pytest.mark.parametrize(
    "damage",
    [b"junk\x1f\x8b\x08junk", member(b"body")[:60], member(b"body")[:-8] + bytes(8)],
)
@pytest.mark.parametrize("chunk", [1, 50, 1000])
def test_reading_resumes_after_corrupt_bytes(damage, chunk):
    first, error, last, truncation_error = read(
        member(b"first") + damage + member(b"last") + member(b"cut off")[:-3], chunk
    )
    assert (first, last) == (b"first", b"last")
    assert error.startswith("damaged gzip member") and truncation_error.endswith(
        "the archive ends inside it"
    )


def test_oversized_record_retains_page_id_length_and_digest(spark, folder):
    records_df = read_archives(spark, folder, max_payload_bytes=1000).filter(
        "page_id = -7"
    )
    actual_df = records_df.select("payload", "payload_bytes", "payload_digest", "error")
    assert collect_rows(actual_df) == [
        (None, len(HUGE_PAGE), label(HUGE_PAGE.encode()), None)
    ]


def test_oversized_record_is_verified_with_bounded_memory():
    invalid_member = encode_gzip_member(
        {"WARC-Payload-Digest": label(b"other")}, bytes(10**8)
    )
    tracemalloc.start()
    errors = [
        record.error for record in read_records([invalid_member, member(b"next")], 1000)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert errors == ["wrong payload digest", None] and peak_bytes < 10**7


def test_streams_archives_larger_than_a_split_from_hadoop_filesystem(spark, tmp_path):
    payloads = [Random(seed).randbytes(300_000) for seed in range(10)]
    (tmp_path / "large.warc.gz").write_bytes(b"".join(map(member, payloads)))
    (tmp_path / "cut.warc.gz").write_bytes(member(b"body")[:-1])
    settings = {
        "fs.viewfs.mounttable.crawl.link./archives": tmp_path.as_uri(),
        "spark.sql.files.maxPartitionBytes": "100000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    }
    with temporary_settings(spark, settings):
        actual = collect_rows(
            read_archives(spark, "viewfs://crawl/archives").select("payload", "error")
        )
    truncated_row = None, "damaged gzip member: the archive ends inside it"
    assert_same_rows(
        actual, [*((payload, None) for payload in payloads), truncated_row]
    )


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"body").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:resource\r\nWARC-Block-Digest:\r\n\tSHA-256:{digest}\r\ncontent-length: 4"
    assert read(gzip.compress(header.encode() + b"\r\n\r\nbody\r\n\r\n")) == [b"body"]
