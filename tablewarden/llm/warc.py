"""Read and write gzip-compressed WARC archives on any file system that Spark supports."""

import gzip
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewarden.functions.columns import named
from tablewarden.llm.arrays import unpack_rows
from tablewarden.llm.tasks import prepare_tasks
from tablewarden.llm.warc_format import (
    encode_gzip_member,
    read_records,
    format_sha1_digest,
)
from tablewarden.operators.combine import join_lookup
from tablewarden.plans.checkpoints import materialize_and_measure
from tablewarden.plans.scratch import scratch_tables
from tablewarden.plans.sizing import broadcast_if_small
from tablewarden.sources.files import Folder, publishing
from tablewarden.sources.schemas import as_struct

# Target average uncompressed archive size. Each record adds about _RECORD_BYTES of overhead to its page.
ARCHIVE_BYTES = 32 << 20
_RECORD_BYTES = 600
# Maximum payload size returned as a column value. Spark rows are limited to 2 GiB.
MAX_PAYLOAD_BYTES = 1 << 30

# These options make the text source stream an archive's raw bytes as NUL-delimited lines, without splitting the file.
_RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The shaded Hadoop client bundled with Spark uses a different key for the same setting.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
    "lineSep": "\0",
}
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_RECORD_SCHEMA = "archive string, offset long, fields map<string, string>, payload binary, payload_bytes long, error string"


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``path``, publishing the directory only once complete.

    The payload is the full UTF-8 page, or empty if the page is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response record, and the others
    become revisit records that refer to it. The integer id is stored in the ``WARC-Page-ID`` field. Null ids sort
    lowest, and a null id or URL is omitted from its record. Duplicate rows produce duplicate records, other columns
    are ignored, and empty input produces a directory with no records.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    payload = (
        coalesce(named(html_column).cast("string"), lit(""))
        .cast("binary")
        .alias("payload")
    )
    records = (
        pages.select(
            named(id_column).cast("long").alias("id"),
            named(url_column).alias("url"),
            payload,
        )
        .withColumns(
            {"digest": unhex(sha1("payload")), "bytes": octet_length("payload")}
        )
        .withColumn("record_id", _record_id(to_json(struct("id", "url", "digest"))))
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_tables(spark) as store, publishing(spark, path) as staging_path:
        # Detect duplicates by digest only. If too large to broadcast, revisits are joined on record_id, which avoids skew.
        index = store(records.select("id", "record_id", "digest", "bytes"))
        revisits = broadcast_if_small(
            store(_find_revisits(index.where(col("bytes") >= min_revisit_bytes)))
        )
        records_per_archive = math.ceil(
            archive_bytes / (_RECORD_BYTES + (index.agg(avg("bytes")).first()[0] or 0))
        )
        members = (
            records.join(revisits, "record_id", "left")
            .withColumn("payload", when(col("refers_to").isNull(), col("payload")))
            .mapInArrow(partial(_encode_gzip_members, date=date), "member binary")
        )
        # The text writer copies bytes unchanged and uses Spark's commit protocol, which tolerates task failures.
        # Its line separator restores the trailing NUL byte that ``_encode_gzip_members`` strips from each member.
        writer = members.select(col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_archive
        )
        writer.text(staging_path, compression="none", lineSep="\0")
        folder = Folder(spark, staging_path)
        folder.move_all(
            {name: name.removesuffix(".txt") + ".warc.gz" for name in folder.names()}
        )


def read_archives(
    spark: SparkSession, path: str, max_payload_bytes: int = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Read all records from ``*.warc.gz`` files at or below ``path``. Each archive, of any size, streams through one task.

    The columns are ``archive``, ``offset``, all header ``fields``, ``payload`` and ``payload_bytes`` (null for
    revisits) and ``error``, plus ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id`` and
    ``payload_digest`` from the header. ``error`` is null if a record is intact and matches its Content-Length and digests.
    Corrupt data never fails the job, and subsequent records are still read. A payload over ``max_payload_bytes`` is
    still measured and verified but returned as null, so passing 0 produces an index of the archives.
    """
    prepare_tasks(spark)
    lines = spark.read.options(**_RAW_READ_OPTIONS).text(
        path, recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    archives = lines.select(
        "_metadata.file_path", "_metadata.file_size", col("value").cast("binary")
    )
    schema = as_struct(_RECORD_SCHEMA)
    reader = partial(
        _parse_record_batches,
        schema=to_arrow_schema(schema),
        max_payload_bytes=max_payload_bytes,
    )
    fields = col("fields")
    return archives.mapInArrow(reader, schema).withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["warc-page-id"].try_cast("long"),
            "payload_digest": fields["warc-payload-digest"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return an index of ``records`` without fields or payloads, with each revisit resolved to its response.

    ``payload_bytes`` is the full payload length and ``original_page_id`` is the page id of the referenced
    response. A revisit gets an error if there is no valid response with a matching digest.
    """
    index, _ = materialize_and_measure(records.drop("fields", "payload"), count("*"))
    originals = (
        index.where((col("record_type") == "response") & col("error").isNull())
        .groupBy(col("record_id").alias("refers_to"), "payload_digest")
        .agg(
            F.max("payload_bytes").alias("payload_bytes"),
            F.max("page_id").alias("original_page_id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = index.where(is_revisit).drop("payload_bytes")
    revisits = join_lookup(
        revisits, originals, ["refers_to", "payload_digest"], "left"
    ).withColumn(
        "error",
        coalesce(
            "error", when(col("payload_bytes").isNull(), "revisit of a missing record")
        ),
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _record_id(identity: Column) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write the same records."""
    return regexp_replace(
        md5(identity),
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each revisit and the id of the response it ``refers_to``."""
    duplicate_digests = (
        index.groupBy("digest")
        .agg(
            F.max(struct("id", "record_id"))["record_id"].alias("refers_to"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    revisits = join_lookup(index, duplicate_digests, ["digest"]).where(
        col("record_id") != col("refers_to")
    )
    return revisits.select("record_id", "refers_to").distinct()


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode each row as a gzip member and strip its last byte, which is NUL for content under 16 MiB.

    If the last byte is not NUL, an empty member is appended first. Readers skip empty members.
    """
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // batch.nbytes)
        for start in range(0, len(batch), rows_per_slice):
            members = (
                _encode_page_record(row, date)
                for row in batch.slice(start, rows_per_slice).to_pylist()
            )
            trimmed_members = [
                (member + _EMPTY_MEMBER if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": pa.array(trimmed_members, pa.binary())})


def _encode_page_record(row: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Page-ID": row["id"],
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Payload-Digest": format_sha1_digest(row["digest"]),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n"
    return encode_gzip_member(fields, http_header.encode() + (row["payload"] or b""))


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_payload_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri, file_batches in groupby(_split_batches_by_file(batches), itemgetter(0)):
        for record in read_records(
            _reassemble_file_bytes(batch for _, batch in file_batches),
            max_payload_bytes,
        ):
            rows.append({"archive": uri, **record._asdict()})
            buffered_bytes += _RECORD_BYTES + len(record.payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file_path"])
        ends = file_runs.run_ends.to_pylist()
        yield from (
            (uri, batch[start:end])
            for uri, start, end in zip(file_runs.values.to_pylist(), [0, *ends], ends)
        )


def _reassemble_file_bytes(file_batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield one file's bytes with NUL delimiters restored. The file size determines whether the last line had one."""
    position = 0
    for batch in file_batches:
        content, _ = unpack_rows(
            pc.binary_join_element_wise(batch["value"].cast(pa.binary()), b"", b"\0")
        )
        yield content[: batch["file_size"][0].as_py() - position].tobytes()
        position += len(content)
