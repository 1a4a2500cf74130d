"""Helpers for running NumPy code over a text column in Spark tasks, in size-limited chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tablewarden.llm.arrays import slice_by_size
from tablewarden.plans.shipping import ship_package

CHUNK_BYTES = 2 << 20
# Each row counts as at least this many bytes, which limits a chunk's row count as well as its size.
MIN_ROW_BYTES = 512

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 15 << 20


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors and set the session's Arrow batch size limit, unless already configured.

    Several copies of a batch are held across the JVM and Python, so Spark's default uses hundreds of MB per core.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object defined in this package. The caller is responsible for limiting its size."""
    prepare_tasks(spark)
    return spark.sparkContext.broadcast(value)


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int, min_row_bytes: int = MIN_ROW_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each, without splitting any text."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().clip(min_row_bytes), chunk_bytes
    ):
        yield row_slice
        if chunk_bytes > CHUNK_BYTES:
            # Arrow's pool otherwise retains freed memory for the worker's lifetime, so NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int,
    min_row_bytes: int = MIN_ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches into chunks based on the size of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_text_slices(batch["text"], chunk_bytes, min_row_bytes)
        )


def map_texts(
    func: Callable[[pa.Array], pa.Array | Iterable[pa.Array]],
    text: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. No other column is sent to Python, and no shuffle is required.

    ``func`` is broadcast, so it can be a bound method of a model. Invalid UTF-8 in its input is replaced with U+FFFD.
    If its results are large, it can yield them a few rows at a time.
    """
    broadcast_func = share(SparkSession.active(), func)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each chunk's result immediately, since it can be many times larger than the input."""
        for texts in batches:
            for row_slice in iter_text_slices(texts, chunk_bytes):
                results = broadcast_func.value(texts[row_slice])
                yield from [results] if isinstance(results, pa.Array) else results

    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(text.cast("string")))
