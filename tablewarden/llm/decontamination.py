"""Detect benchmark passages in training documents using winnowed fingerprints, in one pass over the documents.

A small benchmark is indexed and broadcast, which avoids a shuffle. For a larger one, only a fixed-size prefilter is
broadcast, and the candidate windows that pass it are joined with the benchmark's windows in Spark.
"""

import uuid
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablewarden.functions.columns import named
from tablewarden.llm.tasks import map_texts
from tablewarden.llm.winnowing import (
    FILTER_BITS,
    FingerprintFilter,
    WindowIndex,
    item_windows,
)
from tablewarden.operators.combine import join_lookup
from tablewarden.plans.checkpoints import materialize_and_measure

# Maximum size of benchmark text to index and broadcast. Each item counts as at least _ITEM_BYTES.
BROADCAST_THRESHOLD_BYTES = 16 << 20
_ITEM_BYTES = 32
_NUM_SALT_BUCKETS = 32


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    output_column: str = "overlap",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add a struct column describing where each document overlaps the items in ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A document matches an
    item where it contains ``window`` consecutive words of it, or all words of a shorter item. The struct contains
    ``n_words``; ``n_hit``, the number of matched words; the sorted, distinct ``item_ids``; and ``spans`` of (start,
    end, item_id), as zero-based word offsets with an exclusive end. Each span matches the same set of items
    throughout and reports the smallest id.

    Null and empty texts have no words and never match, on either side. Items with the same id count as one; an item
    with a null id matches words but is not listed. Every row, including duplicates, gets its own result from its full
    text. An existing ``output_column`` is replaced and all other columns pass through.

    A benchmark larger than ``broadcast_bytes`` gives the same result, but the documents are materialized and joined
    with their matches. If the text is not needed downstream, set ``output_column`` to the text column.
    """
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    size_bytes = (
        items.agg(F.sum(greatest(octet_length("text"), lit(_ITEM_BYTES)))).first()[0]
        or 0
    )
    match_func = _match_by_index if size_bytes <= broadcast_bytes else _match_by_join
    matched = match_func(docs, items, window, named(text_column), output_column)
    return matched.withColumn(output_column, _summarize_overlap(named(output_column)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text"
) -> DataFrame:
    """Return the documents for which ``with_benchmark_overlap`` finds no match, with their columns unchanged."""
    overlap_column = f"_{uuid.uuid4().hex}"
    single_id_benchmark = benchmark.withColumn("item_id", lit(0))
    with_overlap = with_benchmark_overlap(
        docs, single_id_benchmark, window, text_column, overlap_column
    )
    return with_overlap.filter(size(col(overlap_column)["spans"]) == 0).drop(
        overlap_column
    )


def _match_by_index(
    docs: DataFrame, items: DataFrame, window: int, text: Column, output: str
) -> DataFrame:
    index = WindowIndex(
        *(column.combine_chunks() for column in items.toArrow().columns), window
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, item_ids array<{id_type}>, spans array<struct<start:long,end:long,item_id:{id_type}>>"
    return docs.withColumn(output, map_texts(index.match, text, schema))


def _match_by_join(
    docs: DataFrame, items: DataFrame, window: int, text: Column, output: str
) -> DataFrame:
    windows_schema = "array<struct<length: long, hash: long, fingerprint: long>>"
    windows_expr = map_texts(
        partial(item_windows, window=window), col("text"), windows_schema
    )
    windows, _ = materialize_and_measure(
        items.select("item_id", inline_outer(windows_expr)), count("*")
    )
    windows = windows.dropna(subset="hash")

    id_column, matches_column = (f"_{uuid.uuid4().hex}" for _ in range(2))
    candidates_schema = (
        "n_words long, windows array<struct<start: long, end: long, hash: long>>"
    )
    new_columns = {
        output: map_texts(_build_prefilter(windows).suspects, text, candidates_schema),
        id_column: monotonically_increasing_id(),
    }
    materialized, _ = materialize_and_measure(docs.withColumns(new_columns), count("*"))
    matches = _find_benchmark_matches(
        materialized.select(
            col(id_column).alias("row"), inline(named(output)["windows"])
        ),
        windows,
    ).toDF(id_column, matches_column)
    array_fields = (
        coalesce(col(matches_column)[name], array()).alias(name)
        for name in ("item_ids", "spans")
    )
    result = struct(named(output)["n_words"].alias("n_words"), *array_fields)
    return (
        materialized.join(matches, id_column, "left")
        .withColumn(output, result)
        .drop(id_column, matches_column)
    )


def _build_prefilter(windows: DataFrame) -> FingerprintFilter:
    bit_index = shiftrightunsigned("fingerprint", 64 - FILTER_BITS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    word_indices, word_masks = (
        windows.groupBy(shiftright(bit_index, 6))
        .agg(bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitset = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitset[word_indices.to_numpy()] = word_masks.to_numpy()
    return FingerprintFilter(
        [length for (length,) in windows.select("length").distinct().collect()],
        bitset.view(np.uint64),
    )


def _find_benchmark_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each matched ``row`` with a struct of its ``item_ids`` and ``spans``.

    Windows that occur in the same set of items share one item list.
    """
    hash_items = windows.select("hash", "item_id").distinct()
    hash_lookup = hash_items.groupBy("hash").agg(
        bit_xor(xxhash64("item_id")).alias("list"), F.min("item_id").alias("least")
    )
    matched = join_lookup(candidates, hash_lookup, ["hash"])

    window_spec = Window.partitionBy("row", "list").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matched.withColumn(
            "opens", (col("start") > coalesce(prev_max_end, lit(-1))).cast("int")
        )
        .withColumn("number", F.sum("opens").over(window_spec))
        .groupBy("row", "list", "number", col("least").alias("item_id"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row", "list")
        .agg(collect_list(struct("start", "end", "item_id")).alias("spans"))
    )

    representatives = hash_lookup.groupBy("list").agg(F.min("hash").alias("hash"))
    item_lists = (
        join_lookup(hash_items, representatives, ["hash"])
        .groupBy("list")
        .agg(collect_list("item_id").alias("item_ids"))
    )
    # Salt the join to avoid skew: an instruction shared by many items has a long item list and matches many rows.
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = spans.withColumn(
        "salt", pmod(F.hash("row"), lit(_NUM_SALT_BUCKETS))
    ).repartition(num_partitions, "list", "salt")
    replicated = item_lists.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    item_ids, all_spans = (
        flatten(collect_list(name)) for name in ("item_ids", "spans")
    )
    matches = struct(
        sort_array(array_distinct(item_ids)).alias("item_ids"), all_spans.alias("spans")
    )
    return salted.join(replicated, ["list", "salt"]).groupBy("row").agg(matches)


def _summarize_overlap(matches: Column) -> Column:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        covered_words = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(covered_words.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    spans = sort_array(matches["spans"])
    n_hit = aggregate(
        spans, struct(zero.alias("words"), zero.alias("end")), accumulate_coverage
    )["words"]
    fields = {
        "n_words": matches["n_words"],
        "n_hit": n_hit,
        "item_ids": matches["item_ids"],
        "spans": spans,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))
