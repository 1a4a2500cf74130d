from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sequence

from tablewarden.llm.decontamination import (
    BROADCAST_THRESHOLD_BYTES,
    drop_contaminated,
    with_benchmark_overlap,
)
from tests.llm.texts import make_edge_case_documents, random_prose, words_of
from tests.support import assert_same_rows, explain_plan, collect_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    for doc_id, text in rows:
        words = words_of(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"),
    [*((size, BROADCAST_THRESHOLD_BYTES) for size in (10, 13, 3)), (10, 800)],
)
def test_overlaps_match_brute_force(crowded, window, broadcast_bytes):
    rng = Random(3)

    def make_random_text(alphabet, min_words, max_words):
        return rng.choice([" ", ", ", "_\n"]).join(
            rng.choices(alphabet, k=rng.randint(min_words, max_words))
        )

    passage = random_prose(rng, 30, "bb").split()
    items = [
        *((n, make_random_text("ab", 10, 30)) for n in range(12)),
        *((20 + n, make_random_text("cD", n, n)) for n in range(3, 10)),
    ]
    items += [(40, " ".join(passage)), (40, "one"), (41, "z " * 50), (41, "z " * 50)]
    items += [(None, "É\xa0é"), (42, None), (43, "?")]
    texts = [
        make_random_text(alphabet, 0, 60) for alphabet in ["aB", "cd", "abcd"] * 60
    ] + ["z " * 3000, "z " * 9]
    texts += [
        " ".join(["before", *passage[start : start + size]])
        for start in range(21)
        for size in (9, 10, 13)
    ]
    rows = [*enumerate(texts, 100), *make_edge_case_documents()]

    annotated_docs = with_benchmark_overlap(
        crowded(rows),
        crowded(items, ITEMS_SCHEMA),
        window,
        broadcast_bytes=broadcast_bytes,
    )
    actual = annotated_docs.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
    )
    assert_same_rows(actual, brute_force_contamination(rows, items, window))


def test_matches_merge_into_spans_within_document_boundaries(table):
    words = [f"w{i}" for i in range(30)]
    split_rows = [(2, " ".join(words[:6])), (3, " ".join(words[6:12]))]
    docs = table(
        [(1, " ".join(["x", *words[2:27], "y"])), *split_rows],
        "doc_id long, text string",
    ).coalesce(1)
    annotated_docs = with_benchmark_overlap(
        docs, table([("q", " ".join(words))], "item_id string, text string")
    )
    assert collect_rows(annotated_docs.select("overlap.spans")) == [
        ([{"start": 1, "end": 26, "item_id": "q"}],),
        ([],),
        ([],),
    ]
    assert "Exchange" not in explain_plan(annotated_docs)


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 800], ids=["broadcast", "joined"]
)
def test_shared_instruction_yields_one_span_with_single_document_scan(
    spark, table, broadcast_bytes
):
    instruction = random_prose(Random(1), 30)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = table(
        [(item_id, f"{instruction} item{item_id}") for item_id in range(4000)],
        ITEMS_SCHEMA,
    )
    docs = table(
        [(doc_id, f"x {instruction} y") for doc_id in range(500)],
        "doc_id long, text string",
    )
    annotated_docs = with_benchmark_overlap(
        docs.mapInArrow(count_rows, docs.schema), items, broadcast_bytes=broadcast_bytes
    )
    has_all_items = col("overlap.item_ids") == sequence(lit(0), lit(3999)).cast(
        "array<long>"
    )
    actual = collect_rows(
        annotated_docs.select("overlap.n_hit", has_all_items, "overlap.spans")
    )
    assert (
        actual == [(30, True, [{"start": 1, "end": 31, "item_id": 0}])] * 500
        and rows_read.value == 500
    )


@pytest.mark.parametrize(("items", "dropped"), [([(1, "ONE!")], {4}), ([], set())])
def test_drop_contaminated_preserves_clean_rows_and_all_columns(
    crowded, items, dropped
):
    clean_docs = drop_contaminated(
        crowded(make_edge_case_documents()), crowded(items, ITEMS_SCHEMA)
    )
    assert_same_rows(
        clean_docs,
        crowded([row for row in make_edge_case_documents() if row[0] not in dropped]),
    )
