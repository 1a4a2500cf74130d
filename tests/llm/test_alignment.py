import hashlib
import re
from collections import Counter
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql.functions import col

from tablewarden.llm import jobs
from tablewarden.llm.alignment import TokenizerAligner, with_link_scores
from tablewarden.llm.encoders import (
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from tests.llm.texts import (
    SYLLABLES,
    make_tokenizer_fuzz_texts,
    make_edge_case_documents,
    random_prose,
)
from tests.support import assert_same_rows, query_rows, collect_rows


@pytest.fixture(scope="module")
def aligner():
    byte_level_path, piece_path = map(
        tokenizer_file, (jobs.BYTE_LEVEL_FILE, jobs.PIECE_FILE)
    )
    return TokenizerAligner(
        ByteLevelEncoder(byte_level_path), SentencePieceEncoder(piece_path)
    )


@pytest.fixture(scope="module")
def tokens_of(byte_library, piece_library):
    """Return a function that encodes a full text with both reference tokenizers, mapping end offsets to token IDs."""

    def tokenize(text):
        if not text or "▁" in text:
            return {}, {}
        encoding = byte_library.encode(f" {text}")
        piece_ids = piece_library.encode(text)
        pieces = map(piece_library.id_to_piece, piece_ids)
        byte_lengths = [
            (
                1
                if re.fullmatch("<0x..>", piece)
                else len(piece.replace("▁", " ").encode())
            )
            for piece in pieces
        ]
        return dict(zip(accumulate(map(len, encoding.tokens)), encoding.ids)), dict(
            zip(accumulate(byte_lengths), piece_ids)
        )

    return tokenize


def align_groups(tokens_a, tokens_b):
    groups = [([], [])]
    for end in sorted(tokens_a | tokens_b):
        for group_ids, tokens in zip(groups[-1], (tokens_a, tokens_b)):
            group_ids += [tokens[end]] if end in tokens else []
        if end in tokens_a and end in tokens_b:
            groups.append(([], []))
    return groups[:-1]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_scores(documents):
    """Compute the expected ``(n_links, n_best, count_sum)`` for each document from its alignment groups."""
    links_per_doc = [Counter() for _ in documents]
    for links, groups in zip(links_per_doc, documents):
        for ids_a, ids_b in groups:
            for (id_a, count_a), (id_b, count_b) in product(
                Counter(ids_a).items(), Counter(ids_b).items()
            ):
                links[id_a, id_b] += count_a * count_b
    doc_freq = Counter(pair for links in links_per_doc for pair in links)
    max_doc_freq = {
        id_a: count for (id_a, _), count in reversed(doc_freq.most_common())
    }
    return [
        (
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
        )
        for links in links_per_doc
    ]


def test_ids_groups_and_overlaps_match_bytewise_reference(table, aligner, tokens_of):
    texts = [
        None,
        *make_tokenizer_fuzz_texts(Random(1), 500),
        *(random_prose(Random(2), 20, language) for language in SYLLABLES),
    ]
    aligned = table([(text,) for text in texts], "text string").select(
        "text", aligner.align(col("text"))
    )
    for text, actual in collect_rows(aligned):
        tokens_a, tokens_b = tokens_of(text)
        token_positions = (
            tuple(
                sum(end <= offset for end in tokens) for tokens in (tokens_a, tokens_b)
            )
            for offset in range(max(tokens_a, default=0))
        )
        assert [tuple(overlap.values()) for overlap in actual["overlaps"]] == [
            (*positions, size) for positions, size in Counter(token_positions).items()
        ]
        assert (actual["ids_a"], actual["ids_b"]) == (
            list(tokens_a.values()),
            list(tokens_b.values()),
        )
        assert (actual["groups"], actual["n_groups"]) == (
            format_groups(align_groups(tokens_a, tokens_b)),
            len(align_groups(tokens_a, tokens_b)),
        )


def test_link_scores_match_reference_on_edge_cases(
    crowded, aligner, tokens_of, both_plans
):
    rows = [
        *make_edge_case_documents(),
        *enumerate(make_tokenizer_fuzz_texts(Random(3), 200), 100),
        *[(500, "the")] * 2000,
    ]
    docs = crowded(rows)
    scored = with_link_scores(
        docs.withColumn("links", aligner.align(col("text"), "links")["links"])
    )
    expected = reference_scores([align_groups(*tokens_of(text)) for _, text in rows])
    assert scored.columns == [*docs.columns, "n_links", "n_best", "count_sum"]
    assert_same_rows(
        scored.select("doc_id", *scored.columns[-3:]),
        [(doc_id, *scores) for (doc_id, _), scores in zip(rows, expected)],
    )


def test_texts_without_tokens_get_zero_counts_and_empty_digest(spark, table, tmp_path):
    docs = table([(1, None), (2, ""), (3, "a▁b")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.tokenizer_alignment(spark, str(tmp_path)),
        [(doc_id, *[0] * 6, "") for doc_id in (1, 2, 3)],
    )


def test_alignment_job_matches_reference_on_sample_data(spark, test_data, tokens_of):
    input_dir = str(test_data / "sf0.001")
    tokens_by_doc = {
        doc_id: tokens_of(text)
        for doc_id, text in query_rows(input_dir, "SELECT doc_id, text FROM documents")
    }
    alignments = [
        align_groups(*tokenizations) for tokenizations in tokens_by_doc.values()
    ]
    expected = [
        (
            doc_id,
            len(tokens_a),
            len(tokens_b),
            len(groups),
            *scores,
            hashlib.sha256(format_groups(groups).encode()).hexdigest(),
        )
        for (doc_id, (tokens_a, tokens_b)), groups, scores in zip(
            tokens_by_doc.items(), alignments, reference_scores(alignments)
        )
    ]
    assert_same_rows(jobs.tokenizer_alignment(spark, input_dir), expected)
