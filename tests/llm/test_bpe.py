from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tablewarden.llm.bpe import Tokenizer, decode, encode, round_trip
from tests.llm.texts import SYLLABLES, make_edge_case_documents, random_prose
from tests.support import assert_same_rows, collect_rows


def build_tiktoken_encoder(tokenizer):
    ranks = {
        token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "own", pat_str=tokenizer.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_tiktoken_encoder(tokenizer)


def test_token_ids_match_tiktoken(tokenizer, expected_ids):
    rng = Random(4)
    texts = [random_prose(rng, 300, language) for language in SYLLABLES]
    texts += [
        "It's they'RE  12345.6\r\n\r\n  x \t",
        "<|endoftext|>",
        " " * 999,
        "ab" * 2000,
        "!" * 1001,
        "🙂" * 50,
    ]
    texts += [
        f"a{chr(codepoint)} {chr(codepoint) * 2}1"
        for codepoint in range(0x3100)
        if chr(codepoint).isprintable() or codepoint < 0x100
    ]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("aab ", max_size=30), min_size=1, max_size=8),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(merged_tokens, texts):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    tokenizer = Tokenizer({token: rank for rank, token in enumerate(tokens)})
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(tokenizer), texts)
    )


def test_edge_case_texts_round_trip(crowded, tokenizer, expected_ids):
    docs = crowded(make_edge_case_documents())
    text_col = col("text")
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        docs.select("doc_id", round_trip(text_col, tokenizer).alias("c")).select(
            "doc_id", "c.*"
        ),
        expected,
    )
    encoded = docs.select("doc_id", encode(text_col, tokenizer).alias("ids"))
    assert_same_rows(
        encoded.withColumn("decoded", decode(col("ids"), tokenizer)), expected
    )


def test_out_of_vocabulary_ids_decode_to_null(table, tokenizer, expected_ids):
    id_lists = [
        None,
        [],
        [None],
        [-1],
        [*expected_ids("ok"), tokenizer.size],
        expected_ids("ok"),
    ]
    decoded = (
        table([(ids,) for ids in id_lists], "ids array<int>")
        .coalesce(1)
        .select(decode(col("ids"), tokenizer))
    )
    assert collect_rows(decoded) == [
        (b"",),
        (b"",),
        (None,),
        (None,),
        (None,),
        (b"ok",),
    ]
