import pickle
import weakref
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
import tokenizers

from tablewarden.llm import encoders
from tablewarden.llm.encoders import (
    ByteLevelEncoder,
    SentencePieceEncoder,
    tokenizer_file,
)
from tablewarden.llm.jobs import BYTE_LEVEL_FILE, PIECE_FILE
from tablewarden.llm.words import TokenizedTexts
from tests.llm.texts import SYLLABLES, make_tokenizer_fuzz_texts, random_prose

TEXTS = [
    *make_tokenizer_fuzz_texts(Random(1), 20_000),
    *(random_prose(Random(2), 300, language) for language in SYLLABLES),
    "a" * 5000,
]


def encode_in_batches(encoder, texts, batch=3000):
    results = (
        encoder.encode(pa.array(texts[start : start + batch]))
        for start in range(0, len(texts), batch)
    )
    return [
        ids[start:end].tolist()
        for ids, offsets in results
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("plain_specials", [True, False])
def test_byte_level_ids_match_reference_tokenizer(plain_specials):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_file(BYTE_LEVEL_FILE))
    )
    reference_tokenizer.encode_special_tokens = plain_specials
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS
    ]
    assert (
        encode_in_batches(
            ByteLevelEncoder(tokenizer_file(BYTE_LEVEL_FILE), plain_specials), TEXTS
        )
        == expected
    )


def test_sentencepiece_ids_match_reference_tokenizer(piece_library):
    texts = list(filter(None, TEXTS))
    actual = encode_in_batches(
        SentencePieceEncoder(tokenizer_file(PIECE_FILE)), [f" {text}" for text in texts]
    )
    assert actual == piece_library.encode(texts, num_threads=1)


def test_full_cache_and_hash_collisions_do_not_change_ids(byte_library, monkeypatch):
    monkeypatch.setattr(encoders, "MEMORY_BYTES", 20_000)
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: words.lengths.astype("uint64")
    )
    expected = [
        byte_library.encode(text, add_special_tokens=False).ids for text in TEXTS[:2000]
    ]
    assert (
        encode_in_batches(
            ByteLevelEncoder(tokenizer_file(BYTE_LEVEL_FILE)), TEXTS[:2000], batch=50
        )
        == expected
    )


def test_encoder_is_freed_when_last_reference_is_deleted():
    encoder = SentencePieceEncoder(tokenizer_file(PIECE_FILE))
    encode_in_batches(encoder, TEXTS[:50])
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_texts_round_trip_and_nulls_decode_to_empty_bytes():
    encoder = ByteLevelEncoder(tokenizer_file(BYTE_LEVEL_FILE))
    for texts in ([], [None], [None, *TEXTS, None]):
        decoded = encoder.decode(*encoder.encode(pa.array(texts, pa.string())))
        assert decoded.to_pylist() == [(text or "").encode() for text in texts]
    assert len(pickle.dumps(encoder)) < len(encoder.content) + 1000


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="leaves its text unchanged"):
        ByteLevelEncoder(tokenizer_file("word_bpe_49k.json"))
