import math
import re
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewarden.llm.language import LanguageIdentifier, is_reliable, make_codewords
from tests.llm.texts import SYLLABLES, make_edge_case_documents, random_prose
from tests.support import collect_rows

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(crowded):
    rng = Random(5)
    rows = [
        (random_prose(rng, 80, language), language)
        for language in [*SYLLABLES, *["aa"] * 10]
        for _ in range(15)
    ]
    edge_cases = [rows[0], (None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return LanguageIdentifier.fit(crowded(rows + edge_cases, EXAMPLES_SCHEMA))


@pytest.mark.parametrize(("words", "accuracy"), [(2, 0.95), (50, 1)])
def test_identifies_language_of_unseen_texts(model, words, accuracy):
    rng, languages = Random(6), [*SYLLABLES] * 50
    predictions = model.identify_texts(
        pa.array([random_prose(rng, words, language).upper() for language in languages])
    )
    assert np.mean(np.array(predictions.field("language")) == languages) >= accuracy
    assert model.languages == sorted(SYLLABLES)


def reference_scores(model, text):
    """Compute each language's score with explicit loops over n-grams and codeword bits."""
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [
        data[start : start + size]
        for start in range(len(data))
        for size in (1, 2, 3, 4)
    ]
    buckets = [
        int.from_bytes(ngram, "little") * 2654435761 % 2**32 * len(model.weights) >> 32
        for ngram in ngrams
    ]
    margins = [
        sum(float(bit_weights[bucket]) for bucket in buckets) / math.sqrt(len(data))
        for bit_weights in model.weights.T
    ]
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, weight, margin in zip(codeword, weights, margins)
        )
        for codeword, weights in zip(model.codewords, model.reliability)
    ]
    likelihoods = [math.exp(-2 * loss) for loss in losses]
    return {
        language: likelihood / sum(likelihoods)
        for language, likelihood in zip(model.languages, likelihoods)
    }


def test_predictions_match_reference_implementation(table, model):
    rng = Random(9)
    texts = [
        " 1, ".join(
            random_prose(rng, 2, language)
            for language in rng.choices([*SYLLABLES], k=2)
        )
        for _ in range(200)
    ]
    for text, prediction in collect_rows(
        table(zip(texts), "text string").select("text", model.identify(col("text")))
    ):
        scores = reference_scores(model, text)
        (*_, runner_up, best), language = sorted(scores.values()), max(
            scores, key=scores.get
        )
        assert (prediction["language"], prediction["ambiguous"]) == (
            language,
            best - runner_up < model.least_lead,
        )
        assert prediction["score"] == pytest.approx(best, abs=1e-5)


def test_handles_edge_case_documents(crowded, model):
    result_df = (
        crowded(make_edge_case_documents())
        .select("doc_id", model.identify(col("text")).alias("f"))
        .select("doc_id", "f.*")
    )
    rows = collect_rows(result_df)
    by_id = {row[0]: row[1:] for row in rows}
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row[2] <= 1 for row in rows
    )
    assert [by_id[doc_id] for doc_id in range(4)] == [("und", 0, False, 0)] * 4
    assert (
        by_id[7][:3] == ("aa", 1, False)
        and by_id[8] == by_id[9]
        and by_id[5][0] in SYLLABLES
    )


def test_prediction_uses_full_text_and_is_independent_of_batching(model):
    rng = Random(7)
    texts = ["é", random_prose(rng, 500, "bb") + random_prose(rng, 5000, "cc"), "ka"]
    batch_predictions = model.identify_texts(pa.array(texts)).to_pylist()
    assert batch_predictions[1]["language"] == "cc"
    assert batch_predictions == [
        pytest.approx(model.identify_texts(pa.array([text]))[0].as_py())
        for text in texts
    ]


def test_prediction_for_unknown_language_is_unreliable(table, model):
    texts = [
        random_prose(Random(8), 30, "dd"),
        "αβγ δεζηθ ικλ μνξοπ ρστυ " * 20,
        "12",
        None,
    ]
    result_df = table([(text,) for text in texts], "text string").select(
        is_reliable(model.identify(col("text")))
    )
    assert collect_rows(result_df) == [(True,), (False,), (False,), (False,)]


def test_decode_corrects_bit_errors(model):
    margins = 4.0 * model.codewords
    margins[:, :4] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(SYLLABLES)))


def test_decode_downweights_unreliable_bits(model):
    codewords = np.array([[1, 1], [-1, -1]])
    weighted_model = replace(
        model, codewords=codewords, reliability=np.array([[0.9, 0.1]] * 2)
    )
    assert weighted_model.decode(np.array([[1.0, -3.0]])).argmax() == 0


def test_tie_is_ambiguous_and_resolves_to_first_language(model):
    zeroed_model = replace(
        model, weights=0 * model.weights, reliability=0 * model.reliability
    )
    [prediction] = zeroed_model.identify_texts(pa.array(["ka"])).to_pylist()
    assert prediction == {
        "language": "aa",
        "score": 1 / 6,
        "ambiguous": True,
        "familiarity": 0,
    }


@pytest.mark.parametrize(
    ("classes", "distance"), [(2, 1), (4, 4), (5, 8), (6, 10), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(classes, distance):
    codewords = make_codewords(classes)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(classes, 1)
    ].min() >= distance


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0, False)), ([("kalo", "aa")], ("aa", 1, False))],
)
def test_fit_with_zero_or_one_language(crowded, examples, expected):
    predictions = LanguageIdentifier.fit(
        crowded(examples, EXAMPLES_SCHEMA)
    ).identify_texts(pa.array(["text"]))
    assert tuple(predictions[0].as_py().values())[:3] == expected
