from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tablewarden.llm.quality import (
    QUALITY_THRESHOLD,
    QualityClassifier,
    compute_term_weights,
)
from tests.llm.texts import make_edge_case_documents, random_prose
from tests.support import collect_rows

EXAMPLES_SCHEMA = "text string, quality int"


def make_labelled_examples(seed, count):
    """Generate clean prose (label 1) and prose corrupted in one of three ways (label 0)."""
    rng, rows = Random(seed), []
    for _ in range(count):
        words = random_prose(
            rng, rng.randint(30, 300), rng.choice(["aa", "bb"])
        ).split()
        corrupted = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[:8] for _ in range(20)),
        ]
        rows.append(
            (" ".join(words), 1) if rng.random() < 0.6 else (rng.choice(corrupted), 0)
        )
    return rows


@pytest.fixture(scope="module")
def model(crowded):
    edge_cases = [(None, 1), ("", 0), ("no label", None), ("other label", 7)]
    return QualityClassifier.fit(
        crowded(make_labelled_examples(1, 500) + edge_cases, EXAMPLES_SCHEMA),
        max_examples=300,
    )


def test_classifies_unseen_texts_with_bounded_training_sample(model):
    texts, labels = zip(*make_labelled_examples(2, 300))
    assert (
        np.mean(
            (model.score_texts(pa.array(texts)).to_numpy() >= QUALITY_THRESHOLD)
            == labels
        )
        >= 0.98
    )
    assert 290 <= len(model.examples) <= 300


def test_scores_match_brute_force_knn(model):
    rng = Random(3)
    texts = pa.array(
        [
            random_prose(rng, 100) + " | ".join(random_prose(rng, length).split())
            for length in range(1, 200)
        ]
    )
    expected = []
    for vector in compute_term_weights(texts).astype(float) @ model.projection:
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-model.neighbours :]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    assert any(0.1 < score < 0.9 for score in expected)
    assert model.score_texts(texts).to_pylist() == pytest.approx(expected, abs=1e-4)


def test_vote_includes_ties_and_ignores_negative_similarities():
    examples = np.array([[1, 0]] * 4 + [[0.6, 0.8]], np.float32)
    model = QualityClassifier(
        np.eye(2), examples, np.array([1, 0, 0, 0, 1]), neighbours=2
    )
    assert model.vote(np.array([[1, 0], [-1, 0]], np.float32)).tolist() == [0.25, 0.4]


def test_scores_edge_case_documents(crowded, model):
    rows = collect_rows(
        crowded(make_edge_case_documents()).select("doc_id", model.score(col("text")))
    )
    scores = dict(rows)
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[0] == scores[1] == scores[2] == 0
    assert min(scores[doc_id] for doc_id in (8, 9, None, -5)) >= QUALITY_THRESHOLD


def test_end_of_long_text_affects_score(model):
    rng = Random(4)
    prefix = random_prose(rng, 300)
    scores = model.score_texts(
        pa.array([prefix, prefix + " | ".join(random_prose(rng, 3000).split())])
    ).to_pylist()
    assert scores[0] >= QUALITY_THRESHOLD > scores[1]


@pytest.mark.parametrize(("examples", "score"), [([], 1), ([("some text", 0)], 0)])
def test_fit_with_zero_or_one_example(crowded, examples, score):
    model = QualityClassifier.fit(crowded(examples, EXAMPLES_SCHEMA))
    assert model.score_texts(pa.array(["any text", None])).to_pylist() == [score, 0]
