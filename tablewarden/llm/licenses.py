"""Detect licence notices with a paragraph classifier that uses only built-in Spark expressions.

A sparse multinomial logistic regression on word unigrams and bigrams labels each paragraph with a licence family or
``unknown``. Positive examples are augmented standard notices and licence sentences; negative examples are corpus
paragraphs, licence mentions and hard negatives. A temperature and an offset for ``unknown`` are then calibrated on a
holdout set. A prediction is confirmed if the paragraph contains a complete notice of that family: a licence name with
a grant phrase, or most of one of its sentences. Evidence is summed across the paragraphs of a document.
"""

import json
import zlib
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise, product
from pathlib import Path

import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablewarden.functions.columns import nested_literal, named
from tablewarden.llm import license_texts
from tablewarden.llm.sampling import bounded_sample
from tablewarden.plans.checkpoints import materialize

UNKNOWN = "unknown"

# Split paragraphs before a blank line, or after a line that ends a sentence unless the next starts in lowercase.
# Leading comment markers are ignored.
PARAGRAPH_BREAK_PATTERN = (
    r"\n(?:(?=[ \t\r#*/]*+\n)|(?<=[.!?][ \t\r]{0,2}\n)(?![ \t#*/]*+\p{Ll}))"
)
# Matches a negated grant up to the end of its clause, so it can be excluded from n-gram extraction.
NEGATION_PATTERN = (
    r"n(?:['’]t|(?<!\wn)(?:ot|ever|o longer))\s++(?!only)(?:\w++\s++){0,3}?"
    r"(?:under|subject to|governed by|covered by|in the public)\b[^,;]*?(?=[,;]|\.(?!\d)|\bbut\b|$)"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_FINDING_SCHEMA = "struct<paragraph:int,family:string,probability:double,similarity:double,confirmed:boolean>"

# Each notice yields _VARIANTS examples. All but the first apply word dropout at a rate of 1 / _DROP_ONE_IN.
_VARIANTS, _DROP_ONE_IN = 10, 16
_HOLDOUT_MODULUS = 5
# Spark map lookups are linear scans, so the weights are hash-bucketed into many small maps.
_WEIGHT_MAPS = 256
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """Paragraph-level licence classifier.

    ``intercepts`` and each n-gram's ``weights`` hold one value per class. The first class is ``unknown``.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    least_similarity: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        max_paragraphs: int = 2_000,
        min_similarity: float = 0.75,
    ) -> "LicenseClassifier":
        """Train on the built-in notices and at most ``max_paragraphs`` paragraphs of ``docs``, which may be empty."""
        classes = [UNKNOWN, *license_texts.templates()]
        examples = _build_training_examples(
            _sample_corpus_paragraphs(docs, text_column, max_paragraphs),
            classes,
            min_similarity,
        )
        examples = materialize(examples.repartition(1).sortWithinPartitions("draw"))
        is_holdout = pmod("draw", lit(_HOLDOUT_MODULUS)) == 0

        counts = examples.select(explode("grams").alias("gram")).groupBy("gram").count()
        vocabulary = [
            ngram
            for ngram, _ in sorted(counts.collect(), key=lambda row: (-row[1], row[0]))
        ]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features"
        )
        regression = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=40,
        ).fit(vectorizer.transform(examples.filter(~is_holdout)))
        ngram_coefs = zip(vocabulary, regression.coefficientMatrix.toArray().T.tolist())
        weights = {ngram: coefs for ngram, coefs in ngram_coefs if any(coefs)}
        model = cls(
            classes,
            regression.interceptVector.toArray().tolist(),
            weights,
            min_similarity,
        )
        return model._calibrated(examples.filter(is_holdout))

    @classmethod
    def load(cls, path: str | Path) -> "LicenseClassifier":
        return cls(**json.loads(Path(path).read_text()))

    def save(self, path: str | Path) -> None:
        Path(path).write_text(json.dumps(asdict(self)))

    def findings(self, text: Column) -> Column:
        """Classify every paragraph of ``text`` and return a finding for each family with probability above 0.5.

        A finding holds the zero-based ``paragraph`` index, the ``family``, its ``probability``, the ``similarity`` to
        the family's best template, and a ``confirmed`` flag set when the similarity meets the threshold. Confirmed
        families are excluded from each other's softmax, so a dual licence gives two findings. Null or empty text has
        no findings. The result depends only on the row's text; the model is embedded in the plan and needs no shuffle.
        """
        paragraphs = split(
            coalesce(text.cast("string"), lit("")), PARAGRAPH_BREAK_PATTERN
        )
        return flatten(array_compact(transform(paragraphs, self._paragraph_findings)))

    def _paragraph_findings(self, paragraph: Column, index: Column) -> Column:
        def classify(ngrams: Column, logits: Column) -> Column:
            def score_family(logit: Column, family: Column) -> Column:
                similarity = _template_similarity(
                    ngrams, _word_count(paragraph), family["templates"]
                ).alias("similarity")
                odds = exp(logit - array_max(logits)).alias("odds")
                return struct(family["name"].alias("name"), odds, similarity)

            family_scores = zip_with(
                logits, _build_family_templates(self.classes), score_family
            )
            return when(
                array_max(logits) > logits[0], _let(family_scores, select_findings)
            )

        def select_findings(families: Column) -> Column:
            def build_finding(family: Column) -> Column:
                competing_families = F.filter(
                    families,
                    lambda other: (other == family)
                    | ~(is_confirmed(family) & is_confirmed(other)),
                )
                probability = family["odds"] / aggregate(
                    competing_families["odds"],
                    lit(1e-300),
                    lambda acc, odds: acc + odds,
                )
                return struct(
                    index,
                    family["name"],
                    probability,
                    family["similarity"],
                    is_confirmed(family),
                ).cast(_FINDING_SCHEMA)

            candidates = transform(
                F.filter(families, lambda family: family["name"] != UNKNOWN),
                build_finding,
            )
            return F.filter(candidates, lambda finding: finding["probability"] > 0.5)

        def is_confirmed(family: Column) -> Column:
            return family["similarity"] >= self.least_similarity

        return _let(
            _extract_known_ngrams(paragraph),
            lambda ngrams: _let(
                self._logits(ngrams), lambda logits: classify(ngrams, logits)
            ),
        )

    def _logits(self, ngrams: Column) -> Column:
        buckets = [{} for _ in range(_WEIGHT_MAPS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = weights

        def add_weights(logits: Column, ngram: Column) -> Column:
            bucket = get(
                nested_literal(buckets, "array<map<string, array<double>>>"),
                (crc32(ngram) % _WEIGHT_MAPS).cast("int"),
            )
            return zip_with(logits, bucket[ngram], lambda logit, weight: logit + weight)

        return aggregate(
            _filter_known_ngrams(ngrams, self.weights),
            nested_literal(self.intercepts, "array<double>"),
            add_weights,
        )

    def _calibrated(self, examples: DataFrame) -> "LicenseClassifier":
        """Return a copy calibrated with the temperature and offset that minimise log loss on ``examples``."""
        grid = [
            {"temperature": pair[0], "offset": pair[1]}
            for pair in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
        ]
        adjusted_logits = transform(
            "logits",
            lambda logit, i: logit / col("temperature")
            + when(i == 0, col("offset")).otherwise(0),
        )
        losses = (
            examples.select("label", self._logits(col("grams")).alias("logits"))
            .select(
                "*",
                inline(
                    nested_literal(
                        grid, "array<struct<temperature:double,offset:double>>"
                    )
                ),
            )
            .groupBy("temperature", "offset")
            .agg(
                avg(-log(_softmax(adjusted_logits)[col("label")] + 1e-12)).alias("loss")
            )
        )
        temperature, offset, _ = losses.orderBy("loss", "temperature", "offset").first()
        intercepts = [
            value / temperature + (offset if i == 0 else 0)
            for i, value in enumerate(self.intercepts)
        ]
        weights = {
            ngram: [value / temperature for value in coefs]
            for ngram, coefs in self.weights.items()
        }
        return replace(self, intercepts=intercepts, weights=weights)


def confirmed_families(findings: Column) -> Column:
    """Return the distinct confirmed families in ``findings``, sorted alphabetically."""
    return sort_array(array_distinct(_filter_confirmed_findings(findings)["family"]))


def top_family(findings: Column) -> Column:
    """Return the family with the highest total probability across confirmed findings, or ``unknown`` if there are none.

    Ties are broken by earliest paragraph.
    """

    def select_top_family(confirmed: Column) -> Column:
        def build_sort_key(finding: Column) -> Column:
            probabilities = F.filter(
                confirmed, lambda other: other["family"] == finding["family"]
            )["probability"]
            total = aggregate(
                probabilities, lit(0.0), lambda acc, probability: acc + probability
            )
            return struct(
                -total, finding["paragraph"], finding["family"].alias("family")
            )

        def get_first_finding(family: Column) -> Column:
            return F.filter(confirmed, lambda finding: finding["family"] == family)[0]

        return array_min(
            transform(
                transform(array_distinct(confirmed["family"]), get_first_finding),
                build_sort_key,
            )
        )["family"]

    return coalesce(
        _let(_filter_confirmed_findings(findings), select_top_family), lit(UNKNOWN)
    )


def _filter_confirmed_findings(findings: Column) -> Column:
    """Return the confirmed findings, dropping proprietary ones if any licence is granted.

    Many grants open with "All rights reserved", which would otherwise be reported as proprietary.
    """

    def prefer_grants(confirmed: Column) -> Column:
        grants = F.filter(
            confirmed, lambda finding: finding["family"] != license_texts.PROPRIETARY
        )
        return when(size(grants) > 0, grants).otherwise(confirmed)

    return _let(F.filter(findings, lambda finding: finding["confirmed"]), prefer_grants)


def _sample_corpus_paragraphs(
    docs: DataFrame, text_column: str, limit: int
) -> DataFrame:
    """Sample one paragraph from each of at most ``limit`` documents.

    Returns a zero-based index (``number``), the known n-grams (``grams``) and the word count (``words``).
    """
    sample = bounded_sample(
        docs.select(named(text_column).cast("string").alias("text")), limit
    ).dropna()
    paragraphs = split("text", PARAGRAPH_BREAK_PATTERN)
    paragraph = paragraphs[pmod(F.hash("text"), size(paragraphs))]
    columns = (
        monotonically_increasing_id(),
        _extract_known_ngrams(paragraph),
        _word_count(paragraph),
    )
    return materialize(
        sample.coalesce(1).select(*columns).toDF("number", "grams", "words")
    )


def _build_training_examples(
    paragraphs: DataFrame, classes: list[str], min_similarity: float
) -> DataFrame:
    """Build training rows of ``grams``, ``label`` and a pseudorandom hash, ``draw``.

    About half of the notices are combined with a corpus paragraph.
    """
    texts_by_class = {
        UNKNOWN: license_texts.build_negative_examples(),
        **license_texts.build_notice_examples(),
    }
    labelled_texts = [
        {"label": classes.index(name), "text": text}
        for name, texts in texts_by_class.items()
        for text in texts
    ]
    words_after_dropout = F.filter(
        split("text", " "),
        lambda _, i: (col("variant") == 0)
        | (pmod(xxhash64("draw", i), lit(_DROP_ONE_IN)) != 0),
    )
    augmented_examples = (
        paragraphs.sparkSession.range(0, _VARIANTS, numPartitions=1)
        .select(
            col("id").alias("variant"),
            posexplode(
                nested_literal(labelled_texts, "array<struct<label:int,text:string>>")
            ),
        )
        .select("variant", "col.*", xxhash64("pos", "variant").alias("draw"))
        .withColumn("number", pmod(xxhash64("draw"), lit(2 * paragraphs.count() + 1)))
        .join(broadcast(paragraphs), "number", "left")
        .select(
            array_union(
                _extract_known_ngrams(array_join(words_after_dropout, " ")),
                coalesce("grams", array()),
            ),
            "label",
            "draw",
        )
    )
    templates = flatten(_build_family_templates(classes)["templates"])
    is_negative = (
        _template_similarity(col("grams"), col("words"), templates) < min_similarity
    )
    corpus_negatives = paragraphs.filter(is_negative).select(
        "grams", lit(0).alias("label"), xxhash64("number").alias("draw")
    )
    return corpus_negatives.union(augmented_examples)


def _extract_known_ngrams(paragraph: Column) -> Column:
    """Extract the distinct word unigrams and bigrams that also occur in the built-in texts, skipping negated grants."""
    template_texts = (
        (template.name, *template.wordings)
        for templates in license_texts.templates().values()
        for template in templates
    )
    texts = chain(
        license_texts.build_negative_examples(),
        *license_texts.build_notice_examples().values(),
        *template_texts,
    )
    vocabulary = sorted({ngram for text in texts for ngram in _extract_ngrams(text)})

    def build_ngrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(
            words, next_words, lambda first, second: concat(first, lit(" "), second)
        )
        return array_distinct(_filter_known_ngrams(concat(words, bigrams), vocabulary))

    return _let(
        regexp_extract_all(
            regexp_replace(lower(paragraph), NEGATION_PATTERN, " "),
            lit(_WORD_PATTERN),
            0,
        ),
        build_ngrams,
    )


def _word_count(paragraph: Column) -> Column:
    return regexp_count(paragraph, lit(_WORD_PATTERN))


def _filter_known_ngrams(ngrams: Column, vocabulary: Iterable[str]) -> Column:
    """Filter ``ngrams`` to those in ``vocabulary`` using a hash set lookup.

    Words contain no quotes, so they are safe to interpolate into SQL.
    """
    in_list = "', '".join(vocabulary)
    return call_function("filter", ngrams, expr(f"gram -> gram IN ('{in_list}')"))


def _extract_ngrams(text: str) -> list[str]:
    words = regex.findall(_WORD_PATTERN, text.lower())
    return sorted({*words, *map(" ".join, pairwise(words))})


def _build_family_templates(classes: list[str]) -> Column:
    """Build an array literal with each class's ``name`` and its ``templates`` as n-grams."""

    def encode_template(template: license_texts.LicenseTemplate) -> dict:
        # A heading may have up to twice as many words as the name, to allow for extras such as a version and a date.
        max_heading_words = (
            2 * len(regex.findall(_WORD_PATTERN, template.name))
            if template.heading
            else -1
        )
        wordings = list(map(_extract_ngrams, template.wordings))
        return {
            "name": _extract_ngrams(template.name),
            "wordings": wordings,
            "heading_words": max_heading_words,
        }

    templates = license_texts.templates()
    families = [
        {"name": name, "templates": list(map(encode_template, templates.get(name, [])))}
        for name in classes
    ]
    template_schema = "struct<name: array<string>, wordings: array<array<string>>, heading_words: int>"
    return nested_literal(
        families, f"array<struct<name: string, templates: array<{template_schema}>>>"
    )


def _template_similarity(
    ngrams: Column, word_count: Column, templates: Column
) -> Column:
    """Return the best score among templates whose full name appears in ``ngrams``, or 0 if there are none.

    The score is the highest fraction of any wording's n-grams found in ``ngrams``, or 1 for a heading match.
    """

    def compute_containment(wording: Column) -> Column:
        return size(array_intersect(wording, ngrams)) / size(wording)

    def score_template(template: Column) -> Column:
        max_containment = array_max(
            transform(template["wordings"], compute_containment)
        )
        return when(word_count <= template["heading_words"], 1.0).otherwise(
            max_containment
        )

    candidates = F.filter(
        templates,
        lambda template: forall(
            template["name"], lambda ngram: array_contains(ngrams, ngram)
        ),
    )
    return coalesce(array_max(transform(candidates, score_template)), lit(0.0))


def _softmax(logits: Column) -> Column:
    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return _let(
            total, lambda denominator: transform(exp_logits, lambda x: x / denominator)
        )

    def compute_shifted_exp(values: Column) -> Column:
        return _let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _let(_let(logits, compute_shifted_exp), normalize)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced multiple times."""
    return transform(array(value), func)[0]
