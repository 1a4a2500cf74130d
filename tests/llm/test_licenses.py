"""The license notices in this module are synthetic and worded differently from the classifier's training data."""

import re
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, inline, size

from tablewarden.llm import license_texts
from tablewarden.llm.licenses import (
    NEGATION_PATTERN,
    PARAGRAPH_BREAK_PATTERN,
    LicenseClassifier,
    confirmed_families,
    top_family,
)
from tests.llm.texts import make_edge_case_documents, random_prose, words_of
from tests.support import assert_same_rows, explain_plan, collect_rows

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
WORD = r"[^\W_]+"
NOTICES = {
    "Our code may be used under the MIT license, see the file LICENSE.": ["MIT"],
    " * Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this software": [
        "MIT"
    ],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "It is free software under the GNU General Public License as published by the foundation.": [
        "GPL"
    ],
    "THIS LIBRARY COMES UNDER THE GNU LESSER GENERAL PUBLIC LICENSE": ["LGPL"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL"],
    "Photo: A. Nobody, CC BY-SA 3.0": ["CC-BY-SA"],
    "Shared under CC BY 4.0 by its makers.": ["CC-BY"],
    "Licensed to you under CC BY-NC 2.5.": ["CC-BY-NC"],
    "© 2031 Nobody Ltd. All rights reserved.": ["proprietary"],
    "Code: BSD 3-Clause License.\n\nData: dedicated to the public domain under CC0.": [
        "BSD",
        "public-domain",
    ],
    "You may copy this under the GNU General\nPublic License.": ["GPL"],
    "# It comes under the GNU Lesser\r\n# General Public\r\n# License.": ["LGPL"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": ["BSD", "GPL"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": [
        "Apache",
        "MIT",
    ],
    "This code is not licensed under the MIT License.": [],
    "It isn't released under the GNU GPL but under the ISC License.": ["ISC"],
    "The photo is not in the public domain. All rights reserved.": ["proprietary"],
    "Copyright Nobody. All rights reserved.\nUse of it is governed by a BSD-style license.": [
        "BSD"
    ],
    "Our lawyers spent the whole afternoon debating the GNU General Public License and its history.": [],
    "They studied at MIT and later got a fishing license.": [],
    "An Apache helicopter was shown to the general public.": [],
    "Licensed under the Unheard Of License.": [],
    "Mit dem Rad und mit der Bahn.": [],
}


@pytest.fixture(scope="module")
def model(crowded):
    rng = Random(8)
    texts = [
        f"{random_prose(rng, 20)} the {random_prose(rng, 9)} of this"
        for _ in range(200)
    ]
    texts += [
        f"{random_prose(rng, 1)} Released under the MIT License." for _ in range(100)
    ]
    return LicenseClassifier.fit(
        crowded([*enumerate(texts), *make_edge_case_documents()])
    )


@pytest.fixture(scope="module")
def findings(model):
    return model.findings(col("text"))


def test_classifies_unseen_notices_and_rejects_hard_negatives(crowded, findings):
    rng = Random(9)
    rows = [
        (notice, f"{random_prose(rng, 50)}\n\n{notice}\n\n{random_prose(rng, 50)}")
        for notice in NOTICES
    ]
    result_df = crowded(rows, "notice string, text string").select(
        "notice", confirmed_families(findings)
    )
    assert dict(collect_rows(result_df)) == NOTICES


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no folder of licence texts"
)
def test_classifies_full_license_texts(crowded, findings):
    licenses_df = crowded(
        [(file.name, file.read_text()) for file in SYSTEM_LICENSES.iterdir()],
        "name string, text string",
    )
    actual = dict(
        collect_rows(
            licenses_df.select("name", findings.alias("f")).select(
                "name", top_family(col("f"))
            )
        )
    )
    family_overrides = {"CC0": "public-domain", "Artistic": "unknown"}
    assert actual == {
        name: family_overrides.get(stem, stem)
        for name in actual
        for stem in [name.partition("-")[0]]
    }


def reference_findings(model, text):
    def extract_ngrams(words):
        return {*words, *map(" ".join, pairwise(words))}

    def compute_similarity(template, words):
        name_words = words_of(template.name.lower(), WORD)
        ngrams = extract_ngrams(words)
        variants = [
            extract_ngrams(words_of(wording.lower(), WORD))
            for wording in template.wordings
        ]
        is_heading = template.heading and len(words) <= 2 * len(name_words)
        return (extract_ngrams(name_words) <= ngrams) * max(
            [
                is_heading,
                *(len(variant & ngrams) / len(variant) for variant in variants),
            ]
        )

    templates = license_texts.templates()
    for paragraph_idx, paragraph in enumerate(
        regex.split(PARAGRAPH_BREAK_PATTERN, text)
    ):
        words = words_of(regex.sub(NEGATION_PATTERN, " ", paragraph.lower()), WORD)
        exp_logits = np.exp(
            np.sum(
                [
                    model.intercepts,
                    *map(
                        model.weights.get, extract_ngrams(words) & model.weights.keys()
                    ),
                ],
                0,
            )
        )
        similarities = [
            0,
            *(
                max(
                    compute_similarity(template, words)
                    for template in templates[family]
                )
                for family in model.classes[1:]
            ),
        ]
        is_confirmed = np.array(similarities) >= model.least_similarity
        for i, family in list(enumerate(model.classes))[1:]:
            probability = exp_logits[i] / (
                exp_logits[i] + exp_logits[~is_confirmed].sum()
                if is_confirmed[i]
                else exp_logits.sum()
            )
            if probability > 0.5:
                yield paragraph_idx, family, float(probability), float(
                    similarities[i]
                ), bool(is_confirmed[i])


def test_findings_match_reference_implementation_with_reloaded_model(
    table, model, findings, tmp_path
):
    text = "\n\n".join(
        [
            *NOTICES,
            *license_texts.build_negative_examples(),
            *map(Path.read_text, SYSTEM_LICENSES.glob("*")),
        ]
    )
    model.save(tmp_path / "model.json")
    expected = reference_findings(LicenseClassifier.load(tmp_path / "model.json"), text)
    assert_same_rows(table([(text,)], "text string").select(inline(findings)), expected)


def test_reports_paragraph_index_for_notice_at_end_of_long_text(table, findings):
    text = "\n".join(
        [random_prose(Random(1), 20)] * 5000
        + [f"{random_prose(Random(2), 300)} Released under the ISC License."]
    )
    [([finding],)] = collect_rows(table([(text,)], "text string").select(findings))
    assert finding.pop("probability") > 0.8
    assert finding == {
        "paragraph": 5000,
        "family": "ISC",
        "similarity": 1,
        "confirmed": True,
    }


def test_edge_case_documents_have_no_license(crowded, findings):
    result_df = crowded(make_edge_case_documents()).select(
        "doc_id", findings.alias("f")
    )
    expected = [(doc_id, "unknown", 0) for doc_id, _ in make_edge_case_documents()]
    assert_same_rows(
        result_df.select("doc_id", top_family(col("f")), size("f")), expected
    )


def test_top_family_selects_first_confirmed_finding_with_highest_probability(table):
    fields = ("paragraph", "family", "probability", "confirmed")
    finding_rows = [
        (0, "A", 0.99, False),
        (1, "B", 0.6, True),
        (2, "Z", 0.9, True),
        (3, "C", 0.9, True),
    ]
    schema = "f array<struct<paragraph:int,family:string,probability:double,confirmed:boolean>>"
    findings_df = table([([dict(zip(fields, row)) for row in finding_rows],)], schema)
    assert collect_rows(findings_df.select(top_family(col("f")))) == [("Z",)]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, findings):
    plan = explain_plan(
        spark.range(3)
        .select(col("id").cast("string").alias("text"))
        .select(findings.alias("f"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas|Join", plan)
