"""Tests for the toxicity, language and licence classifiers on labelled synthetic text. The insults are invented."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import size

from gridform.llm.language_id import LanguageIdentifier
from gridform.llm.licences import LicenceScanner, confirmed_families
from gridform.llm.linear import SparseMatrix
from gridform.llm.sampling import SampleLimit
from gridform.llm.toxicity import NonNegativeRisk, ToxicityModel
from tests.llm.made_up import documents, edge_case_rows, prose

ALPHABETS = {"en": "etaoinshrd", "de": "enischäüßg", "fr": "eauxéèçoin"}


def make_comment(seed: int) -> str:
    """Generate a comment. If ``seed`` is a multiple of 7, every twentieth word is an insult."""
    rng = random.Random(seed)
    words = prose(seed, 40 + seed % 200).split()
    if seed % 7 == 0:
        words[::20] = rng.choices(
            ["Zubwug", "zubwuggy", "klymp", "VYXX!"], k=len(words[::20])
        )
    return " ".join(words)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, prose(n, 20), "rare" if n < 5 else "common") for n in range(600)]
    rows += [
        (0, "x" * 9_000, "rare"),
        (0, prose(0, 20), "rare"),
        (1, None, "rare"),
        (2, "a", None),
    ]
    labelled = documents(spark, rows).withColumnRenamed("lang", "label")
    texts, labels = SampleLimit(rows=40, text_bytes=10_000).draw(labelled)
    assert Counter(labels) == {"rare": 5, "common": 20}
    assert SampleLimit(40, 10_000).draw(labelled.repartition(4)) == (texts, labels)
    assert sum(map(len, SampleLimit(40, 1_000).draw(labelled)[0].to_pylist())) <= 1_000


def test_toxicity_model_learns_without_negative_labels(spark):
    unlabelled = documents(
        spark, [(n, make_comment(n)) for n in range(700)], clashing=True
    )
    model = ToxicityModel.fit(
        unlabelled.filter("doc_id % 14 = 0"), unlabelled, prior=1 / 7
    )
    holdout = documents(
        spark,
        [(n, make_comment(n)) for n in range(700, 1_000)] + edge_case_rows(),
        True,
    )
    scores = holdout.select("doc_id", model.score("text")).collect()
    assert len(scores) == 315 and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.7} == set(
        range(700, 1_000, 7)
    )


def test_negative_risk_reverses_gradient():
    # The first feature occurs only in the positive example, so a high weight on it is overfitting.
    positives = SparseMatrix(np.array([0, 0]), np.array([0, 1]), np.ones(2), (1, 2))
    unlabelled = SparseMatrix(np.array([0]), np.array([1]), np.ones(1), (1, 2))
    risk = NonNegativeRisk(positives, unlabelled, prior=0.3)
    assert (
        risk.gradient(np.array([0.0, 0.0]))[0]
        < 0
        < risk.gradient(np.array([4.0, -3.0]))[0]
    )


def test_toxicity_score_falls_back_to_prior_without_training_examples(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, edge_case_rows()[:5])
    for positives, unlabelled in (
        (empty_df, docs),
        (docs, empty_df),
        (empty_df, empty_df),
    ):
        score = ToxicityModel.fit(positives, unlabelled, prior=0.2).score("text")
        assert [row[0] for row in docs.select(score).collect()] == pytest.approx(
            [0.2] * 5
        )
    assert empty_df.select(score).isEmpty()


def test_identifies_known_languages_and_rejects_unknown_ones(spark):
    def make_labelled_rows(doc_ids: range) -> list[tuple]:
        return [
            (n, prose(n, 60, ALPHABETS[lang]), lang)
            for n in doc_ids
            for lang in ALPHABETS
        ]

    model = LanguageIdentifier.fit(
        documents(spark, make_labelled_rows(range(60)) + edge_case_rows()[:5], True)
    )
    unknown_lang = [(50, prose(0, 30, "абвгдежзик"))]
    mixed_lang = [(51, prose(0, 300) + " " + prose(0, 3_000, ALPHABETS["fr"]), "fr")]
    docs = documents(
        spark,
        make_labelled_rows(range(100, 140))
        + mixed_lang
        + unknown_lang
        + edge_case_rows(),
        True,
    )
    rows = docs.select("doc_id", "lang", model.predict("text")).collect()
    assert all(
        prediction.lang == lang and not prediction.rejected
        for _, lang, prediction in rows[:121]
    )
    assert rows[121][2].rejected and rows[121][2].lang in ALPHABETS
    for doc_id, _, prediction in rows[122:]:
        if doc_id in (1, 2, 3, -(2**63)):
            assert prediction == ("und", 0, True)
        else:
            assert prediction.lang in ALPHABETS and 1 / 3 <= prediction.score <= 1


def test_model_with_at_most_one_language_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "word", "en"), (2, "123", "en")])
    for training_docs, expected in (
        (docs.limit(0), ("und", 0, False)),
        (docs, ("en", 1, False)),
    ):
        prediction = LanguageIdentifier.fit(training_docs).predict("text")
        assert [row[0] for row in docs.select(prediction).collect()] == [
            expected,
            ("und", 0, True),
        ]
    assert docs.limit(0).select(prediction).isEmpty()


@pytest.fixture(scope="module")
def scanner(spark) -> LicenceScanner:
    rows = [
        (n, f"{prose(n, 30)} of the {prose(n, 9)}.\nAll rights reserved.")
        for n in range(50)
    ]
    return LicenceScanner.fit(documents(spark, rows + edge_case_rows(), clashing=True))


def test_classifies_licence_notices_that_differ_from_templates(spark, scanner):
    cases = {
        "Copyright 2020 Nobody. All rights reserved. Licensed under the MIT license": [
            "MIT",
            "proprietary",
        ],
        "share\n * it under the terms of the GNU Lesser General Public\n * License": [
            "LGPL"
        ],
        "This page is licensed under the GNU General Public License (version 3).": [
            "GPL"
        ],
        "PHOTOS PUBLISHED UNDER CC BY-NC 4.0": ["CC-BY-NC"],
        "Text is released under CC BY-SA 3.0.": ["CC-BY-SA"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
        "Licensed under the Zebra Community License.": [],
        "They studied at MIT, and the general public was not told.": [],
    }
    docs = documents(spark, enumerate(cases)).withColumn(
        "notices", scanner.notices("text")
    )
    rows = docs.select(
        "text", confirmed_families("notices"), "notices.family"
    ).collect()
    assert {text: families for text, families, _ in rows} == cases
    assert [row.family for row in rows[-2:]] == [["unknown"], []]


def test_locates_licence_notice_at_end_of_long_text(spark, scanner):
    notice = "Released under the MIT License."
    prefix = f"é {edge_case_rows()[-1][1]}.\r\n"
    docs = documents(spark, [*edge_case_rows(), (99, prefix + notice)], clashing=True)
    scanned = docs.select("doc_id", scanner.notices("text").alias("n"))
    [matched_row] = scanned.filter(size("n") > 0).collect()
    [span] = matched_row.n
    assert (matched_row.doc_id, span.family, span.similarity) == (99, "MIT", 1)
    assert (span.start_byte, span.n_bytes) == (len(prefix.encode()), len(notice))


def test_licence_scanner_fits_on_templates_alone(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "All rights reserved.")])
    notices = LicenceScanner.fit(empty_df).notices("text")
    assert docs.select(notices.family).first()[0] == ["proprietary"]
    assert empty_df.select(notices).isEmpty()
