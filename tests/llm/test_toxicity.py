"""Tests for the toxicity classifier's held-out performance and its individual components."""

from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rxfield.llm.queries import toxicity_scores
from rxfield.llm.toxicity.boosting import fit_isotonic, fit_trees
from rxfield.llm.toxicity.classifier import drop_toxic, train
from rxfield.llm.toxicity.features import FEATURE_NAMES, text_features
from rxfield.llm.toxicity.lexicon import GRADE_THRESHOLDS, Lexicon, count_stems
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import create_df, to_pandas


def test_held_out_recall_and_false_positive_rate(spark, typical):
    labels_pdf = pd.read_parquet(f"{typical}/labels.parquet")
    scores_pdf = to_pandas(toxicity_scores(spark, typical))
    test_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf, on="doc_id")

    assert scores_pdf.score.between(0, 1).all()
    assert test_pdf[test_pdf.toxic == 1].predicted.mean() >= 0.6
    assert test_pdf[test_pdf.toxic == 0].predicted.mean() <= 0.03


def test_learned_stem_detects_unseen_and_obfuscated_variants(spark, odd_docs):
    # The synthetic insults in this test share the prefix "grumb".
    def make_text(n: int) -> str:
        return generate_text(n, 60) + (
            f" grumb{'aeiou'[n % 5]}x grumbly grumbs" if n % 4 == 0 else ""
        )

    docs_df = create_df(
        spark, [(n, make_text(n), None) for n in range(200)], DOCUMENT_SCHEMA
    )
    labels = [*((n, int(n % 4 == 0)) for n in range(200)), (None, 1), (1, None), (4, 1)]
    model = train(
        docs_df, create_df(spark, labels, "doc_id BIGINT, toxic INT"), max_examples=150
    )

    unseen_texts = [
        f"{generate_text(900, 60)} {words}"
        for words in ("Grumbot, GRUMBAZ grumb0t!", "good day")
    ]
    assert list(model.probabilities(pa.array(unseen_texts)) > 0.5) == [True, False]
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()


def test_collects_exactly_the_stems_meeting_a_grade_threshold(spark):
    # Synthetic nine-letter insults, each with six unique stems.
    prefixes = islice(product(ascii_lowercase, repeat=4), 9_000)
    insults = ["".join(prefix) + "grumb" for prefix in prefixes]
    toxic_text = " ".join(insults * 4 + ["weak"] * 4)
    clean_text = "good " * 72_000 + "weak"
    rows = [
        (text, label, fold)
        for label, text in enumerate([clean_text, toxic_text])
        for fold in range(5)
    ]
    examples_df = create_df(spark, rows, "text STRING, toxic INT, fold INT")

    counts = count_stems(examples_df)

    assert counts.lexicon().grade(pa.array(insults)).any(axis=0).all()
    assert len(counts.stems) == 6 * len(insults)
    assert len(count_stems(examples_df.limit(0)).stems) == 0


def test_extracts_features_from_synthetic_insult():
    lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros((len(GRADE_THRESHOLDS), 0), bool)
    )
    insult_vector, empty_text_vector = text_features(
        pa.array(["You are an 1d10t, STUPID!!", ""]), lexicon
    )
    features = dict(zip(FEATURE_NAMES, insult_vector, strict=True))

    assert features["insult_density"] == features["exclamation_rate"] == 2 / 5
    assert features["obfuscated_hit_rate"] == features["shouted_word_rate"] == 1 / 5
    assert features["second_person_proximity"] == 1 / 3
    assert features["capital_share"] == 7 / 26
    assert not empty_text_vector.any()


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(3_000, 4))
    labels = ((features[:, 0] > 0.5) & (features[:, 1] < 0.4)).astype(int)
    margins = fit_trees(features[:2_000], labels[:2_000]).margins(features[2_000:])
    assert np.mean((margins > 0) == labels[2_000:]) > 0.97


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(1)
    margins = np.sort(rng.normal(size=40))
    labels = (rng.normal(size=40) < margins).astype(int)
    expected = [
        max(min(labels[a:b].mean() for b in range(i + 1, 41)) for a in range(i + 1))
        for i in range(40)
    ]
    assert np.interp(margins, *fit_isotonic(margins, labels)) == pytest.approx(expected)
