"""Tests for the positive-unlabelled (PU) classifier: risk, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import pu_learning
from orderlens.llm.quality_classifier import QualityClassifier, estimate_class_prior
from orderlens.llm.queries import quality_scores, read_table
from orderlens.llm.text_features import extract_text_features
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    make_document_rows,
    documents,
    generate_spam,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

TEXTS = [
    generate_spam(n // 5, 80) if n % 5 == 0 else generate_prose(n, 40 + n)
    for n in range(150)
]


def test_risk_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    risk_args = rng.random((9, 3)), rng.random((20, 3)), 0.4
    weights = pu_learning.init_weights(3)
    delta = rng.normal(size=(5, 16)) * 1e-6
    risk_plus, risk_minus = (
        pu_learning.compute_pu_risk(weights + sign * delta, *risk_args)[0]
        for sign in (1, -1)
    )
    directional_derivative = (
        pu_learning.compute_pu_risk(weights, *risk_args)[1] * delta
    ).sum()
    assert (risk_plus - risk_minus) / 2 == pytest.approx(
        directional_derivative, rel=1e-4
    )


def test_negative_class_risk_is_clamped_at_zero():
    weights, ones = np.ones((3, 16)), np.ones((5, 1))
    assert pu_learning.compute_pu_risk(weights, ones, -9 * ones, 0.5)[
        0
    ] == pytest.approx(0, abs=1e-9)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a", "a a", "a"]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.allclose(extract_text_features(pa.array(texts)), unbatched_features)


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    recall_by_class = dict(
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall_by_class[1] >= 0.95 and recall_by_class[0] >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(dir_name, held_out_label):
        is_held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(150)]
        labels = [
            (n, held_out_label if is_held_out[n] else int(n % 5 > 0), 0)
            for n in range(150)
        ]
        return quality_scores(
            spark, write_corpus(tmp_path / dir_name, make_document_rows(TEXTS), labels)
        )

    assert_same_rows(compute_scores("good", 1), compute_scores("bad", 0))


def test_rejects_spam_without_negative_examples_and_scores_edge_case_rows(spark):
    docs = add_duplicate_and_conflicting_columns(
        documents(spark, TEXTS), "features", "score"
    )
    model = QualityClassifier.fit(
        docs, docs.filter("doc_id % 5 IN (1, 2)"), 0.77, max_examples=100
    )
    assert_same_rows(model.keep_good(docs, 0.3), docs.filter("doc_id % 5 > 0"))
    assert model.corpus_scores().count() == 151
    edge_case_scores = dict(
        documents(spark, EDGE_CASE_TEXTS).select("doc_id", model.score()).collect()
    )
    assert all(
        0 <= score <= 1 for score in edge_case_scores.values()
    ) and edge_case_scores[0] == pytest.approx(edge_case_scores[1])


def test_handles_missing_training_data(spark):
    docs = documents(spark, TEXTS[:3])
    labels_df = make_df(spark, LABELS_SCHEMA, [(None, None, None)])
    prior = estimate_class_prior(labels_df)
    assert 0 < prior < 1
    scores_df = QualityClassifier.fit(docs, labels_df, prior).corpus_scores()
    assert_same_rows(scores_df, [(n, 0.5) for n in range(3)])
    assert QualityClassifier.fit(docs.limit(0), docs, prior).corpus_scores().isEmpty()
