"""Text quality classifier trained with positive-unlabelled (PU) learning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import pu_learning
from orderlens.llm.averaging import train_averaged_epoch
from orderlens.llm.batches import make_batched_udf, matrix_to_list_array
from orderlens.llm.text_features import N_FEATURES, extract_text_features
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

_WARM_UP_STEPS = 1000
_WARM_UP_RATE, _CORPUS_RATE = 0.01, 0.002


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from 0 to 1 using only their text. ``corpus`` holds the training features.

    Null text is treated as an empty string. Rows are scored independently, so duplicates are
    preserved and empty input gives empty output. If fitted with no positives, every score is 0.5.
    """

    weights: np.ndarray
    corpus: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        positive_ids: DataFrame,
        prior: float,
        max_examples: int = 20_000,
    ) -> QualityClassifier:
        """Train with the ``doc_id`` values in ``positive_ids`` as positives and all docs as unlabelled.

        ``prior`` is the estimated fraction of good documents. The positives and the unlabelled
        warm-up sample are each capped at ``max_examples``. Warm-up is followed by one full epoch.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(extract_text_features(texts))

        features = make_batched_udf(docs.sparkSession, featurize, "array<double>")(
            "text"
        )
        corpus = materialize(docs.select("doc_id", features.alias("features")))
        positives_df = join_lookup(
            corpus, positive_ids.select("doc_id"), "doc_id", "left_semi"
        )
        positives = _sample_features(positives_df, max_examples)
        weights = pu_learning.init_weights(N_FEATURES)
        if not len(positives):
            return cls(np.zeros_like(weights), corpus)
        unlabelled = _sample_features(corpus, max_examples)
        rng = np.random.default_rng(1)
        warm_up_batches = (
            pu_learning.sample_noisy_batch(unlabelled, rng)
            for _ in range(_WARM_UP_STEPS)
        )
        pu_learning.minimise_risk(
            weights, positives, warm_up_batches, prior, _WARM_UP_RATE
        )

        def train(local_weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
            return pu_learning.minimise_risk(
                local_weights, positives, _steps(batches), prior, _CORPUS_RATE
            )

        return cls(
            train_averaged_epoch(corpus.select("features"), weights, train), corpus
        )

    def corpus_scores(self) -> DataFrame:
        """Return ``doc_id`` and ``score`` for the training corpus, reusing its materialized features."""
        weights = self.weights

        def predict(features: pa.Array) -> pa.Array:
            return pa.array(pu_learning.predict(weights, _to_feature_matrix(features)))

        score = F.arrow_udf(predict, "double")("features")
        return self.corpus.select("doc_id", score.alias("score"))

    def score(self, text_col: str = "text") -> Column:
        """Return an expression that computes the quality score of ``text_col``."""
        weights = self.weights

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(pu_learning.predict(weights, extract_text_features(texts)))

        return make_batched_udf(self.corpus.sparkSession, predict, "double")(text_col)

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving all columns unchanged."""
        return docs.filter(self.score() >= threshold)


def estimate_class_prior(labels_df: DataFrame, label_col: str = "quality") -> float:
    """Estimate the fraction of good documents from rows labelled 1 or 0, ignoring other labels.

    Overestimating the prior makes the model accept bad texts, while a slight underestimate only
    lowers the scores of good ones. The result is therefore the smoothed rate minus one standard error.
    """
    counts = labels_df.agg(
        F.count_if(F.col(label_col) == 1), F.count_if(F.col(label_col).isin(0, 1))
    ).first()
    positive_rate = (counts[0] + 1) / (counts[1] + 2)
    return (
        positive_rate - (positive_rate * (1 - positive_rate) / (counts[1] + 3)) ** 0.5
    )


def _sample_features(corpus: DataFrame, limit: int) -> np.ndarray:
    """Collect the features of at most ``limit`` rows, sampled by hash for reproducibility."""
    sample_key = F.xxhash64("doc_id", "features") / 2.0**64 + 0.5
    sample_df = (
        corpus.filter(sample_key <= limit / max(corpus.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
    return _to_feature_matrix(sample_df.toArrow()["features"].combine_chunks())


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        features = _to_feature_matrix(batch["features"])
        n_minibatches = -(-len(features) // pu_learning.BATCH_SIZE)
        yield from (features[start::n_minibatches] for start in range(n_minibatches))
