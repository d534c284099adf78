"""Text scoring with a self-attention language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.attention import AttentionModel, ContextWindows
from orderlens.llm.averaging import train_averaged_epoch
from orderlens.llm.batches import (
    TokenizedTexts,
    make_batched_udf,
    to_binary_array,
    map_column_batches,
    iter_slices,
)
from orderlens.llm.subwords import SubwordTokenizer
from orderlens.llm.unigrams import (
    PARTIAL_SCORE_SCHEMA,
    SPLIT_BYTES,
    UnigramModel,
    text_key_columns,
)
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize, materialize_with_cleanup

# One epoch covers 16 hash folds, and the model replicas are averaged at these fold counts. A short
# first stage keeps the replicas from diverging, and a low final learning rate smooths the average.
_STAGE_ENDS = (1, 5, 15, 16)
_STAGE_LEARNING_RATES = (0.02, 0.01, 0.005, 0.002)


def score_documents(
    docs: DataFrame, is_training: Column, tokenizer_file: str
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, the unigram baseline, ``score`` and ``n_subwords`` per row.

    ``score`` is the log10 probability of the text's subword ids plus the end token, under a model
    trained for one epoch on every token of the rows where ``is_training`` is true. The baseline
    columns come from :meth:`UnigramModel.scores`.

    Texts are scored in full with bounded memory. A null text is treated as empty, so only its end
    token is scored. Duplicate rows each count in training and get identical results. Without
    training data, all ids are equally likely. Other columns are ignored, and empty input gives
    empty output.
    """
    is_training = is_training.eqNullSafe(True)
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _scores(docs, is_training, tokenizer_file)
    )


def fit_model(encoded_df: DataFrame, tokenizer: SubwordTokenizer) -> AttentionModel:
    """Train on the packed ``ids`` of all rows. The end token id equals the vocabulary size."""
    spelling_order = np.append(tokenizer.spelling_order(), tokenizer.size)
    model = AttentionModel.untrained(
        _count_token_ids(encoded_df, tokenizer), spelling_order
    )
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_STAGE_ENDS[-1]))
    for (start, end), learning_rate in zip(
        pairwise([0, *_STAGE_ENDS]), _STAGE_LEARNING_RATES
    ):
        model = _train_stage(
            model,
            encoded_df.filter(fold.between(start, end - 1)),
            tokenizer,
            learning_rate,
        )
    return model


def _scores(docs: DataFrame, is_training: Column, tokenizer_file: str) -> DataFrame:
    tokenizer = SubwordTokenizer.load(docs.sparkSession, tokenizer_file)
    unigram_model = UnigramModel(docs.filter(is_training))
    texts_df = docs.select(
        *text_key_columns(), (~is_training).alias("held_out"), "text"
    )
    encoded_df = materialize(_encode_texts(texts_df, tokenizer, unigram_model))
    baseline_df = materialize(unigram_model.scores(encoded_df))
    join_key = F.struct("doc_id", "text_hash").alias("key")
    scores_df = materialize(
        _compute_attention_scores(
            encoded_df.select("doc_id", join_key, "held_out", "ids"), tokenizer
        )
    )
    joined_df = join_lookup(
        scores_df, baseline_df.select(join_key, *baseline_df.columns[2:]), "key"
    )
    return joined_df.select(
        "doc_id", "held_out", *baseline_df.columns[2:], "score", "n_subwords"
    )


def _encode_texts(
    texts_df: DataFrame, tokenizer: SubwordTokenizer, unigram_model: UnigramModel
) -> DataFrame:
    """Compute the inputs for both models, splitting each text into words only once."""
    split = unigram_model.splitter()

    def encode(batch: pa.Array) -> dict:
        words = TokenizedTexts.of(batch)
        return {
            "ids": to_binary_array(*tokenizer.encode(batch, tokenizer.size, words)),
            **split(words),
        }

    return map_column_batches(
        texts_df, "text", encode, f"ids binary, {PARTIAL_SCORE_SCHEMA}", SPLIT_BYTES
    )


def _compute_attention_scores(
    encoded_df: DataFrame, tokenizer: SubwordTokenizer
) -> DataFrame:
    spark = encoded_df.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        fit_model(encoded_df.filter("NOT held_out"), tokenizer)
    )

    def score_batch(packed_ids: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(*tokenizer.unpack(packed_ids)))

    n_subwords = (F.octet_length("ids") / tokenizer.id_type.itemsize).cast("long")
    score_columns = {
        "score": make_batched_udf(spark, score_batch, "double")("ids"),
        "n_subwords": n_subwords,
    }
    return encoded_df.withColumns(score_columns).drop("ids")


def _count_token_ids(encoded_df: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokenizer.size + 1, np.int64)
        for ids, _ in _iter_unpacked_ids(batches, tokenizer):
            counts += np.bincount(ids, minlength=len(counts))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "id long, times long"
    )
    ids, counts = partial_counts_df.groupBy("id").sum("times").toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy(), tokenizer.size + 1)


def _train_stage(
    model: AttentionModel,
    encoded_df: DataFrame,
    tokenizer: SubwordTokenizer,
    learning_rate: float,
) -> AttentionModel:
    frequencies = model.frequencies
    classes = model.classes

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        chunks = _iter_unpacked_ids(batches, tokenizer)
        windows = (
            minibatch
            for chunk in chunks
            for minibatch in ContextWindows.over(*chunk, shuffled=True)
        )
        return AttentionModel(frequencies, classes, weights).train(
            windows, learning_rate
        )

    return model.with_weights(
        train_averaged_epoch(encoded_df.select("ids"), model.weights, train_partition)
    )


def _iter_unpacked_ids(
    batches: Iterator[pa.RecordBatch], tokenizer: SubwordTokenizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            yield tokenizer.unpack(batch["ids"][row_slice])
