"""Tests for the attention model's computation and training, and for the unigram baseline."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm.attention import AttentionModel, ContextWindows
from orderlens.llm.attention_layers import LAYER_ROWS, STRIDE, WINDOW, split_layers
from orderlens.llm.batches import TokenizedTexts, coalesce_batches
from orderlens.llm.lm_scoring import score_documents
from orderlens.llm.queries import (
    SUBWORD_TOKENIZER_FILE,
    language_model_scores,
    read_table,
)
from orderlens.llm.queries_sql import UNIGRAM_SCORES_SQL
from orderlens.llm.subwords import WordEncoder, read_tokenizer_bytes
from orderlens.llm.unigrams import compute_unigram_scores
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    query_corpus,
    documents,
)
from tests.support import assert_same_rows, make_df

VOCAB_SIZE = 100
END = VOCAB_SIZE - 1


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    base_model = AttentionModel.untrained(
        rng.integers(0, 50, VOCAB_SIZE), np.arange(VOCAB_SIZE)
    )
    return base_model.with_weights(rng.normal(0, 0.5, base_model.weights.shape))


def generate_token_ids(length, seed=0):
    return np.append(np.random.default_rng(seed).integers(0, END, length), END)


def make_windows(*sequences):
    return ContextWindows.over(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )


def probabilities(model, token_ids):
    return np.concatenate(
        [model.probabilities(batch)[batch.real] for batch in make_windows(token_ids)]
    )


def test_overlapping_windows_target_every_token_once():
    sequences = [
        generate_token_ids(length) for length in (0, STRIDE - 1, STRIDE, 9000, 0)
    ]
    targets = [batch.targets[batch.real] for batch in make_windows(*sequences)]
    assert np.array_equal(np.concatenate(targets), np.concatenate(sequences))


def test_next_token_probabilities_sum_to_one(model):
    next_token_probs = [
        probabilities(model, np.insert(generate_token_ids(40), 33, n))[33]
        for n in range(VOCAB_SIZE)
    ]
    assert sum(next_token_probs) == pytest.approx(1)


def test_batched_attention_matches_per_token_reference(model):
    token_ids = generate_token_ids(4200)
    pad_length = WINDOW - STRIDE + 1
    w_query, w_hidden, w_output = split_layers(model.weights)
    embeddings = model.weights[LAYER_ROWS + np.append([END] * pad_length, token_ids)]
    expected = []
    for position, target in enumerate(token_ids):
        *context, current = embeddings[
            position - position % STRIDE : position + pad_length
        ]
        distances = np.arange(len(context), 0, -1)
        weights = np.exp(context @ np.tanh(current @ w_query) - distances / 2)
        hidden = np.tanh(
            np.append(current, weights @ context / weights.sum()) @ w_hidden
        )
        unnormalized_probs = (
            model.frequencies * np.exp(hidden @ w_output)[model.classes]
        )
        expected.append(unnormalized_probs[target] / unnormalized_probs.sum())
    assert np.allclose(probabilities(model, token_ids), expected)


def test_pickle_round_trip_preserves_probabilities(model):
    unpickled_model = pickle.loads(pickle.dumps(model))
    token_ids = generate_token_ids(40)
    assert np.array_equal(
        probabilities(unpickled_model, token_ids), probabilities(model, token_ids)
    )


def test_attention_is_causal_and_crosses_window_boundaries(model):
    token_ids = generate_token_ids(60)
    modified_ids = generate_token_ids(60)
    position = STRIDE - 3
    modified_ids[position] += 1
    differs = probabilities(model, token_ids) != probabilities(model, modified_ids)
    assert not differs[:position].any() and differs[position : STRIDE + 3].all()


def test_score_is_independent_of_other_texts_in_batch(model):
    sequences = [generate_token_ids(length, length) for length in (5, 0, 70)]
    batch_scores = model.score(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert np.allclose(
        batch_scores,
        [np.log10(probabilities(model, token_ids)).sum() for token_ids in sequences],
    )


@pytest.mark.parametrize("length", [50, 4000])
def test_loss_gradient_matches_finite_differences(model, length):
    token_ids = generate_token_ids(length)
    layer_grads, embedding_ids, embedding_grads = model.gradients(
        next(make_windows(token_ids))
    )
    gradient = np.zeros_like(model.weights)
    gradient[: len(layer_grads)], gradient[len(layer_grads) + embedding_ids] = (
        layer_grads,
        embedding_grads,
    )
    delta = np.random.default_rng(1).normal(0, 1e-6, gradient.shape)
    perturbed_models = (
        model.with_weights(model.weights + sign * delta) for sign in (1, -1)
    )
    loss_plus, loss_minus = (
        -np.log(probabilities(perturbed, token_ids)).sum()
        for perturbed in perturbed_models
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * delta).sum(), rel=1e-4
    )


def test_attention_learns_dependencies_beyond_previous_token():
    def generate_skip_bigrams(seed, count):
        first_tokens = np.random.default_rng(seed).integers(1, 5, count)
        return np.append(
            np.column_stack(
                [first_tokens, 0 * first_tokens, first_tokens + 10]
            ).ravel(),
            END,
        )

    token_ids = generate_skip_bigrams(0, 100_000)
    model = AttentionModel.untrained(np.bincount(token_ids), np.arange(VOCAB_SIZE))
    model.train(make_windows(token_ids), 0.02)
    assert probabilities(model, generate_skip_bigrams(1, 200))[2::3].mean() > 0.8


@pytest.mark.parametrize("file", [SUBWORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pretokenized_input_encodes_to_same_ids(file):
    encoder = WordEncoder(read_tokenizer_bytes(file), None, table_bits=8)
    for texts in (
        pa.array(EDGE_CASE_TEXTS).fill_null(""),
        pa.array([""]),
        pa.array([" \n"]),
    ):
        from_raw = encoder.encode(texts)
        from_pretokenized = encoder.encode(texts, TokenizedTexts.of(texts))
        assert all(map(np.array_equal, from_raw, from_pretokenized))


def test_small_batches_are_coalesced_in_order():
    batches = [
        pa.record_batch({"n": chunk})
        for chunk in np.split(np.arange(12), [1, 1, 4, 10])
    ]
    actual = [
        batch["n"].to_pylist()
        for batch in coalesce_batches(iter(batches), least_bytes=32)
    ]
    assert actual == [[0, 1, 2, 3], [4, 5, 6, 7, 8, 9], [10, 11]]


def test_baseline_matches_reference_sql_and_model_generalizes_to_held_out_texts(
    spark, sample_dir
):
    scores_df = language_model_scores(spark, sample_dir)
    folds = scores_df.select("doc_id", "held_out").toArrow()
    expected = query_corpus(UNIGRAM_SCORES_SQL, sample_dir, folds=folds)
    assert_same_rows(scores_df.drop("score", "n_subwords"), expected)
    # A model using only subword frequencies scores about -2.5.
    assert (
        scores_df.filter("held_out")
        .agg(F.expr("sum(score) / sum(n_subwords)"))
        .first()[0]
        > -2.3
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_words_outside_broadcast_vocabulary_are_counted_exactly(
    spark, odd_corpus_dir, common_words
):
    docs = read_table(spark, odd_corpus_dir, "documents")
    is_training = F.expr("doc_id % 3 = 0")
    folds = docs.select("doc_id", (~is_training).alias("held_out")).toArrow()
    expected = query_corpus(
        UNIGRAM_SCORES_SQL, odd_corpus_dir, folds=folds
    ).drop_columns("held_out")
    assert_same_rows(
        compute_unigram_scores(docs, is_training, common_words).drop("text_hash"),
        expected,
    )


@pytest.mark.parametrize("training", ["doc_id > 2", "false"])
def test_edge_case_rows_get_finite_scores_even_without_training_data(spark, training):
    docs = documents(spark, EDGE_CASE_TEXTS).union(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, "no id")])
    )
    docs = add_duplicate_and_conflicting_columns(
        docs, "score", "ids", "word", "text_hash", "held_out"
    )
    rows = score_documents(docs, F.expr(training), SUBWORD_TOKENIZER_FILE).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        -np.inf < row.score < 0 for row in rows
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in (0, 1, 2, 3, 4, None)] == [
        1,
        1,
        1,
        2,
        5,
        3,
    ]
    assert rows_by_id[0].score == pytest.approx(rows_by_id[1].score)


def test_empty_input_returns_empty_result(spark):
    assert score_documents(
        documents(spark, []), F.lit(True), SUBWORD_TOKENIZER_FILE
    ).isEmpty()
