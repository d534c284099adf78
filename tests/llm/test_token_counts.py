"""Tests for the transducer-based token counter against the SentencePiece library."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from orderlens.llm.queries import COUNTING_TOKENIZER_FILE, read_table, token_totals
from orderlens.llm.subwords import read_tokenizer_bytes
from orderlens.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    documents,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer_bytes(COUNTING_TOKENIZER_FILE)
    )


def compute_expected_token_counts(tokenizer, docs, limit):
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    return [(*row, row[-1] > limit) for row in counts]


@pytest.mark.parametrize("chunk_length", [1, 7, 128])
def test_counts_are_exact_across_chunk_boundaries_with_small_caches(
    library, chunk_length
):
    rng = Random(chunk_length)
    pieces = [library.id_to_piece(n).replace("▁", " ") for n in range(len(library))]
    alphabets = (pieces, pieces[260:900], " =-", "ab", "aeinst ", "\n\t 0é😀𓀀")
    texts = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in range(40)
    ]
    texts += [character * n for character in " -a" for n in (15, 16, 17, 33, 200)]
    counter = TokenCounter(
        library.serialized_model_proto(), table_bits=8, max_states=10
    )
    for batch in (texts, texts[::-3]):
        assert counter.count(batch, chunk_length).tolist() == list(
            map(len, library.encode(batch))
        )


def test_sample_counts_match_reference_tokenizer(spark, library, small_dir):
    expected = compute_expected_token_counts(
        library, read_table(spark, small_dir, "documents"), 4096
    )
    assert_same_rows(token_totals(spark, small_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark, library):
    docs = add_duplicate_and_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_bytes", "n_tokens", "over_limit"
    )
    counts_df = count_tokens(docs, COUNTING_TOKENIZER_FILE, limit=4)
    assert_same_rows(
        counts_df.select("doc_id", *docs.columns[-3:]),
        compute_expected_token_counts(library, docs, 4),
    )
    assert count_tokens(docs.limit(0), COUNTING_TOKENIZER_FILE).isEmpty()
