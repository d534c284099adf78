"""Tests for near-duplicate grouping against an all-pairs comparison of full shingle sets."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.minmax_hash import ShingleSets
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.queries import duplicate_groups, read_table
from orderlens.llm.queries_sql import DUPLICATE_GROUPS_SQL
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    add_duplicate_and_conflicting_columns,
    query_corpus,
    make_document_rows,
    documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_word_sequence(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("data_dir", ["sample", "odd_corpus"], indirect=True)
def test_groups_match_reference_sql(spark, data_dir):
    expected = query_corpus(DUPLICATE_GROUPS_SQL, data_dir)
    assert_same_rows(duplicate_groups(spark, data_dir), expected)


def test_no_matches_are_lost_when_candidates_span_many_blocks(spark, tmp_path):
    base_text = generate_prose(1, 150)
    variants = [apply_random_edits(base_text, 2 + n % 3, n) for n in range(60)]
    near_duplicates = [
        apply_random_edits(text, 1, 100 + n) for n, text in enumerate(variants[:25])
    ]
    transitive_chain = [make_word_sequence(5 * n, 5 * n + 100) for n in range(25)]
    extended_texts = [f"{base_text} {generate_prose(n, 40)}" for n in range(2, 40)]
    texts = [
        *variants,
        *near_duplicates,
        *transitive_chain,
        *extended_texts,
        *[near_duplicates[0].upper()] * 70,
    ]
    corpus_dir = write_corpus(
        tmp_path, make_document_rows(Random(0).sample(texts, len(texts)))
    )
    groups_df = NearDuplicateDetector(0.85, block_documents=4).groups(
        read_table(spark, corpus_dir, "documents")
    )
    assert_same_rows(groups_df, query_corpus(DUPLICATE_GROUPS_SQL, corpus_dir))


@pytest.mark.usefixtures("no_broadcasts")
def test_similarity_threshold_is_inclusive_and_exact(spark):
    # A Jaccard similarity of 17/20 is exactly 0.85; 84/99 is just below the threshold.
    texts = [
        make_word_sequence(0, 21),
        make_word_sequence(0, 24),
        make_word_sequence(100, 188),
        make_word_sequence(100, 203),
    ]
    groups_df = NearDuplicateDetector(0.85).groups(documents(spark, texts)).drop("kept")
    assert collect_sorted_rows(groups_df) == [
        (0, 17, 0),
        (1, 20, 0),
        (2, 84, 2),
        (3, 99, 3),
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    shingle_sets = ShingleSets.of(
        pa.array([make_word_sequence(0, 3004), make_word_sequence(1000, 4004)]), 5
    )
    left, right = shingle_sets.signatures(2000)
    assert np.allclose((left == right).mean(axis=0), 0.5, atol=0.04)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_prose(1, 200)
    unrelated_text = generate_prose(2, 200)
    docs = documents(
        spark,
        [None, "", text, apply_random_edits(text, 1, 0), unrelated_text, text.upper()],
    )
    docs = add_duplicate_and_conflicting_columns(
        docs.union(make_df(spark, DOCUMENTS_SCHEMA, [(None, text)])),
        "kept",
        "root",
        "count",
    )
    docs = docs.select(*reversed(docs.columns))
    expected_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (3, 5)").distinct()
    assert_same_rows(NearDuplicateDetector().drop_from(docs), expected_df)


def test_empty_input_returns_empty_result(spark):
    assert NearDuplicateDetector().drop_from(documents(spark, [])).isEmpty()
