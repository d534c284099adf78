"""Tests for piecewise fingerprints (fuzzy hashes): input coverage and similarity under edits."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.fingerprints import (
    MAX_PIECES,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
    fingerprint_similarity_column,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows


def digest(text):
    return fingerprint(np.frombuffer((text or "").encode(), np.uint8))


def test_edit_distance_matches_dynamic_programming_reference():
    def reference_edit_distance(left, right):
        row = list(range(len(right) + 1))
        for left_char in left:
            prev_row, row = row, [row[0] + 1]
            for j, right_char in enumerate(right):
                row.append(
                    prev_row[j]
                    if left_char == right_char
                    else 1 + min(prev_row[j + 1], row[-1])
                )
        return row[-1]

    rng = Random(0)
    for _ in range(200):
        pair = ["".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(2)]
        assert edit_distance(*pair) == reference_edit_distance(*pair)


@pytest.mark.parametrize("n_words", [20, 300, 50_000])
def test_similarity_decreases_with_edit_size(n_words):
    text = generate_prose(1, n_words)
    other = generate_prose(2, n_words)
    offsets = [int(len(text) * fraction) for fraction in (1, 0.9, 0.7, 0.4, 0)]
    scores = [
        fingerprint_similarity(
            digest(text), digest(text[:offset] + other[offset : len(text)])
        )
        for offset in offsets
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.8 and scores[-1] < 0.35
    assert len(digest(text).split(":")[1]) <= MAX_PIECES


def test_insertion_only_shifts_nearby_chunk_boundaries():
    text = generate_prose(1, 2000)
    assert fingerprint_similarity(digest(text), digest(f"A new opening. {text}")) > 0.95


def test_only_adjacent_block_sizes_are_comparable():
    text = generate_prose(1, 9000)
    prefix_digests = [digest(text[:size]) for size in range(2000, 30_000, 999)]
    digests = {
        int(prefix_digest.split(":")[0]): prefix_digest
        for prefix_digest in prefix_digests
    }
    assert (
        fingerprint_similarity(digests[64], digests[128])
        == fingerprint_similarity(digests[128], digests[64])
        > 0.5
    )
    assert fingerprint_similarity(digests[64], digests[256]) == 0


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = add_duplicate_and_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "fingerprint"
    )
    other_digests = (F.lit(digest("")), F.lit(None).cast("string"))
    scores = [
        fingerprint_similarity_column(spark, "fingerprint", other)
        for other in other_digests
    ]
    actual_df = with_fingerprints(docs_df).select("doc_id", "fingerprint", *scores)
    expected = [
        (row.doc_id, digest(row.text), float(not row.text), None)
        for row in docs_df.collect()
    ]
    assert_same_rows(actual_df, expected)
    assert with_fingerprints(docs_df.limit(0)).isEmpty()
