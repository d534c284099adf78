"""Fuzzy document fingerprints using context-triggered piecewise hashing.

A rolling hash over the last eight bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk contributes one character to a signature, and similarity is based on the edit
distance between two signatures with the same block size. See Kornblum, "Identifying Almost
Identical Files Using Context Triggered Piecewise Hashing" (2006). The hash functions are specific
to this module, so fingerprints are not comparable with digests from other tools.
"""

from __future__ import annotations

from collections import defaultdict
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    make_batched_udf,
    prepare_workers,
    get_bytes_and_offsets,
    splitmix64,
)

MAX_PIECES = 128

_BASE64_ALPHABET = np.frombuffer(f"{ascii_letters}{digits}+/".encode(), np.uint8)
_BYTE_HASHES = (splitmix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)
_HASH_BASE = 0x9E3779B1
# Unrelated signatures share characters by chance, but rarely a substring this long.
_MIN_COMMON_SUBSTRING_LENGTH = 5


def with_fingerprints(
    docs_df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column formatted as ``block size:signature:signature at twice that size``.

    The block size is the smallest power of two that yields at most :data:`MAX_PIECES` chunks, so a
    signature covers the full text regardless of length. Identical texts get identical fingerprints,
    and null is treated as the empty string (``1::``). All rows and other columns are preserved; an
    existing ``output_col`` is overwritten.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        return pa.array(
            [fingerprint(text_bytes) for text_bytes in np.split(data, offsets[1:-1])]
        )

    return docs_df.withColumn(
        output_col,
        make_batched_udf(docs_df.sparkSession, fingerprint_batch, "string")(text_col),
    )


def fingerprint_similarity_column(
    spark: SparkSession, left: Column | str, right: Column | str
) -> Column:
    """Return the :func:`fingerprint_similarity` of two columns, or null if either is null."""
    prepare_workers(spark)

    def compare(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [fingerprint_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare, "double")(left, right)


def fingerprint(data: np.ndarray) -> str:
    """Compute the fingerprint of a single text from its bytes."""
    if not len(data):
        return "1::"
    rolling_hashes = _rolling_hash(data)
    prefix_sums = np.cumsum(rolling_hashes ^ (rolling_hashes >> 15), dtype=np.uint32)
    # At block size 2^k, a chunk ends wherever the top k bits of the hash are zero.
    exponent = max((len(data) // MAX_PIECES).bit_length() - 1, 0)
    while (
        exponent
        and len(_compute_signature(rolling_hashes, prefix_sums, exponent)) <= MAX_PIECES
    ):
        exponent -= 1
    while (
        len(signature := _compute_signature(rolling_hashes, prefix_sums, exponent))
        > MAX_PIECES
    ):
        exponent += 1
    return f"{1 << exponent}:{signature}:{_compute_signature(rolling_hashes, prefix_sums, exponent + 1)}"


def fingerprint_similarity(left: str, right: str) -> float:
    """Score two fingerprints from 1 (identical) to 0 (unrelated, or no common block size)."""
    if left == right:
        return 1.0
    left_signatures = _parse_signatures(left)
    right_signatures = _parse_signatures(right)
    block_size = min(left_signatures.keys() & right_signatures.keys(), default=None)
    if block_size is None or not _has_common_substring(
        a := left_signatures[block_size], b := right_signatures[block_size]
    ):
        return 0.0
    return 1 - edit_distance(a, b) / (len(a) + len(b))


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion distance between two strings, using bit-parallel LCS.

    See Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004).
    """
    position_masks = defaultdict(int)
    for i, char in enumerate(left):
        position_masks[char] |= 1 << i
    row = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = row & position_masks[char]
        row = ((row + matches) | (row - matches)) & full_mask
    return len(right) - len(left) + 2 * row.bit_count()


def _rolling_hash(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the eight bytes ending at each position by window doubling."""
    hashes = _BYTE_HASHES.take(data)
    for width in (1, 2, 4):
        hashes[width:] += hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
    return hashes


def _compute_signature(
    rolling_hashes: np.ndarray, prefix_sums: np.ndarray, exponent: int
) -> str:
    """Encode one character per chunk, collapsing consecutive duplicates so they don't dominate."""
    boundaries = np.flatnonzero(rolling_hashes[:-1] < (1 << 32 >> exponent))
    chunk_hashes = np.concatenate([prefix_sums[boundaries], prefix_sums[-1:]])
    chunk_hashes[1:] -= prefix_sums[boundaries]
    chunk_hashes = np.concatenate(
        [chunk_hashes[:1], chunk_hashes[1:][chunk_hashes[1:] != chunk_hashes[:-1]]]
    )
    return (
        _BASE64_ALPHABET[(chunk_hashes * np.uint32(_HASH_BASE)) >> 26]
        .tobytes()
        .decode()
    )


def _parse_signatures(digest: str) -> dict[int, str]:
    block_size, fine_signature, coarse_signature = digest.split(":")
    return {int(block_size): fine_signature, 2 * int(block_size): coarse_signature}


def _has_common_substring(left: str, right: str) -> bool:
    min_length = max(
        min(_MIN_COMMON_SUBSTRING_LENGTH, len(left) // 2, len(right) // 2), 1
    )
    return any(
        left[i : i + min_length] in right for i in range(len(left) - min_length + 1)
    )
