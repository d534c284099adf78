"""Sequence packing for training, with similar documents placed next to each other.

Each document's hashed token vector is projected to a few dimensions and mapped to a Hilbert curve
index. Documents are range-partitioned and sorted by that key, concatenated within each range and
split into sequences. Texts are encoded once and their token ids shuffled once; no other
intermediate data is stored.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.batches import to_binary_array, map_column_batches, to_list_array
from orderlens.llm.hilbert import compute_document_keys
from orderlens.llm.ranges import range_id_from_sample, compute_sample_fraction
from orderlens.llm.subwords import SubwordTokenizer
from orderlens.sources.scratch import materialize, short_lived_scratch

# Including the id and input partition avoids skew by spreading large duplicate groups over ranges.
_HILBERT_SORT_COLUMNS = ("curve_key", "doc_id", "read_by")
# Only the last sequence of a range can be short, so this range size keeps padding near 0.2 percent.
_SEQUENCES_PER_RANGE = 256
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    end_id: int,
    sequence_length: int = 4096,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document segment within a sequence.

    A document is its subword ids followed by ``end_id``, ``doc_tokens`` tokens in total. A segment
    holds ``length`` tokens beginning at ``start``, packed in ``ids`` as ``tokenizer.id_type``, and
    is located at ``offset`` in its sequence. ``sequence_id`` increases along the Hilbert curve,
    with gaps between ranges.

    A null or empty text yields only the end id, and a long text spans multiple sequences. Duplicate
    rows are all packed: each range is traversed once per occurrence of a ``doc_id``, which keeps
    the epochs of a mix separate. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select("doc_id", F.spark_partition_id().alias("read_by"), "text")
    with short_lived_scratch():
        row_count = texts_df.count()
        fraction = compute_sample_fraction(docs.sparkSession, row_count)
        sample_df = materialize(
            _encode_texts(texts_df.sample(fraction, seed=0), tokenizer, end_id).drop(
                "ids"
            )
        )
        estimated_sequences = (
            (sample_df.agg(F.avg("doc_tokens")).first()[0] or 0)
            * row_count
            / sequence_length
        )
        max_ranges = max(int(estimated_sequences / _SEQUENCES_PER_RANGE), 1)
        range_id = range_id_from_sample(
            sample_df.select(*_HILBERT_SORT_COLUMNS), max_ranges
        )
    duplicate_window = Window.partitionBy("range", "curve_key", "doc_id").orderBy(
        "read_by"
    )
    packing_window = Window.partitionBy("range").orderBy("lap", *_HILBERT_SORT_COLUMNS)
    cumulative_tokens = F.sum("doc_tokens").over(
        packing_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned_df = (
        _encode_texts(texts_df, tokenizer, end_id)
        .withColumn("range", range_id.cast("long"))
        .repartition("range")
        .withColumn("lap", F.row_number().over(duplicate_window))
        .withColumn("position", cumulative_tokens - F.col("doc_tokens"))
    )
    return _split_at_sequence_boundaries(
        positioned_df, tokenizer.id_type.itemsize, sequence_length
    )


def with_checksums(
    segments_df: DataFrame, tokenizer: SubwordTokenizer, keep_ids: bool = True
) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of a segment's ids as little-endian unsigned 32-bit integers."""

    def compute_checksums(packed_ids: pa.Array) -> dict:
        ids, offsets = tokenizer.unpack(packed_ids)
        ids_uint32 = ids.astype("<u4")
        checksums = np.array(
            [zlib.crc32(ids_uint32[start:stop]) for start, stop in pairwise(offsets)]
        )
        return (
            {"ids_crc32": checksums, "ids": packed_ids}
            if keep_ids
            else {"ids_crc32": checksums}
        )

    return map_column_batches(
        segments_df,
        "ids",
        compute_checksums,
        "ids_crc32 long" + ", ids binary" * keep_ids,
    )


def assemble_sequences(
    segments_df: DataFrame,
    tokenizer: SubwordTokenizer,
    pad_id: int,
    sequence_length: int = 4096,
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` array and its unpadded length, ``n_tokens``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """

    def unpack_ids(packed_ids: pa.Array) -> dict:
        ids, offsets = tokenizer.unpack(packed_ids)
        return {"ids": to_list_array(ids.astype(np.int32), offsets)}

    packed_df = segments_df.select("sequence_id", "offset", "ids")
    unpacked_df = map_column_batches(packed_df, "ids", unpack_ids, "ids array<int>")
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = unpacked_df.groupBy("sequence_id").agg(
        F.flatten(sorted_segments["ids"]).alias("ids")
    )
    n_tokens = F.size("ids")
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(
        sequence_length - n_tokens
    )
    padded_ids = F.concat("ids", F.array_repeat(F.lit(pad_id), pad_length))
    return sequences_df.select(
        "sequence_id", n_tokens.alias("n_tokens"), padded_ids.alias("ids")
    )


def _encode_texts(
    texts_df: DataFrame, tokenizer: SubwordTokenizer, end_id: int
) -> DataFrame:
    def encode(batch: pa.Array) -> dict:
        ids, offsets = tokenizer.encode(batch, end_id)
        return {
            "curve_key": compute_document_keys(
                ids, offsets, max(tokenizer.size, end_id + 1)
            ),
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    schema = "curve_key long, doc_tokens long, ids binary"
    return map_column_batches(texts_df, "text", encode, schema)


def _split_at_sequence_boundaries(
    positioned_df: DataFrame, bytes_per_id: int, sequence_length: int
) -> DataFrame:
    def get_sequence_index(token_position: Column) -> Column:
        return F.call_function("div", token_position, F.lit(sequence_length))

    doc_start = F.col("position")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_index = F.explode(
        F.sequence(get_sequence_index(doc_start), get_sequence_index(doc_end - 1))
    )
    sequence_start = F.col("sequence") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    ids = F.substring(
        "ids",
        (start * bytes_per_id + 1).cast("int"),
        (length * bytes_per_id).cast("int"),
    )
    return positioned_df.withColumn("sequence", sequence_index).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        (F.shiftleft("range", _SEQUENCE_BITS) + F.col("sequence")).alias("sequence_id"),
        (segment_start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )
