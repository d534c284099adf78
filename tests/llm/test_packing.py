"""Tests for lossless packing of token ids into sequences, and for Hilbert curve ordering."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlens.llm.hilbert import compute_hilbert_keys
from orderlens.llm.packing import assemble_sequences, pack_documents
from orderlens.llm.plain_words import PlainWordEncoder
from orderlens.llm.queries import SUBWORD_TOKENIZER_FILE, packed_pieces, read_table
from orderlens.llm.subwords import SubwordTokenizer, WordEncoder, read_tokenizer_bytes
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    documents,
    generate_prose,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer.load(spark, SUBWORD_TOKENIZER_FILE)


def encode_with_reference_tokenizer(texts, tokenizer_file=SUBWORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_bytes(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("file", [SUBWORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_even_after_cache_eviction(file):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    tokenizer_bytes = read_tokenizer_bytes(file)
    encoder = WordEncoder(
        tokenizer_bytes, PlainWordEncoder.of(tokenizer_bytes), table_bits=6
    )
    for batch in (texts, texts[::-1], [""]):
        ids, offsets = encoder.encode(pa.array(batch))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == encode_with_reference_tokenizer(batch, file)


def test_plain_word_bpe_merges_match_reference_tokenizer():
    rng = Random(0)
    tokenizer_bytes = read_tokenizer_bytes(SUBWORD_TOKENIZER_FILE)
    vocabulary = Tokenizer.from_buffer(tokenizer_bytes).get_vocab()
    vocab_words = sorted(word.removesuffix("</w>") for word in vocabulary)
    alphabets = (
        vocab_words,
        [chr(n) for n in range(0x260)],
        "aab'sStl1.!İ",
        ["a", "<|endoftext|>", "|"],
    )
    words = [
        "".join(rng.choices(alphabet, k=n % 12))
        for alphabet in alphabets
        for n in range(9000)
    ]
    texts = [" ".join(words), " ".join(vocab_words)]
    ids, offsets = WordEncoder(
        tokenizer_bytes, PlainWordEncoder.of(tokenizer_bytes)
    ).encode(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == encode_with_reference_tokenizer(texts)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("data_dir", ["small", "odd_corpus"], indirect=True)
def test_every_token_is_packed_once_and_all_but_last_sequence_are_full(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected_ids = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, encode_with_reference_tokenizer(texts.values()))
    }
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for piece in sorted(
        packed_pieces(spark, data_dir).collect(), key=lambda row: row[-2:]
    ):
        assert (piece.start, piece.offset) == (
            tokens_by_doc[piece.doc_id],
            tokens_by_sequence[piece.sequence_id],
        )
        ids = np.array(expected_ids[piece.doc_id], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids) and piece.length > 0
        tokens_by_doc[piece.doc_id] += piece.length
        tokens_by_sequence[piece.sequence_id] += piece.length
    assert tokens_by_doc == {doc_id: len(ids) for doc_id, ids in expected_ids.items()}
    assert set(list(tokens_by_sequence.values())[:-1]) == {4096}


def test_documents_on_same_topic_are_packed_together(spark, subwords):
    topics = [
        "ship sail harbour wind ",
        "bread flour oven salt ",
        "star moon orbit comet ",
    ]
    docs = documents(
        spark, [topics[n % 3] * 200 + generate_prose(n, 3) for n in range(90)]
    )
    first_pieces = pack_documents(docs, subwords, 2).filter("start = 0").collect()
    topic_order = [
        row.doc_id % 3
        for row in sorted(first_pieces, key=lambda p: (p.sequence_id, p.offset))
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) <= 12


def test_sequences_contain_all_rows_including_duplicates_and_null_ids(spark, subwords):
    texts = [*EDGE_CASE_TEXTS[:10], generate_prose(1, 99)]
    docs = documents(spark, texts).union(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, "nameless")])
    )
    pieces_df = pack_documents(
        add_duplicate_and_conflicting_columns(docs, "ids", "row", "range"),
        subwords,
        2,
        48,
    )
    token_counts = Counter()
    padded_lengths = defaultdict(set)
    for row in assemble_sequences(pieces_df, subwords, -1, 48).collect():
        token_counts.update(row.ids[: row.n_tokens])
        padded_lengths[row.n_tokens].add(len(row.ids))
    expected_ids = encode_with_reference_tokenizer([*texts, texts[4], "nameless"])
    assert token_counts == Counter(
        token_id for ids in expected_ids for token_id in [*ids, 2]
    )
    assert all(
        lengths == {n if n.bit_count() == 1 else 48}
        for n, lengths in padded_lengths.items()
    )


def test_large_duplicate_group_spreads_across_range_partitions_with_little_padding(
    spark, subwords
):
    duplicates_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'one and the same text' AS text"
    )
    pieces_df = pack_documents(duplicates_df, subwords, 2, 16)
    sequence_lengths = dict(pieces_df.groupBy("sequence_id").sum("length").collect())
    assert sum(sequence_lengths.values()) == 18_000 > 0.99 * 16 * len(sequence_lengths)
    assert len({sequence_id >> 32 for sequence_id in sequence_lengths}) == 4


def test_empty_input_returns_no_pieces(spark, subwords):
    assert pack_documents(documents(spark, []), subwords, 2).isEmpty()
