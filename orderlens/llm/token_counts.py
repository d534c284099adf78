"""Exact token counting with a finite-state transducer, without materializing tokens.

Texts are split into short chunks, and all chunks in a batch run through the transducer in lockstep.
This gives each chunk a map from entry state to exit state and token count. A parallel prefix scan
composes the maps, so long texts need only a few more steps than short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.batches import make_batched_udf, lengths_to_offsets
from orderlens.llm.columns import null_to_empty
from orderlens.llm.subwords import read_tokenizer_bytes
from orderlens.llm.transducer import PAD_SYMBOL, START_STATE, BpeTransducer

CHUNK_LENGTH = 128

# Process enough chunks at once to amortize the overhead of each NumPy call.
_SLICE_BYTES = 2 << 20
_MAX_STATES = 1 << 19
_STATE_BITS = 32
_PROBE_TEXT = (
    "Unbelievably,  the tokenizer's 2,048 internationalizations re-counted\n𓀀 straße!"
)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns using a SentencePiece BPE model.

    Counts cover the full text and exclude BOS and EOS tokens; null text has zero tokens. Rows are
    processed independently with no shuffle, so duplicates are preserved and empty input gives empty
    output. Existing columns with these three names are overwritten; all others pass through.
    """
    model = read_tokenizer_bytes(model_file)
    if not TokenCounter(model, table_bits=10).agrees_on(_PROBE_TEXT):
        raise ValueError(f"{model_file} is not a BPE model with byte fallback")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _get_cached_counter(broadcast_model.value).count(texts.to_pylist())
        )

    n_tokens = make_batched_udf(docs.sparkSession, count_batch, "long", _SLICE_BYTES)(
        "text"
    )
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    counts_df = docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class TokenCounter:
    """Counts tokens with a BPE transducer, using SentencePiece for the vocabulary and normalisation."""

    def __init__(
        self, model: bytes, table_bits: int = 22, max_states: int = _MAX_STATES
    ):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._scores = dict(zip(processor.id_to_piece(ids), processor.get_score(ids)))
        self._table_bits = table_bits
        self._max_states = max_states
        self._machine = BpeTransducer(self._scores, table_bits)

    def agrees_on(self, text: str) -> bool:
        return self.count([text])[0] == len(self._library.encode(text))

    def count(self, texts: list[str], chunk_length: int = CHUNK_LENGTH) -> np.ndarray:
        if self._machine.n_states > self._max_states:
            self._machine = BpeTransducer(self._scores, self._table_bits)
        chunks, offsets = _split_into_chunks(
            [self._library.normalize(text) for text in texts], chunk_length
        )
        has_next = np.ones(offsets[-1], bool)
        has_next[offsets[1:] - 1] = False
        exit_states, counts = _compose_state_maps(
            *_compute_state_maps(self._machine, chunks, has_next)
        )
        first_chunks = offsets[:-1]
        return counts[first_chunks] + [
            self._machine.closing_tokens(state) for state in exit_states[first_chunks]
        ]


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> TokenCounter:
    """Return the worker process's counter, so that compiled transitions are reused across tasks."""
    return TokenCounter(model)


def _split_into_chunks(
    texts: list[str], chunk_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a code point matrix with one chunk per column, and each text's chunk offsets."""
    offsets = lengths_to_offsets(
        np.array([len(text) // chunk_length + 1 for text in texts])
    )
    symbols = np.full(offsets[-1] * chunk_length, PAD_SYMBOL, np.int32)
    for text, start in zip(texts, offsets * chunk_length):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )
    return symbols.reshape(-1, chunk_length).T.copy(), offsets


def _compute_state_maps(
    transducer: BpeTransducer, chunks: np.ndarray, has_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run each chunk from the start state and from every possible exit state of the previous chunk.

    An entry is a (chunk, entry state) pair. Returns each entry's exit state, token count and next
    entry index (-1 if none). The start-state entries come first, one per chunk.
    """
    entries = exit_states = counts = np.empty(0, np.int64)
    pending = np.arange(len(has_next)) << _STATE_BITS | START_STATE
    while len(pending):
        chunk_ids, states = np.divmod(pending, 1 << _STATE_BITS)
        n_tokens = np.zeros(len(pending), np.int64)
        for symbols in chunks:
            states, emitted = transducer.step(states, symbols.take(chunk_ids))
            n_tokens += emitted
        entries = np.r_[entries, pending]
        exit_states = np.r_[exit_states, states]
        counts = np.r_[counts, n_tokens]
        pending = np.setdiff1d(
            (chunk_ids + 1 << _STATE_BITS | states)[has_next[chunk_ids]], entries
        )
    chunk_ids = entries >> _STATE_BITS
    sort_order = np.argsort(entries)
    positions = np.searchsorted(
        entries, chunk_ids + 1 << _STATE_BITS | exit_states, sorter=sort_order
    )
    return (
        exit_states,
        counts,
        np.where(has_next[chunk_ids], sort_order.take(positions, mode="clip"), -1),
    )


def _compose_state_maps(
    exit_states: np.ndarray, counts: np.ndarray, next_entry: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose state maps by pointer jumping: each pass doubles the number of chunks an entry spans."""
    while len(active := np.flatnonzero(next_entry >= 0)):
        successors = next_entry[active]
        counts[active] += counts[successors]
        exit_states[active], next_entry[active] = (
            exit_states[successors],
            next_entry[successors],
        )
    return exit_states, counts
