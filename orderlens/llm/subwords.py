"""Subword tokenization from a ``tokenizers`` file, with caching to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlens.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    release_freed_memory,
)
from orderlens.llm.plain_words import PlainWordEncoder

_CACHE_BITS = 20
# Each cache slot holds a word's bytes followed by its token ids, each padded with 0xFF to this size.
_CELL_BYTES = 16
_PADDING_MASKS = np.where(
    np.arange(_CELL_BYTES) >= np.arange(_CELL_BYTES + 1)[:, None], 255, 0
).astype(np.uint8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS_PER_CALL = 512
_WHITESPACE_PROBE_TEXT = " Two  words,\tthen\n\nmore "

_encoder_cache: dict[bytes, WordEncoder] = {}


def read_tokenizer_bytes(path: str) -> bytes:
    """Read a tokenizer file on the driver. A bare file name is resolved against ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


@dataclass(frozen=True)
class SubwordTokenizer:
    """A tokenizer broadcast to executors, with the narrowest integer type that fits its token ids."""

    definition: Broadcast[bytes]
    plain: Broadcast[PlainWordEncoder | None]
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SubwordTokenizer:
        definition = read_tokenizer_bytes(path)
        vocab_size = _get_vocab_size(Tokenizer.from_buffer(definition))
        broadcasts = map(
            spark.sparkContext.broadcast, (definition, PlainWordEncoder.of(definition))
        )
        return cls(*broadcasts, vocab_size)

    @property
    def id_type(self) -> np.dtype:
        return _id_type(self.size)

    def spelling_order(self) -> np.ndarray:
        """Return all token ids, sorted lexicographically by token string."""
        id_to_token = Tokenizer.from_buffer(self.definition.value).id_to_token
        return np.array(
            sorted(range(self.size), key=lambda token_id: id_to_token(token_id) or "")
        )

    def encode(
        self, texts: pa.Array, eos_id: int, words: TokenizedTexts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``eos_id`` appended to each text, and per-text offsets.

        Pass ``words`` if the texts are already split, to avoid splitting them again.
        """
        ids, offsets = _get_cached_encoder(
            self.definition.value, self.plain.value
        ).encode(texts, words)
        ids_with_eos = np.insert(
            ids.astype(self.id_type, copy=False), offsets[1:], eos_id
        )
        return ids_with_eos, offsets + np.arange(len(offsets))

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets from a binary column of packed :attr:`id_type` values."""
        data, offsets = get_bytes_and_offsets(packed)
        return data.view(self.id_type), offsets // self.id_type.itemsize


class WordEncoder:
    """Encodes text word by word, caching short words in a hash table of ``2 ** table_bits`` slots.

    This is exact for tokenizers that discard whitespace. Others fall back to encoding whole texts.
    """

    def __init__(
        self,
        definition: bytes,
        plain_encoder: PlainWordEncoder | None,
        table_bits: int = _CACHE_BITS,
    ):
        # Spark runs one task per core, so the tokenizer must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain = plain_encoder
        self._id_type = _id_type(_get_vocab_size(self._tokenizer))
        self._table = np.full((1 << table_bits, 2 * _CELL_BYTES), 255, np.uint8).view(
            np.uint64
        )
        self._shift = np.uint64(64 - table_bits)
        text_ids, *ids_by_word = self._encode_texts(
            [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
        ).to_pylist()
        self._drops_space = text_ids == list(chain(*ids_by_word))

    def encode(
        self, texts: pa.Array, words: TokenizedTexts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_space:
            id_lists = self._encode_texts(texts.to_pylist())
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        if words is None:
            return self._through_table(texts)
        ids_by_word = to_list_array(*self._through_table(words.vocabulary)).take(
            words.codes
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[words.offsets],
        )

    def _through_table(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, boundaries, word_offsets = _find_word_boundaries(texts)
        keys, slots = self._keys(data, boundaries)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != keys[:, 0]) | (entries[:, 1] != keys[:, 1])
        )
        id_cells = entries.view(f"V{_CELL_BYTES}")[:, 1:].copy().view(self._id_type)
        id_cells[misses] = pad_id = np.iinfo(self._id_type).max
        is_token = id_cells != pad_id
        cached_offsets = lengths_to_offsets(
            np.bitwise_count(is_token.view(f"u{is_token.shape[1]}")).ravel()
        )
        new_words = (
            to_binary_array(data, np.append(boundaries, len(data)))
            .take(2 * misses)
            .cast(pa.string())
        )
        id_lists = self._encode_new(new_words)
        new_ids = id_lists.values.to_numpy()
        new_offsets = id_lists.offsets.to_numpy()
        self._remember(
            keys[misses], slots[misses], new_ids, lengths := np.diff(new_offsets)
        )
        cached_ids = id_cells.ravel().compress(is_token.ravel())
        ids = np.insert(cached_ids, np.repeat(cached_offsets[misses], lengths), new_ids)
        return (
            ids,
            cached_offsets[word_offsets]
            + new_offsets[misses.searchsorted(word_offsets)],
        )

    def _keys(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache key (its padded bytes as two uint64 values) and slot index."""
        starts, ends = boundaries[::2], boundaries[1::2]
        byte_windows = np.ndarray(
            len(data) - _CELL_BYTES + 1, f"V{_CELL_BYTES}", data, strides=1
        )
        keys = byte_windows[starts].view(np.uint64).reshape(-1, 2)
        keys |= _PADDING_MASKS.view(np.uint64).take(ends - starts, axis=0, mode="clip")
        hashes = keys[:, 0] * _HASH_MULTIPLIER + keys[:, 1]
        return keys, ((hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> self._shift).view(
            np.int64
        )

    def _remember(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Cache words whose ids fit in a cell and whose key ends in 0xFF padding (never valid UTF-8)."""
        positions = np.arange(_CELL_BYTES // self._id_type.itemsize)
        cacheable = (lengths <= len(positions)) & (keys.view(np.uint8)[:, -1] == 255)
        id_cells = np.full((cacheable.sum(), _CELL_BYTES), 255, np.uint8)
        id_cells.view(self._id_type)[positions < lengths[cacheable, None]] = ids[
            np.repeat(cacheable, lengths)
        ]
        self._table[slots[cacheable]] = np.hstack(
            [keys[cacheable], id_cells.view(np.uint64)]
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids per word, encoding each distinct word once."""
        distinct = (dict_encoded := words.dictionary_encode()).dictionary
        is_plain = (
            self._plain.accepts(distinct)
            if self._plain
            else np.zeros(len(distinct), bool)
        )
        plain_ids = (
            [self._plain.encode(distinct.filter(is_plain))] if is_plain.any() else []
        )
        other_words = distinct.filter(~is_plain)
        batches = (
            other_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(other_words), _WORDS_PER_CALL)
        )
        id_lists = pa.concat_arrays(
            [self._encode_texts([]), *plain_ids, *map(self._encode_words, batches)]
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return id_lists.take(positions[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.int32), lengths_to_offsets(lengths)
        )

    def _encode_texts(self, texts: list[str]) -> pa.Array:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _find_word_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-separated bytes, word start/end positions, and each text's first word index."""
    prefixed_bytes, offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data = np.concatenate([prefixed_bytes, np.full(_CELL_BYTES, ord(" "), np.uint8)])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return data, boundaries, boundaries.searchsorted(offsets, "right") // 2


def _get_vocab_size(tokenizer: Tokenizer) -> int:
    return max(tokenizer.get_vocab().values()) + 1


def _id_type(vocab_size: int) -> np.dtype:
    return np.dtype("<u2" if vocab_size < 1 << 16 else "<u4")


def _get_cached_encoder(
    definition: bytes, plain_encoder: PlainWordEncoder | None
) -> WordEncoder:
    """Return the worker process's encoder, so that its word cache is reused across tasks."""
    if definition not in _encoder_cache:
        _encoder_cache.clear()
        _encoder_cache[definition] = WordEncoder(definition, plain_encoder)
        release_freed_memory()
    return _encoder_cache[definition]
