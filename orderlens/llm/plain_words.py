"""Vectorized byte-pair encoding (BPE) for batches of plain Latin-script words.

Most unseen words in a corpus are rare, so they miss the cache and cost the tokenizer library about
ten microseconds each. For Latin-script words, where normalization is just lowercasing, the
tokenizer's own split pattern and merges can be applied to a whole batch in a third of that time.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from orderlens.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

_PLAIN_WORD_PATTERN = r"^[!-~\x{a1}-\x{24f}]{1,48}$"
_NO_MERGE_RANK = np.int64(1 << 30)


class PlainWordEncoder:
    """Reproduces the output of the tokenizer in ``config`` for words that pass :meth:`accepts`."""

    def __init__(self, config: dict):
        model, (split_config, _) = (
            config["model"],
            config["pre_tokenizer"]["pretokenizers"],
        )
        vocabulary = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"])
        self._pieces = regex.compile(f" |{split_config['pattern']['Regex']}")
        self._special = [token["content"] for token in config["added_tokens"]]
        self._byte_ids = np.array(
            [
                [vocabulary[c + suffix] for c in _byte_level_alphabet()]
                for suffix in suffixes
            ]
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_ids = np.array(
            [[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges]
        )
        self._pairs = pd.Index(merge_ids[:, 0] << 32 | merge_ids[:, 1])
        self._merged = merge_ids[:, 2]

    @classmethod
    def of(cls, tokenizer_json: bytes) -> PlainWordEncoder | None:
        """Build an encoder from a tokenizer file's contents, or return ``None`` if unsupported."""
        config = json.loads(tokenizer_json)
        return cls(config) if cls.supports(config) else None

    @staticmethod
    def supports(config: dict) -> bool:
        """Check for a lowercasing, byte-level BPE with an end-of-word suffix and a split pattern."""
        normalizers = (config["normalizer"] or {}).get("normalizers", [])
        match normalizers, (config["pre_tokenizer"] or {}).get("pretokenizers"), config[
            "model"
        ]:
            case (
                [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}},
                    {"type": "Lowercase"},
                ],
                [
                    {"pattern": {"Regex": _}, "behavior": "Removed", "invert": True},
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ],
                {
                    "end_of_word_suffix": str(),
                    "continuing_subword_prefix": None,
                    "dropout": None,
                },
            ):
                return not config["model"].get("ignore_merges")
        return False

    def accepts(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for special_token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        return is_plain.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word."""
        text = pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")[
            0
        ].as_py()
        # By default, regex releases the GIL for each match, which costs as much as the match itself.
        matches = self._pieces.findall(f" {text.lower()} ", concurrent=False)
        pretokens = pa.array(matches, pa.string()).dictionary_encode()
        codes = pretokens.indices.to_numpy()
        id_lists = self._merge(pretokens.dictionary).take(codes[codes > 0])
        # The first match is a space, so spaces have dictionary code 0.
        space_indices = np.flatnonzero(codes == 0)[: len(words) + 1]
        return to_list_array(
            id_lists.values,
            id_lists.offsets.to_numpy()[space_indices - np.arange(len(space_indices))],
        )

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Apply BPE. Each pass merges every pre-token's lowest-rank pair, leftmost first on ties."""
        data, offsets = get_bytes_and_offsets(pretokens)
        ids = self._byte_ids[0, data]
        last_indices = offsets[1:] - 1
        ids[last_indices] = self._byte_ids[1, data[last_indices]]
        ranks = np.append(self._ranks(ids[:-1], ids[1:]), _NO_MERGE_RANK)
        ranks[last_indices] = _NO_MERGE_RANK
        return self._merge_on(ids, ranks, offsets)

    def _merge_on(
        self, ids: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        while True:
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_MERGE_RANK
            if 2 * can_merge.sum() < len(can_merge):
                break
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_indices] = self._merged[ranks[merge_indices]]
            keep_indices = np.delete(np.arange(len(ids)), merge_indices + 1)
            ids = ids[keep_indices]
            ranks = ranks[keep_indices]
            offsets = offsets - lengths_to_offsets(can_merge)
            merge_indices -= np.arange(len(merge_indices))
            stale_indices = np.concatenate([merge_indices - 1, merge_indices])
            ranks[stale_indices] = self._ranks(
                ids[stale_indices], ids.take(stale_indices + 1, mode="clip")
            )
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
        id_lists = to_list_array(ids.astype(np.int32), offsets)
        if not can_merge.any():
            return id_lists
        # Most pre-tokens are fully merged, so recurse on the remaining ones only.
        active_mask = np.repeat(can_merge, lengths := np.diff(offsets))
        remaining_lists = self._merge_on(
            ids[active_mask], ranks[active_mask], lengths_to_offsets(lengths[can_merge])
        )
        take_indices = np.where(
            can_merge,
            len(id_lists) + np.cumsum(can_merge) - 1,
            np.arange(len(id_lists)),
        )
        return pa.concat_arrays([id_lists, remaining_lists]).take(take_indices)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids << 32 | right_ids)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


def _byte_level_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(b) if b in unprintable else b) for b in range(256)
    ]
