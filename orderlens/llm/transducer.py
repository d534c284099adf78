"""A deterministic finite-state transducer that counts byte-pair-encoding (BPE) tokens.

A state is the suffix of the input read so far whose tokenization may still change. Reading a
character moves to the next state and emits the number of tokens that became final. The full
transducer is far too large to build, so transitions are compiled lazily on first use.

The construction relies on one property: splitting a text at a token boundary and tokenizing each side
gives the same tokens. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import numpy as np

START_STATE = 0
# Padding symbol, one past the last Unicode code point. It leaves every state unchanged.
PAD_SYMBOL = 0x110000

_SYMBOL_BITS = 21
_EMITTED_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPLIT_CACHE_SIZE = 1 << 18


class BpeTransducer:
    """Counts BPE tokens. The adjacent pair that forms the highest piece in ``scores`` merges first.

    An out-of-vocabulary character counts as one token per UTF-8 byte. Compiled transitions are cached
    in a hash table of ``2 ** table_bits`` slots, where a collision evicts the older entry.
    """

    def __init__(self, scores: Mapping[str, float], table_bits: int = 22):
        self._scores = scores
        self._beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._borders = lru_cache(_SPLIT_CACHE_SIZE)(self._find_borders)
        self._shift = np.uint64(64 - table_bits)
        self._table = np.full((1 << table_bits, 2), -1, np.int64)
        self._pending = [""]
        self._states = {"": START_STATE}

    @property
    def n_states(self) -> int:
        return len(self._pending)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states << _SYMBOL_BITS | symbols
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.array([self._compile(key) for key in new_keys.tolist()])
            self._table[slots[misses[first_indices]]] = np.column_stack(
                [new_keys, compiled]
            )
            transitions[misses] = compiled[inverse]
        return transitions >> _EMITTED_BITS, transitions & ((1 << _EMITTED_BITS) - 1)

    def closing_tokens(self, state: int) -> int:
        """Return the number of tokens still pending in ``state`` at the end of the input."""
        text = self._pending[state]
        return self._tokens(text, self._borders(text))

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol == PAD_SYMBOL:
            return state << _EMITTED_BITS
        text = self._pending[state] + chr(symbol)
        # For any continuation, a token starts either at the end of the text or at a suffix that is a
        # prefix of a longer piece. Boundaries shared by all of those cases are final.
        final_mask = self._borders(text)
        for i in range(len(text)):
            if text[i:] in self._beginnings:
                final_mask &= self._borders(text[:i])
        last_boundary = final_mask.bit_length() - 1
        next_state = self._states.setdefault(
            suffix := text[last_boundary:], len(self._pending)
        )
        if next_state == len(self._pending):
            self._pending.append(suffix)
        return next_state << _EMITTED_BITS | self._tokens(
            text[:last_boundary], final_mask
        )

    def _tokens(self, text: str, boundary_mask: int) -> int:
        extra_bytes = sum(
            len(char.encode()) - 1 for char in text if char not in self._scores
        )
        return boundary_mask.bit_count() - 1 + extra_bytes

    def _find_borders(self, text: str) -> int:
        """Return a bitmask of the token boundaries in ``text``, including its start and end."""
        get_score = self._scores.get
        boundaries = list(range(len(text) + 1))
        merge_scores = [
            get_score(text[i : i + 2], -math.inf) for i in range(len(text) - 1)
        ]
        while (best_score := max(merge_scores, default=-math.inf)) > -math.inf:
            i = merge_scores.index(best_score)
            del boundaries[i + 1], merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(
                    text[boundaries[i - 1] : boundaries[i + 1]], -math.inf
                )
            if i < len(merge_scores):
                merge_scores[i] = get_score(
                    text[boundaries[i] : boundaries[i + 2]], -math.inf
                )
        return sum([1 << position for position in boundaries])
