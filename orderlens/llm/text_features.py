"""Fixed-length feature vectors of surface text statistics, for text in any language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlens.llm.batches import (
    TokenizedTexts,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)
from orderlens.llm.stop_words import STOP_WORDS

N_FEATURES = 14

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#*$%&@^~",
    "|<>{}[]=_/\\",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)], float
)
# Smoothing term added to every denominator, so that ratios for very short texts stay near zero.
_DAMPING = 3
# Normal prose reaches this stop word ratio, so higher values don't indicate higher quality.
_STOP_WORD_RATIO_CAP = 0.25


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class ratios, word statistics and log length."""
    data, offsets = get_bytes_and_offsets(texts)
    histograms = [
        np.bincount(text_bytes, minlength=256)
        for text_bytes in np.split(data, offsets[1:-1])
    ]
    char_ratios = (
        np.array(histograms)
        @ _BYTE_CLASS_MATRIX
        / (np.diff(offsets) + 6 * _DAMPING)[:, None]
    )
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    word_ratios = (
        np.column_stack(_compute_word_stats(words)) / (n_words + _DAMPING)[:, None]
    )
    word_ratios[:, 0] = np.minimum(word_ratios[:, 0], _STOP_WORD_RATIO_CAP)
    return np.column_stack(
        [np.minimum(4 * char_ratios, 1), word_ratios, np.log1p(n_words) / 10]
    )


def _compute_word_stats(words: TokenizedTexts) -> list[np.ndarray]:
    """Count each text's stop words, words with no letters, adjacent repeats and repeated 1- to 3-grams."""
    text_ids = offsets_to_segment_ids(words.offsets)
    codes = words.codes
    n_texts = len(words.offsets) - 1
    is_stop = pc.is_in(words.vocabulary, pa.array(sorted(STOP_WORDS))).to_numpy(False)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(False)
    adjacent_repeats = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    matches = [text_ids[is_stop[codes]], text_ids[~has_letter[codes]], adjacent_repeats]
    # An n-gram's dictionary id combined with the next word's code identifies the (n + 1)-gram.
    ngram_ids = text_ids
    for offset in range(3):
        keys = ngram_ids[: max(len(codes) - offset, 0)] << 32 | codes[offset:]
        ngram_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        repeat_starts = (
            np.flatnonzero(ngram_ids[1:] <= np.maximum.accumulate(ngram_ids)[:-1]) + 1
        )
        matches.append(
            text_ids[repeat_starts][
                text_ids[repeat_starts] == text_ids[repeat_starts + offset]
            ]
        )
    return [
        np.bincount(matched_text_ids, minlength=n_texts) for matched_text_ids in matches
    ]
