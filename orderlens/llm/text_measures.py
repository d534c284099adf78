"""Per-document text statistics, computed with built-in expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.columns import WORD_PATTERN, bind_once

_NGRAM_SIZE = 3
_POSITION_BITS = 31


def compute_text_measures(text: Column, tokens: Column) -> dict[str, Column]:
    """Return measure expressions keyed by name, given ``text`` and its words in ``tokens``.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters common in markup
    and spam. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts words covered by any trigram that occurs
    more than once, including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": _matches(text, "[#*$%&|<>]"),
        "n_capitals": _matches(text, r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": bind_once(tokens, _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams, prefiltering by hash as integers sort far faster than strings."""
    starts = _repeated_ngram_starts(tokens, _candidate_ngram_starts(tokens))
    spans = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(_NGRAM_SIZE))),
    )
    return F.when(
        F.size(tokens) > _NGRAM_SIZE, F.size(F.array_distinct(F.flatten(spans)))
    ).otherwise(0)


def _candidate_ngram_starts(tokens: Column) -> Column:
    """Return the starts of n-grams with duplicate hashes. Keys pack the hash above the position bits."""

    def build_key(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.shiftleft(ngram_hash, _POSITION_BITS).bitwiseOR(start)

    keys = F.transform(F.sequence(F.lit(0), F.size(tokens) - _NGRAM_SIZE), build_key)
    candidate_keys = _filter_to_duplicates(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    starts = F.transform(
        candidate_keys,
        lambda key: key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )
    return F.array_distinct(starts)


def _repeated_ngram_starts(tokens: Column, starts: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    return _filter_to_duplicates(
        F.transform(starts, build_ngram), lambda ngram: ngram["text"]
    )["start"]


def _filter_to_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return items with a duplicate key, some of them twice. Items must naturally sort by ``key_fn``."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_items) - 1),
            lambda i: key_fn(sorted_items[i]) == key_fn(sorted_items[i - 1]),
        )
        pairs = F.transform(
            duplicate_indices, lambda i: F.array(sorted_items[i - 1], sorted_items[i])
        )
        return F.when(F.size(sorted_items) > 1, F.flatten(pairs)).otherwise(F.array())

    return bind_once(F.sort_array(items), find_adjacent_duplicates)
