"""Built-in expressions that the text operators share."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def null_to_empty(name: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(name, F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array_literal(values: Sequence[int]) -> Column:
    """An array constant that reaches the JVM in one call, however long it is."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
