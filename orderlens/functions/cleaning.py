"""Cleaning rules for raw columns.

Each rule takes a column name (or any SQL expression) and returns a SQL string. DataFrames (via
``selectExpr``) and catalog views share the same SQL, so their results always match. Every rule
accepts both string and already typed input.
"""

from __future__ import annotations

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
_EPOCH_SECONDS_PATTERN = r"\d{1,10}"

# Nearly all values match these formats. Trying them before the full patterns halves parsing time.
_FAST_PATH_NUMBER_PATTERN = r"\A[0-9.]++\z"
_FAST_PATH_TIMESTAMP_PATTERN = r"\A2\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Word delimiters: ASCII whitespace and punctuation, except apostrophe, backtick and equals sign.
_WORD_DELIMITER_PATTERN = r"[\s\p{Punct}&&[^\x27`=]]"


def tolerant_number(column: str, kind: str) -> str:
    """Parse a number as the decimal type ``kind``, rounding half away from zero.

    Malformed or overflowing values become null. Input is validated by regex first, because the cast
    would accept non-ASCII digits and incur the cost of an exception for every invalid value.
    """
    text = _cast_to_string(column)
    # The decimal cast rejects zero with a large exponent and hangs on a very large negative one.
    is_near_zero = f"abs(try_cast({text} AS DOUBLE)) < 1e-40"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_FAST_PATH_NUMBER_PATTERN}' THEN {text}"
        f" WHEN {_matches_pattern(text, _NUMBER_PATTERN)} THEN if({is_near_zero}, '0', {text}) END AS {kind})"
    )


def tolerant_count(column: str, kind: str) -> str:
    """Parse like :func:`tolerant_number`, with a fast path for the common single-digit case."""
    text = _cast_to_string(column)
    is_single_digit = f"octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9'"
    return f"if({is_single_digit}, CAST(CAST({text} AS INT) AS {kind}), {tolerant_number(column, kind)})"


def try_parse_integer(column: str, kind: str = "bigint") -> str:
    """Parse and round to an integer ('2.7' becomes 3); null if malformed or out of range."""
    return f"try_cast({tolerant_number(column, 'decimal(38,0)')} AS {kind})"


def try_parse_timestamp(column: str) -> str:
    """Parse an ISO date, ISO datetime or epoch seconds as TIMESTAMP_NTZ; null if invalid."""
    text = _cast_to_string(column)
    from_epoch = (
        f"TIMESTAMP_NTZ '1970-01-01' + try_cast({text} AS BIGINT) * INTERVAL '1' SECOND"
    )
    return (
        f"CASE WHEN {text} RLIKE r'{_FAST_PATH_TIMESTAMP_PATTERN}' OR {_matches_pattern(text, _ISO_TIMESTAMP_PATTERN)}"
        f" THEN try_cast({text} AS TIMESTAMP_NTZ)"
        f" WHEN {_matches_pattern(text, _EPOCH_SECONDS_PATTERN)} THEN {from_epoch} END"
    )


def strict(column: str, kind: str) -> str:
    """Cast to ``kind``, failing the job on an invalid value regardless of ANSI mode."""
    parsed = f"try_cast({column} AS {kind})"
    if kind in ("int", "bigint"):
        parsed = try_parse_integer(column, kind)
    elif kind in ("date", "timestamp_ntz"):
        # A plain cast would accept '2024', '45352' and dates with arbitrary trailing text.
        timestamp = f"if({_matches_pattern(_cast_to_string(column), _ISO_TIMESTAMP_PATTERN)}, try_cast({column} AS TIMESTAMP_NTZ), NULL)"
        parsed = f"CAST({timestamp} AS {kind})"
    message = f"concat('{column} is not a valid {kind}: ', {_cast_to_string(column)})"
    return f"if({column} IS NULL, NULL, coalesce({parsed}, raise_error({message})))"


def title_case(column: str) -> str:
    """Capitalise every word. Unlike with Spark's ``initcap``, 'mary-jane' becomes 'Mary-Jane'."""
    tokens = f"regexp_extract_all({column}, r'[^{_WORD_DELIMITER_PATTERN}]++|{_WORD_DELIMITER_PATTERN}++', 0)"
    capitalised_words = (
        f"array_join(transform({tokens}, piece -> {_capitalise('piece')}), '')"
    )
    return f"if({column} RLIKE r'{_WORD_DELIMITER_PATTERN}', {capitalised_words}, {_capitalise(column)})"


def blank_to_null(column: str) -> str:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return f"nullif(trim({column}), '')"


def _capitalise(word: str) -> str:
    return f"concat(upper(substring({word}, 1, 1)), lower(substring({word}, 2)))"


def _cast_to_string(column: str) -> str:
    return f"CAST({column} AS STRING)"


def _matches_pattern(text: str, pattern: str) -> str:
    """Build a predicate for a full match of ``pattern``, ignoring surrounding ASCII whitespace."""
    return rf"{text} RLIKE r'\A\s*+{pattern}\s*+\z'"
