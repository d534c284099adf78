"""Parsing of raw text records: CSV lines and JSON payloads.

Most records have no quoting, escapes or nesting and take a fast path that uses plain string
functions. Only the rest go through the full parser.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

# A flat JSON object of unescaped strings and unsigned integers, without whitespace.
_SIMPLE_JSON_FIELD_PATTERN = r'"\w++":(?:"[^"\\\x00-\x1f]*+"|0|[1-9]\d{0,17}+)'
_SIMPLE_JSON_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_JSON_FIELD_PATTERN}(?:,{_SIMPLE_JSON_FIELD_PATTERN})*+\}}\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields; null if the quoting is invalid.

    ``from_csv`` is unsuitable for validation because it silently repairs malformed quoting.
    """
    is_simple = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(is_simple, F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_json_fields(
    df: DataFrame, column: str, field_types: Mapping[str, str], valid_col: str
) -> DataFrame:
    """Add one column per JSON field, plus ``valid_col``: true if ``column`` is one JSON object.

    ``field_types`` maps each field name to 'string' or 'bigint'. Type mismatches become null.
    """
    text = F.col(column)
    is_simple = F.col("_plain")
    parsed = F.col("_parsed")

    def extract_field(name: str, data_type: str) -> Column:
        decoded = _decode_marked_field(parsed[_STRING_MARKER + name], data_type)
        return F.when(
            is_simple, _extract_simple_field(text, name, data_type)
        ).otherwise(decoded)

    return (
        df.withColumn(
            "_plain", text.isNotNull() & text.rlike(_SIMPLE_JSON_OBJECT_PATTERN)
        )
        .withColumn(
            "_parsed", F.when(~is_simple, _parse_single_object(text, field_types))
        )
        .select(
            *df.columns,
            (is_simple | parsed.isNotNull()).alias(valid_col),
            *[
                extract_field(name, data_type).alias(name)
                for name, data_type in field_types.items()
            ],
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _extract_simple_field(text: Column, name: str, data_type: str) -> Column:
    if data_type == "bigint":
        return F.get(F.regexp_extract_all(text, F.lit(rf'"{name}":(\d++)')), 0).cast(
            data_type
        )
    key_prefix = f'"{name}":"'
    remainder = F.substring_index(text, key_prefix, -1)
    return F.when(text.contains(key_prefix), F.substring_index(remainder, '"', 1))


def _decode_marked_field(value: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return F.when(value.rlike(r"\A-?\d++\z"), value.try_cast(data_type))
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def _parse_single_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields into a struct of strings; null unless ``text`` is exactly one object.

    Spark's JSON readers stop after the first value and ignore trailing content. The text is
    therefore parsed as the first element of an array and is valid only if a sentinel comes next.

    Every JSON string, including keys, is first prefixed with a marker. This distinguishes strings
    from other values once all are read as strings, and stops input keys from colliding with the
    wrapper's keys.
    """
    marked = F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    fields_ddl = ", ".join(f"{_STRING_MARKER}{name} string" for name in field_names)
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":true}]}'))
    schema = f"items array<struct<{fields_ddl}, end boolean>>, corrupt string"

    def extract_first_item(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & F.get(parsed["items"], 1)["end"]
        return F.when(is_valid, F.get(parsed["items"], 0))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_first_item
    )[0]
