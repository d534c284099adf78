"""Parse orders from exported CSV lines, validating keys strictly and measures leniently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.cleaning import try_parse_integer
from orderlens.functions.records import parse_csv_fields
from orderlens.models.views import ORDER_KEYS, STG_ORDERS
from orderlens.operators.rows import keep

LINE_KEY = ("file_id", "line_no")
ORDER_COLUMNS = (*LINE_KEY, *STG_ORDERS.columns)
REJECT_COLUMNS = (*LINE_KEY, "reason", "bad_column", "line_text")


class BadKeyError(ValueError):
    """Raised when a strict load finds an ID that is not a valid 64-bit integer."""


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line after the header into a staged order, with a ``reason`` if it is rejected.

    The reasons are 'blank', 'malformed' and 'bad_key'. Only rejected lines keep their ``line_text``.
    """
    line_text = F.col("line_text")
    fields = F.col("fields")
    raw_values = {
        name: F.get(fields, index) for index, name in enumerate(STG_ORDERS.columns)
    }
    has_expected_field_count = F.array_size(fields).eqNullSafe(len(raw_values))
    parsed_keys = {
        f"{key}_number": F.expr(try_parse_integer(key)) for key in ORDER_KEYS
    }
    invalid_key_names = [
        F.when(F.isnotnull(key) & F.isnull(parsed_key), key)
        for key, parsed_key in zip(ORDER_KEYS, parsed_keys)
    ]
    reject_reason = (
        F.when(line_text.isNull() | (F.trim(line_text) == ""), "blank")
        .when(~has_expected_field_count, "malformed")
        .when(F.isnotnull("bad_column"), "bad_key")
    )
    validated_df = (
        lines_df.filter(F.col("line_no") != 1)
        .withColumn("fields", parse_csv_fields(line_text))
        .withColumns(
            {name: F.when(value != "", value) for name, value in raw_values.items()}
        )
        .withColumns(parsed_keys)
        .withColumn(
            "bad_column",
            F.when(has_expected_field_count, F.coalesce(*invalid_key_names)),
        )
        .withColumns(
            {"reason": reject_reason, **dict(zip(ORDER_KEYS, map(F.col, parsed_keys)))}
        )
        .withColumn("line_text", F.when(F.isnotnull("reason"), line_text))
    )
    return STG_ORDERS(validated_df, *REJECT_COLUMNS)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_order_lines` rejects."""
    return keep(
        parse_order_lines(lines_df).select(*REJECT_COLUMNS), F.isnotnull("reason")
    )


def require_valid_keys(lines_df: DataFrame) -> None:
    """Raise :class:`BadKeyError` if any line has an invalid key. Call it before writing anything."""
    invalid_row = rejected_lines(lines_df).filter(F.col("reason") == "bad_key").first()
    if invalid_row:
        raise BadKeyError(
            f"bad {invalid_row.bad_column} in line {invalid_row.line_no} of file {invalid_row.file_id}"
        )
