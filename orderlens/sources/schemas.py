"""Schema definitions for all source tables."""

from __future__ import annotations

from collections.abc import Mapping

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "city", "state", "country")
_CUSTOMER_STRING_COLUMNS = dict.fromkeys(CUSTOMER_ATTRIBUTES, "string")
_PRODUCT_STRING_COLUMNS = dict.fromkeys(("product_name", "category", "brand"), "string")
_LOAD_TIME_COLUMNS = {"loaded_at": "timestamp_ntz"}
_VERSION_COLUMNS = {"change_no": "bigint", **_LOAD_TIME_COLUMNS}

SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    "raw_customers": {
        "customer_id": "bigint",
        **_CUSTOMER_STRING_COLUMNS,
        "created_at": "string",
        **_VERSION_COLUMNS,
    },
    "raw_products": {
        "product_id": "bigint",
        **_PRODUCT_STRING_COLUMNS,
        "unit_price": "string",
        "created_at": "string",
        **_VERSION_COLUMNS,
    },
    "raw_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "date_id": "bigint",
        "quantity": "string",
        "unit_price": "string",
        "total_amount": "string",
        "order_status": "string",
        "created_at": "string",
        **_VERSION_COLUMNS,
    },
    "raw_date_dim": {
        "date_id": "bigint",
        "calendar_date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        **_LOAD_TIME_COLUMNS,
    },
    "raw_clicks": {
        "click_id": "bigint",
        "visitor_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "click_type": "string",
        "event_ts": "timestamp_ntz",
        "payload": "string",
        **_LOAD_TIME_COLUMNS,
    },
    "raw_tickets": {
        "sync_id": "bigint",
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "order_id": "bigint",
        "ticket_status": "string",
        "priority": "string",
        "message_text": "string",
        "tags": "array<string>",
        "opened_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **_LOAD_TIME_COLUMNS,
    },
    "order_export_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
        **_LOAD_TIME_COLUMNS,
    },
    "customer_snapshots": {
        "customer_id": "bigint",
        "snapshot_date": "date",
        **_CUSTOMER_STRING_COLUMNS,
    },
    "customer_entries": {"entry_no": "bigint", **_CUSTOMER_STRING_COLUMNS},
    "product_entries": {
        "entry_no": "bigint",
        **_PRODUCT_STRING_COLUMNS,
        "unit_price": "decimal(10,2)",
    },
    "order_entries": {
        "entry_no": "bigint",
        "customer_entry": "bigint",
        "product_entry": "bigint",
        "order_date": "date",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_amount": "decimal(12,2)",
        "order_status": "string",
    },
    "events": {"event_id": "bigint", "event_type": "string", "value": "double"},
}

RAW_ZONE_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_date_dim")


class SchemaMismatchError(ValueError):
    """Raised when the input columns don't match the declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
