"""Maintain customer tables by merging full snapshots or appending entries with surrogate keys."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.constraints import DIM_CUSTOMERS, column_defaults
from orderlens.models.views import CUSTOMER_CLEANING_RULES, build_select_exprs
from orderlens.operators.joins import get_distinct_keys
from orderlens.operators.merging import conform_to_schema
from orderlens.operators.ordering import add_row_numbers
from orderlens.operators.rows import collect_distinct_values
from orderlens.operators.versions import get_earliest_records, build_scd2_history
from orderlens.sources.schemas import CUSTOMER_ATTRIBUTES, to_ddl
from orderlens.sources.tables import Table
from orderlens.sources.warehouse import Warehouse

CUSTOMER_SNAPSHOT_TABLE = "analytics.snapshot_customers"
CUSTOMER_SNAPSHOT_SCHEMA = to_ddl(
    {
        "customer_id": "bigint",
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, "string"),
        "last_change": "string",
        "changed_on": "date",
        "is_deleted": "boolean",
    }
)
# The dimension's columns plus entry_no, which identifies the source entry of an appended row.
KEYED_CUSTOMER_COLUMNS = {
    "customer_id": "bigint",
    "entry_no": "bigint",
    **DIM_CUSTOMERS.columns,
}


def clean_customers(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Apply the staging cleaning rules to the six customer attributes."""
    return df.selectExpr(
        *passthrough_columns, *build_select_exprs(CUSTOMER_CLEANING_RULES, df)
    )


def build_customer_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every customer version with its validity period."""
    cleaned_df = clean_customers(snapshots, "customer_id", "snapshot_date")
    return build_scd2_history(
        cleaned_df, "customer_id", "snapshot_date", CUSTOMER_ATTRIBUTES
    )


def merge_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into :data:`CUSTOMER_SNAPSHOT_TABLE`, then publish and return it."""
    table = warehouse.table(CUSTOMER_SNAPSHOT_TABLE, CUSTOMER_SNAPSHOT_SCHEMA)
    for snapshot_date in collect_distinct_values(snapshots, F.col("snapshot_date")):
        merge_snapshot(
            table,
            snapshots.filter(F.col("snapshot_date") == snapshot_date),
            snapshot_date,
        )
    warehouse.publish_view(CUSTOMER_SNAPSHOT_TABLE, table)
    table.expire_own_writes()
    return table.read()


def merge_snapshot(table: Table, snapshot_df: DataFrame, snapshot_date: date) -> None:
    """Merge one full snapshot into a table with :data:`CUSTOMER_SNAPSHOT_SCHEMA`.

    Customers missing from the snapshot are soft-deleted and keep their last attributes. Merging the
    same snapshot again is a no-op; an unmerged snapshot older than the latest raises ``ValueError``.
    """
    label = snapshot_date.isoformat()
    merged_labels = table.labels()
    if label in merged_labels:
        return
    if merged_labels and label < merged_labels[-1]:
        raise ValueError(
            f"the snapshot of {label} is older than that of {merged_labels[-1]}"
        )
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    target_df = table.read().withColumn("old", attributes)
    source_df = clean_customers(snapshot_df, "customer_id").select(
        "customer_id", attributes.alias("new")
    )
    was_present = F.col("is_deleted").eqNullSafe(False)
    is_present = F.col("new").isNotNull()
    change_type = (
        F.when(is_present & ~was_present, "insert")
        .when(was_present & ~is_present, "delete")
        .when(is_present & ~F.col("new").eqNullSafe(F.col("old")), "update")
    )
    latest_attributes = F.coalesce("new", "old")
    merged_df = target_df.join(source_df, "customer_id", "full").select(
        "customer_id",
        *[latest_attributes[name].alias(name) for name in CUSTOMER_ATTRIBUTES],
        F.coalesce(change_type, "last_change").alias("last_change"),
        F.when(change_type.isNull(), F.col("changed_on"))
        .otherwise(snapshot_date)
        .alias("changed_on"),
        (~is_present).alias("is_deleted"),
    )
    table.replace(merged_df, label)


def append_customers(
    table: Table, entries_df: DataFrame, insert_time: datetime
) -> DataFrame:
    """Append entries with new emails to a :data:`KEYED_CUSTOMER_COLUMNS` table; return the new rows.

    Entries are deduplicated by email, keeping the first. Surrogate keys continue from the table's
    maximum in entry order, so a retry assigns the same keys and repeating an append adds nothing.
    """
    existing_df = table.read()
    max_key = existing_df.agg(F.max(DIM_CUSTOMERS.key)).first()[0] or 0
    valid_df = clean_customers(entries_df, "entry_no").dropna(
        subset=list(DIM_CUSTOMERS.required)
    )
    deduplicated_df = get_earliest_records(valid_df, "email", ["entry_no"])
    new_df = deduplicated_df.join(
        get_distinct_keys(existing_df, "email"), "email", "left_anti"
    )
    keyed_df = add_row_numbers(new_df, "entry_no", DIM_CUSTOMERS.key, first=max_key + 1)
    table.append(
        conform_to_schema(
            keyed_df, KEYED_CUSTOMER_COLUMNS, column_defaults(insert_time)
        )
    )
    return table.read().filter(F.col(DIM_CUSTOMERS.key) > max_key)
