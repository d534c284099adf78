"""Audits of the built models against their declared tests, constraints and assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, sales, total
from orderlens.models.constraints import FACT_ORDERS, STAR_TABLES
from orderlens.models.shop import Shop
from orderlens.models.views import STAGING_VIEWS, STAR_VIEWS, VIEWS
from orderlens.operators.checks import (
    find_negative_rows,
    null_rate,
    find_null_rows,
    aggregate_per_column,
    find_duplicate_values,
)
from orderlens.operators.joins import get_distinct_keys, join_lookup
from orderlens.operators.rows import (
    any_of,
    value_for_tag,
    build_date_spine,
    with_labels,
    union_by_name,
    tag_rows,
)
from orderlens.quality.declared import (
    NON_NEGATIVE_COLUMNS,
    audit_constraints,
    run_tests,
)
from orderlens.quality.findings import ORPHAN_ISSUES, DimensionKeys
from orderlens.quality.gate import require_no_failures
from orderlens.sources.scratch import materialize

PARSED_COLUMNS = ("quantity", "unit_price", "total_amount", "created_at")


def model_tests(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run every declared not-null and unique test; ``strict`` raises if any fails."""
    report_df = run_tests(Shop(spark, data_dir).model)
    return (
        require_no_failures(report_df, F.col("outcome") == "fail", "failed tests")
        if strict
        else report_df
    )


def constraint_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows that violate each declared constraint; ``strict`` raises if any do."""
    report_df = audit_constraints(Shop(spark, data_dir).model)
    return (
        require_no_failures(report_df, ~F.col("passed"), "violated constraints")
        if strict
        else report_df
    )


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every null in a key or required column of the star schema, with its row's key."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        find_null_rows(shop.model(table.name), table.key, *table.required).select(
            F.lit(table.name).alias("model"),
            "column_name",
            F.col(table.key).alias("row_key"),
        )
        for table in STAR_TABLES
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys; ``distinct_rows`` is 1 if the rows are exact duplicates."""
    shop = Shop(spark, data_dir)

    def summarize_duplicates(model: str, key: str) -> DataFrame:
        df = shop.model(model)
        # Find duplicate keys first, so only those few rows are cleaned and compared in full.
        duplicates_df = join_lookup(
            df, find_duplicate_values(df, key).select(key), key, "left_semi"
        )
        return (
            duplicates_df.groupBy(*df.columns)
            .count()
            .groupBy(F.lit(model).alias("model"), F.col(key).alias("key_value"))
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        )

    return union_by_name(
        summarize_duplicates(view.name, view.key) for view in STAR_VIEWS
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned emails shared by multiple customer rows, with the distinct customer count."""
    return find_duplicate_values(
        Shop(spark, data_dir).model("dim_customers"),
        "email",
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("customer_id").alias("first_customer_id"),
    )


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative measures in the fact table, the product dimension and the daily mart."""
    shop = Shop(spark, data_dir)

    def find_negative_values(model: str, columns: tuple[str, ...]) -> DataFrame:
        df = shop.model(model)
        values_by_column = {name: F.col(name).cast(MONEY_TYPE) for name in columns}
        return find_negative_rows(df, *columns).select(
            F.lit(model).alias("model"),
            "column_name",
            F.col(df.columns[0]).alias("row_key"),
            value_for_tag(F.col("column_name"), values_by_column).alias("bad_value"),
        )

    return union_by_name(
        find_negative_values(*model_columns)
        for model_columns in NON_NEGATIVE_COLUMNS.items()
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in the star schema, after cleaning."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        with_labels(null_rate(shop.model(view.name)), model=view.name)
        for view in STAR_VIEWS
    )


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row once per quantity, price or total rule that it violates."""
    violation_conditions = {check.name: check.broken() for check in FACT_ORDERS.checks}
    expected_total = (
        F.try_multiply("quantity", "unit_price")
        .cast(MONEY_TYPE)
        .alias("expected_total")
    )
    return tag_rows(
        Shop(spark, data_dir).orders(), "rule_name", violation_conditions
    ).select(
        "rule_name",
        "order_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected_total,
    )


def fk_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with a null or unknown customer or product key, once per violated key."""
    shop = Shop(spark, data_dir)
    return DimensionKeys.of(shop).breaks(shop.orders()).select("issue", "order_id")


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose ``date_id`` is null or not in ``dim_date``, with their creation date."""
    shop = Shop(spark, data_dir)
    date_keys_df = get_distinct_keys(shop.model("dim_date"), "date_id")
    return join_lookup(shop.orders(), date_keys_df, "date_id", "left_anti").select(
        F.lit("missing_date").alias("issue"),
        "order_id",
        "date_id",
        F.to_date("created_at").alias("created_date"),
    )


def missing_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize affected orders and sales per missing customer or product, for the upstream team."""
    shop = Shop(spark, data_dir)
    missing_key = value_for_tag(
        F.col("issue"), {issue: F.col(key) for key, issue in ORPHAN_ISSUES.items()}
    )
    return (
        DimensionKeys.of(shop)
        .breaks(shop.orders("loaded_at"))
        .groupBy("issue", missing_key.alias("missing_key"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            total(sales()).alias("held_sales"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that lenient parsing in staging turns into nulls, with their counts."""
    shop = Shop(spark, data_dir)

    def count_parse_failures(model: str) -> DataFrame:
        view = VIEWS[model]
        raw_df = shop.source(view.reads)
        columns = [name for name in view.columns if name in PARSED_COLUMNS]
        failure_conditions = {
            c: F.col(c).isNotNull() & F.expr(view.columns[c]).isNull() for c in columns
        }
        raw_text = value_for_tag(
            F.col("column_name"), {name: F.col(name) for name in columns}
        )
        non_null_counts_df = aggregate_per_column(
            raw_df, columns, filled_rows="count({name})"
        )
        return (
            tag_rows(raw_df, "column_name", failure_conditions)
            .groupBy("column_name", raw_text.alias("raw_text"))
            .agg(F.count("*").alias("lost_rows"))
            .join(non_null_counts_df, "column_name")
            .select(
                F.lit(view.reads).alias("table_name"),
                "column_name",
                "raw_text",
                "lost_rows",
                (F.col("lost_rows") / F.col("filled_rows")).alias("column_share"),
            )
        )

    return union_by_name(count_parse_failures(view.name) for view in STAGING_VIEWS)


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate dates, invalid keys and wrong attributes, with order counts."""
    shop = Shop(spark, data_dir)
    calendar_df = shop.model("dim_date").filter(F.col("calendar_date").isNotNull())
    calendar_date = F.col("calendar_date")
    expected_attributes = {
        "year": F.year(calendar_date),
        "month": F.month(calendar_date),
        "day": F.day(calendar_date),
        "day_of_week": F.date_format(calendar_date, "EEEE"),
        "is_weekend": F.weekday(calendar_date) >= 5,
    }
    has_wrong_attribute = any_of(
        ~F.col(name).eqNullSafe(expected)
        for name, expected in expected_attributes.items()
    )
    date_ids_df = calendar_df.groupBy("date_id").agg(
        (F.min(calendar_date) < F.max(calendar_date)).alias("shared_id")
    )
    date_checks_df = (
        calendar_df.join(date_ids_df, "date_id", "left")
        .groupBy(calendar_date)
        .agg(
            F.count("*").alias("listings"),
            F.max(F.col("date_id").isNull() | F.col("shared_id")).alias("badly_keyed"),
            F.max(has_wrong_attribute).alias("misdescribed"),
        )
    )
    issue_conditions = {
        "missing_day": F.col("listings").isNull(),
        "repeated_day": F.col("listings") > 1,
        "bad_key": F.col("badly_keyed"),
        "wrong_attribute": F.col("misdescribed"),
    }
    dates_df = build_date_spine(calendar_df, "calendar_date").join(
        date_checks_df, "calendar_date", "left"
    )
    # Materialize so the join can't push a null check down to the scan and parse timestamps twice.
    order_counts_df = materialize(
        shop.orders().groupBy(F.to_date("created_at").alias("calendar_date")).count()
    )
    return (
        tag_rows(dates_df, "issue", issue_conditions)
        .join(order_counts_df, "calendar_date", "left")
        .select(
            "calendar_date", "issue", F.coalesce("count", F.lit(0)).alias("order_rows")
        )
    )
