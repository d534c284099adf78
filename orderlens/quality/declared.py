"""Run the declared column tests and audit the declared constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.constraints import STAR_TABLES, StarTable
from orderlens.models.views import VIEWS
from orderlens.operators.checks import aggregate_rows
from orderlens.operators.joins import get_distinct_keys
from orderlens.operators.rows import with_labels, union_by_name

ModelReader = Callable[[str], DataFrame]


class ColumnTest(NamedTuple):
    model: str
    column_name: str
    test_name: str


# SQL that counts failures per test type, given a column ``value`` and its row count (``holders``).
TEST_FAILURE_EXPRS = {
    "not_null": "sum(holders) FILTER (WHERE value IS NULL)",
    "non_negative": "sum(holders) FILTER (WHERE value < 0)",
    "unique": "count(value) FILTER (WHERE holders > 1)",
}
MODEL_TESTS = (
    *[ColumnTest(view.name, view.key, "not_null") for view in VIEWS.values()],
    *[ColumnTest(view.name, view.key, "unique") for view in VIEWS.values()],
    ColumnTest("stg_customers", "email", "not_null"),
)
NON_NEGATIVE_COLUMNS = {
    "fact_orders": ("quantity", "unit_price", "total_amount"),
    "dim_products": ("unit_price",),
    "fct_daily_sales": ("total_qty", "total_sales"),
}


def run_tests(
    read_model: ModelReader, tests: Iterable[ColumnTest] = MODEL_TESTS
) -> DataFrame:
    """Return one row per test with its ``failures`` and ``outcome``, without failing fast."""
    read_model, tests_by_column = cache(read_model), defaultdict(list)
    for model, column, test_name in tests:
        tests_by_column[model, column].append(test_name)
    results_df = union_by_name(
        with_labels(
            _run_column_tests(read_model(model), column, test_names),
            model=model,
            column_name=column,
        )
        for (model, column), test_names in tests_by_column.items()
    )
    return results_df.withColumn(
        "outcome", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def audit_constraints(read_model: ModelReader) -> DataFrame:
    """Return one row per declared constraint with its counts of checked and violating rows."""
    models = {table.name: read_model(table.name) for table in STAR_TABLES}
    return union_by_name(
        with_labels(results_df, model=table.name)
        for table in STAR_TABLES
        for results_df in _audit_table(table, models)
    ).withColumn("passed", F.col("violations") == 0)


def _run_column_tests(
    df: DataFrame, column: str, test_names: Sequence[str]
) -> DataFrame:
    """Run a column's tests in a single scan. Only the unique test requires a shuffle."""
    if "unique" in test_names:
        values_df = _count_by_value(df, column).toDF("value", "holders")
    else:
        values_df = df.selectExpr(f"{column} AS value", "1L AS holders")
    exprs = [
        f"'{t}' AS test_name, coalesce({TEST_FAILURE_EXPRS[t]}, 0) AS failures"
        for t in test_names
    ]
    return aggregate_rows(values_df, exprs)


def _audit_table(
    table: StarTable, models: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield the violation counts for a table's constraints.

    Row-level rules share one scan. Keys are pre-aggregated so that a hot key cannot skew a join.
    """
    df = models[table.name]
    row_rules = {(name, "not_null"): f"{name} IS NULL" for name in table.required}
    row_rules |= {(check.column, "check"): check.broken_when for check in table.checks}
    yield _count_violations(df.withColumn("holders", F.lit(1)), row_rules)

    key_rules = {(table.key, "primary_key"): f"{table.key} IS NULL OR holders > 1"}
    key_rules |= {
        (name, "unique"): f"{name} IS NOT NULL AND holders > 1" for name in table.unique
    }
    for (name, kind), predicate in key_rules.items():
        yield _count_violations(_count_by_value(df, name), {(name, kind): predicate})
    for name, dimension in table.foreign_keys.items():
        dim_keys_df = get_distinct_keys(models[dimension], name).withColumn(
            "known", F.lit(True)
        )
        key_counts_df = _count_by_value(df, name).join(dim_keys_df, name, "left")
        yield _count_violations(key_counts_df, {(name, "foreign_key"): "known IS NULL"})


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("holders"))


def _count_violations(df: DataFrame, rules: Mapping[tuple[str, str], str]) -> DataFrame:
    exprs = [
        f"'{name}' AS column_name, '{kind}' AS constraint_kind,"
        " coalesce(sum(holders), 0) AS rows_checked,"
        f" coalesce(sum(if({predicate}, holders, 0)), 0) AS violations"
        for (name, kind), predicate in rules.items()
    ]
    return aggregate_rows(df, exprs)
