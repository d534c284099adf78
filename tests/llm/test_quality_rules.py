"""Tests for the quality rule cascade: metrics, rule ordering and short-circuit evaluation."""

import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm import quality_rules
from orderlens.llm.quality_rules import (
    TOO_SHORT,
    QualityRule,
    apply_rules,
    order_by_rejection_per_cost,
    filter_by_rules,
    order_rules,
)
from orderlens.llm.queries import rule_verdicts
from orderlens.llm.queries_sql import RULE_VERDICTS_SQL
from tests.llm.corpora import (
    add_duplicate_and_conflicting_columns,
    query_corpus,
    documents,
    generate_spam,
    generate_prose,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("data_dir", ["small", "odd_corpus"], indirect=True)
def test_metrics_and_verdicts_match_reference_sql_without_udfs_or_shuffles(
    spark, data_dir
):
    verdicts_df = rule_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    assert_same_rows(verdicts_df, query_corpus(RULE_VERDICTS_SQL, data_dir))


def test_repetition_metrics_match_hand_computed_values(spark):
    docs = documents(
        spark, ["a b c x a b c", "a a a a", "a a a", "a b c A b c", "k\n \nk\n \nk "]
    )
    metrics_df = apply_rules(docs, [], ["n_repeat_words", "n_dup_lines"]).drop(
        "rejected_by", "kept"
    )
    assert collect_sorted_rows(metrics_df) == [
        (0, 6, 0),
        (1, 4, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 1),
    ]


def test_rule_ordering_counts_only_documents_that_pass_earlier_rules():
    rejection_patterns = [
        ([True, True, False], 50),
        ([False, False, True], 10),
        ([False] * 3, 40),
    ]
    assert order_by_rejection_per_cost(rejection_patterns, [2, 1, 3]) == [1, 2, 0]
    assert order_by_rejection_per_cost(rejection_patterns, [2, 1, 0.1]) == [2, 1, 0]


def test_rule_with_no_rejections_in_sample_is_ordered_last(spark):
    noop_rule = QualityRule("idle", lambda m: m["n_repeat_words"] < 0)
    docs = documents(spark, ["short", generate_prose(1, 99)])
    assert order_rules(docs, [noop_rule, TOO_SHORT], ["n_words"], 100) == [
        TOO_SHORT,
        noop_rule,
    ]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "order_rules", lambda docs, rules, *_: rules)
    raising_rule = QualityRule("trap", lambda m: F.raise_error(m["text"]).isNull())
    verdicts_df = apply_rules(documents(spark, ["short"]), [TOO_SHORT, raising_rule])
    assert collect_sorted_rows(verdicts_df) == [(0, 1, "too_short", False)]


def test_passing_rows_are_unchanged_and_empty_input_returns_empty_result(spark):
    texts = [
        *(generate_spam(n, 200) for n in range(4)),
        generate_prose(4, 50),
        generate_prose(5, 49),
        None,
        generate_prose(7, 9000),
    ]
    docs = add_duplicate_and_conflicting_columns(
        documents(spark, texts), "n_words", "known", "outcome", "kept"
    )
    assert_same_rows(filter_by_rules(docs), docs.filter("doc_id IN (4, 7)"))
    assert apply_rules(docs.limit(0)).isEmpty()
