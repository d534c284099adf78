"""Heuristic quality rules evaluated as a short-circuit cascade, using only built-in functions.

Evaluation stops at the first rule that rejects a document, so rule order affects cost but not which
documents are kept. Rules are profiled on a sample and ordered greedily by the number of remaining
documents they reject per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import bind_once, null_to_empty, words
from orderlens.llm.text_measures import compute_text_measures
from orderlens.sources.scratch import materialize, short_lived_scratch

_SAMPLE_TASKS = 4
# Minimum rule cost as a fraction of the baseline scan time; smaller costs can't be measured.
_LEAST_COST = 0.05


@dataclass(frozen=True)
class QualityRule:
    """A named predicate over ``text`` and the ``compute_text_measures`` columns, evaluated on demand."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule(
        "shouting",
        lambda m: 100 * m["n_capitals"] > 35 * F.length(m["text"]).cast("long"),
    ),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 70 * m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = ("n_words",),
    sample_rows: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, the ``measures``, ``kept`` and ``rejected_by`` (first failing rule) per row.

    The requested ``measures`` are computed once per document; others are computed only when a rule
    that uses them is reached. If several rules fail, the one reported depends on the profiled order.

    Rules apply to the full text, with null treated as an empty string. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    outcome = _outcome(order_rules(docs, rules, measures, sample_rows), measures)
    evaluated_df = docs.select("doc_id", outcome.alias("outcome")).select(
        "doc_id", "outcome.*"
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 1000,
) -> DataFrame:
    """Filter to the rows that :func:`apply_rules` keeps, leaving all columns unchanged."""
    measures = ["n_words"]
    outcome = _outcome(order_rules(docs, rules, measures, sample_rows), measures)
    return docs.filter(outcome["rejected_by"].isNull())


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    measures: Sequence[str],
    sample_rows: int,
) -> list[QualityRule]:
    """Order rules to minimise cost on about ``sample_rows`` documents, with ``measures`` precomputed."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = (
        docs.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    )
    with short_lived_scratch():
        sample_df = materialize(
            sampled_texts.select("text", _compute_measures(measures).alias("known"))
        )
        rule_inputs = _build_rule_inputs(F.col("known"), measures)
        predicates = [rule.rejects(rule_inputs).eqNullSafe(True) for rule in rules]
        pattern_counts = sample_df.groupBy(F.array(*predicates)).count().collect()
        scan_time = min(
            _time_predicate(sample_df, F.octet_length("text") > size) for size in (0, 1)
        )
        costs = [
            max(_time_predicate(sample_df, pred) - scan_time, _LEAST_COST * scan_time)
            for pred in predicates
        ]
    return [rules[i] for i in order_by_rejection_per_cost(pattern_counts, costs)]


def order_by_rejection_per_cost(
    pattern_counts: Sequence[tuple[Sequence[bool], int]], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in greedy order, given document counts per combination of failed rules."""
    order, remaining = [], list(range(len(costs)))
    while remaining:
        gains = {
            i: sum(n for fails, n in pattern_counts if fails[i]) / costs[i]
            for i in remaining
        }
        best = max(remaining, key=lambda i: (gains[i], -costs[i]))
        order.append(best)
        remaining.remove(best)
        pattern_counts = [(fails, n) for fails, n in pattern_counts if not fails[best]]
    return order


def _time_predicate(sample_df: DataFrame, test: Column) -> float:
    start_time = time.perf_counter()
    sample_df.select(test).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time


def _compute_measures(measures: Sequence[str]) -> Column:
    def build_struct(tokens: Column) -> Column:
        all_measures = compute_text_measures(null_to_empty("text"), tokens)
        return F.struct(*(all_measures[name].alias(name) for name in measures))

    return bind_once(words(null_to_empty("text")), build_struct)


def _build_rule_inputs(known: Column, measures: Sequence[str]) -> dict[str, Column]:
    text = null_to_empty("text")
    lazy_measures = compute_text_measures(text, words(text))
    return {"text": text, **lazy_measures, **{name: known[name] for name in measures}}


def _outcome(rules: Sequence[QualityRule], measures: Sequence[str]) -> Column:
    def evaluate_rules(known: Column) -> Column:
        rule_inputs = _build_rule_inputs(known, measures)
        rejections = [F.when(rule.rejects(rule_inputs), rule.name) for rule in rules]
        return known.withField(
            "rejected_by", F.coalesce(*rejections, F.lit(None).cast("string"))
        )

    return bind_once(_compute_measures(measures), evaluate_rules)
