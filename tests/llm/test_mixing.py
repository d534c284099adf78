"""Tests for source mixing against a sequential reference implementation, and for its prefix sums."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm.mixing import SourceMix, weights_by_source
from orderlens.llm.queries import build_production_mix, read_table
from orderlens.llm.ranges import range_partition_id, exclusive_prefix_sum
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    add_duplicate_and_conflicting_columns,
    documents,
    generate_prose,
    split_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def compute_expected_mix(docs):
    rows = sorted(
        docs.select(
            F.xxhash64(F.lit(0), "doc_id"), "doc_id", "source", "text"
        ).collect()
    )
    source_sizes = Counter()
    for _, _, source, text in rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    sampled_words = Counter()
    budgets = {source: int(target + 0.5) for source, target in targets.items()}
    for _, doc_id, source, text in rows * 2:
        sampled_words[doc_id] += (
            word_count := min(len(split_words(text)), budgets[source])
        )
        budgets[source] -= word_count
    return [
        (
            doc_id,
            len(split_words(text)),
            source_sizes[source],
            targets[source],
            sampled_words[doc_id],
            source,
        )
        for _, doc_id, source, text in rows
    ]


@pytest.mark.parametrize("data_dir", ["sample", "odd_corpus"], indirect=True)
def test_amounts_match_sequential_reference(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    amounts_df = build_production_mix(docs).amounts()
    assert not re.search("Python|Arrow", get_physical_plan(amounts_df))
    assert_same_rows(amounts_df, compute_expected_mix(docs))


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_skewed_source_and_edge_case_source_names(spark):
    sources = ["", "Z", "a", "é", "😀", "\uffee", None, *(f"s{n}" for n in range(60))]
    rows = [
        (n, generate_prose(n, n % 9), "en", "hot" if n % 3 else sources[n % 67], 0)
        for n in range(900)
    ]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, (-1, None, None, "wordless", None)]
    ).repartition(5)
    assert_same_rows(build_production_mix(docs).amounts(), compute_expected_mix(docs))


def test_mixed_documents_contain_exactly_the_sampled_words(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], *(generate_prose(n, 30) for n in range(20))]
    docs = add_duplicate_and_conflicting_columns(
        documents(spark, texts), "size", "taken", "row", "key", "origin", "cut"
    )
    mix = build_production_mix(docs)
    actual_counts = Counter()
    expected_counts = Counter()
    mixed_df = mix.documents(length="n_chars")
    assert mixed_df.dtypes == docs.dtypes
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        assert row.taken == "extra"
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in mix.amounts().collect():
        expected_counts[row.doc_id] += row.taken
    assert actual_counts == +expected_counts


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_not_sampled(
    spark,
):
    rows = [(None, "a b c d", "en", "web", 7)] * 4 + [(2, "e f g h", "en", "spam", 7)]
    mix = SourceMix(
        make_df(spark, DOCUMENTS_SCHEMA, rows), weights_by_source({"web": 1}), share=0.6
    )
    assert collect_sorted_rows(mix.amounts().select("doc_id", "taken")) == [
        (None, 3)
    ] * 4 + [(2, 0)]


def test_empty_input_returns_empty_mix(spark):
    mix = build_production_mix(documents(spark, []))
    assert mix.amounts().isEmpty() and mix.documents().isEmpty()


def test_prefix_sum_spreads_skewed_leading_key_across_range_partitions(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 4000, NULL, 'b') AS kind", "id", "2L AS size"
    )
    partitioned_df = df.withColumn("range", range_partition_id(df, ["kind", "id"]))
    prefix_sum = exclusive_prefix_sum(partitioned_df, "range", ["kind", "id"], "size")
    assert collect_sorted_rows(partitioned_df.select("id", prefix_sum)) == [
        (n, 2 * n) for n in range(6000)
    ]
    assert (
        max(size for _, size in partitioned_df.groupBy("range").count().collect())
        < 1200
    )
