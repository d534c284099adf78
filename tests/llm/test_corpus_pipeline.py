"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds the next."""

from collections import Counter

import corpus_pipeline
from orderlens.llm.queries import read_table
from orderlens.sources.scratch import materialize
from tests.llm.corpora import (
    make_document_rows,
    generate_spam,
    generate_prose,
    split_words,
    write_corpus,
)


def test_filters_bad_documents_at_expected_stage_and_packs_the_rest(spark, tmp_path):
    clean = [generate_prose(seed, 100 + seed) for seed in range(80)]
    short = [generate_prose(seed, 45) for seed in range(80, 90)]
    spam = [generate_spam(seed, 150) for seed in range(20)]
    texts = [*clean, *short, *spam, clean[0], f"{clean[1]} and more"]
    labels = [(doc_id, int(not 90 <= doc_id < 110), 0) for doc_id in range(len(texts))]
    corpus_dir = write_corpus(tmp_path, make_document_rows(texts), labels)
    results = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, classified, rule_filtered, deduplicated, mixed, segments = (
        result.collect() for result in results
    )
    assert sorted(row.doc_id for row in classified) == [*range(90), 110, 111]
    assert sorted(row.doc_id for row in rule_filtered) == [*range(80), 110, 111]
    assert sorted(row.doc_id for row in deduplicated) == [*range(80)]
    word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert abs(mixed_word_count - 1.5 * word_count) < 2
    packed_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in mixed)


def test_pipeline_handles_unlabeled_edge_case_rows(spark, odd_corpus_dir):
    assert {
        segment.doc_id
        for segment in corpus_pipeline.run(spark, odd_corpus_dir).collect()
    } == {12}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
