"""An exact unigram language model with add-one smoothing that scales to any vocabulary size.

Counts of the most frequent words, which would cause join skew, are broadcast in a size-bounded
table. All other words are looked up with a shuffle join.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    TokenizedTexts,
    map_column_batches,
    coalesce_batches,
    to_list_array,
    prepare_workers,
    iter_slices,
)
from orderlens.sources.scratch import materialize

# Larger slices have a lower ratio of distinct words to tokens.
SPLIT_BYTES = 4 << 20
PARTIAL_SCORE_SCHEMA = "tokens long, known long, logs double, rare_words array<string>"

_SLICES_PER_AGGREGATION = 8
_WORDS_PER_BATCH = 1 << 16
_COMMON_WORDS, _LONGEST_COMMON_WORD = 1 << 18, 64
_TEXT_KEY_COLUMNS = ("doc_id", "text_hash")


class UnigramModel:
    """A unigram model fitted on the word counts of the training documents.

    Tokens are the ASCII-lowercased words plus one end-of-text token. A token seen ``c`` times among
    ``N`` training tokens, ``V`` of them distinct, adds ``log10((c + 1) / (N + V + 1))`` to the score.

    Scoring has two stages so that the first can share a scan of the texts with other work:
    :meth:`splitter` computes partial scores (:data:`PARTIAL_SCORE_SCHEMA`) for each text, and
    :meth:`scores` aggregates them into final scores.
    """

    def __init__(self, training_df: DataFrame, max_common_words: int = _COMMON_WORDS):
        self._counts = materialize(_count_words(training_df.select("text")))
        self._ends = training_df.count()
        count_aggs = F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        total_words, distinct_words = self._counts.agg(*count_aggs).first()
        self._total, self._vocabulary = total_words + self._ends, distinct_words + (
            self._ends > 0
        )
        common_counts = _get_most_frequent_words(self._counts, max_common_words)
        self._common = training_df.sparkSession.sparkContext.broadcast(common_counts)

    def splitter(self) -> Callable[[TokenizedTexts], dict]:
        """Return a batch function that scores each text's common words and lists its ``rare_words``."""
        common_broadcast = self._common
        return lambda tokenized: _compute_partial_scores(
            tokenized, common_broadcast.value
        )

    def scores(self, partial_scores_df: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per distinct
        ``doc_id`` and ``text_hash``. ``partial_scores_df`` must be materialized."""
        rare_df = (
            partial_scores_df.select(
                *_TEXT_KEY_COLUMNS, F.explode("rare_words").alias("word")
            )
            .join(self._counts.hint("shuffle_hash"), "word")
            .selectExpr(*_TEXT_KEY_COLUMNS, "1L AS known", "log10(count + 1) AS logs")
        )
        common_df = partial_scores_df.select(
            *_TEXT_KEY_COLUMNS, "tokens", "known", "logs"
        )
        combined_df = common_df.unionByName(rare_df, allowMissingColumns=True)

        def average_over_duplicates(column: str) -> Column:
            return F.sum(column) / F.count("tokens")

        n_tokens = average_over_duplicates("tokens").cast("long") + 1
        log_count_sum = average_over_duplicates("logs") + math.log10(self._ends + 1)
        return combined_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
            n_tokens.alias("n_tokens"),
            (average_over_duplicates("known").cast("long") + int(self._ends > 0)).alias(
                "n_known"
            ),
            F.lit(self._total).cast("long").alias("train_tokens"),
            (
                log_count_sum
                - n_tokens * math.log10(self._total + self._vocabulary + 1)
            ).alias("base_score"),
        )


def compute_unigram_scores(
    docs_df: DataFrame, is_training: Column, max_common_words: int = _COMMON_WORDS
) -> DataFrame:
    """Fit on the rows matching ``is_training`` and return :meth:`UnigramModel.scores` for all rows."""
    model = UnigramModel(docs_df.filter(is_training), max_common_words)
    score_batch = model.splitter()
    keyed_df = docs_df.select(*text_key_columns(), "text")
    partial_scores_df = map_column_batches(
        keyed_df,
        "text",
        lambda texts: score_batch(TokenizedTexts.of(texts)),
        PARTIAL_SCORE_SCHEMA,
        SPLIT_BYTES,
    )
    return model.scores(materialize(partial_scores_df))


def text_key_columns() -> list[Column]:
    """Return a composite key that identifies a text even if several texts share a ``doc_id``."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def _count_words(docs_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_arrays = (
            batch["text"].fill_null("")
            for batch in coalesce_batches(batches, SPLIT_BYTES)
        )
        count_tables = (
            _counted(texts[row_slice])
            for texts in text_arrays
            for row_slice in iter_slices(texts, SPLIT_BYTES)
        )
        for chunk in itertools.batched(count_tables, _SLICES_PER_AGGREGATION):
            grouped = pa.concat_tables(chunk).group_by("word", use_threads=False)
            yield from grouped.aggregate([("times", "sum")]).to_batches(
                _WORDS_PER_BATCH
            )

    prepare_workers(docs_df.sparkSession)
    partial_counts_df = docs_df.mapInArrow(
        count_partition, "word string, times_sum long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("times_sum").alias("count"))


def _counted(texts: pa.Array) -> pa.Table:
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
    return pa.table({"word": tokenized.vocabulary, "times": counts}).filter(counts > 0)


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short words, selected by a power-of-two minimum count."""
    short_words_df = counts_df.filter(F.octet_length("word") <= _LONGEST_COMMON_WORD)
    bucket = F.floor(F.log2("count"))
    bucket_sizes = dict(short_words_df.groupBy(bucket).count().collect())
    valid_cutoffs = [
        cutoff
        for cutoff in range(65)
        if sum(n for k, n in bucket_sizes.items() if k >= cutoff) <= limit
    ]
    return short_words_df.filter(bucket >= valid_cutoffs[0]).toArrow().combine_chunks()


def _compute_partial_scores(tokenized: TokenizedTexts, common_counts: pa.Table) -> dict:
    lowercase_vocab = pc.ascii_lower(tokenized.vocabulary)
    counts = common_counts["count"].take(
        pc.index_in(lowercase_vocab, value_set=common_counts["word"])
    )
    log_counts = np.log10(counts.fill_null(0).to_numpy() + 1).take(tokenized.codes)
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = rare_indices.searchsorted(tokenized.offsets)
    return {
        "tokens": np.diff(tokenized.offsets),
        "known": np.diff(tokenized.offsets - rare_offsets),
        "logs": np.array(
            [segment.sum() for segment in np.split(log_counts, tokenized.offsets[1:-1])]
        ),
        "rare_words": to_list_array(
            lowercase_vocab.take(tokenized.codes[rare_indices]), rare_offsets
        ),
    }
