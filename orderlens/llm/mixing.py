"""Mixing sources to target weights, to the word. Built-in functions only.

A source's budget is some whole epochs and a rest. Its documents get hash-random keys and are
range-sorted, so that even one huge source spreads over all tasks, and prefix sums of their sizes
find the document at which the rest runs out. That cut is all that is kept of the sort: a document
is compared with its source's cut, and texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    long_array_literal,
    null_to_empty,
    word_count,
)
from orderlens.llm.ranges import range_partition_id, exclusive_prefix_sum
from orderlens.operators.joins import LookupTable, join_lookup
from orderlens.sources.scratch import materialize

# A source's weight, from its name and its place (from 0) among all names by code point, null last.
WeightFn = Callable[[Column, Column], Column]

_SAMPLING_COLUMNS = ("key", "doc_id", "size")


def round_robin_weights(cycle: Sequence[int]) -> WeightFn:
    """Deal the weights to the sources in the order of their names, again and again."""
    return lambda _, place: long_array_literal(cycle)[(place % len(cycle)).cast("int")]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Weights by source name. Any other source, and the null one, gets ``default``."""
    return lambda source, _: F.coalesce(
        *(F.when(source == name, float(weight)) for name, weight in weights.items()),
        F.lit(default),
    )


class SourceMix:
    """How many words of each document go into a mix of ``share`` times the corpus's words.

    Sources share that total by weight. None gives more than ``max_epochs`` times its size, and the
    excess is shared among the others in the same way. A source's taken words equal its target,
    rounded to a whole word. The outcome depends on ``seed`` and not on the partitioning.

    A null text has no words, and null is a source like any other. Each of several repeated rows
    counts; if the cut falls on them they give equal parts, rounded down. An empty table gives an
    empty mix, and columns besides ``doc_id``, ``source`` and ``text`` play no part.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFn,
        share: float = 1.0,
        max_epochs: int = 2,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        self._sized = materialize(docs.select(*self._draw_columns()))
        sources = _compute_source_stats(self._sized, weights)
        targets = sources.withColumn(
            "target", _compute_target_words(sources, share, max_epochs)
        )
        self._cuts = LookupTable(materialize(_cuts(self._sized, targets)), "origin")

    def amounts(self) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``."""
        return self._with_taken(self._sized).select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self, length: str | None = None) -> DataFrame:
        """The mix itself: each row once per epoch that takes it, with all its columns.

        The text at a source's cut ends after its last taken word, and the column ``length``, if
        there is one, then has its new number of characters. Rows without words are left out.
        """
        rows = self._docs.select(F.struct("*").alias("row"), *self._draw_columns())
        chosen = self._with_taken(rows).select("row", "size", "taken")
        size = F.col("size")
        taken = F.col("taken")
        text = F.col("row.text")
        still_to_take = F.when(taken > 0, F.sequence(taken, F.lit(1), -size))
        epochs = chosen.select("row", "size", F.explode(still_to_take).alias("taken"))
        cut = F.col("row").withField("text", _truncate_to_words(text, taken))
        if length in self._docs.columns:
            cut = cut.withField(
                length, F.length(_truncate_to_words(text, taken)).cast("long")
            )
        row = F.when(taken < size, cut).otherwise(F.col("row"))
        return epochs.select(row.alias("row")).select("row.*")

    def _draw_columns(self) -> list[Column]:
        """As a struct, the source sorts null last and joins on null too."""
        return [
            F.struct(F.isnull("source").alias("unnamed"), "source").alias("origin"),
            F.xxhash64(F.lit(self._seed), "doc_id").alias("key"),
            F.col("doc_id"),
            word_count(null_to_empty("text")).alias("size"),
        ]

    def _with_taken(self, rows: DataFrame) -> DataFrame:
        draw = F.struct(*_SAMPLING_COLUMNS)
        cut = F.col("cut")
        size = F.col("size")
        in_last_epoch = (
            F.when(draw < cut, size).when(draw == cut, F.col("at_cut")).otherwise(0)
        )
        return self._cuts.join(rows).withColumn(
            "taken", F.col("epochs") * size + in_last_epoch
        )


def _compute_source_stats(sized: DataFrame, weights: WeightFn) -> DataFrame:
    """Each source's size, its weight, and where it starts when all are laid end to end."""
    sizes = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.lit(1).alias("one")
    )
    sizes = materialize(sizes)
    ranged = sizes.withColumn("range", range_partition_id(sizes, ["origin"]))
    placed = ranged.withColumns(
        {
            "place": exclusive_prefix_sum(ranged, "range", ["origin"], "one"),
            "start": exclusive_prefix_sum(ranged, "range", ["origin"], "source_size"),
        }
    )
    weight = weights(F.col("origin.source"), F.col("place")).cast("double")
    return materialize(
        placed.select("origin", "source_size", "start", weight.alias("weight"))
    )


def _compute_target_words(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Raise the words per unit of weight until the sources below their limits hold all excess."""
    limit = F.col("source_size").cast("double") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        full = (weight > 0) & (weight * level >= limit)
        unplaced = share * F.sum("source_size") - F.sum(
            F.when(full, limit).otherwise(0)
        )
        (raised,) = sources.agg(
            F.try_divide(unplaced, F.sum(F.when(~full, weight)))
        ).first()
        if raised is None or raised <= level:
            return F.least(weight * level, limit)
        level = raised


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source with its whole ``epochs``, the draw at its ``cut`` and the words ``at_cut``."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "*",
        "budget DIV greatest(source_size, 1) AS epochs",
        "start + budget % greatest(source_size, 1) AS stop",
    )
    order = ["origin", *_SAMPLING_COLUMNS]
    draws = sized.groupBy(*order).agg(
        F.count("*").alias("copies"), F.sum("size").alias("words")
    )
    ranged = draws.withColumn("range", range_partition_id(sized, order))
    summed = ranged.withColumn(
        "before", exclusive_prefix_sum(ranged, "range", order, "words")
    )
    cuts = (
        join_lookup(summed, budgets.select("origin", "stop"), "origin", "inner")
        .filter("before <= stop AND stop < before + words")
        .select(
            "origin",
            F.struct(*_SAMPLING_COLUMNS).alias("cut"),
            F.expr("(stop - before) DIV copies").alias("at_cut"),
        )
    )
    return budgets.select("origin", "source_size", "target", "epochs").join(
        cuts, "origin", "left"
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    spaced_words = F.regexp_extract_all(
        text, F.lit(rf"\G(?>{WHITESPACE_PATTERN})?{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(spaced_words, 1, count.cast("int")), "")
