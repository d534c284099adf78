"""Near-duplicate detection using min-max hash LSH banding and exact verification.

Candidate pairs are never materialized as rows, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated.
2. Buckets with the same minimum ``doc_id`` are merged into a candidate *pool*, so texts that
   collide in twenty bands are still shuffled and compared only about once.
3. Each pool is split into blocks of bounded size. A task compares the full sets in a *tile* (a pair
   of blocks) and emits at most one edge per document. Tiles of adjacent blocks fully resolve every
   small pool and connect a huge cluster of near-duplicates in linear time.
4. If a large pool still has several components, members with too many unique shingles to match any
   other are pruned. The rest are compared in every tile that could merge two components.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import (
    make_batched_udf,
    to_list_array,
    matrix_to_list_array,
    to_struct_array,
)
from orderlens.llm.minmax_hash import ShingleSets, compute_num_bands
from orderlens.operators.components import find_connected_components
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize, materialize_with_cleanup

# Composite key that identifies a text even if one doc_id has several different texts.
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Every match is verified on the full sets. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often. A block holds about
    ``block_documents`` documents or ``block_shingles`` shingles, whichever is reached first.

    A text that is null or has no words has an empty set and matches nothing. Texts are compared in
    full. Rows sharing a ``doc_id`` are one document, and a row with a null id is never clustered.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    block_documents: int = 400
    block_shingles: int = 400_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        ``component_id`` is the lowest id in the connected component, and that document is the one
        kept. Other columns are ignored, and empty input gives empty output.
        """
        return materialize_with_cleanup(docs.sparkSession, lambda: self._groups(docs))

    def drop_from(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one row per cluster with all its columns."""
        groups_df = self.groups(docs)
        duplicate_counts_df = (
            groups_df.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
        )
        duplicate_ids_df = materialize(duplicate_counts_df.select("doc_id", "kept"))
        unique_df = join_lookup(
            docs, duplicate_ids_df.select("doc_id"), "doc_id", "left_anti"
        )
        repeated_df = join_lookup(
            docs,
            duplicate_ids_df.filter("kept").select("doc_id"),
            "doc_id",
            "left_semi",
        )
        return unique_df.unionByName(repeated_df.dropDuplicates(["doc_id"])).select(
            *docs.columns
        )

    def _groups(self, docs: DataFrame) -> DataFrame:
        texts_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        sketches_df = materialize(self._sketches(texts_df))
        sets_df, edges_df = _deduplicate_shingle_sets(
            sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        )
        members_df = materialize(
            self._in_blocks(materialize(_build_candidate_pools(sets_df)), ["pool"])
        )
        texts_df = materialize(
            join_lookup(
                texts_df,
                members_df.select(*_TEXT_KEY_COLUMNS),
                _TEXT_KEY_COLUMNS,
                "left_semi",
            ).distinct()
        )
        roots_df = find_connected_components(
            edges_df.union(self._links(_build_overlapping_tiles(members_df), texts_df))
        )
        unresolved_df = materialize(
            _filter_multi_component_pools(members_df.filter("blocks > 2"), roots_df)
        )
        if not unresolved_df.isEmpty():
            tiles_df = self._remaining_tiles(
                self._able_to_link(unresolved_df, texts_df)
            )
            roots_df = find_connected_components(
                roots_df.union(self._links(tiles_df, texts_df))
            )
        return _with_component_id(
            sketches_df.select("doc_id", "n_shingles"), roots_df
        ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))

    def _sketches(self, texts_df: DataFrame) -> DataFrame:
        num_bands = compute_num_bands(self.threshold, self.miss_rate)

        def compute_sketches(batch: pa.Array) -> pa.Array:
            shingle_sets = ShingleSets.of(batch, self.shingle_words)
            return to_struct_array(
                n_shingles=shingle_sets.sizes,
                digest=pa.array(shingle_sets.digests(), pa.binary()),
                buckets=matrix_to_list_array(shingle_sets.buckets(num_bands)),
            )

        schema = "n_shingles long, digest binary, buckets array<long>"
        sketch = make_batched_udf(texts_df.sparkSession, compute_sketches, schema)(
            "text"
        )
        return texts_df.select(*_TEXT_KEY_COLUMNS, sketch.alias("sketch")).select(
            *_TEXT_KEY_COLUMNS, "sketch.*"
        )

    def _in_blocks(
        self, members_df: DataFrame, group_columns: Sequence[str]
    ) -> DataFrame:
        """Add each group's block count (``blocks``) and each member's hash-assigned ``block``."""
        min_load = F.lit(1 / self.block_documents)
        load = F.greatest(F.col("n_shingles") / self.block_shingles, min_load)
        num_blocks = F.least(F.ceil(F.sum(load)), F.count("*"))
        large_groups_df = (
            members_df.groupBy(*group_columns)
            .agg(num_blocks.alias("blocks"))
            .filter("blocks > 1")
        )
        joined_df = join_lookup(members_df, large_groups_df, group_columns).fillna(
            {"blocks": 1}
        )
        return joined_df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        )

    def _links(self, tiles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Return edges from each document to the lowest id in its component within each tile."""
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)

        def find_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            shingle_sets = ShingleSets.of(
                tile["text"].combine_chunks(), self.shingle_words
            )
            ids = tile["doc_id"].to_numpy().astype(np.int64)
            roots = ids[shingle_sets.first_reachable(threshold)]
            return pa.table({"node": ids[roots < ids], "root": roots[roots < ids]})

        tile_texts_df = tiles_df.select("pool", "tile", *_TEXT_KEY_COLUMNS).join(
            texts_df.hint("merge"), _TEXT_KEY_COLUMNS
        )
        return tile_texts_df.groupBy("pool", "tile").applyInArrow(
            find_edges, "node long, root long"
        )

    def _able_to_link(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Keep members for which at least ``threshold`` of their shingles occur in other members."""

        def compute_shingles(batch: pa.Array) -> pa.Array:
            shingle_sets = ShingleSets.of(batch, self.shingle_words)
            return to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            )

        shingles = make_batched_udf(
            texts_df.sparkSession, compute_shingles, "array<long>"
        )("text")
        member_texts_df = join_lookup(
            texts_df,
            members_df.select(*_TEXT_KEY_COLUMNS),
            _TEXT_KEY_COLUMNS,
            "left_semi",
        )
        unique_counts_df = (
            member_texts_df.select(
                *_TEXT_KEY_COLUMNS, F.explode_outer(shingles).alias("shingle")
            )
            .groupBy("shingle")
            .agg(
                *(F.min(key).alias(key) for key in _TEXT_KEY_COLUMNS),
                F.count("*").alias("holders"),
            )
            .filter("holders = 1")
            .groupBy(*_TEXT_KEY_COLUMNS)
            .agg(F.count("*").alias("private"))
        )
        n_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
        meets_threshold = n_shared >= F.floor(F.col("n_shingles") * self.threshold)
        return materialize(
            join_lookup(members_df, unique_counts_df, _TEXT_KEY_COLUMNS).filter(
                meets_threshold
            )
        )

    def _remaining_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build all tiles of each pool, except those entirely within its largest component."""
        component_sizes_df = members_df.groupBy("pool", "component_id").count()
        largest_component = F.max(F.struct("count", "component_id"))[
            "component_id"
        ].alias("largest")
        flagged_df = join_lookup(
            members_df,
            component_sizes_df.groupBy("pool").agg(largest_component),
            "pool",
        )
        flagged_df = materialize(
            flagged_df.withColumn("main", F.col("component_id") == F.col("largest"))
        )
        blocked_df = materialize(self._in_blocks(flagged_df, ["pool", "main"]))
        block_counts_df = blocked_df.groupBy("pool").agg(
            F.expr("max(if(main, 0, blocks))").alias("minor_blocks"),
            F.expr("max(if(main, blocks, 0))").alias("main_blocks"),
        )
        multi_component_df = join_lookup(
            blocked_df, block_counts_df.filter("minor_blocks > 0"), "pool", "inner"
        )
        block_id = F.expr("block + if(main, minor_blocks, 0)")
        partner_block_ids = F.expr(
            "sequence(0, minor_blocks + if(main, 0, main_blocks) - 1)"
        )
        tile_id = F.shiftleft(F.least(block_id, "partner"), 32) + F.greatest(
            block_id, "partner"
        )
        return multi_component_df.withColumn(
            "partner", F.explode(partner_block_ids)
        ).withColumn("tile", tile_id)


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document of each distinct set, and edges to it from its duplicates."""
    representative = F.min(F.struct(*_TEXT_KEY_COLUMNS, "n_shingles", "buckets")).alias(
        "first"
    )
    sets_df = sketches_df.groupBy("digest").agg(
        representative, F.max("doc_id").alias("last")
    )
    sets_df = materialize(sets_df.select("digest", "first.*", "last"))
    roots_df = sets_df.filter("doc_id < last").selectExpr(
        "digest", "bigint(doc_id) AS root"
    )
    nodes_df = sketches_df.selectExpr("digest", "bigint(doc_id) AS node")
    return sets_df, join_lookup(nodes_df, roots_df, "digest", "inner").filter(
        "node > root"
    ).drop("digest")


def _build_candidate_pools(sets_df: DataFrame) -> DataFrame:
    entries_df = sets_df.select(
        *_TEXT_KEY_COLUMNS, "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("pool"), F.count("*").alias("n")
    )
    collisions_df = buckets_df.filter("n > 1").select("bucket", "pool")
    return (
        join_lookup(entries_df, collisions_df, "bucket", "inner")
        .drop("bucket")
        .distinct()
    )


def _build_overlapping_tiles(members_df: DataFrame) -> DataFrame:
    """Assign members to tiles, where tile ``t`` contains blocks ``t`` and ``t + 1``."""
    tile_ids = F.expr(
        "sequence(greatest(block - 1, 0), greatest(least(block, blocks - 2), 0))"
    )
    return members_df.withColumn("tile", F.explode(tile_ids))


def _filter_multi_component_pools(
    members_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    labelled_df = materialize(
        _with_component_id(
            members_df.select("pool", *_TEXT_KEY_COLUMNS, "n_shingles"), roots_df
        )
    )
    is_multi_component = (F.min("component_id") < F.max("component_id")).alias("mixed")
    pools_df = labelled_df.groupBy("pool").agg(is_multi_component).filter("mixed")
    return join_lookup(labelled_df, pools_df.select("pool"), "pool", "left_semi")


def _with_component_id(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(df, roots_df.withColumnRenamed("node", "doc_id"), "doc_id")
    return joined_df.select(
        *df.columns, F.coalesce("root", "doc_id").alias("component_id")
    )
