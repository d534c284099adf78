"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a SparkSession, the output of the previous stage and the source table
directory. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import queries
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.quality_rules import filter_by_rules
from orderlens.session import build_session
from orderlens.sources.scratch import materialize_with_cleanup


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    classifier = queries.fit_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return classifier.keep_good(docs, queries.QUALITY_THRESHOLD)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return NearDuplicateDetector(threshold=0.8, shingle_words=5).drop_from(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents so that every source meets its budget."""
    return queries.build_production_mix(docs).documents(length="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 4,096-token sequences, with their ids."""
    return queries.build_production_pieces(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and their labels"
    )
    parser.add_argument(
        "--out-dir", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
