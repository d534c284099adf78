"""Queries that run each operator with production settings on the corpus tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.html_text import extract_main_text
from orderlens.llm.lm_scoring import score_documents
from orderlens.llm.mixing import SourceMix, round_robin_weights
from orderlens.llm.near_duplicates import NearDuplicateDetector
from orderlens.llm.packing import pack_documents, with_checksums
from orderlens.llm.quality_classifier import QualityClassifier, estimate_class_prior
from orderlens.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from orderlens.llm.subwords import SubwordTokenizer
from orderlens.llm.token_counts import count_tokens

QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 4096
SUBWORD_TOKENIZER_FILE = "word_bpe_49k.json"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scores = fit_classifier(*tables).corpus_scores()
    return scores.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", predicted
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures, whether it fails a base rule, and whether it is kept."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_rules(
        read_table(spark, data_dir, "documents"), measures=measures
    )
    rule_inputs = {name: evaluated_df[name] for name in measures}
    base_failed = TOO_SHORT.rejects(rule_inputs) | REPETITIVE.rejects(rule_inputs)
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    return build_production_mix(read_table(spark, data_dir, "documents")).amounts()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = build_production_pieces(
        read_table(spark, data_dir, "documents"), keep_ids=False
    )
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", "ids_crc32", *position_cols)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at similarity 0.85, and whether it is kept."""
    return NearDuplicateDetector(threshold=0.85).groups(
        read_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, _assign_fold(7) != 2, SUBWORD_TOKENIZER_FILE)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, COUNTING_TOKENIZER_FILE, SEQUENCE_LENGTH).drop("text")


def fit_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the classifier, taking positives and the class prior from labels outside the held-out fold."""
    train_labels = labels.filter(_assign_fold(5) != 0)
    return QualityClassifier.fit(
        docs, train_labels.filter("quality = 1"), estimate_class_prior(train_labels)
    )


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix 1.5 times the corpus size, with weights 5, 2 and 1 and at most 2 epochs per source."""
    return SourceMix(docs, round_robin_weights([5, 2, 1]), share=1.5, max_epochs=2)


def build_production_pieces(docs: DataFrame, keep_ids: bool = True) -> DataFrame:
    """Pack documents into sequences and return the pieces with checksums of their token ids."""
    tokenizer = SubwordTokenizer.load(docs.sparkSession, SUBWORD_TOKENIZER_FILE)
    pieces = pack_documents(docs, tokenizer, EOS_ID, SEQUENCE_LENGTH)
    return with_checksums(pieces, tokenizer, keep_ids)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
