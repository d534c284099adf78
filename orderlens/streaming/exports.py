"""Streaming ingestion of exported order CSV files, with a per-file load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, total
from orderlens.operators.joins import join_lookup
from orderlens.operators.rows import union_by_name
from orderlens.sources.schemas import to_ddl
from orderlens.sources.scratch import materialize
from orderlens.streaming.orders import OrderFileIngestion

_REJECT_REASONS = ("blank", "malformed", "bad_key")
_LOAD_HISTORY_SCHEMA = {
    **dict.fromkeys(("file_id", "line_count", "landed_rows"), "bigint"),
    **{f"{reason}_lines": "bigint" for reason in _REJECT_REASONS},
    "first_error_line": "bigint",
    "landed_amount": MONEY_TYPE,
    "load_status": "string",
    "file_name": "string",
}


class CsvExportIngestion(OrderFileIngestion):
    """Ingests the lines of plain CSV files from a ``read_text_landing`` stream.

    Files are deduplicated by name, so a redelivered file is loaded only once. ``17.csv`` gets
    ``file_id`` 17; non-numeric names are hashed. Each line is parsed independently, so large files
    can be split across tasks and an unclosed quote corrupts only its own line.
    """

    name = "order_exports"
    sources = ("order_exports",)

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, strict: bool = False
    ):
        super().__init__(spark, out_dir, strict)
        self._history = self.table("load_history", to_ddl(_LOAD_HISTORY_SCHEMA))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Materialize immediately so that a task retry can't assign different IDs to the lines.
        raw_lines = materialize(
            batch_df.withColumn("place", F.monotonically_increasing_id())
        )
        observation = Observation()
        splits = materialize(
            self._new_splits(raw_lines).observe(
                observation, F.min("file_id"), F.max("file_id")
            )
        )
        lines = join_lookup(
            raw_lines, splits.drop("file_name"), ["file_path", "split_start"], "inner"
        )
        lines = lines.selectExpr(
            "file_id", "place + to_line_no AS line_no", "value AS line_text"
        )
        super().apply(lines, label, list(observation.get.values()))
        files = splits.select("file_id", "file_name")
        self._history.append(
            _summarize_files(union_by_name([self._lines.read_batch(label), files])),
            label,
        )

    def publish(self) -> None:
        super().publish()
        self._expose("load_history", self._history)

    def history(self) -> DataFrame:
        """Return one row per loaded file, with its line counts, first error and load status."""
        return self._history.read()

    def _new_splits(self, raw_lines: DataFrame) -> DataFrame:
        """Return the splits of new, deduplicated files, with their row ID to line number offset."""
        numeric_id = F.regexp_extract(
            "file_name", r"\A(0|-?[1-9]\d*)\.csv\z", 1
        ).try_cast("bigint")
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("split_start")
        )
        return (
            raw_lines.groupBy("file_path", "file_name", "split_start")
            .agg(F.max("place").alias("last_place"), F.count("*").alias("lines"))
            .select(
                "file_path",
                "file_name",
                "split_start",
                F.coalesce(numeric_id, F.xxhash64("file_name")).alias("file_id"),
                (cumulative_lines - F.col("last_place")).alias("to_line_no"),
                F.min("file_path")
                .over(Window.partitionBy("file_name"))
                .alias("first_copy"),
            )
            .filter("file_path = first_copy")
            .join(self._history.read(), "file_id", "left_anti")
        )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Aggregate load statistics per file.

    Rows with a null ``line_no`` are placeholders that ensure header-only files are listed too.
    """
    reason = F.col("reason")
    rejected_count = F.count("reason")
    loaded_count = F.count("line_no") - rejected_count
    return (
        lines.groupBy("file_id")
        .agg(
            F.count("line_no"),
            loaded_count,
            *[F.count_if(reason == name) for name in _REJECT_REASONS],
            F.min(F.when(reason.isNotNull(), F.col("line_no"))),
            total(F.when(reason.isNull(), F.col("total_amount"))).cast(MONEY_TYPE),
            F.when(rejected_count == 0, "loaded")
            .when(loaded_count == 0, "failed")
            .otherwise("partial"),
            F.max("file_name"),
        )
        .toDF(*_LOAD_HISTORY_SCHEMA)
    )
