"""Look up the source tables in a directory, and the models built on them, by name."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.daily_sales import daily_sales
from orderlens.models.views import DIM_DATE, VIEWS, TypedColumn, build_select_exprs
from orderlens.operators.versions import get_latest_records
from orderlens.sources.schemas import SOURCE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class Shop:
    """Reads each source from ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    If ``loaded_before`` is set, sources are read as of that time.
    """

    spark: SparkSession
    data_dir: str
    loaded_before: datetime | None = None

    def path(self, source: str) -> str:
        return f"{self.data_dir}/{source}.parquet"

    def source(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""
        df = self.as_stored(name)
        if name == DIM_DATE.reads:
            cast_rules = {
                c: TypedColumn(data_type)
                for c, data_type in SOURCE_SCHEMAS[name].items()
                if c in df.columns
            }
            df = df.selectExpr(*build_select_exprs(cast_rules, df))
        if self.loaded_before and "loaded_at" in SOURCE_SCHEMAS[name]:
            return df.filter(
                df["loaded_at"] < timestamp_ntz_literal(self.loaded_before)
            )
        return df

    def as_stored(self, name: str) -> DataFrame:
        """Read a source as stored. Only the calendar's schema is inferred: it may be typed or all strings."""
        reader = self.spark.read
        reader = (
            reader
            if name == DIM_DATE.reads
            else reader.schema(to_ddl(SOURCE_SCHEMAS[name]))
        )
        return reader.parquet(self.path(name))

    def model(self, name: str, *passthrough_columns: str) -> DataFrame:
        """Build a model lazily, optionally passing through raw columns such as ``loaded_at``."""
        if name == "fct_daily_sales":
            return daily_sales(self.orders(), self.model("dim_date"))
        view = VIEWS[name]
        if view.reads in VIEWS:
            return view(
                self.model(view.reads, *passthrough_columns), *passthrough_columns
            )
        return view(self.source(view.reads), *passthrough_columns)

    def orders(self, *passthrough_columns: str) -> DataFrame:
        """Return the fact table, with one row per ingested order record."""
        return self.model("fact_orders", *passthrough_columns)

    def current(self, name: str, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of the latest record for each key in a model."""
        key = VIEWS[name].key
        versions_df = self.model(name, "change_no").select(key, "change_no", *columns)
        return get_latest_records(versions_df, key, ["change_no"]).drop("change_no")
