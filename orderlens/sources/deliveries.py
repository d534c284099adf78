"""Lossless reads and writes of source tables delivered as CSV, JSON Lines or Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import SchemaMismatchError, to_ddl

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RFC_4180_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "csv": {**_RFC_4180_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "parquet": {},
}
READ_OPTIONS = {
    # An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them
    # only if nullValue is non-empty, so use a random sentinel that never occurs in the data.
    "csv": {
        **_RFC_4180_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
FILE_FORMATS = tuple(READ_OPTIONS)
# Gzip is not splittable (one task reads a whole file), so cap the number of records per file.
COMPRESSED_TEXT_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}


def write_delivery(rows: DataFrame, path: str, file_format: str) -> None:
    """Write compressed files to a new folder, in the dialect that :func:`read_delivery` reads."""
    compression_options = (
        {"compression": "zstd"} if file_format == "parquet" else COMPRESSED_TEXT_OPTIONS
    )
    rows.write.format(file_format).options(
        **WRITE_OPTIONS[file_format], **compression_options
    ).save(path)


def read_delivery(
    spark: SparkSession, path: str, columns: Mapping[str, str], file_format: str
) -> DataFrame:
    """Read delivered files using the declared schema.

    Column names are validated eagerly, before anything is loaded. A value that doesn't match its
    type, or a CSV file with an inconsistent header, fails the job that reads it.
    """
    actual_columns = _read_column_names(spark, path, file_format, len(columns) + 1)
    if actual_columns and sorted(actual_columns) != sorted(columns):
        raise SchemaMismatchError(
            f"{path} has columns {actual_columns}, not {list(columns)}"
        )
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return reader.schema(to_ddl(columns)).load(path)


def _read_column_names(
    spark: SparkSession, path: str, file_format: str, limit: int
) -> list[str]:
    """Return the files' column names; for JSON at most ``limit``, enough to prove a mismatch."""
    if file_format == "json":
        keys_df = (
            spark.read.text(path)
            .select(F.explode(F.json_object_keys("value")))
            .distinct()
        )
        return [row[0] for row in keys_df.take(limit)]
    reader = spark.read.format(file_format).options(**READ_OPTIONS[file_format])
    return reader.option("mergeSchema", "true").load(path).columns
