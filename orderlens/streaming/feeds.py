"""Streaming readers that apply a source table's schema to a landing directory or message bus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderlens.sources.deliveries import READ_OPTIONS, WRITE_OPTIONS
from orderlens.sources.schemas import SOURCE_SCHEMAS, to_ddl

# By default Spark ignores files a week older than the newest one, which could skip restored files.
_MAX_FILE_AGE = "36500d"


def read_landing(
    spark: SparkSession,
    folder: str,
    source: str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in a landing directory or its subdirectories."""
    reader = _create_stream_reader(spark, max_files_per_batch).options(
        **READ_OPTIONS[file_format]
    )
    return reader.load(folder, file_format, to_ddl(SOURCE_SCHEMAS[source]))


def read_text_landing(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming text files with one line per ``value``, like a message bus source.

    ``file_path``, ``file_name`` and ``split_start`` identify the file and input split that each
    line came from.
    """
    lines = _create_stream_reader(spark, max_files_per_batch).text(folder)
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return lines.select(
        "value", "_metadata.file_path", "_metadata.file_name", split_start
    )


def encode_message(source: str) -> Column:
    """Serialize a source row to the JSON ``value`` column that :func:`decode_messages` reads."""
    return F.to_json(F.struct(*SOURCE_SCHEMAS[source]), WRITE_OPTIONS["json"]).alias(
        "value"
    )


def decode_messages(messages: DataFrame, source: str) -> DataFrame:
    """Parse a stream of messages (e.g. from Kafka) whose ``value`` is a single JSON record.

    ``undecodable`` holds the raw message if it violates the schema or has no key or load time.
    """
    columns = SOURCE_SCHEMAS[source]
    payload = F.col("value").cast("string")
    schema = to_ddl({**columns, "corrupt": "string"})
    record = F.from_json(payload, schema, {"columnNameOfCorruptRecord": "corrupt"})
    parsed_df = messages.filter(F.isnotnull("value")).select(
        "value", F.inline(F.array(record))
    )
    is_invalid = (
        F.isnotnull("corrupt") | F.isnull(next(iter(columns))) | F.isnull("loaded_at")
    )
    return parsed_df.select(*columns, F.when(is_invalid, payload).alias("undecodable"))


def create_empty_source(spark: SparkSession, source: str) -> DataFrame:
    """Return an empty DataFrame with the source's schema, for deriving a job's output schemas."""
    return spark.read.schema(to_ddl(SOURCE_SCHEMAS[source])).parquet()


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, recursiveFileLookup="true"
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
