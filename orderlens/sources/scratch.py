"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.folders import TemporaryFolder

_materialized_dfs: WeakSet[DataFrame] = WeakSet()
_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = TemporaryFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "orderlens"
    )
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return spark.sparkContext.getCheckpointDir()


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the shared folder. It is deleted when the application exits."""
    folder = TemporaryFolder(spark, f"{get_shared_folder(spark)}/orderlens", prefix)
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the temporary folders and materialized data created in the ``with`` block."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.discard()


def write_scratch(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> None:
    """Append Parquet files without dictionary encoding, which doesn't pay off for so few reads."""
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, "append", partition_by
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them.

    Like a checkpoint, this truncates the lineage. Unlike one, it allows column pruning and gives
    the optimizer accurate size statistics. Materializing the result again is a no-op.
    """
    if df in _materialized_dfs:
        return df
    return _materialize_at(create_temporary_folder(df.sparkSession, "pinned"), df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate data it materialized."""
    path = create_temporary_folder(spark, "pinned")
    with short_lived_scratch():
        return _materialize_at(path, compute())


def _materialize_at(path: str, df: DataFrame) -> DataFrame:
    write_scratch(df, path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df
