"""Tests for stored tables, the catalog, file deliveries and the shared scratch directory."""

from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.models.publishing import load_raw_delivery
from orderlens.models.shop import Shop
from orderlens.operators.checks import profile_tables
from orderlens.session import run_in_parallel
from orderlens.sources.deliveries import FILE_FORMATS, read_delivery, write_delivery
from orderlens.sources.schemas import RAW_ZONE_TABLES, SchemaMismatchError, to_ddl
from orderlens.sources.scratch import (
    materialize,
    short_lived_scratch,
    create_temporary_folder,
)
from orderlens.sources.tables import Table
from orderlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    count_shuffled_rows,
)

JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)
NOTES_SCHEMA = {"id": "bigint", "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_labelled_append_is_idempotent_across_table_instances(spark, table, tmp_path):
    assert ids(table.read()) == []
    table.append(spark.range(2), "first")
    reopened = Table(spark, str(tmp_path / "table"))
    reopened.append(spark.range(2), "first")
    reopened.append(spark.range(2, 3), "second")
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.read_batch("second")) == [2]


def test_uncommitted_write_is_not_visible(spark, table, stop_at_commit):
    table.replace(spark.range(1))
    stop_at_commit("table")
    with pytest.raises(OSError):
        table.replace(spark.range(5, 7), "next")
    assert ids(table.read()) == [0]
    table.replace(spark.range(5, 7), "next")
    assert ids(table.read()) == [5, 6]


def test_uncommitted_paths_lists_only_failed_writes(spark, table, stop_at_commit):
    assert table.uncommitted_paths() == []
    table.append(spark.range(1), split={"all": F.lit(True)})
    stop_at_commit("table")
    with pytest.raises(OSError):
        table.replace(spark.range(5, 7))
    table.replace(spark.range(8, 9))
    (uncommitted_path,) = table.uncommitted_paths()
    assert ids(spark.read.parquet(uncommitted_path)) == [5, 6]


def test_replacing_table_from_itself_preserves_old_files(spark, table):
    table.replace(spark.range(2))
    old_df, old_paths = table.read(), table.paths()
    table.replace(old_df.selectExpr("id + 10 AS id"))
    assert (ids(old_df), ids(table.read())) == ([0, 1], [10, 11])
    assert table.superseded_paths() == old_paths


def test_writer_expires_only_its_own_superseded_writes(spark, table, tmp_path):
    Table(spark, str(tmp_path / "table")).replace(spark.range(1))
    written_paths = table.paths()
    for size in (2, 3, 4):
        table.replace(spark.range(size))
        written_paths += table.paths()
    table.expire_own_writes()
    assert [Path(path).exists() for path in written_paths] == [True, False, True, True]
    assert table.superseded_paths() == sorted([written_paths[0], written_paths[2]])


def test_partitioned_writes_to_separate_tables_can_run_concurrently(spark):
    def append_batches(table):
        for _ in range(6):
            table.append(
                spark.range(40),
                split={"even": F.col("id") % 2 == 0, "odd": F.lit(True)},
            )
        return table.read("even").count()

    writers = [
        partial(append_batches, Warehouse(spark).table("numbers")) for _ in range(3)
    ]
    assert run_in_parallel(spark, *writers) == [120] * 3


def test_published_view_reflects_appends_and_overwrites(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    table = warehouse.table("growing.numbers", "id bigint")
    for write, df, expected_ids in (
        (lambda df: None, None, []),
        (table.append, spark.range(1), [0]),
        (table.append, spark.range(1, 2), [0, 1]),
        (table.replace, spark.range(7, 8), [7]),
    ):
        write(df)
        warehouse.publish_view("growing.numbers", table)
        assert ids(spark.sql("SELECT * FROM growing.numbers")) == expected_ids
    assert len(table.superseded_paths()) == 2


def test_partitions_are_appended_or_overwritten_independently(spark, table):
    partitions = {"even": F.col("id") % 2 == 0, "odd": F.lit(True)}
    for df in (spark.range(4), spark.range(4, 5)):
        table.append(df, split=partitions, replacing=["odd"])
    assert (ids(table.read("even")), ids(table.read("odd"))) == ([0, 2, 4], [])


def test_write_fails_when_row_matches_no_partition(spark, table):
    with pytest.raises(JOB_FAILURE_ERRORS, match="belongs to none"):
        table.append(spark.range(2), split={"even": F.col("id") % 2 == 0})
    assert not table.exists()


def test_read_prunes_writes_outside_requested_range(spark, table):
    for start in (0, 10, 20):
        table.append(spark.range(start, start + 2), span=[start, start + 1])
    assert ids(table.read(span=[11, 20])) == [10, 11, 20, 21]


def test_published_table_is_unchanged_until_refresh_succeeds(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    warehouse.replace_table("trial.numbers", spark.range(2))
    with pytest.raises(JOB_FAILURE_ERRORS):
        warehouse.replace_table(
            "trial.numbers", spark.range(3).selectExpr("6 div id AS id")
        )
    assert ids(spark.table("trial.numbers")) == [0, 1]
    warehouse.replace_table("trial.numbers", spark.range(7, 8))
    assert ids(spark.sql("SELECT * FROM trial.numbers")) == [7]
    warehouse.replace_table(
        "trial.numbers", spark.range(1).withColumn("note", F.lit("new"))
    )
    assert spark.table("trial.numbers").columns == ["id", "note"]


def test_managed_table_with_same_name_is_not_replaced(spark, tmp_path):
    spark.range(1).write.saveAsTable("default.owned")
    with pytest.raises(ValueError, match="will not be replaced"):
        Warehouse(spark, str(tmp_path)).replace_table("default.owned", spark.range(5))
    assert ids(spark.table("default.owned")) == [0]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_delivery_round_trip_is_lossless(spark, tmp_path, file_format):
    # Synthetic edge-case strings.
    notes = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        " a\t",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        "\\N",
        "null",
    ]
    notes += ["#x", "\x00", "\ufeffa", "é😀", "x" * 1_200_000]
    df = make_df(
        spark, to_ddl(NOTES_SCHEMA), [*enumerate(notes), (None, None), (None, None)]
    )
    write_delivery(df, str(tmp_path / "notes"), file_format)
    assert_same_rows(
        read_delivery(spark, str(tmp_path / "notes"), NOTES_SCHEMA, file_format), df
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize(
    "columns", ["id bigint", "id bigint, note string, more string"]
)
def test_delivery_with_mismatched_schema_is_rejected(
    spark, tmp_path, file_format, columns
):
    write_delivery(
        make_df(spark, columns, [{"id": 1}]), str(tmp_path / "notes"), file_format
    )
    with pytest.raises(SchemaMismatchError):
        read_delivery(spark, str(tmp_path / "notes"), NOTES_SCHEMA, file_format)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_delivery_is_compressed(spark, tmp_path, file_format):
    note = "left at the front door"
    df = spark.range(5000).withColumn("note", F.lit(note))
    write_delivery(df, str(tmp_path / "notes"), file_format)
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("notes/part-*"))
        < 5000 * len(note) / 3
    )


def test_profile_counts_distinct_ids_exactly_without_full_shuffle(spark):
    edge_df = make_df(
        spark, "id bigint", [(-(2**63),), (2**63 - 1,), (63,), (None,), (None,)]
    )
    df = (
        spark.range(-3200, 3200)
        .union(edge_df)
        .selectExpr("id", "tinyint(id % 100) AS small")
    )
    profile_df = profile_tables({("numbers",): df}, ["table_name"])
    assert collect_sorted_rows(profile_df) == [
        ("numbers", "id", 6405, 2, 6402, None),
        ("numbers", "small", 6405, 2, 199, None),
    ]
    assert count_shuffled_rows(profile_df) < 640


def test_schema_mismatch_in_one_table_rejects_entire_delivery(
    spark, tidy_dir, tmp_path
):
    for name in RAW_ZONE_TABLES:
        df = Shop(spark, tidy_dir).source(name).drop("brand")
        write_delivery(df, str(tmp_path / "in" / name), "csv")
    with pytest.raises(SchemaMismatchError, match="raw_products"):
        load_raw_delivery(
            Warehouse(spark, str(tmp_path / "out")), str(tmp_path / "in"), "csv"
        )
    assert not (tmp_path / "out").exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_context_removes_only_its_own_directories(spark):
    existing_dir = create_temporary_folder(spark, "earlier")
    with short_lived_scratch():
        (scoped_dir,) = run_in_parallel(
            spark, lambda: create_temporary_folder(spark, "own")
        )
        assert Path(scoped_dir).exists()
    assert Path(existing_dir).exists() and not Path(scoped_dir).exists()
