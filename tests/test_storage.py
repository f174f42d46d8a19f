"""Tests for snapshots, partitioned table upserts and scratch storage."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col

from orderlens import files
from orderlens.frames import create_small_df
from orderlens.session import materialize, materialized
from orderlens.sources import partitioned
from orderlens.sources.partitioned import PartitionedTable
from orderlens.sources.snapshots import Layer, batch_date, read_snapshot, write_snapshot
from tests.comparing import data_files, rows, settings

MONDAY = date(2018, 10, 15)
TUESDAY = date(2018, 10, 16)


def test_snapshot_replaces_old_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert write_snapshot(spark.range(5), str(tmp_path), MONDAY) == 5
        assert write_snapshot(spark.range(1), str(tmp_path), TUESDAY) == 1
    assert rows(read_snapshot(spark, str(tmp_path))) == [(0, TUESDAY)]


def test_empty_snapshot_is_readable_and_missing_snapshot_raises(spark, tmp_path):
    assert write_snapshot(spark.range(0), str(tmp_path / "empty"), MONDAY) == 0
    empty_df = read_snapshot(spark, str(tmp_path / "empty"))
    assert (empty_df.columns, empty_df.count(), batch_date(empty_df)) == (
        ["id", "dt"],
        0,
        MONDAY,
    )
    (tmp_path / "killed" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path / "killed"), "id bigint")


def test_layer_enforces_schema_and_registers_views(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), {"numbers": "id bigint"})
    layer.write("numbers", spark.range(2), MONDAY)
    with pytest.raises(ValueError, match="numbers must be"):
        layer.write("numbers", spark.range(3).selectExpr("int(id) AS id"), TUESDAY)
    layer.register()
    assert rows(spark.sql("SELECT dt, count(*) FROM numbers GROUP BY dt")) == [
        (MONDAY, 2)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3), spark) as materialized_df:
        assert materialized_df.count() == 3
    assert not any(files.exists(spark, file) for file in materialized_df.inputFiles())


def create_stock_df(spark, *records):
    return create_small_df(spark, records, "sku string, shelf int, units int")


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(
        spark,
        str(tmp_path / "t"),
        "sku string, shelf int, units int, part int",
        col("shelf"),
    )
    assert table.rows().isEmpty()
    table.upsert(
        create_stock_df(
            spark, ("a", 1, 1), ("b", 1, 1), ("c", 2, 1), (None, 3, 1), ("e", 4, 1)
        ),
        ["sku"],
    )
    return table


def test_upsert_keeps_base_files_and_compaction_rewrites_only_changed_partitions(
    spark, table, tmp_path
):
    files_before = set(data_files(tmp_path))
    unaffected_files = data_files(tmp_path / "t" / "part=4")
    changes_df = create_stock_df(
        spark, ("a", 1, 0), ("c", 5, 7), (None, 3, 9), ("new", 1, 2)
    )
    expected = [(None, 3, 9), ("b", 1, 1), ("c", 5, 7), ("e", 4, 1), ("new", 1, 2)]
    for _ in range(2):
        table.upsert(changes_df, ["sku"], keep="units > 0")
        assert rows(table.rows()) == expected
    assert {
        file for file in data_files(tmp_path) if "_changes" not in file.parts
    } == files_before
    assert rows(table.read([2, 5])) == [("c", 5, 7, 5)]

    table.compact()
    assert data_files(tmp_path / "t" / "part=4") == unaffected_files
    assert (
        rows(spark.read.parquet(table.path).drop("part"))
        == rows(table.rows())
        == expected
    )


@pytest.mark.parametrize(("size", "rewritten"), [(50_000, False), (10, True)])
def test_auto_compaction_depends_on_change_to_table_size_ratio(
    spark, table, tmp_path, monkeypatch, size, rewritten
):
    monkeypatch.setattr(partitioned, "MAX_WAITING_BATCHES", 3)
    table.overwrite(
        spark.range(size).selectExpr("string(id) AS sku", "1 AS shelf", "0 AS units")
    )
    files_before = data_files(tmp_path / "t" / "part=1")
    for units in range(1, 6):
        table.upsert(
            create_stock_df(spark, ("0", 1, units), (str(units), 1, units)),
            ["sku"],
            keep="sku != '2'",
        )
    assert rows(table.rows().filter("int(sku) < 5"), "sku", "units") == [
        ("0", 5),
        ("1", 1),
        ("3", 3),
        ("4", 4),
    ]
    assert (data_files(tmp_path / "t" / "part=1") != files_before) == rewritten
    assert len(list(tmp_path.glob("t/_changes/[0-9]*"))) <= 4


def test_batch_with_truncated_index_is_ignored(spark, table, tmp_path):
    for units in (5, 6):
        table.upsert(create_stock_df(spark, ("a", 1, units)), ["sku"])
    files.write_text(
        spark, str(tmp_path / "t" / "_changes" / "index.0.json"), '[2, {"ke'
    )
    assert rows(table.rows().filter("sku = 'a'")) == [("a", 1, 5)]


def test_incompatible_partition_layout_is_rejected_before_writing(
    spark, table, tmp_path
):
    changes_df = create_stock_df(spark, ("a", 1, 1))
    write_snapshot(changes_df, table.path, MONDAY)
    paths_before = sorted(tmp_path.rglob("*"))
    for write, *args in [
        (table.upsert, ["sku"]),
        (table.replace_partitions, [1]),
        (table.append,),
        (table.overwrite,),
    ]:
        with pytest.raises(ValueError, match="not partitioned by part: it holds dt="):
            write(changes_df, *args)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_changing_partition_expression_preserves_all_rows(spark, table):
    shifted_table = PartitionedTable(spark, table.path, table.schema, col("shelf") + 3)
    shifted_table.upsert(create_stock_df(spark, ("a", 2, 5)), ["sku"])
    assert rows(shifted_table.rows(), "sku", "units") == [
        (None, 1),
        ("a", 5),
        ("b", 1),
        ("c", 1),
        ("e", 1),
    ]


def test_upsert_can_delete_all_rows(spark, table):
    table.upsert(materialize(table.rows()), ["sku"], keep="false")
    assert table.rows().isEmpty()
    table.compact()
    assert table.rows().isEmpty()


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "t" / "part=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", delete_partition_and_fail)
        table.upsert(create_stock_df(spark, ("a", 1, 5), ("c", 1, 5)), ["sku"])
        table.compact()

    table.upsert(create_stock_df(spark, ("e", 4, 8)), ["sku"])
    assert rows(table.rows()) == [
        (None, 3, 1),
        ("a", 1, 5),
        ("b", 1, 1),
        ("c", 1, 5),
        ("e", 4, 8),
    ]
