"""Test the CLI commands that don't need a built warehouse. The refresh tests cover the rest."""

from __future__ import annotations

import pytest

from orderlens import cli
from tests.comparing import rows


@pytest.fixture
def data_dir(shop, tmp_path) -> str:
    shop.order("o1", purchased="2015-03-01").item("o1").order("o2").item("o2")
    shop.update(1, "o2", "2018-10-01", status="canceled")
    return shop.write_parquet(tmp_path / "sources")


def test_query_writes_all_rows_regardless_of_show_limit(spark, data_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "fact_delivery",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "fact_delivery")), "order_id"
    ) == [("o1",), ("o2",)]


@pytest.mark.parametrize(
    ("command", "reports"), [("profile", 6), ("investigate", 6), ("infer", 1)]
)
def test_csv_exploration_commands_write_reports(
    spark, shop, tmp_path, command, reports
):
    drop = (
        shop.order("o1")
        .item("o1")
        .payment("o1", "99")
        .write_drop(spark, tmp_path / "drop")
    )
    assert (
        cli.main([command, "--drop", drop.folder, "--out", str(tmp_path / "out")]) == 0
    )
    assert len(list((tmp_path / "out").iterdir())) == reports


@pytest.mark.parametrize(
    ("arguments", "table", "days"),
    [
        (["merge", "trade_daily", "--build", "--compact"], "", [20150301, 20180101]),
        (["backfill", "2015-03"], "", [20150301]),
        (
            ["stream", "trade_daily", "--history-start", "2016-01-01"],
            "trade_daily",
            [20180101],
        ),
    ],
)
def test_incremental_jobs_write_expected_dates(
    spark, data_dir, tmp_path, arguments, table, days
):
    assert (
        cli.main([*arguments, "--data", data_dir, "--path", str(tmp_path / "kept")])
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "kept" / table)), "date_key") == [
        (day,) for day in days
    ]


def test_query_covers_all_purchase_dates(spark, data_dir, tmp_path):
    assert (
        cli.main(
            ["query", "trade_daily", "--data", data_dir, "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(str(tmp_path / "out" / "trade_daily")), "date_key"
    ) == [(20150301,), (20180101,)]


def test_check_history_fails_on_gap_between_versions(shop, tmp_path):
    shop.version("s1", 1, 5).version("s1", 6, current=True).write_parquet(tmp_path)
    assert (
        cli.main(["check-history", "--path", str(tmp_path / "seller_history.parquet")])
        == 1
    )
