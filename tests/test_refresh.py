"""Tests for the daily refresh from CSV files to marts and its data quality gates."""

from __future__ import annotations

import json
import re
import shutil
from datetime import date
from pathlib import Path

import pytest

from orderlens import cli, files
from orderlens.plans.audit import audit_warehouse
from orderlens.plans.inventory import landing_inventory, warehouse_inventory
from orderlens.plans.refresh import (
    RefreshError,
    refresh_warehouse,
    compute_source_baseline,
)
from orderlens.queries.definitions import sql_definition
from orderlens.queries.inputs import PUBLISHED_PERIOD
from orderlens.session import materialize
from orderlens.sources.catalog import DAILY_SOURCES
from orderlens.sources.drop import SourceDrop
from orderlens.sources.warehouse import MODELLED_TABLES, Warehouse
from tests.comparing import assert_matches_sql, data_files, sort_rows, rows
from tests.shop import make_dirty_shop, make_clean_shop

TODAY = date(2018, 10, 18)
TOMORROW = date(2018, 10, 19)
SOURCE_ROW_COUNTS = {
    name: len(table)
    for name, table in make_clean_shop().rows.items()
    if name in DAILY_SOURCES
}


@pytest.fixture(scope="module")
def drop(spark, tmp_path_factory) -> SourceDrop:
    return make_clean_shop().write_drop(spark, tmp_path_factory.mktemp("drop"))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return make_clean_shop().write_parquet(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def baseline(spark):
    return compute_source_baseline(spark, make_clean_shop().market(spark))


@pytest.fixture(scope="module")
def first_run(spark, drop, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    return root, refresh_warehouse(
        drop, Warehouse.at(spark, str(root)), TODAY, PUBLISHED_PERIOD, SOURCE_ROW_COUNTS
    )


@pytest.fixture
def root(first_run, tmp_path) -> Path:
    """Copy the refreshed warehouse so that each test can safely modify it."""
    return shutil.copytree(first_run[0], tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, root) -> Warehouse:
    return Warehouse.at(spark, str(root))


def get_step_statuses(result) -> list[str]:
    return [step.status for step in result.steps]


def get_failed_check_names(result) -> set[str]:
    return {check[0] for step in result.steps for check in step.failed_checks}


def test_valid_source_drop_passes_all_91_checks(spark, first_run):
    _, result = first_run
    result.raise_on_failure()
    assert rows(
        result.report(spark).filter("check_cnt IS NOT NULL"),
        "step_no",
        "check_cnt",
        "failed_cnt",
    ) == [
        (2, 20, 0),
        (4, 44, 0),
        (7, 27, 0),
    ]


def test_rerun_recovers_from_interrupted_run(drop, root, warehouse, data_dir):
    # Simulate an interrupted run with one truncated file and one missing table.
    truncated_file = data_files(root / "landing" / "raw_order_items")[0]
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    shutil.rmtree(root / "landing" / "raw_reviews")
    stale_files = set(data_files(root))
    assert get_failed_check_names(
        refresh_warehouse(drop, warehouse, TODAY, steps=["reconcile_landing"])
    ) == {
        "raw_order_items",
        "raw_reviews",
    }

    assert (
        get_step_statuses(
            refresh_warehouse(drop, warehouse, TOMORROW, PUBLISHED_PERIOD)
        )
        == ["ok"] * 7
    )
    assert not stale_files & set(data_files(root))
    assert rows(warehouse_inventory(warehouse), "dt") == [(TOMORROW,)] * 26
    for table in MODELLED_TABLES:
        assert_matches_sql(warehouse.read(table), sql_definition(table), data_dir)


def test_duplicate_payments_leave_summaries_and_marts_unchanged(
    spark, root, warehouse, tmp_path
):
    shop = make_clean_shop()
    shop.add("raw_payments", *shop.rows["raw_payments"][0])
    downstream_files = data_files(root / "summary") + data_files(root / "mart")
    result = refresh_warehouse(shop.write_drop(spark, tmp_path), warehouse, TOMORROW)
    assert get_step_statuses(result) == [
        "ok",
        "ok",
        "ok",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert get_failed_check_names(result) == {"dup_payment_keys"}
    assert data_files(root / "summary") + data_files(root / "mart") == downstream_files
    with pytest.raises(RefreshError, match="reconcile_detail_layer failed: 1 of 44"):
        result.raise_on_failure()


def test_malformed_text_lands_unchanged_and_fails_detail_build(
    spark, root, warehouse, tmp_path
):
    shop = make_dirty_shop()
    detail_files = data_files(root / "detail")
    result = refresh_warehouse(shop.write_drop(spark, tmp_path), warehouse, TOMORROW)
    assert get_step_statuses(result)[:4] == ["ok", "ok", "failed", "skipped"]
    assert "malformed values" in result.steps[2].error
    assert data_files(root / "detail") == detail_files
    for name in DAILY_SOURCES:
        assert rows(warehouse.read(name)) == sort_rows(
            [value or None for value in row] for row in shop.rows[name]
        )
    comments = [row[3] for row in shop.rows["raw_reviews"]]
    inventory_df = landing_inventory(warehouse.landing).filter(
        "column_name = 'review_comment_message'"
    )
    assert rows(inventory_df, "null_cnt", "byte_cnt") == [
        (
            sum(not comment for comment in comments),
            sum(len(comment.encode()) for comment in comments if comment),
        )
    ]


def test_malformed_value_in_orphan_row_fails_detail_build(spark, warehouse, tmp_path):
    drop = (
        make_clean_shop()
        .item("no_such_order", price="free")
        .write_drop(spark, tmp_path)
    )
    result = refresh_warehouse(
        drop, warehouse, TOMORROW, steps=["land_sources", "build_detail_layer"]
    )
    assert "raw_order_items.price = 'free'" in result.steps[1].error


@pytest.mark.parametrize(
    ("file_name", "complaint"),
    [("absent.csv", "is missing"), ("raw_orders.csv", "lacks the columns")],
)
def test_missing_file_or_columns_leave_warehouse_unchanged(
    spark, drop, root, warehouse, file_name, complaint
):
    files_before = data_files(root)
    result = refresh_warehouse(
        SourceDrop(spark, drop.folder, {"raw_sellers": file_name}), warehouse, TOMORROW
    )
    assert get_step_statuses(result) == ["failed"] + ["skipped"] * 6
    assert complaint in result.steps[0].error
    assert data_files(root) == files_before


def test_landing_gate_fails_on_wrong_missing_or_misnamed_row_count(drop, warehouse):
    counts = {
        name: count + (name == "raw_sellers")
        for name, count in SOURCE_ROW_COUNTS.items()
        if name != "raw_orders"
    }
    result = refresh_warehouse(
        drop, warehouse, TODAY, expected_rows=counts, steps=["reconcile_landing"]
    )
    assert [check[:2] for check in result.steps[0].failed_checks] == [
        ("raw_orders", "rows"),
        ("raw_sellers", "rows"),
    ]
    result = refresh_warehouse(
        drop,
        warehouse,
        TODAY,
        expected_rows=SOURCE_ROW_COUNTS | {"orders": 1},
        steps=["reconcile_landing"],
    )
    assert "unknown tables: orders" in result.steps[0].error


def test_corrupt_record_leaves_landing_tables_unchanged(
    spark, root, warehouse, tmp_path
):
    files_before = data_files(root)
    corrupt_drop = (
        make_clean_shop()
        .add("raw_payments", "too", "short")
        .write_drop(spark, tmp_path)
    )
    assert get_step_statuses(
        refresh_warehouse(corrupt_drop, warehouse, TOMORROW, steps=["land_sources"])
    ) == ["failed"]
    assert data_files(root) == files_before


@pytest.mark.parametrize("years", [-4, 4])
def test_default_period_is_derived_from_order_dates(
    spark, first_run, tmp_path, capsys, years
):
    shop = make_clean_shop()
    root = str(tmp_path / "warehouse")
    shop.rows["raw_orders"] = [
        tuple(
            re.sub(r"^\d{4}(?=-)", lambda match: str(int(match[0]) + years), value)
            for value in order
        )
        for order in shop.rows["raw_orders"]
    ]
    step_args = [
        arg for step in first_run[1].steps if step.rows for arg in ("--step", step.step)
    ]
    drop = shop.write_drop(spark, tmp_path / "drop")
    assert (
        cli.main(
            [
                "refresh",
                "--drop",
                drop.folder,
                "--warehouse",
                root,
                "--dt",
                str(TODAY),
                *step_args,
            ]
        )
        == 0
    )

    printed_counts = dict(
        re.findall(r"\|(\w+) *\|(\d+) *\|\n", capsys.readouterr().out)
    )
    original_counts = dict(rows(first_run[1].tables(spark), "table_name", "row_cnt"))
    for table in ("fact_order_item", "repurchase"):
        assert int(printed_counts[table]) == original_counts[table]
    cohorts_df = Warehouse.at(spark, str(first_run[0])).read("retention_cohort")
    last_purchase = max(order[3] for order in make_clean_shop().rows["raw_orders"])
    assert (
        int(printed_counts["retention_cohort"])
        == cohorts_df.filter(f"cohort_date + n <= date('{last_purchase}')").count()
    )
    assert min(
        rows(Warehouse.at(spark, root).read("user_summary"), "recency_days")
    ) == (1,)


def test_explicit_period_logs_excluded_purchase_count(drop, root, caplog):
    step_args = [
        "--dt",
        str(TODAY),
        "--step",
        "build_detail_layer",
        "--history-start",
        "2018-01-01",
    ]
    assert (
        cli.main(
            ["refresh", "--drop", drop.folder, "--warehouse", str(root), *step_args]
        )
        == 0
    )
    assert (
        f"{sum(order[3] < '2018' for order in make_clean_shop().rows['raw_orders'])} purchases lie outside"
        in caplog.text
    )


def test_missing_zero_gmv_day_fails_row_count_check(drop, warehouse, baseline):
    warehouse.write(
        {"trade_daily": materialize(warehouse.read("trade_daily").filter("gmv > 0"))},
        TODAY,
    )
    result = refresh_warehouse(
        drop,
        warehouse,
        TODAY,
        baseline=baseline,
        steps=["reconcile_summaries_and_marts"],
    )
    assert get_failed_check_names(result) == {"C1"}


def test_audit_runs_all_gates_against_frozen_baseline(
    spark, drop, root, warehouse, tmp_path
):
    baseline_path = str(tmp_path / "baseline.json")
    path_args = ["--drop", drop.folder, "--baseline", baseline_path]
    assert (
        cli.main(["freeze", *path_args, "--last-day", str(PUBLISHED_PERIOD.last_day)])
        == 0
    )
    assert cli.main(["audit", *path_args, "--warehouse", str(root)]) == 0

    baseline_metrics = json.loads(files.read_text(spark, baseline_path))
    del baseline_metrics["raw_sellers.rows"]
    files.write_text(spark, baseline_path, json.dumps(baseline_metrics))
    shutil.rmtree(root / "detail" / "dim_product")
    warehouse.write(
        {"retention_cohort": materialize(warehouse.read("retention_cohort").offset(1))},
        TODAY,
    )
    files_before = data_files(root)
    report_df = audit_warehouse(drop, warehouse, baseline_path)
    assert report_df.count() == 99 and data_files(root) == files_before
    assert rows(report_df.filter("NOT passed"), "gate", "check_name") == [
        ("detail", "rows_dim_product"),
        ("landing", "raw_sellers.rows"),
        ("summary_mart", "rows_retention_cohort"),
    ]


def test_detail_gate_detects_each_type_of_corruption(drop, root, warehouse, baseline):
    corruptions = {
        "dim_date": lambda df: df.filter("date_key < 20181231"),
        "dim_seller": lambda df: df.withColumn("is_current", df.seller_key > 0),
        "fact_order_item": lambda df: df.withColumn("item_price", df.item_price + 0.01),
        "fact_payment": lambda df: df.withColumn(
            "is_not_defined_payment", 1 - df.is_not_defined_payment
        ),
    }
    warehouse.write(
        {
            name: materialize(corrupt(warehouse.read(name)))
            for name, corrupt in corruptions.items()
        },
        TODAY,
    )
    shutil.rmtree(root / "detail" / "dim_product")
    result = refresh_warehouse(
        drop, warehouse, TODAY, baseline=baseline, steps=["reconcile_detail_layer"]
    )
    assert get_failed_check_names(result) == {
        "rows_dim_date",
        "calendar_last",
        "seller_current",
        "gmv",
        "undefined_payments",
        "rows_dim_product",
    }


def test_summary_mart_gate_detects_missing_rows_and_unreadable_tables(
    drop, root, warehouse, baseline
):
    warehouse.write(
        {
            "rfm_segment": materialize(
                warehouse.read("rfm_segment").filter("rfm_segment != 'key_value'")
            )
        },
        TODAY,
    )
    for table in ("summary/trade_daily", "mart/trade_trend"):
        shutil.rmtree(root / table)
    result = refresh_warehouse(
        drop,
        warehouse,
        TODAY,
        baseline=baseline,
        steps=["reconcile_summaries_and_marts"],
    )
    assert get_failed_check_names(result) == {
        "B1",
        "B2",
        "B3",
        "C1",
        "C2",
        "C7",
        "C8",
        "C9",
    }


@pytest.mark.parametrize(
    "step", ["build_detail_layer", "build_summary_layer", "build_mart_layer"]
)
def test_build_fails_when_input_layer_is_missing(spark, drop, tmp_path, step):
    assert get_step_statuses(
        refresh_warehouse(drop, Warehouse.at(spark, str(tmp_path)), TODAY, steps=[step])
    ) == ["failed"]
    assert not data_files(tmp_path)


def test_layer_path_can_be_overridden(spark, drop, root, tmp_path):
    other_warehouse = Warehouse.at(
        spark, str(tmp_path / "other"), detail=str(root / "detail")
    )
    assert get_step_statuses(
        refresh_warehouse(drop, other_warehouse, TODAY, steps=["build_summary_layer"])
    ) == ["ok"]
    assert [path.name for path in (tmp_path / "other").iterdir()] == ["summary"]


def test_cli_reconciles_against_frozen_baseline(drop, root, tmp_path, capsys):
    path_args = ["--drop", drop.folder, "--warehouse", str(root)]
    baseline_path = tmp_path / "baseline.json"
    refresh_args = [
        "refresh",
        *path_args,
        "--dt",
        str(TODAY),
        "--step",
        "reconcile_detail_layer",
        "--baseline",
        str(baseline_path),
    ]
    assert cli.main(["baseline", *path_args]) == 0
    baseline_metrics = json.loads(capsys.readouterr().out)

    baseline_path.write_text(json.dumps(baseline_metrics))
    assert cli.main(refresh_args) == 0
    baseline_path.write_text(json.dumps(baseline_metrics | {"gmv": 1}))
    assert cli.main(refresh_args) == 1
    assert "step reconcile_detail_layer failed" in capsys.readouterr().err


def test_cli_runs_sql_across_layers(root, capsys):
    statement = (
        "SELECT count(*) AS n FROM raw_orders JOIN fact_delivery USING (order_id, dt)"
    )
    assert cli.main(["sql", "--warehouse", str(root), statement]) == 0
    assert "|240|" in capsys.readouterr().out
