"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.queries.definitions import sql_definition
from orderlens.queries.inputs import load_marketplace
from orderlens.sources.partitioned import PartitionedTable
from orderlens.streaming.order_feed import (
    OrderState,
    StatusWindows,
    UpdateLanding,
    status_windows,
)
from orderlens.streaming.runner import read_stream
from orderlens.streaming.sales import LiveTradeDaily, PaymentMatching
from tests.comparing import assert_matches_sql, rows
from tests.shop import make_dirty_shop, write_rows

NUM_CHUNKS = 3


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch):
    """Run a job on three interleaved chunks of the dirty tables, injecting one failure after a partial batch write."""

    def run(job, sources: list[str], stop_after: str) -> None:
        def write_chunk(index: int) -> None:
            for name in sources:
                write_rows(
                    name,
                    make_dirty_shop().rows[name][index::NUM_CHUNKS],
                    tmp_path / f"{name}.parquet" / f"{index}.parquet",
                )

        def process_available() -> None:
            job.start(
                *(
                    read_stream(spark, str(tmp_path), name, files_per_batch=1)
                    for name in sources
                )
            ).awaitTermination()

        def write_and_fail(
            *args, original_write=getattr(PartitionedTable, stop_after)
        ) -> None:
            original_write(*args)
            raise InterruptedError("stopped by the test")

        write_chunk(0)
        process_available()
        write_chunk(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(PartitionedTable, stop_after, write_and_fail)
            process_available()
        write_chunk(2)
        process_available()

    return run


@pytest.fixture
def root(tmp_path: Path) -> str:
    return str(tmp_path / "job")


@pytest.mark.parametrize("stop_after", ["append", "upsert"])
def test_live_trade_daily(spark, root, run_in_pieces, awkward_dir, stop_after):
    job = LiveTradeDaily(spark, root, load_marketplace(spark, awkward_dir))
    run_in_pieces(job, ["raw_order_items"], stop_after)
    assert_matches_sql(job.read(), sql_definition("trade_daily"), awkward_dir)


def test_item_micro_batches_do_not_rescan_source_orders(
    spark, root, awkward_dir, monkeypatch
):
    input_files = []
    monkeypatch.setattr(
        LiveTradeDaily,
        "_apply_batch",
        lambda _, purchases_df, *__: input_files.extend(purchases_df.inputFiles()),
    )
    job = LiveTradeDaily(spark, root, load_marketplace(spark, awkward_dir))
    job.start(read_stream(spark, awkward_dir, "raw_order_items")).awaitTermination()
    assert input_files and not any(awkward_dir in file for file in input_files)


def test_payment_matching(spark, root, run_in_pieces, awkward_dir):
    job = PaymentMatching(spark, root)
    run_in_pieces(job, ["raw_order_items", "raw_payments"], stop_after="upsert")
    assert_matches_sql(
        job.read(), sql_definition("stream_payment_matching"), awkward_dir
    )


def test_running_query_resolves_and_reopens_payment_issue(spark, root, tmp_path, shop):
    shop.item("o1", "10").item("o1", "5").payment("o1", "10")
    sources = ["raw_order_items", "raw_payments"]
    for name in sources:
        (tmp_path / f"{name}.parquet").mkdir()
    job = PaymentMatching(spark, root, buckets=2)
    query = job.start(
        *(read_stream(spark, str(tmp_path), name) for name in sources),
        interval="100 milliseconds",
    )

    def ingest_row_and_get_issues(name: str, row_index: int) -> list[tuple]:
        write_rows(name, [shop.rows[name][row_index]], tmp_path / "incoming.parquet")
        (tmp_path / "incoming.parquet").rename(
            tmp_path / f"{name}.parquet" / f"{row_index}.parquet"
        )
        query.processAllAvailable()
        query.processAllAvailable()
        return rows(job.read(), "issue")

    try:
        assert ingest_row_and_get_issues("raw_payments", 0) == [("no_items",)]
        assert ingest_row_and_get_issues("raw_order_items", 0) == []
        assert ingest_row_and_get_issues("raw_order_items", 1) == [("underpaid",)]
    finally:
        query.stop()


def test_update_is_late_when_it_arrives_at_or_after_window_end(spark, shop):
    shop.update(1, "o1", "2017-10-15 00:59:59.900", "2017-10-15 01:00:00")
    shop.update(2, "o2", "2017-10-15 00:00:00", "2017-10-15 00:59:59.900")
    (window,) = rows(status_windows(shop.market(spark).order_updates))
    assert (str(window[0]), *window[1:]) == (
        "2017-10-15 00:00:00",
        "delivered",
        2,
        1,
        3599,
    )
