"""Build the four layers of the warehouse. Each job overwrites its tables and returns their row counts.

A job opens all of its inputs before writing, so a missing input leaves the layer unchanged.
If no ``period`` is given, the summaries and marts use the detail layer's period.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from orderlens import files
from orderlens.functions.parsing import ColumnType, is_lost, parse
from orderlens.operators import facts, marts, summaries
from orderlens.operators.profiling import malformed_values
from orderlens.period import Period
from orderlens.plans.marketplace import Marketplace
from orderlens.session import map_concurrently, run_concurrently, temporary_scratch_dir
from orderlens.sources.catalog import DAILY_SOURCES, Sources
from orderlens.sources.drop import SourceDrop
from orderlens.sources.feed_log import FeedLog
from orderlens.sources.snapshots import Layer, publish_snapshot, write_snapshot
from orderlens.sources.warehouse import DETAIL_SCHEMAS, Warehouse

# No table is built from these columns, so malformed values in them do not fail the build.
UNUSED_COLUMNS = {"review_answer_timestamp"}

SUMMARY_INPUTS = (
    "fact_order_item",
    "fact_payment",
    "fact_review",
    "fact_delivery",
    "dim_product",
)
MART_INPUTS = ("fact_delivery", "trade_daily", "user_summary")


class MalformedSourceError(ValueError):
    """Raised when a source value cannot be parsed as the expected number or timestamp."""


def land_sources(drop: SourceDrop, landing: Layer, dt: date) -> dict[str, int]:
    """Ingest the nine exports unchanged as string columns. No table is replaced until all files have been parsed."""
    spark = landing.spark
    with temporary_scratch_dir(spark, "landing") as staging_dir:

        def stage(name: str) -> None:
            drop.consume(
                name, lambda table: write_snapshot(table, f"{staging_dir}/{name}", dt)
            )

        def publish(name: str) -> int:
            return publish_snapshot(
                spark, f"{staging_dir}/{name}", landing.path(name), dt
            )

        map_concurrently(spark, stage, DAILY_SOURCES)
        return map_concurrently(spark, publish, DAILY_SOURCES)


def load_marketplace_from_landing(
    landing: Layer, seller_moves: DataFrame, period: Period | None = None
) -> Marketplace:
    """Load a ``Marketplace`` from the landing layer. Raises if a table is missing."""
    tables = {name: landing.read(name) for name in DAILY_SOURCES} | {
        "seller_moves": seller_moves
    }
    return Marketplace(Sources(tables.__getitem__), period)


def build_detail_layer(market: Marketplace, detail: Layer, dt: date) -> dict[str, int]:
    """Write the typed star schema. A malformed number or timestamp in any used daily source column fails the job."""
    # Materialize shared intermediate results in scratch space while validation runs.
    run_concurrently(
        detail.spark,
        lambda: validate_source_values(market.sources),
        market.share_orders,
        lambda: market.dim_seller,
    )
    return store_detail_tables(market, detail, dt)


def store_detail_tables(
    market: Marketplace,
    detail: Layer,
    dt: date,
    tables: Collection[str] = tuple(DETAIL_SCHEMAS),
) -> dict[str, int]:
    """Store ``dim_seller`` and then any other ``tables`` of the star schema, taking malformed values as null."""

    def build_table(name: str) -> DataFrame:
        if name == "fact_order_item":
            # Look up surrogate keys in the stored dimension to guarantee referential integrity.
            return facts.fact_order_item(
                market.items, market.placed_orders, detail.read("dim_seller")
            )
        return getattr(market, name)

    def write_table(name: str) -> int:
        return detail.write(name, build_table(name), dt)

    seller_row_count, _ = run_concurrently(
        detail.spark, lambda: write_table("dim_seller"), market.share_orders
    )
    other_tables = [name for name in tables if name != "dim_seller"]
    other_row_counts, _ = run_concurrently(
        detail.spark,
        lambda: map_concurrently(detail.spark, write_table, other_tables),
        lambda: seller_move_log(detail).start_with(market.seller_moves),
    )
    store_period(detail, market.period)
    return {"dim_seller": seller_row_count} | other_row_counts


def store_modelled_tables(market: Marketplace, warehouse: Warehouse, dt: date) -> None:
    """Store the detail, summary and mart layers without any gate, taking malformed values as null."""
    store_detail_tables(market, warehouse.detail, dt)
    build_summary_layer(warehouse.detail, warehouse.summary, dt)
    build_mart_layer(warehouse.detail, warehouse.summary, warehouse.mart, dt)


def seller_move_log(detail: Layer) -> FeedLog:
    """Return the log of moves applied to the stored ``dim_seller``, against which new moves must be compared."""
    return FeedLog(detail.spark, detail.path("dim_seller"), "seller_moves")


def store_period(detail: Layer, period: Period) -> None:
    """Save the star schema's reporting period for downstream jobs."""
    files.write_json_state(detail.spark, detail.path("_period"), period.to_dict())


def load_period(detail: Layer) -> Period:
    """Load the star schema's saved period, or derive it from its orders if none was saved."""
    saved_period = files.read_json_state(detail.spark, detail.path("_period"))
    return (
        Period.from_dict(saved_period)
        if saved_period
        else Period.covering(detail.read("fact_delivery"))
    )


def validate_source_values(sources: Sources, max_examples: int = 5) -> None:
    """Raise ``MalformedSourceError`` if parsing would lose values in a used column, listing the most frequent ones."""
    column_types = {
        name: {
            column: column_type
            for column, column_type in source.kinds.items()
            if column not in UNUSED_COLUMNS
        }
        for name, source in DAILY_SOURCES.items()
        if source.kinds
    }

    def format_example(row: Row) -> str:
        is_out_of_range = (
            row.number is not None
            and column_types[row.table_name][row.column_name] is ColumnType.MONEY
        )
        suffix = ", out of range" if is_out_of_range else ""
        return f"{row.table_name}.{row.column_name} = {row.raw_value!r} ({row.row_cnt} rows{suffix})"

    malformed = malformed_values(
        sources.daily_text(), column_types, is_lost
    ).withColumn("number", parse("raw_value", ColumnType.NUMBER))
    examples = malformed.orderBy(
        desc("row_cnt"), "table_name", "column_name", "raw_value"
    ).take(max_examples)
    if examples:
        raise MalformedSourceError(
            f"malformed values, such as {'; '.join(map(format_example, examples))}"
        )


def build_summary_layer(
    detail: Layer, summary: Layer, dt: date, period: Period | None = None
) -> dict[str, int]:
    """Write the summary tables aggregated by purchase date, approval date, buyer and product."""
    items, payments, reviews, orders, products = map(detail.read, SUMMARY_INPUTS)
    period = period or load_period(detail)
    builders = {
        "trade_daily": lambda: summaries.trade_daily(items),
        "payment_daily": lambda: summaries.payment_daily(payments),
        "user_summary": lambda: summaries.user_summary(orders, items, period.anchor),
        "product_summary": lambda: summaries.product_summary(products, items, reviews),
    }
    return summary.write_all(builders, dt)


def build_mart_layer(
    detail: Layer, summary: Layer, mart: Layer, dt: date, period: Period | None = None
) -> dict[str, int]:
    """Write the sales trend, repurchase, retention and RFM marts."""
    orders = detail.read("fact_delivery")
    trade_daily = summary.read("trade_daily")
    user_summary = summary.read("user_summary")
    period = period or load_period(detail)
    builders = {
        "trade_trend": lambda: marts.trade_trend(trade_daily),
        "repurchase": lambda: marts.repurchase(orders, period),
        "retention_cohort": lambda: marts.retention_cohort(orders, period),
        "rfm_segment": lambda: marts.rfm_segment(user_summary),
    }
    return mart.write_all(builders, dt)
