"""Run warehouse jobs from a shell or a scheduler. Exits with status 1 if a step or a quality gate fails."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlens.period import Period
from orderlens.plans import audit, exploration, incremental, layers, refresh
from orderlens.plans.live import LiveWarehouse
from orderlens.plans.marketplace import Marketplace
from orderlens.quality.history import seller_history_checks
from orderlens.queries import named_queries
from orderlens.queries.inputs import PERIOD_SETTING
from orderlens.session import HASH_JOIN_SETTINGS, build_session
from orderlens.sources.catalog import Sources
from orderlens.sources.changes import ChangeLog
from orderlens.sources.drop import SourceDrop
from orderlens.sources.warehouse import LAYER_SCHEMAS, Warehouse
from orderlens.streaming import order_feed, sales
from orderlens.streaming.runner import read_stream

Arguments = argparse.Namespace

# Incrementally maintained tables: name -> (table class, change feed).
MERGE_JOBS = {
    "dim_seller": (incremental.SellerDimension, "seller_moves"),
    "dim_customer": (incremental.CustomerDimension, "order_updates"),
    "fact_delivery": (incremental.DeliveryFact, "order_updates"),
    "trade_daily": (incremental.TradeDaily, "order_updates"),
    "user_summary": (incremental.UserSummary, "order_updates"),
}

# Streaming jobs: name -> (job class, streaming sources).
STREAMING_JOBS = {
    "land_updates": (order_feed.UpdateLanding, ["order_updates"]),
    "order_state": (order_feed.OrderState, ["order_updates"]),
    "status_windows": (order_feed.StatusWindows, ["order_updates"]),
    "trade_daily": (sales.LiveTradeDaily, ["raw_order_items"]),
    "payment_matching": (sales.PaymentMatching, ["raw_order_items", "raw_payments"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        arguments.run(
            build_session(
                arguments.master, HASH_JOIN_SETTINGS if arguments.hash_joins else None
            ),
            arguments,
        )
    except refresh.RefreshError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest a CSV drop and rebuild the warehouse from it, checking each quality gate."""
    csv_drop = _open_csv_drop(spark, arguments)
    result = refresh.refresh_warehouse(
        csv_drop,
        _open_warehouse(spark, arguments),
        arguments.dt,
        _period(arguments, Sources(csv_drop.read)),
        arguments.expected_rows,
        arguments.baseline,
        arguments.step or refresh.STEPS,
    )
    result.tables(spark).show(100, truncate=False)
    result.report(spark).show(truncate=False)
    result.raise_on_failure()


def _baseline(spark: SparkSession, arguments: Arguments) -> None:
    """Compute the quality gates' baseline metrics from the landing layer and print them as JSON."""
    landed = layers.load_marketplace_from_landing(
        _open_warehouse(spark, arguments).landing,
        _open_csv_drop(spark, arguments).seller_moves(),
    )
    marketplace = Marketplace(landed.sources, _period(arguments, landed.sources))
    print(
        json.dumps(
            refresh.compute_source_baseline(spark, marketplace),
            indent=2,
            sort_keys=True,
        )
    )


def _freeze(spark: SparkSession, arguments: Arguments) -> None:
    """Save the expected warehouse baseline for a CSV drop, for later audits."""
    csv_drop = _open_csv_drop(spark, arguments)
    sources = Sources(csv_drop.read).replacing(seller_moves=csv_drop.seller_moves())
    audit.save_baseline(spark, sources, arguments.baseline, _period(arguments, sources))


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Validate all layers against a saved baseline without modifying them."""
    report = audit.audit_warehouse(
        _open_csv_drop(spark, arguments),
        _open_warehouse(spark, arguments),
        arguments.baseline,
    )
    _output_reports({"audit": report}, arguments)
    if failed_count := report.filter("NOT passed").count():
        raise refresh.RefreshError(
            f"the audit failed: {failed_count} checks did not pass"
        )


def _check_history(spark: SparkSession, arguments: Arguments) -> None:
    """Check a stored SCD Type 2 seller dimension for overlaps, gaps and incorrect current flags."""
    violations_df = seller_history_checks(_read_stored_table(spark, arguments.path))
    _output_reports({"seller_history_checks": violations_df}, arguments)
    if not violations_df.isEmpty():
        raise refresh.RefreshError(
            f"the seller history at {arguments.path} is not sound"
        )


def _profile(spark: SparkSession, arguments: Arguments) -> None:
    """Profile the data in a CSV drop."""
    _output_reports(
        exploration.profile_reports(
            Marketplace(Sources(_open_csv_drop(spark, arguments).read))
        ),
        arguments,
    )


def _investigate(spark: SparkSession, arguments: Arguments) -> None:
    """Generate anomaly reports for a CSV drop."""
    _output_reports(
        exploration.anomaly_reports(
            Marketplace(Sources(_open_csv_drop(spark, arguments).read))
        ),
        arguments,
    )


def _infer(spark: SparkSession, arguments: Arguments) -> None:
    """Infer and report the column types of a CSV drop."""
    _output_reports(
        {
            "source_schemas": exploration.register_inferred_sources(
                _open_csv_drop(spark, arguments)
            )
        },
        arguments,
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Register the warehouse tables by name and run a SQL statement against them."""
    layers_by_name = _open_warehouse(spark, arguments).layers
    for name in arguments.layer or layers_by_name:
        layers_by_name[name].register()
    _output_reports({"result": spark.sql(arguments.statement)}, arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on Parquet sources."""
    session = spark.newSession()
    session.conf.set(
        PERIOD_SETTING, json.dumps(_load_marketplace(spark, arguments).period.to_dict())
    )
    _output_reports(
        {arguments.name: named_queries()[arguments.name](session, arguments.data)},
        arguments,
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a change feed into a standalone table or a warehouse."""
    table_class, feed_name = MERGE_JOBS[arguments.name]
    marketplace = _load_marketplace(spark, arguments)
    if arguments.warehouse:
        target = LiveWarehouse(_open_warehouse(spark, arguments))
        apply_changes = (
            target.apply_seller_moves
            if feed_name == "seller_moves"
            else target.apply_order_updates
        )
    else:
        incremental_table = table_class(spark, arguments.path, marketplace)
        target = incremental_table.table
        apply_changes = incremental_table.merge
        if arguments.build:
            incremental_table.build()
    apply_changes(marketplace.sources.typed(feed_name))
    if arguments.compact:
        target.compact()


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill purchase months into an item fact table or a warehouse, overwriting each month."""
    marketplace = _load_marketplace(spark, arguments)
    if arguments.warehouse:
        live_warehouse = LiveWarehouse(
            _open_warehouse(spark, arguments), marketplace.sources
        )
        live_warehouse.backfill(arguments.months)
        if arguments.compact:
            live_warehouse.compact()
    else:
        dim_seller = (
            _read_stored_table(spark, arguments.dim_seller)
            if arguments.dim_seller
            else None
        )
        incremental.ItemFact(spark, arguments.path, marketplace, dim_seller).backfill(
            arguments.months
        )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Start or resume a streaming job."""
    job_class, source_names = STREAMING_JOBS[arguments.name]
    static_inputs = (
        [_load_marketplace(spark, arguments)]
        if job_class is sales.LiveTradeDaily
        else []
    )
    streams = [read_stream(spark, arguments.data, name) for name in source_names]
    job_class(spark, arguments.path, *static_inputs).start(
        *streams, interval=arguments.interval
    ).awaitTermination()


def _open_csv_drop(spark: SparkSession, arguments: Arguments) -> SourceDrop:
    return SourceDrop(spark, arguments.drop, dict(arguments.file))


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse.at(spark, arguments.warehouse, **dict(arguments.layer_root))


def _load_marketplace(spark: SparkSession, arguments: Arguments) -> Marketplace:
    sources = Sources.from_parquet(spark, arguments.data)
    return Marketplace(sources, _period(arguments, sources))


def _read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    return ChangeLog(spark, path).applied_to(spark.read.parquet(path))


def _period(arguments: Arguments, sources: Sources) -> Period | None:
    date_overrides = {
        field.name: value
        for field in fields(Period)
        if (value := getattr(arguments, field.name))
    }
    if len(date_overrides) == len(fields(Period)):
        return Period(**date_overrides)
    return (
        replace(Period.covering(sources.typed("raw_orders")), **date_overrides)
        if date_overrides
        else None
    )


def _output_reports(reports: dict[str, DataFrame], arguments: Arguments) -> None:
    for name, report in (
        exploration.write_reports(reports, arguments.out) if arguments.out else reports
    ).items():
        print(name)
        report.show(arguments.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    (
        drop_opts,
        warehouse_opts,
        data_opts,
        path_opts,
        target_opts,
        period_opts,
        output_opts,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    drop_opts.add_argument(
        "--drop", required=True, help="folder with the nine CSV exports"
    )
    drop_opts.add_argument(
        "--file",
        **key_value_kwargs,
        metavar="TABLE=NAME",
        help="an export that is not named <table>.csv",
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the four layers"
    )
    warehouse_opts.add_argument(
        "--layer-root",
        **key_value_kwargs,
        metavar="LAYER=PATH",
        help="a layer that is kept elsewhere",
    )
    data_opts.add_argument(
        "--data", required=True, help="folder with the sources as <table>.parquet"
    )
    path_opts.add_argument("--path", required=True, help="where the table is kept")
    target_group = target_opts.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--path", help="a table that is kept on its own")
    target_group.add_argument(
        "--warehouse",
        help="root folder of a warehouse; all tables that depend on the change follow",
    )
    target_opts.add_argument(
        "--layer-root",
        **key_value_kwargs,
        metavar="LAYER=PATH",
        help="a layer that is kept elsewhere",
    )
    target_opts.add_argument(
        "--compact",
        action="store_true",
        help="also rewrite the files, for readers of plain Parquet",
    )
    for field in fields(Period):
        option = f"--{field.name.replace('_', '-')}"
        period_opts.add_argument(
            option,
            type=date.fromisoformat,
            help="by default derived from the purchases",
        )
    output_opts.add_argument(
        "--out", help="folder to write the whole result to, as Parquet"
    )
    output_opts.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print (default 100)",
    )

    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--hash-joins",
        action="store_true",
        help="join by hash; needs some 2 GB of heap per core",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, drop_opts, warehouse_opts, period_opts
    )
    refresh_parser.add_argument(
        "--dt", required=True, type=date.fromisoformat, help="batch date"
    )
    refresh_parser.add_argument(
        "--step", action="append", choices=refresh.STEPS, help="run only these steps"
    )
    refresh_parser.add_argument(
        "--expected-rows",
        type=_read_json_file,
        metavar="JSON",
        help="the sender's rows per table",
    )
    refresh_parser.add_argument(
        "--baseline",
        type=_read_json_file,
        metavar="JSON",
        help="the figures the gates must find",
    )
    add_command("baseline", _baseline, drop_opts, warehouse_opts, period_opts)
    baseline_kwargs = {
        "required": True,
        "metavar": "JSON",
        "help": "where the baseline is stored",
    }
    add_command("freeze", _freeze, drop_opts, period_opts).add_argument(
        "--baseline", **baseline_kwargs
    )
    add_command("audit", _audit, drop_opts, warehouse_opts, output_opts).add_argument(
        "--baseline", **baseline_kwargs
    )
    add_command("check-history", _check_history, path_opts, output_opts)
    add_command("profile", _profile, drop_opts, output_opts)
    add_command("investigate", _investigate, drop_opts, output_opts)
    add_command("infer", _infer, drop_opts, output_opts)
    sql_parser = add_command("sql", _sql, warehouse_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--layer", action="append", choices=LAYER_SCHEMAS, help="open only these layers"
    )
    query_parser = add_command("query", _query, data_opts, period_opts, output_opts)
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:31}{query.__doc__}" for name, query in named_queries().items()
    )
    merge_parser = add_command("merge", _merge, data_opts, target_opts, period_opts)
    merge_parser.add_argument("name", choices=MERGE_JOBS)
    merge_parser.add_argument(
        "--build",
        action="store_true",
        help="with --path: first build the table from the sources",
    )
    backfill_parser = add_command(
        "backfill", _backfill, data_opts, target_opts, period_opts
    )
    backfill_parser.add_argument("months", nargs="+", metavar="YYYY-MM")
    backfill_parser.add_argument(
        "--dim-seller",
        metavar="PATH",
        help="with --path: the dimension to take the keys from",
    )
    stream_parser = add_command("stream", _stream, data_opts, path_opts, period_opts)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--interval",
        help="time between batches, such as '1 minute'; without it, catch up and end",
    )
    return parser
