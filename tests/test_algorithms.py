"""Test distributed ranking, median, connected components and version lookup against brute-force implementations."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, ntile

from orderlens.frames import create_small_df
from orderlens.operators import history
from orderlens.operators.components import connected_members
from orderlens.operators.quantiles import middle_values
from orderlens.operators.ranking import surrogate_keys, with_ntile
from orderlens.queries.inputs import PUBLISHED_PERIOD
from tests.comparing import rows, settings

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.mark.parametrize("count", [0, 1, 3, 5, 7, 1003])
def test_with_ntile_matches_single_partition_ntile(spark, count):
    df = spark.range(count).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(hash(id) % 9, 1)) AS value"
    )
    order_by = [desc_nulls_last("value"), "id"]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        result_df = with_ntile(df, order_by, 5, "tile")
    assert rows(result_df) == rows(
        df.withColumn("tile", ntile(5).over(Window.orderBy(*order_by)))
    )


def test_surrogate_keys_are_consecutive_in_byte_order(spark):
    names = [
        f"{prefix}{i}" for prefix in ("a", "Z", "é", "ｚ", "😀") for i in range(60)
    ]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        keyed_df = surrogate_keys(
            create_small_df(spark, [(name,) for name in names], "name string"),
            ["name"],
            first=100,
        )
    assert rows(keyed_df, "surrogate_key", "name") == list(
        enumerate(sorted(names, key=str.encode), start=100)
    )


def test_middle_values_match_low_and_high_medians(spark):
    rng = random.Random(3)
    groups = {
        "single": [-7],
        "band_edge": [4095, 4096],
        "far_apart": [-(10**9), -1, 10**7, 10**9],
        "ties": [5] * 40 + [9000] * 40,
        "odd": [rng.randint(-50_000, 10**6) for _ in range(501)],
        "dense": [rng.randint(-30, 30) for _ in range(500)],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("all_null", None)]
    medians_df = middle_values(
        create_small_df(spark, records, "name string, seconds bigint"),
        "name",
        "seconds",
    )
    assert rows(medians_df) == sorted(
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    )


def reference_connected_components(
    memberships: list[tuple[str, int]],
) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for group in {group for group, _ in memberships}:
        members = {
            member for member_group, member in memberships if member_group == group
        }
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    return sorted(
        (member, min(component))
        for component in components
        if len(component) > 1
        for member in component
    )


def test_connected_components_match_reference_for_chained_large_and_random_groups(
    spark,
):
    rng = random.Random(5)
    shuffled_ids = rng.sample(range(100), 100)
    memberships = [
        *(
            (f"shuffled{edge}", shuffled_ids[edge + endpoint])
            for edge in range(99)
            for endpoint in (0, 1)
        ),
        *(
            (f"rising{edge}", 100 + edge + endpoint)
            for edge in range(99)
            for endpoint in (0, 1)
        ),
        *(("crowd", member) for member in range(200, 500)),
        *((f"random{rng.randrange(150)}", rng.randrange(450, 750)) for _ in range(300)),
        *[("alone", 999)] * 2,
    ]
    components_df = connected_members(
        create_small_df(spark, memberships, "review string, buyer int"),
        "review",
        "buyer",
    )
    assert rows(components_df) == reference_connected_components(memberships)


def test_version_lookup_handles_frequent_seller_moves(spark, shop):
    rng = random.Random(9)
    start = PUBLISHED_PERIOD.history_start
    shop.seller("daily").seller("often")
    move_offsets = {
        "s1": [400],
        "daily": [*range(1, 200), 1500, 900_000],
        "often": sorted(rng.sample(range(1, 2500), 30)),
    }
    for seller, offsets in move_offsets.items():
        for offset in offsets:
            shop.move(
                len(shop.rows["seller_moves"]),
                seller,
                str(start + timedelta(days=offset)),
            )
    lookups = [
        (seller, offset) for seller in move_offsets for offset in range(-3, 3000)
    ]
    sales_rows = [
        (seller, offset, int(f"{start + timedelta(days=offset):%Y%m%d}"))
        for seller, offset in lookups
    ]

    sales_df = create_small_df(
        spark,
        [*sales_rows, ("daily", None, None)],
        "seller_id string, offset int, date_key int",
    )
    result_df = history.with_seller_version(sales_df, shop.market(spark).seller_history)
    assert rows(result_df, "seller_id", "offset", "effective_start_date") == sorted(
        (
            seller,
            offset,
            start
            + timedelta(
                days=max(move for move in [0, *move_offsets[seller]] if move <= offset)
            ),
        )
        for seller, offset in lookups
        if offset >= 0
    )


def test_version_join_fan_out_is_bounded_when_many_sellers_move_often(spark):
    versions_df = spark.range(1500 * 40).selectExpr(
        "string(id div 40) AS seller_id",
        "date_add(DATE '2017-01-01', int(id % 40) * 10) AS effective_start_date",
        "if(id % 40 = 39, NULL, date_add(effective_start_date, 10)) AS effective_end_date",
    )
    mid_month_expr = "int(20170115 + id % 12 * 100) AS date_key"
    sales_df = spark.range(1500 * 12).selectExpr(
        "string(id div 12) AS seller_id", mid_month_expr
    )
    # At most two of a seller's 40 versions overlap a given week, and the open-ended one is a candidate in every week.
    assert (
        history.join_candidate_versions(sales_df, versions_df).count()
        <= 3 * sales_df.count()
    )
    assert (
        history.with_seller_version(sales_df, versions_df).count() == sales_df.count()
    )
    # Building the join must be lazy: this raises if the versions are read.
    history.with_seller_version(
        sales_df, versions_df.filter("raise_error('read too early') IS NULL")
    )
