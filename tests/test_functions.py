"""Test parsing, exact monetary arithmetic and timezone-independent date functions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlens.frames import create_small_df
from orderlens.functions.dates import (
    to_date_key,
    key_to_date,
    key_to_month,
    seconds_between,
)
from orderlens.functions.money import to_cents, ratio, total
from orderlens.functions.parsing import ColumnType, is_lost, is_malformed, parse
from orderlens.period import Period


def parse_and_check_malformed(spark, text, column_type):
    df = create_small_df(spark, [(text,)], "`odd.name` string")
    return tuple(
        df.select(
            parse("odd.name", column_type), is_malformed("odd.name", column_type)
        ).first()
    )


@pytest.mark.parametrize(
    ("kind", "text", "value"),
    [
        (ColumnType.INT, "01037", 1037),
        (ColumnType.INT, "  -5 ", -5),
        (ColumnType.INT, "+2147483647", 2147483647),
        (ColumnType.NUMBER, "-.5", -0.5),
        (ColumnType.NUMBER, "1e-05", 0.00001),
        (ColumnType.NUMBER, "1e100", 1e100),
        pytest.param(ColumnType.NUMBER, "0" * 300 + "7.5", 7.5, id="long number"),
        pytest.param(ColumnType.MONEY, "2." + "4" * 300, 2.44, id="long money"),
        (ColumnType.MONEY, "1e-999999999", 0.0),
        (ColumnType.MONEY, "1.005", 1.01),
        (ColumnType.MONEY, "-1.005", -1.01),
        (ColumnType.TIME, " 2017-10-15 00:30:00", datetime(2017, 10, 15, 0, 30)),
        (ColumnType.DATE, "2016-02-29", date(2016, 2, 29)),
        *((kind, blank, None) for kind in ColumnType for blank in (None, "", "   ")),
    ],
)
def test_parses_valid_and_blank_strings(spark, kind, text, value):
    assert parse_and_check_malformed(spark, text, kind) == (value, False)


# These malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "text"),
    [
        *(
            (ColumnType.INT, text)
            for text in ("1.5", "2147483648", "\t1", "1\n", "1 2", "١")
        ),
        *(
            (ColumnType.NUMBER, text)
            for text in ("NaN", "Infinity", "1e999", "1.2.3", "2d", "0x1p3", ".", "-")
        ),
        *((ColumnType.MONEY, text) for text in ("1,50", "1e999999999", "+-1")),
        *(
            (ColumnType.TIME, text)
            for text in ("2018-01-01", "2018-02-30 00:00:00", "2018-01-01 24:00:00")
        ),
        *(
            (ColumnType.TIME, text)
            for text in (
                "2018-01-01T10:00:00",
                "2018-01-01 10:00:00.5",
                "2018-01-01 23:59:60",
            )
        ),
        *(
            (ColumnType.DATE, text)
            for text in ("2018", "2018-1-5", "2017-02-29", "0000-00-00")
        ),
    ],
)
def test_malformed_strings_parse_to_null(spark, kind, text):
    assert parse_and_check_malformed(spark, text, kind) == (None, True)


def test_money_overflow_is_flagged_as_lost_but_not_malformed(spark):
    assert parse_and_check_malformed(spark, "1e16", ColumnType.MONEY) == (None, False)
    assert (
        spark.sql("SELECT '1e16' AS price")
        .select(is_lost("price", ColumnType.MONEY))
        .first()[0]
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-2000, 2000)), max_size=50
    )
)
def test_ratio_rounds_exact_quotient_half_up(spark, pairs):
    pairs = [*pairs, (201, 200), (-201, 200), (1, 0), (49_999_999_999, 10**13)]
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.01"), ROUND_HALF_UP)) if d else None
        for n, d in pairs
    ]
    ratios = create_small_df(spark, pairs, "n bigint, d bigint").select(ratio("n", "d"))
    assert [value for (value,) in ratios.collect()] == expected


def test_money_sum_is_exact(spark):
    prices = spark.range(100_000).select(lit(0.1).alias("price"))
    assert prices.agg(total(to_cents("price"))).first()[0] == 10_000.0


def test_date_key_conversions(spark):
    df = create_small_df(
        spark, [(datetime(2017, 3, 9, 23, 59, 59),), (None,)], "at timestamp_ntz"
    )
    keys = df.select(to_date_key("at").alias("key")).select(
        "key", key_to_date("key"), key_to_month("key")
    )
    assert list(map(tuple, keys.collect())) == [
        (20170309, date(2017, 3, 9), "2017-03"),
        (None, None, "unknown"),
    ]


def test_durations_ignore_dst_in_session_timezone(spark):
    dst_gap_time = datetime(2017, 10, 15, 0, 30)
    end_time = datetime(2017, 10, 15, 12, 30)
    df = create_small_df(
        spark, [(dst_gap_time, end_time)], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(seconds_between("a", "b"), seconds_between("b", "a")).first() == (
        43200,
        -43200,
    )


def test_period_is_derived_from_purchase_dates(spark, shop):
    with pytest.raises(ValueError, match="no order"):
        Period.covering(shop.market(spark).orders)
    shop.order("first", purchased="2016-09-04 21:00:00").order(
        "last", purchased="2018-10-17 17:00:00"
    )
    period = Period.covering(shop.market(spark).orders)
    assert period == Period(date(2016, 9, 1), date(2018, 10, 17), date(2016, 12, 31))
    assert period.anchor == date(2018, 10, 18)
