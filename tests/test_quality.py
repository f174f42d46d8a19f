"""Test that data quality checks and comparisons pass on matching data and fail on corrupted data."""

from __future__ import annotations

import pytest

from orderlens.frames import create_small_df
from orderlens.quality.checks import evaluate_checks
from orderlens.quality.compare import compare_results, results_match
from orderlens.quality.landing import table_fingerprint
from orderlens.quality.rewrites import QueryRewrite, equivalence_gate
from tests.comparing import rows


def create_results_df(spark, *records):
    return create_small_df(spark, records, "id string, total double, label string")


def test_checks_pass_at_tolerance_boundary_and_fail_on_nulls(spark):
    actuals = [("cent", 100.01), ("over", 100.02), ("null", None), ("unset", 1.0)]
    expected = [
        ("cent", 100.0),
        ("over", 100.0),
        ("null", None),
        ("unset", None),
        ("absent", 0.0),
    ]
    report = evaluate_checks(
        create_small_df(spark, actuals, "check_name string, actual double"),
        create_small_df(
            spark,
            [(*row, 0.01) for row in expected],
            "check_name string, expected double, allowed_gap double",
        ),
    )
    assert dict(rows(report, "check_name", "passed")) == {
        "cent": True,
        "over": False,
        "null": False,
        "unset": False,
        "absent": False,
    }


def test_fingerprint_counts_keys_with_nulls_and_skips_malformed_amounts(spark):
    records = [
        ("a", None, "0.10"),
        ("a", "", "0.20"),
        ("a", "1", "n/a"),
        ("a", "01", None),
    ]
    raw_df = create_small_df(spark, records, "id string, position string, price string")
    assert table_fingerprint(
        raw_df, ["id", "position"], ["price"]
    ).first().asDict() == {
        "rows": 4,
        "distinct_keys": 3,
        "sum_price": 0.3,
    }


def test_diff_reports_mismatched_rows_and_columns(spark):
    df_a = create_results_df(
        spark,
        (None, 1.0, None),
        ("near", 1.0, "x"),
        ("far", 1.0, "x"),
        ("nulled", 1.0, "x"),
        ("gone", 1.0, "x"),
    )
    df_b = create_results_df(
        spark,
        (None, 1.0, None),
        ("near", 1.01, "x"),
        ("far", 1.02, "y"),
        ("nulled", None, "x"),
        ("new", None, None),
    )
    assert rows(
        compare_results(df_a, df_b, ["id"]), "id", "difference", "changed_columns"
    ) == [
        ("far", "changed", "label,total"),
        ("gone", "only_a", None),
        ("new", "only_b", None),
        ("nulled", "changed", "total"),
    ]


@pytest.mark.parametrize(
    ("other", "matching_modes"),
    [
        ([("b", 2.0, None), ("a", 1.0, None)], {"exact", "tolerance", "row_count"}),
        ([("a", 1.005, None), ("b", 2.0, None)], {"tolerance", "row_count"}),
        ([("a", 2.0, None), ("b", 1.0, None)], {"row_count"}),
        ([("a", 1.0, None), ("a", 1.0, None), ("b", 2.0, None)], set()),
        ([], set()),
    ],
)
def test_comparison_modes(spark, other, matching_modes):
    df_a = create_results_df(spark, ("a", 1.0, None), ("b", 2.0, None))
    df_b = create_results_df(spark, *other)
    assert {
        mode
        for mode in ("exact", "tolerance", "row_count")
        if results_match(df_a, df_b, mode, ["id"])
    } == matching_modes


@pytest.mark.parametrize("mode", ["exact", "tolerance"])
def test_comparison_raises_on_extra_column(spark, mode):
    with pytest.raises(ValueError, match="label"):
        results_match(
            create_results_df(spark).drop("label"),
            create_results_df(spark),
            mode,
            ["id"],
        )


def test_empty_results_match_in_every_mode(spark):
    assert all(
        results_match(create_results_df(spark), create_results_df(spark), mode)
        for mode in ("exact", "tolerance", "row_count")
    )


def test_rewrite_with_matching_total_but_different_rows_fails(spark):
    base_df = create_results_df(spark, ("a", 1.0, None), ("b", 2.0, None))
    swapped_df = create_results_df(spark, ("a", 2.0, None), ("b", 1.0, None))
    cases = {
        "swapped": QueryRewrite(base_df, swapped_df, "total", ["id"]),
        "true": QueryRewrite(base_df, base_df, "total", ["id"]),
    }
    assert rows(equivalence_gate(cases)) == [
        ("swapped", 2, 2, 3.0, 3.0, False),
        ("true", 2, 2, 3.0, 3.0, True),
    ]
