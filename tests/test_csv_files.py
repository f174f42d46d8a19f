"""Test that CSV exports round-trip exactly in every read mode."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest
from hypothesis import Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from orderlens.frames import create_small_df
from orderlens.quality.checks import READ_ERRORS
from orderlens.sources.csv_files import read_raw_csv, write_csv
from orderlens.sources.inference import infer_types, read_inferred_csv
from tests.comparing import sort_rows, get_physical_plan, rows, settings

# These values and the malformed files below are synthetic test data.
PLAIN_VALUES = ["007", " padded ", "", "NULL", "#1", "\\", "\t", "é😀", "x" * 20_000]
ONE_LINE_VALUES = [*PLAIN_VALUES, "a,b", '"', '""', 'say "hi"', '\\"', '\0"\0\0,']
MULTI_LINE_VALUES = [
    "a\nb",
    "a\r\nb",
    "\n",
    "\n\n",
    '"\n"',
    'id,text\n1,"2"',
    "ends\r\n",
    "a\rb",
]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}

parametrize_line_breaks = pytest.mark.parametrize(
    "line_breaks", [True, False], ids=["with line breaks", "without"]
)


def export(
    path, records, header=("first", "id", "last"), encoding="utf-8", **dialect
) -> str:
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows([header, *records])
    return str(path)


def sorted_with_empty_as_null(records) -> list[tuple]:
    return sort_rows([value or None for value in record] for record in records)


@parametrize_line_breaks
@pytest.mark.parametrize(
    "dialect",
    [
        {"lineterminator": "\n"},
        {"lineterminator": "\r\n", "encoding": "utf-8-sig"},
        {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL},
    ],
    ids=["unix", "windows", "quoted"],
)
def test_read_raw_csv_preserves_values(spark, tmp_path, line_breaks, dialect):
    values = ONE_LINE_VALUES + (MULTI_LINE_VALUES if line_breaks else ["a\rb"])
    records = [(value, str(i), value) for i, value in enumerate(values)]
    with settings(spark, SMALL_SPLIT_SETTINGS):
        df = read_raw_csv(
            spark, export(tmp_path / "t.csv", records, **dialect), line_breaks
        )
        assert df.columns == ["first", "id", "last"]
        assert rows(df) == sorted_with_empty_as_null(records)


@hypothesis_settings(
    max_examples=5, deadline=None, database=None, phases=[Phase.generate]
)
@given(texts=st.lists(st.text('a,"\n\r\\ é', max_size=30), min_size=60, max_size=120))
def test_records_spanning_splits_are_reassembled(spark, tmp_path_factory, texts):
    records = [(text, str(i), "end") for i, text in enumerate([*texts, "line\n" * 300])]
    path = export(tmp_path_factory.mktemp("csv") / "t.csv", records)
    with settings(
        spark, SMALL_SPLIT_SETTINGS | {"spark.sql.files.maxPartitionBytes": "200"}
    ):
        assert rows(read_raw_csv(spark, path)) == sorted_with_empty_as_null(records)


@parametrize_line_breaks
def test_write_csv_round_trips(spark, tmp_path, line_breaks):
    records = [
        (value, value)
        for value in [*ONE_LINE_VALUES, *MULTI_LINE_VALUES * line_breaks, None] * 2
    ]
    write_csv(
        create_small_df(spark, records, "a string, b string").repartition(3),
        str(tmp_path / "t"),
    )
    assert rows(
        read_raw_csv(spark, str(tmp_path / "t"), line_breaks)
    ) == sorted_with_empty_as_null(records)


@pytest.mark.parametrize(
    ("line_breaks", "text"),
    [(False, "one line"), (True, "one line"), (True, "two\nlines")],
)
def test_raises_on_wrong_field_count(spark, tmp_path, line_breaks, text):
    path = export(tmp_path / "t.csv", [(text, "1", "z"), ("too", "short")])
    with pytest.raises(READ_ERRORS):
        read_raw_csv(spark, path, line_breaks).collect()


@pytest.mark.parametrize(
    ("line_breaks", "text"),
    [(False, "one line"), (True, "one line"), (True, "two\nlines")],
)
def test_raises_on_mismatched_headers(spark, tmp_path, line_breaks, text):
    export(tmp_path / "1.csv", [(text, "1")], header=("a", "b"))
    export(tmp_path / "2.csv", [(text, "2")], header=("b", "a"))
    with pytest.raises(READ_ERRORS):
        read_raw_csv(spark, str(tmp_path), line_breaks).collect()


@parametrize_line_breaks
@pytest.mark.parametrize("split_bytes", ["7", "1000000"])
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('id,x\r\n1,"abc\r"\r\n2,"\r"\r\n', [("1", "abc\r"), ("2", "\r")]),
        ("id,x\n1,a\r\n2,\r\n   \n\r\nid,x", [("1", "a"), ("2", None), ("id", "x")]),
        ('id,x\n1,5" disk\n', "unbalanced quotes"),
        ('id,x\n1,5" disk\n2,plain\n3,7" tablet\n', "unbalanced quotes"),
        ('id,x\n1,"open\n2,plain\n3,"again\n', "unbalanced quotes"),
        ('id,x\n1,"closed"early\n', "not a record of 2 fields"),
    ],
    ids=[
        "quoted cr",
        "mixed endings",
        "stray quote",
        "two stray quotes",
        "two open quotes",
        "text after a quote",
    ],
)
def test_parsing_is_independent_of_split_size(
    spark, tmp_path, line_breaks, split_bytes, content, expected
):
    (tmp_path / "t.csv").write_bytes(content.encode())
    with settings(
        spark, SMALL_SPLIT_SETTINGS | {"spark.sql.files.maxPartitionBytes": split_bytes}
    ):
        df = read_raw_csv(spark, str(tmp_path / "t.csv"), line_breaks)
        if isinstance(expected, str):
            with pytest.raises(READ_ERRORS, match=expected):
                df.collect()
        else:
            assert rows(df) == expected


def test_single_line_mode_splits_file_and_scans_once(spark, tmp_path):
    with settings(spark, SMALL_SPLIT_SETTINGS):
        df = read_raw_csv(
            spark,
            export(tmp_path / "t.csv", [("a", "b", "c")] * 3000),
            line_breaks=False,
        )
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert get_physical_plan(df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(df)


def test_integers_exceeding_max_precision_are_inferred_as_strings(spark, tmp_path):
    path = export(
        tmp_path / "t.csv", [("9" * 40, "9" * 30, "9" * 40), ("1", "1", "1.5")]
    )
    assert rows(
        infer_types({"t": read_raw_csv(spark, path)}), "position", "kind", "sql_type"
    ) == [
        (1, "integer", "string"),
        (2, "integer", "decimal(38)"),
        (3, "number", "double"),
    ]
    assert rows(read_inferred_csv(spark, path))[1] == ("9" * 40, int("9" * 30), 1e40)


def test_type_inference_considers_every_value(spark, tmp_path):
    header = ("zip", "price", "at", "stray", "nothing")
    records = [
        ("01037", "5", "2018-01-01 00:00:00", "1", ""),
        ("-2", "5.5", "", "2018-01-01 00:00:00", ""),
    ]
    path = export(tmp_path / "t.csv", records, header)
    assert rows(
        infer_types({"t": read_raw_csv(spark, path)}), "position", "kind", "value_cnt"
    ) == [
        (1, "integer", 2),
        (2, "number", 2),
        (3, "timestamp", 1),
        (4, "text", 2),
        (5, "text", 0),
    ]
    assert rows(read_inferred_csv(spark, path))[1] == (
        1037,
        5.0,
        datetime(2018, 1, 1),
        "1",
        None,
    )
