"""Read and write CSV exports: UTF-8, a header line, quotes escaped by doubling, and multiline quoted fields.

The same grammar applies at any file size. A record ends at an LF or CRLF outside quotes, and has as many fields as
the header. Lines with only spaces and control characters are skipped. Anything else is an error, including an
unbalanced quote, as in ``5" disk``, which would prevent tasks from finding record boundaries independently.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    lower,
    raise_error,
    row_number,
    when,
)
from pyspark.sql.types import StructType

# Error message for a line that ends inside quotes in a file read with line_breaks=False.
UNBALANCED_QUOTES_MESSAGE = "unbalanced quotes on a line"

_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# With Unicode noncharacters as separator and quote, Spark's CSV reader only validates and skips each file's header.
_WHOLE_LINE_OPTIONS = {
    "sep": "\ufdd0",
    "quote": "\ufdd1",
    "escape": "\ufdd1",
    "lineSep": "\n",
    "mode": "FAILFAST",
}

# Matches one field and its trailing comma.
_FIELD_PATTERN = r'\G((?:"[^"]*+")++|(?!")[^,\n]*+),'
# Matches a line of complete fields followed by an unterminated quoted field.
_MULTILINE_START_PATTERN = (
    r'\A(?:(?:(?:"[^"]*+")++|(?!")[^,]*+),)*+(?:"[^"]*+")*+"[^"]*+\z'
)
# Matches a line that starts inside a quoted field, and either leaves it open or closes it at a field boundary.
_MULTILINE_CONTINUATION_PATTERN = r'\A(?:[^"]++|"")*+(?:\z|"(?:,|\r?\z))'
_HAS_ODD_QUOTES = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
_FIELD_VALUE_SQL = """
    CASE WHEN {0} IN ('', '""') THEN NULL
         WHEN startswith({0}, '"') THEN replace(substr({0}, 2, length({0}) - 2), '""', '"')
         ELSE {0} END"""


def read_raw_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV file or directory into string columns named by the header. Empty strings become null.

    Large files are split in either mode. ``line_breaks`` enables multiline values at the cost of a second scan,
    which counts the quotes before each split. When it is disabled, a multiline value raises an error.
    """
    lines = spark.read.options(**_STRICT_READ_OPTIONS).text(path, lineSep="\n")
    first_line = lines.filter("_metadata.file_block_start = 0").first()
    if first_line is None:
        raise ValueError(f"{path} has no header line")
    header = first_line.value
    if line_breaks:
        records = _assemble_records(lines, header)
    else:
        reader = spark.read.options(
            **_STRICT_READ_OPTIONS,
            **_WHOLE_LINE_OPTIONS,
            header=True,
            enforceSchema=False,
        )
        records = (
            reader.schema(StructType().add(header, "string")).csv(path).toDF("value")
        )
        records = records.filter(
            f"if({_HAS_ODD_QUOTES} = 1, raise_error('{UNBALANCED_QUOTES_MESSAGE}'), true)"
        )
    return _parse_records(records, next(csv.reader([header])), path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip through ``read_raw_csv``."""
    writer = df.write.options(escape='"', charToEscapeQuoteEscaping='"')
    writer.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _assemble_records(lines: DataFrame, header: str) -> DataFrame:
    """Assemble lines into records. A line with an ``odd`` number of quotes opens or closes a multiline record.

    Only splits that contain a multiline record or a header are shuffled. The broadcast side has one row per split.
    """
    lines = lines.selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "_metadata.file_block_length AS block_bytes",
        "monotonically_increasing_id() AS line_no",
        f"{_HAS_ODD_QUOTES} AS odd",
    )
    file_window = Window.partitionBy("file")
    odd_before = when(
        F.sum("odd").over(file_window) % 2 == 1,
        expr("raise_error('unbalanced quotes in ' || file)"),
    )
    odd_before = odd_before.otherwise(
        F.sum("odd").over(file_window.orderBy("block")) - col("odd")
    )
    blocks = lines.groupBy("file", "block", expr("block_bytes AS counted_bytes")).agg(
        F.sum("odd").alias("odd")
    )
    blocks = blocks.withColumn("odd_before", odd_before)
    can_skip_merge = expr("block > 0 AND odd = 0 AND odd_before % 2 = 0")

    def get_block_lines(selected_blocks: DataFrame) -> DataFrame:
        # Split sizes depend on the cores available at scan time, and the quote counts are invalid if they change.
        error_message = "the splits have changed between two scans; fix them with spark.sql.files.minPartitionNum"
        joined = lines.join(broadcast(selected_blocks.drop("odd")), ["file", "block"])
        return joined.filter(
            f"if(block_bytes = counted_bytes, true, raise_error('{error_message}'))"
        )

    return (
        get_block_lines(blocks.filter(can_skip_merge))
        .select("value")
        .union(
            _merge_multiline_records(
                get_block_lines(blocks.filter(~can_skip_merge)), header
            )
        )
    )


def _merge_multiline_records(lines: DataFrame, header: str) -> DataFrame:
    """Validate and drop headers, and merge the lines of each multiline record.

    Among a file's lines with an odd quote count, lines 2k - 1 and 2k delimit its k-th multiline record.
    """
    block_window = (
        Window.partitionBy("file", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_lines = lines.withColumns(
        {
            "odd_so_far": col("odd_before") + F.sum("odd").over(block_window),
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
    # Two stray quotes would enclose all lines between them, so fail the read before aggregating those lines.
    value = col("value")
    starts_in_quotes = expr("(odd_so_far - odd) % 2 = 1")
    has_valid_quotes = when(
        starts_in_quotes, value.rlike(_MULTILINE_CONTINUATION_PATTERN)
    )
    has_valid_quotes = has_valid_quotes.otherwise(
        expr("odd = 0") | value.rlike(_MULTILINE_START_PATTERN)
    )
    is_header_mismatch = col("is_header") & (lower(value) != header.lower())
    data_lines = annotated_lines.filter(
        when(~has_valid_quotes, expr("raise_error('unbalanced quotes in ' || file)"))
        .when(
            (value != header) & is_header_mismatch,
            expr("raise_error('another header in ' || file)"),
        )
        .otherwise(~col("is_header"))
    )

    # Written as a sum, since the optimizer would propagate a plain "odd = 0" into the checks above.
    is_single_line = expr("odd + odd_so_far % 2 = 0")
    multiline_records = (
        data_lines.filter(~is_single_line)
        .groupBy("file", expr("(odd_so_far + 1) div 2"))
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(block, line_no, value))).value, '\n') AS value"
            )
        )
    )
    return (
        data_lines.filter(is_single_line)
        .select("value")
        .union(multiline_records.select("value"))
    )


def _parse_records(records: DataFrame, columns: list[str], path: str) -> DataFrame:
    cleaned_df = records.filter(r"value RLIKE r'[^\x00-\x20]'").selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS value"
    )
    # Fast path: for a record without quotes, splitting on commas gives the same fields as the regex.
    fields_sql = f"""if(contains(value, '"'), regexp_extract_all(value || ',', r'{_FIELD_PATTERN}'), split(value, ','))"""
    is_valid = expr(
        f"size(fields) = {len(columns)} AND array_join(fields, ',') = value"
    )
    error_message = concat(
        lit(f"not a record of {len(columns)} fields in {path}: "),
        expr("left(value, 80)"),
    )
    # The explode blocks pushdown, so each record is split only once.
    split_df = cleaned_df.selectExpr("value", f"explode(array({fields_sql})) AS fields")
    value_exprs = (
        _FIELD_VALUE_SQL.format(f"fields[{index}]") for index in range(len(columns))
    )
    return (
        split_df.filter(when(is_valid, True).otherwise(raise_error(error_message)))
        .selectExpr(*value_exprs)
        .toDF(*columns)
    )
