"""Read a day's exports from the drop directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderlens import files
from orderlens.frames import create_small_df
from orderlens.sources.catalog import DAILY_SOURCES, FEEDS
from orderlens.sources.csv_files import UNBALANCED_QUOTES_MESSAGE, read_raw_csv

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class SourceDrop:
    """A folder with ``<table>.csv`` for each of the nine daily tables and, optionally, ``seller_moves.parquet``.

    Each may be a file or a folder of files. ``file_names`` maps a table to another name in the folder.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the expected path of the table's export."""
        default_name = f"{name}.parquet" if name in FEEDS else f"{name}.csv"
        return f"{self.folder}/{self.file_names.get(name, default_name)}"

    def read(self, name: str, line_breaks: bool = True) -> DataFrame:
        """Read all columns of a daily export as strings. Raise if the file or a required column is missing."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"the export of {name} is missing: {self.path(name)}"
            )
        raw_df = read_raw_csv(self.spark, self.path(name), line_breaks)
        missing_columns = [
            column
            for column in DAILY_SOURCES[name].columns
            if column not in raw_df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"the export of {name} lacks the columns {', '.join(missing_columns)}"
            )
        return raw_df

    def consume(self, name: str, job: Callable[[DataFrame], Result]) -> Result:
        """Run a job on a daily table, in a single scan unless the table is declared to have free text.

        If a value has an unexpected line break, the job is retried in multiline mode, so it must be idempotent.
        """
        try:
            return job(self.read(name, DAILY_SOURCES[name].has_free_text))
        except (PySparkException, Py4JJavaError) as error:
            if UNBALANCED_QUOTES_MESSAGE not in str(error):
                raise
        log.warning(
            "%s has a line that ends inside quotes, so it is read again with line breaks",
            name,
        )
        return job(self.read(name))

    def seller_moves(self) -> DataFrame:
        """Return the drop's seller address changes, or an empty DataFrame if it has no such feed."""
        path = self.path("seller_moves")
        schema = FEEDS["seller_moves"].schema
        if "seller_moves" in self.file_names or files.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return create_small_df(self.spark, [], schema)
