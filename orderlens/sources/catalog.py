"""Catalog of marketplace exports: nine daily raw tables, two change feeds and an externally loaded seller history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.parsing import ColumnType, parse


@dataclass(frozen=True)
class Source:
    """Definition of an exported source table.

    Attributes:
        columns: the raw string columns in order, each mapped to the type it is parsed as, if any.
        key: the expected primary key. Data quality gates check it; nothing relies on it being unique.
        envelope: the already typed metadata columns that precede a feed's string columns.
        has_free_text: whether values usually contain line breaks, which makes the CSV more expensive to read.
    """

    columns: Mapping[str, ColumnType | None]
    key: tuple[str, ...] = ()
    envelope: Mapping[str, str] = field(default_factory=dict)
    has_free_text: bool = False

    @property
    def kinds(self) -> dict[str, ColumnType]:
        """The target type of each string column that holds a number, date or timestamp."""
        return {
            column: column_type
            for column, column_type in self.columns.items()
            if column_type
        }

    @property
    def amounts(self) -> list[str]:
        """The names of the monetary columns."""
        return [
            column
            for column, column_type in self.columns.items()
            if column_type is ColumnType.MONEY
        ]

    @property
    def schema(self) -> str:
        """The raw schema, as a DDL string."""
        types = {**self.envelope, **dict.fromkeys(self.columns, "string")}
        return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())

    @property
    def typed_schema(self) -> str:
        """The schema after parsing with ``typed``, as a DDL string."""
        parsed_types = {
            column: (
                "double" if column_type is ColumnType.MONEY else column_type.value[1]
            )
            for column, column_type in self.kinds.items()
        }
        types = {
            **self.envelope,
            **dict.fromkeys(self.columns, "string"),
            **parsed_types,
        }
        return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the numbers and times of the delivered table; malformed values become null."""
        return raw_df.withColumns(
            {
                column: parse(column, column_type)
                for column, column_type in self.kinds.items()
            }
        )


_ORDER_COLUMNS = {
    "order_id": None,
    "customer_id": None,
    "order_status": None,
    "order_purchase_timestamp": ColumnType.TIME,
    "order_approved_at": ColumnType.TIME,
    "order_delivered_carrier_date": ColumnType.TIME,
    "order_delivered_customer_date": ColumnType.TIME,
    "order_estimated_delivery_date": ColumnType.TIME,
}

DAILY_SOURCES = {
    "raw_orders": Source(_ORDER_COLUMNS, key=("order_id",)),
    "raw_order_items": Source(
        {
            "order_id": None,
            "order_item_id": ColumnType.INT,
            "product_id": None,
            "seller_id": None,
            "price": ColumnType.MONEY,
            "freight_value": ColumnType.MONEY,
        },
        key=("order_id", "order_item_id"),
    ),
    "raw_payments": Source(
        {
            "order_id": None,
            "payment_sequential": ColumnType.INT,
            "payment_type": None,
            "payment_installments": ColumnType.INT,
            "payment_value": ColumnType.MONEY,
        },
        key=("order_id", "payment_sequential"),
    ),
    "raw_reviews": Source(
        {
            "review_id": None,
            "order_id": None,
            "review_score": ColumnType.INT,
            "review_comment_message": None,
            "review_creation_date": ColumnType.TIME,
            "review_answer_timestamp": ColumnType.TIME,
        },
        key=("review_id", "order_id"),
        has_free_text=True,
    ),
    "raw_customers": Source(
        {
            "customer_id": None,
            "customer_unique_id": None,
            "customer_zip_code_prefix": ColumnType.INT,
            "customer_city": None,
            "customer_state": None,
        },
        key=("customer_id",),
    ),
    "raw_products": Source(
        {
            "product_id": None,
            "product_category_name": None,
            "product_photos_qty": ColumnType.INT,
            "product_weight_g": ColumnType.NUMBER,
            "product_length_cm": ColumnType.NUMBER,
            "product_height_cm": ColumnType.NUMBER,
            "product_width_cm": ColumnType.NUMBER,
        },
        key=("product_id",),
    ),
    "raw_sellers": Source(
        {"seller_id": None, "seller_city": None, "seller_state": None},
        key=("seller_id",),
    ),
    "raw_geolocation": Source(
        {
            "geolocation_zip_code_prefix": ColumnType.INT,
            "geolocation_lat": ColumnType.NUMBER,
            "geolocation_lng": ColumnType.NUMBER,
            "geolocation_city": None,
            "geolocation_state": None,
        }
    ),
    "raw_category_translation": Source(
        {"product_category_name": None, "product_category_name_english": None},
        key=("product_category_name",),
    ),
}

FEEDS = {
    "seller_moves": Source(
        {
            "seller_id": None,
            "seller_city": None,
            "seller_state": None,
            "effective_date": ColumnType.DATE,
        },
        key=("move_id",),
        envelope={"move_id": "bigint", "recorded_at": "timestamp_ntz"},
    ),
    "order_updates": Source(
        _ORDER_COLUMNS,
        key=("update_id",),
        envelope={
            "update_id": "bigint",
            "updated_at": "timestamp_ntz",
            "received_at": "timestamp_ntz",
        },
    ),
}

_SELLER_HISTORY_COLUMNS = {
    "seller_key": "bigint",
    "seller_id": "string",
    "seller_city": "string",
    "seller_state": "string",
    "effective_start_date": "date",
    "effective_end_date": "date",
    "is_current": "boolean",
}

SOURCES = {
    **DAILY_SOURCES,
    **FEEDS,
    "seller_history": Source({}, key=("seller_key",), envelope=_SELLER_HISTORY_COLUMNS),
}


class Sources:
    """The source tables of one load. Each is opened lazily, so a job requires only the tables it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._text: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Load tables from ``<data_dir>/<name>.parquet``, each a file or a directory."""
        return cls(
            lambda name: spark.read.schema(SOURCES[name].schema).parquet(
                f"{data_dir}/{name}.parquet"
            )
        )

    def text(self, name: str) -> DataFrame:
        """Return the raw, unparsed table."""
        if name not in self._text:
            self._text[name] = self._open_table(name)
        return self._text[name]

    def typed(self, name: str) -> DataFrame:
        """The table with its numbers and times parsed; malformed values are null."""
        if name not in self._typed:
            self._typed[name] = SOURCES[name].typed(self.text(name))
        return self._typed[name]

    def daily_text(self) -> dict[str, DataFrame]:
        """Return the nine raw daily tables, keyed by name."""
        return {name: self.text(name) for name in DAILY_SOURCES}

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given raw tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.text(name)
        )
