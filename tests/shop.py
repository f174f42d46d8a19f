"""Row-by-row builders for small test source tables. All values are synthetic, and the corrupt ones are intentional."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from orderlens.frames import create_small_df
from orderlens.plans.marketplace import Marketplace
from orderlens.queries.inputs import PUBLISHED_PERIOD
from orderlens.sources.catalog import DAILY_SOURCES, SOURCES, Sources
from orderlens.sources.drop import SourceDrop

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}


class ShopBuilder:
    """Builder for source tables. Each row method appends a record, with defaults for unspecified columns."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {name: [] for name in SOURCES}

    def add(self, table: str, *values) -> ShopBuilder:
        self.rows[table].append(values)
        return self

    def customer(
        self, customer_id, buyer, zip_code="01000", city="city", state="AA"
    ) -> ShopBuilder:
        return self.add("raw_customers", customer_id, buyer, zip_code, city, state)

    def order(
        self,
        order_id,
        buyer="b1",
        purchased="2018-01-01",
        status="delivered",
        address=(),
        **timestamps,
    ) -> ShopBuilder:
        """Add an order and its customer row ``c-<order_id>``. Pass ``buyer=None`` to omit the customer row."""
        if buyer:
            self.customer(f"c-{order_id}", buyer, *address)
        return self.add(
            "raw_orders",
            *_order_row(order_id, f"c-{order_id}", status, purchased, **timestamps),
        )

    def update(
        self,
        update_id,
        order_id,
        updated_at,
        received_at=None,
        customer=None,
        status="delivered",
        **timestamps,
    ) -> ShopBuilder:
        envelope = (
            update_id,
            datetime.fromisoformat(updated_at),
            datetime.fromisoformat(received_at or updated_at),
        )
        return self.add(
            "order_updates",
            *envelope,
            *_order_row(order_id, customer or f"c-{order_id}", status, **timestamps),
        )

    def item(
        self, order_id, price="10.00", freight="0.00", product="p1", seller="s1"
    ) -> ShopBuilder:
        position = self._next_position("raw_order_items", order_id)
        return self.add(
            "raw_order_items", order_id, position, product, seller, price, freight
        )

    def payment(
        self, order_id, value="10.00", kind="credit_card", installments="1"
    ) -> ShopBuilder:
        return self.add(
            "raw_payments",
            order_id,
            self._next_position("raw_payments", order_id),
            kind,
            installments,
            value,
        )

    def review(
        self, review_id, order_id, score="5", comment=None, created_at="2018-02-01"
    ) -> ShopBuilder:
        return self.add(
            "raw_reviews",
            review_id,
            order_id,
            score,
            comment,
            _normalize_timestamp(created_at),
            None,
        )

    def product(
        self,
        product_id,
        category="casa",
        photos="1",
        weight="100",
        dimensions=("10", "10", "10"),
    ) -> ShopBuilder:
        return self.add(
            "raw_products", product_id, category, photos, weight, *dimensions
        )

    def translation(self, category, english_name) -> ShopBuilder:
        return self.add("raw_category_translation", category, english_name)

    def seller(self, seller_id, city="home", state="AA") -> ShopBuilder:
        return self.add("raw_sellers", seller_id, city, state)

    def move(
        self,
        move_id,
        seller_id,
        effective_date,
        city="away",
        state="BB",
        recorded_at="2018-01-01",
    ) -> ShopBuilder:
        return self.add(
            "seller_moves",
            move_id,
            datetime.fromisoformat(recorded_at),
            seller_id,
            city,
            state,
            effective_date,
        )

    def version(self, seller_id, start_day, end_day=None, current=False) -> ShopBuilder:
        """Add a seller history row as stored by another loader. The start and end are days in January 2018."""
        effective_dates = (day and date(2018, 1, day) for day in (start_day, end_day))
        return self.add(
            "seller_history",
            len(self.rows["seller_history"]),
            seller_id,
            "home",
            "AA",
            *effective_dates,
            current,
        )

    def location(
        self, zip_code, lat="0", lng="0", city="city", state="AA"
    ) -> ShopBuilder:
        return self.add("raw_geolocation", zip_code, lat, lng, city, state)

    def market(self, spark: SparkSession) -> Marketplace:
        """Build a Marketplace from the rows added so far."""
        rows_by_table = {
            name: list(table_rows) for name, table_rows in self.rows.items()
        }
        return Marketplace(
            Sources(
                lambda name: create_small_df(
                    spark, rows_by_table[name], SOURCES[name].schema
                )
            ),
            PUBLISHED_PERIOD,
        )

    def write_parquet(self, folder: Path) -> str:
        """Write every table as ``<folder>/<table>.parquet``."""
        for name, rows in self.rows.items():
            write_rows(name, rows, folder / f"{name}.parquet")
        return str(folder)

    def write_drop(self, spark: SparkSession, folder: Path) -> SourceDrop:
        """Write each daily table as one CSV file, and the seller moves as Parquet in the same folder."""
        write_rows(
            "seller_moves", self.rows["seller_moves"], folder / "seller_moves.parquet"
        )
        for name, source in DAILY_SOURCES.items():
            with open(
                folder / f"{name}.csv", "w", encoding="utf-8", newline=""
            ) as file:
                csv.writer(file).writerows([list(source.columns), *self.rows[name]])
        return SourceDrop(spark, str(folder))

    def _next_position(self, table: str, order_id: str) -> str:
        return str(1 + sum(row[0] == order_id for row in self.rows[table]))


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    """Write rows of a source table as one Parquet file."""
    source = SOURCES[table]
    envelope_types = {
        name: _ARROW_TYPES[sql_type] for name, sql_type in source.envelope.items()
    }
    schema = pa.schema(envelope_types | dict.fromkeys(source.columns, pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_clean_shop(order_count: int = 240, seed: int = 7) -> ShopBuilder:
    """Generate two years of valid data that passes every quality gate."""
    rng, shop = random.Random(seed), ShopBuilder()
    states = ["AA", "BB", "CC"]
    statuses = ["delivered"] * 9 + ["canceled", "unavailable", "shipped"]

    def random_timestamp(start: datetime, days: int) -> datetime:
        return start + timedelta(seconds=rng.randrange(days * 86400))

    def random_milestones(purchased: datetime) -> dict[str, str]:
        max_delay_days = {"approved": 1, "shipped": 5, "delivered": 25}
        timestamps = {
            name: str(random_timestamp(purchased, days))
            for name, days in max_delay_days.items()
        }
        return timestamps | {
            "purchased": str(purchased),
            "promised": str(purchased.date() + timedelta(days=18)),
        }

    start = datetime(2016, 9, 4)
    for i in range(12):
        shop.seller(f"s{i}", state=rng.choice(states)).translation(
            f"cat{i}", f"english{i // 2}"
        )
        dimensions = [str(rng.randint(5, 40)) for _ in range(3)]
        shop.product(
            f"p{i}",
            f"cat{i % 7}",
            str(rng.randint(1, 5)),
            str(rng.randint(50, 9000)),
            dimensions,
        )
    for i in range(40):
        shop.location(
            f"{i % 9:05}",
            f"{rng.uniform(-30, 0):.6f}",
            "-45.5",
            f"town{i % 4}",
            rng.choice(states),
        )
        effective_date = str(random_timestamp(start, 760).date())
        recorded_at = str(random_timestamp(start, 760))
        shop.move(
            i,
            f"s{rng.randrange(8)}",
            effective_date,
            f"town{i}",
            rng.choice(states),
            recorded_at,
        )
    for i in range(order_count):
        order_id = f"o{i}"
        address = (f"{rng.randrange(11):05}", f"town{i % 5}", rng.choice(states))
        buyer = f"b{rng.randrange(order_count * 3 // 4)}"
        status = rng.choice(statuses)
        shop.order(
            order_id,
            buyer,
            status=status,
            address=address,
            **random_milestones(random_timestamp(start, 773)),
        )
        due_cents = 0
        for _ in range(rng.choice([1, 1, 2, 3])):
            price = int(10 ** rng.uniform(2, 5))
            freight = rng.randint(0, 3000)
            shop.item(
                order_id,
                f"{price / 100:.2f}",
                f"{freight / 100:.2f}",
                f"p{rng.randrange(11)}",
                f"s{rng.randrange(11)}",
            )
            due_cents += price + freight
        if rng.random() < 0.2:
            shop.payment(order_id, "5.00", "voucher")
            due_cents -= 500
        paid_cents = round(
            due_cents * rng.choice([1] * 6 + [1.03, 1.1, 0.5])
        ) + rng.choice([0, 0, 0, 1])
        shop.payment(
            order_id,
            f"{paid_cents / 100:.2f}",
            rng.choice(["credit_card", "boleto"]),
            str(rng.randint(1, 10)),
        )
        review_id = f"r{rng.randrange(order_count) if rng.random() < 0.15 else i}"
        shop.review(
            review_id,
            order_id,
            str(rng.randint(1, 5)),
            rng.choice([None, "ok"]),
            str(random_timestamp(start, 773).date()),
        )
    for i in range(order_count // 2):
        updated_at = random_timestamp(datetime(2018, 9, 28), 6)
        order_id = f"o{rng.randrange(order_count - 40, order_count + 10)}"
        received_at = random_timestamp(updated_at, 1)
        timestamps = random_milestones(random_timestamp(datetime(2018, 9, 1), 50))
        shop.update(
            i,
            order_id,
            str(updated_at),
            str(received_at),
            f"c-o{rng.randrange(order_count)}",
            rng.choice(statuses),
            **timestamps,
        )
    for _ in range(90):
        start_day = rng.randint(1, 20)
        end_day = rng.choice(
            [None, start_day, start_day + 2, start_day + 5, start_day + 9]
        )
        shop.version(
            f"s{rng.randrange(25)}",
            rng.choice([start_day] * 9 + [None]),
            end_day,
            end_day is None or None,
        )
    return shop


# Replacements for valid values: blanks, padding, malformed values, and times in the test time zone's DST gap.
_EDGE_CASE_VALUES = {
    "INT": [" 2 ", "+3", "0", "-1", "1.5", "2147483648", "\t4", "two"],
    "NUMBER": [" 1.5 ", "0", "-2", ".5", "NaN", "Infinity", "1,5", "3d"],
    "MONEY": [" 7.10 ", "0.00", "-4.25", "1.005", "12", "R$ 5", "1.2.3", "NaN"],
    "TIME": [
        " 2017-10-15 00:30:00 ",
        "2016-08-31 23:59:59",
        "2018-10-20 08:00:00",
        "2018-02-30 10:00:00",
        "2018-03-01 24:00:00",
        "2018-03-01",
        "01/03/2018 10h30",
    ],
    "DATE": [
        " 2017-10-15 ",
        "2016-09-01",
        "2015-01-01",
        "0000-00-00",
        "2018-1-5",
        "soon",
    ],
    "TEXT": [
        "Delivered",
        "not_defined",
        "unknown",
        "NULL",
        'a, "b"\r\nc\\',
        "\t",
        "Zürich",
        "😀",
        "ｚ",
    ],
}

# Columns that the source system never leaves null.
_NON_NULL_COLUMNS = {
    "order_item_id",
    "payment_sequential",
    "geolocation_zip_code_prefix",
}
_TABLES_ALLOWING_DUPLICATES = {
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_geolocation",
    "seller_moves",
    "order_updates",
}


def make_dirty_shop(seed: int = 11) -> ShopBuilder:
    """Generate clean data, then corrupt values and drop or duplicate rows within the exports' data contract."""
    rng = random.Random(seed)
    shop = make_clean_shop(seed=seed)
    for name, source in SOURCES.items():
        id_columns = [
            column
            for column, kind in source.columns.items()
            if column.endswith("_id") and not kind
        ]
        protected_columns = {*source.envelope, *id_columns}
        if name == "raw_category_translation":
            protected_columns.add("product_category_name")
        dirty_rows = []
        for row in shop.rows[name]:
            values = dict(zip([*source.envelope, *source.columns], row, strict=True))
            for column in sorted(values.keys() - protected_columns):
                if rng.random() < 0.1:
                    kind = (
                        source.kinds[column].name if column in source.kinds else "TEXT"
                    )
                    nulls = [] if column in _NON_NULL_COLUMNS else [None] * 4
                    values[column] = rng.choice(
                        [*_EDGE_CASE_VALUES[kind], "", "  ", *nulls]
                    )
            dirty_rows += [tuple(values.values())] * rng.choices(
                [0, 1, 2], [1, 14, name in _TABLES_ALLOWING_DUPLICATES]
            )[0]
        rng.shuffle(dirty_rows)
        shop.rows[name] = dirty_rows
    return shop


def _order_row(
    order_id,
    customer_id,
    status,
    purchased="2018-01-01",
    approved=None,
    shipped=None,
    delivered=None,
    promised=None,
):
    return (
        order_id,
        customer_id,
        status,
        *map(_normalize_timestamp, (purchased, approved, shipped, delivered, promised)),
    )


def _normalize_timestamp(text: str | None) -> str | None:
    """Expand a date-only string to a midnight timestamp; return other values unchanged."""
    return f"{text} 00:00:00" if text and len(text) == len("yyyy-MM-dd") else text
