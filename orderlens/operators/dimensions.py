"""The five dimensions of the star schema, built from typed source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, isnull, lead, lit, when

from orderlens.frames import latest_per_key
from orderlens.functions.dates import to_date_key, key_to_month
from orderlens.functions.parsing import has_text
from orderlens.functions.rules import UNCATEGORIZED, unknown_if_null
from orderlens.operators.ranking import surrogate_keys

SELLER_ADDRESS = ("seller_city", "seller_state")
SELLER_VERSION_KEY = ("seller_id", "effective_start_date")
SELLER_KEY_ORDER = ("effective_start_date", "seller_id")
CUSTOMER_ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")

# Sort columns that determine a buyer's latest order, which supplies their address.
ADDRESS_RECENCY = ("order_purchase_timestamp", "customer_id")


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension from the start of the first purchase month to the end of the last purchase year."""
    return _build_calendar(
        orders.selectExpr(
            "trunc(date(min(order_purchase_timestamp)), 'month') AS first_day",
            "make_date(year(max(order_purchase_timestamp)), 12, 31) AS last_day",
        )
    )


def dim_date_between(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, inclusive."""
    return _build_calendar(
        spark.range(1).select(lit(start).alias("first_day"), lit(end).alias("last_day"))
    )


def dim_seller(sellers: DataFrame, moves: DataFrame, history_start: date) -> DataFrame:
    """Build the seller dimension (SCD Type 2 on address) with contiguous, deterministic surrogate keys.

    Initial versions get keys 1 to N in seller order; later versions are ordered by start date, then seller.
    """
    keyed_versions = with_seller_keys(seller_history(sellers, moves, history_start))
    return keyed_versions.select("seller_key", *keyed_versions.columns[:-1])


def seller_history(
    sellers: DataFrame, moves: DataFrame, history_start: date
) -> DataFrame:
    """Build ``dim_seller`` rows without surrogate keys, avoiding a sort that most reports don't need."""
    return with_validity_intervals(seller_versions(sellers, moves, history_start)).drop(
        "move_id"
    )


def seller_versions(
    sellers: DataFrame, moves: DataFrame, history_start: date
) -> DataFrame:
    """Return each seller's initial and subsequent addresses, with their start date and source ``move_id``."""
    initial_versions = sellers.select(
        "seller_id", *SELLER_ADDRESS, lit(history_start).alias("effective_start_date")
    )
    return initial_versions.unionByName(
        effective_moves(sellers, moves, history_start), allowMissingColumns=True
    )


def effective_moves(
    sellers: DataFrame, moves: DataFrame, history_start: date
) -> DataFrame:
    """Return known sellers' moves after ``history_start``, deduplicated to the latest per seller and day."""
    moves_in_range = moves.filter(col("effective_date") > history_start).selectExpr(
        "seller_id",
        *SELLER_ADDRESS,
        "effective_date AS effective_start_date",
        "move_id",
    )
    return latest_per_key(moves_in_range, SELLER_VERSION_KEY, ["move_id"]).join(
        sellers, "seller_id", "left_semi"
    )


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Set each version's end date to the next version's start date. Assumes at most one version per seller and day."""
    end_date = lead("effective_start_date").over(
        Window.partitionBy("seller_id").orderBy("effective_start_date")
    )
    return versions.withColumn("effective_end_date", end_date).withColumn(
        "is_current", isnull("effective_end_date")
    )


def with_seller_keys(versions: DataFrame) -> DataFrame:
    """Assign surrogate keys to seller versions, starting at 1 and ordered by start date, then seller."""
    keyed_versions = surrogate_keys(versions, SELLER_KEY_ORDER, "seller_key")
    return keyed_versions.withColumn("seller_key", col("seller_key").cast("int"))


def fill_missing_seller_keys(versions: DataFrame, max_key: int) -> DataFrame:
    """Set ``seller_key`` to ``stored_key`` where present, otherwise to a new sequential key after ``max_key``."""
    # Nulls sort first, so new versions get the lowest available keys.
    keyed_versions = surrogate_keys(
        versions, ["stored_key", *SELLER_KEY_ORDER], "next_key", first=max_key + 1
    )
    return keyed_versions.withColumn(
        "seller_key", expr("int(coalesce(stored_key, next_key))")
    ).drop("stored_key", "next_key")


def dim_customer(orders: DataFrame) -> DataFrame:
    """Build the customer dimension (SCD Type 1) from ``placed_orders``, using each buyer's latest order address."""
    return latest_addresses(orders).drop(*ADDRESS_RECENCY)


def latest_addresses(orders: DataFrame) -> DataFrame:
    """Return ``dim_customer`` rows with the purchase timestamp and customer ID used to select the latest address."""
    addresses = orders.select("customer_unique_id", *CUSTOMER_ADDRESS, *ADDRESS_RECENCY)
    return latest_per_key(addresses, ["customer_unique_id"], ADDRESS_RECENCY)


def dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with English categories: ``uncategorized`` if absent, ``unknown`` if untranslated."""
    english_category = when(
        has_text("product_category_name"),
        unknown_if_null("product_category_name_english"),
    )
    return products.join(translations, "product_category_name", "left").select(
        "product_id",
        "product_category_name",
        english_category.otherwise(UNCATEGORIZED).alias(
            "product_category_name_english"
        ),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def dim_geolocation(geolocations: DataFrame) -> DataFrame:
    """Build the geolocation dimension with one row per zip prefix to prevent join fan-out."""
    # min() on strings needs a sort aggregate, so first hash-aggregate to the few city/state variants per prefix.
    partial_aggs = geolocations.groupBy(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"
    ).agg(
        expr("sum(geolocation_lat) AS lat_sum"),
        expr("count(geolocation_lat) AS lat_count"),
        expr("sum(geolocation_lng) AS lng_sum"),
        expr("count(geolocation_lng) AS lng_count"),
    )
    return partial_aggs.groupBy(
        expr("geolocation_zip_code_prefix AS zip_code_prefix")
    ).agg(
        expr("try_divide(sum(lat_sum), sum(lat_count)) AS lat"),
        expr("try_divide(sum(lng_sum), sum(lng_count)) AS lng"),
        expr("min(geolocation_city) AS city"),
        expr("min(geolocation_state) AS state"),
    )


def _build_calendar(date_range: DataFrame) -> DataFrame:
    days = date_range.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS full_date"
    )
    calendar = days.withColumn("date_key", to_date_key("full_date")).withColumn(
        "year_month", key_to_month("date_key")
    )
    return calendar.selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "year_month",
        "day(full_date) AS day",
        "weekofyear(full_date) AS week_of_year",
        "weekday(full_date) + 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
    )
