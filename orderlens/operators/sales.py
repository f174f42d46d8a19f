"""Sales aggregations by calendar period, geography, seller, category and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from orderlens.frames import skew_safe_join, count_by_key
from orderlens.functions.dates import key_to_month
from orderlens.functions.money import (
    amount,
    average_amount,
    to_cents,
    zero_if_null,
    percent,
    ratio,
    total,
)
from orderlens.functions.rules import (
    UNCATEGORIZED,
    UNKNOWN,
    is_delivered,
    is_invalid,
    is_valid,
    item_cents,
    unknown_if_null,
)
from orderlens.operators.history import with_seller_version
from orderlens.operators.measures import compute_measures
from orderlens.operators.metrics import DELIVERED_ITEM_ORDERS, DELIVERED_ORDERS
from orderlens.operators.ranking import top_k
from orderlens.operators.summaries import aggregate_reviews_by_order
from orderlens.session import materialize


def amount_by_status_class(fact_item: DataFrame) -> DataFrame:
    """Sum the delivered, canceled and in-progress item amounts in a single scan."""
    return fact_item.agg(
        *(
            amount(F.sum(when(condition, item_cents()))).alias(name)
            for name, condition in status_classes().items()
        )
    )


def status_classes() -> dict[str, Column]:
    """Map each ``amount_by_status_class`` column to its filter condition; unavailable orders match none."""
    return {
        "delivered_amt": is_delivered(),
        "canceled_amt": expr("order_status = 'canceled'"),
        "in_progress_amt": is_valid() & ~is_delivered(),
    }


def item_amounts(fact_item: DataFrame) -> DataFrame:
    """Select the item fact columns needed for amount analysis."""
    return fact_item.select("order_id", "order_status", "item_price", "freight_value")


def delivered_orders_by_grain(
    fact_item: DataFrame, fact_delivery: DataFrame
) -> DataFrame:
    """Count delivered orders at item grain and order grain; the difference is delivered orders without items."""
    facts = {"fact_order_item": fact_item, "fact_delivery": fact_delivery}
    return compute_measures(facts, [DELIVERED_ITEM_ORDERS, DELIVERED_ORDERS])


def delivered_amount_via_join(
    fact_item: DataFrame, fact_delivery: DataFrame
) -> DataFrame:
    """Compute GMV using the order fact's status, which can be newer than the denormalized status on the items."""
    delivered = fact_item.join(
        fact_delivery.filter(is_delivered()), "order_id", "left_semi"
    )
    return delivered.agg(amount(F.sum(item_cents())).alias("delivered_amt"))


def sales_calendar_rollup(fact_item: DataFrame) -> DataFrame:
    """Roll up delivered sales and buyers by month, quarter, year and overall, recomputing ratios at each grain."""
    buyer_months = (
        _aggregate_delivered_items(
            fact_item, "customer_key", expr("date_key - date_key % 100 AS month_key")
        )
        .withColumn("month", key_to_month("month_key"))
        .selectExpr(
            "*",
            "left(month, 4) AS year",
            "(month_key div 100 % 100 + 2) div 3 AS quarter",
        )
    )
    order_cnt = F.sum("order_cnt")
    buyer_cnt = countDistinct("customer_key")
    gmv_cents = F.sum("gmv_cents")
    periods = buyer_months.rollup("year", "quarter", "month").agg(
        expr(
            "array('month', 'quarter', 'year', 'all')[bit_count(grouping_id())] AS grain"
        ),
        expr("coalesce(month, concat(year, '-Q', quarter), year, 'all') AS period"),
        order_cnt.alias("order_cnt"),
        buyer_cnt.alias("buyer_cnt"),
        F.sum("item_cnt").alias("item_cnt"),
        amount(gmv_cents).alias("gmv"),
        average_amount(gmv_cents, order_cnt).alias("aov"),
        average_amount(gmv_cents, buyer_cnt).alias("gmv_per_buyer"),
    )
    return periods.drop("year", "quarter", "month")


def sales_by_geography(fact_item: DataFrame, dim_geolocation: DataFrame) -> DataFrame:
    """Aggregate delivered sales by the delivery zip's state and city, using ``unknown`` for missing locations."""
    # Each order has one zip, so order counts are additive across zips and can be aggregated before the join.
    zip_sales = _aggregate_delivered_items(
        fact_item, expr("geo_key AS zip_code_prefix")
    )
    order_cnt = F.sum("order_cnt")
    gmv_cents = F.sum("gmv_cents")
    return (
        zip_sales.join(dim_geolocation, "zip_code_prefix", "left")
        .groupBy(
            unknown_if_null("state").alias("state"),
            unknown_if_null("city").alias("city"),
        )
        .agg(
            order_cnt.alias("order_cnt"),
            F.sum("item_cnt").alias("item_cnt"),
            amount(gmv_cents).alias("gmv"),
            average_amount(gmv_cents, order_cnt).alias("aov"),
        )
    )


def sales_by_seller_state(
    sales_items: DataFrame, seller_history: DataFrame
) -> DataFrame:
    """Aggregate delivered sales by the seller's state as of the purchase date and its current state."""
    seller_days = _aggregate_delivered_items(sales_items, "seller_id", "date_key")
    current_state = F.max(expr("if(is_current, seller_state, NULL)")).over(
        Window.partitionBy("seller_id")
    )
    return (
        with_seller_version(
            seller_days, seller_history.withColumn("state_now", current_state)
        )
        .groupBy(
            unknown_if_null("seller_state").alias("state_at_purchase"),
            unknown_if_null("state_now").alias("state_now"),
        )
        .agg(
            countDistinct("seller_id").alias("seller_cnt"),
            F.sum("item_cnt").alias("item_cnt"),
            total("gmv_cents").alias("gmv"),
        )
    )


def seller_scorecard(
    sellers: DataFrame,
    sales_items: DataFrame,
    fact_delivery: DataFrame,
    fact_review: DataFrame,
) -> DataFrame:
    """Compute order, buyer and cancellation counts, GMV, on-time rate and review score per seller.

    Items are pre-aggregated by seller and order, and reviews by order, to avoid double counting in the join.
    An order with multiple sellers counts once for each. Only the seller id, order id and amount columns of
    ``sales_items`` are used, so it does not need to be joined to orders first.
    """
    seller_orders = sales_items.groupBy("seller_id", "order_id").agg(
        F.sum(item_cents()).alias("item_cents")
    )
    orders_with_reviews = fact_delivery.join(
        aggregate_reviews_by_order(fact_review), "order_id", "left"
    )
    seller_metrics = (
        skew_safe_join(seller_orders, orders_with_reviews, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_cnt"),
            countDistinct("customer_key").alias("buyer_cnt"),
            count_if(is_invalid()).alias("invalid_order_cnt"),
            total(when(is_delivered(), col("item_cents"))).alias("gmv"),
            percent(F.sum("is_on_time"), count("is_on_time")).alias("on_time_pct"),
            F.sum("review_cnt").alias("review_cnt"),
            ratio(F.sum("score_sum"), F.sum("score_cnt"), 4).alias("avg_score"),
        )
    )
    all_sellers = sellers.select("seller_id").join(seller_metrics, "seller_id", "left")
    return all_sellers.fillna(
        0, ["order_cnt", "buyer_cnt", "invalid_order_cnt", "gmv", "review_cnt"]
    )


def top_sellers(items: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` sellers by item count, regardless of order status."""
    return top_k(
        count_by_key(items, "seller_id", name="item_cnt"),
        [desc("item_cnt"), "seller_id"],
        k,
    )


def top_categories(product_summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by GMV, excluding unknown and uncategorized."""
    categories = (
        _filter_known_categories(product_summary)
        .groupBy("category_en")
        .agg(
            count("*").alias("product_cnt"),
            F.sum("sold_item_cnt").alias("sold_item_cnt"),
            total(to_cents("product_gmv")).alias("gmv"),
        )
    )
    return top_k(categories, [desc("gmv"), "category_en"], k)


def top_products_per_category(product_summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by GMV in each known category, with their share of category GMV.

    Each task keeps only its local top ``k`` per category before the shuffle. Computing category totals with
    a window would prevent that optimization, so they are aggregated separately.
    """
    columns = ["product_id", "sold_item_cnt", "product_gmv", "avg_score"]
    sales = materialize(
        _filter_known_categories(product_summary)
        .filter("sold_item_cnt > 0")
        .select("category_en", *columns)
    )
    rank = row_number().over(
        Window.partitionBy("category_en").orderBy(desc("product_gmv"), "product_id")
    )
    top_products = sales.withColumn("rank", rank).filter(col("rank") <= k)
    category_totals = sales.groupBy("category_en").agg(
        F.sum(to_cents("product_gmv")).alias("category_cents")
    )
    return top_products.join(category_totals, "category_en").select(
        "category_en",
        "rank",
        *columns,
        percent(to_cents("product_gmv"), "category_cents").alias("category_gmv_pct"),
    )


def _filter_known_categories(product_summary: DataFrame) -> DataFrame:
    return product_summary.filter(~col("category_en").isin(UNKNOWN, UNCATEGORIZED))


def _aggregate_delivered_items(fact_item: DataFrame, *keys: Column | str) -> DataFrame:
    return (
        fact_item.filter(is_delivered())
        .groupBy(*keys)
        .agg(
            countDistinct("order_id").alias("order_cnt"),
            count("*").alias("item_cnt"),
            zero_if_null(F.sum(item_cents())).alias("gmv_cents"),
        )
    )
