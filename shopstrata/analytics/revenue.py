"""Revenue by day, month, city and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import truncate_to_month
from shopstrata.functions.numbers import round_money
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.operators.summaries import delivered_total, is_cancelled, is_delivered


def revenue_by_day(order_summary: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by day, with trailing 7-day revenue."""
    daily_df = order_summary.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
        F.count_distinct("customer_id").alias("customers"),
        delivered_total("order_value").alias("revenue"),
    )
    # Explode each day across its own date and the next six to avoid an unpartitioned window.
    exploded_df = daily_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    current_day_metrics = F.max(
        F.when(F.col("ahead") == 0, F.struct(*daily_df.columns))
    )
    rolling_df = exploded_df.groupBy(F.date_add("order_date", "ahead")).agg(
        current_day_metrics.alias("day"),
        round_money(F.sum("revenue")).alias("revenue_7d"),
    )
    return rolling_df.filter(F.col("day").isNotNull()).select("day.*", "revenue_7d")


def monthly_totals(order_summary: DataFrame) -> DataFrame:
    """Aggregate orders, units and order value by month, for both delivered and cancelled orders."""
    return order_summary.groupBy(
        truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("orders"),
        F.sum("total_items").alias("total_items"),
        round_money(F.sum("order_value")).alias("order_value"),
    )


def revenue_by_city_and_month(
    order_summary: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up orders, customers, revenue and cancellation rate to CITY_MONTH, CITY and TOTAL."""
    # Pre-aggregate to one row per customer and month so high-volume customers don't skew the join.
    customer_months = order_summary.groupBy(
        "customer_id", truncate_to_month("order_date").alias("order_month")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.sum(F.when(is_delivered(), F.col("order_value"))).alias("revenue"),
    )
    # Flag each customer's first month so subtotals don't need a distinct count. The window has one
    # row per month in each partition, and shares its shuffle with the join.
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    is_subtotal = F.grouping("order_month") == 1
    rollup_df = (
        customer_months.withColumn(
            "is_first", F.row_number().over(customer_window) == 1
        )
        .join(customers, "customer_id")
        .rollup("city", "order_month")
        .agg(
            F.sum("orders").alias("orders"),
            F.when(is_subtotal, F.count_if("is_first"))
            .otherwise(F.count("*"))
            .alias("customers"),
            round_money(F.sum("revenue")).alias("revenue"),
            (F.sum("cancelled") / F.sum("orders")).alias("cancellation_rate"),
        )
    )
    level = (
        F.when(F.col("city").isNull(), "TOTAL")
        .when(F.col("order_month").isNull(), "CITY")
        .otherwise("CITY_MONTH")
    )
    return rollup_df.filter(F.col("orders") > 0).select(level.alias("level"), "*")


def product_performance(order_products: DataFrame) -> DataFrame:
    """Aggregate delivered orders, buyers, units and revenue by product, and rank by revenue."""
    quantity = F.col("quantity")
    products = order_products.groupBy("product").agg(
        F.count_if(is_delivered()).alias("orders"),
        F.count_distinct(F.when(is_delivered(), F.col("customer_id"))).alias(
            "customers"
        ),
        F.sum(F.when(is_delivered(), quantity).otherwise(0)).alias("units"),
        F.sum(F.when(is_cancelled(), quantity).otherwise(0)).alias("cancelled_units"),
        delivered_total("amount").alias("revenue"),
    )
    ranked = with_rank_counts(products, F.desc("revenue"))
    return ranked.select(
        *products.columns, (F.col("rows_before") + 1).alias("revenue_rank")
    )
