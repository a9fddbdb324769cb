"""Track the history of each key across batches.

Rows are first deduplicated by key and batch date, so each window partition holds at most one row
per batch date, regardless of how many duplicates the key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.feeds import CUSTOMERS
from shopstrata.functions.text import normalize_status
from shopstrata.operators.cleaning import get_valid_rows
from shopstrata.operators.relational import deduplicate_by_key, join_lookup, union_all


def build_customer_history(deliveries_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer names and cities, with batch dates as validity bounds."""
    valid_df = get_valid_rows(deliveries_df, CUSTOMERS, "batch_date")
    deduplicated_df = deduplicate_by_key(valid_df, ["customer_id", "batch_date"])
    window = Window.partitionBy("customer_id").orderBy("batch_date")
    attributes = F.struct("name", "city")
    flagged_df = deduplicated_df.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    )
    return flagged_df.filter("changed").select(
        "customer_id",
        F.row_number().over(window).alias("version"),
        "name",
        "city",
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(window).alias("valid_to"),
    )


def join_customer_as_of(orders_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each order to the `build_customer_history` version that was valid on its order date.

    Orders flagged `before_history` get the first version, and orders of unknown customers get nulls.
    Each customer's versions are joined as one small array, so the join never fans out.
    """
    sorted_versions = F.sort_array(
        F.collect_list(F.struct("version", "valid_from", "name", "city"))
    )
    timelines_df = history_df.groupBy("customer_id").agg(
        sorted_versions.alias("timeline")
    )
    order_date = F.col("order_date")
    as_of_index = F.array_size(
        F.filter("timeline", lambda version: version["valid_from"] <= order_date)
    )
    effective_version = F.element_at("timeline", F.greatest("begun", F.lit(1)))
    joined_df = join_lookup(orders_df, timelines_df, CUSTOMERS.key, "left").withColumn(
        "begun", as_of_index
    )
    return joined_df.select(
        *orders_df.columns,
        *(effective_version[name].alias(name) for name in ("version", "name", "city")),
        F.element_at("timeline", -1)["city"].alias("current_city"),
        F.col("begun").eqNullSafe(0).alias("before_history"),
    )


def compute_status_transitions(deliveries_df: DataFrame) -> DataFrame:
    """Compute the count, distinct orders and mean elapsed days for each status transition."""
    statuses_df = deliveries_df.select(
        F.trim("order_id").alias("order_id"),
        "batch_date",
        normalize_status("status").alias("status"),
    ).filter((F.col("order_id") != "") & (F.col("status") != ""))
    window = Window.partitionBy("order_id").orderBy("batch_date")
    transitions_df = deduplicate_by_key(statuses_df, ["order_id", "batch_date"]).select(
        "order_id",
        F.lag("status").over(window).alias("from_status"),
        F.col("status").alias("to_status"),
        F.datediff("batch_date", F.lag("batch_date").over(window)).alias("days"),
    )
    return (
        transitions_df.filter(F.col("from_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            F.avg("days").alias("mean_days"),
        )
    )


def compute_arrival_delays(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count on-time, late-arriving and missing parent keys by the date they were first referenced."""
    key_events_df = union_all(
        df.select(F.trim(key).alias(key), F.col("batch_date").alias(date_col))
        for df, date_col in ((child_df, "used_on"), (parent_df, "delivered_on"))
    )
    first_dates_df = (
        key_events_df.filter(F.col(key) != "")
        .groupBy(key)
        .agg(
            F.min("used_on").alias("first_seen"), F.min("delivered_on").alias("arrived")
        )
    )
    delay_days = F.datediff("arrived", "first_seen")
    return (
        first_dates_df.filter(F.col("first_seen").isNotNull())
        .groupBy("first_seen")
        .agg(
            F.count_if(delay_days <= 0).alias("on_time_keys"),
            F.count_if(delay_days > 0).alias("late_keys"),
            F.count_if(delay_days.isNull()).alias("missing_keys"),
            F.max(F.when(delay_days > 0, delay_days)).alias("max_wait_days"),
        )
    )
