"""Customer analytics: top customers, cohort retention, RFM scores and duplicate accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.dates import date_or_today, truncate_to_month
from shopstrata.functions.numbers import round_money
from shopstrata.functions.text import trim_and_lower_ascii
from shopstrata.operators.components import find_connected_components
from shopstrata.operators.ranking import top_n_per_group, with_rank_counts
from shopstrata.operators.relational import join_lookup
from shopstrata.operators.summaries import is_delivered
from shopstrata.sources.scratch import materialize

SCORE_LEVELS = 5


def rank_top_customers_per_city(
    customer_summary: DataFrame, count: int = 10
) -> DataFrame:
    """Return each city's top `count` customers by revenue, with their share of the city total."""
    paying = customer_summary.filter(F.col("total_revenue") > 0)
    paying = materialize(
        paying.select("city", "customer_id", "name", "total_revenue"), "paying"
    )
    city_totals = paying.groupBy("city").agg(
        F.sum("total_revenue").alias("city_revenue")
    )
    top_customers = top_n_per_group(
        paying, ["city"], [F.desc("total_revenue"), F.col("customer_id")], count
    )
    city_share = (F.col("total_revenue") / F.col("city_revenue")).alias("city_share")
    return top_customers.join(city_totals, "city").select(
        "city", "position", "customer_id", "name", "total_revenue", city_share
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first delivered order month."""
    customer_months = orders.filter(is_delivered()).select(
        "customer_id", truncate_to_month("order_date").alias("month")
    )
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    month_offset = F.months_between("month", "cohort_month").cast("int")
    cohort_activity = (
        customer_months.distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def compute_rfm_scores(
    order_summary: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Assign each buyer recency, frequency and monetary (RFM) scores from 1 to 5.

    Scores are based on the fraction of buyers with a worse value, so ties get the same score. Only
    distinct values are ranked. Buyers are then scored against the few resulting thresholds, which
    avoids another shuffle.
    """
    as_of_date = date_or_today(as_of)
    buyers = (
        order_summary.filter(is_delivered() & (F.col("order_date") <= as_of_date))
        .groupBy("customer_id")
        .agg(
            F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            round_money(F.sum("order_value")).alias("monetary"),
        )
    )
    buyers = materialize(buyers, "buyers")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    value_counts = metric_values.groupBy("name", "merit").count()
    ranked = with_rank_counts(
        value_counts, F.col("merit"), group=["name"], weight="count"
    )
    score = F.expr(f"1 + {SCORE_LEVELS} * rows_before div group_rows").alias("score")
    thresholds = (
        ranked.groupBy("name", score).agg(F.min("merit").alias("start")).collect()
    )

    def build_score_column(name: str) -> Column:
        scores = [
            F.when(metrics[name] >= t.start, t.score)
            for t in thresholds
            if t.name == name
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def find_duplicate_groups(customer_versions: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively connected by a matching name and city.

    `customer_versions` contains all valid rows. Each ID is linked only to the minimum ID with the
    same name and city, so a common placeholder name adds just one edge per ID.
    """
    accounts = customer_versions.select(
        "customer_id",
        trim_and_lower_ascii("name").alias("name"),
        trim_and_lower_ascii("city").alias("city"),
    )
    accounts = materialize(accounts.distinct(), "accounts")
    duplicate_keys = (
        accounts.groupBy("name", "city")
        .agg(F.min("customer_id").alias("parent"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = join_lookup(accounts, duplicate_keys, ["name", "city"]).select(
        F.col("customer_id").alias("node"), "parent"
    )
    members = find_connected_components(edges.filter(F.col("node") != F.col("parent")))
    members = members.toDF("customer_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    duplicates = join_lookup(members, group_sizes, ["group_id"]).unionByName(roots)
    customers = (
        accounts.select("customer_id")
        .distinct()
        .join(duplicates, "customer_id", "left")
    )
    return customers.select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
