"""Recommend products purchased by other buyers with the same favourite product.

Buyers are grouped by a single favourite product. A product's score in a group is the share of the
group that bought it, smoothed toward its share among all buyers. Each purchase counts in only one
group, so the cost scales with purchase volume, even if an account has bought the whole catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.ranking import top_n_per_group, with_rank_counts
from shopstrata.operators.relational import join_lookup
from shopstrata.sources.scratch import materialize

# Smoothing strength: each group includes this many pseudo-buyers with the global purchase shares.
PRIOR_BUYERS = 30


def recommend(purchases: DataFrame, count: int = 5) -> DataFrame:
    """Return each buyer's top `count` products among those purchased only by other buyers.

    `purchases` has a `customer_id` and a `product` per order line. Candidate pruning is exact: for
    a buyer with n purchased products, the top `count` must be among their group's top n + `count`
    or the global top n + `count`, so only those are scored.
    """
    purchase_counts = materialize(
        purchases.groupBy("customer_id", "product").count(), "owned"
    )
    popularity = materialize(_compute_popularity(purchase_counts), "popularity")
    buyers = materialize(_find_favourites(purchase_counts, popularity), "favourites")

    group_votes = (
        purchase_counts.join(buyers, "customer_id")
        .groupBy("favourite", "product")
        .agg(F.count("*").alias("votes"))
        .join(popularity, "product")
        .select(
            "favourite", "product", (F.col("votes") + _prior_votes()).alias("votes")
        )
    )
    group_rankings = _numbered(group_votes, group=["favourite"])
    global_ranking = _numbered(
        popularity.select("product", _prior_votes().alias("votes")), group=[]
    )
    # Every buyer joins on the top ranks. Materialize so the known small size avoids a skewed shuffle.
    global_ranking = materialize(global_ranking, "overall-list")

    group_sizes = buyers.groupBy("favourite").agg(F.count("*").alias("group_size"))
    ranks = F.explode(F.sequence(F.lit(1), F.col("products") + count)).alias("place")
    candidate_ranks = join_lookup(buyers, group_sizes, ["favourite"]).select("*", ranks)
    candidates = candidate_ranks.join(
        group_rankings, ["favourite", "place"]
    ).unionByName(candidate_ranks.join(global_ranking, "place"))
    score = F.max(F.col("votes") / (F.col("group_size") + PRIOR_BUYERS))
    unpurchased = (
        candidates.groupBy("customer_id", "product")
        .agg(score.alias("score"))
        .join(purchase_counts, ["customer_id", "product"], "left_anti")
    )
    top_products = top_n_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), F.col("product")], count
    )
    return top_products.select("customer_id", "position", "product", "score")


def _compute_popularity(purchase_counts: DataFrame) -> DataFrame:
    """Return each product's number of `buyers` and their `share` of all buyers."""
    total_buyers = purchase_counts.select("customer_id").distinct().count()
    buyer_counts = purchase_counts.groupBy("product").agg(F.count("*").alias("buyers"))
    return buyer_counts.withColumn("share", F.col("buyers") / total_buyers)


def _find_favourites(purchase_counts: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each buyer's number of distinct `products` and their `favourite` product.

    The favourite has the highest weighted purchase count. Very common and very rare products are
    down-weighted because they say little about a buyer's preferences.
    """
    num_buyers = F.col("buyers")
    affinity = (
        F.col("count") * (1 - F.col("share")) * num_buyers / (num_buyers + PRIOR_BUYERS)
    )
    return (
        purchase_counts.join(popularity, "product")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("products"),
            F.max(F.struct(affinity, "product"))["product"].alias("favourite"),
        )
    )


def _prior_votes() -> Column:
    return PRIOR_BUYERS * F.col("share")


def _numbered(df: DataFrame, group: list[str]) -> DataFrame:
    """Add `place`, each product's 1-based rank within its group by descending votes."""
    ranked = with_rank_counts(df, F.struct(-F.col("votes"), "product"), group)
    return ranked.select(*df.columns, (F.col("rows_before") + 1).alias("place"))
