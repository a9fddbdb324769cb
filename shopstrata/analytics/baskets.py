"""Market basket analysis. A basket is the set of distinct products in a delivered order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.itemsets import find_frequent_itemsets
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.operators.summaries import is_delivered
from shopstrata.sources.scratch import materialize

# Baskets with more products than this are split into slices of about this size for the self-join.
SLICE_SIZE = 64


def compute_pair_affinity(order_products: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their exact lift.

    Candidate pairs are pruned with prefix filtering (Chaudhuri et al., 2006). Products in fewer
    than `min_baskets` baskets are dropped. Each remaining product is marked *passive* in its
    `min_baskets - 1` largest oversized baskets, and two passive products are never paired. Every
    frequent pair is still generated from at least one basket, and the skipped baskets are added
    back by intersecting the two products' `passive_in` lists. An order containing the whole catalog
    therefore generates no candidates but is still fully counted.
    """
    items = _get_basket_items(order_products)
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
    total_baskets = basket_sizes.count()
    oversized = materialize(
        basket_sizes.filter(F.col("size") > SLICE_SIZE), "oversized-baskets"
    )
    sized_items = items.join(oversized, "order_id", "left")
    products = materialize(
        _find_frequent_products(sized_items, min_baskets), "frequent-products"
    )

    is_passive = F.array_contains("passive_in", F.col("order_id"))
    num_slices = F.coalesce(F.ceil(F.col("size") / SLICE_SIZE), F.lit(1))
    frequent_items = sized_items.join(products, "product").select(
        "order_id", "product", is_passive.alias("passive"), num_slices.alias("slices")
    )
    pairs = _count_pairs(frequent_items)
    for side in "ab":
        suffixed_products = products.toDF(
            *(f"{column}_{side}" for column in products.columns)
        )
        pairs = pairs.join(suffixed_products, f"product_{side}")

    pair_count = F.col("count") + F.size(
        F.array_intersect("passive_in_a", "passive_in_b")
    )
    lift = (
        pair_count
        * float(total_baskets)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.filter(pair_count >= min_baskets).select(
        "product_a",
        "product_b",
        pair_count.alias("baskets"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_sets(
    order_products: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Return itemsets that meet both the `min_support` fraction and the `min_baskets` count.

    The support threshold bounds the size of every collected list: the number of frequent products
    is at most the mean basket size divided by `min_support`, regardless of the number of orders.
    """
    items = _get_basket_items(order_products)
    total_baskets = items.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return find_frequent_itemsets(items.toDF("basket", "item"), min_count).select(
        F.array_join("items", " | ").alias("product_set"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _get_basket_items(order_products: DataFrame) -> DataFrame:
    delivered = order_products.filter(is_delivered())
    return materialize(delivered.select("order_id", "product"), "basket-items")


def _find_frequent_products(sized_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each frequent product with its `baskets` count and its `passive_in` order IDs."""
    basket_counts = sized_items.groupBy("product").agg(F.count("*").alias("baskets"))
    sort_order = [F.desc("size"), F.col("order_id")]
    top_baskets = top_n_per_group(
        sized_items.dropna(), ["product"], sort_order, min_baskets - 1
    )
    passive_ids = top_baskets.groupBy("product").agg(
        F.collect_list("order_id").alias("passive_in")
    )
    return (
        basket_counts.filter(F.col("baskets") >= min_baskets)
        .join(passive_ids, "product", "left")
        .withColumn("passive_in", F.coalesce("passive_in", F.array()))
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets per product pair in which at least one of the two is active (not passive).

    The self-join is salted: each product is hashed to one slice of its basket, and active products
    are replicated to every slice. This keeps the hashed side of each join key small, regardless of
    basket size.
    """
    num_slices = F.col("slices")
    replicated_items = items.filter(~F.col("passive")).select(
        "order_id",
        "product",
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice"),
    )
    salted_items = items.select(
        "order_id",
        F.col("product").alias("other"),
        "passive",
        F.pmod(F.xxhash64("product"), num_slices).alias("slice"),
    )
    dedup_condition = F.col("passive") | (F.col("product") < F.col("other"))
    return (
        replicated_items.join(salted_items, ["order_id", "slice"])
        .filter(dedup_condition)
        .groupBy(
            F.least("product", "other").alias("product_a"),
            F.greatest("product", "other").alias("product_b"),
        )
        .count()
    )
