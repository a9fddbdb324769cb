"""Exact frequent itemset mining, level by level, for itemsets of any size.

Each row holds a frequent itemset (`prefix`) and the basket's later items in sort order that could
extend it (`tail`). Each iteration counts these candidate extensions and prunes infrequent items
from the tails. See the prefix classes in Zaki, "Scalable Algorithms for Association Mining" (2000).

MLlib's FP-growth isn't used because it holds all baskets for an item in one in-memory tree in a
single task, and one basket with a few hundred frequent items causes a stack overflow in that task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import union_all
from shopstrata.sources.scratch import Workspace, materialize


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the sorted `items` and `baskets` count of itemsets in at least `min_baskets` baskets.

    `basket_items` has one row per `basket` and `item`. Infrequent items are filtered out before
    arrays are built, so no array is longer than the input row count divided by `min_baskets`.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent_items = materialize(
        item_counts.filter(F.col("baskets") >= min_baskets), "frequent-items"
    )
    itemsets = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    tails = (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .select(
            F.slice("tail", 1, 0).alias("prefix"), "tail", F.lit(1).alias("baskets")
        )
    )
    with Workspace("basket-tails") as workspace:
        checkpoint = None
        while True:
            tails = checkpoint = workspace.store(
                _extend_prefixes(tails), replacing=checkpoint
            )
            prefix_classes = materialize(
                _find_frequent_extensions(tails, min_baskets), "frequent-sets"
            )
            extensions = prefix_classes.select("prefix", F.inline("extensions"))
            itemsets.append(
                extensions.select(_extended_prefix().alias("items"), "baskets")
            )

            # Extending a prefix by two items requires both to be frequent extensions.
            extendable = prefix_classes.filter(F.size("extensions") > 1)
            if extendable.isEmpty():
                return union_all(itemsets)
            pruned_tail = F.array_intersect("tail", "extensions.item").alias("tail")
            tails = tails.join(extendable, "prefix").select(
                "prefix", pruned_tail, "baskets"
            )


def _extended_prefix() -> Column:
    return F.concat("prefix", F.array("item"))


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item, keeping the items after it as the new tail.

    Aggregating identical rows collapses common baskets and distributes a large one across tasks.
    """
    exploded = tails.select("*", F.posexplode("tail").alias("place", "item"))
    index, size = F.col("place"), F.size("tail")
    return (
        exploded.filter(index < size - 1)
        .groupBy(
            _extended_prefix().alias("prefix"),
            F.slice("tail", index + 2, size).alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(tails: DataFrame, min_baskets: int) -> DataFrame:
    """Return each prefix's `extensions`: the (`item`, `baskets`) pairs meeting minimum support."""
    return (
        tails.withColumn("item", F.explode("tail"))
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("item", "baskets")).alias("extensions"))
    )
