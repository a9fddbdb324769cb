"""Test ranking, medians, connected components and basket analysis against brute-force results."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstrata.analytics import baskets
from shopstrata.operators.components import find_connected_components
from shopstrata.operators.findings import compute_median_prices
from shopstrata.operators.itemsets import find_frequent_itemsets
from shopstrata.operators.ranking import with_rank_counts
from shopstrata.operators.relational import create_dataframe
from tests.support.rows import assert_same_rows
from tests.support.sessions import override_spark_conf


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span multiple shuffle partitions."""
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def generate_random_baskets(sizes, products):
    rng = random.Random(1)
    catalogue = [f"P{index}" for index in range(products)]
    return {
        f"O{index}": rng.sample(catalogue, size) for index, size in enumerate(sizes)
    }


def entries(spark, values_by_key, schema):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return create_dataframe(spark, rows, schema)


@pytest.mark.usefixtures("many_ranges")
def test_rank_counts_are_exact_across_partitions_and_equal_for_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.randrange(60), rng.randint(1, 3)) for _ in range(400)
    ]
    df = create_dataframe(spark, rows, "kind string, value int, weight int")

    def sum_weights_below(kind, limit):
        return sum(
            weight
            for row_kind, value, weight in rows
            if row_kind == kind and value < limit
        )

    expected = [
        (*row, sum_weights_below(row[0], row[1]), sum_weights_below(row[0], 60))
        for row in rows
    ]
    assert_same_rows(with_rank_counts(df, F.col("value"), ["kind"], "weight"), expected)


@pytest.mark.usefixtures("many_ranges")
def test_median_prices_are_exact_for_odd_and_even_counts(spark):
    rng = random.Random(1)
    counts = [*range(1, 30), 500, 501]
    prices = {
        f"P{count}": [float(rng.randrange(40)) for _ in range(count)]
        for count in counts
    }
    items_df = entries(spark, prices, "product string, price double")
    expected = [
        (product, statistics.median(values)) for product, values in prices.items()
    ]
    assert_same_rows(compute_median_prices(items_df), expected)


def test_finds_connected_components_in_chains_stars_and_cycles(spark):
    nodes = [f"N{index:03d}" for index in range(400)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:100]
    star = nodes[100:390]
    cycle = nodes[390:]
    pairs = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star[1:]),
        *itertools.pairwise([*cycle, *cycle]),
    ]
    edges = [(max(pair), min(pair)) for pair in pairs]
    components_df = find_connected_components(
        create_dataframe(spark, edges, "node string, parent string")
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in sorted(group)[1:]
    ]
    assert_same_rows(components_df, expected)


def test_pair_counts_are_exact_for_small_and_oversized_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE_SIZE", 6)
    basket_items = generate_random_baskets(
        [1, 2, 3, 6] * 15 + [7, 12, 12, 20, 25, 30, 40], products=40
    )
    items_df = entries(spark, basket_items, "order_id string, product string")
    item_counts = Counter(item for items in basket_items.values() for item in items)
    pair_counts = Counter(
        pair
        for items in basket_items.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(basket_items) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    assert 0 < len(expected) < len(pair_counts)
    delivered_df = items_df.withColumn("status", F.lit("DELIVERED"))
    assert_same_rows(baskets.compute_pair_affinity(delivered_df), expected)


def test_finds_frequent_itemsets_of_every_size(spark):
    basket_items = generate_random_baskets([1, 2, 3, 4, 7] * 12 + [12], products=12)
    support_counts = Counter(
        itemset
        for items in basket_items.values()
        for size in range(1, len(items) + 1)
        for itemset in itertools.combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(items) for items, _ in expected) >= 4
    itemsets_df = find_frequent_itemsets(
        entries(spark, basket_items, "basket string, item string"), 4
    )
    assert_same_rows(itemsets_df, expected)


def test_itemset_support_includes_basket_containing_every_product(spark):
    catalogue = [f"P{index:04d}" for index in range(1000)]
    basket_items = defaultdict(list, everything=catalogue)
    for index, product in enumerate(catalogue):
        basket_items[f"O{index // 2}"].append(product)
    pairs = [items for items in basket_items.values() if len(items) == 2]
    expected = [(items, 2) for items in pairs + [[product] for product in catalogue]]
    itemsets_df = find_frequent_itemsets(
        entries(spark, basket_items, "basket string, item string"), 2
    )
    assert_same_rows(itemsets_df, expected)
