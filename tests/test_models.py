"""Tests for the models on holdout data, synthetic patterns and degenerate input."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shopstrata.models import demand
from shopstrata.models.cancellation import CancellationModel
from shopstrata.models.recommendations import recommend
from shopstrata.models.segments import SegmentModel
from shopstrata.operators.relational import create_dataframe
from shopstrata.parallel import run_in_parallel
from shopstrata.queries import predictions
from shopstrata.queries.inputs import Layers
from shopstrata.queries.predictions import FORECAST_START, TRAINING_CUT_OFF
from shopstrata.queries.sql import load_statement
from shopstrata.sources.scratch import materialize
from tests.support import accuracy, archives
from tests.support.rows import assert_same_rows, run_sql

QUERIES = (
    predictions.cancellation_scores,
    predictions.customer_segments,
    predictions.product_recommendations,
    predictions.demand_forecast,
)
METRICS_SCHEMA = "total_orders bigint, cancelled_orders bigint, total_revenue double"


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_in_parallel(
        spark, lambda query: query(spark, sample).toArrow().to_pandas(), QUERIES
    )


def test_cancellation_scores_match_order_value_auc_and_are_calibrated(results, sample):
    orders = run_sql(sample, load_statement("order_summary")).to_pandas()
    is_train = orders.order_date < TRAINING_CUT_OFF
    scored = orders[~is_train].merge(
        results[predictions.cancellation_scores], how="outer"
    )
    assert len(scored) == (~is_train).sum() and scored.probability.between(0, 1).all()
    assert scored.cancelled.equals(scored.status == "CANCELLED")
    baseline_auc = accuracy.area_under_curve(scored.order_value, scored.cancelled)
    assert (
        accuracy.area_under_curve(scored.probability, scored.cancelled)
        >= baseline_auc - 0.02
    )
    base_rate = (orders.status[is_train] == "CANCELLED").mean()
    assert scored.probability.mean() == pytest.approx(base_rate, abs=0.05)


@pytest.mark.parametrize("factor", [1, 1000])
def test_cancellation_scores_are_robust_to_price_scale_and_partitioning(
    spark, sample, factor
):
    layers = Layers(spark, sample)
    scaled_df = layers.order_summary.withColumn(
        "order_value", F.col("order_value") * factor
    )
    orders_df = materialize(scaled_df, "orders")
    is_train = F.col("order_date") < TRAINING_CUT_OFF
    model, other_model = (
        CancellationModel.fit(
            orders_df.where(is_train).repartition(partitions), layers.customers
        )
        for partitions in (2, 7)
    )
    assert (model.intercept, model.weights) == (
        other_model.intercept,
        other_model.weights,
    )

    scored = model.score(orders_df.where(~is_train)).toArrow().to_pandas()
    is_cancelled = scored.status == "CANCELLED"
    baseline_auc = accuracy.area_under_curve(scored.order_value, is_cancelled)
    assert (
        accuracy.area_under_curve(scored.probability, is_cancelled)
        >= baseline_auc - 0.02
    )
    assert scored.probability.mean() == pytest.approx(model.base_rate, abs=0.05)


def test_segments_converge_and_explain_most_variance(results):
    customers = results[predictions.customer_segments]
    stable_fraction, unexplained_variance = accuracy.segment_quality(customers)
    assert set(customers.segment) == set(range(5))
    assert stable_fraction >= 0.95 and unexplained_variance <= 0.35


def test_holdout_data_does_not_leak_into_predictions(spark, tmp_path):
    def write_archive(holdout_status):
        orders, items = [], []
        for i in range(60):
            is_train = i < 40
            order_date = date(2025, 6 if is_train else 8, 5 + i % 20)
            train_status = "Delivered" if i % 4 else "Cancelled"
            status = train_status if is_train else holdout_status
            orders.append((f"O{i}", f"C{i % 7}", str(order_date), status, order_date))
            items.append((f"O{i}", f"P{i % 11}", "2", str(i), order_date))
        tables = {"raw_orders": orders, "raw_order_items": items}
        return archives.write(tmp_path / holdout_status, tables)

    def predict(case):
        query, path = case
        return query(spark, path).drop("cancelled", "actual_units").collect()

    paths = [write_archive("Delivered"), write_archive("Cancelled")]
    queries = set(QUERIES) - {predictions.customer_segments}
    actual = run_in_parallel(
        spark, predict, [(query, path) for query in queries for path in paths]
    )
    for query in queries:
        assert actual[query, paths[0]]
        assert_same_rows(*(actual[query, path] for path in paths))


def test_predictions_are_finite_for_edge_case_rows(spark, odd_archive):
    actual = run_in_parallel(
        spark, lambda query: query(spark, odd_archive).toArrow(), QUERIES
    )
    for table in actual.values():
        assert table.num_rows and table.columns[-1].to_pandas().between(0, 1e300).all()


def test_empty_archive_returns_no_predictions(spark, empty_archive):
    actual = run_in_parallel(
        spark, lambda query: query(spark, empty_archive).collect(), QUERIES
    )
    assert not any(actual.values())


def test_cancellation_model_learns_synthetic_city_effect(spark):
    customers_df = spark.range(200).selectExpr(
        "string(id) customer_id", "string(id % 2) city"
    )
    orders_df = spark.range(6000).selectExpr(
        "string(id) order_id",
        "string(id % 200) customer_id",
        "double(50) order_value",
        "if(pmod(hash(id), 10) < 1 + 4 * (id % 2), 'CANCELLED', 'DELIVERED') status",
    )
    new_orders = [("0", 50.0), ("1", 50.0), ("stranger", 50.0)]
    scored_df = CancellationModel.fit(orders_df, customers_df).score(
        create_dataframe(spark, new_orders, "customer_id string, order_value double")
    )
    probabilities = {row.customer_id: row.probability for row in scored_df.collect()}
    assert probabilities == pytest.approx(
        {"0": 0.1, "1": 0.5, "stranger": 0.3}, abs=0.06
    )


def test_segments_recover_synthetic_clusters_regardless_of_partitioning(spark):
    centroids = [
        (0, 0, 0),
        (10, 10, 20),
        (2, 0, 400),
        (60, 0, 9_000),
        (900, 300, 400_000),
    ]
    rows = [
        (orders, cancelled, revenue * (1 + step / 200), segment)
        for segment, (orders, cancelled, revenue) in enumerate(centroids)
        for step in range(40)
    ]
    customers_df = create_dataframe(spark, rows, f"{METRICS_SCHEMA}, planted int")
    for df in (customers_df, customers_df.repartition(3)):
        segments_df = SegmentModel.fit(df).assign(df)
        assert all(row.segment == row.planted for row in segments_df.collect())


def test_identical_customers_share_a_segment(spark):
    df = create_dataframe(spark, [(3, 1, 0.1)] * 7, METRICS_SCHEMA)
    assert SegmentModel.fit(df).assign(df).select("segment").distinct().count() == 1


def test_recommendations_rank_by_preference_and_cover_all_unpurchased_products(spark):
    preferences = {"tea": ["Tea", "Tea", "Pot"], "ski": ["Ski", "Ski", "Wax"]}
    history = {
        f"{name} {i}": preferences[name] for name in preferences for i in range(50)
    }
    history |= {
        "new to tea": ["Tea"],
        "new to ski": ["Ski"],
        "all": ["Tea", "Pot", "Ski", "Wax"],
    }
    rows = [
        (buyer, product) for buyer, products in history.items() for product in products
    ]
    purchases_df = create_dataframe(spark, rows, "customer_id string, product string")
    recs = sorted(recommend(purchases_df).collect())
    ranked = {
        buyer: [row.product for row in recs if row.customer_id == buyer]
        for buyer in history
    }
    assert ranked["new to tea"][0] == "Pot" and ranked["new to ski"][0] == "Wax"
    for buyer, products in history.items():
        assert sorted(ranked[buyer]) == sorted(set(history["all"]) - set(products))


def test_constant_demand_is_forecast_unchanged(spark):
    weeks = [FORECAST_START - timedelta(weeks=lag) for lag in range(1, 13)]
    rows = [
        (name, week, units)
        for name, units in (("Mug", 30), ("Pot", 5))
        for week in weeks
    ]
    history_df = create_dataframe(
        spark, rows, "product string, week_start date, units bigint"
    )
    expected = [("Mug", FORECAST_START, 30.0), ("Pot", FORECAST_START, 5.0)]
    assert_same_rows(demand.forecast(history_df, FORECAST_START, weeks=1), expected)
    with pytest.raises(ValueError, match="Monday"):
        demand.forecast(history_df, FORECAST_START + timedelta(days=1))
