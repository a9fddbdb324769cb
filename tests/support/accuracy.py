"""Metrics for evaluating models on held-out data, and the baselines the models must match."""

from datetime import timedelta

import numpy as np
import pandas as pd

from shopstrata.models.segments import FEATURES
from shopstrata.queries.predictions import FORECAST_START, TRAINING_CUT_OFF
from shopstrata.queries.sql import load_statement
from tests.support.rows import run_sql


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def segment_quality(customers: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers nearest their own centroid and the unexplained variance ratio."""
    log_features = np.log1p(customers[list(FEATURES)].astype(float))
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    centroids = points.groupby(customers.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), centroids.index.get_indexer(customers.segment)
    ]
    return (
        assigned_sq_distances <= sq_distances.min(axis=1)
    ).mean(), assigned_sq_distances.sum() / (points**2).to_numpy().sum()


def delivered_lines(archive: str) -> pd.DataFrame:
    return (
        run_sql(archive, load_statement("order_lines"))
        .to_pandas()
        .query("status == 'DELIVERED'")
    )


def split_purchases(archive: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each customer's purchased products into train (before the cut-off) and test sets."""
    lines = delivered_lines(archive)
    is_train = lines.order_date < TRAINING_CUT_OFF
    train, test = (
        lines[mask].groupby("customer_id")["product"] for mask in (is_train, ~is_train)
    )
    return train.agg(set).to_dict(), test.agg(set).to_dict()


def best_sellers(purchases: dict[str, set]) -> dict[str, set]:
    """For each customer, return the top five products by buyer count that they have not purchased."""
    purchased_products = pd.Series(
        [product for products in purchases.values() for product in products]
    )
    buyer_counts = purchased_products.value_counts().to_dict()
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        customer_id: set(
            [
                product
                for product in ranking[: len(products) + 5]
                if product not in products
            ][:5]
        )
        for customer_id, products in purchases.items()
    }


def hit_rate(recommended: dict[str, set], purchased: dict[str, set]) -> float:
    return np.mean(
        [
            bool(recommended[customer_id] & purchased[customer_id])
            for customer_id in recommended.keys() & purchased.keys()
        ]
    )


def weekly_units(archive: str) -> dict[tuple, int]:
    """Sum delivered units by product and week start (Monday)."""
    lines = delivered_lines(archive)
    week_starts = lines.order_date.map(lambda day: day - timedelta(days=day.weekday()))
    return (
        lines.quantity.astype("int64")
        .groupby([lines["product"], week_starts])
        .sum()
        .to_dict()
    )


def forecast_errors(
    forecasts: pd.DataFrame, units: dict[tuple, int]
) -> tuple[float, float]:
    """Return the total absolute error of the forecasts and of a naive last-known-week baseline."""
    last_week = FORECAST_START - timedelta(weeks=1)
    baseline = forecasts["product"].map(
        lambda product: units.get((product, last_week), 0)
    )
    actual = forecasts.actual_units
    return (forecasts.forecast_units - actual).abs().sum(), (
        baseline - actual
    ).abs().sum()
