"""Estimate the probability that an order is cancelled.

The model is a logistic regression on order value and the historical cancellation rates of the
customer and their city. Training uses out-of-fold rates, so an order's own label never leaks into
its features.
"""

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.relational import join_lookup
from shopstrata.operators.summaries import is_cancelled
from shopstrata.sources.scratch import Workspace, materialize

FOLDS = 5
# Smoothing strength: each rate includes this many pseudo-orders at its parent group's rate.
CITY_PRIOR_ORDERS = 200
CUSTOMER_PRIOR_ORDERS = 20
# Round the weights to remove floating-point noise from nondeterministic aggregation order.
WEIGHT_DECIMALS = 4
FEATURES = ("log_value", "city_shift", "customer_shift")


@dataclass(frozen=True)
class CancellationModel:
    """A fitted model: customer and city cancellation history, base rate and regression weights."""

    records: DataFrame
    base_rate: float
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, order_summary: DataFrame, customers: DataFrame) -> "CancellationModel":
        """Fit the model on all given orders."""
        orders = order_summary.select(
            "customer_id",
            "order_value",
            is_cancelled().cast("int").alias("label"),
            F.pmod(F.xxhash64("order_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        )
        num_orders, num_cancelled = orders.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        base_rate = (num_cancelled + 1) / (num_orders + 2)
        history = materialize(
            _build_cancellation_history(orders, customers), "track-records"
        )
        if num_cancelled in (0, num_orders):
            return cls(
                history,
                base_rate,
                math.log(base_rate / (1 - base_rate)),
                (0.0, 0.0, 0.0),
            )

        with Workspace("examples") as workspace:
            features_df = _with_features(orders, history, base_rate).select(
                "label", *FEATURES
            )
            assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
            training_df = assembler.transform(workspace.store(features_df))
            model = LogisticRegression(regParam=1 / num_orders).fit(training_df)
        weights = tuple(
            round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients
        )
        return cls(history, base_rate, round(model.intercept, WEIGHT_DECIMALS), weights)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a cancellation `probability` column. Requires `customer_id` and `order_value`."""
        scoring_orders = orders.withColumn("fold", F.lit(FOLDS))
        terms = (
            weight * F.col(name)
            for weight, name in zip(self.weights, FEATURES, strict=True)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        features_df = _with_features(scoring_orders, self.records, self.base_rate)
        return features_df.select(*orders.columns, probability.alias("probability"))


def _build_cancellation_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return per-fold order and cancellation counts for each customer and their city."""

    def aggregate_per_fold(agg_func: Callable[[int], Column]) -> Column:
        return F.array(*map(agg_func, range(FOLDS)))

    fold = F.col("fold")
    cancelled = F.col("label") == 1
    customer_counts = orders.groupBy("customer_id").agg(
        aggregate_per_fold(lambda i: F.count_if(fold == i)).alias("customer_orders"),
        aggregate_per_fold(lambda i: F.count_if((fold == i) & cancelled)).alias(
            "customer_cancelled"
        ),
    )
    counts_with_city = customer_counts.join(
        customers.select("customer_id", "city"), "customer_id", "full"
    )
    city_counts = counts_with_city.groupBy("city").agg(
        aggregate_per_fold(lambda i: F.sum(F.get("customer_orders", i))).alias(
            "city_orders"
        ),
        aggregate_per_fold(lambda i: F.sum(F.get("customer_cancelled", i))).alias(
            "city_cancelled"
        ),
    )
    return join_lookup(counts_with_city, city_counts, ["city"], "left").drop("city")


def _with_features(
    orders: DataFrame, history: DataFrame, base_rate: float
) -> DataFrame:
    global_rate = F.lit(base_rate)
    city_rate = F.col("city_rate")
    customer_rate = F.col("customer_rate")
    features = {
        # Clip the value: a sum of finite prices can overflow to infinity, which breaks training.
        "log_value": F.log1p(F.least("order_value", F.lit(sys.float_info.max))),
        "city_shift": _log_odds_shift(city_rate, global_rate),
        "customer_shift": _log_odds_shift(customer_rate, city_rate),
    }
    return (
        orders.join(history, "customer_id", "left")
        .withColumn(
            "city_rate", _out_of_fold_rate("city", global_rate, CITY_PRIOR_ORDERS)
        )
        .withColumn(
            "customer_rate",
            _out_of_fold_rate("customer", city_rate, CUSTOMER_PRIOR_ORDERS),
        )
        .withColumns(features)
    )


def _out_of_fold_rate(entity: str, prior: Column, prior_orders: int) -> Column:
    """Return the city's or customer's out-of-fold cancellation rate, smoothed toward `prior`."""

    def sum_other_folds(counts_col: str) -> Column:
        total = sum(F.get(counts_col, fold) for fold in range(FOLDS))
        return F.zeroifnull(total) - F.zeroifnull(F.get(counts_col, "fold"))

    smoothed_cancellations = (
        sum_other_folds(f"{entity}_cancelled") + prior * prior_orders
    )
    return smoothed_cancellations / (sum_other_folds(f"{entity}_orders") + prior_orders)


def _log_odds_shift(rate: Column, parent_rate: Column) -> Column:
    """Return the log odds ratio between a rate and its parent group's rate."""
    return F.log(rate) - F.log1p(-rate) - F.log(parent_rate) + F.log1p(-parent_rate)
