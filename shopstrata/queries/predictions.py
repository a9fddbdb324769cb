"""Models trained on the archive. Data from a cut-off date onward is held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.models import demand, segments
from shopstrata.models.cancellation import CancellationModel
from shopstrata.models.recommendations import recommend
from shopstrata.operators.summaries import is_cancelled, is_delivered
from shopstrata.queries.inputs import Layers
from shopstrata.sources.scratch import materialize

TRAINING_CUT_OFF = date(2025, 7, 1)
FORECAST_START = date(2025, 8, 4)


def cancellation_scores(
    spark: SparkSession, sf_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Return the cancellation probability and actual outcome of orders on or after `cut_off`."""
    layers = Layers(spark, sf_dir)
    orders = materialize(layers.order_summary, "order-summary")
    is_training_row = F.col("order_date") < cut_off
    model = CancellationModel.fit(orders.filter(is_training_row), layers.customers)
    predictions = model.score(orders.filter(~is_training_row))
    return predictions.select(
        "order_id", is_cancelled().alias("cancelled"), "probability"
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments using order and revenue features."""
    features = Layers(spark, sf_dir).customer_summary.select(
        "customer_id", *segments.FEATURES
    )
    materialized_features = materialize(features, "customer-figures")
    return segments.SegmentModel.fit(materialized_features).assign(
        materialized_features
    )


def product_recommendations(
    spark: SparkSession, sf_dir: str, cut_off: date = TRAINING_CUT_OFF
) -> DataFrame:
    """Recommend five products per buyer, training on delivered lines ordered before `cut_off`."""
    order_lines = Layers(spark, sf_dir).order_lines
    return recommend(
        order_lines.filter(is_delivered() & (F.col("order_date") < cut_off))
    )


def demand_forecast(
    spark: SparkSession, sf_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks beginning at `start`."""
    weekly_df = materialize(
        demand.weekly_demand(Layers(spark, sf_dir).order_lines), "weekly-demand"
    )
    joined_df = demand.forecast(weekly_df, start).join(
        weekly_df, ["product", "week_start"], "left"
    )
    actual_units = F.coalesce("units", F.lit(0)).alias("actual_units")
    return joined_df.select("product", "week_start", actual_units, "forecast_units")
