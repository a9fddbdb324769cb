"""Forecast each product's weekly demand as its demand share multiplied by total shop demand.

Weekly product demand is noisy, so the share needs a long half-life. Total demand is stable but
drifts, so it needs a short one. Both are exponentially weighted means, with half-lives selected by
backtesting on the most recent weeks.
"""

from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.summaries import is_delivered

SHARE_HALF_LIVES = (2, 4, 8, 16, 32)
TOTAL_HALF_LIVES = (1, 2, 4)
BACKTEST_WEEKS = 4


def weekly_demand(order_lines: DataFrame) -> DataFrame:
    """Sum delivered `units` by `product` and `week_start` (Monday). Empty weeks are omitted."""
    week_start = F.trunc("order_date", "week").alias("week_start")
    delivered = order_lines.filter(is_delivered())
    return delivered.groupBy("product", week_start).agg(
        F.sum("quantity").alias("units")
    )


def forecast(demand: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Return `forecast_units` for each previously sold product for `weeks` weeks from `start`.

    `start` must be a Monday, and demand on or after it is ignored. `demand` is read several times,
    so it should be materialized.
    """
    if start.weekday() != 0:
        raise ValueError(f"A forecast starts on a Monday, not on {start:%A %Y-%m-%d}")
    # The week before `start` has age 0.
    age = (F.datediff(F.lit(start), "week_start") / 7).cast("int") - 1
    history = demand.filter(F.col("week_start") < start).withColumn("age", age)
    totals = dict(history.groupBy("age").sum("units").collect())

    model = _select_best_model(history, totals)
    levels = history.groupBy("product").agg(
        F.round(model.level(totals), 4).alias("forecast_units")
    )
    week_starts = F.array(
        *(F.date_add(F.lit(start), 7 * week) for week in range(weeks))
    )
    return levels.select(
        "product", F.explode(week_starts).alias("week_start"), "forecast_units"
    )


@dataclass(frozen=True)
class _SmoothingModel:
    share_half_life: int
    total_half_life: int

    def level(self, totals: dict[int, int], skip: int = 0) -> Column:
        """Return an aggregate for a product's smoothed demand, excluding the latest `skip` weeks.

        `totals` maps age in weeks to total shop units, with one entry per calendar week.
        """
        observed = {age: units for age, units in sorted(totals.items()) if age >= skip}
        if not observed:
            return F.lit(0.0)
        decay = 0.5 ** (1 / self.total_half_life)
        weight_sum = (1 - decay ** (max(observed) - skip + 1)) / (1 - decay)
        smoothed_total = (
            sum(units * decay ** (age - skip) for age, units in observed.items())
            / weight_sum
        )

        decay, min_age = 0.5 ** (1 / self.share_half_life), min(observed)
        share_denominator = sum(
            units * decay ** (age - min_age) for age, units in observed.items()
        )
        weight = F.when(
            F.col("age") >= skip, F.pow(decay, F.col("age") - min_age)
        ).otherwise(0.0)
        return F.sum(F.col("units") * weight) * (smoothed_total / share_denominator)


def _select_best_model(history: DataFrame, totals: dict[int, int]) -> _SmoothingModel:
    """Return the smoothing model with the lowest absolute error over the backtest weeks."""
    models = [
        _SmoothingModel(*half_lives)
        for half_lives in product(SHARE_HALF_LIVES, TOTAL_HALF_LIVES)
    ]
    actuals = [
        F.sum(F.when(F.col("age") == age, F.col("units")).otherwise(0))
        for age in range(BACKTEST_WEEKS)
    ]
    backtest = history.groupBy("product").agg(
        F.array(*(model.level(totals, skip=BACKTEST_WEEKS) for model in models)).alias(
            "levels"
        ),
        F.array(*actuals).alias("actuals"),
    )
    errors = (
        backtest.select("actuals", F.posexplode("levels").alias("model", "level"))
        .withColumn("actual", F.explode("actuals"))
        .groupBy("model")
        .agg(F.round(F.sum(F.abs(F.col("actual") - F.col("level"))), 3).alias("error"))
    )
    # Prefer the longest half-lives when the history is too short to distinguish the models.
    best = errors.orderBy("error", F.desc("model")).first()
    return models[best.model if best else -1]
