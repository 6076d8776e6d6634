"""Yearly sales forecasts for every store."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far a store's level may follow its latest year; each store takes what would have served it best so far.
SMOOTHING = (0.1, 0.3, 0.5, 0.7, 0.9)


def store_months(sales: DataFrame) -> DataFrame:
    """``(store_id, year, month, amount)``: the sales of each store and calendar month; NULL times are left out."""
    known = sales.where(F.col("transaction_time").isNotNull())
    return known.groupBy("store_id", F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))


def chain_outlook(months: DataFrame, year: int) -> tuple[dict[int, float], float, list[float]]:
    """All stores together before ``year``: amounts by year, the amount their straight line gives for
    ``year``, and the usual share of each month. Collects 12 sums for each year."""
    sums = months.where(F.col("year") < year).groupBy("year", "month").agg(F.sum("amount").cast("double").alias("amount"))
    by_year: dict[int, list[float]] = defaultdict(lambda: [0.0] * 12)
    for r in sums.collect():
        by_year[r["year"]][r["month"] - 1] = r["amount"]
    totals = {y: sum(a) for y, a in sorted(by_year.items()) if sum(a) > 0}
    if not totals:
        return {}, 0.0, [0.0] * 12
    shares = [sum(by_year[y][m] / totals[y] for y in totals) / len(totals) for m in range(12)]
    middle, mean = sum(totals) / len(totals), sum(totals.values()) / len(totals)
    spread = sum((y - middle) ** 2 for y in totals)
    slope = sum((y - middle) * (a - mean) for y, a in totals.items()) / spread if spread else 0.0
    return totals, max(0.0, mean + slope * (year - middle)), [max(0.0, s) for s in shares]


def forecast_year(months: DataFrame, year: int) -> DataFrame:
    """``(store_id, month, forecast_amount)`` for the 12 months of ``year``, from earlier years alone.

    A single store's months are noisy, so season and growth come from all stores together. What is
    fitted for each store is its share of all sales: exponential smoothing over the years, with the
    factor that would have forecast the store's earlier years best. Stores without earlier sales get 0.
    """
    totals, expected, shares = chain_outlook(months, year)
    stores = months.groupBy("store_id")
    month = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("m")
    if not totals:
        rows = stores.agg(F.lit(0.0).alias("level")).select("store_id", "level", month)
    else:
        yearly = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("amount"))).cast("double"), F.lit(0.0)) / F.lit(t) for y, t in totals.items()]

        def fitted(factor: float):
            start = F.struct(F.lit(0.0).alias("error"), F.get("parts", F.lit(0)).alias("level"))
            return F.aggregate(F.slice("parts", 2, max(1, len(totals) - 1)), start, lambda s, x: F.struct(
                (s["error"] + (x - s["level"]) * (x - s["level"])).alias("error"), (s["level"] + factor * (x - s["level"])).alias("level")))

        best = F.array_min(F.array(*[fitted(f) for f in SMOOTHING]))["level"]
        rows = stores.agg(F.array(*yearly).alias("parts")).select("store_id", best.alias("level"), month)
    amount = F.greatest(F.lit(0.0), F.col("level") * F.lit(expected) * F.get(F.array(*[F.lit(s) for s in shares]), F.col("m")))
    return rows.select("store_id", F.make_date(F.lit(year), F.col("m") + 1, F.lit(1)).alias("month"), amount.alias("forecast_amount"))


def proved_forecast(months: DataFrame, last_year: int) -> DataFrame:
    """``(store_id, month, actual_amount, forecast_amount)`` for ``last_year``, whose sales are known
    and were not used, and for the year after it, whose ``actual_amount`` is NULL."""
    actual = months.where(F.col("year") == last_year).select(
        "store_id", F.make_date("year", "month", F.lit(1)).alias("month"), F.col("amount").alias("actual_amount"))
    proof = forecast_year(months, last_year).join(actual, ["store_id", "month"], "left").select(
        "store_id", "month", F.coalesce("actual_amount", F.lit(0)).cast("decimal(20,2)").alias("actual_amount"), "forecast_amount")
    ahead = forecast_year(months, last_year + 1).select("store_id", "month", F.lit(None).cast("decimal(20,2)").alias("actual_amount"), "forecast_amount")
    return proof.unionByName(ahead)
