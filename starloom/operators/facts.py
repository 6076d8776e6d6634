"""Monthly sales facts and their reconciliation.

All are grouped sums with partial (map-side) aggregation, so a hot store or product only
adds to one partial sum per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import load_timestamp, month_start, year_month


def _money_sum(col: str) -> Column:
    return F.sum(col).cast("decimal(20,2)")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """``(month, total_sales_amount)``: the sum of ``amount`` per calendar month of
    ``transaction_time``. NULL amounts are skipped; NULL times form the NULL month."""
    return sales.groupBy(month_start("transaction_time").alias("month")).agg(
        _money_sum("amount").alias("total_sales_amount")
    )


def monthly_store_product_sales(tmp_sales: DataFrame, load_ts) -> DataFrame:
    """Quantity and amount totals per store key, product key and ``yyyy-MM`` month, with
    the fact table's column defaults as audit columns."""
    ts = load_ts if isinstance(load_ts, Column) else load_timestamp(load_ts)
    return (
        tmp_sales.groupBy("store_key", "product_key", year_month("transaction_time").alias("year_month"))
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            _money_sum("amount").alias("total_amount"),
        )
        .withColumns({"active_flag": F.lit(True), "created_at": ts, "updated_at": ts})
    )


def reconcile_facts(monthly: DataFrame, detail: DataFrame) -> DataFrame:
    """Month by month: the base fact's total, the detail fact summed over stores and
    products, and their difference. The NULL month is left out."""
    det = (
        detail.where(F.col("year_month").isNotNull())
        .groupBy(F.to_date(F.concat("year_month", F.lit("-01"))).alias("month"))
        .agg(_money_sum("total_amount").alias("detail_total"))
    )
    base = monthly.where(F.col("month").isNotNull()).select(
        "month", F.col("total_sales_amount").alias("base_total")
    )
    j = base.join(det, "month", "full")
    return j.select(
        "month", "base_total", "detail_total",
        (F.col("detail_total") - F.col("base_total")).cast("decimal(20,2)").alias("difference"),
    )


def compare_monthly_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months whose totals differ between two monthly facts, NULL equal to NULL and a
    missing month counting as a NULL total: ``(month, old_total, new_total)``."""
    o = old.select(F.col("month").alias("_om"), F.col("total_sales_amount").alias("old_total"))
    n = new.select(F.col("month").alias("_nm"), F.col("total_sales_amount").alias("new_total"))
    j = o.join(n, o["_om"].eqNullSafe(n["_nm"]), "full")
    return j.where(~F.col("old_total").eqNullSafe(F.col("new_total"))).select(
        F.coalesce("_om", "_nm").alias("month"), "old_total", "new_total"
    )
