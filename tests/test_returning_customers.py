"""Return probabilities: which customers get one, what they may depend on, and how they compare with a simple forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.plans.returning_customers import purchase_days, return_probabilities, returning_customers

PROOF, AHEAD = dt.date(2024, 10, 1), dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/sales_trxn.parquet").select("customer_id", "transaction_time")


def by_customer(rows):
    return {(r["cutoff"], r["customer_id"]): r for r in rows}


def test_forecast_beats_the_shares_of_recent_and_other_customers(spark, data_dir, sales):
    found = jobs.predict_returning_customers(spark, f"{data_dir}/sf0.01").collect()
    rows = by_customer(found)
    assert len(rows) == len(found)
    times = [(r[0], r[1].date()) for r in sales.dropna().collect()]
    for cutoff in (PROOF, AHEAD):
        assert {c for day, c in rows if day == cutoff} == {c for c, t in times if t < cutoff}
    assert all(0 <= r["return_probability"] <= 1 for r in found)

    back = {c for c, t in times if PROOF <= t < AHEAD}
    recent = {c for c, t in times if dt.date(2024, 7, 1) <= t < PROOF}
    proof = {c: r for (day, c), r in rows.items() if day == PROOF}
    assert all(r["returned"] == (c in back) for c, r in proof.items())
    assert all(r["returned"] is None for (day, _), r in rows.items() if day == AHEAD)
    share = {g: sum(c in back for c in proof if (c in recent) == g) / sum((c in recent) == g for c in proof) for g in (True, False)}
    simple = sum((share[c in recent] - (c in back)) ** 2 for c in proof)
    assert sum((r["return_probability"] - (c in back)) ** 2 for c, r in proof.items()) < 0.95 * simple


def test_later_sales_change_no_probability(spark, sales):
    changed = sales.where(F.col("transaction_time") < F.lit(PROOF)).union(
        sales.where("customer_id % 3 = 0").select("customer_id", F.lit(dt.datetime(2024, 10, 1)).alias("transaction_time")))
    one, other = ({r["customer_id"]: r["return_probability"] for r in return_probabilities(purchase_days(s), PROOF).collect()}
                  for s in (sales, changed))
    assert one.keys() == other.keys()
    assert max(abs(one[c] - other[c]) for c in one) < 1e-5


def test_few_or_no_sales(spark):
    schema = "customer_id long, transaction_time timestamp_ntz"
    assert returning_customers(purchase_days(spark.createDataFrame([], schema)), PROOF, AHEAD).count() == 0
    rows = [(1, dt.datetime(2024, 9, 30)), (1, dt.datetime(2024, 12, 31, 23)), (2, dt.datetime(2024, 10, 1)), (None, dt.datetime(2024, 1, 1)), (3, None)]
    found = by_customer(returning_customers(purchase_days(spark.createDataFrame(rows, schema)), PROOF, AHEAD).collect())
    assert found.keys() == {(PROOF, 1), (AHEAD, 1), (AHEAD, 2)}
    assert found[PROOF, 1]["returned"] and found[AHEAD, 1]["returned"] is None
    assert all(0 <= r["return_probability"] <= 1 for r in found.values())
