"""Histories, analyses and forecasts against plain Python versions on invented sales, and on the small tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from starloom.plans import jobs
from starloom.plans.forecasts import proved_forecast, store_months

SALES = "id long, store_id long, product_id long, customer_id long, transaction_time timestamp_ntz, amount decimal(20,2)"


def day(n, hour=0):
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def sales_rows():
    r = random.Random(4)
    rows = []
    for i in range(900):
        product = r.choice([1, 1, 1, *range(2, 14)])
        customer = r.choice([None, *range(1, 25), 7, 7])
        time = r.choice([None, *[day(r.randint(0, 150), r.randint(0, 23)) for _ in range(12)]])
        rows.append((i, r.randint(1, 5), product, customer, time, r.choice([None, Decimal(r.randint(0, 9999)) / 100])))
    return rows + rows[:40]


@pytest.fixture(scope="module")
def sales(spark, sales_rows):
    return spark.createDataFrame(sales_rows, SALES).repartition(4)


FIRST = [(1, 10, "a"), (1, 10, "a"), (2, 20, "b"), (2, 21, "b"), (3, None, None), (4, 40, "d")]
DELIVERED = [
    (1, 11, "a", day(20)), (1, 10, "a", day(40)), (1, 10, "a", day(60)),  # away, back, and sent again unchanged
    (2, 21, "b", day(20)), (2, 20, "b", day(20)), (2, 20, "B", day(40)),  # both open versions confirmed, then one new
    (3, None, None, day(20)), (3, 30, None, day(40)), (5, 50, "new", day(40)), (5, 51, "new", day(60)), (5, 50, "new", day(60)),
]


def expected_history():
    """The deliveries applied one at a time."""
    versions = [[*v, None, None] for v in dict.fromkeys(FIRST)]
    for time in sorted({d[3] for d in DELIVERED}):
        sent = defaultdict(set)
        for i, sub, name, t in DELIVERED:
            if t == time:
                sent[i].add((sub, name))
        for i, pairs in sent.items():
            still = [v for v in versions if v[0] == i and v[4] is None]
            if {(v[1], v[2]) for v in still} != pairs:
                for v in still:
                    v[4] = time
                versions += [[i, *p, time, None] for p in pairs]
    return versions


def test_forecast_beats_last_years_sales_and_ignores_later_ones(spark, data_dir):
    for size in ("sf0.001", "sf0.01"):
        table = spark.read.parquet(f"{data_dir}/{size}/sales_trxn.parquet")
        months = store_months(table).checkpoint()
        found = {(r["store_id"], r["month"]): r for r in proved_forecast(months, 2024).collect()}
        stores = {s for s, _ in found}
        assert len(found) == 24 * len(stores)
        assert all(r["forecast_amount"] >= 0 and (r["actual_amount"] is None) == (m.year == 2025) for (_, m), r in found.items())
        past = {(r["store_id"], r["month"]): float(r["amount"]) for r in months.where("year = 2023").collect()}
        known = [(r, past.get((s, m.month), 0.0)) for (s, m), r in found.items() if m.year == 2024]
        error = sum((r["forecast_amount"] - float(r["actual_amount"])) ** 2 for r, _ in known)
        assert error < 0.8 * sum((last - float(r["actual_amount"])) ** 2 for r, last in known)
        later = months.selectExpr("store_id", "year", "month", "cast(if(year >= 2024, 7, amount) as decimal(20,2)) amount")
        again = {(r["store_id"], r["month"]): r["forecast_amount"] for r in proved_forecast(later, 2024).where("year(month) = 2024").collect()}
        assert again == pytest.approx({k: r["forecast_amount"] for k, r in found.items() if k[1].year == 2024})


def test_forecast_without_amounts(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1, day(0), None), (2, 2, 1, 1, None, None)], SALES)
    assert {r["forecast_amount"] for r in proved_forecast(store_months(rows), 2024).collect()} == {0.0}


def test_jobs_on_the_small_tables(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    history = jobs.product_history(spark, small)
    assert history.where("active_flag").select("id").distinct().count() == history.select("id").distinct().count()
    sold = jobs.subcategory_sales_as_sold(spark, small).groupBy("month").agg({"amount_as_sold": "sum", "amount_now": "sum"})
    assert sold.count() > 12
    sales = jobs.incremental_load_sales(spark, small)
    filled = jobs.backfill_late_customers(spark, small)
    assert filled.count() == sales.count() and filled.columns == sales.columns
