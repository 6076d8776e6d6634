"""Staged files inserted into the store-product-month fact, against one insert at a time."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from starloom.plans import jobs

FACT_SCHEMA = ("store_key long, product_key long, year_month string, total_quantity long, total_amount decimal(20,2), "
               "active_flag boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
PARSED = ("file_name string, first_staged_at timestamp_ntz, id long, store_id long, product_id long, customer_id long, "
          "transaction_time timestamp_ntz, quantity long, amount decimal(20,2)")
JAN, FEB = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5)


def one_at_a_time(fact, parsed, known, stores, products):
    """Every file's insert as its own step."""
    fact, known = list(fact.elements()), set(known)
    for time, name in sorted({(r["first_staged_at"], r["file_name"]) for r in parsed}):
        rows = [r for r in parsed if r["file_name"] == name]
        groups = {}
        for r in rows:
            if r["id"] in known:
                continue
            month = r["transaction_time"] and r["transaction_time"].strftime("%Y-%m")
            for store in [k for i, k in stores if i == r["store_id"]] or [None]:
                for product in [k for i, k in products if i == r["product_id"]] or [None]:
                    groups.setdefault((store, product, month), []).append(r)
        if any(None in key for key in groups):
            continue
        known |= {r["id"] for r in rows}
        for key, held in groups.items():
            sums = [sum(v) if (v := [r[c] for r in held if r[c] is not None]) else None for c in ("quantity", "amount")]
            fact.append((*key, *sums, True, time, time))
    return Counter(fact)


def _parsed():
    def row(file, time, i, store=1, product=1, at=JAN, quantity=1, amount="2.00"):
        return (file, time, i, store, product, None, at, quantity, amount and Decimal(amount))

    return [
        row("a", JAN, 1), row("a", JAN, 1, quantity=5), row("a", JAN, 2, product=2, amount=None), row("a", JAN, 100),
        row("b", JAN, 3), row("b", JAN, 4, store=99),  # unknown store: b is refused
        row("c", FEB, 4), row("c", FEB, 3, at=FEB),  # both only in a refused file, so still new
        row("d", FEB, 4, store=99), row("d", FEB, 5),  # the unusable sale came with c, so d is inserted
        row("e", FEB, 6, at=None), row("f", FEB, 6, at=None), row("g", FEB, 1),
    ]


def _frames(spark):
    stores, products = [(1, 10), (1, 11)], [(1, 20), (2, 21)]
    return (stores, products, spark.createDataFrame([(100,)], "id long"), spark.createDataFrame(stores, "id long, store_key long"),
            spark.createDataFrame(products, "id long, product_key long"))


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_jobs_on_the_small_tables(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    fact = jobs.append_staged_sales_to_fact(spark, small)
    parsed = [r.asDict() for r in jobs.parsed_staged(spark, small, "sales").collect()]
    known = {r[0] for r in spark.read.parquet(f"{small}/sales_trxn.parquet").select("id").collect()}
    keys = [[tuple(r) for r in job(spark, small).select("id", f"{e}_key").collect()]
            for e, job in (("store", jobs.incremental_load_store), ("product", jobs.incremental_load_product))]
    assert _bag(fact) == one_at_a_time(_bag(jobs.build_store_product_month_fact(spark, small)), parsed, known, *keys)

    audit = {(r["table_name"], r["key_kind"], r["key_columns"]): tuple(r)[3:] for r in jobs.audit_warehouse_keys(spark, small).collect()}
    assert len(audit) == 7
    held = Counter((r["store_key"], r["product_key"], r["year_month"]) for r in fact.collect())
    assert audit["store_product_month_fact", "primary", "store_key,product_key,year_month"] == (
        fact.count(), 0, sum(n for n in held.values() if n > 1))
    assert audit["location_hierarchy", "primary", "location_id"][1:] == (0, 0)
