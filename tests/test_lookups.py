"""Lookups, the flattened hierarchy, NOT IN appends, audits and facts on a hand-made fixture.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starloom.operators.facts import monthly_sales, monthly_store_product_sales
from starloom.operators.lookups import (
    add_missing_rows,
    flatten_location_hierarchy,
    lookup_dimension_keys,
    lookup_parent_key,
)
from starloom.retail import REGION, SALES


@pytest.fixture()
def fx(spark):
    def keyed(rows, schema, key):
        df = spark.createDataFrame(rows, schema)
        return df.withColumn(key, F.row_number().over(Window.orderBy("id")).cast("bigint"))

    d = {
        "country": keyed([(10, "Aland"), (20, "Borea")], "id bigint, country_desc string", "country_key"),
        "region": spark.createDataFrame([(1, 10, "North"), (2, 20, "South"), (3, 99, "Orphan")], REGION.staging_schema),
        "store": keyed([(5, 1, "N1"), (6, 2, "S1"), (7, 2, "Unused")], "id bigint, region_id bigint, store_desc string", "store_key"),
        "product": keyed([(100, 40, "Green"), (200, 40, "Black, loose")], "id bigint, subcategory_id bigint, product_desc string", "product_key"),
        "customer": keyed([(8, "Ada", None, "Quill", "North"), (9, "Bo", "K", "Reed", "South")],
                          "id bigint, customer_first_name string, customer_middle_name string, "
                          "customer_last_name string, customer_address string", "customer_key"),
        "sales": spark.createDataFrame([
            (11, 5, 100, 8, dt.datetime(2023, 1, 31, 23, 59, 59), 2, Decimal("10.10"), Decimal("1.01")),
            (12, 5, 100, None, dt.datetime(2023, 1, 1), 3, Decimal("20.20"), None),
            (13, 6, 200, 77, dt.datetime(2023, 2, 1), 1, Decimal("5.05"), Decimal("0.25")),
            (14, 6, 100, 8, dt.datetime(2024, 1, 15, 12), None, None, None),
        ], SALES.staging_schema),
    }
    return d


def test_inner_lookup_drops_orphans(fx):
    out = lookup_parent_key(fx["region"], fx["country"], REGION.parents[0]).collect()
    assert sorted((r.id, r.country_key) for r in out) == [(1, 1), (2, 2)]


def test_full_and_left_sales_lookups(fx):
    parents = {e: fx[e] for e in ("store", "product", "customer")}
    full = lookup_dimension_keys(fx["sales"], SALES, parents, how="full")
    got = sorted(((r.id, r.store_key, r.product_key, r.customer_key) for r in full.collect()),
                 key=lambda t: tuple((v is None, v or 0) for v in t))
    assert got == [(11, 1, 1, 1), (12, 1, 1, None), (13, 2, 2, None), (14, 2, 1, 1),
                   (None, 3, None, None), (None, None, None, 2)]
    left = lookup_dimension_keys(fx["sales"], SALES, parents)
    assert sorted((r.id, r.store_key, r.product_key, r.customer_key) for r in left.collect())[:2] == [
        (11, 1, 1, 1), (12, 1, 1, None)]
    assert left.count() == 4


def test_unknown_store_fails_the_lookup(spark, fx):
    bad = fx["sales"].unionByName(spark.createDataFrame(
        [(15, 999, 100, None, None, 1, Decimal("1.00"), None)], SALES.staging_schema))
    parents = {e: fx[e] for e in ("store", "product", "customer")}
    with pytest.raises(Exception, match="unresolved store_id"):
        lookup_dimension_keys(bad, SALES, parents).collect()


def test_location_hierarchy_one_row_per_sale(fx):
    out = flatten_location_hierarchy(fx["sales"], fx["store"], fx["region"], fx["country"]).collect()
    assert sorted(tuple(r) for r in out) == [(1, 11, 5, 1, 10), (2, 12, 5, 1, 10), (3, 13, 6, 2, 20), (4, 14, 6, 2, 20)]


def test_not_in_append(spark):
    cand = spark.createDataFrame([(1,), (2,), (None,), (2,)], "id bigint")
    some = spark.createDataFrame([(1,)], "id bigint")
    with_null = spark.createDataFrame([(1,), (None,)], "id bigint")
    empty = spark.createDataFrame([], "id bigint")
    assert sorted(r.id for r in add_missing_rows(cand, some).collect()) == [1, 2, 2]
    assert [r.id for r in add_missing_rows(cand, with_null).collect()] in ([1, None], [None, 1])
    assert add_missing_rows(cand, empty).count() == 4


def test_facts(fx):
    a1 = {r.month: r.total_sales_amount for r in monthly_sales(fx["sales"]).collect()}
    assert a1 == {dt.date(2023, 1, 1): Decimal("30.30"), dt.date(2023, 2, 1): Decimal("5.05"), dt.date(2024, 1, 1): None}
    parents = {e: fx[e] for e in ("store", "product", "customer")}
    tmp = lookup_dimension_keys(fx["sales"], SALES, parents)
    a2 = sorted(tuple(r)[:5] for r in monthly_store_product_sales(tmp, "2025-01-01 00:00:00").collect())
    assert a2 == [(1, 1, "2023-01", 5, Decimal("30.30")), (2, 1, "2024-01", None, None),
                  (2, 2, "2023-02", 1, Decimal("5.05"))]


def test_null_references_are_spread_in_a_shuffled_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        child = spark.createDataFrame([(i, None if i % 3 == 0 else i % 5) for i in range(300)],
                                      "id bigint, customer_id bigint")
        parent = spark.createDataFrame([(i, i * 10) for i in range(5)], "id bigint, customer_key bigint")
        out = lookup_parent_key(child, parent, SALES.parents[2])
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "_child_spread" in plan.split("SortMergeJoin")[1].split("\n")[0]
        rows = out.collect()
        assert len(rows) == 300
        assert all((r.customer_key is None) == (r.customer_id is None) for r in rows)
        assert all(r.customer_key == r.customer_id * 10 for r in rows if r.customer_id is not None)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
