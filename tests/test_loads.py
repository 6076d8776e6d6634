"""Entity loads through export, stage and typed CSV load; a failed load keeps the old target.

The source rows are made up for the test.
"""

import datetime as dt
import gzip
import glob
from decimal import Decimal

import pytest

from starloom.plans.loads import load_entity, load_from_source
from starloom.retail import COUNTRY, REGION, SALES, STORE
from starloom.sources.csv_export import export_csv
from starloom.sources.csv_load import load_csv
from starloom.sources.stage import stage_data_set
from starloom.warehouse import Warehouse

T = "2025-01-01 00:00:00"


def _source(spark, scratch, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/src/{name}.parquet")
    return Warehouse(spark, f"{scratch}/wh", f"{scratch}/src")


def _geo(country_rows=None, store_rows=None):
    return {
        "country_lu": (country_rows or [(10, "Aland"), (20, " Borea, \"B\" ")], COUNTRY.staging_schema),
        "region_lu": ([(1, 10, "North"), (2, 20, "South"), (3, 99, "Orphan"), (4, None, None)], REGION.staging_schema),
        "store_lu": (store_rows or [(5, 1, "N1"), (6, 2, "S1"), (6, 2, "S1")], STORE.staging_schema),
    }


def test_rebuild_loads_keep_text_and_number_rows(spark, scratch):
    wh = _source(spark, scratch, _geo())
    country = load_from_source(wh, COUNTRY, T).orderBy("country_key").collect()
    assert [(r.country_key, r.id, r.country_desc, r.active_flag) for r in country] == [
        (1, 10, "Aland", False), (2, 20, ' Borea, "B" ', False)]
    region = load_from_source(wh, REGION, T).orderBy("region_key").collect()
    assert [(r.region_key, r.id, r.country_key) for r in region] == [(1, 1, 1), (2, 2, 2)]
    store = load_from_source(wh, STORE, T).orderBy("store_key").collect()
    assert [(r.store_key, r.id, r.region_key) for r in store] == [(1, 5, 1), (2, 6, 2), (3, 6, 2)]


def test_failed_load_keeps_previous_target(spark, scratch):
    wh = _source(spark, scratch, _geo())
    load_from_source(wh, COUNTRY, T)
    load_from_source(wh, REGION, T)
    before = sorted(map(tuple, load_from_source(wh, STORE, T).collect()))
    too_long = [(5, 1, "x" * 257)]
    bad = f"{scratch}/bad"
    export_csv(spark.createDataFrame(too_long, STORE.staging_schema), STORE, f"{bad}/export")
    stage_data_set(spark, f"{bad}/export", f"{bad}/stage", STORE.header)
    with pytest.raises(Exception, match="longer than 256"):
        load_entity(wh, STORE, f"{bad}/stage", T)
    assert sorted(map(tuple, wh.read("tgt", "store").collect())) == before


def test_unresolved_sale_fails_and_null_id_fails(spark, scratch):
    sales = [(11, 5, 100, None, dt.datetime(2023, 1, 1), 1, Decimal("1.00"), None)]
    wh = _source(spark, scratch, {**_geo(), "sales_trxn": (sales, SALES.staging_schema)})
    for name, rows in (("store", [(1, 5)]), ("customer", [(1, 8)]), ("product", [(1, 200)])):
        wh.replace("tgt", name, spark.createDataFrame(rows, f"{name}_key bigint, id bigint"))
    with pytest.raises(Exception, match="unresolved product_id"):
        load_from_source(wh, SALES, T)
    assert not wh.exists("tgt", "sales")
    path = f"{scratch}/nullid"
    export_csv(spark.createDataFrame([(None, "x")], "id bigint, country_desc string"), COUNTRY, f"{path}/e")
    with pytest.raises(Exception, match="id is NULL"):
        load_csv(spark, f"{path}/e", COUNTRY).collect()


def test_stage_files_each_start_with_header(spark, scratch):
    rows = [(i, f"name {i}") for i in range(50)]
    df = spark.createDataFrame(rows, COUNTRY.staging_schema).repartition(3)
    export_csv(df, COUNTRY, f"{scratch}/e")
    stage_data_set(spark, f"{scratch}/e", f"{scratch}/s", COUNTRY.header)
    files = glob.glob(f"{scratch}/s/part-*.gz")
    assert len(files) >= 1
    data = []
    for f in files:
        lines = gzip.open(f, "rt").read().splitlines()
        assert lines[0] == "ID,COUNTRY_DESC"
        data += lines[1:]
    assert sorted(data) == sorted(f"{i},name {i}" for i in range(50))
    back = sorted(tuple(r) for r in load_csv(spark, f"{scratch}/s", COUNTRY).collect())
    assert back == sorted(rows)


def test_quoted_line_breaks_survive_export_stage_and_load(spark, scratch):
    from starloom.retail import PRODUCT

    rows = [(1, 10, 'two\nlines, "quoted"'), (2, 10, " padded "), (3, None, None), (4, 11, "a\r\nb")]
    df = spark.createDataFrame(rows, PRODUCT.staging_schema)
    assert export_csv(df, PRODUCT, f"{scratch}/e") == 4
    stage_data_set(spark, f"{scratch}/e", f"{scratch}/s", PRODUCT.header)
    back = sorted(tuple(r) for r in load_csv(spark, f"{scratch}/s", PRODUCT).collect())
    assert back == sorted(rows)
