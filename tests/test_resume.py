"""Resuming the warehouse load and restarting incremental file application."""

import tempfile


from starloom.plans import jobs
from starloom.plans.incremental import apply_staged_files, applied_files, init_target
from starloom.plans.warehouse_load import run_warehouse_load
from starloom.retail import CUSTOMER
from starloom.warehouse import Warehouse


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_warehouse_load_resumes_without_redoing_steps(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), small)
    first = run_warehouse_load(wh, jobs.LOAD_TS, until=5)
    assert [r.step for r in first.collect()] == [1, 2, 3, 4, 5]
    versions = {n: wh.current_version("tgt", n) for n in ("country", "region", "store", "category")}
    steps = run_warehouse_load(wh, jobs.LOAD_TS).collect()
    assert [r.step for r in steps] == list(range(1, 13))
    assert [r.table_name for r in steps][-2:] == ["monthly_sales_fact", "store_product_month_fact"]
    assert {n: wh.current_version("tgt", n) for n in versions} == versions
    again = run_warehouse_load(wh, jobs.LOAD_TS).collect()
    assert again == steps
    other = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), small)
    run_warehouse_load(other, jobs.LOAD_TS)
    for name in ("country", "sales", "location_hierarchy"):
        assert _bag(wh.read("tgt", name)) == _bag(other.read("tgt", name))


def test_incremental_files_apply_once_across_restarts(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    parsed = jobs.parsed_staged(spark, small, "customer")
    files = jobs.accepted_files(spark, small, "customer")
    base = jobs.warehouse(spark, small)
    jobs.ensure_loaded(base, jobs.LOAD_TS, "customer")
    whole = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    init_target(base, whole, "customer")
    one_go = apply_staged_files(whole, CUSTOMER, parsed, files)
    parts = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    init_target(base, parts, "customer")
    ordered = sorted(files, key=lambda f: (f[1], f[0]))
    apply_staged_files(parts, CUSTOMER, parsed, ordered[:1])
    apply_staged_files(parts, CUSTOMER, parsed, ordered)   # restart: the first file is not applied again
    stepwise = apply_staged_files(parts, CUSTOMER, parsed, ordered)
    assert applied_files(parts, "customer") == {f[0] for f in files}
    assert _bag(stepwise) == _bag(one_go)


def test_roundtrip_turns_only_empty_text_into_null(spark):
    from starloom.plans.roundtrip import roundtrip
    from starloom.retail import COUNTRY

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = [(1, ""), (2, ' x, "y" '), (3, None), (3, None), (4, "Ärë")]  # made up for the test
    df = spark.createDataFrame(rows, "id bigint, country_desc string")
    out = roundtrip(wh, {"country": df}, "t").collect()[0]
    assert (out.rows_out, out.rows_in, out.changed_rows) == (5, 5, 1)


def test_failed_step_stops_the_run(spark):
    import datetime as dt
    from decimal import Decimal

    import pytest

    from starloom.retail import SOURCE_ENTITIES

    # made-up source rows: the only sale names a product that does not exist
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {
        "country": [(1, "A")], "region": [(1, 1, "R")], "store": [(1, 1, "S")],
        "category": [(1, "C")], "subcategory": [(1, 1, "SC")], "product": [(1, 1, "P")],
        "customer": [(1, "F", None, "L", "Addr")],
        "sales": [(1, 1, 99, None, dt.datetime(2024, 1, 1), 1, Decimal("1.00"), None)],
    }
    for spec in SOURCE_ENTITIES:
        spark.createDataFrame(rows[spec.name], spec.staging_schema).write.parquet(
            f"{src}/{spec.source_table}.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), src)
    with pytest.raises(Exception, match="unresolved product_id"):
        run_warehouse_load(wh, jobs.LOAD_TS)
    done = sorted(v["step"] for v in wh.entries("warehouse_load_2025-01-01T000000").values())
    assert done == list(range(1, 9))
    assert not wh.exists("tgt", "sales") and not wh.exists("fact", "monthly_sales_fact")


def test_seed_writes_nothing_when_a_row_is_too_long(spark):
    import pytest

    from starloom.retail import SOURCE_ENTITIES
    from starloom.sources.snapshot import seed_source_database

    # made-up source rows; one store name is one character too long
    rows = {
        "country": [(1, "A")], "region": [(1, 1, "R")], "store": [(1, 1, "x" * 257)],
        "category": [(1, "C" * 1024)], "subcategory": [(1, 1, "SC")], "product": [(1, 1, "P")],
        "customer": [(1, "F", None, "L", "Addr")], "sales": [],
    }
    tables = {s.name: spark.createDataFrame(rows[s.name], s.staging_schema) for s in SOURCE_ENTITIES}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(ValueError, match="store"):
        seed_source_database(wh, tables, SOURCE_ENTITIES)
    assert not any(wh.exists("src", s.source_table) for s in SOURCE_ENTITIES)
    tables["store"] = spark.createDataFrame([(1, 1, "x" * 256)], SOURCE_ENTITIES[2].staging_schema)
    counts = {r.table_name: r.row_count for r in seed_source_database(wh, tables, SOURCE_ENTITIES).collect()}
    assert counts == {"country": 1, "region": 1, "store": 1, "category": 1, "subcategory": 1,
                      "product": 1, "customer": 1, "sales": 0}
