"""The whole warehouse load in dependency order, resumable.

Twelve steps: derive the location hierarchy; load country, region, store, category,
subcategory, product, customer, sales and the location hierarchy; build the monthly base
fact from a snapshot of the source sales; build the store-product-month fact from a
snapshot of the temporary sales table. Each finished step is recorded in the warehouse
ledger with the row count of the table it wrote; a rerun with the same load time resumes at
the first unfinished step, and a failed step stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.facts import monthly_sales, monthly_store_product_sales
from starloom.plans.loads import derive_location_hierarchy, load_from_source, load_location_hierarchy
from starloom.retail import ENTITIES, SOURCE_ENTITIES
from starloom.sources.snapshot import clone_tables
from starloom.warehouse import Warehouse

LOAD_ORDER = ("country", "region", "store", "category", "subcategory", "product", "customer", "sales")
STEP_TABLES = (
    "location_hierarchy_source", *LOAD_ORDER, "location_hierarchy",
    "monthly_sales_fact", "store_product_month_fact",
)


def _ledger_name(load_ts) -> str:
    return "warehouse_load_" + str(load_ts).replace(" ", "T").replace(":", "")


def build_monthly_sales_fact(wh: Warehouse) -> DataFrame:
    """Snapshot the source tables, then total sales amount per calendar month from the
    snapshot's sales; the result replaces the monthly base fact."""
    clone_tables(wh, {e.name: wh.source(e) for e in SOURCE_ENTITIES}, "snapshot_source", count=False)
    sales = wh.read("snapshot_source", "sales")
    return wh.replace("fact", "monthly_sales_fact", monthly_sales(sales))


def build_store_product_month_fact(wh: Warehouse, load_ts) -> DataFrame:
    """Snapshot the temporary sales table, then total quantity and amount per store key,
    product key and month; the result replaces the store-product-month fact."""
    clone_tables(wh, {"sales": wh.read("tmp", "sales")}, "snapshot_tmp", count=False)
    tmp_sales = wh.read("snapshot_tmp", "sales")
    return wh.replace("fact", "store_product_month_fact", monthly_store_product_sales(tmp_sales, load_ts))


def _step_runner(wh: Warehouse, step: int, load_ts):
    name = STEP_TABLES[step - 1]
    if step == 1:
        return lambda: derive_location_hierarchy(wh)
    if 2 <= step <= 9:
        return lambda: load_from_source(wh, ENTITIES[name], load_ts)
    if step == 10:
        return lambda: load_location_hierarchy(wh, load_ts)
    if step == 11:
        return lambda: build_monthly_sales_fact(wh)
    return lambda: build_store_product_month_fact(wh, load_ts)


#: Tables of earlier steps that a step reads, besides source tables.
READS = {
    "region": ("country",), "store": ("region",), "subcategory": ("category",), "product": ("subcategory",),
    "sales": ("store", "product", "customer"),
    "location_hierarchy": ("location_hierarchy_source", "sales", "store", "region", "country"),
    "store_product_month_fact": ("sales",),
}


def needed_for(table: str) -> set[str]:
    """The table and everything its step reads, directly or not."""
    return {table}.union(*(needed_for(t) for t in READS.get(table, ())))


def run_warehouse_load(wh: Warehouse, load_ts, until: int = 12, tables: set[str] | None = None) -> DataFrame:
    """Run steps 1..``until`` (only those of ``tables``, if given) that are not yet finished for
    this load time; returns ``(step, table_name, row_count)`` of the finished steps."""
    ledger = _ledger_name(load_ts)
    done = wh.entries(ledger)
    for step in range(1, until + 1):
        entry = f"step{step:02d}"
        if entry in done or tables and STEP_TABLES[step - 1] not in tables:
            continue
        table = _step_runner(wh, step, load_ts)()
        wh.record(ledger, entry, {"step": step, "table_name": STEP_TABLES[step - 1],
                                  "row_count": table.count()})
    done = wh.entries(ledger)
    rows = sorted((v["step"], v["table_name"], v["row_count"]) for v in done.values())
    return wh.spark.createDataFrame(rows, "step int, table_name string, row_count bigint")


def ensure_loaded(wh: Warehouse, load_ts, table: str) -> None:
    """Make sure the step that writes ``table`` has run, and those it depends on."""
    run_warehouse_load(wh, load_ts, tables=needed_for(table))
