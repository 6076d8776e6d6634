"""Ready-to-run jobs over a source database folder.

Every job takes a session and the folder holding the source tables
(``<source_table>.parquet``) and returns its result as a DataFrame read from what the job
wrote. The warehouse lives under the cluster's ``spark.checkpoint.dir``, one per state of the
source tables, so jobs, also of later sessions, share finished steps through the warehouse
ledger instead of recomputing them, and a stopped load resumes.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.warehouse_load import ensure_loaded, run_warehouse_load
from starloom.retail import ENTITIES, SOURCE_ENTITIES
from starloom.warehouse import Warehouse, checkpoint_root

# Load time of the rebuild loads (before the first staged delivery) and of the refreshed
# store-product-month fact (after the last one).
LOAD_TS = "2025-01-01 00:00:00"
REFRESH_TS = "2025-05-01 00:00:00"


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse for ``source_dir`` under ``spark.checkpoint.dir``. Its folder is the same
    in every session until a file of the source tables changes, which starts a new one."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    root = f"{checkpoint_root(spark)}/starloom/{digest}"
    source = Warehouse(spark, root, source_dir)
    return source.child(source.fingerprint(spec.source_table for spec in SOURCE_ENTITIES))


def _target(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, entity)
    spec = ENTITIES[entity]
    return wh.read("tgt", entity).select(*spec.target_columns)


def load_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the country target from its staged export."""
    return _target(spark, source_dir, "country")


def load_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the region target, resolving country keys."""
    return _target(spark, source_dir, "region")


def load_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the store target, resolving region keys."""
    return _target(spark, source_dir, "store")


def load_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the category target."""
    return _target(spark, source_dir, "category")


def load_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the subcategory target, resolving category keys."""
    return _target(spark, source_dir, "subcategory")


def load_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the product target, resolving subcategory keys."""
    return _target(spark, source_dir, "product")


def load_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the customer target; customers are active from their first load."""
    return _target(spark, source_dir, "customer")


def load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the sales target, resolving store, product and customer keys."""
    return _target(spark, source_dir, "sales")


def load_location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the location hierarchy target from the derived per-sale hierarchy."""
    return _target(spark, source_dir, "location_hierarchy")


def derive_location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-sale location hierarchy source table."""
    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "location_hierarchy_source")
    return wh.read("src", "location_hierarchy")


def build_monthly_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales amount per calendar month, from a snapshot of the source sales.

    It needs no target, so it runs on its own unless the warehouse load already built it.
    """
    from starloom.plans.warehouse_load import build_monthly_sales_fact as build

    wh = warehouse(spark, source_dir)
    if not wh.exists("fact", "monthly_sales_fact"):
        build(wh)
    return wh.read("fact", "monthly_sales_fact")


def build_store_product_month_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and amount per store key, product key and month, from the TMP sales."""
    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "store_product_month_fact")
    return wh.read("fact", "store_product_month_fact")


def run_warehouse_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All twelve warehouse load steps, resumable; one row per step."""
    return run_warehouse_load(warehouse(spark, source_dir), LOAD_TS)


# --------------------------------------------------------------------------- staged files
def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/staged_lines.parquet")


def _stage_wh(spark: SparkSession, source_dir: str) -> Warehouse:
    """What was derived from the present state of ``staged_lines``; later files start it anew."""
    wh = warehouse(spark, source_dir)
    return wh.child(f"staged-{wh.fingerprint(['staged_lines'])}")


def checked_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest delivery of every staged file, each line checked once and written to
    the staging layer; manifest, quarantine and parses read it."""
    from starloom.sources.staged_lines import check_deliveries

    wh = _stage_wh(spark, source_dir)
    if not wh.exists("stg", "checked_lines"):
        wh.replace("stg", "checked_lines", check_deliveries(_staged(spark, source_dir)))
    return wh.read("stg", "checked_lines")


def staged_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged file manifest, written once and read back by every later step, so a
    rerun reads no file twice."""
    from starloom.sources.staged_lines import manifest_of

    wh = _stage_wh(spark, source_dir)
    if not wh.exists("stg", "file_manifest"):
        wh.replace("stg", "file_manifest", manifest_of(checked_staged(spark, source_dir)))
    return wh.read("stg", "file_manifest")


def staged_file_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged file once: entity, deliveries, line counts, accepted or rejected."""
    return staged_manifest(spark, source_dir)


def quarantine_staged_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bad data line of the staged files with the reason it was rejected."""
    from starloom.sources.staged_lines import quarantine_of

    wh = _stage_wh(spark, source_dir)
    if not wh.exists("quarantine", "staged_lines"):
        wh.replace("quarantine", "staged_lines", quarantine_of(checked_staged(spark, source_dir)))
    return wh.read("quarantine", "staged_lines")


def parsed_staged(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Typed staging rows of the accepted files of one entity (with first_staged_at),
    written to the staging layer; rejected files and their bad lines are quarantined."""
    from starloom.sources.staged_lines import parse_checked

    quarantine_staged_lines_job(spark, source_dir)
    wh = _stage_wh(spark, source_dir)
    name = f"{entity}_files"
    if not wh.exists("stg", name):
        rows = parse_checked(checked_staged(spark, source_dir), ENTITIES[entity],
                             staged_manifest(spark, source_dir))
        wh.replace("stg", name, rows)
    return wh.read("stg", name)


def _parse_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return parsed_staged(spark, source_dir, entity).drop("first_staged_at")

    job.__doc__ = f"Typed staging rows of the accepted staged {entity} files."
    return job


parse_staged_sales = _parse_job("sales")
parse_staged_customers = _parse_job("customer")
parse_staged_products = _parse_job("product")


def late_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales that arrive after their month has closed, per file and month of sale."""
    from starloom.plans.reports import late_sales

    return late_sales(parsed_staged(spark, source_dir, "sales"))


# --------------------------------------------------------------------------- incremental
_PARENTS = {
    "country": (), "region": ("country",), "store": ("region",), "category": (),
    "subcategory": ("category",), "product": ("subcategory",), "customer": (),
    "sales": ("store", "product", "customer"),
}


def accepted_files(spark: SparkSession, source_dir: str, entity: str) -> list[tuple[str, object]]:
    """``(file_name, first_staged_at)`` of the accepted staged files of one entity."""
    m = staged_manifest(spark, source_dir)
    rows = m.where((m.status == "accepted") & (m.entity == entity)).select(
        "file_name", "first_staged_at"
    ).collect()
    return [(r[0], r[1]) for r in rows]


def incremental_warehouse(spark: SparkSession, source_dir: str, entity: str) -> Warehouse:
    """The incremental warehouse with ``entity`` (and the parents it looks up) merged with
    every accepted staged file."""
    from starloom.plans.incremental import apply_staged_files, init_target

    base = warehouse(spark, source_dir)
    inc = base.child("incremental")
    parents = _PARENTS[entity]
    if len(parents) > 1:
        # Independent parent chains run as concurrent Spark jobs; what they share is
        # built first.
        from concurrent.futures import ThreadPoolExecutor

        ensure_loaded(base, LOAD_TS, entity)
        quarantine_staged_lines_job(spark, source_dir)
        staged_manifest(spark, source_dir)
        with ThreadPoolExecutor(len(parents)) as pool:
            list(pool.map(lambda p: incremental_warehouse(spark, source_dir, p), parents))
    else:
        for parent in parents:
            incremental_warehouse(spark, source_dir, parent)
    ensure_loaded(base, LOAD_TS, entity)
    init_target(base, inc, entity)
    apply_staged_files(
        inc, ENTITIES[entity], parsed_staged(spark, source_dir, entity),
        accepted_files(spark, source_dir, entity),
    )
    return inc


def _incremental_job(entity: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        inc = incremental_warehouse(spark, source_dir, entity)
        return inc.read("tgt", entity).select(*ENTITIES[entity].target_columns)

    job.__doc__ = f"The {entity} target after merging every accepted staged {entity} file."
    return job


incremental_load_country = _incremental_job("country")
incremental_load_region = _incremental_job("region")
incremental_load_store = _incremental_job("store")
incremental_load_category = _incremental_job("category")
incremental_load_subcategory = _incremental_job("subcategory")
incremental_load_product = _incremental_job("product")
incremental_load_customer = _incremental_job("customer")
incremental_load_sales = _incremental_job("sales")


def incremental_load_country_reassign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country files merged with keys from a sequence restarting at one per load."""
    from starloom.plans.incremental import apply_staged_files, init_target

    base = warehouse(spark, source_dir)
    ensure_loaded(base, LOAD_TS, "country")
    inc = base.child("incremental")
    init_target(base, inc, "country", "country_reassign")
    out = apply_staged_files(
        inc, ENTITIES["country"], parsed_staged(spark, source_dir, "country"),
        accepted_files(spark, source_dir, "country"), table="country_reassign",
        key_policy="reassign",
    )
    return out.select(*ENTITIES["country"].target_columns)


def dimension_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted staged file: applied or skipped, rows inserted, updated and dropped."""
    from starloom.plans.incremental import INCREMENTAL_ORDER, change_report

    out = None
    for entity in INCREMENTAL_ORDER:
        inc = incremental_warehouse(spark, source_dir, entity)
        part = change_report(inc, entity)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_store_product_month_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-product-month fact rebuilt over the sales target after all staged files."""
    from starloom.operators.facts import monthly_store_product_sales

    inc = incremental_warehouse(spark, source_dir, "sales")
    fact = monthly_store_product_sales(inc.read("tgt", "sales"), REFRESH_TS)
    return inc.replace("fact", "store_product_month_fact", fact)


def restate_monthly_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months whose totals change once the staged files are merged, old and new; the new
    totals replace the monthly base fact."""
    from starloom.operators.facts import compare_monthly_totals, monthly_sales

    base = warehouse(spark, source_dir)
    ensure_loaded(base, LOAD_TS, "monthly_sales_fact")
    inc = incremental_warehouse(spark, source_dir, "sales")
    old = base.read("fact", "monthly_sales_fact")
    new = inc.replace("fact", "monthly_sales_fact", monthly_sales(inc.read("tgt", "sales")))
    changed = compare_monthly_totals(old, new)
    return inc.replace("report", "restated_months", changed)


def incremental_load_location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows for the sales the staged files inserted or corrected, merged into the
    location hierarchy target; matched rows get fresh keys and keep their ids."""
    from starloom.plans.incremental import init_target
    from starloom.plans.locations import merge_new_locations

    base = warehouse(spark, source_dir)
    ensure_loaded(base, LOAD_TS, "location_hierarchy")
    inc = incremental_warehouse(spark, source_dir, "sales")
    init_target(base, inc, "location_hierarchy")
    out = merge_new_locations(base, inc)
    return out.select(*ENTITIES["location_hierarchy"].target_columns)


# --------------------------------------------------------------------------- warehouse reports
def _source_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from starloom.retail import SOURCE_ENTITIES

    wh = warehouse(spark, source_dir)
    return {e.name: wh.source(e) for e in SOURCE_ENTITIES}


def _loaded_targets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from starloom.retail import SOURCE_ENTITIES

    wh = warehouse(spark, source_dir)
    run_warehouse_load(wh, LOAD_TS, tables={e.name for e in SOURCE_ENTITIES})
    return {e.name: wh.read("tgt", e.name) for e in SOURCE_ENTITIES}


def sales_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loaded sale with its store, region, country, product, subcategory, category
    and customer descriptions."""
    from starloom.plans import reports

    return reports.sales_star_view(_loaded_targets(spark, source_dir))


def monthly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded sales per country and calendar month."""
    from starloom.plans import reports

    return reports.monthly_sales_by_country(_loaded_targets(spark, source_dir))


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded sales per product category and calendar month."""
    from starloom.plans import reports

    return reports.monthly_sales_by_category(_loaded_targets(spark, source_dir))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly base fact against the store-product-month fact, month by month."""
    from starloom.operators.facts import reconcile_facts

    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "monthly_sales_fact")
    ensure_loaded(wh, LOAD_TS, "store_product_month_fact")
    return reconcile_facts(wh.read("fact", "monthly_sales_fact"), wh.read("fact", "store_product_month_fact"))


def rows_dropped_by_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows the rebuild loads drop silently for an unresolved parent, with the cause."""
    from starloom.plans import reports

    return reports.rows_dropped_by_lookups(_source_tables(spark, source_dir))


def audit_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated ids in every source table, with their row counts."""
    from starloom.operators.audits import check_primary_key

    out = None
    for name, df in _source_tables(spark, source_dir).items():
        part = check_primary_key(df.select("id"), ["id"]).select(
            F.lit(name).alias("table_name"), F.col("id").alias("key_value"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose declared reference names a parent id that does not exist."""
    from starloom.operators.audits import check_foreign_key
    from starloom.retail import FOREIGN_KEYS

    tables = _source_tables(spark, source_dir)
    out = None
    for child, fk, parent in FOREIGN_KEYS:
        part = check_foreign_key(tables[child].select("id", fk), tables[parent], fk).select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            F.col("id").alias("child_id"), F.col(fk).alias("missing_value"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def lookup_sales_keys_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales keys resolved with chained full outer lookups; unreferenced store, product and
    customer target rows add rows of their own."""
    from starloom.operators.lookups import lookup_dimension_keys
    from starloom.retail import SALES

    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "customer")
    parents = {e: wh.read("tgt", e) for e in ("store", "product", "customer")}
    return lookup_dimension_keys(wh.source(SALES), SALES, parents, how="full")


def _keyed_staged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    from starloom.operators.lookups import lookup_dimension_keys
    from starloom.retail import SALES

    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "customer")
    parents = {e: wh.read("tgt", e) for e in ("store", "product", "customer")}
    rows = parsed_staged(spark, source_dir, "sales").select(*SALES.column_names)
    return lookup_dimension_keys(rows, SALES, parents, how="left_nonstrict")


def add_missing_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The temporary sales table plus the staged sales whose id it does not hold (NOT IN)."""
    from starloom.operators.lookups import add_missing_rows

    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "sales")
    out = add_missing_rows(_keyed_staged_sales(spark, source_dir), wh.read("tmp", "sales"))
    return wh.replace("tmp", "sales_extended", out)


def add_missing_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The temporary customer table plus the staged customers whose id it does not hold."""
    from starloom.operators.lookups import add_missing_rows
    from starloom.retail import CUSTOMER

    wh = warehouse(spark, source_dir)
    ensure_loaded(wh, LOAD_TS, "customer")
    cand = parsed_staged(spark, source_dir, "customer").select(*CUSTOMER.column_names)
    out = add_missing_rows(cand, wh.read("tmp", "customer"))
    return wh.replace("tmp", "customer_extended", out)


# --------------------------------------------------------------------------- files and copies
def export_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source table as a CSV data set with an upper-case header; one manifest row each."""
    from starloom.retail import SOURCE_ENTITIES
    from starloom.sources.csv_export import export_database

    wh = warehouse(spark, source_dir)
    out_dir = f"{wh.root}/export/run-{uuid.uuid4().hex[:8]}"
    manifest = export_database(_source_tables(spark, source_dir), SOURCE_ENTITIES, out_dir)
    return wh.replace("report", "export_manifest", manifest)


def export_sales_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported sales file as text lines, header first."""
    from starloom.retail import SALES
    from starloom.sources.csv_export import csv_text

    return csv_text(_source_tables(spark, source_dir)["sales"], SALES)


def export_product_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported product file as text lines, names quoted where needed."""
    from starloom.retail import PRODUCT
    from starloom.sources.csv_export import csv_text

    return csv_text(_source_tables(spark, source_dir)["product"], PRODUCT)


def stage_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source table exported and landed in the stage as gzip CSV files."""
    from starloom.retail import SOURCE_ENTITIES
    from starloom.sources.csv_export import export_database
    from starloom.sources.stage import stage_files

    wh = warehouse(spark, source_dir)
    run = f"run-{uuid.uuid4().hex[:8]}"
    export_database(_source_tables(spark, source_dir), SOURCE_ENTITIES, f"{wh.root}/export/{run}")
    manifest = stage_files(spark, f"{wh.root}/export/{run}", f"{wh.root}/stage/{run}", SOURCE_ENTITIES)
    return wh.replace("report", "stage_manifest", manifest)


def clone_warehouse_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """An independent copy of every source table, replacing the earlier snapshot."""
    from starloom.sources.snapshot import clone_tables

    wh = warehouse(spark, source_dir)
    return clone_tables(wh, _source_tables(spark, source_dir), "snapshot")


def export_load_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source table exported to CSV and loaded back by position; rows that changed."""
    from starloom.plans.roundtrip import roundtrip

    wh = warehouse(spark, source_dir)
    return roundtrip(wh, _source_tables(spark, source_dir), f"run-{uuid.uuid4().hex[:8]}")


def seed_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight source tables created with their declared columns and every row inserted."""
    from starloom.retail import SOURCE_ENTITIES
    from starloom.sources.snapshot import seed_source_database as seed

    wh = warehouse(spark, source_dir).child("seeded")
    return seed(wh, _source_tables(spark, source_dir), SOURCE_ENTITIES)


# --------------------------------------------------------------------------- appended fact and key audits
def append_staged_sales_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-product-month fact with the new sales of every staged file inserted; files
    with a sale that lacks a key or a month are refused whole."""
    from starloom.plans.fact_appends import FACT, insert_staged_sales
    from starloom.retail import SALES

    base = warehouse(spark, source_dir)
    ensure_loaded(base, LOAD_TS, FACT)
    stores = incremental_warehouse(spark, source_dir, "store").read("tgt", "store")
    products = incremental_warehouse(spark, source_dir, "product").read("tgt", "product")
    wh = base.child("inserts")
    if not wh.exists("fact", FACT):
        wh.replace("fact", FACT, base.read("fact", FACT), version=1)
    return insert_staged_sales(wh, parsed_staged(spark, source_dir, "sales"), base.source(SALES), stores, products)


def audit_warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key declared for the location hierarchy and the store-product-month fact, with the
    rows checked, those with a NULL and those that violate it."""
    from starloom.operators.audits import audit_key

    sources = _source_tables(spark, source_dir)
    tables = {"location_hierarchy": derive_location_hierarchy(spark, source_dir),
              "store_product_month_fact": append_staged_sales_to_fact(spark, source_dir)}
    targets = {e: incremental_warehouse(spark, source_dir, e).read("tgt", e) for e in ("store", "product")}
    keys = [
        ("location_hierarchy", ["location_id"], None, None),
        *[("location_hierarchy", [f"{e}_id"], sources[e], "id") for e in ("store", "region", "country")],
        ("store_product_month_fact", ["store_key", "product_key", "year_month"], None, None),
        *[("store_product_month_fact", [f"{e}_key"], targets[e], f"{e}_key") for e in ("store", "product")],
    ]
    out = None
    for table, columns, parent, pk in keys:
        part = audit_key(tables[table], columns, parent, pk or "id").select(
            F.lit(table).alias("table_name"), F.lit("foreign" if pk else "primary").alias("key_kind"),
            F.lit(",".join(columns)).alias("key_columns"), "rows_checked", "null_rows", "violating_rows")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- history and analyses
def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each product's name and subcategory with its period of validity."""
    from starloom.operators.history import version_history

    wh = _stage_wh(spark, source_dir)
    if not wh.exists("hist", "product"):
        columns = ["subcategory_id", "product_desc"]
        history = version_history(wh.source(ENTITIES["product"]), parsed_staged(spark, source_dir, "product"), columns, "first_staged_at")
        wh.replace("hist", "product", history)
    return wh.read("hist", "product")


def subcategory_sales_as_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per subcategory as products were classified when sold, and as they are now."""
    from starloom.plans.sales_analysis import subcategory_sales

    return subcategory_sales(incremental_load_sales(spark, source_dir), product_history(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products that customers most often buy on the same day as each product."""
    from starloom.plans.sales_analysis import bought_together

    return bought_together(warehouse(spark, source_dir).source(ENTITIES["sales"]))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month bought in later months, and for how much."""
    from starloom.plans.sales_analysis import customer_retention as retention

    return retention(warehouse(spark, source_dir).source(ENTITIES["sales"]))


#: The last year whose sales are complete; forecasts are proved on it and made for the year after.
LAST_SALES_YEAR = 2024


def forecast_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's monthly sales forecast for the coming year, and for the last known one as proof."""
    from starloom.plans.forecasts import proved_forecast, store_months

    wh = warehouse(spark, source_dir)
    months = wh.replace("tmp", "store_months", store_months(wh.source(ENTITIES["sales"])))
    return proved_forecast(months, LAST_SALES_YEAR)


def backfill_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales target with customer keys for sales that were loaded before their customer."""
    from starloom.plans.sales_analysis import backfill_customers

    inc = incremental_warehouse(spark, source_dir, "sales")
    filled = inc.child("backfilled")
    return filled.replace("tgt", "sales", backfill_customers(incremental_load_sales(spark, source_dir), inc.read("tgt", "customer")))


def match_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer ids that probably describe one person: one address, names at most one edit apart."""
    from starloom.operators.customer_matches import matching_customers

    return matching_customers(incremental_warehouse(spark, source_dir, "customer").read("tgt", "customer"))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and distinct buyers at every level of geography, product hierarchy and time."""
    from starloom.plans.sales_cube import sales_cube as cube

    return cube(_loaded_targets(spark, source_dir))


#: Returns are proved on the last known quarter, which begins at the first date, and forecast from the second on.
RETURN_CUTOFFS = (datetime.date(2024, 10, 1), datetime.date(2025, 1, 1))


def predict_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer buys again within three months, for the last known quarter as proof and for the next."""
    from starloom.plans.returning_customers import purchase_days, returning_customers

    wh = warehouse(spark, source_dir)
    days = wh.replace("tmp", "purchase_days", purchase_days(wh.source(ENTITIES["sales"])))
    return returning_customers(days, *RETURN_CUTOFFS)


def withdraw_sales_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales target without the first staged sales file that was applied to it, as if it had never been delivered."""
    from starloom.plans.incremental import change_report
    from starloom.plans.withdrawals import withdraw_file

    inc, sales = incremental_warehouse(spark, source_dir, "sales"), ENTITIES["sales"]
    applied = {r[0] for r in change_report(inc, "sales").where("status = 'applied'").select("file_name").collect()}
    files = accepted_files(spark, source_dir, "sales")
    first = min((f for f in files if f[0] in applied), key=lambda f: (f[1], f[0]), default=None)
    if first is None:
        return inc.read("tgt", "sales").select(*sales.target_columns)
    loaded = warehouse(spark, source_dir).read("tgt", "sales")
    return withdraw_file(inc, sales, first[0], loaded, parsed_staged(spark, source_dir, "sales"), files)
