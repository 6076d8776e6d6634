"""Entity loads: source table -> CSV export -> gzip stage -> typed staging (STG) ->
temporary table with parent keys (TMP) -> target with surrogate keys and audit columns
(TGT).

Every layer is written as a new table version, so a load that fails (a bad value, a NULL
id, an over-long text, an unresolved sales store or product) leaves the previous target
readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starloom.operators.conform import project_columns
from starloom.operators.lookups import location_chain, lookup_dimension_keys, number_locations
from starloom.operators.merge import insert_all, merge_files, single_file
from starloom.retail import LOCATION_HIERARCHY
from starloom.sources.csv_export import export_csv
from starloom.sources.csv_load import load_csv
from starloom.sources.stage import stage_data_set
from starloom.specs import EntitySpec
from starloom.warehouse import Warehouse


def export_and_stage(wh: Warehouse, spec: EntitySpec, df: DataFrame) -> str:
    """Export ``df`` as the entity's CSV data set and land it in the stage; returns the
    staged folder. Every attempt has folders of its own, so a failed one never blocks the
    next and a later load never reads an earlier load's files."""
    attempt = uuid.uuid4().hex
    export_dir = f"{wh.root}/export/{attempt}/{spec.file_name}"
    stage_dir = f"{wh.root}/stage/{attempt}/{spec.file_name}"
    export_csv(df, spec, export_dir, count=False)
    stage_data_set(wh.spark, export_dir, stage_dir, spec.header)
    return stage_dir


def build_tmp(wh: Warehouse, spec: EntitySpec, stg: DataFrame) -> DataFrame:
    """STG rows with their parents' surrogate keys, looked up in the parent targets."""
    if not spec.parents:
        return project_columns(stg, spec.column_names)
    parents = {p.entity: wh.read("tgt", p.entity) for p in spec.parents}
    return lookup_dimension_keys(stg, spec, parents)


def load_entity(
    wh: Warehouse, spec: EntitySpec, staged_path: str, load_ts, mode: str = "rebuild"
) -> DataFrame:
    """Load the staged CSV of one entity into its target and return the target.

    ``mode="rebuild"`` recreates the target, so every row is new and keys run 1..n in the
    spec's key order; ``mode="incremental"`` merges into the existing target under the
    spec's merge rule.
    """
    stg = wh.replace("stg", spec.name, load_csv(wh.spark, staged_path, spec))
    tmp = wh.replace("tmp", spec.name, build_tmp(wh, spec, stg))
    if mode == "rebuild" or not wh.exists("tgt", spec.name):
        target = insert_all(tmp, spec, load_ts)
    elif mode == "incremental":
        target = merge_files(wh.read("tgt", spec.name), single_file(tmp, load_ts), spec).target
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return wh.replace("tgt", spec.name, target)


def load_from_source(wh: Warehouse, spec: EntitySpec, load_ts, mode: str = "rebuild") -> DataFrame:
    """Export the entity's source table, stage it and load it (see :func:`load_entity`)."""
    staged = export_and_stage(wh, spec, wh.source(spec))
    return load_entity(wh, spec, staged, load_ts, mode)


def derive_location_hierarchy(wh: Warehouse) -> DataFrame:
    """Write the per-sale location hierarchy source table from the source tables."""
    from starloom.retail import COUNTRY, REGION, SALES, STORE

    chain = location_chain(
        wh.source(SALES), wh.source(STORE), wh.source(REGION), wh.source(COUNTRY)
    )
    chain = wh.replace("tmp", "location_chain", chain)
    return wh.replace("src", "location_hierarchy", number_locations(chain).select(
        "location_id", "sales_id", "store_id", "region_id", "country_id"
    ))


def load_location_hierarchy(wh: Warehouse, load_ts, mode: str = "rebuild") -> DataFrame:
    """Export and stage the derived hierarchy (``location_id`` binds to ``id`` by
    position) and load it, resolving sales, store, region and country keys."""
    return load_from_source(wh, LOCATION_HIERARCHY, load_ts, mode)
