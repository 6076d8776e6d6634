"""Incremental loads: accepted staged files merged into existing targets.

Files of an entity apply in order of first arrival, then file name, each with its first
arrival as load time. Every parent key is looked up in the parent's target after the
parent's own incremental load. All pending files of an entity are merged in one set-based
pass (:func:`starloom.operators.merge.merge_files`), which equals applying them one by one.

Only the ranges of ids that a batch touches are read and rewritten
(:mod:`starloom.plans.merge_targets`). Progress is kept in the warehouse ledger: before a batch
is saved, its files are recorded under its number; they count as applied only once the batch
has committed. A restart therefore never applies a file twice and never loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import lookup_parent_key
from starloom.operators.merge import SEQ, TS, merge_files
from starloom.plans.merge_targets import (
    committed_batches, copy_waiting, create_target, finish_batches, next_batch, save_batch, save_waiting, top_key,
    touched_part,
)
from starloom.retail import ENTITIES
from starloom.specs import EntitySpec
from starloom.warehouse import Warehouse

INCREMENTAL_ORDER = ("country", "region", "store", "category", "subcategory", "product", "customer", "sales")
REPORT_SCHEMA = (
    "file_name string, entity string, status string, inserted bigint, updated bigint, dropped bigint"
)


def applied_files(wh: Warehouse, table: str) -> set[str]:
    """File names whose batch has committed into ``table``."""
    return {f for batch in committed_batches(wh, table) for f in batch["files"]}


def resolve_file_rows(wh: Warehouse, spec: EntitySpec, rows: DataFrame) -> DataFrame:
    """File rows with their parents' keys, plus ``_dropped`` (a drop-parent did not
    resolve; the row is counted, not merged) and ``_unresolved`` (a required parent did
    not resolve; the whole file is skipped)."""
    out = rows
    dropped = F.lit(False)
    unresolved = F.lit(False)
    for p in spec.parents:
        out = lookup_parent_key(out, wh.read("tgt", p.entity), p, how="left", strict=False)
        if p.on_missing == "drop":
            dropped = dropped | F.col(p.key).isNull()
        elif p.on_missing == "fail":
            unresolved = unresolved | F.col(p.key).isNull()
    return out.withColumns({"_dropped": dropped, "_unresolved": unresolved})


def apply_staged_files(
    wh: Warehouse,
    spec: EntitySpec,
    parsed: DataFrame,
    files: list[tuple[str, object]],
    *,
    table: str | None = None,
    key_policy: str = "stable",
    keep_replaced: bool = False,
    wait: bool = False,
) -> DataFrame:
    """Merge the rows of ``files`` (``(file_name, first_staged_at)``, accepted files of
    the entity) into target ``table`` of ``wh``; files already applied are left out.
    ``keep_replaced`` saves the target's earlier rows with the files' ids as ``replaced``.
    ``wait`` writes only the rows that change, for batches that follow each other closely; they
    are copied into the target's ranges later. Returns the target after the merge."""
    table = table or spec.name
    target = (finish_batches if wait else copy_waiting)(wh, spec, table)
    done = applied_files(wh, table)
    pending = sorted((f for f in files if f[0] not in done), key=lambda f: (f[1], f[0]))
    if not pending:
        return target
    spark = wh.spark
    order = spark.createDataFrame(
        [(name, i, ts) for i, (name, ts) in enumerate(pending)],
        f"file_name string, {SEQ} int, {TS} timestamp_ntz",
    )
    rows = parsed.join(F.broadcast(order), "file_name").select(
        "file_name", SEQ, TS, *spec.column_names
    )
    resolved = resolve_file_rows(wh, spec, rows)
    version = next_batch(wh, table)
    stage_version = wh.next_version("tmp", f"{table}_files")
    stage = wh.replace("tmp", f"{table}_files", resolved.select(
        "file_name", SEQ, TS, *spec.tmp_columns, "_dropped", "_unresolved"
    ), version=stage_version)
    merge_rows = stage.where(~F.col("_dropped"))
    ids = merge_rows.select("id").distinct()
    part = target if wait else touched_part(wh, table, merge_rows)
    replaced_version = wh.next_version("replaced", table)
    if keep_replaced or wait:
        replaced = wh.replace("replaced", table, part.join(ids, "id", "left_semi"), version=replaced_version)
        part = replaced if wait else part  # the merge reads it several times
    result = merge_files(part, merge_rows, spec, key_policy=key_policy, fail_flag="_unresolved",
                         top_key=top_key(wh, table))

    dropped = stage.where("_dropped").groupBy(SEQ).agg(F.count(F.lit(1)).alias("_ndropped"))
    report = (
        order.join(result.report, SEQ, "left").join(dropped, SEQ, "left")
        .select(
            "file_name", F.lit(spec.name).alias("entity"),
            F.coalesce("status", F.lit("applied")).alias("status"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
            F.when(F.col("status") == "skipped", F.lit(0))
            .otherwise(F.coalesce("_ndropped", F.lit(0))).cast("bigint").alias("dropped"),
        )
    )
    wh.replace("report", f"{table}_v{version:06d}", report)
    facts = {"files": [f[0] for f in pending], "stage_version": stage_version, "replaced_version": replaced_version}
    if wait:
        return save_waiting(wh, spec, table, version, result.target, ids, **facts)
    return save_batch(wh, spec, table, version, result.target, **facts)


def change_report(wh: Warehouse, table: str) -> DataFrame:
    """Per-file outcome of every committed batch of ``table``."""
    parts = [wh.read("report", f"{table}_v{batch['version']:06d}") for batch in committed_batches(wh, table)]
    if not parts:
        return wh.spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def init_target(base: Warehouse, inc: Warehouse, entity: str, table: str | None = None) -> None:
    """Start the incremental target from the rebuilt target, once."""
    create_target(inc, ENTITIES[entity], base.read("tgt", entity), table)
