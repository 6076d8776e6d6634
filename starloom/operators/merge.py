"""Merges into dimension and transaction targets, set-based.

A merge source is a stack of files applied in order (``_seq``), each with its own load
time (``_ts``). Applying them one by one would rescan the target once per file; instead the
result of the sequential application is derived in one pass:

* a file is skipped when two of its rows share an id already in the target before it; the
  only cross-file dependency is an id that is new to the target but written by an earlier
  applied file, so the skip decisions are resolved from a small table of file pairs;
* for each id, the first applied file that holds it inserts all of its rows there, and
  every later applied file overwrites all target rows with that id;
* the target's new rows come from one left join with one row per updated id (small next to the
  target, so adaptive execution can broadcast it), plus the keyed inserts.

Merge rules (``EntitySpec.merge_rule``):

============== ================ ============================================
rule           insert           on match
============== ================ ============================================
dimension      inactive         all columns replaced, activated, times kept
refresh_audit  active           all columns replaced, both times = load time
keys_only      active           only the ``*_key`` columns replaced
============== ================ ============================================

Key policies: ``stable`` keeps matched keys and numbers inserts from the target's maximum
+ 1 in file order, then the spec's key order; ``reassign`` numbers each applied file's rows
1, 2, 3 ... and gives matched rows the number of their file row, as a sequence restarting
at one per load would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import load_timestamp
from starloom.operators.keys import assign_surrogate_keys
from starloom.specs import AUDIT_COLUMNS, EntitySpec

SEQ, TS = "_seq", "_ts"
_NUM, _UPD, _TCNT, _FIRST = "_merge_num", "_merge_upd", "_merge_tcnt", "_merge_first"


@dataclass
class MergeResult:
    """The merged target (not yet written) and one report row per file:
    ``_seq, status ('applied' or 'skipped'), inserted, updated``."""

    target: DataFrame
    report: DataFrame
    skipped: list[int]


def insert_flag(spec: EntitySpec) -> bool:
    return spec.merge_rule != "dimension"


def insert_all(tmp: DataFrame, spec: EntitySpec, load_ts, start: int = 1) -> DataFrame:
    """A rebuilt target: every TMP row inserted, keys dense in the spec's key order."""
    ts = load_ts if isinstance(load_ts, Column) else load_timestamp(load_ts)
    keyed = assign_surrogate_keys(tmp.select(*spec.tmp_columns), spec.key, spec.order, start=start)
    return keyed.select(
        spec.key, *spec.tmp_columns,
        F.lit(insert_flag(spec)).alias("active_flag"),
        ts.alias("created_at"), ts.alias("updated_at"),
    )


def _file_facts(target: DataFrame, rows: DataFrame, key: str, fail_flag: str | None, top_key: int | None):
    """One small collect: files that must be skipped outright, pairs (file, earlier file)
    where the file conflicts if the earlier one applies, and the target's largest key
    (read from the target unless given).

    A file conflicts when two of its rows share an id present in the target just before
    it: either the id is in the target already (skipped outright) or an earlier file
    holds it (skipped if that earlier file applies)."""
    dup = (
        rows.groupBy(SEQ, "id").agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") >= 2) & F.col("id").isNotNull()).select(SEQ, "id")
    )
    in_target = target.select("id").join(dup.select("id").distinct(), "id", "left_semi").distinct()
    definite = dup.join(in_target, "id", "left_semi").select(SEQ, F.lit(-1).alias("_other"))
    pending = dup.join(in_target, "id", "left_anti")
    edges = (
        rows.select(F.col(SEQ).alias("_other"), "id").join(pending, "id")
        .where(F.col("_other") < F.col(SEQ)).select(SEQ, "_other")
    )
    facts = definite.unionByName(edges)
    if fail_flag:
        facts = facts.unionByName(rows.where(F.col(fail_flag)).select(SEQ, F.lit(-1).alias("_other")))
    facts = facts.distinct()
    if top_key is None:
        facts = facts.unionByName(target.agg(F.max(key).alias("_other")).select(F.lit(-2).alias(SEQ), "_other"))
    out = facts.collect()
    if top_key is None:
        top_key = next((r["_other"] for r in out if r[SEQ] == -2), None) or 0
    definite_set = {r[SEQ] for r in out if r[SEQ] >= 0 and r["_other"] == -1}
    depends: dict[int, set[int]] = {}
    for r in out:
        if r[SEQ] >= 0 and r["_other"] >= 0:
            depends.setdefault(r[SEQ], set()).add(r["_other"])
    return definite_set, depends, top_key


def resolve_skipped(definite, depends, already_skipped=()) -> list[int]:
    """Skip decisions in file order: a file is skipped when it must be, or when an earlier
    file that shares one of its repeated ids is applied."""
    skipped = set(already_skipped)
    for seq in sorted(set(depends) | set(definite)):
        if seq in skipped:
            continue
        if seq in definite or any(g not in skipped for g in depends.get(seq, ())):
            skipped.add(seq)
    return sorted(skipped)


def merge_files(
    target: DataFrame,
    rows: DataFrame,
    spec: EntitySpec,
    *,
    key_policy: str = "stable",
    skipped=(),
    fail_flag: str | None = None,
    top_key: int | None = None,
) -> MergeResult:
    """Apply file rows (TMP columns plus ``_seq`` and ``_ts``) to ``target``.

    ``skipped`` lists files already known to change nothing; ``fail_flag`` names a boolean
    column of ``rows`` marking rows that make their whole file change nothing (such as a
    failed lookup). Id conflicts are resolved here. Pass materialized inputs: the keys of
    repeated identical rows come from their scan order.

    ``target`` may be part of a table, if it has all rows there with the ids of ``rows``;
    ``top_key`` is then the largest key of the whole table.
    """
    tmp_cols = spec.tmp_columns
    target = target.select(*spec.target_columns)
    extra = [fail_flag] if fail_flag else []
    rows = rows.select(SEQ, TS, *tmp_cols, *extra)
    definite, depends, top = _file_facts(target, rows, spec.key, fail_flag, top_key)
    skipped = resolve_skipped(definite, depends, skipped)
    rows = rows.select(SEQ, TS, *tmp_cols)
    applied = rows.where(~F.col(SEQ).isin(skipped)) if skipped else rows

    applied_ids = applied.select("id").distinct()
    tcount = (
        target.select("id").join(applied_ids, "id", "left_semi")
        .groupBy("id").agg(F.count(F.lit(1)).alias(_TCNT))
    )
    first = applied.groupBy("id").agg(F.min(SEQ).alias(_FIRST))
    if key_policy == "reassign":
        applied = assign_surrogate_keys(applied, _NUM, spec.order, partition_by=[SEQ])
    elif key_policy == "stable":
        applied = applied.withColumn(_NUM, F.lit(None).cast("bigint"))
    else:
        raise ValueError(f"unknown key policy {key_policy!r}")
    # The tagged file rows are read by the key numbering, the updates and the report, so
    # they are checkpointed once (to spark.checkpoint.dir) instead of being recomputed.
    tagged = (
        applied.join(first, "id", "left").join(tcount, "id", "left")
        .withColumn("_is_insert", F.col(_TCNT).isNull() & (F.col(SEQ) == F.col(_FIRST)))
        .checkpoint()
    )
    inserts = tagged.where("_is_insert")
    updates = tagged.where(~F.col("_is_insert"))

    if key_policy == "stable":
        keyed = assign_surrogate_keys(
            inserts.select(SEQ, TS, *tmp_cols), spec.key, [SEQ, *spec.order], start=top + 1
        )
    else:
        keyed = inserts.select(F.col(_NUM).alias(spec.key), SEQ, TS, *tmp_cols)
    flag = insert_flag(spec)
    new_rows = keyed.select(
        spec.key, *tmp_cols, F.lit(flag).alias("active_flag"),
        F.col(TS).alias("created_at"), F.col(TS).alias("updated_at"),
    )

    carried = [c for c in tmp_cols if c != "id"]
    last = updates.groupBy("id").agg(
        F.max_by(F.struct(*carried, TS, _NUM), SEQ).alias(_UPD)
    )
    base = target.unionByName(new_rows)
    merged = base.join(last, "id", "left")
    hit = F.col(_UPD).isNotNull()
    u = F.col(_UPD)
    out = []
    for c in spec.target_columns:
        if c == spec.key:
            v = F.when(hit, u[_NUM]).otherwise(F.col(c)) if key_policy == "reassign" else F.col(c)
        elif c == "id":
            v = F.col(c)
        elif c in carried:
            replace = spec.merge_rule != "keys_only" or c in spec.key_columns
            v = F.when(hit, u[c]).otherwise(F.col(c)) if replace else F.col(c)
        elif c == "active_flag":
            v = F.when(hit, F.lit(True)).otherwise(F.col(c))
        elif c in ("created_at", "updated_at") and spec.merge_rule == "refresh_audit":
            v = F.when(hit, u[TS]).otherwise(F.col(c))
        else:
            v = F.col(c)
        out.append(v.alias(c))
    new_target = merged.select(*out)

    inserted = inserts.groupBy(SEQ).agg(F.count(F.lit(1)).alias("inserted"))
    ins_per_id = inserts.groupBy("id").agg(F.count(F.lit(1)).alias("_ins"))
    updated = (
        updates.join(ins_per_id, "id", "left")
        .groupBy(SEQ).agg(F.sum(F.coalesce(F.col(_TCNT), F.col("_ins"))).alias("updated"))
    )
    files = rows.select(SEQ).distinct()
    report = (
        files.join(inserted, SEQ, "left").join(updated, SEQ, "left")
        .select(
            SEQ,
            F.when(F.col(SEQ).isin(skipped), F.lit("skipped")).otherwise(F.lit("applied")).alias("status")
            if skipped else F.lit("applied").alias("status"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
        )
    )
    return MergeResult(new_target, report, skipped)


def single_file(source: DataFrame, load_ts) -> DataFrame:
    ts = load_ts if isinstance(load_ts, Column) else load_timestamp(load_ts)
    return source.withColumns({SEQ: F.lit(0), TS: ts})


def merge_dimension(target, source, spec, load_ts, key_policy="stable") -> DataFrame:
    """One load into a dimension: insert new ids inactive, overwrite and activate matched
    rows, keep their key and timestamps; target rows missing from the source stay."""
    return merge_files(target, single_file(source, load_ts), spec, key_policy=key_policy).target


def merge_refresh_audit(target, source, spec, load_ts, key_policy="stable") -> DataFrame:
    """One load with the customer rule: inserts are active and a match resets both
    timestamps to the load time."""
    assert spec.merge_rule == "refresh_audit"
    return merge_files(target, single_file(source, load_ts), spec, key_policy=key_policy).target


def merge_keys_only(target, source, spec, load_ts, key_policy="stable") -> DataFrame:
    """One load with the hierarchy rule: inserts are active and a match refreshes only the
    ``*_key`` columns, leaving the ``*_id`` columns as they were."""
    assert spec.merge_rule == "keys_only"
    return merge_files(target, single_file(source, load_ts), spec, key_policy=key_policy).target


__all__ = [
    "AUDIT_COLUMNS", "MergeResult", "insert_all", "merge_dimension", "merge_files",
    "merge_keys_only", "merge_refresh_audit", "single_file",
]
