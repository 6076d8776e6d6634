"""Merge targets kept in ranges of ids, so that a batch rewrites only the ranges it touches.

A batch changes its target in two steps. First the merged rows of the touched ranges are saved
as a table of their own; the batch counts from the moment this table has committed. Then Spark's
dynamic partition overwrite copies the table over the target. If a copy stops half way, the next
run copies again and does not merge again. Ranges are replaced one after another, so read a
target between batches, not during one.

Small batches that follow each other closely, as those of a stream, would rewrite most ranges each
time if their ids are spread. Such batches save only the rows that they change. These rows wait:
they stand for all rows of the target with their ids (see ``current_rows``) until they have become
many, or the stream ends, and are copied into their ranges together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.specs import EntitySpec
from starloom.warehouse import Warehouse

RANGE = "id_range"
#: The ids that a target starts with are cut into this many ranges; later ids add ranges of the same width.
RANGES = 1000
#: Ranges are at least this wide, so that small tables are not cut into tiny files.
LEAST_WIDTH = 100_000
#: Changed rows wait until they are more than this share of the target, and more than this many.
WAITING_SHARE, LEAST_WAITING = 0.05, 100_000


def create_target(wh: Warehouse, spec: EntitySpec, rows: DataFrame, table: str | None = None) -> None:
    """Write ``rows`` as the merge target ``table``, once. A target exists when its ranges are recorded."""
    table = table or spec.name
    if wh.entries(f"ranges_{table}"):
        return
    low, high, top = rows.agg(F.min("id"), F.max("id"), F.max(spec.key)).first()
    width = LEAST_WIDTH if low is None else max((high - low) // RANGES + 1, LEAST_WIDTH)
    # A partitioned write of no rows would leave no file that holds the columns.
    wh.replace("tgt", table, _in_ranges(rows, spec, width), partition_by=RANGE if top else None)
    wh.record(f"ranges_{table}", "start", {"width": width, "top_key": top or 0})


def _range_of(width: int):
    return F.coalesce(F.expr(f"id div {width}"), F.lit(-1)).cast("bigint")


def _in_ranges(rows: DataFrame, spec: EntitySpec, width: int) -> DataFrame:
    """``rows`` in their declared types with their range, brought together by range; adaptive
    execution splits large ranges."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.target_schema])
    return typed.withColumn(RANGE, _range_of(width)).hint("rebalance", RANGE)


def touched_part(wh: Warehouse, table: str, ids: DataFrame) -> DataFrame:
    """The target's rows in every range that holds one of ``ids`` (column ``id``)."""
    width = wh.entries(f"ranges_{table}")["start"]["width"]
    ranges = [r[0] for r in ids.select(_range_of(width)).distinct().collect()]  # one number a range
    return current_rows(wh, table).where(F.col(RANGE).isin(ranges))


def waiting_rows(wh: Warehouse, table: str) -> DataFrame | None:
    """The changed rows that are not copied into the target's ranges yet, if there are any."""
    last = _saved(wh, table)[-1:]
    if not last or not last[0].get("waiting"):
        return None
    width = wh.entries(f"ranges_{table}")["start"]["width"]
    return merged_rows(wh, table, last[0]["version"]).withColumn(RANGE, _range_of(width))


def current_rows(wh: Warehouse, table: str) -> DataFrame:
    """The target as its last batch left it, with changed rows that still wait."""
    target, waiting = wh.read("tgt", table), waiting_rows(wh, table)
    if waiting is None:
        return target
    return target.join(waiting.select("id").distinct(), "id", "left_anti").unionByName(waiting)


def top_key(wh: Warehouse, table: str) -> int:
    """The largest key of the target, from the records of its start and its batches."""
    records = [*wh.entries(f"ranges_{table}").values(), *wh.entries(f"copied_{table}").values()]
    return max(r["top_key"] for r in records)


def _saved(wh: Warehouse, table: str) -> list[dict]:
    saved = set(wh.versions("merged", table))
    out = [e for e in wh.entries(f"batches_{table}").values() if e["version"] in saved]
    return sorted(out, key=lambda e: e["version"])


def committed_batches(wh: Warehouse, table: str) -> list[dict]:
    """Ledger entries of the committed batches of ``table``, oldest first."""
    return [e for e in _saved(wh, table) if not e.get("only_copies")]


def next_batch(wh: Warehouse, table: str) -> int:
    return wh.next_version("merged", table, ledger=f"batches_{table}")


def merged_rows(wh: Warehouse, table: str, version: int) -> DataFrame:
    """Every row of the ranges that a batch touched, as the batch left them; of a batch whose rows
    wait, the rows with the ids that it or waiting batches before it touched."""
    if wh.entries(f"batches_{table}")[f"v{version:06d}"].get("waiting"):
        return wh.read_version("merged", table, version)
    path = f"{wh.table_dir('merged', table)}/v{version:06d}"
    return wh.spark.read.schema(wh.read("tgt", table).schema).parquet(path)


def save_batch(wh: Warehouse, spec: EntitySpec, table: str, version: int, merged: DataFrame, **facts) -> DataFrame:
    """Commit ``merged``, the new rows of whole ranges, as batch ``version`` with ``facts`` in its
    record, and bring the target up to date. Returns the target."""
    width = wh.entries(f"ranges_{table}")["start"]["width"]
    wh.record(f"batches_{table}", f"v{version:06d}", {"version": version, **facts})
    wh.replace("merged", table, _in_ranges(merged, spec, width), version=version, partition_by=RANGE)
    return finish_batches(wh, spec, table)


def save_waiting(
    wh: Warehouse, spec: EntitySpec, table: str, version: int, changed: DataFrame, ids: DataFrame, **facts
) -> DataFrame:
    """Commit ``changed``, all rows that the target now has with ``ids``, as batch ``version``; they
    wait together with the rows of earlier batches. Returns the target."""
    waiting = waiting_rows(wh, table)
    changed = changed.select(*spec.target_columns)
    if waiting is not None:
        changed = changed.unionByName(waiting.join(ids, "id", "left_anti").select(*spec.target_columns))
    width = wh.entries(f"ranges_{table}")["start"]["width"]
    wh.record(f"batches_{table}", f"v{version:06d}", {"version": version, "waiting": True, **facts})
    saved = wh.replace("merged", table, _in_ranges(changed, spec, width).drop(RANGE), version=version)
    target = finish_batches(wh, spec, table)
    if saved.count() > max(WAITING_SHARE * top_key(wh, table), LEAST_WAITING):
        return copy_waiting(wh, spec, table)
    return target


def copy_waiting(wh: Warehouse, spec: EntitySpec, table: str) -> DataFrame:
    """Bring the rows that wait into the target's ranges. Returns the target."""
    finish_batches(wh, spec, table)
    waiting = waiting_rows(wh, table)
    if waiting is not None:
        save_batch(wh, spec, table, next_batch(wh, table), touched_part(wh, table, waiting), only_copies=True)
    return wh.read("tgt", table).select(*spec.target_columns)


def finish_batches(wh: Warehouse, spec: EntitySpec, table: str) -> DataFrame:
    """Copy the ranges of every committed batch that the target does not have yet, except rows that
    wait. Returns the target."""
    copied = wh.entries(f"copied_{table}")
    for batch in _saved(wh, table):
        name = f"v{batch['version']:06d}"
        if name not in copied:
            rows = merged_rows(wh, table, batch["version"])
            if not batch.get("waiting"):
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(
                    wh.current_path("tgt", table))
            wh.record(f"copied_{table}", name, {"top_key": rows.agg(F.max(spec.key)).first()[0] or 0})
    return current_rows(wh, table).select(*spec.target_columns)
