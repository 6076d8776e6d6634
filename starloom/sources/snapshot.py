"""Seeding the source database and taking independent snapshots of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import require_not_null, require_widths
from starloom.specs import EntitySpec
from starloom.warehouse import Warehouse


def violations(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rows breaking NOT NULL or a text width (widths count characters)."""
    bad = F.lit(False)
    for c in spec.columns:
        if not c.nullable:
            bad = bad | F.col(c.name).isNull()
        if c.width is not None:
            bad = bad | (F.length(c.name) > F.lit(c.width))
    return df.where(bad)


def append_rows(
    wh: Warehouse, layer: str, name: str, df: DataFrame, label: str, *,
    not_null=(), widths: dict[str, int] | None = None, defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Insert rows into an existing table, by column name, and return the table.

    Columns that ``df`` omits take their value in ``defaults``, or NULL; columns it names keep
    their values, NULLs included. One NULL in a column of ``not_null`` or one text longer than
    its width refuses the whole insert, which then leaves the table as it was. Earlier files
    of the table stay as they are, and an insert repeated under its ``label`` adds nothing.
    """
    schema = wh.read(layer, name).schema
    unknown = set(df.columns) - set(schema.names)
    if unknown:
        raise ValueError(f"{layer}/{name} has no column {', '.join(sorted(unknown))}")
    defaults = defaults or {}
    rows = df.select(*[
        (F.col(f.name) if f.name in df.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in schema
    ])
    rows = require_widths(require_not_null(rows, not_null, f"{name}."), widths or {}, f"{name}.")
    return wh.append(layer, name, rows, label)


def seed_source_database(wh: Warehouse, tables: dict[str, DataFrame], specs) -> DataFrame:
    """Create the source tables with their declared columns and insert every row.

    All tables are checked before any is written: one NULL in a NOT NULL column or one
    over-long text fails the whole job and writes nothing. Returns
    ``(table_name, row_count)``.
    """
    typed = {}
    for spec in specs:
        df = tables[spec.name]
        typed[spec.name] = df.select(
            *[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns]
        )
    checks = None
    for spec in specs:
        one = violations(typed[spec.name], spec).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "table_name", F.lit(spec.name)
        )
        checks = one if checks is None else checks.unionByName(one)
    bad = [r["table_name"] for r in checks.where("n > 0").collect()]
    if bad:
        raise ValueError(f"source rows violate NOT NULL or text widths in: {', '.join(bad)}")
    rows = []
    for spec in specs:
        written = wh.replace("src", spec.source_table, typed[spec.name])
        rows.append((spec.name, written.count()))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def clone_tables(
    wh: Warehouse, tables: dict[str, DataFrame], snapshot: str, count: bool = True
) -> DataFrame | None:
    """Copy each table into snapshot ``snapshot`` (a new version replaces the earlier
    copy); later changes to the sources leave the copy as it was. Returns
    ``(table_name, row_count)`` of the copies, or nothing with ``count=False``."""
    rows = []
    for name, df in tables.items():
        copy = wh.replace(snapshot, name, df)
        if count:
            rows.append((name, copy.count()))
    if not count:
        return None
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")
