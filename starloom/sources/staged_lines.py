"""Files of the stage, given as one row per line: ``(file_name, line_no, line, staged_at)``.

A delivery is the lines sharing ``file_name`` and ``staged_at``; equal records are copies.
Each file name is read once, from its earliest delivery. Line 1 is the header; every other
line is one RFC 4180 record whose fields bind by position to the entity's columns. A file
with any bad line is rejected as a whole and loads nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.csvtext import (
    is_integer_text,
    is_money_text,
    parse_field,
    parse_time_text,
    split_csv_fields,
    unquote_field,
)
from starloom.retail import ENTITIES, SOURCE_ENTITIES
from starloom.specs import EntitySpec

ENTITY_PATTERN = r"^(.*)_data\.csv/"


def earliest_deliveries(staged: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery, copies removed, with ``entity``,
    ``deliveries`` and ``first_staged_at``. The per-file summary is one row per file
    name, joined back to the lines."""
    lines = staged.dropDuplicates(["file_name", "line_no", "staged_at"])
    files = lines.groupBy("file_name").agg(
        F.min("staged_at").alias("first_staged_at"),
        F.countDistinct("staged_at").alias("deliveries"),
    )
    return (
        lines.join(files, "file_name")
        .where(F.col("staged_at") == F.col("first_staged_at"))
        .withColumn("entity", F.regexp_extract("file_name", ENTITY_PATTERN, 1))
    )


def _unquoted(line: Column) -> Column:
    """All fields of a record, unquoted, computed once per line."""
    return F.transform(split_csv_fields(line), unquote_field)


def _by_entity(specs, value_of, default) -> Column:
    out = F.lit(default)
    for spec in specs:
        out = F.when(F.col("entity") == spec.name, F.lit(value_of(spec))).otherwise(out)
    return out


def _position_error(text: Column, i: int, specs) -> Column:
    """Why the field at position ``i`` fails for its entity's column, or NULL."""

    def meta(attr, default):
        return _by_entity(
            specs, lambda s: attr(s.columns[i]) if i < len(s.columns) else default, default
        )

    kind = meta(lambda c: c.kind, "none")
    width = meta(lambda c: c.width or 0, 0)
    is_id = meta(lambda c: c.name == "id", False)
    required = meta(lambda c: not c.nullable and c.name != "id", False)
    kinds = {c.kind for s in specs for c in s.columns[i:i + 1]}
    bad = F.lit(None).cast("string")
    if "int" in kinds:
        bad = F.when((kind == "int") & ~is_integer_text(text), F.lit("bad_number")).otherwise(bad)
    if "money" in kinds:
        bad = F.when((kind == "money") & ~is_money_text(text), F.lit("bad_number")).otherwise(bad)
    if "time" in kinds:
        bad = F.when((kind == "time") & parse_time_text(text).isNull(), F.lit("bad_time")).otherwise(bad)
    if "text" in kinds:
        bad = F.when((kind == "text") & (F.length(text) > width), F.lit("too_long")).otherwise(bad)
    missing = F.when(is_id, F.lit("missing_id")).when(required, F.lit("missing_required"))
    return F.when(text.isNull(), missing).otherwise(bad)


def check_deliveries(staged: DataFrame, specs=SOURCE_ENTITIES) -> DataFrame:
    """Every line of each file's earliest delivery, checked once: ``entity``,
    ``deliveries``, ``first_staged_at``, the unquoted ``fields`` and ``reason`` (NULL for
    the header and for good lines). The first failing check wins: the field count, then
    fields left to right. Manifest, quarantine and typed parsing all read this table."""
    lines = earliest_deliveries(staged).withColumn("fields", _unquoted(F.col("line")))
    width = max(len(s.columns) for s in specs)
    fields = F.col("fields")
    errors = [_position_error(F.get(fields, i), i, specs) for i in range(width)]
    n_cols = _by_entity(specs, lambda s: len(s.columns), -1)
    reason = (
        F.when(F.col("line_no") <= 1, F.lit(None).cast("string"))
        .when(n_cols < 0, F.lit("unknown_entity"))
        .when(F.size(fields) != n_cols, F.lit("field_count"))
        .otherwise(F.coalesce(*errors))
    )
    return lines.withColumn("reason", reason).select(
        "file_name", "line_no", "line", "staged_at", "entity", "deliveries", "first_staged_at",
        "fields", "reason",
    )


def checked_lines(staged: DataFrame, specs=SOURCE_ENTITIES) -> DataFrame:
    """Data lines of earliest deliveries with ``reason`` (NULL for a good line)."""
    return check_deliveries(staged, specs).where(F.col("line_no") > 1).drop("fields")


def manifest_of(checked: DataFrame) -> DataFrame:
    """One row per file name from checked deliveries: entity, deliveries,
    first_staged_at, data_lines, bad_lines and status ('accepted' or 'rejected')."""
    per_file = checked.groupBy("file_name").agg(
        F.first("entity").alias("entity"),
        F.first("deliveries").alias("deliveries"),
        F.first("first_staged_at").alias("first_staged_at"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"),
        F.count("reason").alias("bad_lines"),
    )
    return per_file.select(
        "file_name", "entity",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_staged_at",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.when(F.col("bad_lines") > 0, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
    )


def quarantine_of(checked: DataFrame) -> DataFrame:
    """Every bad data line with its reason."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_checked(checked: DataFrame, spec: EntitySpec, manifest: DataFrame) -> DataFrame:
    """Typed rows of the accepted files of one entity from checked deliveries:
    ``file_name, line_no``, the entity's columns by position, and ``first_staged_at``."""
    accepted = manifest.where(
        (F.col("status") == "accepted") & (F.col("entity") == spec.name)
    ).select("file_name")
    lines = checked.where((F.col("line_no") > 1) & (F.col("entity") == spec.name)).join(
        accepted, "file_name", "left_semi"
    )
    texts = [F.get(F.col("fields"), i) for i in range(len(spec.columns))]
    typed = [parse_field(t, c.kind).alias(c.name) for t, c in zip(texts, spec.columns)]
    return lines.select("file_name", "line_no", *typed, "first_staged_at")


def staged_file_manifest(staged: DataFrame) -> DataFrame:
    """One row per staged file name: entity, deliveries, first_staged_at, data_lines,
    bad_lines and status ('accepted' or 'rejected')."""
    return manifest_of(check_deliveries(staged))


def quarantine_staged_lines(staged: DataFrame) -> DataFrame:
    """Every bad data line of the earliest deliveries with its reason."""
    return quarantine_of(check_deliveries(staged))


def parse_staged(staged: DataFrame, spec: EntitySpec, manifest: DataFrame | None = None) -> DataFrame:
    """Typed rows of the accepted files of one entity: ``file_name, line_no`` and the
    entity's columns by position, plus ``first_staged_at``. Empty fields are NULL; quoted
    fields lose their quotes and doubled quotes become one."""
    checked = check_deliveries(staged)
    return parse_checked(checked, spec, manifest if manifest is not None else manifest_of(checked))


def entity_of(name: str) -> EntitySpec:
    return ENTITIES[name]
