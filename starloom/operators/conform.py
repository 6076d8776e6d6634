"""Column projection, strict type conformance, defaults and NOT NULL checks.

The checks are lazy ``raise_error`` expressions: a violating row fails the job that
materializes it, which is how a load is rejected before its table is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.csvtext import is_integer_text, is_money_text, parse_time_text
from starloom.functions.dates import load_timestamp
from starloom.specs import EntitySpec


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Copy the listed columns, in order, with no filter or de-duplication."""
    return df.select(*columns)


def _fail(msg: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(msg), F.coalesce(value.cast("string"), F.lit("NULL"))))


def conform_types(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Convert text columns (such as freshly read CSV fields) to the spec's types.

    Integers accept an optional minus and digits within 64 bits, money 1 to 18 integer
    digits and up to two decimals, times y-M-d H:m:s with one-digit fields and padding.
    Text longer than its width fails, counting characters. Columns that already have
    their type are only width-checked.
    """
    out = []
    for c in spec.columns:
        v = F.col(c.name)
        src_type = df.schema[c.name].dataType.simpleString()
        if c.kind == "text":
            conv = v
        elif src_type != "string":
            conv = v.cast(c.spark_type)
        elif c.kind == "int":
            conv = F.when(v.isNull(), F.lit(None).cast("bigint")).when(
                is_integer_text(v), v.try_cast("bigint")
            ).otherwise(_fail(f"{spec.name}.{c.name}: not an integer: ", v))
        elif c.kind == "money":
            conv = F.when(v.isNull(), F.lit(None).cast("decimal(20,2)")).when(
                is_money_text(v), v.cast("decimal(20,2)")
            ).otherwise(_fail(f"{spec.name}.{c.name}: not an amount: ", v))
        elif c.kind == "time":
            # Named once, so that each text is parsed once.
            conv = F.coalesce(
                parse_time_text(v), F.when(v.isNotNull(), _fail(f"{spec.name}.{c.name}: not a time: ", v))
            )
        else:
            conv = v.cast(c.spark_type)
        if c.width is not None:
            conv = F.when(
                F.length(conv) > F.lit(c.width),
                _fail(f"{spec.name}.{c.name}: longer than {c.width} characters: ", F.col("id")),
            ).otherwise(conv)
        out.append(conv.alias(c.name))
    return df.select(*out)


def require_not_null(df: DataFrame, columns, what: str = "") -> DataFrame:
    """Fail on a NULL in any of ``columns`` (NOT NULL and primary-key columns)."""
    checked = {
        c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{what}{c} is NULL"))).otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked) if checked else df


def require_widths(df: DataFrame, widths: dict[str, int], what: str = "") -> DataFrame:
    """Fail on a text longer than its column's width, counting characters."""
    checked = {
        c: F.when(F.length(c) > width, F.raise_error(F.lit(f"{what}{c} is longer than {width} characters"))).otherwise(F.col(c))
        for c, width in widths.items()
    }
    return df.withColumns(checked) if checked else df


def audit_defaults(load_ts, active: bool = True) -> dict[str, Column]:
    """What the audit columns hold where an insert does not name them: ``active_flag`` TRUE
    unless ``active`` says otherwise, and both timestamps the load time."""
    ts = load_ts if isinstance(load_ts, Column) else load_timestamp(load_ts)
    return {"active_flag": F.lit(active), "created_at": ts, "updated_at": ts}
