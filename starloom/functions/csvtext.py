"""CSV text as column expressions: rendering export fields, splitting RFC 4180 records and
strict conversion of field text to typed values.

Everything here is a built-in Spark expression, so CSV rendering and parsing stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field per match: a quoted field (with doubled inner quotes) or an unquoted run
# without commas, each preceded by a comma. The record is matched with a comma put in front,
# so every match is at least one character long and an empty first field is kept. A closing
# quote must end the field; otherwise the text is kept as an unquoted field. Possessive repeats
# are matched in a loop, so the length of a field does not matter.
FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'

# Integers: optional minus and digits. Money: optional minus, 1 to 18 integer digits, and
# optionally a dot with 1 or 2 decimals. Times: y-M-d H:m:s with one- or two-digit fields,
# an optional fraction of a second and blanks around.
INTEGER_PATTERN = r"^-?[0-9]+$"
MONEY_PATTERN = r"^-?[0-9]{1,18}(\.[0-9]{1,2})?$"
TIME_PATTERN = (
    r"^\s*([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"(\.[0-9]+)?\s*$"
)
# The form in which exports write times; Spark converts it without taking the text apart.
EXPORTED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------- rendering
def render_field(col: Column | str, kind: str) -> Column:
    """Export text of one field; NULL renders as the empty string.

    Integers are plain digits, money has exactly two decimals, times are
    ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when the fraction is not zero, and text is
    written unchanged, quoted with doubled inner quotes when it holds a comma, a double
    quote or a line break.
    """
    c = _c(col)
    if kind in ("int", "key"):
        out = c.cast("bigint").cast("string")
    elif kind == "money":
        out = c.cast("decimal(20,2)").cast("string")
    elif kind == "time":
        # The cast involves no time zone; it drops closing zeros of the fraction.
        text = c.cast("timestamp_ntz").cast("string")
        out = F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
    elif kind == "text":
        out = F.when(
            c.rlike('[,"\r\n]'),
            F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"')),
        ).otherwise(c)
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return F.coalesce(out, F.lit(""))


def csv_line(columns) -> Column:
    """One CSV record for a row: the rendered fields of ``columns`` joined by commas.

    ``columns`` is a sequence of :class:`starloom.specs.Column`.
    """
    return F.concat_ws(",", *[render_field(c.name, c.kind) for c in columns])


# --------------------------------------------------------------------------- parsing
def split_csv_fields(line: Column | str) -> Column:
    """The raw fields of one RFC 4180 record, quotes still on, as ``array<string>``."""
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(FIELD_PATTERN), 1)


def unquote_field(raw: Column) -> Column:
    """Field text: a quoted field loses its quotes and doubled quotes become one; an empty
    unquoted field is NULL; anything else is kept exactly."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).when(
        quoted, inner
    ).otherwise(raw)


def is_integer_text(text: Column) -> Column:
    """True when text is an optional minus and digits that fit in 64 bits."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_money_text(text: Column) -> Column:
    return text.rlike(MONEY_PATTERN)


def parse_time_text(text: Column) -> Column:
    """``timestamp_ntz`` of y-M-d H:m:s text; NULL when malformed or not a real time."""
    parts = [F.regexp_extract(text, TIME_PATTERN, i) for i in range(1, 8)]
    y, mo, d, h, mi, s, frac = parts
    fraction = F.when(frac == "", F.lit("0")).otherwise(F.substring(frac, 2, 6))
    seconds = F.concat(s, F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    ok = text.rlike(TIME_PATTERN) & (s.cast("int") < 60)
    ts = F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), seconds
    )
    return F.when(text.rlike(EXPORTED_TIME_PATTERN), text.try_cast("timestamp_ntz")).otherwise(F.when(ok, ts))


def parse_field(text: Column, kind: str) -> Column:
    """Typed value of valid field text (NULL for NULL); invalid text gives NULL."""
    if kind in ("int", "key"):
        return F.when(is_integer_text(text), text.try_cast("bigint"))
    if kind == "money":
        return F.when(is_money_text(text), text.cast("decimal(20,2)"))
    if kind == "time":
        return parse_time_text(text)
    if kind == "text":
        return text
    raise ValueError(f"unknown column kind {kind!r}")


def field_error(text: Column, col) -> Column:
    """Why a field's text is unacceptable for column spec ``col``, or NULL when it is fine.

    Reasons: ``missing_id``, ``missing_required``, ``bad_number``, ``bad_time``,
    ``too_long``.
    """
    empty = text.isNull()
    if col.name == "id":
        missing = F.lit("missing_id")
    elif not col.nullable:
        missing = F.lit("missing_required")
    else:
        missing = None
    if col.kind in ("int", "key"):
        bad = F.when(~is_integer_text(text), F.lit("bad_number"))
    elif col.kind == "money":
        bad = F.when(~is_money_text(text), F.lit("bad_number"))
    elif col.kind == "time":
        bad = F.when(parse_time_text(text).isNull(), F.lit("bad_time"))
    else:
        bad = F.when(F.length(text) > F.lit(col.width or 256), F.lit("too_long"))
    if missing is not None:
        return F.when(empty, missing).otherwise(bad)
    return F.when(empty, F.lit(None).cast("string")).otherwise(bad)
