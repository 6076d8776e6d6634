"""Declarative specs for warehouse entities.

An entity spec lists the staging columns in file order, the parents whose surrogate keys
are looked up, and the rule used when merging into the target. The temporary (TMP) and
target (TGT) layouts are derived from it by one rule: TMP is the staging columns with
``<parent>_key`` inserted after each ``<parent>_id``; TGT is the surrogate key, the TMP
columns and the three audit columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column kinds and the Spark type each one is stored as.
KIND_TYPES = {
    "int": T.LongType(),
    "money": T.DecimalType(20, 2),
    "time": T.TimestampNTZType(),
    "text": T.StringType(),
    "key": T.LongType(),
    "flag": T.BooleanType(),
}

AUDIT_COLUMNS = ("active_flag", "created_at", "updated_at")


@dataclass(frozen=True)
class Column:
    """One typed column. ``width`` bounds text length in characters; ``nullable`` is
    False for NOT NULL columns (the primary key ``id`` is always NOT NULL)."""

    name: str
    kind: str
    width: int | None = None
    nullable: bool = True

    @property
    def spark_type(self) -> T.DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class Parent:
    """A lookup of a parent's surrogate key through ``fk`` = parent ``id``.

    ``on_missing`` says what happens to a child row that matches no parent target row:
    ``"drop"`` removes it silently, ``"fail"`` fails the whole load, ``"null"`` keeps the
    row once with a NULL key.
    """

    entity: str
    fk: str
    on_missing: str = "drop"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"


@dataclass(frozen=True)
class EntitySpec:
    """A warehouse entity: staging columns, parents, merge rule and key order.

    ``merge_rule`` is one of ``"dimension"`` (insert inactive, activate on match, keep
    timestamps), ``"refresh_audit"`` (insert active, reset both timestamps on match) or
    ``"keys_only"`` (insert active, refresh only the ``*_key`` columns on match).
    """

    name: str
    source_table: str
    columns: tuple[Column, ...]
    parents: tuple[Parent, ...] = ()
    merge_rule: str = "dimension"
    key_name: str | None = None
    key_order: tuple[str, ...] | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def key(self) -> str:
        return self.key_name or f"{self.name}_key"

    @property
    def file_name(self) -> str:
        return f"{self.name}_data.csv"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def header(self) -> str:
        return ",".join(c.upper() for c in self.column_names)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def staging_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.spark_type, c.nullable) for c in self.columns]
        )

    @property
    def tmp_columns(self) -> list[str]:
        out = []
        by_fk = {p.fk: p for p in self.parents}
        for c in self.column_names:
            out.append(c)
            if c in by_fk:
                out.append(by_fk[c].key)
        return out

    @property
    def key_columns(self) -> list[str]:
        return [p.key for p in self.parents]

    @property
    def target_columns(self) -> list[str]:
        return [self.key, *self.tmp_columns, *AUDIT_COLUMNS]

    @property
    def order(self) -> list[str]:
        """Columns that order rows for dense key numbering: id first, then the rest."""
        return list(self.key_order or self.tmp_columns)

    @property
    def target_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.LongType(), False)]
        by_fk = {p.fk: p for p in self.parents}
        for c in self.columns:
            fields.append(T.StructField(c.name, c.spark_type, c.nullable))
            if c.name in by_fk:
                fields.append(T.StructField(by_fk[c.name].key, T.LongType(), True))
        fields += [
            T.StructField("active_flag", T.BooleanType(), True),
            T.StructField("created_at", T.TimestampNTZType(), True),
            T.StructField("updated_at", T.TimestampNTZType(), True),
        ]
        return T.StructType(fields)
