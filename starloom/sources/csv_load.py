"""Typed loads of staged CSV files, binding columns by position."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.operators.conform import conform_types, require_not_null
from starloom.specs import EntitySpec

log = logging.getLogger(__name__)


def read_csv_text(spark: SparkSession, path: str, spec: EntitySpec, skip_rows: int = 1) -> DataFrame:
    """The staged files as text columns named after the spec, bound by position.

    RFC 4180 quoting (doubled quotes), quoted line breaks allowed, empty fields NULL,
    blanks kept; a record with the wrong number of fields fails the read.
    """
    if skip_rows not in (0, 1):
        raise ValueError("skip_rows must be 0 or 1")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return (
        spark.read.schema(schema)
        .option("header", skip_rows == 1)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_csv(
    spark: SparkSession, path: str, spec: EntitySpec, skip_rows: int = 1, on_error: str = "raise"
) -> DataFrame:
    """Typed staging rows of the CSV files at ``path``.

    Values are converted strictly (see :func:`conform_types`) and NOT NULL columns are
    enforced. The checks run when the rows are materialized. With ``on_error="skip"`` the
    load is validated eagerly; a failure is logged and an empty frame returned.
    """
    typed = require_not_null(
        conform_types(read_csv_text(spark, path, spec, skip_rows), spec), spec.not_null,
        f"{spec.name}.",
    )
    if on_error == "raise":
        return typed
    if on_error != "skip":
        raise ValueError(f"unknown on_error {on_error!r}")
    try:
        typed.write.format("noop").mode("overwrite").save()
    except Exception as exc:  # the load is rejected as a whole
        log.error("load of %s failed: %s", path, exc)
        return spark.createDataFrame([], spec.staging_schema)
    return typed
