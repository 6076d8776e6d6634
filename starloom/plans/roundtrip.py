"""Export then load back: which rows do not survive a CSV round trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import conform_types
from starloom.retail import ENTITIES
from starloom.sources.csv_export import export_csv
from starloom.sources.csv_load import read_csv_text
from starloom.warehouse import Warehouse


def roundtrip(wh: Warehouse, tables: dict[str, DataFrame], run: str) -> DataFrame:
    """Per table: data lines written, rows loaded back by position into the declared types,
    and input rows left without an equal loaded row (multisets, NULL equal to NULL)."""
    out = []
    for name, df in tables.items():
        spec = ENTITIES[name]
        path = f"{wh.root}/roundtrip/{run}/{spec.file_name}"
        rows_out = export_csv(df, spec, path)
        loaded = wh.replace(f"roundtrip_{run}", name, conform_types(read_csv_text(wh.spark, path, spec), spec))
        stats = loaded.agg(F.count(F.lit(1))).first()[0]
        changed = df.select(*spec.column_names).exceptAll(loaded.select(*spec.column_names)).count()
        out.append((name, rows_out, stats, changed))
    return wh.spark.createDataFrame(
        out, "table_name string, rows_out bigint, rows_in bigint, changed_rows bigint"
    )
