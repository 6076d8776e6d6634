"""Landing CSV data sets in the stage as gzip files.

Exports are copied as text: no field is read, so a staged line is the exported line, byte for
byte. Every staged part file starts with the header, so a reader that skips one header per file
gets exactly the export's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.csv_export import count_csv_records


def _count_files(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(1 for st in fs.listStatus(p) if st.getPath().getName().startswith("part-"))


def stage_data_set(spark: SparkSession, src: str, dst: str, header: str) -> None:
    """Land one export as gzip files, one for each exported part file.

    A part file, which has a bounded size, is read as one text, so line breaks inside quoted text
    stay where they are. It is written as it is, the header included; only the final line break is
    taken off, as the writer adds it. A file that does not start with ``header`` fails the copy."""
    files = spark.read.text(src, wholetext=True)
    text = F.when(F.col("value").startswith(header + "\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.raise_error(F.lit(f"an exported file under {src} does not start with its header")))
    files.select(text.alias("value")).write.mode("errorifexists").option("maxRecordsPerFile", 1).text(dst, compression="gzip")


def stage_files(spark: SparkSession, export_dir: str, stage_dir: str, specs) -> DataFrame:
    """Land each ``<entity>_data.csv`` export of ``export_dir`` under
    ``<stage_dir>/<entity>_data.csv/``; returns ``(table_name, stage_path, file_count,
    row_count)``."""
    rows = []
    for spec in specs:
        src = f"{export_dir.rstrip('/')}/{spec.file_name}"
        dst = f"{stage_dir.rstrip('/')}/{spec.file_name}"
        stage_data_set(spark, src, dst, spec.header)
        rows.append((spec.name, f"{spec.file_name}/", _count_files(spark, dst),
                     count_csv_records(spark, dst, spec)))
    return spark.createDataFrame(
        rows, "table_name string, stage_path string, file_count bigint, row_count bigint"
    )
