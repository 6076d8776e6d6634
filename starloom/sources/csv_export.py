"""CSV export of warehouse tables.

Each table becomes one CSV data set ``<entity>_data.csv/``: part files that each start with
the upper-case header, followed by one line per row. Fields are rendered by built-in
expressions (see :mod:`starloom.functions.csvtext`); the one step that needs per-partition
logic, putting the header at the top of every part file, passes the rendered lines through
unchanged in Arrow batches.

Records may hold line breaks, so readers take a part file whole. Part files therefore have a
bounded size, however many rows one task exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.functions.csvtext import csv_line
from starloom.specs import EntitySpec

#: Characters that a part file may hold, and the room that a number or time takes at most.
PART_CHARACTERS = 64_000_000
NUMBER_WIDTH = 26

LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), False)])


def csv_lines(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """The export's data lines (no header) of a table, one ``line`` per row."""
    return df.select(csv_line(spec.columns).alias("line"))


def csv_text(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """The exported file as text lines: the header once, then one line per row."""
    header = df.sparkSession.createDataFrame([(spec.header,)], LINE_SCHEMA)
    return header.unionByName(csv_lines(df, spec))


def records_per_part(spec: EntitySpec) -> int:
    """How many records of declared widths surely fit into one part file."""
    longest = sum((c.width or NUMBER_WIDTH) + 1 for c in spec.columns)
    return max(PART_CHARACTERS // longest, 1)


def _with_headers(header: str, records: int):
    def with_headers(batches):
        import pyarrow as pa

        head = pa.RecordBatch.from_pydict({"line": [header]})
        yield head
        room = records
        for batch in batches:
            lines = batch.column(0).cast(pa.string())
            while len(lines):
                if room == 0:
                    yield head
                    room = records
                yield pa.RecordBatch.from_arrays([lines[:room]], ["line"])
                lines, room = lines[room:], max(room - len(lines), 0)

    return with_headers


def write_lines_with_header(
    lines: DataFrame, header: str, path: str, compression: str | None = None, records: int = 1_000_000
) -> None:
    """Write text lines so that every part file begins with ``header`` and holds at most
    ``records`` lines after it."""
    if lines.rdd.getNumPartitions() == 0:
        lines = lines.repartition(1)
    out = lines.select("line").mapInArrow(_with_headers(header, records), LINE_SCHEMA)
    w = out.write.mode("errorifexists").option("maxRecordsPerFile", records + 1)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def count_csv_records(spark: SparkSession, path: str, spec: EntitySpec) -> int:
    """Data records in a CSV data set, each file's header skipped, quoted line breaks
    honoured."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return (
        spark.read.schema(schema).option("header", True).option("multiLine", True)
        .option("escape", '"').csv(path).count()
    )


def export_csv(
    df: DataFrame, spec: EntitySpec, path: str, compression: str | None = None, count: bool = True
) -> int | None:
    """Write ``df`` as the CSV data set of ``spec`` at ``path``; returns the data lines
    written, counted back from the files (``count=False`` skips that read)."""
    write_lines_with_header(csv_lines(df, spec), spec.header, path, compression, records_per_part(spec))
    return count_csv_records(df.sparkSession, path, spec) if count else None


def export_database(tables: dict[str, DataFrame], specs, out_dir: str) -> DataFrame:
    """Export every table to ``<out_dir>/<entity>_data.csv``; returns a manifest
    ``(table_name, file_name, row_count)``."""
    rows = []
    spark = None
    for spec in specs:
        df = tables[spec.name]
        spark = df.sparkSession
        n = export_csv(df, spec, f"{out_dir.rstrip('/')}/{spec.file_name}")
        rows.append((spec.name, spec.file_name, n))
    schema = "table_name string, file_name string, row_count bigint"
    return spark.createDataFrame(rows, schema)
