"""Loads that run again: changed sources, later staged files, failed attempts, awkward CSV text."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions.csvtext import render_field, split_csv_fields, unquote_field
from starloom.functions.dates import year_month
from starloom.plans import incremental, jobs
from starloom.retail import COUNTRY, SOURCE_ENTITIES
from starloom.sources.csv_export import export_csv
from starloom.sources.csv_load import load_csv
from starloom.sources.stage import stage_data_set
from starloom.warehouse import Warehouse


@pytest.fixture()
def source(spark, scratch):
    # made-up source rows
    rows = {
        "country": [(1, "A")], "region": [(1, 1, "R")], "store": [(1, 1, "S")],
        "category": [(1, "C")], "subcategory": [(1, 1, "SC")], "product": [(1, 1, "P")],
        "customer": [(1, "F", None, "L", "Addr")],
        "sales": [(1, 1, 1, None, dt.datetime(2024, 1, 1), 1, Decimal("1.00"), None)],
    }
    for spec in SOURCE_ENTITIES:
        spark.createDataFrame(rows[spec.name], spec.staging_schema).write.parquet(f"{scratch}/{spec.source_table}.parquet")
    return scratch


def test_changed_source_gives_new_rows(spark, source):
    assert jobs.load_country(spark, source).count() == 1
    spark.createDataFrame([(2, "B")], COUNTRY.staging_schema).write.mode("append").parquet(f"{source}/country_lu.parquet")
    assert jobs.load_country(spark, source).count() == 2


def test_one_table_loads_only_what_it_reads(spark, source):
    jobs.load_region(spark, source)
    wh = jobs.warehouse(spark, source)
    assert wh.exists("tgt", "region") and wh.exists("tgt", "country")
    assert not wh.exists("tgt", "sales") and not wh.exists("src", "location_hierarchy")


def test_stopped_load_resumes_in_a_later_session(spark, source):
    jobs.load_country(spark, source)
    again = jobs.warehouse(spark.newSession(), source)
    assert again.root == jobs.warehouse(spark, source).root and again.exists("tgt", "country")


def test_merge_that_failed_before_writing_leaves_its_number_unused(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.record("batches_country", "v000002", {"version": 2, "files": ["f1"], "stage_version": 1})
    wh.replace("tgt", "country", spark.range(1), version=1)
    assert incremental.applied_files(wh, "country") == set()
    assert wh.next_version("tgt", "country", ledger="batches_country") == 3


def test_times_and_months_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = ["2023-03-12 02:30:00", "2023-03-12 02:30:00.5", "2024-01-01 00:00:00"]
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz"))
        rows = df.select(render_field("t", "time"), year_month("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == ["2023-03-12 02:30:00", "2023-03-12 02:30:00.500000", "2024-01-01 00:00:00"]
    assert [r[1] for r in rows] == ["2023-03", "2023-03", "2024-01"]


def test_long_and_badly_closed_quotes_keep_their_text(spark):
    long = "x" * 1_000_000
    df = spark.createDataFrame([(f'1,"{long}"',), ('1,"abc"def',), ('1,"a ""b"", c",',)], "line string")
    fields = [r[0] for r in df.select(F.transform(split_csv_fields("line"), unquote_field)).collect()]
    assert fields == [["1", long], ["1", '"abc"def'], ["1", 'a "b", c', None]]


def test_header_text_and_line_breaks_inside_a_field_survive_staging(spark, scratch):
    # made-up names that hold the header, line breaks and quotes
    rows = [(1, f"a\n{COUNTRY.header}\nb"), (2, 'c\r\n"d"'), (3, None), (4, " e ")]
    export_csv(spark.createDataFrame(rows, COUNTRY.staging_schema), COUNTRY, f"{scratch}/e")
    stage_data_set(spark, f"{scratch}/e", f"{scratch}/s", COUNTRY.header)
    assert sorted(map(tuple, load_csv(spark, f"{scratch}/s", COUNTRY).select("id", "country_desc").collect())) == rows
