"""CSV field rendering, splitting and strict parsing; the texts are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions.csvtext import parse_field, parse_time_text, render_field, split_csv_fields, unquote_field
from starloom.retail import PRODUCT, SALES
from starloom.sources.csv_export import csv_text


def test_render_fields(spark):
    df = spark.createDataFrame(
        [(-3, Decimal("-3.10"), dt.datetime(2025, 1, 5, 7, 3, 9), ' Tea "Gold", 500g ', "plain"),
         (None, Decimal("0.00"), dt.datetime(2025, 1, 5, 7, 3, 9, 120), "a\nb", None)],
        "i bigint, m decimal(20,2), t timestamp_ntz, q string, p string",
    )
    out = df.select(
        render_field("i", "int"), render_field("m", "money"), render_field("t", "time"),
        render_field("q", "text"), render_field("p", "text"),
    ).collect()
    assert tuple(out[0]) == ("-3", "-3.10", "2025-01-05 07:03:09", '" Tea ""Gold"", 500g "', "plain")
    assert tuple(out[1]) == ("", "0.00", "2025-01-05 07:03:09.000120", '"a\nb"', "")


def test_split_and_unquote(spark):
    lines = ['1,"a,b",,x', ',,', '7,"He said ""hi""",  pad  ', '""']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    out = df.select(F.transform(split_csv_fields("line"), unquote_field).alias("f")).collect()
    assert out[0].f == ["1", "a,b", None, "x"]
    assert out[1].f == [None, None, None]
    assert out[2].f == ["7", 'He said "hi"', "  pad  "]
    assert out[3].f == [""]


def test_parse_padded_times_and_rejects_impossible_ones(spark):
    texts = [" 2025-1-5 7:3:9 ", "2025-01-05 07:03:09.5", "2025-02-30 00:00:00", "2025-13-41 25:61:00",
             "2025-01-05 07:03:60", "2025-01-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(parse_time_text(F.col("t"))).collect()]
    assert out[0] == dt.datetime(2025, 1, 5, 7, 3, 9)
    assert out[1] == dt.datetime(2025, 1, 5, 7, 3, 9, 500000)
    assert out[2:] == [None] * 5


def test_numbers_are_strict(spark):
    df = spark.createDataFrame([("12",), ("-7",), ("1.5",), ("12a",), ("99999999999999999999",)], "t string")
    ints = [r[0] for r in df.select(parse_field(F.col("t"), "int")).collect()]
    assert ints == [12, -7, None, None, None]
    money = spark.createDataFrame([("1.5",), ("1000000000000000000.00",), ("-0.25",), ("1.234",)], "t string")
    vals = [r[0] for r in money.select(parse_field(F.col("t"), "money")).collect()]
    assert vals == [Decimal("1.50"), None, Decimal("-0.25"), None]


def test_export_text_has_header_once(spark):
    sales = spark.createDataFrame(
        [(1, 5, 100, None, dt.datetime(2023, 1, 31, 23, 59, 59), 2, Decimal("10.10"), None)],
        SALES.staging_schema,
    )
    lines = [r.line for r in csv_text(sales, SALES).collect()]
    assert lines == ["ID,STORE_ID,PRODUCT_ID,CUSTOMER_ID,TRANSACTION_TIME,QUANTITY,AMOUNT,DISCOUNT",
                     "1,5,100,,2023-01-31 23:59:59,2,10.10,"]
    prod = spark.createDataFrame([(200, 40, "Black, loose"), (201, None, None)], PRODUCT.staging_schema)
    assert [r.line for r in csv_text(prod, PRODUCT).collect()][1:] == ['200,40,"Black, loose"', "201,,"]
