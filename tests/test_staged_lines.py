"""Manifest, quarantine and typed parsing of staged line records.

All rows here are made up for the test, including the deliberately broken lines.
"""

import datetime as dt

from starloom.retail import PRODUCT, SALES
from starloom.sources.staged_lines import parse_staged, quarantine_staged_lines, staged_file_manifest

FIRST = dt.datetime(2025, 2, 1, 5, 0, 0)
LATER = dt.datetime(2025, 2, 3, 5, 0, 0)
SALES_HEAD = "ID,STORE_ID,PRODUCT_ID,CUSTOMER_ID,TRANSACTION_TIME,QUANTITY,AMOUNT,DISCOUNT"


def _staged(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, staged_at timestamp_ntz")


def _file(name, lines, at):
    return [(name, i + 1, line, at) for i, line in enumerate(lines)]


def test_manifest_and_quarantine(spark):
    good = "sales_data.csv/sales_data_20250201_0.csv.gz"
    bad = "sales_data.csv/sales_data_20250201_1.csv.gz"
    prod = "product_data.csv/product_data_20250201_2.csv.gz"
    rows = (
        _file(good, [SALES_HEAD, "1,5,100,,2025-01-05 07:03:09,2,10.10,", "2,5,100,8, 2025-1-5 7:3:9 ,1,1.00,0.00"], FIRST)
        + _file(good, [SALES_HEAD, "1,5,100,,2025-01-05 07:03:09,2,10.10,"], FIRST)   # an exact copy of lines
        + _file(good, [SALES_HEAD, "9,9,9,,2025-01-05 07:03:09,1,1.00,"], LATER)      # a later delivery, ignored
        + _file(bad, [SALES_HEAD,
                      "3,5,100,,2025-01-05 07:03:09,2,10.10,,x",
                      ",5,100,,2025-01-05 07:03:09,2,10.10,",
                      "4,,100,,2025-01-05 07:03:09,2,10.10,",
                      "5,5,100,,2025-02-30 00:00:00,2,10.10,",
                      "6,5,100,,2025-01-05 07:03:09,2,1000000000000000000.00,",
                      "7a,5,100,,2025-01-05 07:03:09,2,1.00,"], FIRST)
        + _file(prod, ["ID,SUBCATEGORY_ID,PRODUCT_DESC", '10,40,"Tea ""Gold"", 500g"', "11,40," + "z" * 257], LATER)
    )
    staged = _staged(spark, rows)
    m = {r.file_name: r for r in staged_file_manifest(staged).collect()}
    assert (m[good].deliveries, m[good].first_staged_at, m[good].data_lines, m[good].bad_lines, m[good].status) == (
        2, FIRST, 2, 0, "accepted")
    assert (m[bad].data_lines, m[bad].bad_lines, m[bad].status) == (6, 6, "rejected")
    assert m[prod].status == "rejected" and m[prod].entity == "product"
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine_staged_lines(staged).collect()}
    assert [reasons[(bad, n)] for n in range(2, 8)] == [
        "field_count", "missing_id", "missing_required", "bad_time", "bad_number", "bad_number"]
    assert reasons[(prod, 3)] == "too_long"
    parsed = parse_staged(staged, SALES).collect()
    assert sorted((r.file_name, r.line_no, r.id) for r in parsed) == [(good, 2, 1), (good, 3, 2)]
    row2 = [r for r in parsed if r.id == 2][0]
    assert row2.transaction_time == dt.datetime(2025, 1, 5, 7, 3, 9) and row2.customer_id == 8
    assert parse_staged(staged, PRODUCT).count() == 0


def test_quoted_names_survive_parsing(spark):
    name = "product_data.csv/product_data_20250201_3.csv.gz"
    staged = _staged(spark, _file(name, ["ID,SUBCATEGORY_ID,PRODUCT_DESC", '10,40,"Tea ""Gold"", 500g"',
                                         "11,,  padded  ", "12,41,"], FIRST))
    got = {r.id: (r.subcategory_id, r.product_desc) for r in parse_staged(staged, PRODUCT).collect()}
    assert got == {10: (40, 'Tea "Gold", 500g'), 11: (None, "  padded  "), 12: (41, None)}
