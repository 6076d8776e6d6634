"""The set-based merge against a brute-force, file-by-file application of the same files.

All rows are made up for the test.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import SEQ, TS, merge_files
from starloom.retail import COUNTRY, ID
from starloom.specs import Column, EntitySpec

T0 = dt.datetime(2025, 1, 1)


def _spec(rule):
    return EntitySpec("country", "country_lu", (ID, Column("country_desc", "text", width=256)), merge_rule=rule)


def _order(r):
    return tuple((v is not None, v if v is not None else "") for v in (r["id"], r["country_desc"]))


def brute_force(target, files, rule, policy):
    target = [dict(t) for t in target]
    for ts, rows in files:
        present = {t["id"] for t in target}
        counts = Counter(r["id"] for r in rows)
        if any(n >= 2 and i in present for i, n in counts.items()):
            continue
        nums = {}
        if policy == "reassign":
            for n, r in enumerate(sorted(rows, key=_order), 1):
                nums[id(r)] = n
        for r in rows:
            if r["id"] in present:
                for t in target:
                    if t["id"] == r["id"]:
                        t["country_desc"] = r["country_desc"]
                        t["active_flag"] = True
                        if rule == "refresh_audit":
                            t["created_at"] = t["updated_at"] = ts
                        if policy == "reassign":
                            t["country_key"] = nums[id(r)]
        top = max((t["country_key"] for t in target), default=0)
        for n, r in enumerate(sorted((r for r in rows if r["id"] not in present), key=_order)):
            key = nums[id(r)] if policy == "reassign" else top + 1 + n
            target.append({"country_key": key, "id": r["id"], "country_desc": r["country_desc"],
                           "active_flag": rule != "dimension", "created_at": ts, "updated_at": ts})
    return target


TARGET = [
    {"country_key": 1, "id": 1, "country_desc": "A", "active_flag": False, "created_at": T0, "updated_at": T0},
    {"country_key": 2, "id": 2, "country_desc": "B", "active_flag": False, "created_at": T0, "updated_at": T0},
    {"country_key": 3, "id": 3, "country_desc": "C", "active_flag": False, "created_at": T0, "updated_at": T0},
    {"country_key": 4, "id": 3, "country_desc": "C", "active_flag": False, "created_at": T0, "updated_at": T0},
]
FILES = [
    [(2, "B2"), (4, "D"), (4, "D2")],          # update 2; new id 4 twice: both inserted
    [(4, "D3")],                               # 4 is now in the target: overwrites both rows
    [(3, "c"), (5, "E")],                      # 3 matches two target rows
    [(5, "E1"), (5, "E2")],                    # 5 was inserted by an earlier file: skipped
    [(6, "F"), (6, "F")],                      # repeated new id: both inserted
    [(1, "A1"), (1, "A2"), (8, "x")],          # 1 is in the target twice here: skipped
    [(8, "y"), (8, "z")],                      # 8 never reached the target: both inserted
    [(7, None), (2, "B3")],
]


def _inputs(spark, scratch):
    files = []
    rows = []
    for seq, rs in enumerate(FILES):
        ts = T0 + dt.timedelta(days=seq + 1)
        files.append((ts, [{"id": i, "country_desc": d} for i, d in rs]))
        rows += [(seq, ts, i, d) for i, d in rs]
    path = f"{scratch}/rows"
    spark.createDataFrame(rows, f"{SEQ} int, {TS} timestamp_ntz, id bigint, country_desc string").write.parquet(path)
    tpath = f"{scratch}/target"
    spark.createDataFrame([tuple(t.values()) for t in TARGET], COUNTRY.target_schema).write.parquet(tpath)
    return files, spark.read.parquet(path), spark.read.parquet(tpath)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("rule,policy", [("dimension", "stable"), ("refresh_audit", "stable"),
                                         ("dimension", "reassign")])
def test_merge_equals_file_by_file(spark, scratch, rule, policy):
    files, rows, target = _inputs(spark, scratch)
    spec = _spec(rule)
    result = merge_files(target, rows, spec, key_policy=policy)
    expected = brute_force(TARGET, files, rule, policy)
    assert _rows(result.target) == Counter(tuple(e.values()) for e in expected)
    assert result.skipped == [3, 5]
    report = {r[SEQ]: (r.status, r.inserted, r.updated) for r in result.report.collect()}
    assert report[0] == ("applied", 2, 1)
    assert report[1] == ("applied", 0, 2)
    assert report[2] == ("applied", 1, 2)
    assert report[3] == ("skipped", 0, 0)
    assert report[6] == ("applied", 2, 0)


def test_second_load_example(spark, scratch):
    t1 = dt.datetime(2025, 2, 1)
    spark.createDataFrame([(1, 10, "Aland", False, T0, T0), (2, 20, "Borea", False, T0, T0)],
                          COUNTRY.target_schema).write.parquet(f"{scratch}/t")
    spark.createDataFrame([(0, t1, 20, "Boreal"), (0, t1, 30, "Cyra")],
                          f"{SEQ} int, {TS} timestamp_ntz, id bigint, country_desc string").write.parquet(f"{scratch}/s")
    target, source = spark.read.parquet(f"{scratch}/t"), spark.read.parquet(f"{scratch}/s")
    stable = {r.id: tuple(r) for r in merge_files(target, source, COUNTRY).target.collect()}
    assert stable[20] == (2, 20, "Boreal", True, T0, T0)
    assert stable[30] == (3, 30, "Cyra", False, t1, t1)
    assert stable[10] == (1, 10, "Aland", False, T0, T0)
    reassign = {r.id: r.country_key for r in merge_files(target, source, COUNTRY, key_policy="reassign").target.collect()}
    assert reassign == {10: 1, 20: 1, 30: 2}
    audit = {r.id: tuple(r) for r in merge_files(target, source, _spec("refresh_audit")).target.collect()}
    assert audit[20] == (2, 20, "Boreal", True, t1, t1)
    assert audit[30] == (3, 30, "Cyra", True, t1, t1)


def test_keys_only_rule_keeps_ids(spark, scratch):
    from starloom.retail import LOCATION_HIERARCHY as L

    row = (1, 1, 11, 1, 5, 1, 1, 1, 10, 1, True, T0, T0)
    spark.createDataFrame([row], L.target_schema).write.parquet(f"{scratch}/t")
    src = spark.createDataFrame([(0, T0, 1, 11, 1, 6, 2, 2, 2, 20, 2)],
                                f"{SEQ} int, {TS} timestamp_ntz, id bigint, sales_id bigint, sales_key bigint, "
                                "store_id bigint, store_key bigint, region_id bigint, region_key bigint, "
                                "country_id bigint, country_key bigint")
    out = merge_files(spark.read.parquet(f"{scratch}/t"), src, L).target.collect()[0]
    assert (out.store_id, out.store_key, out.region_id, out.region_key) == (5, 2, 1, 2)
    assert out.location_key == 1 and out.active_flag is True
