"""Batches that rewrite only the ranges of ids they touch. All rows are made up for the test."""

import datetime as dt
import os
from collections import Counter

import pytest

from starloom.operators.merge import merge_files
from starloom.plans import merge_targets
from starloom.plans.incremental import apply_staged_files, applied_files
from starloom.plans.merge_targets import copy_waiting, create_target, current_rows, finish_batches, top_key
from starloom.retail import COUNTRY
from starloom.warehouse import Warehouse

T0 = dt.datetime(2025, 1, 1)
ROWS = "file_name string, id bigint, country_desc string"


@pytest.fixture()
def wh(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge_targets, "LEAST_WIDTH", 10)
    return Warehouse(spark, scratch)


def target_rows(ids):
    return [(k, i, f"old {i}", False, T0, T0) for k, i in enumerate(ids, 1)]


def start(wh, ids):
    create_target(wh, COUNTRY, wh.spark.createDataFrame(target_rows(ids), COUNTRY.target_schema))


def apply(wh, name, rows, **options):
    staged = wh.spark.createDataFrame([(name, *r) for r in rows], ROWS)
    return apply_staged_files(wh, COUNTRY, staged, [(name, T0 + dt.timedelta(days=1))], **options)


def files(wh):
    """Files of the target by range, with the time of their last change."""
    root, out = wh.current_path("tgt", "country"), {}
    for part in os.listdir(root):
        if part.startswith("id_range="):
            out[part] = {(f, os.stat(f"{root}/{part}/{f}").st_mtime_ns) for f in os.listdir(f"{root}/{part}")}
    return out


def test_small_batch_leaves_other_ranges_unchanged(wh):
    start(wh, range(45))
    before = files(wh)
    assert sorted(before) == [f"id_range={n}" for n in range(5)]
    found = {r.id: (r.country_key, r.country_desc) for r in apply(wh, "f1", [(12, "new"), (71, "added")]).collect()}
    after = files(wh)
    assert {r for r in after if after[r] != before.get(r)} == {"id_range=1", "id_range=7"}
    assert found == {i: (i + 1, f"old {i}") for i in range(45)} | {12: (13, "new"), 71: (46, "added")}


@pytest.mark.parametrize("policy", ["stable", "reassign"])
def test_batches_by_range_equal_merges_of_the_whole_target(wh, policy):
    ids = [3, 3, 14, 25, 99, -12, 2**60 + 1]
    start(wh, ids)
    whole = wh.spark.createDataFrame(target_rows(ids), COUNTRY.target_schema)
    batches = [[(3, "a"), (26, "b"), (26, "b")], [(14, "c"), (14, "d"), (500, "never")], [(26, None), (2**60 + 1, "e"), (-13, "f")]]
    for n, rows in enumerate(batches):
        found = apply(wh, f"f{n}", rows, key_policy=policy)
        source = wh.spark.createDataFrame([(0, T0 + dt.timedelta(days=1), *r) for r in rows],
                                          "_seq int, _ts timestamp_ntz, id bigint, country_desc string")
        whole = merge_files(whole, source, COUNTRY, key_policy=policy).target.checkpoint()
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole.collect()))


def test_stopped_copy_is_repeated_without_merging_again(wh, monkeypatch):
    start(wh, range(25))
    with monkeypatch.context() as stopped:
        stopped.setattr(merge_targets, "finish_batches", lambda *_: None)
        apply(wh, "f1", [(12, "new"), (30, "added")])
    assert wh.read("tgt", "country").where("country_desc in ('new', 'added')").count() == 0
    assert applied_files(wh, "country") == {"f1"}

    def no_merge(*_, **__):
        raise AssertionError("merged again")

    monkeypatch.setattr("starloom.plans.incremental.merge_files", no_merge)
    for _ in range(2):
        found = {r.id: r.country_desc for r in apply(wh, "f1", [(12, "new"), (30, "added")]).collect()}
        assert found == {i: f"old {i}" for i in range(25)} | {12: "new", 30: "added"}
    assert top_key(wh, "country") == 26


def test_target_that_starts_empty_and_batch_without_effect(wh):
    start(wh, [])
    assert finish_batches(wh, COUNTRY, "country").count() == 0
    found = apply(wh, "f1", [(5, "first"), (15, "second")])
    assert [(r.country_key, r.id) for r in found.orderBy("id").collect()] == [(1, 5), (2, 15)]
    assert apply(wh, "f2", [(5, "x"), (5, "y")]).count() == 2  # refused: 5 is there already
    assert apply_staged_files(wh, COUNTRY, wh.spark.createDataFrame([], ROWS), [("f3", T0)]).count() == 2
    assert applied_files(wh, "country") == {"f1", "f2", "f3"}


def test_replaced_rows_are_kept_on_request(wh):
    start(wh, range(25))
    apply(wh, "f1", [(12, "new"), (30, "added")], keep_replaced=True)
    assert [(r.id, r.country_desc) for r in wh.read("replaced", "country").collect()] == [(12, "old 12")]


def test_changes_that_wait_leave_every_range_unchanged_until_they_are_copied(wh, monkeypatch):
    ids = [3, 3, 14, 25, 99]
    start(wh, ids)
    before = files(wh)
    whole = wh.spark.createDataFrame(target_rows(ids), COUNTRY.target_schema)
    batches = [[(3, "a"), (26, "b"), (26, "b")], [(14, "c"), (14, "d"), (500, "never")], [(26, None), (99, "e"), (-13, "f")]]
    for n, rows in enumerate(batches):
        found = apply(wh, f"f{n}", rows, wait=True)
        source = wh.spark.createDataFrame([(0, T0 + dt.timedelta(days=1), *r) for r in rows],
                                          "_seq int, _ts timestamp_ntz, id bigint, country_desc string")
        whole = merge_files(whole, source, COUNTRY).target.checkpoint()
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, whole.collect()))
        assert files(wh) == before
    expected = Counter(map(tuple, whole.collect()))
    with monkeypatch.context() as stopped:  # the copy stops before it begins, and the next run makes up for it
        stopped.setattr(merge_targets, "finish_batches", lambda *_: None)
        copy_waiting(wh, COUNTRY, "country")
    for _ in range(2):
        assert Counter(map(tuple, copy_waiting(wh, COUNTRY, "country").collect())) == expected
    assert files(wh) != before and current_rows(wh, "country").count() == len(list(expected.elements()))
    assert applied_files(wh, "country") == {"f0", "f1", "f2"}
    # A batch of the usual kind after waiting ones keeps their changes.
    apply(wh, "f3", [(3, "g")], wait=True)
    assert {r.id: r.country_desc for r in apply(wh, "f4", [(14, "h")]).collect()}[3] == "g"


def test_many_waiting_changes_are_copied(wh, monkeypatch):
    monkeypatch.setattr(merge_targets, "LEAST_WAITING", 1)
    start(wh, range(25))
    apply(wh, "f1", [(12, "new")], wait=True)
    assert wh.read("tgt", "country").where("country_desc = 'new'").count() == 0
    apply(wh, "f2", [(1, "new")], wait=True)
    assert wh.read("tgt", "country").where("country_desc = 'new'").count() == 2
