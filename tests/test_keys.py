import random

from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys, place_in_order


def _sort_key(r):
    return tuple((v is not None, v if v is not None else 0) for v in (r.id, r.t))


def _table(spark, scratch, rows, parts=5):
    path = f"{scratch}/in"
    spark.createDataFrame(rows, "id bigint, t string, g int").repartition(parts).write.parquet(path)
    return spark.read.parquet(path)


def _rows():
    random.seed(3)
    rows = [(random.randint(1, 40) if random.random() > 0.1 else None,
             random.choice(["a", "b", "é", None]), i % 3) for i in range(2000)]
    # one identical row repeated on a third of all rows
    return rows + [(7, "hot", 0)] * 1000


def test_keys_dense_and_ordered_for_any_number_of_ranges(spark, scratch):
    rows = _rows()
    df = _table(spark, scratch, rows)
    for partitions in (None, 1, 2, 5, 9, 300, 1100):
        out = assign_surrogate_keys(df, "k", ["id", "t"], partitions=partitions).collect()
        assert sorted(r.k for r in out) == list(range(1, len(rows) + 1))
        srt = sorted(out, key=lambda r: r.k)
        assert all(_sort_key(a) <= _sort_key(b) for a, b in zip(srt, srt[1:]))


def test_keys_independent_of_input_partitioning(spark, scratch):
    rows = _rows()
    a = assign_surrogate_keys(_table(spark, scratch + "/a", rows, 1), "k", ["id", "t", "g"], partitions=4)
    b = assign_surrogate_keys(_table(spark, scratch + "/b", rows, 7), "k", ["id", "t", "g"], partitions=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_keys_per_group_with_start(spark, scratch):
    rows = _rows()
    df = _table(spark, scratch, rows)
    out = assign_surrogate_keys(df, "k", ["id", "t"], partition_by=["g"], start=F.lit(100), partitions=4).collect()
    for g in range(3):
        grp = sorted((r for r in out if r.g == g), key=lambda r: r.k)
        assert [r.k for r in grp] == list(range(100, 100 + sum(1 for r in rows if r[2] == g)))
        assert all(_sort_key(a) <= _sort_key(b) for a, b in zip(grp, grp[1:]))


def test_repeated_rows_spread_over_ranges(spark, scratch):
    placed = place_in_order(_table(spark, scratch, _rows()), ["id", "t"], 9)
    sizes = [r["count"] for r in placed.groupBy("_key_range").count().collect()]
    assert len(sizes) > 5 and max(sizes) < 700  # 3,000 rows, a third of them equal


def test_keys_of_no_rows(spark):
    assert assign_surrogate_keys(spark.createDataFrame([], "id bigint, g int"), "k", ["id"], partition_by=["g"]).collect() == []


def test_keys_over_mixed_types_with_many_ranges(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    random.seed(5)
    texts = ["a'b", 'q"uote', "é", "\\back", "new\nline", None, "z"]
    rows = [(random.choice([1, 2, 3, None]),
             random.choice([dt.datetime(2024, 1, 1, 0, 0, 0, 5), dt.datetime(2023, 5, 6), None]),
             random.choice([Decimal("1.50"), Decimal("-2.25"), None]),
             random.choice(texts)) for _ in range(3000)]
    path = f"{scratch}/mixed"
    spark.createDataFrame(rows, "a bigint, ts timestamp_ntz, m decimal(20,2), s string").repartition(4).write.parquet(path)
    df = spark.read.parquet(path)
    order = ["a", "ts", "m", "s"]

    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r.a, r.ts, r.m, r.s))

    for partitions in (5, 300):
        out = sorted(assign_surrogate_keys(df, "k", order, partitions=partitions).collect(), key=lambda r: r.k)
        assert [r.k for r in out] == list(range(1, len(rows) + 1))
        assert all(key(x) <= key(y) for x, y in zip(out, out[1:]))
