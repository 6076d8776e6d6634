import gzip
from pathlib import Path

from starloom.retail import PRODUCT
from starloom.sources.csv_export import export_csv, records_per_part
from starloom.sources.csv_load import load_csv
from starloom.sources.stage import stage_data_set


def _texts(folder, read):
    return [read(p) for p in sorted(Path(folder).glob("part-*"))]


def test_staged_lines_are_the_exported_lines(spark, scratch):
    # Invented names that are hard to copy: quotes, line breaks, a header inside text, blanks, nothing.
    names = ["plain", 'say "hi", you', "two\nlines", f"x\n{PRODUCT.header}\ny", " padded ", "", None, "é中", "trail\n"]
    rows = spark.createDataFrame([(i, 1, n) for i, n in enumerate(names * 5)], "id long, subcategory_id long, product_desc string")
    export_csv(rows.repartition(4), PRODUCT, f"{scratch}/export", count=False)
    stage_data_set(spark, f"{scratch}/export", f"{scratch}/stage", PRODUCT.header)

    head = PRODUCT.header + "\n"
    exported = _texts(f"{scratch}/export", lambda p: p.read_bytes().decode())
    staged = _texts(f"{scratch}/stage", lambda p: gzip.decompress(p.read_bytes()).decode())
    assert all(t.startswith(head) for t in exported + staged)
    # Several exported files may share a staged one, in any order, but each body is there unchanged.
    bodies = sorted(t.removeprefix(head) for t in exported)
    assert sum(map(len, bodies)) == sum(len(t) - len(head) for t in staged)
    assert all(any(b in t for t in staged) for b in bodies)
    loaded = load_csv(spark, f"{scratch}/stage", PRODUCT)
    assert sorted(loaded.collect(), key=lambda r: r["id"]) == sorted(load_csv(spark, f"{scratch}/export", PRODUCT).collect(), key=lambda r: r["id"])
    assert loaded.count() == len(names) * 5


def test_an_empty_export(spark, scratch):
    rows = spark.createDataFrame([], "id long, subcategory_id long, product_desc string")
    export_csv(rows, PRODUCT, f"{scratch}/export", count=False)
    stage_data_set(spark, f"{scratch}/export", f"{scratch}/stage", PRODUCT.header)
    assert load_csv(spark, f"{scratch}/stage", PRODUCT).count() == 0


def test_part_files_stay_small_however_many_rows_a_task_exports(spark, scratch, monkeypatch):
    monkeypatch.setattr("starloom.sources.csv_export.PART_CHARACTERS", 30_000)
    most = records_per_part(PRODUCT)
    # Invented names with a line break, so that a part cut inside a record would not load.
    rows = spark.range(3 * most + 1).selectExpr("id", "id % 7 AS subcategory_id", "concat('two\nlines ', id) AS product_desc").coalesce(1)
    assert export_csv(rows, PRODUCT, f"{scratch}/export") == 3 * most + 1
    stage_data_set(spark, f"{scratch}/export", f"{scratch}/stage", PRODUCT.header)

    exported = _texts(f"{scratch}/export", lambda p: p.read_bytes().decode())
    staged = _texts(f"{scratch}/stage", lambda p: gzip.decompress(p.read_bytes()).decode())
    assert len(exported) == 4 and sorted(exported) == sorted(staged)
    assert all(t.startswith(PRODUCT.header + "\n") and len(t) <= 30_000 for t in staged)
    assert sorted(load_csv(spark, f"{scratch}/stage", PRODUCT).collect()) == sorted(rows.collect())
