"""A withdrawn sales file against a load of tables in which it was never delivered."""

from pyspark.sql import functions as F

from starloom.plans import jobs

TABLES = ("country_lu", "region_lu", "store_lu", "category_lu", "subcategory_lu", "product_lu", "customer_lu", "sales_trxn")


def test_target_equals_a_load_without_the_file(spark, data_dir, scratch):
    given = f"{data_dir}/sf0.001"
    before = jobs.incremental_load_sales(spark, given)
    keys = {r[0]: r[1] for r in before.select("sales_key", "id").collect()}
    found = jobs.withdraw_sales_file(spark, given)
    rows = found.collect()

    inc = jobs.incremental_warehouse(spark, given, "sales")
    (withdrawn,) = [e["file"] for e in inc.entries("withdrawn_sales").values()]
    for name in TABLES:
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    lines = spark.read.parquet(f"{given}/staged_lines.parquet")
    lines.where(F.col("file_name") != withdrawn).write.parquet(f"{scratch}/staged_lines.parquet")
    expected, found = jobs.incremental_load_sales(spark, scratch).drop("sales_key"), found.drop("sales_key")
    assert expected.exceptAll(found).count() == 0 and found.exceptAll(expected).count() == 0
    assert before.drop("sales_key").exceptAll(found).count() > 0  # the file had left traces

    assert len({r["sales_key"] for r in rows}) == len(rows)
    loaded = {r[0] for r in jobs.load_sales(spark, given).select("sales_key").collect()}
    assert loaded <= {r["sales_key"] for r in rows}
    assert all(keys.get(r["sales_key"], r["id"]) == r["id"] for r in rows)
    assert sorted(jobs.withdraw_sales_file(spark, given).collect()) == sorted(rows)
