"""Columns of the documents keep their values whatever they are called, and one odd vector removes only itself."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.components import least_members
from starloom.llm.vector_search import top_matches

NAMES = ["score", "kept", "n_words", "pii_spans", "without_id", "carried", "rate", "membership", "count"]


@pytest.fixture(scope="module")
def documents(spark):
    # Invented text with an address that is nobody's.
    text = "The quick brown fox writes to someone@example.org about the long road home and the warm light of the evening sun. "
    rows = [(i, text + f"This is note {i} of many. " * 3, "en") for i in range(4)] + [(None, text, "en"), (3, text + "again", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.withColumns({name: F.concat(F.lit(name), F.coalesce(F.col("doc_id"), F.lit(-1))) for name in NAMES})


def _values(df):
    return {tuple(r[n] for n in ("doc_id", *NAMES)) for r in df.collect()}


def test_stages_leave_other_columns_alone(spark, documents, tmp_path):
    documents.select("doc_id", F.lit(1).alias("quality")).dropna().write.parquet(str(tmp_path / "labels.parquet"))
    given = _values(documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, documents, str(tmp_path))
        assert found.columns == documents.columns, name
        assert found.count() and _values(found) <= given, name


def test_repeated_rows_of_a_kept_document_become_one(spark, documents):
    texts = documents.where("doc_id is null or doc_id = 0").withColumn("text", F.col("text"))
    found = corpus_pipeline.drop_near_duplicates(spark, texts.union(texts), "")
    assert sorted(str(r["doc_id"]) for r in found.collect()) == ["0", "None", "None"]


def test_an_overlong_vector_removes_only_itself(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)]
    expected = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    with_long = spark.createDataFrame([*rows, (9, [1.0] * 7)], "vec_id long, embedding array<float>")
    assert top_matches(with_long, F.col("vec_id") == 0).collect() == expected.collect() != []


def test_components_around_a_hub(spark):
    edges = [(5000, i) for i in range(1, 3000)] + [(i, i + 10_000) for i in range(1, 3000)] + [(90_000, 90_001), (90_001, 90_002)]
    found = {r["node"]: r["least"] for r in least_members(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {n: 1 for e in edges[:-2] for n in e if n != 1} | {90_001: 90_000, 90_002: 90_000}
    assert found == expected
