"""From raw documents to packed training sequences: filter, deduplicate, mask, mix, pack.

Each stage takes (spark, documents, folder of the source tables) and returns the documents that
go on, with their columns unchanged; the last returns the packed pieces. A stage's result is
written as Parquet and read again as the next one's documents, so a stage that fails can be
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jobs import LANGUAGE_SHARES, domain_sample, table, tokenizer_file, trusted_documents
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.quality_rules import apply_quality_rules
from starloom.llm.source_mixing import repeat_to_targets
from starloom.llm.tables import written


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    carried = documents.select("doc_id", "text", F.struct(*documents.columns).alias("carried"))
    judged = apply_quality_rules(carried, trusted_documents(spark, folder))
    return judged.where("kept").select("carried.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, once even if its row is repeated; all rows with a null id."""
    dropped = group_near_duplicates(documents).where("not kept").select("doc_id")
    chosen = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    alone = chosen.join(repeated, "doc_id", "left_anti").select(*documents.columns)
    return alone.union(chosen.join(repeated, "doc_id", "left_semi").select(*documents.columns).dropDuplicates(["doc_id", "text"]))


def mask_private(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(documents)


def mix_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of scarce languages more often, so that token shares meet their targets."""
    return repeat_to_targets(documents, domain_sample(documents), LANGUAGE_SHARES, least_rate=1.0)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their token ids, packed into sequences of 2,048."""
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private),
    ("source mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the table `documents`."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
