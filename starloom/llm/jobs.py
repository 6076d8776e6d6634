"""Ready-to-run corpus jobs over a folder with the tables `documents`, `labels` and `embeddings`.

Every job reads whole tables and returns one row for each document, piece or match. Tokenizer
definitions are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pairs import decode_ids, encode_texts
from starloom.llm.license_scan import scan_licenses
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import KINDS, find_personal_data
from starloom.llm.quality_rules import apply_quality_rules
from starloom.llm.quality_votes import score_by_neighbours
from starloom.llm.ranked_search import rank_documents
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.source_mixing import mix_sources
from starloom.llm.token_counts import count_tokens
from starloom.llm.vector_search import top_matches
from starloom.llm.vectors import scaled
from starloom.llm.whitening import whiten
from starloom.llm.word_columns import labelled_sample

#: Labelled documents that a model is fitted to, at most.
MOST_TRUSTED, MOST_LABELLED = 20_000, 4_000
#: Wanted shares of tokens by language.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
#: How the vocabularies of ranks split a text into pre-tokens.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded sample of documents labelled as good."""
    return labelled_sample(table(spark, folder, "labels").where("quality = 1").select("doc_id"), "doc_id", MOST_TRUSTED)


def domain_sample(documents: DataFrame) -> DataFrame:
    """A bounded sample of documents of the wanted languages, as examples of each."""
    known = documents.where(F.col("lang").isin(*LANGUAGE_SHARES)).select("doc_id")
    chosen = labelled_sample(known, "doc_id", MOST_LABELLED).distinct()
    return documents.join(F.broadcast(chosen), "doc_id", "left_semi")


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document keeps once every repeated string of 400 bytes is removed, as counts and a digest."""
    found = remove_repeated_passages(table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    counted = count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kinds("pii_spans", [k])).cast("long").alias(f"n_{k}") for k in KINDS]
    base = span_text(_of_kinds("pii_spans", KINDS[:4]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), span_text(F.col("pii_spans")).alias("spans"))


def _of_kinds(spans: str, kinds) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the rules keep it."""
    judged = apply_quality_rules(table(spark, folder, "documents").select("doc_id", "text"), trusted_documents(spark, folder))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "score")


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = labelled_sample(table(spark, folder, "labels").where("quality is not null").where(~held_out), "doc_id", MOST_LABELLED)
    labelled = documents.join(F.broadcast(labels), "doc_id")
    scored = score_by_neighbours(documents, labelled, most_labelled=MOST_LABELLED)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document: places of fixed phrases, and labels of all rules."""
    found = scan_licenses(table(spark, folder, "documents"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{c}.label") for c in columns]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "detections").alias("labels"),
        "score",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and the one document that stands for it."""
    return group_near_duplicates(table(spark, folder, "documents"))


def source_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of each document that brings the languages to their wanted shares of tokens."""
    documents = table(spark, folder, "documents")
    return mix_sources(documents, domain_sample(documents), LANGUAGE_SHARES)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document by a vocabulary for many languages, as a count and digests of the ids and of their decoding."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks, RANKS_PATTERN)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest principal components of each vector at unit variance, one row for each."""
    entries = F.transform(scaled(F.col("embedding"), 64), lambda x: x + 1_000_000)
    whitened = whiten(table(spark, folder, "embeddings").select("vec_id", entries.alias("x")), "x")
    rows = whitened.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"),
        "identity_error",
    )
