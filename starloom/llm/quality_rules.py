"""Rule-based document filter: text statistics and a likelihood ratio between trusted and raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.word_columns import bucket_arrays, buckets, let, words

#: Buckets of hashed words and word pairs; bounds the model whatever the corpus size.
BUCKETS = 1 << 16
WINDOW = 8
#: Occurrences added to both sides of a ratio, so that rare features say little.
PRIOR = 10.0


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of `WINDOW` words that occur twice or more, the first occurrence included."""
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(s: Column) -> Column:
            twice = F.filter(s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            let(placed, again),
            none,
            lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
            lambda a: a["n"],
        )

    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(hashes) > WINDOW, some).otherwise(0)


def text_statistics(text: Column, hashes: Column, chars: Column) -> dict[str, Column]:
    """Word, symbol, line and repetition counts of a text with the given hashed words and characters in words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(hashes).cast("long"),
        "word_chars": chars.cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(hashes).cast("long"),
    }


def likelihood_ratios(documents: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> Column:
    """Per bucket, the log of its smoothed share in trusted documents over its share in all documents."""
    known = F.broadcast(trusted.select(F.col(id_col).alias("trusted_id")).distinct())
    hashes = F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w))
    grams = documents.select(F.col(id_col).alias("id"), let(hashes, lambda h: buckets(h, BUCKETS, pairs=True)).alias("grams"))
    counts = (
        grams.join(known, F.col("id") == F.col("trusted_id"), "left")
        .select(F.explode("grams").alias("bucket"), F.col("trusted_id").isNotNull().cast("long").alias("trusted"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.sum("trusted").alias("trusted"))
    )
    everything = Window.partitionBy()  # at most BUCKETS rows
    expected = F.col("raw") * F.sum("trusted").over(everything) / F.sum("raw").over(everything)
    ratio = F.log((F.col("trusted") + PRIOR) / (expected + PRIOR))
    return bucket_arrays(counts.select("bucket", ratio), BUCKETS)[0]


def apply_quality_rules(
    documents: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_score: float = -0.12,
    least_words: int = 20,
    most_repeated_percent: int = 30,
) -> DataFrame:
    """Add text statistics, `score`, `base_failed` and `kept` to every document.

    `trusted` names documents of the target quality by id; it is broadcast, so its caller bounds
    it. Hashed words and word pairs of the trusted documents and of all documents form two
    multinomials; `score` is a document's log-likelihood ratio between them, divided by its
    number of features, so length does not matter. A document fails the base rules with fewer
    than `least_words` words or too large a share of words in repeated windows; others are kept
    from `least_score` on. Without any trusted document nothing can be compared and the score is 0.

    Null and empty texts have no words and fail. Repeated rows are judged alike, null ids too.
    All other columns are returned unchanged; columns named like the added ones are replaced.
    """
    ratios = likelihood_ratios(documents, trusted, id_col, text_col)
    has_trusted = F.lit(not trusted.isEmpty())
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measured(hashes: Column, chars: Column) -> Column:
        total = F.aggregate(buckets(hashes, BUCKETS, pairs=True), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
        score = F.when(has_trusted & (F.size(hashes) > 0), total / (2 * F.size(hashes) - 1)).otherwise(0.0)
        counts = text_statistics(text, hashes, chars)
        return F.struct(*[c.alias(name) for name, c in counts.items()], score.alias("score"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > most_repeated_percent * m["n_words"])
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & (m["score"] >= least_score)).alias("kept"))

    # One expression holds the whole verdict, so that a filter on it computes every part once.
    split = let(words(text), lambda w: F.struct(F.transform(w, lambda x: F.xxhash64(x)).alias("hashes"), F.length(F.array_join(w, "")).alias("chars")))
    verdict = let(let(split, lambda x: measured(x["hashes"], x["chars"])), judged)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
    found = {name: F.col(f"verdict_.measures.{name}") for name in names} | {name: F.col(f"verdict_.{name}") for name in ("base_failed", "kept")}
    return documents.withColumn("verdict_", verdict).withColumns(found).drop("verdict_")
