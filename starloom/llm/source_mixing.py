"""Sampling rates that bring a corpus to wanted shares of its domains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import written
from starloom.llm.word_columns import bucket_arrays, buckets, let, words

#: Buckets of hashed words; bounds the classifier whatever the corpus size.
BUCKETS = 1 << 15
#: Weight of the average word evidence: higher values make memberships harder.
SHARPNESS = 3.0
MOST_STEPS, TOLERANCE = 60, 1e-3


def _word_evidence(labelled: DataFrame, text_col: str, label_col: str, domains: list[str]) -> list[Column]:
    """For each domain but the first, per bucket: the log of its smoothed share there over that in the first."""
    hashed = let(F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)), lambda h: buckets(h, BUCKETS))
    counts = (
        labelled.select(F.col(label_col).alias("domain"), F.explode(hashed).alias("bucket"))
        .groupBy("bucket")
        .agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    )
    everything = Window.partitionBy()  # at most BUCKETS rows
    logs = [F.log((F.col(f"n{i}") + 0.5) / (F.sum(f"n{i}").over(everything) + 0.5 * BUCKETS)) for i in range(len(domains))]
    # A word that no domain has says nothing.
    return bucket_arrays(counts.select("bucket", *[x - logs[0] for x in logs[1:]]), BUCKETS)


def domain_memberships(
    documents: DataFrame, labelled: DataFrame, domains: list[str], carried: Column, text_col: str, label_col: str
) -> DataFrame:
    """Columns `carried`, `n_tokens` (words) and `membership`: each domain's posterior probability, in order."""
    evidence = _word_evidence(labelled, text_col, label_col, domains)
    hashed = let(F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)), lambda h: buckets(h, BUCKETS))

    def average(ratios: Column) -> Column:
        total = F.aggregate("features", F.lit(0.0), lambda s, b: s + F.get(ratios, b))
        return total / F.greatest(F.size("features"), F.lit(1))

    parts = documents.select(carried.alias("carried"), hashed.alias("features")).select(
        "carried", F.size("features").cast("long").alias("n_tokens"), F.array(F.lit(0.0), *map(average, evidence)).alias("logs")
    )
    powers = F.transform("logs", lambda x: F.exp(SHARPNESS * (x - F.array_max("logs"))))
    share = let(powers, lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda s, y: s + y)))
    return parts.select("carried", "n_tokens", share.alias("membership"))


def fit_rates(members: DataFrame, targets: list[float], least_rate: float = 0.0) -> tuple[Column, list[float]]:
    """The rate of a row as an expression over `membership`, and the expected domain shares it gives.

    Minimises the squared differences between expected and wanted token totals, each divided by
    the domain's present total. A gradient step changes a row's rate by its membership's product
    with the totals' errors, so the steps taken so far, one small array each, determine every
    rate: no state is kept for a row, and each step is one sum over the table. The wanted total
    is the present one, or the smallest at which no domain must go below `least_rate`.
    """
    n = len(targets)

    def rate(steps: list[list[float]]) -> Column:
        if not steps:
            return F.lit(max(1.0, least_rate))
        taken = F.lit(steps)
        dot = lambda g: sum(F.col("membership")[i] * g[i] for i in range(n))
        return F.aggregate(taken, F.lit(max(1.0, least_rate)), lambda r, g: F.greatest(F.lit(least_rate), r - dot(g)))

    def totals(steps: list[list[float]]) -> list[float]:
        expected = [F.sum(rate(steps) * F.col("n_tokens") * F.col("membership")[i]) for i in range(n)]
        return [x or 0.0 for x in members.agg(*expected).first()]

    steps: list[list[float]] = []
    present = now = totals(steps)
    if not sum(present):
        return rate(steps), [0.0] * n
    goal = sum(present)
    if least_rate > 0:
        goal *= max([1.0, *(p / sum(present) / t for p, t in zip(present, targets) if t)])
    while len(steps) < MOST_STEPS and max(abs(x - t * goal) for x, t in zip(now, targets)) > TOLERANCE * goal:
        steps.append([(x - t * goal) / max(p, 1e-9 * goal) for x, t, p in zip(now, targets, present)])
        now = totals(steps)
    return rate(steps), [x / sum(now) for x in now]


def mix_sources(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    least_rate: float = 0.0,
) -> DataFrame:
    """One row a document: the id, `n_tokens`, `membership` (domain to probability) and `rate`.

    `targets` gives the wanted share of tokens of each domain. `labelled` is a table of texts with
    their domain in `label_col`; a naive Bayes classifier learns word frequencies from it and
    gives every document a soft membership. Rates are nonnegative sampling rates (0.5: keep half,
    2: repeat) under which the expected token totals of the domains match the targets.

    A null or empty text has no tokens and equal memberships; its rate changes no total. Labelled
    rows of other domains, or without one, are not used. Repeated rows count as often as they occur.
    """
    wanted = sum(targets.values())
    domains = list(targets)
    members = written(domain_memberships(documents, labelled, domains, F.col(id_col), text_col, label_col), "members")
    rate, _ = fit_rates(members, [targets[d] / wanted for d in domains], least_rate)
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), F.col("membership"))
    rated = members.withColumn("rate", rate)  # reads the array that the map then replaces
    return rated.select(F.col("carried").alias(id_col), "n_tokens", named.alias("membership"), "rate")


def repeat_to_targets(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    least_rate: float = 0.0,
) -> DataFrame:
    """Each row as often as its rate says, with its columns unchanged; rates are those of `mix_sources`.

    A rate is computed on the row itself, so rows with a null or repeated id are taken like any other.
    Its fraction is decided by a hash of the id and the text, alike in every run.
    """
    wanted = sum(targets.values())
    domains = list(targets)
    rows = domain_memberships(documents, labelled, domains, F.struct(*documents.columns), text_col, label_col)
    members = written(rows.select("n_tokens", "membership"), "members")
    rate, _ = fit_rates(members, [targets[d] / wanted for d in domains], least_rate)
    chance = F.pmod(F.xxhash64(f"carried.{id_col}", f"carried.{text_col}", F.lit("rate")), F.lit(1_000_000)) / 1_000_000
    times = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    copies = F.explode(F.array_repeat(F.lit(0), times))
    return rows.select("carried", rate.alias("rate")).select("carried", copies).select("carried.*")
