"""Exact nearest vectors by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vectors import common_width, scaled

#: Vectors searched together by one task; every query meets every such block once.
BLOCK = 1 << 15
#: Queries that a task answers together.
QUERIES = 1 << 12
#: First depth to which the sorted lists are read, and its growth until the threshold is met.
FIRST_DEPTH, GROWTH = 64, 4
#: Queries that read the lists together.
GROUP = 256


class SortedLists:
    """A block of integer vectors with, for each dimension, its rows in order of their value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best rows other than its own for each query: query numbers, ids and scores.

        The queries of a group read the lists together, from both ends, and every row met is scored
        for all of them. A row not yet met scores at most what the values at the present depth
        would give together; once that is below the kth best score of every query, no row can enter.
        Equal scores go to the smaller id.
        """
        n = len(self.ids)
        least = -np.inf if queries.dtype.kind == "f" else np.iinfo(queries.dtype).min
        scores = np.full((len(queries), n), least, queries.dtype)
        depth, met, k = 0, np.zeros(n, bool), min(k, n)
        while True:
            depth = min(n, max(FIRST_DEPTH, GROWTH * depth))
            new = np.zeros(n, bool)
            new[self.lists[:depth]] = True
            new[self.lists[n - depth :]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scores[:, new] = queries @ self.vectors[new].T
            places = np.minimum(np.searchsorted(self.ids, own), n - 1)
            mine = self.ids[places] == own
            scores[np.flatnonzero(mine), places[mine]] = least
            kth = np.partition(scores, n - k, axis=1)[:, n - k]
            edges = np.maximum(queries * self.sorted[n - depth], queries * self.sorted[depth - 1])
            if met.all() or (edges.sum(axis=1) < kth).all():
                break
        query, row = np.nonzero((scores >= kth[:, None]) & (scores > least))
        order = np.lexsort((self.ids[row], -scores[query, row], query))
        query, row = query[order], row[order]
        first = np.searchsorted(query, np.arange(len(queries)))
        top = np.arange(len(query)) - first[query] < k
        return query[top], self.ids[row[top]], scores[query[top], row[top]]


def _arithmetic(a: np.ndarray, b: np.ndarray) -> type:
    """Floating point where all its sums of products stay exact whole numbers, else 64-bit integers."""
    most = float(np.abs(a.astype(np.float64)).max(initial=0)) * float(np.abs(b.astype(np.float64)).max(initial=0)) * a.shape[1]
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 20, factor: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k rows with the greatest inner product for each query row: `query_id`, `rank`, the id and `score`.

    Components become whole numbers by `floor(factor * x)`. Rows are dealt into blocks and the
    queries into groups by a hash of their id; each pair of them is one task's work with the
    threshold algorithm, and a query's best rows of all blocks are merged at the end. Results are
    exact, with ties to the smaller id.

    A row whose vector is null or holds a null or non-finite component takes no part, nor does one
    with a null id or with another number of components than most vectors have. Of rows with one id, the least
    vector counts. Sums beyond 64 bits wrap around.
    """
    whole = scaled(F.col(vector_col), factor)
    rows = (
        vectors.select(F.col(id_col).alias("id"), whole.alias("v"), is_query.alias("q"))
        .where("id is not null and v is not null")
        .groupBy("id")
        .agg(F.min(F.struct("v", "q")).alias("r"))
        .select("id", "r.v", "r.q")
    )
    rows = rows.where(F.size("v") == common_width(rows, "v"))
    size = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    blocks, parts = -(-size["n"] // BLOCK) or 1, -(-size["q"] // QUERIES) or 1
    id_type = rows.schema["id"].dataType.simpleString()

    def place(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    candidates = rows.select(place(blocks, 1).alias("block"), every(parts).alias("part"), "id", "v")
    queries = rows.where("q").select(every(blocks).alias("block"), place(parts, 2).alias("part"), "id", "v")

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            block, wanted = np.stack(found["v"]), np.stack(asked["v"])
            kind = _arithmetic(block, wanted)
            lists = SortedLists(found["id"].to_numpy(), block.astype(kind))
            for at in range(0, len(asked), GROUP):
                own = asked["id"].to_numpy()[at : at + GROUP]
                query, ids, scores = lists.best(wanted[at : at + GROUP].astype(kind), k, own)
                out.append(pd.DataFrame({"query_id": own[query], "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    pairs = candidates.groupBy("block", "part").cogroup(queries.groupBy("block", "part"))
    best = pairs.applyInPandas(search, f"query_id {id_type}, id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
