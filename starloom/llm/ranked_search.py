"""Exact ranked search of documents for text items, pruned by a tree over each side."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import written

#: Item text, in bytes, whose terms are looked up in one pass over the documents.
PASS_BYTES = 1 << 26
#: Item text, in bytes, that shares a tree and a matrix of terms.
GROUP_BYTES = 1 << 16
#: Numbers in the matrix of a block of documents.
BLOCK_CELLS = 1 << 23
#: Rows in a leaf of each tree.
ITEM_LEAF, DOCUMENT_LEAF = 8, 32
#: Share of the documents searched first, so that all tasks start from scores that the results are sure to reach.
FIRST_SHARE = 1 / 32
#: Parts into which an item's candidates are dealt before its best are chosen.
PARTS = 256

_SPACED = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z read as a-z."""
    return text.translate(_SPACED).split()


@dataclass
class Node:
    """Rows of a matrix, the greatest value of each column among them, and the parts they are split into."""

    rows: np.ndarray
    most: np.ndarray
    parts: tuple[Node, ...] = ()


def grow(matrix: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """A tree over the rows, halved by which of two unlike rows they are more similar to."""
    rows = np.arange(len(matrix)) if rows is None else rows
    own = matrix[rows]
    node = Node(rows, own.max(axis=0))
    if len(rows) > leaf:
        one = own[np.argmin(own @ own[0])]
        other = own[np.argmin(own @ one)]
        order = np.argsort(own @ one - own @ other, kind="stable")
        half = len(rows) // 2
        node.parts = (grow(matrix, leaf, rows[order[:half]]), grow(matrix, leaf, rows[order[half:]]))
    return node


class Best:
    """The k best documents found for each item; only scores of at least `least` count."""

    def __init__(self, least: np.ndarray, k: int):
        self.least = least
        self.scores = np.zeros((len(least), k), np.int64)
        self.ids = np.full((len(least), k), np.iinfo(np.int64).max)

    def needed(self, items: np.ndarray) -> np.ndarray:
        """The score that a document needs to enter each item's list, or to tie with its last."""
        return np.maximum(self.least[items], self.scores[items, -1])

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scores (items by documents), equal ones by the smaller id."""
        able = (scores >= self.needed(items)[:, None]).any(axis=1)
        items, scores = items[able], scores[able].astype(np.int64)
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[items], scores])
        ids = np.hstack([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))])
        order = np.lexsort((ids, -scores), axis=-1)[:, :k]
        self.scores[items] = np.take_along_axis(scores, order, axis=1)
        self.ids[items] = np.take_along_axis(ids, order, axis=1)


def search(item: Node, document: Node, wanted: np.ndarray, held: np.ndarray, numbers: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Score all pairs of items and documents below two nodes but those that cannot enter a list.

    No document of a node scores more for any item of the other than the product of both nodes'
    maxima. If that is less than every one of these items still needs, the whole batch is left out.
    """
    if item.most @ document.most < best.needed(numbers[item.rows]).min():
        return
    if not item.parts and not document.parts:
        best.add(numbers[item.rows], ids[document.rows], wanted[item.rows] @ held[document.rows].T)
        return
    items, documents = item.parts or (item,), document.parts or (document,)
    pairs = [(i, d) for i in items for d in documents]
    for i, d in sorted(pairs, key=lambda pair: -(pair[0].most @ pair[1].most)):  # high scores early raise what is needed
        search(i, d, wanted, held, numbers, ids, best)


@dataclass
class Group:
    """Items that are searched together: their numbers, their terms and the weight of each term for each."""

    numbers: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def item_groups(found: list[dict[int, int]], sizes: list[int], weight: np.ndarray) -> list[Group]:
    """Items dealt in order into groups of bounded text. Weights are such that every score is an exact whole number."""
    groups = []
    part = np.cumsum(sizes) // GROUP_BYTES
    for numbers in np.split(np.arange(len(found)), np.flatnonzero(np.diff(part)) + 1):
        columns = sorted(set().union(*(found[i] for i in numbers)))
        if columns:
            place = {t: c for c, t in enumerate(columns)}
            weights = np.zeros((len(numbers), len(columns)), np.int64)
            for row, i in enumerate(numbers):
                for term, count in found[i].items():
                    weights[row, place[term]] = count * weight[term]
            exact = weights.sum(axis=1).max() * 10**6 < 2**53  # no document has a term's part above 10^6
            groups.append(Group(numbers, np.array(columns), weights.astype(np.float64 if exact else np.int64)))
    return groups


def term_counts(documents: DataFrame, known: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """For each document its id, `n` (all terms) and, for known terms only, `terms` and `counts`."""
    shared = documents.sparkSession.sparkContext.broadcast(known)  # bounded by PASS_BYTES

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in texts:
            rows = []
            for text in batch:
                held = Counter(terms(text or b""))
                met = [t for t in held if t in number]
                rows.append((held.total(), [number[t] for t in met], [held[t] for t in met]))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    found = documents.select(F.col(id_col).alias("id"), counted(F.col(text_col).cast("binary")).alias("found"))
    return found.select("id", "found.*")


def best_documents(counts: DataFrame, groups: list[Group], total: int, words: int, least: np.ndarray, k: int) -> DataFrame:
    """Each task's k best documents for every item: (item, doc, score)."""
    shared = counts.sparkSession.sparkContext.broadcast((groups, least))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, least = shared.value
        trees = [grow(g.weights, ITEM_LEAF) for g in groups]
        best = Best(least, k)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            row = np.repeat(np.arange(len(ids)), sizes)
            term = batch.column("terms").flatten().to_numpy()
            count = batch.column("counts").flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * n * total // words
            part = 10**9 * count // (1000 * count + 12 * length[row])
            for group, tree in zip(groups, trees):
                column = np.minimum(np.searchsorted(group.terms, term), len(group.terms) - 1)
                own = np.flatnonzero(group.terms[column] == term)
                block = max(BLOCK_CELLS // len(group.terms), DOCUMENT_LEAF)
                for start in range(0, len(ids), block):
                    cells = own[slice(*np.searchsorted(row[own], (start, start + block)))]
                    held = np.zeros((min(block, len(ids) - start), len(group.terms)), group.weights.dtype)
                    held[row[cells] - start, column[cells]] = part[cells]
                    documents = grow(held, DOCUMENT_LEAF)
                    search(tree, documents, group.weights, held, group.numbers, ids[start : start + block], best)
        item, place = np.nonzero(best.scores >= least[:, None])
        yield pa.RecordBatch.from_pydict({"item": item, "doc": best.ids[item, place], "score": best.scores[item, place]})

    return counts.where("id is not null").mapInArrow(found, "item long, doc long, score long")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The k documents that score highest for each item: the item's id, `rank` from 1, the document's id and `score`.

    A document's score adds, for each term of the item, repeats included, the term's weight (it falls
    with the number of documents that hold it) times a part that grows with the term's count in the
    document and falls with the document's length. All is whole-number arithmetic but the logarithm in
    the weights, so results do not depend on how rows are spread. Only scores above 0 are returned,
    equal ones by ascending document id.

    Each task lays a tree over its documents and one over the items, and leaves out every pair of
    branches whose maxima show that no document of one can enter the list of any item of the other.

    Null and empty texts have no terms. Document ids are whole numbers; a document without one counts
    in the statistics but is not ranked, and repeated rows are ranked each. Every row of `items` is
    answered, so repeated items repeat their rows. Without documents or items the result is empty.
    """
    spark = documents.sparkSession
    item_type, id_type = items.schema[item_col].dataType.simpleString(), documents.schema[id_col].dataType.simpleString()
    chosen = items.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    if passes > 1:
        chosen = written(chosen.withColumn("pass", F.pmod(F.monotonically_increasing_id(), F.lit(passes))), "items")
    out = spark.createDataFrame([], f"{item_col} {item_type}, rank int, {id_col} {id_type}, score long")
    for i in range(passes):
        asked = (chosen.where(F.col("pass") == i) if passes > 1 else chosen).select("id", "text").collect()
        ranked = _one_pass(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), asked, k)
        if ranked is not None:
            names = spark.createDataFrame([(j, r["id"]) for j, r in enumerate(asked)], f"item long, name {item_type}")
            part = ranked.join(F.broadcast(names), "item")  # as many rows as the pass has items
            out = out.union(part.select("name", "rank", F.col("doc").cast(id_type), "score"))
    return out


def _one_pass(documents: DataFrame, asked: list, k: int) -> DataFrame | None:
    """Ranks for items of bounded text: (item, rank, doc, score), items by their place in `asked`."""
    known: dict[bytes, int] = {}
    found = []
    for row in asked:
        held = Counter(terms(bytes(row["text"] or b"")))
        found.append({known.setdefault(t, len(known)): c for t, c in held.items()})
    counts = written(term_counts(documents, known, "id", "text"), "terms")
    total, words = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not known or not words:
        return None
    holding = np.zeros(len(known), np.int64)
    for term, n in counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # at most all item terms
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()])
    groups = item_groups(found, [len(r["text"] or b"") for r in asked], weight)

    def top(rows: DataFrame, *within: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("item", *within).orderBy(F.desc("score"), "doc"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    def ranked(rows: DataFrame, least: np.ndarray) -> DataFrame:
        parts = best_documents(rows, groups, total, words, least, k).withColumn("part", F.spark_partition_id() % PARTS)
        return top(top(parts, "part").drop("rank"))

    # The kth score among any documents is one that the kth result of all documents reaches.
    least = np.ones(len(asked), np.int64)
    for row in ranked(counts.sample(FIRST_SHARE, seed=1), least).where(F.col("rank") == k).collect():
        least[row["item"]] = row["score"]
    return ranked(counts, least)
