"""Removal of byte strings that occur more than once in a corpus.

The corpus is dealt into shards. Each shard lists its suffixes as blocks: suffixes that begin
with the same bytes share a block, named by a 64-bit hash of those bytes, and blocks are kept in
the order of their names. Shards are merged by interleaving these ordered lists, range by range,
which tells each shard which of its blocks others have too. Only suffixes in shared blocks are
refined to a greater depth and merged again, so no suffix is ever sorted with those of other
shards, and text that occurs once leaves after the first, sparse round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import _LETTERS, POWERS, mixed
from starloom.llm.tables import written

#: Bytes of text in a shard, on average.
SHARD_BYTES = 12 << 20

REPLY = "shard long, stage int, part int, bits binary"


class Stretches:
    """Runs of suffix starts of one text that have the same anchor.

    Among the strings of half the wanted length that begin in the first half of a suffix, the
    one with the least hash is its anchor. Equal suffixes have equal anchors, at equal distance.
    """

    def __init__(self, text: bytes, length: int):
        half = length // 2
        data = np.frombuffer(text, np.uint8)
        up, down = POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * up[: len(data)], out=self.sums[1:], dtype=np.uint64)
        self.down, self.length = down, length
        halves = self.names(np.arange(len(data) - half + 1), half)
        least = _sliding_least(halves, length - half + 1)
        # After a start that is its own anchor the next start has a later one, even with equal bytes.
        cut = (least[1:] != least[:-1]) | (halves[: len(least) - 1] == least[:-1])
        self.first = np.concatenate(([0], np.flatnonzero(cut) + 1))
        self.last = np.append(self.first[1:], len(least)) - 1
        self.anchors = least[self.first]
        self.wholes = self.names(self.first, self.last - self.first + length) + np.uint64(1)

    def names(self, starts: np.ndarray, lengths) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts] + np.uint64(1) * np.asarray(lengths).astype(np.uint64))

    def starts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffix starts in the chosen stretches, and the stretch of each."""
        sizes = (self.last - self.first + 1)[chosen]
        stretch = np.repeat(chosen, sizes)
        within = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.first[stretch] + within, stretch


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each `width` neighbouring values, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


class Blocks:
    """The distinct block names of a shard, in order, with what merging the shards said about them."""

    def __init__(self, names: list[np.ndarray]):
        self.names, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *names]), return_counts=True)
        self.twice = counts > 1

    def parts(self, shard: int, stage: int, parts: int) -> pd.DataFrame:
        """The ordered list cut at the borders of equal ranges of names."""
        borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        at = [0, *np.searchsorted(self.names, borders).tolist(), len(self.names)]
        rows = [(shard, stage, i, self.names[a:b].tobytes(), np.packbits(self.twice[a:b]).tobytes()) for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        return pd.DataFrame(rows, columns=["shard", "stage", "part", "names", "bits"])

    def hear(self, replies: pd.DataFrame, parts: int) -> None:
        """Read for each block whether it is repeated and whether this shard is the first to have it."""
        borders = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
        at = np.append(np.searchsorted(self.names, borders), len(self.names))
        self.repeated, self.leads = np.zeros((2, len(self.names)), bool)
        for part, bits in zip(replies["part"], replies["bits"]):
            a, b = at[part], at[part + 1]
            both = np.unpackbits(np.frombuffer(bits, np.uint8))[: 2 * (b - a)].reshape(2, -1).astype(bool)
            self.repeated[a:b], self.leads[a:b] = both

    def places(self, names: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.names, names)


def interleave(lists: pd.DataFrame) -> pd.DataFrame:
    """Merge the shards' ordered lists of one range of names; two bits a block go back to each shard."""
    lists = lists.sort_values("shard")
    names = [np.frombuffer(x, np.uint64) for x in lists["names"]]
    twice = [np.unpackbits(np.frombuffer(b, np.uint8))[: len(x)].astype(np.int64) for b, x in zip(lists["bits"], names)]
    _, first, block = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    repeated = np.bincount(block, weights=1 + np.concatenate(twice))[block] > 1
    leads = np.zeros(len(block), bool)
    leads[first] = True
    ends = np.cumsum([len(x) for x in names])
    bits = [np.packbits(np.concatenate((repeated[e - len(x) : e], leads[e - len(x) : e]))).tobytes() for e, x in zip(ends, names)]
    return pd.DataFrame({"shard": lists["shard"], "stage": lists["stage"], "part": lists["part"], "bits": bits})


class Shard:
    """The texts of one shard and the rounds of refinement that they have been through."""

    def __init__(self, texts: list[bytes], length: int, parts: int):
        self.texts, self.length, self.parts = texts, length, parts

    def stretches(self) -> Iterator[tuple[int, Stretches]]:
        return ((i, Stretches(t, self.length)) for i, t in enumerate(self.texts) if len(t) >= self.length)

    def sparse(self) -> Blocks:
        """Blocks of the first round: anchors, and stretches as wholes."""
        return Blocks([x for _, s in self.stretches() for x in (s.anchors, s.wholes)])

    def refined(self, replies: pd.DataFrame) -> tuple[Blocks, list]:
        """Blocks of the second round: every suffix of stretches whose anchor is shared and whose whole is new."""
        sparse = self.sparse()
        sparse.hear(replies[replies["stage"] == 1], self.parts)
        names, found = [], []
        for i, s in self.stretches():
            whole = sparse.places(s.wholes)
            shared = sparse.repeated[sparse.places(s.anchors)]
            settled = shared & sparse.repeated[whole]
            starts, stretch = s.starts(np.flatnonzero(shared & (~settled | sparse.leads[whole])))
            names.append(s.names(starts, self.length))
            unsure = ~settled[stretch]
            found.append((i, s.first[settled], s.last[settled], starts[unsure], names[-1][unsure]))
        return Blocks(names), found

    def repeats(self, replies: pd.DataFrame) -> list[list[tuple[int, int]]]:
        """Maximal byte ranges of each text that repeated strings cover."""
        blocks, found = self.refined(replies)
        blocks.hear(replies[replies["stage"] == 2], self.parts)
        spans: list[list[tuple[int, int]]] = [[] for _ in self.texts]
        for i, first, last, starts, names in found:
            starts = starts[blocks.repeated[blocks.places(names)]]
            begins = np.concatenate((first, starts))
            ends = np.concatenate((last, starts)) + self.length
            if len(begins):
                order = np.argsort(begins, kind="stable")
                begins, reach = begins[order], np.maximum.accumulate(ends[order])
                new = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
                spans[i] = list(zip(begins[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()))
        return spans


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row a document: the id, `n_bytes`, `kept` (its remaining bytes) and `spans` (removed byte ranges).

    Removes every byte covered by a string of `length` bytes that also starts anywhere else in the
    corpus, the same document included; overlapping occurrences count, strings never cross
    documents, and all are judged on the input. `kept` is binary because a range may end inside
    a character. Null and empty texts stay empty. Each row is a document of its own, so a
    repeated row of at least `length` bytes is removed whole in both places. Other columns are ignored.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_col].dataType.simpleString()
    chosen = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    size = chosen.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    # A bucketed table lets every round read the texts shard by shard without moving them again.
    name = f"shards_{uuid.uuid4().hex}"
    placed = chosen.withColumn("shard", F.pmod(F.xxhash64("id", F.length("text")), F.lit(shards))).repartition(shards, "shard")
    placed.write.bucketBy(shards, "shard").format("parquet").saveAsTable(name)
    texts = spark.table(name).groupBy("shard")
    lists = "shard long, stage int, part int, names binary, bits binary"

    def sparse(rows: pd.DataFrame) -> pd.DataFrame:
        return Shard(list(rows["text"]), length, shards).sparse().parts(rows["shard"].iloc[0], 1, shards)

    def refined(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=["shard", "stage", "part", "names", "bits"])
        return Shard(list(rows["text"]), length, shards).refined(replies)[0].parts(rows["shard"].iloc[0], 2, shards)

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        spans = Shard(list(rows["text"]), length, shards).repeats(replies)
        kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)])) for t, s in zip(rows["text"], spans)]
        found = [[{"start": a, "end": b} for a, b in s] for s in spans]
        return pd.DataFrame({"id": rows["id"], "n_bytes": rows["text"].map(len), "kept": kept, "spans": pd.Series(found, index=rows.index, dtype=object)})

    def merged(blocks: DataFrame) -> DataFrame:
        return written(blocks.groupBy("part").applyInPandas(interleave, REPLY), "replies")

    first = merged(texts.applyInPandas(sparse, lists))
    second = merged(texts.cogroup(first.groupBy("shard")).applyInPandas(refined, lists))
    out = texts.cogroup(first.union(second).groupBy("shard")).applyInPandas(
        cut, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    )
    return out.withColumnRenamed("id", id_col)
