"""Near-duplicate groups of documents by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import least_members
from starloom.llm.hashing import groups, mixed, shingle_sets
from starloom.llm.tables import written

#: Permutations; each gives two values of the signature, its least and its greatest.
PERMUTATIONS = 64
#: Signature values that documents must share to meet in a band; a pair at similarity 0.75 misses all 32 bands once in 180,000,
#: and once in 10,000 if the texts have only 3 and 4 shingles.
BAND_ROWS = 4
#: Neighbours in a band, ordered by another part of the signature, that are looked at to find good partners early.
NEIGHBOURS = 3
#: Pairs whose signatures agree this much less than the threshold are not read in full: over five standard deviations.
MARGIN = 0.2
#: 64-bit words of the bitmap that marks documents to read in full, at most 16 MB of rows.
BITMAP_WORDS = 1 << 20
#: Members of a band that are compared with one another at once; larger bands are split into such blocks.
BLOCK = 256
#: Pairs of signatures, and columns of a matrix of shingles, held in memory at once.
PAIRS_AT_ONCE, COLUMNS_AT_ONCE = 1 << 16, 1 << 14
#: Columns that name a cell: a band and a block of each side.
CELL = ["key", "block", "turn"]

_FACTORS = np.random.default_rng(9).integers(1, 2**63, (2, PERMUTATIONS), dtype=np.uint64) | np.uint64(1)


def minmax_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Least and greatest shingle of each non-empty set under every permutation: one row a set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        values = shingles * _FACTORS[0, k]
        values ^= values >> np.uint64(31)
        values *= _FACTORS[1, k]
        out[:, k] = np.minimum.reduceat(values, starts)
        out[:, PERMUTATIONS + k] = np.maximum.reduceat(values, starts)
    return out


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    n, bands = len(signatures), signatures.shape[1] // BAND_ROWS
    values = signatures.reshape(n, BAND_ROWS, bands)  # the values of a band come from distant permutations
    keys = np.zeros((n, bands), np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys + values[:, i])
    return mixed(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


def sketch(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Size and hash of each document's shingle set, its band keys and a byte of each signature value."""
    id_type = documents.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for group in groups(t or b"" for t in batch["text"]):
                sets = shingle_sets(group, shingle_words)
                out = pd.DataFrame({"id": batch["id"].iloc[done : done + len(group)].to_numpy(), "n_shingles": [len(s) for s in sets]})
                for name in ("set_key", "keys", "signature"):
                    out[name] = None
                full = np.flatnonzero(out["n_shingles"])
                if len(full):
                    chosen = [sets[i] for i in full]
                    signatures = minmax_signatures(chosen)
                    keys = _band_keys(signatures)
                    whole = [int(mixed(s).sum().view(np.int64)) for s in chosen]
                    low = (signatures >> np.uint64(56)).astype(np.uint8) ^ (signatures >> np.uint64(20)).astype(np.uint8)
                    for name, values in (("set_key", whole), ("keys", list(keys)), ("signature", [s.tobytes() for s in low])):
                        column = np.full(len(sets), None, object)
                        column[full] = pd.Series(values, dtype=object).to_numpy()
                        out[name] = column
                done += len(group)
                yield out

    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return chosen.mapInPandas(rows, f"id {id_type}, n_shingles long, set_key long, keys array<long>, signature binary")


def band_members(heads: DataFrame) -> DataFrame:
    """Members of every band that two or more documents share, each with the band's least id as `first`.

    `place` orders a band by signature values that belong to other bands.
    """
    rows = heads.select("id", "signature", F.posexplode("keys").alias("band", "key")).select(
        "key", "id", F.expr("substring(signature, band + 2, 8)").alias("place")
    )
    shared = rows.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return written(rows.join(shared.drop("n"), "key"), "bands")


def neighbours(members: DataFrame) -> DataFrame:
    """Pairs of near neighbours, by `place`, in each band.

    Rows are dealt by ranges of (key, place, id), so a band of any size spreads over tasks and
    no task holds a whole one; members with similar signatures lie side by side.
    """
    ordered = members.select("key", "place", "id").repartitionByRange("key", "place", "id")
    id_type = members.schema["id"].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            both = batch if before is None else pd.concat([before, batch])
            keys, ids = both["key"].to_numpy(), both["id"].to_numpy()
            for step in range(1, NEIGHBOURS + 1):
                met = np.flatnonzero(keys[step:] == keys[:-step])
                yield pd.DataFrame({"a": ids[met], "b": ids[met + step]})
            before = both.tail(NEIGHBOURS)

    return ordered.sortWithinPartitions("key", "place", "id").mapInPandas(rows, f"a {id_type}, b {id_type}")


def best_partners(members: DataFrame) -> DataFrame:
    """For each document the lesser id that it meets in most bands, among their least ids and its neighbours: (a, b)."""
    met = neighbours(members).union(members.select(F.col("first").alias("a"), F.col("id").alias("b")))
    pairs = met.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n"))
    return pairs.groupBy("b").agg(F.max(F.struct("n", "a"))["a"].alias("a")).select("a", "b")


def cells_of_mixed_bands(members: DataFrame, least: DataFrame, heads: DataFrame) -> DataFrame:
    """Members of the bands that hold several components, dealt to cells in which they are to be compared.

    In each band, members outside its largest component (`asks`) are to meet all members. Both sides
    are split into blocks, and each pair of blocks is a cell, so that a cell is small in any band.
    """
    marked = members.join(least, members["id"] == least["node"], "left")
    marked = written(marked.select("key", "id", F.coalesce("least", "id").alias("group")), "groups")
    parts = marked.groupBy("key", "group").agg(F.count("*").alias("n"))
    bands = parts.groupBy("key").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("size")).where("top.n < size")
    bands = bands.select(
        "key",
        F.col("top.group").alias("main"),
        F.ceil(F.col("size") / BLOCK).alias("blocks"),
        F.ceil((F.col("size") - F.col("top.n")) / BLOCK).alias("turns"),
    )
    rows = written(marked.join(bands, "key").join(heads.select("id", "signature"), "id"), "mixed")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        """Rows in one block of their own side and in every block of the other."""
        split, copies = {"block": "blocks", "turn": "turns"}[own], {"block": "blocks", "turn": "turns"}[other]
        placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(split)))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1)))
        return placed.select(*CELL, F.lit(asks).alias("asks"), "id", "group", "signature")

    return dealt(rows, False, "block", "turn").union(dealt(rows.where("group != main"), True, "turn", "block"))


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ordered by cell, in frames that never split a cell."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        begins = len(batch) - int((batch[CELL] == batch[CELL].iloc[-1]).all(axis=1).sum())  # the last cell may go on
        if begins or (rest and (rest[-1][CELL].iloc[-1] != batch[CELL].iloc[0]).any()):
            yield pd.concat([*rest, batch.iloc[:begins]])
            rest = []
        rest.append(batch.iloc[begins:])
    if rest:
        yield pd.concat(rest)


def promising_members(cells: DataFrame, least_alike: float) -> DataFrame:
    """Members of cells whose signature agrees in `least_alike` of its values with one of another component on the other side."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(batches):
            group, asks = frame["group"].to_numpy(), frame["asks"].to_numpy()
            signatures = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)
            number = frame.groupby(CELL, sort=False).ngroup().to_numpy()
            starts = np.searchsorted(number, np.arange(number[-1] + 1))
            sizes = np.bincount(number[~asks], minlength=len(starts))  # in each cell, those who are asked come first
            chosen = np.zeros(len(frame), bool)
            asking = np.flatnonzero(asks)
            slices = np.cumsum(sizes[number[asking]]) // PAIRS_AT_ONCE
            for part in np.split(asking, np.flatnonzero(np.diff(slices)) + 1):
                n = sizes[number[part]]
                left = np.repeat(part, n)
                right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[number[part]], n)
                apart = group[left] != group[right]
                left, right = left[apart], right[apart]
                alike = (signatures[left] == signatures[right]).mean(axis=1) >= least_alike
                chosen[left[alike]] = chosen[right[alike]] = True
            yield frame.loc[chosen, [*CELL, "asks", "id", "group"]]

    ordered = cells.repartition(*CELL).sortWithinPartitions(*CELL, "asks")
    return ordered.mapInPandas(rows, cells.drop("signature").schema)


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set on the left with every set on the right."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(values), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS_AT_ONCE)))
        holds = np.zeros((len(left) + len(right), min(COLUMNS_AT_ONCE, len(values) - start)), np.float32)
        holds[row[part], column[part] - start] = 1
        shared += holds[: len(left)] @ holds[len(left) :].T
    return shared


def links_between_components(cells: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components of which members in a cell share `percent` percent of their shingles."""
    id_type = cells.schema["id"].dataType.simpleString()

    def joined(cell: pd.DataFrame) -> list[tuple]:
        sets = [s for g in groups(cell["text"]) for s in shingle_sets(g, shingle_words)]
        asked = int((~cell["asks"]).sum())
        both = shared_shingles(sets[asked:], sets[:asked])
        sizes = np.array([len(s) for s in sets])
        linked = 100 * both >= percent * (sizes[asked:, None] + sizes[:asked] - both)
        ids, group = cell["id"].tolist(), pd.factorize(cell["group"])[0]
        found = []
        for i in np.flatnonzero(linked.any(axis=1)):
            met = np.flatnonzero(linked[i])
            for j in met:
                if group[j] != group[asked + i]:  # one link is enough to join two components
                    found.append((ids[asked + i], ids[j]))
                    group[group == group[j]] = group[asked + i]
        return found

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(batches):
            found = [link for _, cell in frame.groupby(CELL, sort=False) for link in joined(cell)]
            yield pd.DataFrame(found, columns=["a", "b"])

    chosen = cells.join(rows_of_ids(texts, cells.select("id")), "id")
    ordered = chosen.repartition(*CELL).sortWithinPartitions(*CELL, "asks")
    return ordered.mapInPandas(rows, f"a {id_type}, b {id_type}")


def rows_of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in `ids`, and a few others, found without moving the rows.

    The ids are marked in a bitmap of fixed size, which alone is broadcast; with very many ids more other rows pass.
    """
    word = F.pmod(F.xxhash64("id"), F.lit(BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(id, 1), 64) as int))")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.withColumn("word", word).join(F.broadcast(bitmap), "word")
    return marked.where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def with_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs with the column's value for both of their documents."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def likely_pairs(pairs: DataFrame, heads: DataFrame, least_alike: float) -> DataFrame:
    """Pairs whose signatures agree in at least `least_alike` of their values."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series(dtype=bool)
        same = np.frombuffer(b"".join(a), np.uint8) == np.frombuffer(b"".join(b), np.uint8)
        return pd.Series(same.reshape(len(a), -1).mean(axis=1) >= least_alike)

    return with_sides(pairs, heads, "signature").where(alike("signature_a", "signature_b")).select("a", "b")


def confirmed_pairs(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets share at least `percent` percent of their union."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out: list[bool] = []
        sets_a = (s for g in groups(a) for s in shingle_sets(g, shingle_words))
        sets_b = (s for g in groups(b) for s in shingle_sets(g, shingle_words))
        for x, y in zip(sets_a, sets_b):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    chosen = rows_of_ids(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    return with_sides(pairs, chosen, "text").where(linked("text_a", "text_b")).select("a", "b")


def with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Every document with the `component_id` of its class, null without one.

    Classes with more than a thousandth of all documents, so fewer than a thousand, are sent to
    their documents, which would otherwise all move to one task; others are joined by key.
    """
    key = ["set_key", "n_shingles"]
    many = F.lit(sets.count() / 1000)
    large = F.broadcast(components.where(F.col("copies") > many).drop("copies"))
    small = components.where(F.col("copies") <= many).drop("copies")
    return sets.join(large, key).union(sets.join(large, key, "left_anti").join(small, key, "left"))


def group_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """One row a document: the id, `n_shingles`, `component_id` and `kept` (it is its component's least id).

    Words are runs of characters other than ASCII blanks, with A-Z read as a-z; a document's set
    holds its distinct runs of `shingle_words` words, or all its words as one run if it has fewer.
    Documents are linked if intersection over union is at least `percent` percent. Documents with
    equal sets form a class; one member of each class enters banding over min-max signatures, and
    pairs found there count only after comparing full sets. Each document is first compared with its
    most promising partner, which joins most groups. In bands that still hold several components,
    every pair between components is then compared, so bands of any size lose no link.

    Null, empty and blank texts have an empty set and stay alone. Ids must be unique; rows with a
    null id are returned with their own null component and `kept` true. Other columns are ignored.
    """
    sets = written(sketch(documents, id_col, text_col, shingle_words), "sets")
    # An id is carried with each class, never a list of members, so a class of any size is one row.
    classes = written(
        sets.where("set_key is not null and id is not null")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "classes",
    )
    heads = written(sets.join(classes.select("id"), "id", "left_semi").select("id", "keys", "signature"), "heads")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    least_alike = percent / 100 - MARGIN
    members = band_members(heads)
    pairs = written(likely_pairs(best_partners(members), heads, least_alike), "pairs")
    least = least_members(confirmed_pairs(pairs, texts, shingle_words, percent))
    cells = cells_of_mixed_bands(members, least, heads)
    cells = written(promising_members(cells, least_alike), "cells")
    links = written(links_between_components(cells, texts, shingle_words, percent), "links")
    if not links.isEmpty():
        least = least_members(least.select(F.col("node").alias("a"), F.col("least").alias("b")).union(links))
    components = classes.join(least, classes["id"] == least["node"], "left").select(
        "set_key", "n_shingles", "copies", F.coalesce("least", "id").alias("component_id")
    )
    return with_components(sets, components).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )
