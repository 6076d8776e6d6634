"""Quality scores by similarity-weighted votes of the nearest labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import groups, word_hashes

#: Buckets of hashed byte triples, dimensions of the latent space, neighbours that vote.
BUCKETS, DIMENSIONS, NEIGHBOURS = 2048, 48, 15
#: Documents projected and compared together.
BLOCK = 256
#: Weight of the repetition features against the byte triples.
REPETITION = 0.7


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row a text: square roots of the shares of its hashed byte triples, and how much its words repeat."""
    words, counts = word_hashes(texts)
    out = np.zeros((len(texts), BUCKETS + 2), np.float32)
    start = 0
    for i, (text, count) in enumerate(zip(texts, counts.tolist())):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(data) >= 3:
            triples = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> 21
            out[i, :BUCKETS] = np.sqrt(np.bincount(triples, minlength=BUCKETS) / len(triples))
        own = words[start : start + count]
        if count > 1:
            repeated = np.count_nonzero(own[1:] == own[:-1]) / (count - 1)
            out[i, BUCKETS:] = REPETITION * np.sqrt(repeated), REPETITION * np.sqrt(1 - repeated)
        start += count
    return out


class LatentVotes:
    """A latent space fitted to labelled texts, with their vectors and labels."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        features = text_features(texts)
        self.mean = features.mean(axis=0)
        centred = features - self.mean
        _, axes = np.linalg.eigh(centred.T @ centred)  # in rising order of the variance they explain
        self.axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.vectors = self.place(features)
        self.labels = labels.astype(np.float32)

    def place(self, features: np.ndarray) -> np.ndarray:
        """Unit vectors of the texts in the latent space."""
        at = (features - self.mean) @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 in the votes of the nearest labelled texts, each vote weighted by cosine similarity."""
        out = np.empty(len(texts))
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), BLOCK):
            near = self.place(text_features(texts[at : at + BLOCK])) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(np.float64) ** 4
            out[at : at + BLOCK] = (weights * self.labels[best]).sum(axis=1) / weights.sum(axis=1)
        return np.clip(out, 0, 1)


def score_by_neighbours(
    documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_labelled: int = 4000
) -> DataFrame:
    """One row a document: the id and `score` from 0 to 1, higher where label 1 is likelier.

    `labelled` holds texts with a 0/1 label; at most `most_labelled` of them, chosen by a hash of
    the id, are fitted and broadcast, so the model does not grow with the corpus. Every document is
    compared with all of these, in blocks. Only the text decides: a null or empty text is scored
    as an empty one, repeated rows score alike, and null labels are not used. Without any labelled
    row every score is 0.5.
    """
    sample = (
        labelled.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_labelled)
        .toPandas()
    )
    model = LatentVotes([t or b"" for t in sample["text"]], sample["label"].to_numpy()) if len(sample) else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if shared.value is None:
                yield pd.Series(0.5, index=range(len(batch)))
            else:
                yield pd.Series(np.concatenate([np.empty(0), *(shared.value.scores(g) for g in groups(t or b"" for t in batch))]))

    return documents.select(F.col(id_col), score(F.col(text_col).cast("binary")).alias("score"))
