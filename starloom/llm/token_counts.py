"""Token counts of whole texts without merging the words that are single tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.pretokens import WordEncoder, prove_whole_tokens


@lru_cache(maxsize=1)
def _encoder(definition: str, whole: frozenset[str]) -> WordEncoder:
    return WordEncoder(Tokenizer.from_str(definition), len, sum, dict.fromkeys(whole, 1))


def count_tokens(documents: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` to the documents, replacing columns of these names.

    `tokenizer_file` defines a byte-level BPE tokenizer; it is read once, on the caller's side,
    where every vocabulary entry is tried: those that encode alone as their own id count as one
    token wherever they stand as a pre-token, and only other pre-tokens are merged. Counts equal
    the library's for the whole text, special tokens spelled in a text included. A null or empty
    text has 0 tokens. Each row is counted on its own, so repeated rows repeat their counts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(
        (definition, prove_whole_tokens(Tokenizer.from_str(definition)))  # bounded by the vocabulary
    )

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(*shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else 0 for t in texts], dtype="int64")

    text = F.col(text_col)
    return (
        documents.withColumn("n_tokens", tokens(text))
        .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
