"""Byte-level BPE encoding of whole texts, and its inverse, with a sentencepiece model made from ranks.

A byte-level vocabulary gives each byte string a rank, and an encoder merges the neighbours
whose union has the lowest rank. Sentencepiece does the same with characters and scores, so
the ranks become one of its models without training: every byte is written as one character,
and a piece scores the negative of its rank.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Byte b is written as the character with this number plus b: letters only, so no byte is read as a blank.
FIRST_LETTER = 0x100
#: Pre-tokens whose ids a task remembers besides whole tokens, some 30 MB.
MOST_KNOWN = 1 << 18
#: The last character of Unicode's first plane, which holds nearly all text.
PLANE_END = 0xFFFF


def read_ranks(file: str) -> list[bytes]:
    """The vocabulary of a rank file: one token and its rank a line, ranks 0, 1, 2 and so on."""
    with open(file, "rb") as lines:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(found) != list(range(len(found))) or len(set(found.values())) < len(found):
        raise ValueError("ranks must run from 0 without gaps, each for a token of its own")
    if not {bytes([b]) for b in range(256)} <= set(found.values()):
        raise ValueError("a byte-level vocabulary holds every single byte")
    return [found[i] for i in range(len(found))]


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def as_bytes(letters: str) -> bytes:
    return letters.translate(_BYTES).encode("latin-1")


_LETTERS = {b: FIRST_LETTER + b for b in range(256)}
_BYTES = {letter: b for b, letter in _LETTERS.items()}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, content: bytes) -> bytes:
    """A field of a protocol buffer that holds text or another message."""
    return _varint(number << 3 | 2) + _varint(len(content)) + content


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece i is token i, with an unused unknown piece after the last."""
    normal, unknown, bpe = 1, 2, 2

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece(as_letters(token), -rank, normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    # no dummy prefix, no removal and no escape of blanks: text reaches the merges as it is
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


def _seen_together(pattern: str, first: str, others: list[str]) -> set[str]:
    """Characters that the tokenizer library leaves in one pre-token with `first` before them."""
    ranks = {bytes([b]): b for b in range(256)}
    for other in others:
        ranks.setdefault((first + other).encode(), len(ranks))
    encoding = tiktoken.Encoding("pairs", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return {c for c in others if len(encoding.encode_ordinary(first + c)) == 1}


def _ranges(characters: list[str]) -> str:
    """The inside of a character class for characters in rising order."""
    out: list[list[int]] = []
    for c in map(ord, characters):
        if out and out[-1][1] == c - 1:
            out[-1][1] = c
        else:
            out.append([c, c])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in out)


def split_pattern(pattern: str, last: int = sys.maxunicode) -> str:
    r"""The pattern, for texts of characters up to number `last`, with its classes `\p{L}`, `\p{N}`, `\s` and `\S` spelled out as the tokenizer library reads them.

    Libraries follow different versions of Unicode. Characters too new for this Python are tried with the
    tokenizer library itself: it counts them as letters or numbers, or as neither.
    """
    every = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)  # no halves of pairs
    classes = {r"\s": _ranges(regex.findall(r"\s", every))}
    for name, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        members = regex.findall(name, every)
        new = [c for c in members if unicodedata.category(c) == "Cn"]
        strange = set(new) - _seen_together(f"{name}+|.", example, new)
        classes[name] = _ranges([c for c in members if c not in strange])

    def spelled(found: re.Match) -> str:
        text = found[0]
        if text == r"\S":
            return f"[^{classes[r'\s']}]"
        if not text.startswith("["):
            return f"[{classes[text]}]"
        for name, inside in classes.items():
            text = text.replace(name, inside)
        return text

    return re.sub(r"\[[^\]]*\]|\\p\{[LN]\}|\\[sS]", spelled, pattern)


def token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a model made by `sentencepiece_model`."""
    return [as_bytes(piece) for piece in processor.id_to_piece(list(range(processor.get_piece_size() - 1)))]


class PairEncoder(dict):
    """Packed ids of pre-tokens: whole tokens as they stand, and the model's merges for all others.

    Texts within Unicode's first plane are split by `narrow`, which is the same pattern with fewer
    ranges to try and so several times faster.
    """

    def __init__(self, model: bytes, narrow: str, wide: str):
        self.processor = SentencePieceProcessor(model_proto=model)
        for i, token in enumerate(token_bytes(self.processor)):
            try:
                self[token.decode()] = struct.pack("<I", i)
            except UnicodeDecodeError:  # a part of a character is no pre-token
                pass
        self.most = len(self) + MOST_KNOWN
        self.narrow, self.wide = re.compile(narrow).findall, re.compile(wide).findall

    def __missing__(self, part: str) -> bytes:
        ids = self.processor.encode(as_letters(part.encode()))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < self.most:
            self[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """All ids as little-endian unsigned 32-bit integers."""
        find = self.narrow if len(text.encode("utf-16-le")) == 2 * len(text) else self.wide
        return b"".join(map(self.__getitem__, find(text)))


def encode_texts(documents: DataFrame, ranks_file: str, pattern: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each text as `ids_col`: binary, little-endian unsigned 32-bit integers.

    `ranks_file` lists byte-level tokens in order of their rank and `pattern` splits a text into the
    pre-tokens that are encoded each on its own. Ids equal those of the tokenizer library that reads
    such files, without special tokens. A null or empty text has no ids. Rows are encoded one by one,
    so repeated rows repeat their ids; a column named `ids_col` is replaced, others are kept.
    """
    model = sentencepiece_model(read_ranks(ranks_file))
    # Bounded by the vocabulary and by Unicode.
    shared = documents.sparkSession.sparkContext.broadcast((model, split_pattern(pattern, PLANE_END), split_pattern(pattern)))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PairEncoder(*shared.value)
        for texts in batches:
            yield pd.Series([encoder.encode(text) if text else b"" for text in texts], dtype=object)

    return documents.withColumn(ids_col, encoded(F.col(text_col)))


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of `encode_texts` stand for as `bytes_col`, replacing a column of this name.

    Null ids give no bytes. An id outside the vocabulary fails the job.
    """
    model = encoded.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_file)))

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = token_bytes(SentencePieceProcessor(model_proto=model.value)).__getitem__
        for ids in batches:
            yield pd.Series([b"".join(map(token, memoryview(i).cast("I"))) if i else b"" for i in ids], dtype=object)

    return encoded.withColumn(bytes_col, decoded(F.col(ids_col)))
