"""Detection and masking of personal data: fixed patterns and a trained sequence model."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.credential_examples import EXAMPLES
from starloom.llm.hashing import groups
from starloom.llm.sequence_model import SequenceModel, credential_spans

KINDS = ("email", "ip", "card", "phone", "credential")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Repeats are possessive where giving characters back could not help, so long runs are read once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses around each `@`, read outwards from it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, leftmost and not overlapping within a kind."""
    found = list(emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """Add `pii_spans` to every document: (kind, start, end) in characters, end exclusive, in order of start.

    Emails, IP addresses, payment cards and phone numbers follow fixed patterns. Credentials come
    from a linear-chain conditional random field over word shapes, trained here from `examples`,
    a small table of marked lines. Kinds may overlap. A null or empty text has no spans; every
    row, repeated ones and null ids too, is read on its own. Other columns are kept.
    """
    model = SequenceModel.trained(examples)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = []
            for group in groups((t or "").encode() for t in batch):
                for data, credentials in zip(group, credential_spans(model, group)):
                    text = data.decode()
                    found = pattern_spans(text)
                    for start, end in credentials:
                        before = len(data[:start].decode())
                        found.append(("credential", before, before + len(data[start:end].decode())))
                    rows.append([{"kind": k, "start": s, "end": e} for k, s, e in _in_order(found)])
            yield pd.Series(rows, dtype=object)

    return documents.withColumn("pii_spans", spans(text_col))


def mask_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each found span replaced by its kind in angle brackets; overlapping spans become one.

    All other columns, whatever their names, are returned unchanged.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if text is None or not len(found):
                out.append(text)
                continue
            parts, done = [], 0
            for s in found:
                if s["start"] >= done:
                    parts += [text[done : s["start"]], f"<{s['kind']}>"]
                done = max(done, s["end"])
            out.append("".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    rows = find_personal_data(documents.select(F.col(text_col).alias("text"), F.struct(*documents.columns).alias("carried")))
    kept = [F.col("carried").getField(c).alias(c) if c != text_col else masked("text", "pii_spans").alias(c) for c in documents.columns]
    return rows.select(*kept)
