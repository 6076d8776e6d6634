"""Scan of texts for license notices with ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.license_identifiers import IDENTIFIERS
from starloom.llm.license_names import FAMILIES, NOTICES, TEXTS


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    priority: int
    confidence: float


#: Phrases that are reported wherever they stand, whatever rule covers them.
PHRASES = ((b"under the mit license", "mit"), (b"apache license version 2", "apache-2"), (b"cc by nc", "cc-by-nc"))

_SEPARATORS = bytes(32 if b < 48 or 57 < b < 97 or 122 < b < 128 else b for b in range(256))
#: Parts of a pattern that match different texts: innermost groups, character classes, gaps and optional characters.
_VARIABLE = re.compile(r"\(\?:[^()]*\)\??|\[[^]]*\]\??|\.\{[^}]*\}|[^()]\?")


def keyword_of(name: str) -> bytes:
    """The longest text that every match of a name pattern contains."""
    before = None
    while name != before:
        before, name = name, _VARIABLE.sub("\n", name)
    return max(name.split("\n"), key=len).encode()


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """One rule for each name of a family in each phrasing, then those of the license texts; earlier ones come first."""
    made = []
    for notice, confidence in NOTICES:
        for label, names in FAMILIES:
            for name in names:
                pattern = re.compile(b"(?<= )" + notice.format(name=name).encode() + b"(?= )")
                made.append(Rule(label, keyword_of(name), pattern, len(made), confidence))
    for label, text in TEXTS:
        made.append(Rule(label, keyword_of(text), re.compile(b"(?<= )" + text.encode() + b"(?= )"), len(made), 0.95))
    return tuple(made)


@lru_cache(maxsize=1)
def keywords() -> tuple[bytes, ...]:
    return tuple(sorted({r.keyword for r in rules()}))


def normalized(text: bytes | None) -> bytes:
    """Lower-case ASCII letters, digits and non-ASCII characters as words between single blanks."""
    return b" " + b" ".join((text or b"").lower().translate(_SEPARATORS).split()) + b" "


_LABELS = {normalized(i.encode()).strip(): label for i, label in IDENTIFIERS.items()}
_DECLARATION = re.compile(b"(?<= )spdx licen[sc]e identifier ")
_IDENTIFIER = re.compile(b"(" + b"|".join(sorted(_LABELS, key=len, reverse=True)) + b")(?: only| or later)?(?= )")
_JOINT = re.compile(b"(?: with(?: [^ ]+){1,8}?)? (?:and|or) ")


def declared(words: bytes) -> Iterator[Detection]:
    """Every license of each SPDX declaration, such as `MIT OR Apache-2.0`; these go before detections by rules."""
    for declaration in _DECLARATION.finditer(words):
        start, at = declaration.span()
        while license_ := _IDENTIFIER.match(words, at):
            yield Detection(start, license_.end(), _LABELS[license_[1]], -1, 1.0)
            joint = _JOINT.match(words, license_.end())
            if not joint:
                break
            start = at = joint.end()


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie inside another of better priority or greater length; one of equal spans stays."""
    kept: list[Detection] = []
    reach = -1
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.priority)):
        if d.end > reach:  # spans start in order, so only the farthest end can contain this one
            kept.append(d)
            reach = d.end
    return kept


def detect(words: bytes) -> list[Detection]:
    """SPDX declarations and detections by all rules whose keyword stands in the normalized text, containment resolved."""
    present = {k for k in keywords() if k in words}
    found = [*declared(words)] if b" spdx " in words else []
    if not present:
        return resolve(found)
    found += [
        Detection(m.start(), m.end(), r.label, r.priority, r.confidence)
        for r in rules()
        if r.keyword in present
        for m in r.pattern.finditer(words)
    ]
    return resolve(found)


def phrase_places(words: bytes) -> list[tuple[int, str]]:
    """Every place (index of the first word) of each phrase of `PHRASES`."""
    places = []
    for phrase, label in PHRASES:
        at = words.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((words.count(b" ", 0, at), label))
            at = words.find(b" " + phrase + b" ", at + 1)
    return places


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row a document: the id, `n_words`, `phrases`, `detections` and `score`.

    `phrases` lists (word, label) for each place of a fixed phrase; `detections` lists (word, label,
    confidence) of SPDX declarations and of the signature rules, of which only those whose keyword occurs are tried; a
    detection inside a longer one is suppressed. `score` is the best confidence, 1 for a phrase and
    0 without any finding. Matching is on whole words, with A-Z read as a-z and other ASCII
    characters as separators.

    A null or empty text has no words. Repeated rows repeat their result; other columns are ignored.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    found = "array<struct<word: long, label: string>>"
    schema = f"id {id_type}, n_words long, phrases {found}, detections array<struct<word: long, label: string, confidence: double>>, score double"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = normalized(text)
                phrases, detections = phrase_places(words), detect(words)
                rows.append(
                    (
                        max(words.count(b" ") - 1, 0) if len(words) > 2 else 0,
                        [{"word": w, "label": label} for w, label in phrases],
                        [{"word": words.count(b" ", 0, d.start) - 1, "label": d.label, "confidence": d.confidence} for d in detections],
                        1.0 if phrases else max((d.confidence for d in detections), default=0.0),
                    )
                )
            out = pd.DataFrame(rows, columns=["n_words", "phrases", "detections", "score"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return chosen.mapInPandas(scan, schema).withColumnRenamed("id", id_col)
