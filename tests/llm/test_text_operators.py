"""Corpus operators against brute-force versions, on small invented texts with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from starloom.llm import near_duplicates
from starloom.llm.license_identifiers import IDENTIFIERS
from starloom.llm.license_names import FAMILIES, TEXTS
from starloom.llm.license_scan import Detection, detect, normalized, resolve, rules, scan_licenses
from starloom.llm.near_duplicates import group_near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans
from starloom.llm.quality_rules import apply_quality_rules
from starloom.llm.quality_votes import score_by_neighbours
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.source_mixing import mix_sources, repeat_to_targets
from starloom.llm.token_counts import count_tokens
from starloom.llm.vector_search import top_matches

SCHEMA = "doc_id long, text string, lang string, rate double, score double"  # with names that operators also use


def words(n, seed, letters="abcdefgh"):
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, blank, repeated, near copies, a very long one, odd characters."""
    base = words(120, 1)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", " \n ", base, base, " ".join(near), base.upper(), words(30_000, 2), words(90, 3), words(3, 4), words(3, 4),
        "Été ½ x² 日本 <|endoftext|> it's  two   blanks\r\n\tend", "same line\nsame line\nother " + "a b c d e f g h " * 6,
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1.0, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_counts_equal_the_library(documents, texts, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    found = by_id(count_tokens(documents, file))
    assert [found[i].n_tokens for i in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_packed_pieces_rebuild_every_document_without_gaps(documents, texts, tokenizer_dir):
    file = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    pieces = pack_documents(documents, file, window=64).collect()
    for i, text in enumerate(texts):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(x for _, x in own) == ids.tobytes()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    padding = sum(0 if n & (n - 1) == 0 else 64 - n for n in sequences.values())
    assert max(sequences.values()) <= 64 and padding < 0.1 * sum(sequences.values())


def least_linked(texts):
    """Shingle sets and least linked document of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    least, before = list(range(len(texts))), None
    while least != before:
        before = list(least)
        for i, j in links:
            least[i] = min(least[i], least[j])
    return sets, least


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets, least = least_linked(texts)
    found = by_id(group_near_duplicates(documents))
    assert [found[i].component_id for i in range(len(texts))] == least
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_in_a_band_of_many_components_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # several cells for each band
    r, base, texts = random.Random(5), words(200, 6).split(), []
    for _ in range(150):  # invented copies around the threshold: some pairs are linked, most are not
        copy = list(base)
        for at in r.sample(range(200), r.randint(2, 9)):
            copy[at] = f"x{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    _, least = least_linked(texts)
    assert 1 < len(set(least)) < 150
    found = by_id(group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].component_id for i in range(150)] == least


def test_repeated_passages_equal_brute_force(documents, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 40] for t in data for i in range(len(t) - 39))
    found = by_id(remove_repeated_passages(documents, length=40))
    for i, t in enumerate(data):
        drop = bytearray(len(t))
        for at in range(len(t) - 39):
            if seen[t[at : at + 40]] > 1:
                drop[at : at + 40] = b"\1" * 40
        assert bytes(found[i].kept) == bytes(b for b, d in zip(t, drop) if not d)


def test_quality_counts_equal_brute_force(documents, texts):
    found = by_id(apply_quality_rules(documents, documents.where("doc_id in (3, 8)").select("doc_id")))
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        twice = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if twice[x] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if x.split()]
        assert (found[i].n_words, found[i].n_repeat_words, found[i].n_dup_lines) == (len(w), len(repeated), len(lines) - len(set(lines)))
        assert found[i].base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert found[3].kept and not found[1].kept


def test_personal_data_patterns_equal_plain_expressions():
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    r = random.Random(3)
    for _ in range(5000):
        text = "".join(r.choice("a@.1+- (9.2@é,0-") for _ in range(r.randint(0, 60)))
        wanted = [(k, *m.span()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]
        assert sorted(pattern_spans(text)) == sorted(wanted)


def test_credentials_are_found_and_masked(spark):
    # made-up credential and address
    rows = [(1, 'é token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", mail x@y.org'), (2, None), (3, "call 12 of 40 = 3 words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(find_personal_data(df))
    assert [s.kind for s in found[1].pii_spans] == ["credential", "email"] and not found[2].pii_spans and not found[3].pii_spans
    assert by_id(mask_personal_data(df))[1].text == 'é token = "<credential>", mail <email>'


def test_licenses_by_phrase_and_rule(spark):
    rows = [(1, "Under the MIT License."), (2, "licensed under the GNU General Public License, version 3"), (3, None), (4, "mit der Zeit")]
    found = by_id(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(p.word, p.label) for p in found[1].phrases] == [(0, "mit")]
    assert [d.label for d in found[2].detections] == ["gpl-3"]
    assert found[3].n_words == 0 and not found[4].detections and found[4].score == 0


def matches_of(pattern):
    """All texts that a name pattern matches, with gaps left empty."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\]|\.\{[^}]*\}|([^()])\?", pattern)
    if not part:
        return {pattern}
    group, optional, letters, letter = part.groups()
    choices = group.split("|") + [""] * bool(optional) if group is not None else list(letters or "") or [letter or "", ""]
    return set().union(*(matches_of(pattern[: part.start()] + c + pattern[part.end() :]) for c in choices))


def test_keywords_shut_out_no_license_name():
    for pattern in [name for _, names in FAMILIES for name in names] + [text for _, text in TEXTS]:
        for text in matches_of(pattern):
            text = normalized(text.encode())
            every = [Detection(*m.span(), r.label, r.priority, r.confidence) for r in rules() for m in r.pattern.finditer(text)]
            assert every and detect(text) == resolve(every), text


@pytest.mark.parametrize(
    ("notice", "label"),
    [("AGPLv3", "agpl-3"), ("FreeBSD License", "bsd-2"), ("0BSD", "0bsd"), ("Creative Commons Attribution-Non-Commercial", "cc-by-nc")],
)
def test_short_license_names_are_labelled(notice, label):
    assert [d.label for d in detect(normalized(notice.encode()))] == [label]


def test_every_declared_identifier_is_labelled():
    for identifier, label in IDENTIFIERS.items():
        for suffix in ("", "-only", "-or-later"):
            words = normalized(f"// SPDX-License-Identifier: {identifier}{suffix}\n int x;".encode())
            assert [d.label for d in detect(words)] == [label], identifier
    both = normalized(b"SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT")
    assert [d.label for d in detect(both)] == ["gpl-2", "mit"]


BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. """


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("CC BY 4.0", "cc-by"),
        ("CC BY-SA 4.0", "cc-by-sa"),
        ("https://creativecommons.org/licenses/by-nc/4.0/", "cc-by-nc"),
        (BSD_TEXT + "THIS SOFTWARE IS PROVIDED", "bsd-2"),
        (BSD_TEXT + "3. Neither the name of", "bsd-3"),
        ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ],
)
def test_license_texts_are_labelled(text, label):
    assert [d.label for d in detect(normalized(text.encode()))] == [label]


def test_best_matches_equal_sorting_all_products(spark):
    r = np.random.default_rng(4)
    vectors = np.round(r.normal(size=(300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_matches(df, F.col("vec_id") % 50 == 0, k=7).collect()
    whole = np.floor(vectors * 64).astype(int)
    for q in range(0, 300, 50):
        scores = [(-int(whole[i] @ whole[q]), i) for i in range(300) if i != q]
        own = sorted((m.rank, m.vec_id, m.score) for m in found if m.query_id == q)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:7])]


def test_votes_separate_held_out_texts(spark):
    rows = [(i, words(40, i) if i % 2 else words(40, i, "xyz%!"), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = by_id(score_by_neighbours(df, df.where("doc_id < 120")))
    assert all((scores[i].score > 0.5) == bool(i % 2) for i in range(120, 200))


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, words(60, i, "abcd" if i % 4 else "wxyz"), "p" if i % 4 else "q") for i in range(400)] + [(900, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mix_sources(df, df, {"p": 0.5, "q": 0.5})
    taken = Counter()
    for r in rates.where("n_tokens > 0").collect():
        taken["p" if r.doc_id % 4 else "q"] += r.rate * r.n_tokens
        assert r.rate >= 0
    assert abs(taken["p"] - taken["q"]) < 0.05 * sum(taken.values())
    copies = repeat_to_targets(df, df, {"p": 0.5, "q": 0.5}, least_rate=1.0).groupBy("doc_id").count()
    assert copies.count() == 401


def test_mixing_takes_rows_with_null_and_repeated_ids_like_others(spark):
    rows = [(None, words(30, 1), "p"), (None, words(30, 2), "p")] + [(7, words(30, 3), "p")] * 5 + [(8, None, "p")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    taken = repeat_to_targets(df, df, {"p": 1.0}, least_rate=1.0)
    assert sorted(map(str, taken.collect())) == sorted(map(str, df.collect()))


def test_deduplication_keeps_one_of_repeated_rows_and_all_without_id(spark):
    rows = [(None, words(30, 1), "p"), (None, words(30, 1), "p")] + [(7, words(30, 3), "p")] * 3 + [(9, words(30, 3), "p"), (8, None, "p")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(spark, df, "").collect()) == ["7", "8", "None", "None"]


def test_empty_tables_give_empty_results(documents, spark, tokenizer_dir):
    none = documents.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        count_tokens(none, f"{tokenizer_dir}/byte_bpe_50k.json"), pack_documents(none, f"{tokenizer_dir}/word_bpe_49k.json"),
        group_near_duplicates(none), remove_repeated_passages(none), apply_quality_rules(none, none.select("doc_id")),
        find_personal_data(none), scan_licenses(none), score_by_neighbours(none, none.withColumn("quality", F.lit(1))),
        mix_sources(none, none, {"en": 1.0}), top_matches(vectors, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
