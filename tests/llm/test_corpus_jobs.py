"""The corpus jobs on a folder of tables, column by column against plain Python over the whole texts."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for these tests: personal data, license notices, repeated lines and odd texts.
INVENTED = [
    None, "", " \n\t ",
    "Mail jo@ex-ample.org, call +44 (20) 7946-0958; host 10.0.0.255 not 10.0.0.256. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. é jo@x.io",
    "Under the MIT License and, again, under the mit license. Apache License, Version 2. CC BY NC 4.0",
    "one line\nother # line\none line\n\n\none line | 5 %\n" + "a b c d e f g h " * 6,
    "<|endoftext|> 'tis   a é\U0001f600 text　with   odd blanks 12345",
]


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    more = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(INVENTED)], "doc_id long, text string")
    given.unionByName(more, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def check(found, texts, expected, *columns):
    """One row for each document, with the expected values in `columns`."""
    rows = found.select("doc_id", *columns).collect()
    assert len(rows) == len(texts)
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: expected(t) for i, t in texts.items()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, folder, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(hash(d[k : k + 400]) for d in data.values() for k in range(len(d) - 399))

    def expected(text):
        d = text.encode()
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 399):
            if seen[hash(d[k : k + 400])] > 1:
                gone[k : k + 400] = True
        runs = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        return len(d), int(gone.sum()), runs, sha256(bytes(b for b, g in zip(d, gone) if not g))

    check(jobs.repeated_passages(spark, folder), texts, expected, "n_bytes", "n_removed", "n_spans", "kept_sha256")


def test_token_counts(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def expected(text):
        n = len(library.encode(text, add_special_tokens=False).ids)
        return len(text.encode()), n, n > 1024

    check(jobs.token_counts(spark, folder), texts, expected, "n_bytes", "n_tokens", "over_limit")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(rules.items())
             for m in re.finditer(pattern, text) if valid(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark, folder, texts):
    def expected(text):
        spans = base_spans(text)
        kinds = Counter(s[0] for s in spans)
        return *(kinds[k] for k in ("email", "ip", "card", "phone")), sha256(",".join("%s:%d:%d" % s for s in spans).encode())

    found = jobs.personal_data(spark, folder)
    check(found, texts, expected, "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    for r in found.collect():
        assert {"%s:%d:%d" % s for s in base_spans(texts[r["doc_id"]])} <= set(r["spans"].split(","))


def test_quality_rules(spark, folder, texts):
    def expected(text):
        words = WORD.findall(text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    found = jobs.quality_rules(spark, folder)
    check(found, texts, expected, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert found.where("kept and base_failed").count() == 0


def test_license_notices(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

    def expected(text):
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    found = jobs.license_notices(spark, folder)
    check(found, texts, expected, "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) for r in found.collect())


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    rows = jobs.packed_documents(spark, folder).collect()
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(piece), zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]])) == (r["length"], r["ids_crc32"], r["doc_tokens"])
    for whole, place, sizes in (("doc_id", "start", {i: len(x) for i, x in ids.items()}), ("sequence_id", "offset", None)):
        ends = defaultdict(int)
        for r in sorted(rows, key=lambda r: (r[whole], r[place])):
            assert r[place] == ends[r[whole]]
            ends[r[whole]] += r["length"]
        assert ends == sizes if sizes else max(ends.values()) <= 2048


def test_encoded_texts(spark, folder, texts):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=jobs.RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def expected(text):
        ids = library.encode_ordinary(text)
        return len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text.encode())

    check(jobs.encoded_texts(spark, folder), texts, expected, "n_tokens", "ids_sha256", "decoded_sha256")
