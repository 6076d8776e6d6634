import math
import random
import re
from collections import Counter

import numpy as np

from starloom.llm import ranked_search
from starloom.llm.ranked_search import Best, grow, rank_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(documents, items, k):
    """Every document scored for every item."""
    counts = [(doc, Counter(_terms(text))) for doc, text in documents]
    total = sum(1 for _, c in counts if c)
    words = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counts:
            if held and doc is not None:
                length = 75 + 25 * held.total() * total // words
                score = 0
                for term in _terms(text):
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * held[term] // (1000 * held[term] + 12 * length))
                scores.append((-score, doc))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(out)


def _rows(n):
    random.seed(n)
    words = ["Haus", "tree", "ÉTÉ", "été", "x1", "the", "of", "and", "rare", *[f"w{i}" for i in range(60)]]
    texts = [" -".join(random.choices(words, [1 / (i + 1) for i in range(len(words))], k=random.randint(1, 40))) for _ in range(n)]
    documents = [(i, t) for i, t in enumerate(texts)]
    documents += [(n, None), (n + 1, ""), (n + 2, "... !"), (None, texts[0]), (n + 3, texts[0]), (n + 4, texts[0]), (n + 5, "the " * 5000)]
    items = [(i, t) for i, t in enumerate(texts[:25])] + [(90, None), (91, ""), (92, "unseen"), (93, "the the of"), (94, "x1" * 3)]
    return documents, items


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_SHARE", 0.5)
    documents, items = _rows(400)
    rows = spark.createDataFrame([(d, t, 1) for d, t in documents], "doc_id long, text string, score int").repartition(5)
    found = rank_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(documents, items, 7)


def test_items_in_several_passes_and_groups(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_BYTES", 1500)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 300)
    documents, items = _rows(60)
    found = rank_documents(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=3
    )
    assert sorted(map(tuple, found.collect())) == expected(documents, items, 3)


def test_nothing_to_search(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []


def test_branches_are_left_out():
    """Documents that share nothing with an item are not scored once its list is full."""
    held = np.zeros((1024, 8))
    held[:512, :4] = 5 + np.arange(512)[:, None] % 7
    held[512:, 4:] = 1
    wanted = np.array([[1.0, 1, 1, 1, 0, 0, 0, 0]])
    scored = []

    class Watched(Best):
        def add(self, items, ids, scores):
            scored.extend(ids.tolist())
            super().add(items, ids, scores)

    best = Watched(np.ones(1, np.int64), 5)
    search(grow(wanted, 8), grow(held, 32), wanted, held, np.array([0]), np.arange(1024), best)
    assert best.ids[0].tolist() == [6, 13, 20, 27, 34] and best.scores[0].tolist() == [44] * 5
    assert max(scored) < 512
