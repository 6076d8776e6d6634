"""Matching customers against a comparison of all pairs of invented names."""

import random
from itertools import combinations

from starloom.operators.customer_matches import matching_customers

CUSTOMERS = "id long, customer_first_name string, customer_last_name string, customer_address string"


def one_edit(a: str, b: str) -> bool:
    """Whether one character inserted, deleted or replaced makes `a` equal to `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain(text):
    return " ".join(w for w in (text or "").lower().split(" ") if w)


def expected(rows):
    known = [(i, plain(f"{f} {n}"), plain(a)) for i, f, n, a in rows if plain(f) and plain(n) and plain(a)]
    found = {}
    for (i, x, at), (j, y, there) in combinations(known, 2):
        if i != j and at == there and (x == y or one_edit(x, y)):
            pair = (min(i, j), max(i, j))
            found[pair] = min(found.get(pair, 1), int(x != y))
    return found


def test_matches_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(8)
    rows = []
    for i in range(260):  # invented names of few letters, so that many are close; most live at one address
        first, last = ("".join(r.choice("abé😀") for _ in range(r.randint(1, 3))) for _ in range(2))
        rows.append((i, first, last, r.choice(["Hill 1", "Hill 1", "hill  1 ", "Dale 2"])))
    rows += [(300, "Ann", "Lee", "Oak"), (301, " ANN ", "lee", "oak"), (302, "An", "nLee", "Oak"), (303, "Anne", "Lee", "Oak"),
             (304, None, "Lee", "Oak"), (305, "Ann", "  ", "Oak"), (306, "Ann", "Lee", None), (307, "Nan", "Lee", "Oak"),
             (300, "Anna", "Lea", "Oak"), (308, "Anna", "Lea", "Oak"), (308, "Anna", "Lea", "Oak"), (309, "Ann", "Lee", " ")]
    found = matching_customers(spark.createDataFrame(rows, CUSTOMERS).repartition(3)).collect()
    assert len(found) == len({(f["customer_a"], f["customer_b"]) for f in found})
    assert {(f["customer_a"], f["customer_b"]): f["edits"] for f in found} == expected(rows)


def test_no_customers(spark):
    assert matching_customers(spark.createDataFrame([], CUSTOMERS)).count() == 0
