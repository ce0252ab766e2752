"""Similar labels against a comparison of all pairs, on labels made up for the test."""

from __future__ import annotations

import random

from strata.plans.labels import similar_labels


def one_error_apart(a: str, b: str) -> bool:
    a, b = ("".join(c.lower() if c.isascii() else c for c in x) for x in (a, b))
    edits = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i : i + 2][::-1] + a[i + 2 :] for i in range(len(a))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return b in edits or replaced or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(8)
    labels = sorted({"".join(draw.choices("abAé ", k=draw.randint(0, 5))) for _ in range(400)} | {"x" * 3000, "x" * 2999 + "y", "Sales", "Slaes", "SALES"})
    table = spark.createDataFrame([(x,) for x in labels + labels[:5] + [None]], "label string")
    got = sorted(map(tuple, similar_labels(table).collect()))
    assert got == sorted((a, b) for i, a in enumerate(labels) for b in labels[i + 1 :] if one_error_apart(a, b))
