"""Vector codes against a plain implementation with Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from pomona.llm import codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, id string, code string"


def expected(rows: list[tuple]) -> set[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 4
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(4)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept, key=lambda r: r[0])[:256]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min((far(part, e), n) for n, e in enumerate(book))
    for _ in range(4):
        for p in range(4):
            members: dict[int, list] = {}
            for _, v, _ in kept:
                members.setdefault(near(cut(v)[p], books[p])[1], []).append(cut(v)[p])
            for n, parts in members.items():
                books[p][n] = [sum(c) // len(parts) for c in zip(*parts)]
    found = [(i, [near(part, book) for part, book in zip(cut(v), books)], label) for i, v, label in kept]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    labels: dict = {}
    for _, f, label in found:
        labels[label] = labels.get(label, 0) + sum(d for d, _ in f)
    return {(i, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f), labels[label], digest) for i, f, label in found}


def test_codes_equal_a_plain_implementation(spark):
    rng = np.random.default_rng(3)
    rows = [(i * 7 % 401, rng.normal(0, 0.3, 8).tolist(), None if i % 13 == 0 else i % 5, "clash", "clash") for i in range(401)]
    rows += [(1000 + i, [0.25] * 8, 1, None, None) for i in range(150)]  # a hot vector, which ties with itself
    rows += [(2000, None, 1, "", ""), (2001, [None] + [0.0] * 7, 1, "", ""), (2002, [math.nan] * 8, 1, "", ""), (2003, [math.inf] + [0.0] * 7, 1, "", "")]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    got = codebooks.compressed(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(rows) and got.count() == 551


def test_few_vectors_and_none(spark):
    rows = [(5, [0.5, -0.5, 0.0, 1.0], None, "", ""), (5, [0.5, -0.5, 0.0, 1.0], None, "", ""), (None, [0.1, 0.2, 0.3, 0.4], 2, "", "")]
    got = codebooks.compressed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r["error"] for r in got] == [0, 0, 0] and len({r["code"] for r in got}) == 2
    assert codebooks.compressed(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_only_parts_that_change_entry_are_shuffled(spark):
    """Members that stay and members that arrive meet in the partitions where they are: the union has as many partitions as either."""
    owner = lambda key: key
    stay = spark.sparkContext.parallelize([(i, i) for i in range(10)]).partitionBy(4, owner).mapPartitions(iter, preservesPartitioning=True)
    move = spark.sparkContext.parallelize([(i, -i) for i in range(10)]).partitionBy(4, owner)
    assert stay.union(move).getNumPartitions() == 4
