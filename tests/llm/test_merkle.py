"""The Merkle manifest against a plain recursion over sorted rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from pomona.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, up string"


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return H(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text")))


def climb(level: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """The top of a tree and the neighbours before and after the way of one leaf."""
    way = []
    while len(level) > 1:
        pair = level[at // 2 * 2 : at // 2 * 2 + 2]
        way.append((pair[0], "") if at % 2 else ("", "".join(pair[1:])))
        level = [H(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at //= 2
    return level[0], way


def expected(rows: list[dict], changed) -> set[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {k: sorted((r for r in rows if r["lang"] == k), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for k in langs}
    subroots = [climb([leaf(r) for r in trees[k]], 0)[0] for k in langs]
    out = set()
    for n, k in enumerate(langs):
        leaves = [leaf(r) for r in trees[k]]
        root, above = climb(subroots, n)
        for i, r in enumerate(trees[k]):
            way = climb(leaves, i)[1] + above
            folded = leaf(changed(r))
            for before, after in way:
                folded = H(before, folded, after)
            out.add((r["doc_id"], leaves[i], subroots[n], root, H(*(a + b for a, b in way)), folded, folded == root))
    return out


def changed(r: dict) -> dict:
    hit = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and r["n_chars"] is not None
    return r | {"n_chars": r["n_chars"] + 1} if hit else r


def claim() -> dict:
    return {"n_chars": F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_every_leaf_climbs_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [{"doc_id": i * 3 % 101, "text": "é text " * (i % 5), "lang": "fr" if i % 3 else "de", "source": None if i % 11 == 0 else "a", "n_chars": i} for i in range(101)]
    rows += [{"doc_id": 500, "text": None, "lang": None, "source": None, "n_chars": None}, {"doc_id": 501, "text": "x" * 300_000, "lang": "Æ", "source": "", "n_chars": 5}]
    rows += [{"doc_id": 7, "text": "again", "lang": "de", "source": "b", "n_chars": 1}, {"doc_id": None, "text": "", "lang": "de", "source": "b", "n_chars": 0}]
    docs = spark.createDataFrame([r | {"leaf": "clash", "up": "clash"} for r in rows], SCHEMA)
    got = merkle.audited(docs, claim())
    assert {tuple(r) for r in got.collect()} == expected(rows, changed)


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a", "x", "s", 1, "", "")] * 3, SCHEMA)
    got = merkle.audited(docs).collect()
    assert len(got) == 3 and all(r["verified"] for r in got) and len({r["proof_sha256"] for r in got}) == 2


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "x", "s", 1, "", "")], SCHEMA)
    (row,) = merkle.audited(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof_sha256"] == H("")
    assert merkle.audited(docs.limit(0)).count() == 0
