"""Near-duplicate documents: compressed MinHash registers or rare shingles propose links, full shingle sets confirm them.

The distinct shingles of a text are dealt to 256 buckets by hash, and each
bucket keeps its smallest hash as a leading-zero count and ten mantissa bits.
Bands of six registers propose pairs; the share of equal registers, corrected
for chance collisions, estimates their similarity; pairs that may reach the
threshold are compared on their full sets. Small sets leave most buckets empty,
so their registers say little. They are bands of another kind, which lose no
pair: in an order of all shingles, rare ones first, two sets that reach the
threshold share one of their first few. Documents with the same set are one
node. A band shared by many nodes is never expanded into all its pairs: each
node is first compared with one node per band, which joins most of them into
components, and only nodes still in different components are compared further.
What a node shares with nobody bounds its similarity to all others: nodes with
little of their own are the ones to compare with first, and pairs that cannot
reach the threshold are never formed.

Texts without a word have an empty set and link with nothing. Null counts as
empty. Rows that repeat a doc_id have the component of that doc_id's rows
together. A null doc_id is treated as the smallest. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.components import components
from pomona.llm.rows import batch, settled
from pomona.llm.words import mix, numbers, window_hashes, word_slices

BUCKETS, BANDS, BAND = 256, 42, 6
MANTISSA = 10
STAR_ROUNDS = 3
"""Rounds that compare each node with one node of its band, before the rest is compared one by one."""

SMALL_SET = 200
"""Pairs with a set below this size are found by their rarest shingles, as too few of their registers differ."""

SAMPLE, COMMON = 100_000, 10
"""Shingles that this many of the sampled small sets hold come last in the order. Any order gives the same links."""


def _has_small_partners(n, percent: int):
    """Whether a set of n shingles can reach the threshold with a small one; holds for all small sets."""
    return n * percent < 100 * SMALL_SET


def _most_different(percent: int) -> int:
    """Of 128 lowest bits, how many may differ at this similarity, with six standard deviations to spare."""
    p = (1 - percent / 100) / 2
    return int(128 * p + 6 * (128 * p * (1 - p)) ** 0.5)


GROUPS = 512
"""Groups of shingles whose numbers are compared as even or odd."""

_ODD = [f"odd_{i}" for i in range(GROUPS // 64)]
_SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("low_a", pa.int64()), ("low_b", pa.int64()), *((c, pa.int64()) for c in _ODD), ("registers", pa.binary()), ("shingles", pa.binary())])
_SETS_DDL = "doc_id long, n long, set_a long, set_b long, low_a long, low_b long, " + "".join(f"{c} long, " for c in _ODD) + "registers binary, shingles binary"
_SIGNS = ["low_a", "low_b", *_ODD, "registers", "shingles"]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each row: first row, row after the last, hashes, start of each row in them."""
    for a, b, w in word_slices(texts):
        h = w.hashes(fold_case=True)
        runs = window_hashes(h, words)
        parts = []
        for i, j in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if j - i >= words:
                part = np.sort(runs[i : j - words + 1])
                parts.append(part[np.r_[True, part[1:] != part[:-1]]])
            else:
                parts.append(window_hashes(h[i:j], j - i) if j > i else h[:0])
        yield a, b, np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Registers of each row; an empty bucket takes the next filled one's. Rows without shingles have zeros."""
    rows = len(starts) - 1
    row, bucket = np.repeat(np.arange(rows), np.diff(starts)), (hashes >> np.uint64(56)).astype(np.int64)
    place = row * BUCKETS + bucket
    first = np.r_[True, place[1:] != place[:-1]] if len(place) else np.zeros(0, bool)
    rest = (hashes[first] & np.uint64((1 << 56) - 1)) | np.uint64(1)
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.int64)  # of the smallest hash: fewer bits, more leading zeros
    mantissa = (rest << (np.uint64(64) - bits.astype(np.uint64))) >> np.uint64(63 - MANTISSA) & np.uint64((1 << MANTISSA) - 1)
    out = np.zeros(rows * BUCKETS, np.uint16)
    out[place[first]] = ((np.uint64(57) - bits.astype(np.uint64)) << np.uint64(MANTISSA)) | mantissa
    out = out.reshape(rows, BUCKETS)
    at = np.where(np.c_[out, out] > 0, np.arange(2 * BUCKETS), 2 * BUCKETS)
    following = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BUCKETS] % BUCKETS
    return np.take_along_axis(out, following, axis=1)


def _odd(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of shingles, whether a row has an odd number. Rows differ in at least as many shingles as bits."""
    rows = len(starts) - 1
    group = np.repeat(np.arange(rows), np.diff(starts)) * GROUPS + (hashes & np.uint64(GROUPS - 1)).astype(np.int64)
    odd = (np.bincount(group, minlength=rows * GROUPS) & 1).astype(bool)
    return np.packbits(odd.reshape(rows, GROUPS), axis=1).view(np.int64)


def _described(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b["doc_id"]
            for i, j, hashes, starts in shingle_sets(b["text"], words):
                sums = [np.r_[np.uint64(0), np.cumsum(x)] for x in (hashes, mix(hashes))]
                a, c = (s[starts[1:]] - s[starts[:-1]] for s in sums)
                found = _registers(hashes, starts)
                n = np.diff(starts)
                registers = [r.tobytes() if k >= SMALL_SET else None for r, k in zip(found, n)]
                shingles = [hashes[x:y].tobytes() if _has_small_partners(y - x, percent) else None for x, y in zip(starts[:-1], starts[1:])]
                odd = _odd(hashes, starts)
                low = np.packbits((found[:, :128] & 1).astype(bool), axis=1).view(np.int64)
                yield batch({"doc_id": ids.slice(i, j - i), "n": n, "set_a": a.view(np.int64), "set_b": c.view(np.int64), "low_a": low[:, 0].copy(), "low_b": low[:, 1].copy(), **{c: odd[:, k].copy() for k, c in enumerate(_ODD)}, "registers": registers, "shingles": shingles}, _SETS)

    return run


_MEMBERS = pa.schema([("node", pa.int64()), ("band", pa.int64())])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash per band of registers. A band takes registers that lie far apart, as neighbours may hold one value."""
    weights = numbers(BAND * BANDS, 7).reshape(BAND, BANDS) | np.uint64(1)
    for b in batches:
        if b.num_rows:
            r = np.frombuffer(b"".join(b["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
            keys = mix((mix(r[:, : BAND * BANDS].reshape(-1, BAND, BANDS).astype(np.uint64) + np.uint64(1)) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
            yield batch({"node": np.repeat(b["node"].to_numpy(), BANDS), "band": keys.ravel().view(np.int64)}, _MEMBERS)


def _rarest(common: np.ndarray, counts: np.ndarray, percent: int):
    """The first shingles of each set, as many as it takes to share one with every set that reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = b["shingles"].to_pylist()
            n = np.array([len(x) // 8 for x in sets], np.int64)
            row, h = np.repeat(np.arange(len(n)), n), np.frombuffer(b"".join(sets), np.int64)
            seen = np.zeros(len(h), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, h), len(common) - 1)
                seen = np.where(common[at] == h, counts[at], 0)
            order = np.lexsort((h, seen, row))
            place = np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n)
            needed = np.where(100 * n >= percent * (n + 1), n - (percent * n + 99) // 100 + 1, 0)  # 0: too small to be like another set
            first = place < needed[row]
            yield batch({"node": b["node"].to_numpy()[row[first]], "band": h[order[first]]}, _MEMBERS)

    return run


def _bands_of_small(small: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``band`` for the rarest shingles of small sets: ``node``, ``shingles``."""
    every = max(1, small.count() // SAMPLE)
    sample = small.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).mapInArrow(_shingles, "node long, shingle long")
    common = sample.groupBy("shingle").agg(F.count("node").alias("n")).where(F.col("n") >= COMMON).toArrow().sort_by("shingle")
    return small.mapInArrow(_rarest(common["shingle"].to_numpy(), common["n"].to_numpy(), percent), "node long, band long")


def _likely(percent: int):
    """Keep pairs whose estimated similarity, with four standard deviations to spare, reaches the threshold, and all with a small set."""
    chance = 2.0**-MANTISSA

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            smaller = np.minimum(b["na"].to_numpy(), b["nb"].to_numpy())
            keep = smaller < SMALL_SET
            if not keep.all():
                large = b.filter(pa.array(~keep))
                x, y = (np.frombuffer(b"".join(large[c].to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("ra", "rb"))
                similar = ((x == y).mean(axis=1) - chance) / (1 - chance)
                t = percent / 100
                spare = 4 * np.sqrt(t * (1 - t) / np.minimum(smaller[~keep], BUCKETS))
                keep[~keep] = similar >= t - spare
            yield b.filter(pa.array(keep)).select(["a", "b"])

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ok = []
            for x, y in zip(b["sa"].to_pylist(), b["sb"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.select(["a", "b"]).append_column("ok", pa.array(ok, pa.bool_()))

    return run


def _full_sets(words: int):
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j, hashes, starts in shingle_sets(b["text"], words):
                sets = [hashes[x:y].tobytes() for x, y in zip(starts[:-1], starts[1:])]
                yield batch({"node": b["node"].slice(i, j - i), "shingles": sets}, schema)

    return run


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and shingle."""
    for b in batches:
        sets = b["shingles"].to_pylist()
        nodes = np.repeat(b["node"].to_numpy(), [len(x) // 8 for x in sets])
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(np.frombuffer(b"".join(sets), np.int64))], ["node", "shingle"])


def _own_shingles(sets: DataFrame) -> DataFrame:
    """How many shingles of each node no other node has; nodes without any are left out."""
    single = sets.mapInArrow(_shingles, "node long, shingle long").groupBy("shingle").agg(F.count("node").alias("nodes"), F.min("node").alias("node")).where("nodes = 1")
    return single.groupBy("node").agg(F.count("shingle").alias("own"))


def _links(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Confirmed links between nodes, enough to join all that reach each other."""
    small = nodes.where("shingles is not null").select("node", "shingles")
    members = nodes.where("registers is not null").select("node", "registers").mapInArrow(_banded, "node long, band long").union(_bands_of_small(small, percent))
    shared = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = settled(members.join(shared.select("band"), "band", "left_semi"))
    involved = members.select("node").distinct()
    large = nodes.where("shingles is null").select("node").join(involved, "node", "left_semi")
    texts = docs.join(large, docs["doc_id"] == large["node"], "left_semi").dropDuplicates(["doc_id"])
    sets = texts.select(F.col("doc_id").alias("node"), "text").mapInArrow(_full_sets(words), "node long, shingles binary")
    sets = settled(sets.union(small.join(involved, "node", "left_semi")))
    signs = settled(nodes.join(involved, "node", "left_semi").select("node", "n", "low_a", "low_b", *_ODD, "registers"))

    def close(x: str, y: str) -> Column:
        """Whether the groups with an odd number of shingles allow the threshold. No link fails this."""
        n_x, n_y = F.col(x.format("n")), F.col(y.format("n"))
        differ = sum((F.bit_count(F.col(x.format(c)).bitwiseXOR(F.col(y.format(c)))) for c in _ODD), F.lit(0))
        return (100 + percent) * differ <= (100 - percent) * (n_x + n_y)

    tested, links, turn = None, None, 0
    while True:
        # Components so far; a band whose nodes are all in one has nothing more to tell.
        where = members.withColumn("part", F.col("node"))
        if links is not None:
            where = members.join(components(links), "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
        if turn and "own" not in members.columns:
            undecided = where.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
            where = settled(where.join(undecided.select("band"), "band", "left_semi"))
            own = _own_shingles(sets.join(where.select("node").distinct(), "node", "left_semi"))
            where = settled(where.join(own, "node", "left").fillna(0, ["own"]))
            members = where.drop("part")
        # Later rounds compare with the node that has the least of its own, among another half of the nodes each time.
        order = F.struct(F.xxhash64("node", F.lit(turn)) % 2 == 0, "own", "node") if turn else F.col("node")
        spread = where.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min_by(F.struct("node", "part"), order).alias("pivot")).where("low < high")
        if turn < STAR_ROUNDS:
            pairs = where.join(spread.select("band", "pivot"), "band").where("part <> pivot.part").select(F.col("node").alias("x"), F.col("pivot.node").alias("y"))
        else:
            # What a pair can share at most, by size, own shingles and bits of either kind, is part of the join.
            open_bands = where.join(spread.select("band"), "band", "left_semi").join(signs.drop("registers"), "node")
            open_bands = settled(open_bands)
            x, y = (F.struct("node", "part", "n", "own", "low_a", "low_b", *_ODD) for _ in range(2))
            differ = F.bit_count(F.col("x.low_a").bitwiseXOR(F.col("y.low_a"))) + F.bit_count(F.col("x.low_b").bitwiseXOR(F.col("y.low_b")))
            smaller, common = F.least("x.n", "y.n"), F.least(F.col("x.n") - F.col("x.own"), F.col("y.n") - F.col("y.own"))
            may = (F.col("x.part") < F.col("y.part")) & (100 * common >= percent * (F.col("x.n") + F.col("y.n") - common)) & close("x.{}", "y.{}") & ((smaller < SMALL_SET) | (differ <= _most_different(percent)))
            left, right = open_bands.select("band", x.alias("x")), open_bands.select(F.col("band").alias("other"), y.alias("y"))
            pairs = left.join(right, (F.col("band") == F.col("other")) & may).select(F.col("x.node").alias("x"), F.col("y.node").alias("y"))
        pairs = pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("x").alias("bands"), F.first("x").alias("x"))
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        if turn < STAR_ROUNDS:
            # One comparison per node and round, with the node it shares most bands with.
            pairs = pairs.groupBy("x").agg(F.max_by(F.struct("a", "b"), "bands").alias("p")).select("p.*").distinct()
        else:
            pairs = pairs.select("a", "b")
        x, y = (signs.select(F.col("node").alias(side), F.struct("n", *_ODD).alias(f"s{side}"), F.col("n").alias(f"n{side}"), F.col("registers").alias(f"r{side}")) for side in "ab")
        sides = pairs.join(x, "a").join(y, "b").where(close("sa.{}", "sb.{}"))
        likely = sides.select("a", "b", "na", "nb", "ra", "rb").mapInArrow(_likely(percent), "a long, b long")
        checked = likely.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b").mapInArrow(_confirmed(percent), "a long, b long, ok boolean")
        checked = settled(checked)
        new = checked.where("ok").select("a", "b")
        links = new if links is None else links.union(new)
        tested = checked.select("a", "b") if tested is None else tested.union(checked.select("a", "b"))
        if turn == STAR_ROUNDS:
            return links
        turn = turn + 1 if checked.where("ok").limit(1).count() else STAR_ROUNDS


def grouped(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of ``words``-word shingles, A-Z in lower
    case, share at least ``percent`` of a hundred parts of their union.
    ``component_id`` is the smallest doc_id reachable over links; that document
    is kept.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), "text")
    described = settled(docs.mapInArrow(_described(words, percent), _SETS_DDL))
    same = ["n", "set_a", "set_b"]
    nodes = settled(described.where("n > 0").groupBy(*same).agg(F.min_by(F.struct("doc_id", *_SIGNS), "doc_id").alias("d")).select(*same, F.col("d.doc_id").alias("node"), *(f"d.{c}" for c in _SIGNS)))
    found = components(_links(docs, nodes, words, percent))
    classes = nodes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    out = described.drop("registers", "shingles").join(classes, same, "left")
    own = F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id"))
    component = F.coalesce("component", "doc_id")
    return out.select(
        own.alias("doc_id"), F.col("n").alias("n_shingles"), F.when(component > -(1 << 63), component).alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, in its columns: of linked documents, the one with the smallest doc_id."""
    stays = grouped(docs, words, percent).where("kept").select(F.col("doc_id").alias("__kept")).distinct()
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("d"), F.col("doc_id").alias("__id"))
    return rows.join(stays, F.col("__id").eqNullSafe(F.col("__kept")), "left_semi").select("d.*")
