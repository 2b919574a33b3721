"""Language-model scores of texts: context-tree weighting over bytes, next to a smoothed word model.

Training counts which byte follows each context of up to five bytes. A byte is
eight binary decisions, and for each decision a Krichevsky-Trofimov estimate
exists at every depth of context. The weights with which depths are mixed
follow from how well each predicts the training bytes, so frequent contexts
speak for themselves and rare ones lean on shorter ones.

Both models learn from whole texts in lower case (A-Z) with an end mark. The
tree has every context of the training texts, so it grows with them. It is a
table spread over tasks by the last three bytes; only contexts of two bytes and
fewer, whose number does not depend on the corpus, are weighted in one place.
Frequent words and byte sequences are known to every task, and the texts' other
ones are joined with their counts and scores by a shuffle.

Null counts as an empty text, which is an end mark only. Rows that repeat a
doc_id and a text are one document. Without training texts all decisions are
even. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch, saved, training_split
from pomona.llm.words import SLICE_BYTES, row_slices, split_words, text_buffer

DEPTH = 5
KNOWN_GRAMS = 4_000_000
"""At most so many sequences of DEPTH + 1 bytes, the most frequent ones, are known to every task."""
FREQUENT = 2.5e-7
"""Words of at least this share of the training tokens are known to every task."""
END_WORD = np.uint64(0x454E44)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HELD = 4_000_000
_TOGETHER = 200_000
_GRAM = (1 << 8 * (DEPTH + 1)) - 1
_NOTHING = np.uint64(2**64 - 1)


def events(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of these texts and their end marks with the DEPTH bytes before, as one number; start of each text.

    The byte itself is lowest and the one just before it highest, so that in
    order of these numbers contexts with the same last bytes are neighbours.
    """
    lengths = np.diff(starts)
    at = np.cumsum(np.r_[DEPTH, lengths + DEPTH])
    line = np.zeros(at[-1] + 1, np.uint64)
    place = np.arange(lengths.sum()) + np.repeat(at[:-1] - np.r_[0, np.cumsum(lengths)[:-1]], lengths)
    line[place] = _LOWER[data[starts[0] : starts[-1]]]
    codes = line[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        codes |= line[DEPTH - k : -k] << np.uint64(8 * (DEPTH + 1 - k))
    keep = np.zeros(len(line), bool)
    keep[place] = True
    keep[at[:-1] + lengths] = True
    return codes[keep[DEPTH:]], np.r_[0, np.cumsum(lengths + 1)]


def _summed(find: Callable[[np.ndarray, np.ndarray, pa.RecordBatch], np.ndarray], name: str):
    """Count the values that ``find`` returns for some rows, adding up within a task before rows leave it."""
    schema = pa.schema([(name, pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            values = np.concatenate([v for v, _ in held])
            order = np.argsort(values)
            values, n = values[order], np.concatenate([c for _, c in held])[order]
            first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            return values[first], np.add.reduceat(n, first)

        def out() -> pa.RecordBatch:
            values, n = merged()
            return batch({name: values.astype(np.uint64).view(np.int64), "n": n}, schema)

        for b in batches:
            data, starts = text_buffer(b["text"])
            for i, j in row_slices(starts):
                held.append(np.unique(find(data, starts[i : j + 1], b.slice(i, j - i)), return_counts=True))
                size += len(held[-1][0])
            if size > _HELD:
                held = [merged()]
                size = len(held[0][0])
                if size > _HELD // 2:
                    yield out()
                    held, size = [], 0
        if held:
            yield out()

    return run


def _words(data: np.ndarray, starts: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    words = split_words(data, starts).hashes(fold_case=True)
    return np.r_[words, np.full(len(starts) - 1, END_WORD)]


def _grams(data: np.ndarray, starts: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    """The events of these texts, with one more bit for those of texts that are held out."""
    codes, first = events(data, starts)
    held_out = rows["held_out"].to_numpy(zero_copy_only=False).astype(np.uint64)
    return codes | np.repeat(held_out << np.uint64(8 * (DEPTH + 1)), np.diff(first))


_LOG_GAMMA = np.array([0.0, *(math.lgamma(k / 2) for k in range(1, 4096))])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for multiples of 1/2 above 0: small ones from a table, others by Stirling's series."""
    twice = np.minimum(2 * x, len(_LOG_GAMMA)).astype(np.int64)
    large = np.flatnonzero(twice == len(_LOG_GAMMA))
    out = _LOG_GAMMA.take(twice, mode="clip")
    y = x.flat[large]
    out.flat[large] = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y)
    return out


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _decisions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of 0 and 1 at the 255 decisions of each row of byte counts, decision 1 first, children of k at 2k and 2k + 1."""
    tree = np.zeros((len(counts), 512))
    tree[:, 256:] = counts
    for level in range(7, -1, -1):
        a = 1 << level
        tree[:, a : 2 * a] = tree[:, 2 * a : 4 * a : 2] + tree[:, 2 * a + 1 : 4 * a : 2]
    return tree[:, 2:512:2], tree[:, 3:512:2]


@dataclass
class ContextTree:
    """Contexts by depth and value, and for each the log10 probability of every next byte."""

    depth: np.ndarray
    context: np.ndarray
    scores: np.ndarray


def weighted(cells: pd.DataFrame) -> ContextTree:
    """The tree of a few contexts in memory, with all next bytes, to look into a model.

    ``cells`` has ``depth``, ``context`` (the last byte lowest), ``byte`` and
    count ``n``, and a root.
    """
    keys, counts = [], []
    for d in range(DEPTH + 1):
        at = cells[cells["depth"] == d]
        context, row = np.unique(at["context"].to_numpy(np.int64), return_inverse=True)
        dense = np.zeros((len(context), 256))
        dense[row, at["byte"].to_numpy(np.int64)] = at["n"]
        keys.append(context)
        counts.append(dense)
    # From the longest contexts up: how likely the training bytes are with the best use of deeper contexts.
    own, deeper = [None] * (DEPTH + 1), None
    for d in range(DEPTH, -1, -1):
        alone = _block(*_decisions(counts[d]))
        if d == DEPTH or not len(keys[d + 1]):
            total, share = alone, np.ones_like(alone)
        else:
            parent = np.searchsorted(keys[d], keys[d + 1] & ((1 << 8 * d) - 1))
            rest, below = counts[d].copy(), np.zeros_like(alone)
            np.subtract.at(rest, parent, counts[d + 1])
            np.add.at(below, parent, deeper)
            below += _block(*_decisions(rest))
            total = np.logaddexp(alone, below) - math.log(2)
            share = np.exp(alone - math.log(2) - total)
        own[d], deeper = share, total
    # From the root down: the mixture for bytes after each context.
    scores, mixed, left = [], None, None
    for d in range(DEPTH + 1):
        zeros, ones = _decisions(counts[d])
        one = (ones + 0.5) / (zeros + ones + 1)
        if d:
            parent = np.searchsorted(keys[d - 1], keys[d] & ((1 << 8 * (d - 1)) - 1))
            before, open_ = mixed[parent], left[parent]
        else:
            before, open_ = np.zeros_like(one), np.ones_like(one)
        # A text whose longer context is unknown stops here and gives this estimate all that is left.
        final = before + open_ * one
        table = np.zeros((len(one), 256))
        for bit in range(8):
            byte = np.arange(256)
            node, one_next = (256 + byte) >> (8 - bit), (byte >> (7 - bit)) & 1
            p = final[:, node - 1]
            table += np.log10(np.where(one_next, p, 1 - p))
        scores.append(table.astype(np.float32))
        mixed, left = before + open_ * own[d] * one, open_ * (1 - own[d])
    return ContextTree(np.repeat(np.arange(DEPTH + 1), [len(k) for k in keys]), np.concatenate(keys), np.concatenate(scores))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and the run of each value."""
    first = np.r_[np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    return np.flatnonzero(first), np.cumsum(first) - 1


@dataclass
class Decisions:
    """Decisions of the contexts of one depth, in order of ``keys``: the context, its last byte highest, and 8 bits for the decision."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    share: np.ndarray
    """Weight of this depth's own estimate against all deeper ones."""
    shorter: np.ndarray
    """Row of the same decision after the context that is one byte shorter."""


def folded(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None, depths: int) -> tuple[list[Decisions], tuple]:
    """From long contexts up: how likely the training bytes are with the best use of deeper contexts.

    ``deeper`` is the log probability that the next longer contexts give, if
    there are any. Returns the decisions of each depth and the arguments for
    the next shorter one.
    """
    found = []
    for _ in range(depths):
        total, share = _block(zeros, ones), np.ones(len(keys))
        if deeper is not None:
            alone, total = total, np.logaddexp(total, deeper) - math.log(2)
            share = np.exp(alone - math.log(2) - total)
        # Rounded to a binary fraction, sums do not depend on the order of their terms.
        total = np.rint(total * 2**20) / 2**20
        above, shorter = np.unique(keys >> 16 << 8 | keys & 255, return_inverse=True)
        found.append(Decisions(keys, zeros, ones, share, shorter))
        keys, (zeros, ones, deeper) = above, (np.bincount(shorter, x, len(above)) for x in (zeros, ones, total))
    return found, (keys, zeros, ones, deeper)


def mixed(found: list[Decisions], before: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From short contexts down: the mixture so far, the weight left for deeper contexts, and the probability of a 1.

    The last is what a text gets whose longer contexts are unknown: the longest
    known one has all the weight that is left.
    """
    for d in reversed(found):
        before, left, one = before[d.shorter], left[d.shorter], one[d.shorter]
        n = d.zeros + d.ones
        own = (d.ones + 0.5) / (n + 1)
        _, context = _runs(d.keys >> 8)
        one = np.where(np.bincount(context, n)[context] > 0, before + left * own, one)
        before, left = before + left * d.share * own, left * (1 - d.share)
    return before, left, one


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of sorted rows, cut only where the last three bytes of the context change."""
    held, size, enough = [], 0, _TOGETHER

    def columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
        return tuple(rows[c].to_numpy() for c in ("gram", "n", "seen"))

    for b in batches:
        held.append(b)
        size += len(b)
        if size >= enough:
            rows = pa.Table.from_batches(held)
            near = rows["gram"].to_numpy() >> 24
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield columns(rows.slice(0, cut))
            held, size = rows.slice(cut).combine_chunks().to_batches(), size - cut
            enough = max(_TOGETHER, 2 * size)
    if size:
        yield columns(pa.Table.from_batches(held))


def _by_bit(gram: np.ndarray, seen: np.ndarray) -> Iterator[tuple[list[Decisions], tuple, np.ndarray, np.ndarray]]:
    """For each bit of the next byte: its decisions after contexts of 5 to 3 bytes, those after 2 bytes, and each gram's decision and bit."""
    for bit in range(8):
        one = gram >> (7 - bit) & 1
        keys = gram >> 8 << 8 | (256 | gram & 255) >> (8 - bit)
        first, row = _runs(keys)
        yield *folded(keys[first], np.bincount(row, seen * (1 - one)), np.bincount(row, seen * one), None, DEPTH - 2), row, one


_SHORT = pa.schema([("key", pa.int64()), ("zeros", pa.float64()), ("ones", pa.float64()), ("deeper", pa.float64())])
_FITTED = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("score", pa.float32())])


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for gram, _, seen in _subtrees(batches):
        for _, above, _, _ in _by_bit(gram, seen):
            yield batch(dict(zip(_SHORT.names, above)), _SHORT)


def fit_tree(texts: DataFrame) -> DataFrame:
    """Score every byte with the DEPTH bytes before it that occurs in ``text``: ``gram``, its occurrences ``n``, and ``score``.

    Learns from rows that are not ``held_out``. ``score`` is the log10
    probability of the byte.
    """
    code = F.col("gram").bitwiseAND(F.lit(_GRAM))
    grams = texts.select("text", "held_out").mapInArrow(_summed(_grams, "gram"), "gram long, n long").select(
        F.shiftright(code, 24).alias("near"), code.alias("gram"), "n", F.when(F.col("gram") == code, F.col("n")).otherwise(0).alias("seen")
    )
    # All contexts that end with the same three bytes lie in one partition, in order, and stay there when saved.
    grams = grams.repartition("near").groupBy("near", "gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    grams = saved(grams.sortWithinPartitions("gram").select("gram", "n", "seen"))
    short = grams.mapInArrow(_short_contexts, "key long, zeros double, ones double, deeper double")
    short = short.groupBy("key").agg(*(F.sum(c).alias(c) for c in _SHORT.names[1:])).toArrow().sort_by("key")
    found, (root, *_) = folded(*(short[c].to_numpy() for c in _SHORT.names), 3)
    top = texts.sparkSession.sparkContext.broadcast((found[0].keys, *mixed(found, np.zeros(len(root)), np.ones(len(root)), np.full(len(root), 0.5))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *state = top.value
        for gram, n, seen in _subtrees(batches):
            score = np.zeros(len(gram))
            for found, (above, *_), row, bit in _by_bit(gram, seen):
                at = np.searchsorted(keys, above)
                one = mixed(found, *(x[at] for x in state))[2][row]
                score += np.log10(np.where(bit, one, 1 - one))
            yield batch({"gram": gram, "n": n, "score": score.astype(np.float32)}, _FITTED)

    return saved(grams.mapInArrow(run, "gram long, n long, score float"))


@dataclass
class KnownGrams:
    """Scores of byte sequences in a hash table; one whose place is taken lies in the next free place."""

    places: np.ndarray
    scores: np.ndarray

    @staticmethod
    def of(grams: np.ndarray, scores: np.ndarray) -> KnownGrams:
        size = 1 << (2 * len(grams) + 1).bit_length()
        table = KnownGrams(np.full(size, _NOTHING), np.zeros(size, np.float32))
        at, open_ = table._first(grams), np.arange(len(grams))
        while len(open_):
            free = open_[table.places[at[open_]] == _NOTHING]
            table.places[at[free]] = grams[free]
            open_ = open_[table.places[at[open_]] != grams[open_]]
            at[open_] = (at[open_] + 1) % size
        table.scores[at] = scores
        return table

    def _first(self, grams: np.ndarray) -> np.ndarray:
        bits = len(self.places).bit_length() - 1
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of these sequences, 0 for unknown ones, and which are known."""
        at = self._first(grams)
        there = self.places[at]
        known = there == grams
        open_ = np.flatnonzero(~known & (there != _NOTHING))
        while len(open_):
            at[open_] = (at[open_] + 1) % len(self.places)
            there = self.places[at[open_]]
            hit = there == grams[open_]
            known[open_[hit]] = True
            open_ = open_[~hit & (there != _NOTHING)]
        return np.where(known, self.scores[at], np.float32(0)), known


_SCORED = pa.schema([("key", pa.int64()), ("is_word", pa.bool_()), ("item", pa.int64()), ("doc_id", pa.int64()), ("sums", pa.list_(pa.float64()))])


def scored(docs: DataFrame, parts: int = 10, held_out: int = 0) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``bits_per_byte``.

    Learns from all folds but ``held_out``, of ``parts`` folds by the CRC-32 of
    the doc_id. Scores are log10 probabilities; ``base_score`` is that of the
    words under add-0.1 smoothing.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    training = docs.where(training_split(parts) != held_out)
    tree = fit_tree(docs.select("text", (training_split(parts) == held_out).alias("held_out")))
    # The most frequent sequences, by classes of about the same count.
    size = F.floor(F.log2("n") * 8)
    sizes = tree.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    least = sizes["size"][sizes["count"].cumsum() <= KNOWN_GRAMS].min()
    everywhere = size >= (int(least) if least == least else 1 << 10)
    known = tree.where(everywhere).select("gram", "score").toArrow()
    grams = context.broadcast(KnownGrams.of(known["gram"].to_numpy().view(np.uint64), known["score"].to_numpy()))
    counts = training.select("text").mapInArrow(_summed(_words, "word"), "word long, n long")
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("c")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    often = F.col("c") >= max(1.0, FREQUENT * tokens)
    known = counts.where(often).toArrow()
    order = np.argsort(known["word"].to_numpy().view(np.uint64))
    frequent = context.broadcast((known["word"].to_numpy().view(np.uint64)[order], np.log10(known["c"].to_numpy()[order] + 0.1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, logs = frequent.value
        for b in batches:
            data, all_starts = text_buffer(b["text"])
            for i, j in row_slices(all_starts, SLICE_BYTES):
                starts = all_starts[i : j + 1]
                codes, first = events(data, starts)
                scores, common = grams.value.find(codes)
                score = np.add.reduceat(scores, first[:-1], dtype=np.float64)
                split = split_words(data, starts)
                h, row = split.hashes(fold_case=True), split.rows()
                at = np.searchsorted(words, h)
                hit = words[np.minimum(at, len(words) - 1)] == h if len(words) else np.zeros(len(h), bool)
                n = j - i
                sums = np.stack([np.diff(split.first).astype(np.float64), np.bincount(row[hit], minlength=n), np.bincount(row[hit], logs[at[hit]], n), score, np.diff(starts) + 1.0], axis=1)
                keys, ids = b["key"].to_numpy()[i:j], b["doc_id"].slice(i, n)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, 5 * n + 1, 5), pa.int32()), pa.array(sums.ravel()))
                yield batch({"key": keys, "is_word": pa.nulls(n, pa.bool_()), "item": keys, "doc_id": ids, "sums": lists}, _SCORED)
                seldom = np.flatnonzero(~common)
                for is_word, items, of in ((True, h[~hit], row[~hit]), (False, codes[seldom], np.searchsorted(first, seldom, "right") - 1)):
                    m = len(items)
                    yield batch({"key": keys[of], "is_word": np.full(m, is_word), "item": items.view(np.int64), "doc_id": pa.nulls(m, pa.int64()), "sums": pa.nulls(m, pa.list_(pa.float64()))}, _SCORED)

    # One row per text, which matches nothing, and one per occurrence of a word or byte sequence that not every task knows.
    found = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(run, "key long, is_word boolean, item long, doc_id long, sums array<double>")
    rare = counts.where(~often).select(F.lit(True).alias("is_word"), F.col("word").alias("item"), "c", F.lit(None).cast("float").alias("gram_score")).union(
        tree.where(~everywhere).select(F.lit(False), "gram", F.lit(None).cast("long"), "score")
    )
    head, word, c = F.col("sums").isNotNull(), F.col("is_word"), F.coalesce("c", F.lit(0))
    per = lambda k: F.sum(F.when(head, F.col("sums")[k]))
    out = found.join(rare, ["is_word", "item"], "left").groupBy("key").agg(
        F.max("doc_id").alias("doc_id"), F.count("sums").alias("copies"), per(0).alias("words"), per(1).alias("often"), per(2).alias("logs"), per(4).alias("bytes"),
        F.sum(F.when(head, F.col("sums")[3]).otherwise(F.coalesce("gram_score", F.lit(0.0)))).alias("score"),
        F.sum(F.when(word & (c > 0), 1).otherwise(0)).alias("seldom"), F.sum(F.when(word, F.log10(c + 0.1)).otherwise(0.0)).alias("rare_logs"),
    )
    one = lambda x: x / F.col("copies")
    ends = training.count()
    n_tokens = one(F.col("words")) + 1
    return out.select(
        "doc_id", (training_split(parts) == held_out).alias("held_out"), n_tokens.cast("long").alias("n_tokens"),
        (one(F.col("often") + F.col("seldom")) + (1 if ends else 0)).cast("long").alias("n_known"), F.lit(int(tokens)).alias("train_tokens"),
        (one(F.col("logs") + F.col("rare_logs")) + math.log10(ends + 0.1) - n_tokens * math.log10(int(tokens) + 0.1 * (distinct + 1))).alias("base_score"),
        one(F.col("score")).alias("score"), (-F.col("score") / F.col("bytes") * math.log2(10)).alias("bits_per_byte"),
    )
