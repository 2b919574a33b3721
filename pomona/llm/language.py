"""Language identification with a bit-sliced Bloom filter of letter 4-grams.

Training counts the n-grams of all labelled texts per language and keeps those
typical of each. One filter holds every language: a row of bits per hash value,
a bit per language, so that the AND of an n-gram's rows names all languages
that contain it. A text belongs to the language that contains most of its
n-grams, after taking off the hits that chance gives a language whose bits
fill more of the filter.

A null text, or one without a letter, is ``und`` with score 0. A text whose
n-grams no language contains gets the language with most training text. Rows
with a null language are not learned from. Repeated rows get equal results.
Without any training text every prediction is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch, training_split
from pomona.llm.words import mix, numbers, row_slices, text_buffer

UNDETERMINED = "und"
MIN_SHARE = 1e-5
"""N-grams below this share of a language's text are left out, so a language has at most 1 / MIN_SHARE of them."""
TYPICAL = 0.3
"""A language keeps an n-gram if its share there is at least this part of the largest share in any language."""
HASHES = 3
ROWS_PER_GRAM = 16
_SEEDS = numbers(HASHES, 5)

_COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
_HELD = 2_000_000


def _letters() -> np.ndarray:
    if not len(_LETTERS[0]):
        _LETTERS[0] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS[0]


_LETTERS = [np.zeros(0, bool)]


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Four characters from the one before each letter on, in lower case with 0 for what is no letter; start of each text."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer((" " + "  ".join(texts) + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
    # Only what is no letter gives 0, also where a letter's low bits are 0.
    codes = np.where(_letters()[codes], np.maximum(codes & np.uint32(0xFFFF), 1), 0).astype(np.uint64)
    letter = np.flatnonzero(codes)
    grams = codes[letter - 1] | codes[letter] << np.uint64(16) | codes[letter + 1] << np.uint64(32) | codes[letter + 2] << np.uint64(48)
    ends = np.cumsum([len(t) + 2 for t in texts])
    return grams, np.searchsorted(letter, np.r_[0, ends])


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    values = texts.fill_null("").to_pylist()
    for a, b in row_slices(text_buffer(texts)[1]):
        yield a, b, *letter_grams(values[a:b])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def sums() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield batch({"lang": [lang] * len(grams), "gram": grams.view(np.int64), "n": n}, _COUNTS)

    for b in batches:
        langs = np.array(b["lang"].to_pylist(), object)
        for i, j, grams, starts in _slices(b["text"]):
            row_lang = langs[i:j]
            for lang in sorted(set(row_lang)):
                of = np.repeat(row_lang == lang, np.diff(starts))
                if of.any():
                    found = np.unique(grams[of], return_counts=True)
                    held.setdefault(lang, []).append(found)
                    size += len(found[0])
        if size > _HELD:
            yield from sums()
            held, size = {}, 0
    yield from sums()


@dataclass
class LanguageFilter:
    """``rows`` has a 64-bit mask per 64 languages; ``chance`` is how often a language is named by accident."""

    languages: list[str]
    default: str
    rows: np.ndarray
    chance: np.ndarray

    def named(self, grams: np.ndarray) -> np.ndarray:
        """Masks of the languages that contain each n-gram."""
        mask, bits = None, np.uint64(len(self.rows) - 1)
        for k in range(HASHES):
            found = self.rows[(mix(grams + _SEEDS[k]) & bits).astype(np.int64)]
            mask = found if mask is None else mask & found
        return mask

    def predict(self, grams: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and share of n-grams for texts whose n-grams lie one after the other."""
        n = np.diff(starts)
        langs, scores = np.full(len(n), UNDETERMINED, object), np.zeros(len(n))
        some = n > 0
        if not self.languages or not some.any():
            return langs, scores
        masks = self.named(grams)
        hits = np.stack([np.add.reduceat((masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int32), starts[:-1][some]) for k in range(len(self.languages))], axis=1)
        share = (hits / n[some, None] - self.chance) / (1 - self.chance)
        best = share.argmax(axis=1)
        top = share.max(axis=1)
        langs[some] = np.where(top > 0, np.array(self.languages, object)[best], self.default)
        scores[some] = top.clip(0, 1)
        return langs, scores


def fit(labelled: DataFrame) -> LanguageFilter:
    """Learn the filter from all rows of ``text`` with a non-null ``lang``."""
    counts = labelled.where("lang is not null").select("text", "lang").mapInArrow(_counted, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilter([], UNDETERMINED, np.zeros((1, 1), np.uint64), np.zeros(0))
    languages = sorted(totals)
    least = F.create_map(*(x for lang in languages for x in (F.lit(lang), F.lit(MIN_SHARE * totals[lang]))))
    kept = counts.where(F.col("n") >= least[F.col("lang")]).toPandas()
    number = kept["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(np.int64)
    share = kept["n"].to_numpy() / np.array([totals[lang] for lang in languages])[number]
    grams, where = np.unique(kept["gram"].to_numpy(np.int64), return_inverse=True)
    top = np.zeros(len(grams))
    np.maximum.at(top, where, share)
    typical = share >= TYPICAL * top[where]
    rows = np.zeros((1 << int(np.ceil(np.log2(ROWS_PER_GRAM * max(64, len(grams))))), (len(languages) + 63) // 64), np.uint64)
    values, number = grams.view(np.uint64)[where][typical], number[typical]
    for k in range(HASHES):
        at = (mix(values + _SEEDS[k]) & np.uint64(len(rows) - 1)).astype(np.int64)
        np.bitwise_or.at(rows, (at, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
    fill = np.array([(rows[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(len(languages))])
    return LanguageFilter(languages, max(languages, key=totals.get), rows, fill**HASHES)


_PREDICTED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])


def predicted(docs: DataFrame, parts: int = 4, held_out: int = 2) -> DataFrame:
    """Predict every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    Learns from the documents of all folds but ``held_out``, of ``parts`` folds by the CRC-32 of the doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "lang", (training_split(parts) == held_out).alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where("not held_out")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, j, grams, starts in _slices(b["text"]):
                langs, scores = model.value.predict(grams, starts)
                yield batch({"doc_id": b["doc_id"].slice(i, j - i), "held_out": b["held_out"].slice(i, j - i), "lang_pred": langs, "score": scores}, _PREDICTED)

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
