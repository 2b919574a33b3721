"""Quality rules: measures of a text's words and lines, and lines that many documents of a host share.

Boilerplate such as menus and notices shows as lines that occur in many
otherwise different documents of one host. Normalised lines are hashed and the
different documents around them counted; lines above the limit are removed,
and documents that lose most of their text are rejected, as are documents that
fail the rules on their own words.

Null text counts as empty, a null source is a host of its own, and repeated
rows each get the same result. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import KEY, identity, join_back, saved

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
MAX_DOCUMENTS = 100
"""Different documents of one host that may share a line."""
MIN_DIFFERENT = 0.5
"""Share of a line's documents that must differ around it; below, they are copies of each other, not boilerplate."""
MAX_REMOVED = 0.5
"""Share of a document's characters that may be removed before it counts as depleted."""
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BROADCAST_LINES = 200_000
"""Shared lines are sent to every executor up to this number, and joined by a shuffle beyond."""


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _line_hash(line: Column) -> Column:
    """Lines that differ only in case, outer white space or digits are the same line."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def measured(docs: DataFrame) -> DataFrame:
    """Add word and line measures of ``text`` to every row.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in 3-word windows that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    w, t, s, p, n = (F.col(c) for c in ("__words", "__triples", "__sorted", "__places", "__lines"))
    # Each column below is used more than once by the next step, so that Spark computes it once per row.
    out = docs.withColumns({"__words": F.array_remove(F.split(text, GAP), ""), "__lines": _lines(text)})
    out = out.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(n) - F.size(F.array_distinct(n))).cast("long"),
        "__triples": F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
    }).drop("__words", "__lines")
    out = out.withColumn("__sorted", F.when(
        F.size(F.array_distinct(t)) < F.size(t), F.sort_array(F.transform(t, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )).drop("__triples")
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    out = out.withColumn("__places", F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))), lambda x: x["i"]
    ))).drop("__sorted")
    covered = F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3))))
    out = out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))
    # Filters on the measures stop at this one-row generator; below it, Spark would put all steps into one expression and repeat them per word.
    return out.select(*docs.columns, F.explode(F.array(F.struct(*MEASURES))).alias("__measures")).select(*docs.columns, "__measures.*")


def _sent(lines: DataFrame) -> DataFrame:
    """A saved table of lines, to be broadcast if it is small enough."""
    lines = saved(lines)
    return F.broadcast(lines) if lines.count() <= BROADCAST_LINES else lines


def shared_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, min_different: float = MIN_DIFFERENT) -> DataFrame:
    """Lines that more than ``max_documents`` different documents of a host share: ``source``, ``line`` (hash).

    Documents count as different around a line if they differ in the lines that
    at most ``max_documents`` documents have. Menus of many lines thus do not
    make pages alike, and a large group of copies, which has no such lines,
    counts once.
    """
    lines = docs.select("source", F.monotonically_increasing_id().alias("row"), F.array_distinct(F.transform(_lines(F.col("text")), _line_hash)).alias("hashes"))
    lines = lines.select("source", "row", F.explode("hashes").alias("line"))
    common = lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
    common = _sent(common.select(F.col("source").alias("host"), F.col("line").alias("common")))
    marked = lines.join(common, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")), "left")
    rare = F.when(F.col("common").isNull(), F.col("line"))
    pages = marked.groupBy("source", "row").agg(F.bit_xor(rare).alias("own"), F.collect_list("common").alias("common")).where(F.size("common") > 0)
    around = pages.select("source", "own", F.explode("common").alias("line")).groupBy("source", "line", "own").agg(F.count(F.lit(1)).alias("n"))
    counts = around.groupBy("source", "line").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("documents"))
    return counts.where((F.col("different") > max_documents) & (F.col("different") >= min_different * F.col("documents"))).select("source", "line")


def removed_lines(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Per row identity with shared lines: their hashes ``removed`` and how many characters they hold."""
    shared = _sent(shared).withColumnsRenamed({"source": "host", "line": "shared"})
    lines = docs.select(*identity(), "source", F.explode(F.transform(_lines(F.col("text")), lambda x: F.struct(_line_hash(x).alias("line"), F.length(x).alias("chars")))).alias("l"))
    hits = lines.select(*KEY, "source", "l.*").join(shared, F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("shared")))
    found = hits.groupBy(*KEY, "source").agg(F.collect_set("line").alias("removed"), F.sum("chars").alias("removed_chars"))
    # Rows that repeat an id and a text under several hosts are joined by both, so keep one entry per identity.
    return found.groupBy(*KEY).agg(F.max_by(F.struct("removed", "removed_chars"), "removed_chars").alias("r")).select(*KEY, "r.*")


def _verdict(base_failed: Column, max_removed: float) -> Column:
    return ~base_failed & (F.coalesce("removed_chars", F.lit(0)) <= max_removed * F.col("__chars"))


def _base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judged(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, the measures, ``base_failed``, ``n_removed_lines``, ``kept``."""
    docs = docs.select("doc_id", "text", "source")
    found = removed_lines(docs, shared_lines(docs, max_documents))
    rows = measured(docs.select("doc_id", "text", *identity(), F.length(F.coalesce("text", F.lit(""))).alias("__chars"))).drop("text")
    out = join_back(rows.withColumn("base_failed", _base_failed()), found)
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"), _verdict(F.col("base_failed"), max_removed).alias("kept"),
    )


def cleaned(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_removed: float = MAX_REMOVED) -> DataFrame:
    """The documents that pass, in the columns of ``docs``, without the lines that many documents of their host share."""
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    slim = docs.select("doc_id", "text", "source")
    found = removed_lines(slim, shared_lines(slim, max_documents))
    rows = measured(docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("d"), "text", *identity(), F.length(F.coalesce("text", F.lit(""))).alias("__chars")))
    rows = rows.where(~_base_failed()).select("d", "__chars", *KEY)
    out = join_back(rows, found).where(_verdict(F.lit(False), max_removed))
    left = F.array_join(F.filter(F.split("d.text", "\n"), lambda x: ~F.array_contains("removed", _line_hash(x)) | ~x.rlike(WORD)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("d.text")).otherwise(left).alias("text")
    return out.select(*(text if c == "text" else x for c, x in zip(docs.columns, columns)))
