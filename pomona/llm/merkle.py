"""Merkle manifest of a document table: hashes that show which rows have changed.

Each row is a leaf. The leaves of a language, in the order of doc_id, form a
binary tree, and the tops of these trees form one more tree, whose top is the
root. The built levels are kept as node rows, each linked to the node above it.
A node row spans up to ten levels: it holds the neighbours on the way from its
place to the linked node. A recursive query climbs from every leaf to the root,
gathers these neighbours as the leaf's proof and folds the hash of the row as
it is now. The row is unchanged if that gives the root.

A null column counts as ``-``, and null languages form a tree of their own,
which comes first. Rows that repeat a doc_id are leaves of their own, in the
order of their hashes; a null doc_id comes first. Columns that are not hashed
play no part. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import saved
from pomona.plans.features import global_index
from pomona.session import scratch_path

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
LEVELS = 10
"""Levels that a node row spans. A group of 2**LEVELS neighbours is hashed in one row."""

LANES = 16
"""Rows per node above the leaves. Many leaves meet in such a node, and each asks one of these rows."""

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, lane, up, CAST(NULL AS STRING) AS subroot, root,
         aggregate(beside, claim, (h, s) -> sha2(concat(s.before, h, s.after), 256)) AS folded,
         unhex(array_join(transform(beside, s -> concat(s.before, s.after)), '')) AS proof
  FROM {leaves}
  UNION ALL
  SELECT c.doc_id, c.leaf, c.lane, n.up, coalesce(c.subroot, n.subroot), n.root,
         aggregate(n.beside, c.folded, (h, s) -> sha2(concat(s.before, h, s.after), 256)),
         concat(c.proof, unhex(array_join(transform(n.beside, s -> concat(s.before, s.after)), '')))
  FROM climb c JOIN {nodes} n ON c.up = n.node AND c.lane = n.lane
)
SELECT doc_id, leaf, subroot, root, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root, folded = root AS verified
FROM climb WHERE up IS NULL LIMIT ALL
"""


def row_hash(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each column as its length in bytes, a colon and its value, or ``-`` if null."""

    def field(name: str) -> Column:
        value = columns.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _hashed(level: DataFrame) -> DataFrame:
    """Hash up to LEVELS levels within each group of neighbours: ``members`` with what lies beside their way up, and ``top``.

    ``level`` has ``tree``, ``size`` (nodes of the tree on this level), ``pos``, ``hash`` and ``row``.
    """
    block = F.shiftright("pos", LEVELS).alias("block")
    rows = level.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("pos", "hash", "row"))).alias("members"))
    rows = rows.withColumn("level0", F.col("members.hash"))
    for n in range(LEVELS):
        below = F.col(f"level{n}")
        pairs = F.transform(F.sequence(F.lit(0), F.expr(f"(size(level{n}) - 1) div 2")), lambda i: F.sha2(F.concat(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))), 256))
        rows = rows.withColumn(f"level{n + 1}", F.when(F.col("size") > 1 << n, pairs))

    def beside(i: Column) -> Column:
        """The neighbour before or after the way of member i on each level that has more than one node."""
        found = []
        for n in range(LEVELS):
            at, nodes = F.shiftright(i, n), F.col(f"level{n}")
            odd = at % 2 == 1
            before, after = F.when(odd, F.get(nodes, at - 1)), F.when(~odd, F.get(nodes, at + 1))
            found.append(F.when(F.col("size") > 1 << n, F.struct(*(F.coalesce(c, F.lit("")).alias(k) for k, c in (("before", before), ("after", after))))))
        return F.filter(F.array(*found), lambda s: s.isNotNull())

    members = F.transform("members", lambda m, i: F.struct(m["pos"].alias("pos"), m["hash"].alias("hash"), m["row"].alias("row"), beside(i).alias("beside")))
    top = F.coalesce(*(F.get(f"level{n}", F.lit(0)) for n in range(LEVELS, -1, -1)))
    return rows.select("tree", "size", "block", top.alias("top"), members.alias("members"))


def _node(tree, height, pos) -> Column:
    """The name of a node."""
    return F.concat_ws(".", tree, F.lit(height), pos)


def _grown(level: DataFrame, largest: int, up: Column) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of all heights, lowest first, and the trees' tops. ``up`` names the node above a tree's top."""
    found, tops, height = [], [], 0
    while True:
        groups = saved(_hashed(level))
        done = F.col("size") <= 1 << LEVELS
        above = F.when(done, up).otherwise(_node("tree", height + 1, "block"))
        found.append(groups.select("tree", above.alias("up"), F.when(done, F.col("top")).alias("top"), F.inline("members")).withColumn("node", _node("tree", height, "pos")))
        tops.append(groups.where(done).select("tree", F.col("top").alias("hash")))
        if largest <= 1 << LEVELS * (height + 1):
            break
        level = groups.where(~done).select("tree", F.expr(f"(size + {(1 << LEVELS) - 1}) div {1 << LEVELS}").alias("size"), F.col("block").alias("pos"), F.col("top").alias("hash"), F.lit(None).cast("long").alias("row"))
        height += 1
    every = tops[0]
    for more in tops[1:]:
        every = every.union(more)
    return found, every


def audited(docs: DataFrame, claims: dict[str, Column] | None = None, folder: str | None = None) -> DataFrame:
    """Check every row of ``docs`` against the manifest of ``docs``.

    ``claims`` gives the columns of the copy to be checked that differ, as
    expressions. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (hash of the row's proof), ``folded_root`` (the root that
    the checked row leads to) and ``verified``. The node rows are written to
    ``folder``, or to the shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "manifest")
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", row_hash({}).alias("leaf"), row_hash(claims or {}).alias("claim"))
    leaves = global_index(leaves, ["lang", "doc_id", "leaf"], "place")
    # A tree is known by the place of its first leaf, which also gives the order of the trees.
    trees = leaves.groupBy("lang").agg(F.min("place").alias("tree"), F.count("place").alias("size"))
    trees = saved(global_index(trees, "tree", "rank"))
    largest, n_trees = trees.agg(F.max("size"), F.count("tree")).first()
    trees_of_leaves = leaves.join(trees.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    row = F.struct("doc_id", "claim")
    level = trees_of_leaves.select("tree", "size", (F.col("place") - F.col("tree")).alias("pos"), F.col("leaf").alias("hash"), row.alias("row"))
    ranks = trees.select("tree", "rank")
    lower, tops = _grown(level, largest or 0, F.lit("top"))
    tops = tops.join(ranks, "tree").select(F.lit(-1).cast("long").alias("tree"), F.lit(n_trees).cast("long").alias("size"), F.col("rank").alias("pos"), "hash", F.lit(None).cast("long").alias("row"))
    upper, _ = _grown(tops, n_trees, F.lit(None).cast("string"))
    ranked = lambda nodes: nodes.join(ranks, "tree").withColumn("up", F.when(F.col("up") == "top", _node(F.lit(-1), 0, "rank")).otherwise(F.col("up"))).drop("rank")
    links = ["node", "up", "beside", "subroot", "root"]
    none = F.lit(None).cast("string")
    inner = [ranked(n).withColumns({"subroot": none, "root": none}).select(links) for n in lower[1:]]
    inner += [n.withColumns({"subroot": F.col("hash") if not k else none, "root": F.when(F.col("up").isNull(), F.col("top"))}).select(links) for k, n in enumerate(upper)]
    nodes = inner[0]
    for more in inner[1:]:
        nodes = nodes.union(more)
    nodes.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))).write.parquet(f"{folder}/nodes")
    first = ranked(lower[0]).select("row.*", F.col("hash").alias("leaf"), F.pmod("pos", F.lit(LANES)).cast("int").alias("lane"), "up", "beside", none.alias("root"))
    first.write.parquet(f"{folder}/leaves")
    return spark.sql(CLIMB, leaves=spark.read.parquet(f"{folder}/leaves"), nodes=spark.read.parquet(f"{folder}/nodes"))
