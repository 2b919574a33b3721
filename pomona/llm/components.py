"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import settled


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node``, ``component``. ``edges`` has long columns ``a`` and ``b``.

    Alternates two steps until every node points at its smallest one: every
    node points its larger neighbours at its smallest neighbour, then its
    smaller ones. Paths halve in length with each turn, and no node's
    neighbours are gathered in one row.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = settled(links)
        # Done when no node points at two others, or is pointed at while pointing on.
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("out")), F.struct(F.col("b").alias("n"), F.lit(0).alias("out")))).alias("e")).select("e.*")
        unsettled = ends.groupBy("n").agg(F.sum("out").alias("out"), F.min("out").alias("least")).where("out > 1 or (out = 1 and least = 0)")
        if not unsettled.agg(F.count("n")).first()[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        links = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        pairs = links.join(least, F.col("a") == F.col("n")).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = pairs.where("a <> b").distinct()
