"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.session import cut_lineage


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest reachable id (``first``) of every id on a link.

    ``links`` has ``a`` and ``b``.  In each round every id takes the least id
    among its neighbours, and all its links move to that id; groups shrink to
    stars in a number of rounds that grows with the logarithm of their size.
    Least ids come from an aggregate that combines before it shuffles, so an
    id with very many links is no hot spot.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # links to greater ids: they move to the least id around
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("first"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("far")).join(least, "a")
        links = larger.select(F.col("far").alias("a"), F.col("first").alias("b")).where("a != b").distinct()
        # links to smaller ids: they and the id itself move to the least of them
        least = links.groupBy("a").agg(F.min("b").alias("first"))
        smaller = links.join(least, "a")
        links = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("first").alias("b")).where("a != b").distinct()
        links = cut_lineage(links)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("first"))
        before = state
