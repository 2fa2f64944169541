"""Connected components of links between ids, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighline.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id of the links (a, b); a component is named by its smallest id.

    Two steps alternate until nothing changes: every id's larger neighbours move to
    its smallest neighbour, then its smaller ones do. Links end as one star a
    component, after a number of rounds that grows with the log of its width. Links
    are never gathered by id, so an id with very many links is no burden to a task.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = keep(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # An id's own link to its smallest neighbour stays.
        moved = larger.union(lowest.where("a > low").select("a", F.col("low").alias("b"))).distinct()
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        smaller = moved.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = keep(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = links.select("b", "b").distinct().toDF("id", "component")
    return links.toDF("id", "component").union(roots)
