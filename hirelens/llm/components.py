"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import stored

MAX_ROUNDS = 60


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    tied = both.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (tied.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates between the two star steps until every node hangs on its
    component's smallest node.  Each step groups and joins by node, so no
    component has to fit one task.
    """
    links = links.where("a <> b")
    state = None
    for _ in range(MAX_ROUNDS):
        links = stored(_star(_star(links, True), False), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    else:
        raise RuntimeError("the links did not settle")
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
