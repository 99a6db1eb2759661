"""Connected components of a link table, by repeated joins on shared storage.

Alternates two steps until nothing changes: every node's larger neighbours
are linked to its smallest neighbour, then every node's smaller neighbours
are.  Both shrink the graph towards one star per component, in a number of
rounds that grows with the logarithm of the component size.  Each round is a
grouped minimum and an equi-join; no component meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import work_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; ``component`` is its smallest node.

    Nodes are integers.  Self-links and repeated links are allowed; nodes that
    appear in no link between different nodes are not returned.
    """
    work_root(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .where("node <> low")
        .distinct()
        .checkpoint()
    )
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        raised = (
            edges.join(least.withColumnRenamed("node", "low").withColumnRenamed("least", "below"), "low")
            .select("node", F.least("low", "below").alias("low"))
        )
        lowest = raised.groupBy("node").agg(F.min("low").alias("least"))
        step = (
            raised.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("low").alias("node"), "least"))).alias("e"))
            .select("e.node", F.col("e.least").alias("low"))
            .where("node <> low")
            .distinct()
            .checkpoint()
        )
        nodes, rows = step.agg(F.countDistinct("node"), F.count("*")).first()
        chained = step.join(step.select(F.col("node").alias("low")).distinct(), "low", "left_semi")
        if nodes == rows and chained.isEmpty():
            return step.select("node", F.col("low").alias("component"))
        edges = step
