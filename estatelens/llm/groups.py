"""Connected groups of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import written


def connected(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (``a``, ``b``): ``node`` and ``group``, the smallest node that links lead to.

    Each round gives a node the smallest group among its neighbours and then the group of that group, so the paths
    that remain at least halve. Every round is a written table; the loop ends when a round changes nothing.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.distinct(), "links")
    state = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "node"), "groups")
    while True:
        near = both.join(state, both.b == state.node).groupBy("a").agg(F.min("group").alias("near"))
        better = state.join(near, state.node == near.a).select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        tops = better.select(F.col("node").alias("top"), F.col("group").alias("top_group"))
        new = better.join(tops, better.group == tops.top).select("node", "old", F.least("group", "top_group").alias("group"))
        new = written(new, "groups")
        if new.where("old != group").isEmpty():
            return new.select("node", "group")
        state = new.select("node", "group")
