"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import computed_once


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) from links ``a``, ``b``.

    Every node takes the smallest label among its neighbours, then the label of
    that label, until nothing changes.  Labels jump over ever longer distances, so
    long chains need few rounds.  Each round is a few joins over links and nodes,
    and its result is written to the checkpoint folder.
    """
    both = computed_once(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    labels = computed_once(both.groupBy(F.col("a").alias("node"))
                           .agg(F.min("b").alias("near"))
                           .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("new")))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("beyond"))
        jumped = computed_once(lower.join(heads, lower["new"] == heads["head"])
                               .select("node", "old", F.least("new", "beyond").alias("component")))
        labels = jumped.select("node", "component")
        if jumped.filter("component != old").isEmpty():
            return labels
