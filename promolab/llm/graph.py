"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (smallest node reachable) for links ``a, b``.

    In every round each node takes the smallest label among its neighbours and
    then the label of that label, so long chains shrink by halves. Labels stay
    distributed and each round is written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_least"))
                    .select("node", F.least("node", "_least").alias("component")), "labels")
    while True:
        heard = (both.join(labels, both["a"] == labels["node"]).groupBy("b").agg(F.min("component").alias("_heard")))
        lower = (labels.join(heard, labels["node"] == heard["b"])
                 .select("node", F.col("component").alias("_old"), F.least("component", "_heard").alias("component")))
        roots = labels.select(F.col("node").alias("_root"), F.col("component").alias("_further"))
        new = stored(lower.join(roots, F.col("component") == F.col("_root"))
                     .select("node", "_old", F.least("component", "_further").alias("component")), "labels")
        if new.where("component < _old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
