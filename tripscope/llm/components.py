"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import leaves_only_result, stored


@leaves_only_result
def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``a, b``; the label is the least node of its component.

    Labels spread to neighbours and then jump to the label of their label, so
    the number of rounds grows with the logarithm of the longest path.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b"))
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = stored(spread.join(parents, "label").select("node", "old", F.least("label", "further").alias("label")))
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels
