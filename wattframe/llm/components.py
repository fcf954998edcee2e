"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: `node`, `component`.

    `links` has two columns of node ids. Each round every node takes the smallest label
    among its own and its neighbours', then the label of that label, so paths shrink
    geometrically. Nodes without a link are not returned.
    """
    a, b = links.columns
    pairs = links.filter(F.col(a) != F.col(b))
    edges = staged(pairs.select(F.col(a).alias("node"), F.col(b).alias("other"))
                   .union(pairs.select(b, a)).distinct(), "edges")
    labels = staged(edges.groupBy("node").agg(F.min("other").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        step = labels.join(near, "node").select("node", F.col("component").alias("was"),
                                                F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("end"))
        step = staged(step.join(jump, "via", "left")
                      .select("node", "was", F.least("via", "end").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.filter(F.col("was") != F.col("component")).isEmpty():
            return labels
