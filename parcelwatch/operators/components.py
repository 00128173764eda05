"""Connected components of a bipartite graph by alternating minimum-label propagation.

Nodes on the left (e.g. property accounts) start with their own id as label;
each round every right node (e.g. owner name) takes the smallest label of its
left neighbours, and every left node the smallest label of its right
neighbours. Labels only decrease, and when no label changes each component is
labelled by its smallest left id. Each label then takes its own label's label,
so a long chain settles in few rounds. Every round is two grouped aggregations
(partial aggregation absorbs a node with very many neighbours), and the
labels are stored each round so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.session import materialize


def bipartite_components(edges: DataFrame, left: str, right: str, label: str = "component") -> DataFrame:
    """(left id, component label) for every left node of the distinct ``edges``; runs to convergence."""
    links = materialize(edges.select(left, right).distinct())
    labels = materialize(links.select(left).distinct().withColumn(label, F.col(left)))
    while True:
        right_labels = links.join(labels, left).groupBy(right).agg(F.min(label).alias(label))
        proposed = links.join(right_labels, right).groupBy(left).agg(F.min(label).alias("_new"))
        updated = materialize(labels.join(proposed, left, "left")
                              .select(left, F.least(F.col(label), F.coalesce("_new", label)).alias(label),
                                      (F.col("_new") < F.col(label)).alias("_moved")))
        # a label is a left node too: taking its label doubles the distance covered in each round
        ahead = updated.select(F.col(left).alias(label), F.col(label).alias("_next"))
        updated = materialize(updated.join(ahead, label).select(left, F.col("_next").alias(label), "_moved"))
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            return labels
