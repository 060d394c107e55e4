"""Connected components of an edge list, by minimum-label propagation with pointer jumping.

Each vertex starts with its own id as label. Every round, each vertex takes
the smallest label among itself and its neighbours, then jumps to the label
of its label (a label is always a vertex of the same component, whose own
label is no larger). Jumping lets labels travel doubling distances, so the
number of rounds grows with the logarithm of the component diameter rather
than the diameter itself. Rounds go on until no label changes. Each one ends in
``checkpoint()``, into the cluster's checkpoint folder, so a lost executor never
replays earlier rounds and nothing stays cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """``[id, component]``: the smallest vertex id of each vertex's component.

    ``edges`` whose ends are not both vertices are ignored.
    """
    v = vertices.select(F.col(vid).alias("id")).distinct().checkpoint()
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    e = (e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
         .join(v.withColumnRenamed("id", "a"), "a").join(v.withColumnRenamed("id", "b"), "b").distinct().checkpoint())
    labels = v.select("id", F.col("id").alias("component"))
    while True:
        offers = (e.join(labels.withColumnRenamed("id", "a"), "a")
                  .select(F.col("b").alias("id"), "component", F.lit(None).cast(labels.schema["id"].dataType)
                          .alias("old")))
        mine = labels.select("id", "component", F.col("component").alias("old"))
        step = (mine.unionByName(offers).groupBy("id")
                .agg(F.min("component").alias("component"), F.max("old").alias("old")))
        parent = step.select(F.col("id").alias("component"), F.col("component").alias("_up"))
        jumped = (step.join(parent, "component", "left")
                  .select("id", F.least("component", F.coalesce("_up", "component")).alias("component"), "old")
                  .checkpoint())
        labels = jumped.select("id", "component")
        if jumped.where(F.col("component") < F.col("old")).isEmpty():
            return labels
