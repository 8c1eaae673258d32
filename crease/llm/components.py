"""Connected components of links between documents, by joins and minima over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.store import run_folder, save


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Each pass takes the smallest label among a node and its neighbours, then the label of that
    label, which doubles the distance labels travel; it ends when none changes.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    edges = save(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/edges")
    labels = save(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                  f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("new"))
        jump = lower.select(F.col("node").alias("new"), F.col("new").alias("further"))
        moved = save(lower.join(jump, "new", "left").select(
            "node", "component", F.least("new", F.coalesce("further", "new")).alias("new")), f"{folder}/labels-{step}")
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where(F.col("new") != F.col("component")).isEmpty():
            return labels
