"""Beta priors fitted to counts of many groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prior_strength(groups: DataFrame, n: str, k: str, mean: Column, least: float = 1.0, most: float = 1000.0) -> float:
    """How many observations the beta prior around ``mean`` is worth, for ``k`` of ``n`` per group.

    Method of moments: the more the groups' rates differ beyond chance, the weaker the prior.
    """
    size, chance = F.col(n), mean * (1 - mean)
    beyond = F.pow(F.col(k) - size * mean, 2) - size * chance
    row = groups.agg(F.sum(beyond).alias("beyond"), F.sum(size * (size - 1) * chance).alias("most")).first()
    alike = (row["beyond"] or 0.0) / row["most"] if row["most"] else 0.0
    return min(max(1 / alike - 1, least), most) if alike > 0 else most
