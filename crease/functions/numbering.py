"""Splitting large groups over tasks, numbering their rows, and picking the first row of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task can sort with ease: many times the balls of a match.
LARGE_GROUP = 10_000


def split_large_groups(rows: DataFrame, group: list[str], parts: list[str], name: str = "_part") -> DataFrame:
    """Add the column ``name``: a struct of ``parts`` in groups of more than ``LARGE_GROUP`` rows, else NULL.

    Rows dealt by ``group`` and this column stay together with their group, unless it is too large for one task.
    """
    key = F.struct(*group)  # unlike its fields, never NULL, so groups with a NULL in their key are found too
    # Every task holds these groups: at most one for each LARGE_GROUP rows, and none where all groups are of normal size.
    large = (rows.groupBy(key.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > LARGE_GROUP)
             .select("_group", F.lit(True).alias("_large")))
    return (rows.join(F.broadcast(large), key == F.col("_group"), "left")
            .withColumn(name, F.when(F.col("_large"), F.struct(*parts))).drop("_group", "_large"))


def number_rows(rows: DataFrame, group: list[str], buckets: list[str], bucket_order: list[Column], order: list[Column],
                name: str = "position", total: str = "total") -> DataFrame:
    """Add each row's 1-based position in its ``group`` and the ``total`` rows of the group.

    Rows are sorted by ``bucket_order`` over the columns ``buckets``, then by ``order``.  Only the row
    counts of the buckets are summed up across a group; the rows themselves are sorted inside their
    bucket, so a group of any size is spread over as many tasks as it has buckets.  With no ``group``
    the whole table is numbered, and one task sees one row per bucket.
    """
    # One struct as key: it matches on NULL fields too, and serves the window and the join with one shuffle.
    keyed = rows.withColumn("_bucket", F.struct(*group, *buckets))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select("_bucket", "_n", "_bucket.*")
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias(total))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (keyed.withColumn("_inside", inside).join(places, "_bucket")
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_bucket", "_before", "_inside"))


def first_rows(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` of each ``key``, NULL counting as a value of the key.

    Rows are sorted once, after they were shuffled.  An aggregate over whole rows sorts them before as well,
    and spills on large files.
    """
    place = Window.partitionBy(*key).orderBy(F.col(order).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_place", F.count(F.lit(1)).over(place)).where("_place = 1").drop("_place")
