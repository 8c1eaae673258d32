"""Mix documents of several sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, over and over.  A document's virtual finish
time is the number of its source's words sent by its end, divided by the source's target; sorting
all documents by it interleaves the sources in proportion to their targets at every point of the
mix.  The mix ends where its budget is used up.  As the targets add up to the budget, that is
virtual time 1 for each source; a document being sent just then counts with its leading words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans.store import run_folder, save

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
#: Running sums are taken within slices of about so many documents of the shuffled order.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: int | None = None, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of each source; one row per source.

    Sources in order of their names, null last, take the weights in turn.  No target exceeds
    ``max_epochs`` times its source; what such sources leave is shared by weight among the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1))
               .withColumn("cap", F.col("source_size") * max_epochs))
    # Sources fill up in order of cap / weight; the level at which the budget is used up is the largest of
    # (budget less the caps of all sources that fill up before) / (weight of the others).
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) if budget is None else F.lit(budget)
    left = total - (F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", left / others)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target")))


def mix(sizes: DataFrame, budget: int | None = None, weights: tuple[int, ...] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Words that the mix takes of each document, and when it is first sent.

    ``sizes`` is a written table of ``doc_id``, ``source`` and ``size`` (words).  The result adds
    ``source_size``, ``target``, ``taken`` (repeats counted) and ``finish`` (virtual time, null for
    a source without words).  The order depends only on ``doc_id`` and ``seed``; null is a source
    like others, and equal rows share their order.  Further columns of ``sizes`` come last, unchanged.
    """
    slices = max(1, sizes.count() // SLICE_ROWS)
    bits = slices.bit_length()
    place = F.xxhash64("doc_id", F.lit(seed))
    further = [name for name in sizes.columns if name not in ("doc_id", "source", "size")]
    placed = sizes.select("doc_id", "source", "size", place.alias("place"),
                          F.shiftright(place, 64 - bits).alias("slice"), F.struct(F.lit(0), *further).alias("further"))
    by_source = Window.partitionBy("source").orderBy("slice")
    offsets = (placed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(by_source) - F.col("words")))
    plan = offsets.alias("o").join(source_targets(sizes, budget, weights, max_epochs).alias("t"),
                                   F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        "o.source", "o.slice", "o.offset", "t.source_size", "t.target")
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
    sent = placed.withColumn("sent", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("offset") + F.col("sent")
    taken = sum((F.greatest(F.lit(0), F.least(
        F.col("size"), F.round("target").cast("long") - (end - F.col("size")) - epoch * F.col("source_size")))
        for epoch in range(max_epochs)), F.lit(0))
    return (sent.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("s.slice") == F.col("p.slice")))
            .select("doc_id", "s.source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                    F.try_divide(end, "target").alias("finish"), *[F.col(f"further.`{name}`") for name in further]))


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """What a mix as large as the ``documents`` table takes of each document, in order of the mix."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    sizes = save(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), run_folder(spark, "sizes"))
    return (mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "finish")
            .orderBy(F.col("finish").asc_nulls_last(), "doc_id"))
