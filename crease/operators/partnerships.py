"""Partnerships and fall of wickets of every innings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, is_legal, is_true
from crease.functions.numbering import split_large_groups
from crease.functions.sqltext import LEGAL, b
from crease.sources.tables import Tables


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Who batted together, what they added, and how and when the stand ended.

    A partnership lasts up to and including the next wicket ball of any kind.  The columns of its end
    are NULL for an unbroken one.  Balls stored more than once count once.

    All balls of an innings meet in one task, which cuts it into stands.  Only an innings with very many rows
    is cut over by over, and a stand that runs over several parts is put together again from its pieces.
    """
    part = ["match_id", "innings", "_part"]
    facts = F.struct("batsman_id", "non_striker_id", F.coalesce("total_runs", F.lit(0)).alias("runs"), is_legal().alias("legal"),
                     is_true("is_wicket").alias("wicket"), "wicket_type", "player_dismissed_id")
    balls = (split_large_groups(deliveries.where(F.col("match_id").isNotNull()), ["match_id", "innings"], ["over_number"])
             .repartition(*part).groupBy(*part, "over_number", "ball_number")
             .agg(F.min_by(facts, "delivery_id").alias("ball")).select(*part, "over_number", "ball_number", "ball.*"))
    in_part = Window.partitionBy(*part).orderBy("over_number", "ball_number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.when(F.col("wicket"), F.struct("over_number", "ball_number", "wicket_type", "player_dismissed_id"))
    pieces = (balls.withColumn("piece", F.count_if("wicket").over(in_part) - F.col("wicket").cast("int")).groupBy(*part, "piece")
              .agg(F.array_union(F.collect_set("batsman_id"), F.collect_set("non_striker_id")).alias("batters"),
                   F.sum("runs").alias("runs"), count_if(F.col("legal")).alias("balls"),
                   F.max("wicket").alias("wicket"), F.max(end).alias("end")))
    so_far = Window.partitionBy("match_id", "innings").orderBy("_part", "piece").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumns({
        "partnership": (F.count_if("wicket").over(so_far) - F.col("wicket").cast("int") + 1).cast("int"),
        "score": F.sum("runs").over(so_far)})
    stands = placed.groupBy("match_id", "innings", "partnership").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("batters")))).alias("batters"),
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.max_by("score", F.struct("_part", "piece")).alias("score"), F.max("end").alias("end"))
    return stands.select("match_id", "innings", "partnership", "batters", "runs", "balls", "score",
                         F.col("end.over_number").alias("end_over"), F.col("end.ball_number").alias("end_ball"),
                         "end.wicket_type", F.col("end.player_dismissed_id").alias("dismissed_id"))


def partnerships_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return partnerships(Tables(spark, base_dir).deliveries)


# ---------------------------------------------------------------- reference SQL

PARTNERSHIPS_SQL = f"""
WITH balls AS (
    SELECT *, coalesce(is_wicket, false) AS wicket FROM deliveries WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_number, ball_number ORDER BY delivery_id) = 1),
placed AS (
    SELECT *, 1 + coalesce(count(*) FILTER (WHERE wicket) OVER (
                  PARTITION BY match_id, innings ORDER BY over_number, ball_number
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stand
    FROM balls),
stands AS (
    SELECT match_id, innings, stand, {b('coalesce(sum(total_runs), 0)')} AS runs, count(*) FILTER (WHERE {LEGAL}) AS balls
    FROM placed GROUP BY match_id, innings, stand),
who AS (
    SELECT match_id, innings, stand, list_sort(list(DISTINCT batter)) AS batters
    FROM (SELECT match_id, innings, stand, unnest([batsman_id, non_striker_id]) AS batter FROM placed)
    WHERE batter IS NOT NULL GROUP BY match_id, innings, stand)
SELECT s.match_id, s.innings, CAST(s.stand AS INTEGER) AS partnership, coalesce(who.batters, []) AS batters, s.runs, s.balls,
       {b('sum(s.runs) OVER (PARTITION BY s.match_id, s.innings ORDER BY s.stand)')} AS score,
       w.over_number AS end_over, w.ball_number AS end_ball, w.wicket_type, w.player_dismissed_id AS dismissed_id
FROM stands s
LEFT JOIN who ON who.match_id = s.match_id AND who.innings = s.innings AND who.stand = s.stand
LEFT JOIN placed w ON w.wicket AND w.match_id = s.match_id AND w.innings = s.innings AND w.stand = s.stand
"""
