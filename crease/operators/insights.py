"""Scouting: in which situations a batter does clearly better or worse than all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.metrics import is_legal, phase
from crease.functions.sqltext import LEGAL, PHASE, b
from crease.sources.tables import Tables

BALL_KEY = ["match_id", "innings", "over_number", "ball_number"]
SITUATION = ["bowling_arm", "bowling_type", "phase"]
LEAST_BALLS = 100
#: Standard errors from which a difference to the other batters counts as clear.
CLEAR = 2


def player_insights(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """A verdict per batter and situation, for situations with ``LEAST_BALLS`` balls of the batter.

    A situation is a bowling arm, a bowling type and a phase, each of which may be 'any'.  Balls are summed
    per batter before they are counted for the eight situations each belongs to, so the table is shuffled
    once, to count balls stored more than once only once.
    """
    bowlers = players.select(F.col("player_id").alias("bowler_id"), *[F.coalesce(c, F.lit("unknown")).alias(c) for c in SITUATION[:2]])
    facts = F.struct("batsman_id", *SITUATION[:2], F.coalesce("batsman_runs", F.lit(0)).cast("long").alias("runs"))
    balls = (deliveries.where(is_legal() & F.col("match_id").isNotNull() & F.col("batsman_id").isNotNull()).join(bowlers, "bowler_id")
             .groupBy(*BALL_KEY).agg(F.min_by(facts, "delivery_id").alias("ball")).select("ball.*", phase().alias("phase")))
    exact = balls.groupBy(F.col("batsman_id").alias("player_id"), *SITUATION).agg(
        F.count("*").alias("n"), F.sum("runs").alias("runs"), F.sum(F.col("runs") * F.col("runs")).alias("squares"))
    for part in SITUATION:
        exact = exact.withColumn(part, F.explode(F.array(part, F.lit("any"))))
    mine = exact.groupBy("player_id", *SITUATION).agg(*[F.sum(c).alias(c) for c in ("n", "runs", "squares")])
    everyone = mine.groupBy(*SITUATION).agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "runs", "squares")])
    n, runs = F.col("n"), F.col("runs")
    others, their_runs, their_squares = (F.col(f"all_{c}") - F.col(c) for c in ("n", "runs", "squares"))
    whole = lambda c: c.cast("decimal(19,0)")
    spread = (whole(others) * whole(their_squares) - whole(their_runs) * whole(their_runs)).cast("double")  # variance x others²
    ahead = (whole(runs) * whole(others) - whole(their_runs) * whole(n)).cast("double")
    edge = F.when(spread > 0, ahead / F.sqrt(n * spread))
    return mine.where(n >= LEAST_BALLS).join(everyone, SITUATION).where(others > 0).select(
        "player_id", *SITUATION, n.alias("balls"), (100 * runs / n).alias("strike_rate"),
        (100 * their_runs / others).alias("peer_strike_rate"),
        F.when(edge >= CLEAR, "strength").when(edge <= -CLEAR, "weakness").otherwise("normal").alias("verdict"))


def player_insights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return player_insights(t.deliveries, t.players)


# ---------------------------------------------------------------- reference SQL

PLAYER_INSIGHTS_SQL = f"""
WITH balls AS (
    SELECT d.batsman_id AS player_id, coalesce(p.bowling_arm, 'unknown') AS arm, coalesce(p.bowling_type, 'unknown') AS kind,
           {PHASE} AS part, coalesce(d.batsman_runs, 0) AS runs
    FROM deliveries d JOIN players p ON p.player_id = d.bowler_id
    WHERE {LEGAL} AND d.match_id IS NOT NULL AND d.batsman_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.match_id, innings, over_number, ball_number ORDER BY delivery_id) = 1),
mine AS (
    SELECT player_id, CASE WHEN grouping(arm) = 1 THEN 'any' ELSE arm END AS bowling_arm,
           CASE WHEN grouping(kind) = 1 THEN 'any' ELSE kind END AS bowling_type,
           CASE WHEN grouping(part) = 1 THEN 'any' ELSE part END AS phase, count(*) AS balls, avg(runs) AS mean
    FROM balls GROUP BY player_id, CUBE (arm, kind, part) HAVING count(*) >= 100),
peers AS (
    SELECT m.player_id, m.bowling_arm, m.bowling_type, m.phase, m.balls, m.mean, avg(o.runs) AS peer_mean, stddev_pop(o.runs) AS deviation
    FROM mine m JOIN balls o ON o.player_id <> m.player_id AND m.bowling_arm IN ('any', o.arm)
                            AND m.bowling_type IN ('any', o.kind) AND m.phase IN ('any', o.part)
    GROUP BY ALL)
SELECT player_id, bowling_arm, bowling_type, phase, {b('balls')} AS balls, 100 * mean AS strike_rate, 100 * peer_mean AS peer_strike_rate,
       CASE WHEN deviation = 0 THEN 'normal' WHEN (mean - peer_mean) / (deviation / sqrt(balls)) >= 2 THEN 'strength'
            WHEN (mean - peer_mean) / (deviation / sqrt(balls)) <= -2 THEN 'weakness' ELSE 'normal' END AS verdict
FROM peers
"""
