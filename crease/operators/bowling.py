"""Bowling statistics and the all-round skill profile, for every bowler at once.

As with batting, balls are first rolled up per (bowler, match, innings) with
map-side partial aggregation; match context is joined to that rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, is_bowler_wicket, is_dot, is_legal, phase, ratio, ratio_or_zero
from crease.functions.sqltext import BOWLER_WICKET, DOT, LEGAL, PHASE, b, r, r0
from crease.operators.batting import BATTING_CAREER_SQL, batting_career, top_by_scope
from crease.sources.tables import Tables


def bowler_innings(deliveries: DataFrame) -> DataFrame:
    """One row per (bowler_id, match_id, innings) with the bowler's figures."""
    legal = is_legal()
    return (deliveries.where(F.col("bowler_id").isNotNull())
            .groupBy("bowler_id", "match_id", "innings")
            .agg(count_if(legal).alias("legal_balls"),
                 F.sum("total_runs").alias("runs"),
                 count_if(is_bowler_wicket()).alias("wickets"),
                 count_if(is_dot()).alias("dots"),
                 count_if(F.col("batsman_runs").isin(4, 6)).alias("boundaries")))


def _names(players: DataFrame) -> DataFrame:
    return players.select(F.col("player_id").alias("bowler_id"), "full_name")


def bowling_career(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Career bowling line per known bowler (byes and leg byes are charged)."""
    return bowling_career_from(bowler_innings(deliveries), players)


def bowling_career_from(innings: DataFrame, players: DataFrame) -> DataFrame:
    """Career bowling lines from a :func:`bowler_innings` rollup."""
    agg = (innings.groupBy("bowler_id")
           .agg(F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("innings"),
                F.sum("legal_balls").alias("legal_balls"), F.sum("runs").alias("runs_conceded"),
                F.sum("wickets").alias("wickets"), F.sum("dots").alias("dot_balls"),
                F.sum("boundaries").alias("boundaries_conceded")))
    out = agg.join(_names(players), "bowler_id")
    return out.select(
        F.col("bowler_id").alias("player_id"), "full_name", "matches", "innings", "legal_balls",
        ratio("legal_balls", F.lit(6), 1).alias("overs_bowled"), "runs_conceded", "wickets", "dot_balls",
        "boundaries_conceded",
        ratio(F.col("runs_conceded") * 6, "legal_balls", 2).alias("economy_rate"),
        ratio("runs_conceded", "wickets", 2).alias("bowling_average"),
        ratio("legal_balls", "wickets", 2).alias("bowling_strike_rate"),
        ratio(F.col("dot_balls") * 100, "legal_balls", 2).alias("dot_ball_percentage"))


def bowling_season(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Bowling line per known bowler and season (balls of known matches)."""
    return bowling_season_from(bowler_innings(deliveries), fixtures, players)


def bowling_season_from(innings: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Season bowling lines from a :func:`bowler_innings` rollup."""
    inn = innings.join(fixtures.select("match_id", "season"), "match_id")
    agg = (inn.groupBy("bowler_id", "season")
           .agg(F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("innings"),
                F.sum("legal_balls").alias("legal_balls"), F.sum("runs").alias("runs_conceded"),
                F.sum("wickets").alias("wickets"), F.sum("dots").alias("dot_balls")))
    out = agg.join(_names(players), "bowler_id")
    return out.select(
        F.col("bowler_id").alias("player_id"), "season", "full_name", "matches", "innings", "legal_balls",
        ratio("legal_balls", F.lit(6), 1).alias("overs_bowled"), "runs_conceded", "wickets", "dot_balls",
        ratio(F.col("runs_conceded") * 6, "legal_balls", 2).alias("economy_rate"),
        ratio("runs_conceded", "wickets", 2).alias("bowling_average"))


def bowler_vs_batter(deliveries: DataFrame) -> DataFrame:
    """Figures of every bowler against every batter faced."""
    agg = (deliveries.where(F.col("batsman_id").isNotNull() & F.col("bowler_id").isNotNull())
           .groupBy("bowler_id", "batsman_id")
           .agg(F.count_distinct("match_id").alias("matches"), F.sum("total_runs").alias("runs"),
                count_if(is_legal()).alias("balls"),
                count_if(is_bowler_wicket() & (F.col("player_dismissed_id") == F.col("batsman_id"))).alias("wickets"),
                count_if(is_dot()).alias("dots"),
                count_if(F.col("batsman_runs").isin(4, 6)).alias("boundaries")))
    return agg.select("bowler_id", "batsman_id", "matches", "runs", "balls", "wickets", "dots", "boundaries",
                      ratio(F.col("runs") * 6, "balls", 2).alias("economy"),
                      ratio("balls", "wickets", 1).alias("balls_per_wicket"))


def bowling_by_phase(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Bowling figures per bowler and recomputed phase (known matches)."""
    part = (deliveries.where(F.col("bowler_id").isNotNull())
            .withColumn("match_phase", phase())
            .groupBy("bowler_id", "match_id", "match_phase")
            .agg(F.sum("total_runs").alias("runs"), count_if(is_legal()).alias("balls"),
                 count_if(is_bowler_wicket()).alias("wickets"), count_if(is_dot()).alias("dots"),
                 count_if(F.col("batsman_runs") == 4).alias("fours"),
                 count_if(F.col("batsman_runs") == 6).alias("sixes")))
    known = part.join(fixtures.select("match_id"), "match_id", "left_semi")
    agg = (known.groupBy("bowler_id", "match_phase")
           .agg(*[F.sum(c).alias(c) for c in ("runs", "balls", "wickets", "dots", "fours", "sixes")]))
    return agg.select("bowler_id", "match_phase", "runs", "balls", "wickets", "dots", "fours", "sixes",
                      ratio_or_zero(F.col("runs") * 6, "balls", 2).alias("economy"),
                      ratio_or_zero(F.col("dots") * 100, "balls", 1).alias("dot_percentage"))


def death_specialists(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame, season: int | None = None,
                      min_overs: float = 10.0, limit: int = 20) -> DataFrame:
    """Bowlers with at least ``min_overs`` death overs, by death economy (lowest first)."""
    death = deliveries.where(F.col("over_number").between(15, 19) & F.col("bowler_id").isNotNull())
    part = (death.groupBy("bowler_id", "match_id")
            .agg(count_if(is_legal()).alias("balls"), F.sum("total_runs").alias("runs"),
                 count_if(is_bowler_wicket()).alias("wickets"), count_if(is_dot()).alias("dots")))
    fx = fixtures.select("match_id", "season")
    if season is not None:
        fx = fx.where(F.col("season") == season)
    known = part.join(fx, "match_id", "left_semi")
    agg = (known.groupBy("bowler_id").agg(*[F.sum(c).alias(c) for c in ("balls", "runs", "wickets", "dots")])
           .where(F.col("balls") >= F.lit(min_overs * 6)))
    out = (agg.join(_names(players), "bowler_id")
           .select(F.col("bowler_id").alias("player_id"), "full_name", "balls",
                   ratio("balls", F.lit(6), 1).alias("overs"), "runs", "wickets", "dots",
                   ratio(F.col("runs") * 6, "balls", 2).alias("economy")))
    top = out.orderBy(F.col("economy").asc_nulls_last(), F.col("player_id").asc()).limit(limit)
    # Rank the at most ``limit`` rows that survive the top-k; the window sees a bounded input.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("economy").asc_nulls_last(), F.col("player_id").asc())).cast("int"))
    return ranked.select("rank", "player_id", "full_name", "balls", "overs", "runs", "wickets", "dots", "economy")


def bowling_leaders(career: DataFrame, season_rows: DataFrame | None, season: int | None = None,
                    limit: int = 25) -> DataFrame:
    """Top wicket takers: career (season NULL) plus each season of ``season_rows``."""
    cols = ["player_id", "full_name", "wickets", "matches", "innings", "overs_bowled", "economy_rate",
            "bowling_average"]
    scopes = []
    if season is None:
        scopes.append(career.select(F.lit(None).cast("int").alias("season"), *cols, "legal_balls"))
    if season_rows is not None:
        s = season_rows if season is None else season_rows.where(F.col("season") == season)
        scopes.append(s.select("season", *cols, "legal_balls"))
    allrows = scopes[0]
    for extra in scopes[1:]:
        allrows = allrows.unionByName(extra)
    ranked = top_by_scope(allrows, "wickets", limit)
    return ranked.select("season", F.col("rank").cast("int").alias("rank"), *cols,
                         ratio("legal_balls", "wickets", 2).alias("bowling_strike_rate"))


def _clamp_score(x) -> F.Column:
    return F.lit(100.0) * F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def player_skill_scores(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Six 0-100 scores per player from career batting and bowling lines."""
    bat = batting.select("player_id", F.lit(True).alias("_bat"), "batting_average", "strike_rate", "total_runs")
    bowl = bowling.select("player_id", F.lit(True).alias("_bowl"), "economy_rate", "bowling_strike_rate", "wickets")
    j = bat.join(bowl, "player_id", "full_outer")
    has_bat, has_bowl = F.col("_bat").isNotNull(), F.col("_bowl").isNotNull()
    econ = F.when(F.col("economy_rate").isNull() | (F.col("economy_rate") == 0), F.lit(10.0)) \
        .otherwise(F.col("economy_rate"))
    bsr = F.when(F.col("bowling_strike_rate").isNull() | (F.col("bowling_strike_rate") == 0), F.lit(25.0)) \
        .otherwise(F.col("bowling_strike_rate"))
    return j.select(
        "player_id",
        F.when(has_bat, _clamp_score(F.coalesce(F.col("batting_average"), F.lit(0.0)) / 50.0)).alias("average_score"),
        F.when(has_bat, _clamp_score(F.coalesce(F.col("strike_rate"), F.lit(0.0)) / 160.0)).alias("strike_rate_score"),
        F.when(has_bat, _clamp_score(F.coalesce(F.col("total_runs"), F.lit(0)).cast("double") / 5000.0))
        .alias("runs_score"),
        F.when(has_bowl, _clamp_score(1.0 - (econ - 6.0) / 4.0)).alias("economy_score"),
        F.when(has_bowl, _clamp_score(1.0 - (bsr - 12.0) / 13.0)).alias("bowling_strike_rate_score"),
        F.when(has_bowl, _clamp_score(F.coalesce(F.col("wickets"), F.lit(0)).cast("double") / 150.0))
        .alias("wickets_score"))


# ---------------------------------------------------------------- jobs

def bowling_career_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bowling_career(t.deliveries, t.players)


def bowling_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bowling_season(t.deliveries, t.fixtures, t.players)


def bowler_vs_batter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowler_vs_batter(Tables(spark, base_dir).deliveries)


def bowling_by_phase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bowling_by_phase(t.deliveries, t.fixtures)


def death_specialists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return death_specialists(t.deliveries, t.fixtures, t.players)


def bowling_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return bowling_leaders(bowling_career(t.deliveries, t.players),
                           bowling_season(t.deliveries, t.fixtures, t.players))


def player_skill_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return player_skill_scores(batting_career(t.deliveries, t.players), bowling_career(t.deliveries, t.players))


# ---------------------------------------------------------------- reference SQL

_BOWLER_INNINGS_SQL = f"""
    SELECT bowler_id, match_id, innings, count(*) FILTER (WHERE {LEGAL}) AS legal_balls,
           sum(total_runs) AS runs, count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets,
           count(*) FILTER (WHERE {DOT}) AS dots, count(*) FILTER (WHERE batsman_runs IN (4, 6)) AS boundaries
    FROM deliveries WHERE bowler_id IS NOT NULL GROUP BY 1, 2, 3"""

BOWLING_CAREER_SQL = f"""
WITH inn AS ({_BOWLER_INNINGS_SQL}),
c AS (SELECT bowler_id, count(DISTINCT match_id) AS matches, count(*) AS innings,
             {b('sum(legal_balls)')} AS legal_balls, {b('sum(runs)')} AS runs_conceded,
             {b('sum(wickets)')} AS wickets, {b('sum(dots)')} AS dot_balls,
             {b('sum(boundaries)')} AS boundaries_conceded
      FROM inn GROUP BY bowler_id)
SELECT bowler_id AS player_id, p.full_name, matches, innings, legal_balls, {r('legal_balls', '6', 1)} AS overs_bowled,
       runs_conceded, wickets, dot_balls, boundaries_conceded,
       {r('6 * runs_conceded', 'legal_balls', 2)} AS economy_rate,
       {r('runs_conceded', 'wickets', 2)} AS bowling_average,
       {r('legal_balls', 'wickets', 2)} AS bowling_strike_rate,
       {r('100 * dot_balls', 'legal_balls', 2)} AS dot_ball_percentage
FROM c JOIN players p ON p.player_id = c.bowler_id
"""

BOWLING_SEASON_SQL = f"""
WITH inn AS ({_BOWLER_INNINGS_SQL}),
c AS (SELECT bowler_id, f.season, count(DISTINCT inn.match_id) AS matches, count(*) AS innings,
             {b('sum(legal_balls)')} AS legal_balls, {b('sum(runs)')} AS runs_conceded,
             {b('sum(wickets)')} AS wickets, {b('sum(dots)')} AS dot_balls
      FROM inn JOIN fixtures f ON f.match_id = inn.match_id GROUP BY 1, 2)
SELECT bowler_id AS player_id, season, p.full_name, matches, innings, legal_balls,
       {r('legal_balls', '6', 1)} AS overs_bowled, runs_conceded, wickets, dot_balls,
       {r('6 * runs_conceded', 'legal_balls', 2)} AS economy_rate,
       {r('runs_conceded', 'wickets', 2)} AS bowling_average
FROM c JOIN players p ON p.player_id = c.bowler_id
"""

BOWLER_VS_BATTER_SQL = f"""
WITH a AS (
    SELECT bowler_id, batsman_id, count(DISTINCT match_id) AS matches, {b('sum(total_runs)')} AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE {BOWLER_WICKET} AND player_dismissed_id = batsman_id) AS wickets,
           count(*) FILTER (WHERE {DOT}) AS dots, count(*) FILTER (WHERE batsman_runs IN (4, 6)) AS boundaries
    FROM deliveries WHERE bowler_id IS NOT NULL AND batsman_id IS NOT NULL GROUP BY 1, 2)
SELECT bowler_id, batsman_id, matches, runs, balls, wickets, dots, boundaries,
       {r('6 * runs', 'balls', 2)} AS economy, {r('balls', 'wickets', 1)} AS balls_per_wicket
FROM a
"""

BOWLING_BY_PHASE_SQL = f"""
WITH a AS (
    SELECT bowler_id, {PHASE} AS match_phase, {b('sum(total_runs)')} AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls, count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets,
           count(*) FILTER (WHERE {DOT}) AS dots,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes
    FROM deliveries WHERE bowler_id IS NOT NULL AND match_id IN (SELECT match_id FROM fixtures) GROUP BY 1, 2)
SELECT bowler_id, match_phase, runs, balls, wickets, dots, fours, sixes,
       {r0('6 * runs', 'balls', 2)} AS economy, {r0('100 * dots', 'balls', 1)} AS dot_percentage
FROM a
"""

DEATH_SPECIALISTS_SQL = f"""
WITH a AS (
    SELECT bowler_id, count(*) FILTER (WHERE {LEGAL}) AS balls, {b('sum(total_runs)')} AS runs,
           count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets, count(*) FILTER (WHERE {DOT}) AS dots
    FROM deliveries WHERE over_number BETWEEN 15 AND 19 AND bowler_id IS NOT NULL
      AND match_id IN (SELECT match_id FROM fixtures)
    GROUP BY 1 HAVING count(*) FILTER (WHERE {LEGAL}) >= 60),
k AS (SELECT bowler_id AS player_id, p.full_name, balls, {r('balls', '6', 1)} AS overs, runs, wickets, dots,
             {r('6 * runs', 'balls', 2)} AS economy
      FROM a JOIN players p ON p.player_id = a.bowler_id)
SELECT CAST(row_number() OVER (ORDER BY economy ASC NULLS LAST, player_id) AS INTEGER) AS rank, player_id,
       full_name, balls, overs, runs, wickets, dots, economy
FROM k ORDER BY economy ASC NULLS LAST, player_id LIMIT 20
"""

BOWLING_LEADERS_SQL = f"""
WITH career AS ({BOWLING_CAREER_SQL}), seasons AS ({BOWLING_SEASON_SQL}),
s AS (SELECT CAST(NULL AS INTEGER) AS season, player_id, full_name, wickets, matches, innings, overs_bowled,
             economy_rate, bowling_average, legal_balls FROM career
      UNION ALL
      SELECT season, player_id, full_name, wickets, matches, innings, overs_bowled, economy_rate, bowling_average,
             legal_balls FROM seasons),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY wickets DESC NULLS LAST, player_id) AS INTEGER)
             AS rank FROM s)
SELECT season, rank, player_id, full_name, wickets, matches, innings, overs_bowled, economy_rate, bowling_average,
       {r('legal_balls', 'wickets', 2)} AS bowling_strike_rate
FROM k WHERE rank <= 25
"""


def _clamp_sql(x: str) -> str:
    return f"100.0 * least(greatest({x}, 0.0), 1.0)"


PLAYER_SKILL_SCORES_SQL = f"""
WITH bat AS ({BATTING_CAREER_SQL}),
bowl AS ({BOWLING_CAREER_SQL}),
j AS (SELECT coalesce(bat.player_id, bowl.player_id) AS player_id, bat.player_id IS NOT NULL AS has_bat,
             bowl.player_id IS NOT NULL AS has_bowl, bat.batting_average, bat.strike_rate, bat.total_runs,
             CASE WHEN bowl.economy_rate IS NULL OR bowl.economy_rate = 0 THEN 10.0 ELSE bowl.economy_rate END AS econ,
             CASE WHEN bowl.bowling_strike_rate IS NULL OR bowl.bowling_strike_rate = 0 THEN 25.0
                  ELSE bowl.bowling_strike_rate END AS bsr,
             bowl.wickets
      FROM bat FULL OUTER JOIN bowl ON bat.player_id = bowl.player_id)
SELECT player_id,
       CASE WHEN has_bat THEN {_clamp_sql('coalesce(batting_average, 0.0) / 50.0')} END AS average_score,
       CASE WHEN has_bat THEN {_clamp_sql('coalesce(strike_rate, 0.0) / 160.0')} END AS strike_rate_score,
       CASE WHEN has_bat THEN {_clamp_sql('CAST(coalesce(total_runs, 0) AS DOUBLE) / 5000.0')} END AS runs_score,
       CASE WHEN has_bowl THEN {_clamp_sql('1.0 - (econ - 6.0) / 4.0')} END AS economy_score,
       CASE WHEN has_bowl THEN {_clamp_sql('1.0 - (bsr - 12.0) / 13.0')} END AS bowling_strike_rate_score,
       CASE WHEN has_bowl THEN {_clamp_sql('CAST(coalesce(wickets, 0) AS DOUBLE) / 150.0')} END AS wickets_score
FROM j
"""
