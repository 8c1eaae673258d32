"""Batting statistics over ball-by-ball facts, for every batter at once.

Every statistic first rolls balls up to one row per (batter, match, innings)
with partial aggregation on the map side, so a batter who faces a large share
of all balls never concentrates raw balls in one task.  Match context
(season, venue) is joined onto that rollup, which is far smaller than the
ball table, instead of onto the balls themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, frac_half_up, is_dismissal_of, is_dot, is_legal, phase, ratio, \
    ratio_or_zero
from crease.functions.sqltext import DISMISSAL, DOT, LEGAL, PHASE, b, r, r0
from crease.sources.tables import Tables


def batter_innings(deliveries: DataFrame) -> DataFrame:
    """One row per (batsman_id, match_id, innings) with the batter's figures."""
    legal = is_legal()
    return (deliveries.where(F.col("batsman_id").isNotNull())
            .groupBy("batsman_id", "match_id", "innings")
            .agg(F.sum("batsman_runs").alias("runs"),
                 count_if(legal).alias("balls"),
                 count_if(F.col("batsman_runs") == 4).alias("fours"),
                 count_if(F.col("batsman_runs") == 6).alias("sixes"),
                 count_if(legal & (F.col("batsman_runs") == 0)).alias("dots"),
                 count_if(is_dismissal_of("batsman_id")).alias("dismissals")))


def batting_career(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Career batting line per known batter (all balls faced, repeats counted)."""
    return batting_career_from(batter_innings(deliveries), players)


def batting_career_from(inn: DataFrame, players: DataFrame) -> DataFrame:
    """Career batting lines from a :func:`batter_innings` rollup."""
    agg = (inn.groupBy("batsman_id")
           .agg(F.count_distinct("match_id").alias("matches"),
                F.count(F.lit(1)).alias("innings"),
                F.sum("runs").alias("total_runs"),
                F.sum("balls").alias("balls_faced"),
                F.max("runs").alias("highest_score"),
                F.sum("fours").alias("fours"),
                F.sum("sixes").alias("sixes"),
                F.sum("dots").alias("dot_balls"),
                F.sum("dismissals").alias("dismissals")))
    out = (agg.join(players.select(F.col("player_id").alias("batsman_id"), "full_name"), "batsman_id")
           .withColumn("not_outs", F.col("innings") - F.col("dismissals")))
    return out.select(
        F.col("batsman_id").alias("player_id"), "full_name", "matches", "innings", "total_runs", "balls_faced",
        "highest_score", "fours", "sixes", "dot_balls", "dismissals", "not_outs",
        ratio_or_zero(F.col("total_runs") * 100, "balls_faced", 2).alias("strike_rate"),
        ratio("total_runs", "not_outs", 2).alias("batting_average"),
        ratio("total_runs", "dismissals", 2).alias("runs_per_dismissal"),
        ratio((F.col("fours") + F.col("sixes")) * 100, "balls_faced", 2).alias("boundary_percentage"))


def batting_season(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Batting line per known batter and season (balls of known matches)."""
    return batting_season_from(batter_innings(deliveries), fixtures, players)


def batting_season_from(innings: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Season batting lines from a :func:`batter_innings` rollup."""
    inn = innings.join(fixtures.select("match_id", "season"), "match_id")
    agg = (inn.groupBy("batsman_id", "season")
           .agg(F.count_distinct("match_id").alias("matches"),
                F.count(F.lit(1)).alias("innings"),
                F.sum("runs").alias("total_runs"),
                F.sum("balls").alias("balls_faced"),
                F.sum("fours").alias("fours"),
                F.sum("sixes").alias("sixes"),
                F.sum("dismissals").alias("dismissals")))
    out = agg.join(players.select(F.col("player_id").alias("batsman_id"), "full_name"), "batsman_id")
    return out.select(
        F.col("batsman_id").alias("player_id"), "season", "full_name", "matches", "innings", "total_runs",
        "balls_faced", "fours", "sixes", "dismissals",
        ratio_or_zero(F.col("total_runs") * 100, "balls_faced", 2).alias("strike_rate"),
        ratio("total_runs", F.col("innings") - F.col("dismissals"), 2).alias("batting_average"))


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Head-to-head figures for every (batter, bowler) pair that met."""
    legal = is_legal()
    agg = (deliveries.where(F.col("batsman_id").isNotNull() & F.col("bowler_id").isNotNull())
           .groupBy("batsman_id", "bowler_id")
           .agg(F.count_distinct("match_id").alias("matches"),
                F.sum("batsman_runs").alias("runs"),
                count_if(legal).alias("balls"),
                count_if(F.col("batsman_runs") == 4).alias("fours"),
                count_if(F.col("batsman_runs") == 6).alias("sixes"),
                count_if(is_dismissal_of("batsman_id")).alias("dismissals"),
                count_if(is_dot()).alias("dots")))
    met = F.col("balls") > 0
    return agg.select(
        "batsman_id", "bowler_id",
        F.when(met, F.col("matches")).otherwise(F.lit(0).cast("long")).alias("matches"),
        F.when(met, F.col("runs")).otherwise(F.lit(0).cast("long")).alias("runs"),
        "balls",
        F.when(met, F.col("fours")).alias("fours"),
        F.when(met, F.col("sixes")).alias("sixes"),
        F.when(met, F.col("dismissals")).otherwise(F.lit(0).cast("long")).alias("dismissals"),
        F.when(met, F.col("dots")).alias("dots"),
        ratio(F.col("runs") * 100, "balls", 2).alias("strike_rate"))


def batting_by_phase(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Batting figures per batter and recomputed match phase (known matches)."""
    legal = is_legal()
    part = (deliveries.where(F.col("batsman_id").isNotNull())
            .withColumn("match_phase", phase())
            .groupBy("batsman_id", "match_id", "match_phase")
            .agg(F.sum("batsman_runs").alias("runs"),
                 count_if(legal).alias("balls"),
                 count_if(F.col("batsman_runs") == 4).alias("fours"),
                 count_if(F.col("batsman_runs") == 6).alias("sixes"),
                 count_if(is_dot()).alias("dots"),
                 count_if(is_dismissal_of("batsman_id")).alias("dismissals")))
    known = part.join(fixtures.select("match_id"), "match_id", "left_semi")
    agg = (known.groupBy("batsman_id", "match_phase")
           .agg(*[F.sum(c).alias(c) for c in ("runs", "balls", "fours", "sixes", "dots", "dismissals")]))
    return agg.select("batsman_id", "match_phase", "runs", "balls", "fours", "sixes", "dots", "dismissals",
                      ratio_or_zero(F.col("runs") * 100, "balls", 2).alias("strike_rate"))


def batting_by_venue(deliveries: DataFrame, fixtures: DataFrame, venues: DataFrame) -> DataFrame:
    """Batting figures per batter and venue (name, city), ranked by runs."""
    legal = is_legal()
    per_match = (deliveries.where(F.col("batsman_id").isNotNull())
                 .groupBy("batsman_id", "match_id")
                 .agg(F.sum("batsman_runs").alias("runs"),
                      count_if(legal).alias("balls"),
                      count_if(F.col("batsman_runs") == 4).alias("fours"),
                      count_if(F.col("batsman_runs") == 6).alias("sixes"),
                      count_if(is_dismissal_of("batsman_id")).alias("dismissals")))
    placed = (per_match.join(fixtures.select("match_id", "venue_id"), "match_id")
              .join(venues.select("venue_id", "venue_name", "city"), "venue_id"))
    agg = (placed.groupBy("batsman_id", "venue_name", "city")
           .agg(F.count_distinct("match_id").alias("matches"),
                *[F.sum(c).alias(c) for c in ("runs", "balls", "fours", "sixes", "dismissals")]))
    w = Window.partitionBy("batsman_id").orderBy(F.col("runs").desc_nulls_last(), F.col("venue_name").asc_nulls_last(),
                                                 F.col("city").asc_nulls_last())
    return agg.select("batsman_id", "venue_name", "city", "matches", "runs", "balls", "fours", "sixes", "dismissals",
                      ratio_or_zero(F.col("runs") * 100, "balls", 2).alias("strike_rate"),
                      F.row_number().over(w).alias("venue_rank"))


def batting_form(deliveries: DataFrame, fixtures: DataFrame, last_n: int = 10) -> DataFrame:
    """Recent-form index per batter over the latest ``last_n`` innings by date.

    The top-n filter on ``row_number`` lets Spark apply a partial per-task
    limit before the shuffle, so a batter with very many innings sends at
    most ``last_n`` rows per task.
    """
    inn = (batter_innings(deliveries)
           .join(fixtures.select("match_id", "match_date"), "match_id")
           .select("batsman_id", "match_id", "innings", "match_date", "runs", "balls",
                   (F.col("dismissals") > 0).cast("long").alias("dismissed")))
    w = Window.partitionBy("batsman_id").orderBy(F.col("match_date").desc_nulls_last(),
                                                 F.col("match_id").desc_nulls_last(), F.col("innings").desc())
    recent = inn.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= last_n)
    agg = (recent.groupBy("batsman_id")
           .agg(F.count(F.lit(1)).alias("innings"), F.sum("runs").alias("recent_runs"),
                F.sum("balls").alias("recent_balls"), F.sum("dismissed").alias("recent_dismissals")))
    runs, balls, dis = F.col("recent_runs"), F.col("recent_balls"), F.col("recent_dismissals")
    # Strike rate / 1.3 = 1000 r / 13 b, capped at 100; average / 0.4 = 5 r / 2 d (5 r / 2 when never out).
    p1 = F.when(balls <= 0, F.lit(0)).when(runs * 10 >= balls * 13, F.lit(100)).otherwise(runs * 1000).cast("long")
    q1 = F.when((balls <= 0) | (runs * 10 >= balls * 13), F.lit(1)).otherwise(balls * 13).cast("long")
    d = F.when(dis > 0, dis).otherwise(F.lit(1))
    p2 = F.when(runs * 5 >= d * 200, F.lit(100)).otherwise(runs * 5).cast("long")
    q2 = F.when(runs * 5 >= d * 200, F.lit(1)).otherwise(d * 2).cast("long")
    form = frac_half_up(p1 * q2 + p2 * q1, q1 * q2 * 2, 1)
    return agg.select("batsman_id", "innings", "recent_runs", "recent_balls", "recent_dismissals",
                      ratio_or_zero(runs * 100, balls, 2).alias("recent_strike_rate"),
                      ratio(runs, d, 2).alias("recent_average"),
                      ratio(runs, "innings", 2).alias("avg_runs_per_innings"),
                      form.alias("form_index"))


def top_by_scope(per_scope: DataFrame, metric: str, limit: int) -> DataFrame:
    """Rank rows within each ``season`` (NULL = career) by ``metric`` desc, player_id."""
    w = Window.partitionBy("season").orderBy(F.col(metric).desc_nulls_last(), F.col("player_id").asc())
    return per_scope.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def batting_leaders(career: DataFrame, season_rows: DataFrame | None, season: int | None = None,
                    limit: int = 25) -> DataFrame:
    """Top run scorers: career (season NULL) plus each season of ``season_rows``.

    With ``season`` given only that season's table is ranked.
    """
    cols = ["player_id", "full_name", "total_runs", "matches", "innings", "strike_rate", "batting_average",
            "fours", "sixes"]
    scopes = []
    if season is None:
        scopes.append(career.select(F.lit(None).cast("int").alias("season"), *cols))
    if season_rows is not None:
        s = season_rows if season is None else season_rows.where(F.col("season") == season)
        scopes.append(s.select("season", *cols))
    allrows = scopes[0]
    for extra in scopes[1:]:
        allrows = allrows.unionByName(extra)
    ranked = top_by_scope(allrows, "total_runs", limit)
    return ranked.select("season", F.col("rank").cast("int").alias("rank"), *cols)


# ---------------------------------------------------------------- jobs

def batting_career_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_career(t.deliveries, t.players)


def batting_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_season(t.deliveries, t.fixtures, t.players)


def batter_vs_bowler_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return batter_vs_bowler(Tables(spark, base_dir).deliveries)


def batting_by_phase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_by_phase(t.deliveries, t.fixtures)


def batting_by_venue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_by_venue(t.deliveries, t.fixtures, t.venues)


def batting_form_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_form(t.deliveries, t.fixtures)


def batting_leaders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return batting_leaders(batting_career(t.deliveries, t.players),
                           batting_season(t.deliveries, t.fixtures, t.players))


# ---------------------------------------------------------------- reference SQL

_INNINGS_SQL = f"""
    SELECT batsman_id, match_id, innings,
           sum(batsman_runs) AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours,
           count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
           count(*) FILTER (WHERE {LEGAL} AND batsman_runs = 0) AS dots,
           count(*) FILTER (WHERE {DISMISSAL}) AS dismissals
    FROM deliveries WHERE batsman_id IS NOT NULL
    GROUP BY batsman_id, match_id, innings"""

BATTING_CAREER_SQL = f"""
WITH inn AS ({_INNINGS_SQL}),
c AS (
    SELECT batsman_id, count(DISTINCT match_id) AS matches, count(*) AS innings,
           {b('sum(runs)')} AS total_runs, {b('sum(balls)')} AS balls_faced, {b('max(runs)')} AS highest_score,
           {b('sum(fours)')} AS fours, {b('sum(sixes)')} AS sixes, {b('sum(dots)')} AS dot_balls,
           {b('sum(dismissals)')} AS dismissals
    FROM inn GROUP BY batsman_id)
SELECT c.batsman_id AS player_id, p.full_name, matches, innings, total_runs, balls_faced, highest_score,
       fours, sixes, dot_balls, dismissals, innings - dismissals AS not_outs,
       {r0('100 * total_runs', 'balls_faced', 2)} AS strike_rate,
       {r('total_runs', 'innings - dismissals', 2)} AS batting_average,
       {r('total_runs', 'dismissals', 2)} AS runs_per_dismissal,
       {r('100 * (fours + sixes)', 'balls_faced', 2)} AS boundary_percentage
FROM c JOIN players p ON p.player_id = c.batsman_id
"""

BATTING_SEASON_SQL = f"""
WITH inn AS ({_INNINGS_SQL}),
c AS (
    SELECT batsman_id, f.season, count(DISTINCT inn.match_id) AS matches, count(*) AS innings,
           {b('sum(runs)')} AS total_runs, {b('sum(balls)')} AS balls_faced,
           {b('sum(fours)')} AS fours, {b('sum(sixes)')} AS sixes, {b('sum(dismissals)')} AS dismissals
    FROM inn JOIN fixtures f ON f.match_id = inn.match_id GROUP BY batsman_id, f.season)
SELECT c.batsman_id AS player_id, season, p.full_name, matches, innings, total_runs, balls_faced, fours, sixes,
       dismissals, {r0('100 * total_runs', 'balls_faced', 2)} AS strike_rate,
       {r('total_runs', 'innings - dismissals', 2)} AS batting_average
FROM c JOIN players p ON p.player_id = c.batsman_id
"""

BATTER_VS_BOWLER_SQL = f"""
WITH a AS (
    SELECT batsman_id, bowler_id, count(DISTINCT match_id) AS matches, {b('sum(batsman_runs)')} AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
           count(*) FILTER (WHERE {DISMISSAL}) AS dismissals, count(*) FILTER (WHERE {DOT}) AS dots
    FROM deliveries WHERE batsman_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY batsman_id, bowler_id)
SELECT batsman_id, bowler_id,
       CASE WHEN balls > 0 THEN matches ELSE 0 END AS matches,
       CASE WHEN balls > 0 THEN runs ELSE 0 END AS runs, balls,
       CASE WHEN balls > 0 THEN fours END AS fours, CASE WHEN balls > 0 THEN sixes END AS sixes,
       CASE WHEN balls > 0 THEN dismissals ELSE 0 END AS dismissals, CASE WHEN balls > 0 THEN dots END AS dots,
       {r('100 * runs', 'balls', 2)} AS strike_rate
FROM a
"""

BATTING_BY_PHASE_SQL = f"""
WITH a AS (
    SELECT batsman_id, {PHASE} AS match_phase, {b('sum(batsman_runs)')} AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
           count(*) FILTER (WHERE {DOT}) AS dots, count(*) FILTER (WHERE {DISMISSAL}) AS dismissals
    FROM deliveries d WHERE batsman_id IS NOT NULL AND match_id IN (SELECT match_id FROM fixtures)
    GROUP BY 1, 2)
SELECT batsman_id, match_phase, runs, balls, fours, sixes, dots, dismissals,
       {r0('100 * runs', 'balls', 2)} AS strike_rate
FROM a
"""

BATTING_BY_VENUE_SQL = f"""
WITH a AS (
    SELECT batsman_id, v.venue_name, v.city, count(DISTINCT d.match_id) AS matches,
           {b('sum(batsman_runs)')} AS runs, count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
           count(*) FILTER (WHERE {DISMISSAL}) AS dismissals
    FROM deliveries d JOIN fixtures f ON f.match_id = d.match_id JOIN venues v ON v.venue_id = f.venue_id
    WHERE batsman_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT batsman_id, venue_name, city, matches, runs, balls, fours, sixes, dismissals,
       {r0('100 * runs', 'balls', 2)} AS strike_rate,
       CAST(row_number() OVER (PARTITION BY batsman_id ORDER BY runs DESC NULLS LAST, venue_name ASC NULLS LAST,
                                city ASC NULLS LAST) AS INTEGER) AS venue_rank
FROM a
"""

BATTING_FORM_SQL = f"""
WITH inn AS ({_INNINGS_SQL}),
j AS (SELECT inn.*, f.match_date,
             row_number() OVER (PARTITION BY batsman_id ORDER BY f.match_date DESC NULLS LAST,
                                inn.match_id DESC NULLS LAST, innings DESC) AS rn
      FROM inn JOIN fixtures f ON f.match_id = inn.match_id),
a AS (SELECT batsman_id, count(*) AS innings, {b('sum(runs)')} AS rr, {b('sum(balls)')} AS rb,
             {b('sum(CASE WHEN dismissals > 0 THEN 1 ELSE 0 END)')} AS rd
      FROM j WHERE rn <= 10 GROUP BY batsman_id),
q AS (SELECT *, CASE WHEN rd > 0 THEN rd ELSE 1 END AS d,
             CASE WHEN rb <= 0 THEN 0 WHEN rr * 10 >= rb * 13 THEN 100 ELSE rr * 1000 END AS p1,
             CASE WHEN rb <= 0 OR rr * 10 >= rb * 13 THEN 1 ELSE rb * 13 END AS q1
      FROM a),
q2 AS (SELECT *, CASE WHEN rr * 5 >= d * 200 THEN 100 ELSE rr * 5 END AS p2,
              CASE WHEN rr * 5 >= d * 200 THEN 1 ELSE d * 2 END AS qq2 FROM q)
SELECT batsman_id, innings, rr AS recent_runs, rb AS recent_balls, rd AS recent_dismissals,
       {r0('100 * rr', 'rb', 2)} AS recent_strike_rate, {r('rr', 'd', 2)} AS recent_average,
       {r('rr', 'innings', 2)} AS avg_runs_per_innings,
       {r('p1 * qq2 + p2 * q1', '2 * q1 * qq2', 1)} AS form_index
FROM q2
"""

BATTING_LEADERS_SQL = f"""
WITH career AS ({BATTING_CAREER_SQL}), seasons AS ({BATTING_SEASON_SQL}),
s AS (SELECT CAST(NULL AS INTEGER) AS season, player_id, full_name, total_runs, matches, innings, strike_rate,
             batting_average, fours, sixes FROM career
      UNION ALL
      SELECT season, player_id, full_name, total_runs, matches, innings, strike_rate, batting_average, fours, sixes
      FROM seasons),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY total_runs DESC NULLS LAST, player_id)
                     AS INTEGER) AS rank FROM s)
SELECT season, rank, player_id, full_name, total_runs, matches, innings, strike_rate, batting_average, fours, sixes
FROM k WHERE rank <= 25
"""
