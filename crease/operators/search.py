"""Player directory, entity search across four kinds, and the summary report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.batting import BATTING_CAREER_SQL, batting_career
from crease.operators.bowling import BOWLING_CAREER_SQL, bowling_career
from crease.operators.teams import TEAM_SEASON_SQL, team_season
from crease.operators.venues import VENUE_PROFILE_SQL, venue_profile
from crease.sources.tables import Tables

DEFAULT_QUERY = "an"


def player_directory(players: DataFrame, q: str | None = None, role: str | None = None,
                     nationality: str | None = None, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of players by name substring (literal, any case), role and nationality."""
    p = players
    if q:
        p = p.where(F.instr(F.lower("full_name"), F.lower(F.lit(q))) > 0)
    if role is not None:
        p = p.where(F.col("role") == role)
    if nationality is not None:
        p = p.where(F.col("nationality") == nationality)
    start = (page - 1) * page_size
    order = [F.col("full_name").asc_nulls_last(), F.col("player_id").asc()]
    rows = p.orderBy(*order).offset(start).limit(page_size)
    total = p.count()  # one number for the page header
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))
    return ranked.select("position", "player_id", "full_name", "role", "nationality", "batting_hand", "bowling_type",
                         F.lit(total).cast("long").alias("total"))


def _top(df: DataFrame, limit: int, *order) -> DataFrame:
    return df.orderBy(*order).limit(limit).withColumn("branch_rank",
                                                      F.row_number().over(Window.orderBy(*order)).cast("int"))


def entity_search(players: DataFrame, aliases: DataFrame, teams: DataFrame, venues: DataFrame, q: str,
                  limit: int = 20) -> DataFrame:
    """Search players, aliases, teams and venues; ``%`` and ``_`` in ``q`` are wildcards.

    Each branch is cut to its own top ``limit``; scores follow match kind and
    position (exact, prefix, anywhere).
    """
    contains, starts = f"%{q}%", f"{q}%"

    pl = (players.where(F.col("full_name").ilike(contains))
          .withColumn("score", F.when(F.col("full_name").ilike(q), 100)
                      .when(F.col("full_name").ilike(starts), 80).otherwise(50)))
    pl = _top(pl, limit, F.col("score").desc(), F.col("full_name").asc_nulls_last(), F.col("player_id").asc())
    detail = F.concat_ws(", ", F.when(F.col("role") != "", F.col("role")),
                         F.when(F.col("nationality") != "", F.col("nationality")))
    pl = pl.select(F.lit("player").alias("kind"), F.lit("player").alias("branch"), "branch_rank",
                   F.col("player_id").alias("id"), F.col("full_name").alias("name"),
                   F.when(detail != "", detail).alias("detail"), F.col("score").cast("int").alias("score"))

    named = players.where(F.col("full_name").ilike(contains)).select("player_id")
    al = (aliases.where(F.col("alias_name").ilike(contains))
          .join(players.select("player_id", "full_name"), "player_id")
          .join(named, "player_id", "left_anti"))
    al = _top(al, limit, F.col("alias_name").asc_nulls_last(), F.col("alias_id").asc())
    al = al.select(F.lit("player").alias("kind"), F.lit("alias").alias("branch"), "branch_rank",
                   F.col("player_id").alias("id"), F.col("full_name").alias("name"),
                   F.concat(F.lit("alias: "), F.col("alias_name")).alias("detail"), F.lit(40).alias("score"))

    tm = (teams.where(F.col("team_code").ilike(contains) | F.col("team_name").ilike(contains))
          .withColumn("score", F.when(F.col("team_code").ilike(q), 100)
                      .when(F.col("team_name").ilike(starts), 80).otherwise(50)))
    tm = _top(tm, limit, F.col("score").desc(), F.col("team_code").asc_nulls_last(), F.col("team_id").asc())
    tm = tm.select(F.lit("team").alias("kind"), F.lit("team").alias("branch"), "branch_rank",
                   F.col("team_id").alias("id"), F.concat_ws(" — ", "team_code", "team_name").alias("name"),
                   F.lit(None).cast("string").alias("detail"), F.col("score").cast("int").alias("score"))

    vn = (venues.where(F.col("venue_name").ilike(contains) | F.col("city").ilike(contains))
          .withColumn("score", F.when(F.col("venue_name").ilike(starts), 80)
                      .when(F.col("city").ilike(starts), 70).otherwise(50)))
    vn = _top(vn, limit, F.col("score").desc(), F.col("venue_name").asc_nulls_last(), F.col("venue_id").asc())
    vn = vn.select(F.lit("venue").alias("kind"), F.lit("venue").alias("branch"), "branch_rank",
                   F.col("venue_id").alias("id"), F.col("venue_name").alias("name"), F.col("city").alias("detail"),
                   F.col("score").cast("int").alias("score"))
    return pl.unionByName(al).unionByName(tm).unionByName(vn)


def summary_report(batting: DataFrame, bowling: DataFrame, venues: DataFrame, seasons: DataFrame) -> DataFrame:
    """Top 10 batters, bowlers and venues, and the latest season's standings."""
    def section(df, name, order, id_col, name_col, value, rate, limit=10):
        top = df.orderBy(*order) if limit is None else df.orderBy(*order).limit(limit)
        return top.select(F.lit(name).alias("section"),
                          F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          F.col(id_col).alias("id"), F.col(name_col).alias("name"),
                          F.col(value).cast("long").alias("value"), F.col(rate).cast("double").alias("rate"))

    bat = section(batting, "batters", [F.col("total_runs").desc_nulls_last(), F.col("player_id")], "player_id",
                  "full_name", "total_runs", "strike_rate")
    bowl = section(bowling, "bowlers", [F.col("wickets").desc_nulls_last(), F.col("player_id")], "player_id",
                   "full_name", "wickets", "economy_rate")
    ven = section(venues, "venues", [F.col("total_matches").desc_nulls_last(), F.col("venue_id")], "venue_id",
                  "venue_name", "total_matches", "avg_first_innings_score")
    latest = seasons.agg(F.max("season").alias("season"))
    st = seasons.join(latest, "season")
    stand = section(st, "standings", [F.col("win_percentage").desc_nulls_last(), F.col("wins").desc_nulls_last(),
                                      F.col("team_code").asc_nulls_last(), F.col("team_id")],
                    "team_id", "team_name", "wins", "win_percentage", limit=None)
    return bat.unionByName(bowl).unionByName(ven).unionByName(stand)


# ---------------------------------------------------------------- jobs

def player_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_directory(Tables(spark, base_dir).players)


def entity_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return entity_search(t.players, t.player_aliases, t.teams, t.venues, DEFAULT_QUERY)


def summary_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return summary_report(batting_career(t.deliveries, t.players), bowling_career(t.deliveries, t.players),
                          venue_profile(t.deliveries, t.fixtures, t.venues), team_season(t.fixtures, t.teams))


# ---------------------------------------------------------------- reference SQL

PLAYER_DIRECTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY full_name NULLS LAST, player_id) AS BIGINT) AS position, player_id, full_name,
       role, nationality, batting_hand, bowling_type, (SELECT count(*) FROM players) AS total
FROM players ORDER BY full_name NULLS LAST, player_id LIMIT 20
"""

ENTITY_SEARCH_SQL = f"""
WITH pl AS (
    SELECT 'player' AS kind, 'player' AS branch, player_id AS id, full_name AS name,
           nullif(concat_ws(', ', nullif(role, ''), nullif(nationality, '')), '') AS detail,
           CASE WHEN full_name ILIKE '{DEFAULT_QUERY}' THEN 100 WHEN full_name ILIKE '{DEFAULT_QUERY}%' THEN 80
                ELSE 50 END AS score
    FROM players WHERE full_name ILIKE '%{DEFAULT_QUERY}%'),
plr AS (SELECT *, row_number() OVER (ORDER BY score DESC, name NULLS LAST, id) AS branch_rank FROM pl),
al AS (
    SELECT 'player' AS kind, 'alias' AS branch, p.player_id AS id, p.full_name AS name,
           'alias: ' || a.alias_name AS detail, 40 AS score, a.alias_name, a.alias_id
    FROM player_aliases a JOIN players p ON p.player_id = a.player_id
    WHERE a.alias_name ILIKE '%{DEFAULT_QUERY}%' AND p.full_name NOT ILIKE '%{DEFAULT_QUERY}%'),
alr AS (SELECT *, row_number() OVER (ORDER BY alias_name NULLS LAST, alias_id) AS branch_rank FROM al),
tm AS (
    SELECT 'team' AS kind, 'team' AS branch, team_id AS id, team_code || ' — ' || team_name AS name,
           CAST(NULL AS VARCHAR) AS detail, team_code,
           CASE WHEN team_code ILIKE '{DEFAULT_QUERY}' THEN 100 WHEN team_name ILIKE '{DEFAULT_QUERY}%' THEN 80
                ELSE 50 END AS score
    FROM teams WHERE team_code ILIKE '%{DEFAULT_QUERY}%' OR team_name ILIKE '%{DEFAULT_QUERY}%'),
tmr AS (SELECT *, row_number() OVER (ORDER BY score DESC, team_code NULLS LAST, id) AS branch_rank FROM tm),
vn AS (
    SELECT 'venue' AS kind, 'venue' AS branch, venue_id AS id, venue_name AS name, city AS detail,
           CASE WHEN venue_name ILIKE '{DEFAULT_QUERY}%' THEN 80 WHEN city ILIKE '{DEFAULT_QUERY}%' THEN 70
                ELSE 50 END AS score
    FROM venues WHERE venue_name ILIKE '%{DEFAULT_QUERY}%' OR city ILIKE '%{DEFAULT_QUERY}%'),
vnr AS (SELECT *, row_number() OVER (ORDER BY score DESC, name NULLS LAST, id) AS branch_rank FROM vn)
SELECT kind, branch, CAST(branch_rank AS INTEGER) AS branch_rank, id, name, detail, CAST(score AS INTEGER) AS score
FROM plr WHERE branch_rank <= 20
UNION ALL SELECT kind, branch, CAST(branch_rank AS INTEGER), id, name, detail, CAST(score AS INTEGER)
FROM alr WHERE branch_rank <= 20
UNION ALL SELECT kind, branch, CAST(branch_rank AS INTEGER), id, name, detail, CAST(score AS INTEGER)
FROM tmr WHERE branch_rank <= 20
UNION ALL SELECT kind, branch, CAST(branch_rank AS INTEGER), id, name, detail, CAST(score AS INTEGER)
FROM vnr WHERE branch_rank <= 20
"""

SUMMARY_REPORT_SQL = f"""
WITH bat AS ({BATTING_CAREER_SQL}), bowl AS ({BOWLING_CAREER_SQL}), ven AS ({VENUE_PROFILE_SQL}),
ts AS ({TEAM_SEASON_SQL}),
s1 AS (SELECT 'batters' AS section, row_number() OVER (ORDER BY total_runs DESC NULLS LAST, player_id) AS rank,
              player_id AS id, full_name AS name, CAST(total_runs AS BIGINT) AS value,
              CAST(strike_rate AS DOUBLE) AS rate FROM bat),
s2 AS (SELECT 'bowlers' AS section, row_number() OVER (ORDER BY wickets DESC NULLS LAST, player_id) AS rank,
              player_id AS id, full_name AS name, CAST(wickets AS BIGINT) AS value,
              CAST(economy_rate AS DOUBLE) AS rate FROM bowl),
s3 AS (SELECT 'venues' AS section, row_number() OVER (ORDER BY total_matches DESC NULLS LAST, venue_id) AS rank,
              venue_id AS id, venue_name AS name, CAST(total_matches AS BIGINT) AS value,
              CAST(avg_first_innings_score AS DOUBLE) AS rate FROM ven),
s4 AS (SELECT 'standings' AS section, row_number() OVER (ORDER BY win_percentage DESC NULLS LAST,
                                               wins DESC NULLS LAST, team_code NULLS LAST, team_id) AS rank,
              team_id AS id, team_name AS name, CAST(wins AS BIGINT) AS value,
              CAST(win_percentage AS DOUBLE) AS rate
       FROM ts WHERE season = (SELECT max(season) FROM ts))
SELECT section, CAST(rank AS INTEGER) AS rank, id, name, value, rate FROM s1 WHERE rank <= 10
UNION ALL SELECT section, CAST(rank AS INTEGER), id, name, value, rate FROM s2 WHERE rank <= 10
UNION ALL SELECT section, CAST(rank AS INTEGER), id, name, value, rate FROM s3 WHERE rank <= 10
UNION ALL SELECT section, CAST(rank AS INTEGER), id, name, value, rate FROM s4
"""
