"""Star-schema views: the ball fact with match context, and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import is_dot, is_legal, phase
from crease.functions.sqltext import DOT, LEGAL, PHASE
from crease.sources.tables import Tables

FACT_COLUMNS = ["delivery_id", "match_id", "season", "match_date", "match_type", "match_number", "venue_id", "innings",
                "over_number", "ball_number", "batsman_id", "bowler_id", "batsman_runs", "extra_runs", "total_runs",
                "extras_type", "is_wicket", "wicket_type"]


def fact_deliveries(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each ball of a known match with season, date, venue and ball flags."""
    ctx = fixtures.select("match_id", "season", "match_date", "match_type", "match_number", "venue_id")
    j = deliveries.join(ctx, "match_id")
    return j.select(*FACT_COLUMNS,
                    phase().alias("match_phase"),
                    (F.col("innings") > 2).alias("is_super_over"),
                    (F.col("batsman_runs") == 4).alias("is_four"),
                    (F.col("batsman_runs") == 6).alias("is_six"),
                    is_dot().alias("is_dot"),
                    is_legal().alias("is_legal"))


def dim_teams(teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Teams with their home ground's name and city, ranked by name."""
    home = venues.select(F.col("venue_id").alias("home_venue_id"), F.col("venue_name").alias("home_venue_name"),
                         F.col("city").alias("home_city"))
    j = teams.join(home, "home_venue_id", "left")
    w = Window.orderBy(F.col("team_name").asc_nulls_last(), F.col("team_id").asc())
    return j.select("team_id", "team_code", "team_name", "founded_year", "home_venue_name", "home_city",
                    F.row_number().over(w).cast("int").alias("name_rank"))


def dim_players(players: DataFrame) -> DataFrame:
    return players.select("player_id", "full_name", "short_name", "batting_hand", "bowling_arm", "bowling_type",
                          "role", "nationality", "date_of_birth", "debut_date")


def dim_venues(venues: DataFrame) -> DataFrame:
    return venues.select("venue_id", "venue_name", "city", "country", "capacity", "pitch_type")


def dim_seasons(fixtures: DataFrame) -> DataFrame:
    """Per season: matches, date span, venues used and participating teams.

    Distinct members are gathered as sets (bounded by the number of teams and
    venues) so one aggregation pass answers every distinct count.
    """
    agg = (fixtures.groupBy("season")
           .agg(F.count(F.lit(1)).alias("total_matches"), F.min("match_date").alias("start_date"),
                F.max("match_date").alias("end_date"), F.collect_set("venue_id").alias("v"),
                F.collect_set("team_a_id").alias("a"), F.collect_set("team_b_id").alias("b")))
    return agg.select("season", "total_matches", "start_date", "end_date",
                      F.size("v").cast("long").alias("venues_used"),
                      (F.size("a") + F.size("b")).cast("long").alias("teams_participated"),
                      F.size(F.array_union("a", "b")).cast("long").alias("distinct_teams"))


# ---------------------------------------------------------------- jobs

def fact_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fact_deliveries(t.deliveries, t.fixtures)


def dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return dim_teams(t.teams, t.venues)


def dim_seasons_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim_seasons(Tables(spark, base_dir).fixtures)


# ---------------------------------------------------------------- reference SQL

FACT_DELIVERIES_SQL = f"""
SELECT d.delivery_id, d.match_id, f.season, f.match_date, f.match_type, f.match_number, f.venue_id, d.innings,
       d.over_number, d.ball_number, d.batsman_id, d.bowler_id, d.batsman_runs, d.extra_runs, d.total_runs,
       d.extras_type, d.is_wicket, d.wicket_type, {PHASE} AS match_phase, d.innings > 2 AS is_super_over,
       d.batsman_runs = 4 AS is_four, d.batsman_runs = 6 AS is_six, {DOT} AS is_dot, {LEGAL} AS is_legal
FROM deliveries d JOIN fixtures f ON f.match_id = d.match_id
"""

DIMENSIONS_SQL = """
SELECT t.team_id, t.team_code, t.team_name, t.founded_year, v.venue_name AS home_venue_name, v.city AS home_city,
       CAST(row_number() OVER (ORDER BY t.team_name ASC NULLS LAST, t.team_id) AS INTEGER) AS name_rank
FROM teams t LEFT JOIN venues v ON v.venue_id = t.home_venue_id
"""

DIM_SEASONS_SQL = """
SELECT season, count(*) AS total_matches, min(match_date) AS start_date, max(match_date) AS end_date,
       count(DISTINCT venue_id) AS venues_used, count(DISTINCT team_a_id) + count(DISTINCT team_b_id)
           AS teams_participated,
       (SELECT count(DISTINCT t) FROM (SELECT team_a_id AS t FROM fixtures f2 WHERE f2.season = f.season
                                       UNION ALL SELECT team_b_id FROM fixtures f3 WHERE f3.season = f.season)) AS
           distinct_teams
FROM fixtures f GROUP BY season
"""
