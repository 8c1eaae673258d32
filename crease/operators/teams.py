"""Team records: per season, standings, toss impact and head-to-head.

A match names two teams in two columns.  Instead of joining teams to
matches on ``team_a = id OR team_b = id`` (a nested-loop join in Spark), each
match is turned into one row per distinct side with ``explode`` and then
grouped, which keeps every step an equi-join or a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, ratio, ratio_or_zero
from crease.functions.sqltext import b, r, r0
from crease.sources.tables import Tables


def team_matches(fixtures: DataFrame) -> DataFrame:
    """One row per (match, side) with ``team_id``; a team on both sides once."""
    sides = F.array_distinct(F.array("team_a_id", "team_b_id"))
    return (fixtures.select("*", F.explode(sides).alias("team_id"))
            .where(F.col("team_id").isNotNull()))


def team_season(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team and season over complete and tied matches."""
    played = team_matches(fixtures.where(F.col("match_status").isin("complete", "tied")))
    me = F.col("team_id")
    won = F.col("winner_id") == me
    toss = F.col("toss_winner_id") == me
    agg = (played.groupBy("team_id", "season")
           .agg(F.count(F.lit(1)).alias("matches_played"),
                count_if(won).alias("wins"),
                count_if((F.col("match_status") == "complete") & F.col("winner_id").isNotNull()
                         & (F.col("winner_id") != me)).alias("losses"),
                count_if((F.col("match_status") == "tied") | F.col("win_type").isin("tie", "no_result"))
                .alias("no_results"),
                count_if(toss).alias("tosses_won"),
                count_if(toss & (F.col("toss_decision") == "bat") & won).alias("bat_first_wins"),
                count_if(toss & (F.col("toss_decision") == "field") & won).alias("chase_wins")))
    out = agg.join(teams.select("team_id", "team_code", "team_name"), "team_id")
    return out.select("team_id", "season", "team_code", "team_name", "matches_played", "wins", "losses",
                      "no_results", ratio(F.col("wins") * 100, "matches_played", 1).alias("win_percentage"),
                      "tosses_won", ratio(F.col("tosses_won") * 100, "matches_played", 1).alias("toss_win_pct"),
                      "bat_first_wins", "chase_wins")


def team_standings(seasons: DataFrame, season: int | None = None) -> DataFrame:
    """Team table for one season (or all time), best win percentage first."""
    s = seasons if season is None else seasons.where(F.col("season") == season)
    agg = (s.groupBy("team_id", "team_code", "team_name")
           .agg(*[F.sum(c).alias(c) for c in ("matches_played", "wins", "losses", "no_results", "tosses_won")])
           .where(F.col("matches_played") > 0)
           .withColumn("win_percentage", ratio(F.col("wins") * 100, "matches_played", 1)))
    # One row per team: the ranking window sees a table of team count, not of matches.
    w = Window.orderBy(F.col("win_percentage").desc_nulls_last(), F.col("wins").desc_nulls_last(),
                       F.col("team_code").asc_nulls_last(), F.col("team_id").asc())
    return agg.select("team_id", "team_code", "team_name", "matches_played", "wins", "losses", "no_results",
                      "tosses_won", "win_percentage", F.row_number().over(w).cast("int").alias("position"))


def toss_impact(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Per known team, how the toss and the choice after it relate to winning."""
    decided = (team_matches(fixtures.where((F.col("match_status") == "complete") & F.col("winner_id").isNotNull()))
               .join(teams.select("team_id"), "team_id", "left_semi"))
    me = F.col("team_id")
    won = F.col("winner_id") == me
    toss = F.col("toss_winner_id") == me
    bat = toss & (F.col("toss_decision") == "bat")
    field = toss & (F.col("toss_decision") == "field")
    lost_toss = F.col("toss_winner_id").isNotNull() & (F.col("toss_winner_id") != me)
    agg = (decided.groupBy("team_id")
           .agg(F.count(F.lit(1)).alias("total_matches"), count_if(toss).alias("tosses_won"),
                count_if(toss & won).alias("toss_won_match_won"), count_if(bat).alias("chose_bat"),
                count_if(bat & won).alias("chose_bat_won"), count_if(field).alias("chose_field"),
                count_if(field & won).alias("chose_field_won"),
                count_if(lost_toss & won).alias("toss_lost_match_won")))
    return agg.select(
        "team_id", "total_matches", "tosses_won", "toss_won_match_won",
        ratio_or_zero(F.col("toss_won_match_won") * 100, "tosses_won", 1).alias("toss_won_match_won_pct"),
        "chose_bat", "chose_bat_won", ratio_or_zero(F.col("chose_bat_won") * 100, "chose_bat", 1)
        .alias("chose_bat_win_pct"),
        "chose_field", "chose_field_won", ratio_or_zero(F.col("chose_field_won") * 100, "chose_field", 1)
        .alias("chose_field_win_pct"),
        "toss_lost_match_won",
        ratio_or_zero(F.col("toss_lost_match_won") * 100, F.col("total_matches") - F.col("tosses_won"), 1)
        .alias("toss_lost_win_pct"))


def head_to_head(fixtures: DataFrame, venues: DataFrame) -> DataFrame:
    """Per ordered team pair over complete matches, with the dated match list."""
    m = (fixtures.where((F.col("match_status") == "complete") & F.col("team_a_id").isNotNull()
                        & F.col("team_b_id").isNotNull() & (F.col("team_a_id") != F.col("team_b_id")))
         .join(venues.select("venue_id", "venue_name"), "venue_id", "left"))
    pairs = F.array(F.struct(F.col("team_a_id").alias("team_id"), F.col("team_b_id").alias("opponent_id")),
                    F.struct(F.col("team_b_id").alias("team_id"), F.col("team_a_id").alias("opponent_id")))
    rows = m.select("*", F.explode(pairs).alias("p")).select("p.*", "match_id", "match_date", "season", "winner_id",
                                                             "toss_winner_id", "toss_decision", "win_margin",
                                                             "win_type", "venue_name")
    item = F.struct("match_date", "match_id", "season", "winner_id", "toss_winner_id", "toss_decision",
                    "win_margin", "win_type", "venue_name")
    agg = (rows.groupBy("team_id", "opponent_id")
           .agg(F.count(F.lit(1)).alias("total"),
                count_if(F.col("winner_id") == F.col("team_id")).alias("team_wins"),
                count_if(F.col("winner_id") == F.col("opponent_id")).alias("opponent_wins"),
                F.sort_array(F.collect_list(item)).alias("items")))
    listed = F.transform("items", lambda x: F.struct(
        x["match_id"].alias("match_id"), x["match_date"].alias("match_date"), x["season"].alias("season"),
        x["winner_id"].alias("winner_id"), x["toss_winner_id"].alias("toss_winner_id"),
        x["toss_decision"].alias("toss_decision"), x["win_margin"].alias("win_margin"),
        x["win_type"].alias("win_type"), x["venue_name"].alias("venue_name")))
    return agg.select("team_id", "opponent_id", "total", "team_wins", "opponent_wins",
                      (F.col("total") - F.col("team_wins") - F.col("opponent_wins")).alias("no_results"),
                      ratio(F.col("team_wins") * 100, "total", 1).alias("win_percentage"),
                      listed.alias("matches"))


# ---------------------------------------------------------------- jobs

def team_season_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_season(t.fixtures, t.teams)


def team_standings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return team_standings(team_season(t.fixtures, t.teams))


def toss_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return toss_impact(t.fixtures, t.teams)


def head_to_head_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return head_to_head(t.fixtures, t.venues)


# ---------------------------------------------------------------- reference SQL

TEAM_SEASON_SQL = f"""
WITH tm AS (
    SELECT DISTINCT f.match_id, t.team_id, t.team_code, t.team_name, f.season, f.winner_id, f.match_status,
           f.toss_winner_id, f.toss_decision, f.win_type
    FROM fixtures f JOIN teams t ON (f.team_a_id = t.team_id OR f.team_b_id = t.team_id)
    WHERE f.match_status IN ('complete', 'tied')),
a AS (SELECT team_id, season, team_code, team_name, count(*) AS matches_played,
             count(*) FILTER (WHERE winner_id = team_id) AS wins,
             count(*) FILTER (WHERE match_status = 'complete' AND winner_id IS NOT NULL AND winner_id <> team_id)
                 AS losses,
             count(*) FILTER (WHERE match_status = 'tied' OR win_type IN ('tie', 'no_result')) AS no_results,
             count(*) FILTER (WHERE toss_winner_id = team_id) AS tosses_won,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'bat' AND winner_id = team_id)
                 AS bat_first_wins,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'field' AND winner_id = team_id)
                 AS chase_wins
      FROM tm GROUP BY 1, 2, 3, 4)
SELECT team_id, season, team_code, team_name, matches_played, wins, losses, no_results,
       {r('100 * wins', 'matches_played', 1)} AS win_percentage, tosses_won,
       {r('100 * tosses_won', 'matches_played', 1)} AS toss_win_pct, bat_first_wins, chase_wins
FROM a
"""

TEAM_STANDINGS_SQL = f"""
WITH s AS ({TEAM_SEASON_SQL}),
a AS (SELECT team_id, team_code, team_name, {b('sum(matches_played)')} AS matches_played, {b('sum(wins)')} AS wins,
             {b('sum(losses)')} AS losses, {b('sum(no_results)')} AS no_results,
             {b('sum(tosses_won)')} AS tosses_won
      FROM s GROUP BY 1, 2, 3 HAVING sum(matches_played) > 0),
p AS (SELECT *, {r('100 * wins', 'matches_played', 1)} AS win_percentage FROM a)
SELECT team_id, team_code, team_name, matches_played, wins, losses, no_results, tosses_won, win_percentage,
       CAST(row_number() OVER (ORDER BY win_percentage DESC NULLS LAST, wins DESC NULLS LAST, team_code ASC NULLS LAST,
                                team_id) AS INTEGER) AS position
FROM p
"""

TOSS_IMPACT_SQL = f"""
WITH s AS (
    SELECT f.*, x.team_id FROM fixtures f,
         (SELECT DISTINCT unnest(list_distinct([f2.team_a_id, f2.team_b_id])) AS team_id, f2.match_id
          FROM fixtures f2) x
    WHERE x.match_id = f.match_id AND x.team_id IS NOT NULL AND x.team_id IN (SELECT team_id FROM teams)
      AND f.match_status = 'complete' AND f.winner_id IS NOT NULL),
a AS (SELECT team_id, count(*) AS total_matches,
             count(*) FILTER (WHERE toss_winner_id = team_id) AS tosses_won,
             count(*) FILTER (WHERE toss_winner_id = team_id AND winner_id = team_id) AS toss_won_match_won,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'bat') AS chose_bat,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'bat' AND winner_id = team_id)
                 AS chose_bat_won,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'field') AS chose_field,
             count(*) FILTER (WHERE toss_winner_id = team_id AND toss_decision = 'field' AND winner_id = team_id)
                 AS chose_field_won,
             count(*) FILTER (WHERE toss_winner_id IS NOT NULL AND toss_winner_id <> team_id AND winner_id = team_id)
                 AS toss_lost_match_won
      FROM s GROUP BY team_id)
SELECT team_id, total_matches, tosses_won, toss_won_match_won,
       {r0('100 * toss_won_match_won', 'tosses_won', 1)} AS toss_won_match_won_pct,
       chose_bat, chose_bat_won, {r0('100 * chose_bat_won', 'chose_bat', 1)} AS chose_bat_win_pct,
       chose_field, chose_field_won, {r0('100 * chose_field_won', 'chose_field', 1)} AS chose_field_win_pct,
       toss_lost_match_won, {r0('100 * toss_lost_match_won', 'total_matches - tosses_won', 1)} AS toss_lost_win_pct
FROM a
"""

HEAD_TO_HEAD_SQL = f"""
WITH m AS (
    SELECT f.*, v.venue_name FROM fixtures f LEFT JOIN venues v ON v.venue_id = f.venue_id
    WHERE f.match_status = 'complete' AND f.team_a_id IS NOT NULL AND f.team_b_id IS NOT NULL
      AND f.team_a_id <> f.team_b_id),
p AS (SELECT team_a_id AS team_id, team_b_id AS opponent_id, * FROM m
      UNION ALL SELECT team_b_id AS team_id, team_a_id AS opponent_id, * FROM m),
a AS (SELECT team_id, opponent_id, count(*) AS total,
             count(*) FILTER (WHERE winner_id = team_id) AS team_wins,
             count(*) FILTER (WHERE winner_id = opponent_id) AS opponent_wins,
             list({{'match_id': match_id, 'match_date': match_date, 'season': season, 'winner_id': winner_id,
                   'toss_winner_id': toss_winner_id, 'toss_decision': toss_decision, 'win_margin': win_margin,
                   'win_type': win_type, 'venue_name': venue_name}} ORDER BY match_date, match_id) AS matches
      FROM p GROUP BY 1, 2)
SELECT team_id, opponent_id, total, team_wins, opponent_wins, total - team_wins - opponent_wins AS no_results,
       {r('100 * team_wins', 'total', 1)} AS win_percentage, matches
FROM a
"""
