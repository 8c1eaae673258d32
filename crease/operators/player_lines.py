"""Season lines of every player computed from balls: batting, bowling and fielding per team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, is_bowler_wicket, is_dismissal_of, is_legal, is_true
from crease.functions.sqltext import BOWLER_WICKET, DISMISSAL, LEGAL, b

RUN_OUTS = ("run out", "run_out")  # both spellings are stored


def player_innings(deliveries: DataFrame) -> DataFrame:
    """One row per player, team, match and innings with what the player did in it.

    Every ball counts for its batter, its bowler and, if a wicket fell, its fielder.  All three come
    from one scan, and their figures are summed before any row is shuffled.
    """
    def part(role: str, player: Column, team: str) -> Column:
        return F.struct(F.lit(role).alias("role"), player.alias("player_id"), F.col(team).alias("team_id"))

    parts = F.array(part("bat", F.col("batsman_id"), "batting_team_id"), part("bowl", F.col("bowler_id"), "bowling_team_id"),
                    part("field", F.when(is_true("is_wicket"), F.col("fielder_id")), "bowling_team_id"))
    rows = deliveries.select("match_id", "innings", "batsman_runs", "total_runs", "wicket_type", is_legal().alias("legal"),
                             is_dismissal_of("batsman_id").alias("out"), is_bowler_wicket().alias("wicket"),
                             F.explode(parts).alias("part")).select("*", "part.*").where("player_id IS NOT NULL")
    bat, bowl, field = (F.col("role") == role for role in ("bat", "bowl", "field"))
    return rows.groupBy("player_id", "team_id", "match_id", "innings").agg(
        F.max(bat).alias("batted"), F.coalesce(F.sum(F.when(bat, F.col("batsman_runs"))), F.lit(0)).alias("runs"),
        count_if(bat & F.col("legal")).alias("balls"), count_if(bat & F.col("out")).alias("dismissals"),
        count_if(bowl & F.col("legal")).alias("bowled"), F.sum(F.when(bowl, F.col("total_runs"))).alias("conceded"),
        count_if(bowl & F.col("wicket")).alias("wickets"), count_if(field & (F.col("wicket_type") == "caught")).alias("catches"),
        count_if(field & (F.col("wicket_type") == "stumped")).alias("stumpings"),
        count_if(field & F.col("wicket_type").isin(*RUN_OUTS)).alias("run_outs"))


def player_season_lines(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """One line per known player, season and team; what a player never did is 0, and an unknown team has its own line."""
    innings = (player_innings(deliveries).join(fixtures.select("match_id", "season"), "match_id")
               .join(players.select("player_id"), "player_id", "left_semi"))
    batted, runs, total = F.col("batted"), F.col("runs"), lambda name: F.coalesce(F.sum(name), F.lit(0))
    return innings.groupBy("player_id", "season", "team_id").agg(
        F.count_distinct("match_id").alias("matches"), count_if(batted).alias("innings"),
        (count_if(batted) - F.sum("dismissals")).alias("not_outs"), total("runs").alias("runs"), total("balls").alias("balls_faced"),
        F.coalesce(F.max(F.when(batted, runs)), F.lit(0)).alias("highest_score"), count_if(runs >= 100).alias("hundreds"),
        count_if(runs.between(50, 99)).alias("fifties"), count_if((runs == 0) & (F.col("dismissals") > 0)).alias("ducks"),
        total("bowled").alias("balls_bowled"), total("conceded").alias("runs_conceded"), total("wickets").alias("wickets"),
        count_if(F.col("wickets") == 4).alias("four_wickets"), count_if(F.col("wickets") >= 5).alias("five_wickets"),
        total("catches").alias("catches"), total("stumpings").alias("stumpings"), total("run_outs").alias("run_outs"))


# ---------------------------------------------------------------- reference SQL

PLAYER_SEASON_LINES_SQL = f"""
WITH bat AS (
    SELECT batsman_id AS player_id, batting_team_id AS team_id, match_id, innings, coalesce(sum(batsman_runs), 0) AS runs,
           count(*) FILTER (WHERE {LEGAL}) AS balls, count(*) FILTER (WHERE {DISMISSAL}) AS outs
    FROM deliveries GROUP BY ALL),
bowl AS (
    SELECT bowler_id AS player_id, bowling_team_id AS team_id, match_id, innings, sum(total_runs) AS conceded,
           count(*) FILTER (WHERE {LEGAL}) AS balls, count(*) FILTER (WHERE {BOWLER_WICKET}) AS wickets
    FROM deliveries GROUP BY ALL),
field AS (
    SELECT fielder_id AS player_id, bowling_team_id AS team_id, match_id, innings, wicket_type FROM deliveries WHERE is_wicket),
did AS (
    SELECT player_id, team_id, match_id, {{'innings': 1, 'outs': outs, 'runs': runs, 'faced': balls}} AS bat,
           NULL AS bowl, NULL AS kind FROM bat
    UNION ALL BY NAME
    SELECT player_id, team_id, match_id, {{'bowled': balls, 'conceded': conceded, 'wickets': wickets}} AS bowl FROM bowl
    UNION ALL BY NAME
    SELECT player_id, team_id, match_id, wicket_type AS kind FROM field)
SELECT player_id, season, team_id, count(DISTINCT match_id) AS matches, count(bat) AS innings,
       {b('count(bat) - coalesce(sum(bat.outs), 0)')} AS not_outs, {b('coalesce(sum(bat.runs), 0)')} AS runs,
       {b('coalesce(sum(bat.faced), 0)')} AS balls_faced, {b('coalesce(max(bat.runs), 0)')} AS highest_score,
       count(*) FILTER (WHERE bat.runs >= 100) AS hundreds, count(*) FILTER (WHERE bat.runs BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (WHERE bat.runs = 0 AND bat.outs > 0) AS ducks,
       {b('coalesce(sum(bowl.bowled), 0)')} AS balls_bowled, {b('coalesce(sum(bowl.conceded), 0)')} AS runs_conceded,
       {b('coalesce(sum(bowl.wickets), 0)')} AS wickets, count(*) FILTER (WHERE bowl.wickets = 4) AS four_wickets,
       count(*) FILTER (WHERE bowl.wickets >= 5) AS five_wickets, count(*) FILTER (WHERE kind = 'caught') AS catches,
       count(*) FILTER (WHERE kind = 'stumped') AS stumpings, count(*) FILTER (WHERE kind IN ('run out', 'run_out')) AS run_outs
FROM did JOIN fixtures USING (match_id) SEMI JOIN players USING (player_id)
GROUP BY player_id, season, team_id
"""
