"""What a venue does to a match: scores, chases, pace against spin, and dew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, is_bowler_wicket, is_legal
from crease.functions.sqltext import BOWLER_WICKET, LEGAL
from crease.operators.weather import MATCH_CONDITIONS_SQL

FACTORS = ["avg_first_innings_score", "avg_second_innings_score", "chase_success_rate", "pace_advantage_index",
           "spin_advantage_index", "dew_factor"]
KINDS = ("pace", "spin")


def venue_factors(venues: DataFrame, fixtures: DataFrame, deliveries: DataFrame, players: DataFrame, conditions: DataFrame) -> DataFrame:
    """``venues`` with the columns ``FACTORS``; a factor without data is NULL.

    ``conditions`` has a ``dew_probability`` per match.  Balls are summed per match in one pass, and only
    those sums meet the venues.
    """
    kinds = players.select(F.col("player_id").alias("bowler_id"), F.col("bowling_type").alias("kind"))
    per_match = deliveries.join(kinds, "bowler_id", "left").groupBy("match_id").agg(
        *[F.sum(F.when(F.col("innings") == i, F.col("total_runs"))).alias(f"score_{i}") for i in (1, 2)],
        *[count_if((F.col("kind") == k) & is_legal()).alias(f"{k}_balls") for k in KINDS],
        *[count_if((F.col("kind") == k) & is_bowler_wicket()).alias(f"{k}_wickets") for k in KINDS])
    matches = (fixtures.select("match_id", "venue_id", "match_status", "win_type").join(per_match, "match_id", "left")
               .join(conditions.select("match_id", "dew_probability"), "match_id", "left"))
    decided = (F.col("match_status") == "complete") & F.col("win_type").isin("runs", "wickets")
    sums = matches.groupBy("venue_id").agg(
        F.avg("score_1").alias(FACTORS[0]), F.avg("score_2").alias(FACTORS[1]),
        F.avg(F.when(decided, (F.col("win_type") == "wickets").cast("int"))).alias(FACTORS[2]), F.avg("dew_probability").alias(FACTORS[5]),
        *[F.sum(f"{k}_{what}").alias(f"{k}_{what}") for k in KINDS for what in ("balls", "wickets")])
    pace, spin = (F.when(F.col(f"{k}_balls") > 0, F.col(f"{k}_wickets") / F.col(f"{k}_balls")) for k in KINDS)
    share = lambda rate: F.when(pace + spin > 0, rate / (pace + spin))
    found = sums.withColumns({FACTORS[3]: share(pace), FACTORS[4]: share(spin)}).select("venue_id", *FACTORS)
    return venues.drop(*FACTORS).join(found, "venue_id", "left")


# ---------------------------------------------------------------- reference SQL

VENUE_FACTORS_SQL = f"""
WITH conditions AS ({MATCH_CONDITIONS_SQL}),
balls AS (SELECT d.*, f.venue_id, p.bowling_type AS kind
          FROM deliveries d JOIN fixtures f USING (match_id) LEFT JOIN players p ON p.player_id = d.bowler_id),
scores AS (SELECT venue_id, innings, match_id, sum(total_runs) AS score FROM balls GROUP BY ALL),
means AS (SELECT venue_id, avg(score) FILTER (WHERE innings = 1) AS first, avg(score) FILTER (WHERE innings = 2) AS second
          FROM scores GROUP BY venue_id),
chases AS (SELECT venue_id, count(*) FILTER (WHERE win_type = 'wickets') / count(*) AS rate
           FROM fixtures WHERE match_status = 'complete' AND win_type IN ('runs', 'wickets') GROUP BY venue_id),
rates AS (SELECT venue_id, kind, count(*) FILTER (WHERE {BOWLER_WICKET}) / nullif(count(*) FILTER (WHERE {LEGAL}), 0) AS rate
          FROM balls WHERE kind IN ('pace', 'spin') GROUP BY ALL),
dew AS (SELECT venue_id, avg(dew_probability) AS mean FROM fixtures JOIN conditions USING (match_id) GROUP BY venue_id)
SELECT v.venue_id, means.first AS avg_first_innings_score, means.second AS avg_second_innings_score,
       chases.rate AS chase_success_rate, p.rate / nullif(p.rate + s.rate, 0) AS pace_advantage_index,
       s.rate / nullif(p.rate + s.rate, 0) AS spin_advantage_index, dew.mean AS dew_factor
FROM venues v LEFT JOIN means ON means.venue_id = v.venue_id LEFT JOIN chases ON chases.venue_id = v.venue_id
LEFT JOIN rates p ON p.venue_id = v.venue_id AND p.kind = 'pace' LEFT JOIN rates s ON s.venue_id = v.venue_id AND s.kind = 'spin'
LEFT JOIN dew ON dew.venue_id = v.venue_id
"""
