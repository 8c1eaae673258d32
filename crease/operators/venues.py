"""Venue statistics: profile, season trend and phase breakdown.

Balls are rolled up per (match, innings) or (match, phase) first; only that
rollup is joined to fixtures for the venue and season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import count_if, is_dot, is_legal, is_true, phase, phase_order, ratio, ratio_or_zero
from crease.functions.sqltext import DOT, LEGAL, PHASE, b, r, r0
from crease.sources.tables import Tables


def innings_totals(deliveries: DataFrame) -> DataFrame:
    """One row per (match_id, innings): runs, boundaries and wickets."""
    return (deliveries.groupBy("match_id", "innings")
            .agg(F.sum("total_runs").alias("innings_total"),
                 count_if(F.col("batsman_runs").isin(4, 6)).alias("boundaries"),
                 count_if(is_true("is_wicket")).alias("wickets")))


def venue_profile(deliveries: DataFrame, fixtures: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue with a decided match: scoring, chase and toss-decision rates."""
    placed = fixtures.where(F.col("venue_id").isNotNull())
    inn = innings_totals(deliveries).join(placed.select("match_id", "venue_id"), "match_id")
    one, two = F.col("innings") == 1, F.col("innings") == 2
    scores = (inn.groupBy("venue_id")
              .agg(F.sum(F.when(one, F.col("innings_total"))).alias("s1"),
                   F.count(F.when(one, F.col("innings_total"))).alias("n1"),
                   F.sum(F.when(one, F.col("boundaries"))).alias("sb1"),
                   F.count(F.when(one, F.col("boundaries"))).alias("nb1"),
                   F.sum(F.when(one, F.col("wickets"))).alias("sw1"),
                   F.count(F.when(one, F.col("wickets"))).alias("nw1"),
                   F.sum(F.when(two, F.col("innings_total"))).alias("s2"),
                   F.count(F.when(two, F.col("innings_total"))).alias("n2")))
    complete = F.col("match_status") == "complete"
    decided = complete & F.col("winner_id").isNotNull()
    toss_won = F.col("toss_winner_id") == F.col("winner_id")
    res = (placed.groupBy("venue_id")
           .agg(count_if(decided).alias("total_matches"),
                count_if(complete & F.col("win_type").isin("runs", "wickets")).alias("chases"),
                count_if(complete & (F.col("win_type") == "wickets")).alias("chases_won"),
                count_if(decided & (F.col("toss_decision") == "bat") & toss_won).alias("bat_wins"),
                count_if(decided & (F.col("toss_decision") == "field") & toss_won).alias("field_wins"))
           .where(F.col("total_matches") > 0))
    j = venues.select("venue_id", "venue_name", "city").join(res, "venue_id").join(scores, "venue_id", "left")

    def avg0(s, n):
        return F.coalesce(ratio(s, n, 1), F.lit(0.0))

    out = j.select(
        "venue_id", "venue_name", "city", "total_matches",
        avg0("s1", "n1").alias("avg_first_innings_score"), avg0("s2", "n2").alias("avg_second_innings_score"),
        avg0("sb1", "nb1").alias("avg_boundaries_first"), avg0("sw1", "nw1").alias("avg_wickets_first"),
        ratio(F.col("chases_won") * 100, "chases", 1).alias("chase_success_pct"),
        ratio(F.col("bat_wins") * 100, "total_matches", 1).alias("bat_first_win_pct"),
        ratio(F.col("field_wins") * 100, "total_matches", 1).alias("field_first_win_pct"))
    w = Window.orderBy(F.col("total_matches").desc(), F.col("venue_id").asc())
    return out.withColumn("venue_rank", F.row_number().over(w).cast("int"))


def venue_trend(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per venue and season: matches and mean innings figures."""
    inn = innings_totals(deliveries).join(
        fixtures.where(F.col("venue_id").isNotNull()).select("match_id", "venue_id", "season"), "match_id")
    one = F.col("innings") == 1
    two = F.col("innings") == 2
    agg = (inn.groupBy("venue_id", "season")
           .agg(F.count_distinct("match_id").alias("matches"),
                F.sum(F.when(one, F.col("innings_total"))).alias("s1"),
                F.count(F.when(one, F.col("innings_total"))).alias("n1"),
                F.sum(F.when(two, F.col("innings_total"))).alias("s2"),
                F.count(F.when(two, F.col("innings_total"))).alias("n2"),
                F.sum("boundaries").alias("sb"), F.count("boundaries").alias("nb"),
                F.sum("wickets").alias("sw"), F.count("wickets").alias("nw")))
    return agg.select("venue_id", "season", "matches",
                      F.coalesce(ratio("s1", "n1", 1), F.lit(0.0)).alias("avg_first_innings"),
                      F.coalesce(ratio("s2", "n2", 1), F.lit(0.0)).alias("avg_second_innings"),
                      F.coalesce(ratio("sb", "nb", 1), F.lit(0.0)).alias("avg_boundaries"),
                      F.coalesce(ratio("sw", "nw", 1), F.lit(0.0)).alias("avg_wickets"))


def venue_by_phase(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per venue and phase, in playing order."""
    part = (deliveries.withColumn("match_phase", phase())
            .groupBy("match_id", "match_phase")
            .agg(F.sum("total_runs").alias("total_runs"), count_if(is_legal()).alias("balls"),
                 count_if(F.col("batsman_runs") == 4).alias("fours"),
                 count_if(F.col("batsman_runs") == 6).alias("sixes"),
                 count_if(is_true("is_wicket")).alias("wickets"), count_if(is_dot()).alias("dots")))
    placed = part.join(fixtures.where(F.col("venue_id").isNotNull()).select("match_id", "venue_id"), "match_id")
    agg = (placed.groupBy("venue_id", "match_phase")
           .agg(F.count_distinct("match_id").alias("matches"),
                *[F.sum(c).alias(c) for c in ("total_runs", "balls", "fours", "sixes", "wickets", "dots")]))
    return agg.select("venue_id", "match_phase", phase_order("match_phase").alias("phase_order"), "matches",
                      "total_runs", "balls", "fours", "sixes", "wickets", "dots",
                      ratio_or_zero(F.col("total_runs") * 6, "balls", 2).alias("run_rate"),
                      ratio_or_zero((F.col("fours") + F.col("sixes")) * 100, "balls", 1).alias("boundary_pct"),
                      ratio("total_runs", "wickets", 2).alias("runs_per_wicket"))


# ---------------------------------------------------------------- jobs

def venue_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return venue_profile(t.deliveries, t.fixtures, t.venues)


def venue_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return venue_trend(t.deliveries, t.fixtures)


def venue_by_phase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return venue_by_phase(t.deliveries, t.fixtures)


# ---------------------------------------------------------------- reference SQL

_INNINGS_TOTALS_SQL = """
    SELECT f.venue_id, f.season, d.match_id, d.innings, sum(d.total_runs) AS innings_total,
           count(*) FILTER (WHERE d.batsman_runs IN (4, 6)) AS boundaries,
           count(*) FILTER (WHERE coalesce(d.is_wicket, false)) AS wickets
    FROM deliveries d JOIN fixtures f ON f.match_id = d.match_id
    WHERE f.venue_id IS NOT NULL GROUP BY 1, 2, 3, 4"""

VENUE_PROFILE_SQL = f"""
WITH it AS ({_INNINGS_TOTALS_SQL}),
fi AS (SELECT venue_id, sum(innings_total) s1, count(innings_total) n1, sum(boundaries) sb1, count(boundaries) nb1,
              sum(wickets) sw1, count(wickets) nw1 FROM it WHERE innings = 1 GROUP BY venue_id),
si AS (SELECT venue_id, sum(innings_total) s2, count(innings_total) n2 FROM it WHERE innings = 2 GROUP BY venue_id),
res AS (SELECT venue_id,
               count(*) FILTER (WHERE match_status = 'complete' AND winner_id IS NOT NULL) AS total_matches,
               count(*) FILTER (WHERE match_status = 'complete' AND win_type IN ('runs', 'wickets')) AS chases,
               count(*) FILTER (WHERE match_status = 'complete' AND win_type = 'wickets') AS chases_won,
               count(*) FILTER (WHERE match_status = 'complete' AND winner_id IS NOT NULL AND toss_decision = 'bat'
                                AND toss_winner_id = winner_id) AS bat_wins,
               count(*) FILTER (WHERE match_status = 'complete' AND winner_id IS NOT NULL AND toss_decision = 'field'
                                AND toss_winner_id = winner_id) AS field_wins
        FROM fixtures WHERE venue_id IS NOT NULL GROUP BY venue_id),
o AS (SELECT v.venue_id, v.venue_name, v.city, res.total_matches,
             coalesce({r('s1', 'n1', 1)}, 0.0) AS avg_first_innings_score,
             coalesce({r('s2', 'n2', 1)}, 0.0) AS avg_second_innings_score,
             coalesce({r('sb1', 'nb1', 1)}, 0.0) AS avg_boundaries_first,
             coalesce({r('sw1', 'nw1', 1)}, 0.0) AS avg_wickets_first,
             {r('100 * chases_won', 'chases', 1)} AS chase_success_pct,
             {r('100 * bat_wins', 'total_matches', 1)} AS bat_first_win_pct,
             {r('100 * field_wins', 'total_matches', 1)} AS field_first_win_pct
      FROM venues v JOIN res ON res.venue_id = v.venue_id
      LEFT JOIN fi ON fi.venue_id = v.venue_id LEFT JOIN si ON si.venue_id = v.venue_id
      WHERE res.total_matches > 0)
SELECT *, CAST(row_number() OVER (ORDER BY total_matches DESC, venue_id) AS INTEGER) AS venue_rank FROM o
"""

VENUE_TREND_SQL = f"""
WITH it AS ({_INNINGS_TOTALS_SQL})
SELECT venue_id, season, count(DISTINCT match_id) AS matches,
       coalesce({r('sum(innings_total) FILTER (WHERE innings = 1)', 'count(innings_total) FILTER (WHERE innings = 1)', 1)}, 0.0)
           AS avg_first_innings,
       coalesce({r('sum(innings_total) FILTER (WHERE innings = 2)', 'count(innings_total) FILTER (WHERE innings = 2)', 1)}, 0.0)
           AS avg_second_innings,
       coalesce({r('sum(boundaries)', 'count(boundaries)', 1)}, 0.0) AS avg_boundaries,
       coalesce({r('sum(wickets)', 'count(wickets)', 1)}, 0.0) AS avg_wickets
FROM it GROUP BY venue_id, season
"""

VENUE_BY_PHASE_SQL = f"""
WITH a AS (
    SELECT f.venue_id, {PHASE} AS match_phase, count(DISTINCT d.match_id) AS matches,
           {b('sum(total_runs)')} AS total_runs, count(*) FILTER (WHERE {LEGAL}) AS balls,
           count(*) FILTER (WHERE batsman_runs = 4) AS fours, count(*) FILTER (WHERE batsman_runs = 6) AS sixes,
           count(*) FILTER (WHERE coalesce(is_wicket, false)) AS wickets, count(*) FILTER (WHERE {DOT}) AS dots
    FROM deliveries d JOIN fixtures f ON f.match_id = d.match_id WHERE f.venue_id IS NOT NULL GROUP BY 1, 2)
SELECT venue_id, match_phase,
       CASE match_phase WHEN 'powerplay' THEN 1 WHEN 'middle' THEN 2 WHEN 'death' THEN 3 ELSE 4 END AS phase_order,
       matches, total_runs, balls, fours, sixes, wickets, dots,
       {r0('6 * total_runs', 'balls', 2)} AS run_rate, {r0('100 * (fours + sixes)', 'balls', 1)} AS boundary_pct,
       {r('total_runs', 'wickets', 2)} AS runs_per_wicket
FROM a
"""
