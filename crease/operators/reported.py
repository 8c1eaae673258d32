"""Checks and statistics built on reported figures (scorecards and profile stats)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.metrics import ratio
from crease.functions.sqltext import r
from crease.operators.normalize import NORMALIZE_PLAYER_STATS_SQL, normalize_player_stats
from crease.sources import feeds
from crease.sources.tables import Tables


def api_match_ids(match_sources: DataFrame, source: str = "api") -> DataFrame:
    """(ref_id, match_id) of one source's crosswalk, one match per source id."""
    return (match_sources.where(F.col("source") == source).groupBy(F.col("source_id").alias("ref_id"))
            .agg(F.min("match_id").alias("match_id")))


def reported_totals(landed: DataFrame, match_sources: DataFrame) -> DataFrame:
    """(match_id, innings_number, runs) from the newest API scorecard of each match."""
    return (feeds.reported_innings(landed).join(api_match_ids(match_sources), "ref_id")
            .select("match_id", "innings_number", "runs"))


def reconcile_scorecards(deliveries: DataFrame, landed: DataFrame, match_sources: DataFrame) -> DataFrame:
    """Innings 1 and 2 whose summed ball runs differ from the reported total."""
    rep = (reported_totals(landed, match_sources).where(F.col("innings_number").isin(1, 2))
           .groupBy("match_id", F.col("innings_number").alias("innings")).agg(F.max("runs").alias("reported")))
    comp = (deliveries.where(F.col("innings").isin(1, 2))
            .join(rep.select("match_id").distinct(), "match_id", "left_semi")
            .groupBy("match_id", "innings").agg(F.sum("total_runs").alias("computed")))
    j = rep.join(comp, ["match_id", "innings"]).where(F.col("reported").isNotNull() & F.col("computed").isNotNull())
    return j.where(F.col("reported") != F.col("computed")).select(
        "match_id", "innings", F.col("reported").cast("long"), F.col("computed").cast("long"),
        (F.col("computed") - F.col("reported")).cast("long").alias("difference"))


def check_player_stats(lines: DataFrame) -> DataFrame:
    """(id, rule) for reported lines whose average or strike rate disagrees or is implausible."""
    inn_out = F.col("innings") - F.col("not_outs")
    avg_gap = F.abs(F.col("batting_average") - F.col("runs") / inn_out)
    sr = F.col("batting_strike_rate")
    rules = F.array(
        F.when(F.col("batting_average").isNotNull() & (F.col("innings") > F.col("not_outs")) & (avg_gap > 0.5),
               F.lit("average_mismatch")),
        F.when(sr > 400, F.lit("strike_rate_high")),
        F.when((F.col("balls_faced") > 0) & (F.abs(sr - 100.0 * F.col("runs") / F.col("balls_faced")) > 1),
               F.lit("strike_rate_mismatch")))
    return lines.select("id", F.explode(F.array_compact(rules)).alias("rule"))


def venue_reported_stats(landed: DataFrame, match_sources: DataFrame, fixtures: DataFrame,
                         venues: DataFrame) -> DataFrame:
    """Per venue name: mean reported first and second innings, and chase success, without balls."""
    rep = reported_totals(landed, match_sources)
    per_match = (rep.groupBy("match_id")
                 .agg(F.sum(F.when(F.col("innings_number") == 1, F.col("runs"))).alias("s1"),
                      F.count(F.when(F.col("innings_number") == 1, F.col("runs"))).alias("n1"),
                      F.sum(F.when(F.col("innings_number") == 2, F.col("runs"))).alias("s2"),
                      F.count(F.when(F.col("innings_number") == 2, F.col("runs"))).alias("n2"),
                      F.max(F.when(F.col("innings_number") == 1, F.col("runs"))).alias("r1"),
                      F.max(F.when(F.col("innings_number") == 2, F.col("runs"))).alias("r2")))
    placed = (per_match.join(fixtures.select("match_id", "venue_id"), "match_id")
              .join(venues.select("venue_id", "venue_name"), "venue_id"))
    both = F.col("r1").isNotNull() & F.col("r2").isNotNull()
    agg = (placed.groupBy("venue_name")
           .agg(F.count(F.lit(1)).alias("matches"), F.sum("s1").alias("s1"), F.sum("n1").alias("n1"),
                F.sum("s2").alias("s2"), F.sum("n2").alias("n2"),
                F.count_if(both & (F.col("r2") > F.col("r1"))).alias("chased"), F.count_if(both).alias("both")))
    return agg.select("venue_name", "matches", ratio("s1", "n1", 2).alias("avg_first_innings"),
                      ratio("s2", "n2", 2).alias("avg_second_innings"),
                      ratio("chased", "both", 4).alias("chase_success_rate"))


# ---------------------------------------------------------------- jobs

def reconcile_scorecards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconcile_scorecards(t.deliveries, t.landed_payloads, t.match_sources)


def check_player_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, _ = normalize_player_stats(feeds.api_player_profiles(Tables(spark, base_dir).landed_payloads))
    return check_player_stats(lines)


def venue_reported_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return venue_reported_stats(t.landed_payloads, t.match_sources, t.fixtures, t.venues)


# ---------------------------------------------------------------- reference SQL

RECONCILE_SCORECARDS_SQL = f"""
WITH rep AS ({feeds.REPORTED_TOTALS_SQL}),
r AS (SELECT match_id, innings_number AS innings, max(runs) AS reported FROM rep WHERE innings_number IN (1, 2)
      GROUP BY 1, 2),
c AS (SELECT match_id, innings, sum(total_runs) AS computed FROM deliveries WHERE innings IN (1, 2) GROUP BY 1, 2)
SELECT r.match_id, r.innings, CAST(reported AS BIGINT) AS reported, CAST(computed AS BIGINT) AS computed,
       CAST(computed - reported AS BIGINT) AS difference
FROM r JOIN c ON c.match_id = r.match_id AND c.innings = r.innings
WHERE reported IS NOT NULL AND computed IS NOT NULL AND reported <> computed
"""

VENUE_REPORTED_STATS_SQL = f"""
WITH rep AS ({feeds.REPORTED_TOTALS_SQL}),
pm AS (SELECT match_id, sum(runs) FILTER (WHERE innings_number = 1) AS s1,
              count(runs) FILTER (WHERE innings_number = 1) AS n1,
              sum(runs) FILTER (WHERE innings_number = 2) AS s2, count(runs) FILTER (WHERE innings_number = 2) AS n2,
              max(runs) FILTER (WHERE innings_number = 1) AS r1, max(runs) FILTER (WHERE innings_number = 2) AS r2
       FROM rep GROUP BY match_id),
a AS (SELECT v.venue_name, count(*) AS matches, sum(s1) AS s1, sum(n1) AS n1, sum(s2) AS s2, sum(n2) AS n2,
             count(*) FILTER (WHERE r1 IS NOT NULL AND r2 IS NOT NULL AND r2 > r1) AS chased,
             count(*) FILTER (WHERE r1 IS NOT NULL AND r2 IS NOT NULL) AS both_innings
      FROM pm JOIN fixtures f ON f.match_id = pm.match_id JOIN venues v ON v.venue_id = f.venue_id
      GROUP BY v.venue_name)
SELECT venue_name, matches, {r('s1', 'n1', 2)} AS avg_first_innings, {r('s2', 'n2', 2)} AS avg_second_innings,
       {r('chased', 'both_innings', 4)} AS chase_success_rate
FROM a
"""

CHECK_PLAYER_STATS_SQL = f"""
WITH l AS ({NORMALIZE_PLAYER_STATS_SQL})
SELECT id, 'average_mismatch' AS rule FROM l
WHERE batting_average IS NOT NULL AND innings > not_outs AND abs(batting_average - runs / (innings - not_outs)) > 0.5
UNION ALL SELECT id, 'strike_rate_high' FROM l WHERE batting_strike_rate > 400
UNION ALL SELECT id, 'strike_rate_mismatch' FROM l
WHERE balls_faced > 0 AND abs(batting_strike_rate - 100.0 * runs / balls_faced) > 1
"""
