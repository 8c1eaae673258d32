"""Refreshing the six stored aggregates from the ball and match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crease.operators.batting import (BATTING_CAREER_SQL, BATTING_SEASON_SQL, batter_innings, batting_career_from,
                                      batting_season_from)
from crease.operators.bowling import (BOWLING_CAREER_SQL, BOWLING_SEASON_SQL, bowler_innings, bowling_career_from,
                                      bowling_season_from)
from crease.operators.teams import TEAM_SEASON_SQL, team_season
from crease.operators.venues import VENUE_PROFILE_SQL, venue_profile
from crease.plans.store import run_folder, save, write_counted
from crease.sources.tables import Tables

AGGREGATES = ["batting_career", "batting_season", "bowling_career", "bowling_season", "venue_profile", "team_season"]


def aggregate_frames(t: Tables, rollup_folder: str | None = None) -> dict[str, DataFrame]:
    """The six aggregates; with ``rollup_folder`` the per-innings rollups are written once and shared.

    Career and season tables of one discipline derive from the same
    (player, match, innings) rollup, so the ball table is rolled up once per
    discipline instead of once per aggregate.
    """
    d, f, p = t.deliveries, t.fixtures, t.players
    bat, bowl = batter_innings(d), bowler_innings(d)
    if rollup_folder:
        bat = save(bat, f"{rollup_folder}/batter_innings")
        bowl = save(bowl, f"{rollup_folder}/bowler_innings")
    return {
        "batting_career": batting_career_from(bat, p),
        "batting_season": batting_season_from(bat, f, p),
        "bowling_career": bowling_career_from(bowl, p),
        "bowling_season": bowling_season_from(bowl, f, p),
        "venue_profile": venue_profile(d, t.fixtures, t.venues),
        "team_season": team_season(f, t.teams),
    }


def refresh_aggregates(spark: SparkSession, frames: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each aggregate to ``target/<name>`` (replacing it) and report existence and row counts.

    Rows are sorted by the aggregate's key before writing, so a refresh over
    unchanged input writes identical tables.
    """
    keys = {"batting_career": ["player_id"], "batting_season": ["player_id", "season"],
            "bowling_career": ["player_id"], "bowling_season": ["player_id", "season"],
            "venue_profile": ["venue_id"], "team_season": ["team_id", "season"]}
    status = []
    for name in AGGREGATES:
        path = f"{target}/{name}"
        status.append((name, True, write_counted(frames[name].repartitionByRange(*keys[name]).sortWithinPartitions(*keys[name]), path)))
    return spark.createDataFrame(status, "name string, exists boolean, row_count bigint")


def view_status(spark: SparkSession, target: str) -> DataFrame:
    """Existence and row count of each stored aggregate under ``target``."""
    rows = []
    for name in AGGREGATES:
        try:
            rows.append((name, True, spark.read.parquet(f"{target}/{name}").count()))
        except AnalysisException:  # a missing folder means the aggregate was never written
            rows.append((name, False, 0))
    return spark.createDataFrame(rows, "name string, exists boolean, row_count bigint")


def refresh_aggregates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    target = run_folder(spark, "aggregates")
    frames = aggregate_frames(Tables(spark, base_dir), rollup_folder=f"{target}/_rollups")
    return refresh_aggregates(spark, frames, target).select(
        "name", "exists", F.col("row_count").cast("long"))


# ---------------------------------------------------------------- reference SQL

def _refresh_sql() -> str:
    parts = {"batting_career": BATTING_CAREER_SQL, "batting_season": BATTING_SEASON_SQL,
             "bowling_career": BOWLING_CAREER_SQL, "bowling_season": BOWLING_SEASON_SQL,
             "venue_profile": VENUE_PROFILE_SQL, "team_season": TEAM_SEASON_SQL}
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS name, true AS exists, CAST(count(*) AS BIGINT) AS row_count "
                                 f"FROM ({q})" for n, q in parts.items())


REFRESH_AGGREGATES_SQL = _refresh_sql()
