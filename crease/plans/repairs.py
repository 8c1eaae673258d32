"""Jobs that repair stored tables and write the result beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import repair
from crease.plans.store import run_folder, save
from crease.sources.tables import Tables


def repair_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired ball table and the balls left out of it, and return what identifies and changed each ball."""
    t, folder = Tables(spark, base_dir), run_folder(spark, "repair_deliveries")
    save(repair.unusable_balls(t.deliveries, t.fixtures), f"{folder}/quarantine")
    balls = save(repair.repair_deliveries(t.deliveries, t.fixtures), f"{folder}/deliveries")
    return balls.select("delivery_id", *repair.BALL_KEY, *repair.REPAIRED, "repaired")


def merge_duplicate_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all tables that name players with one id for each person, and return who was merged into whom."""
    t, folder = Tables(spark, base_dir), run_folder(spark, "merge_duplicate_players")
    kept = save(repair.duplicate_players(t.players), f"{folder}/kept")
    merged = kept.where("player_id <> kept_id")
    save(repair.merged_players(t.players, kept), f"{folder}/players")
    save(repair.merged_aliases(t.player_aliases, t.players, merged), f"{folder}/player_aliases")
    for name, columns in (("deliveries", repair.PLAYER_COLUMNS), ("playing_xi", ["player_id"]), ("fixtures", ["player_of_match_id"])):
        save(repair.with_kept_ids(getattr(t, name), merged, columns), f"{folder}/{name}")
    return repair.rewritten_balls(t.deliveries, kept)
