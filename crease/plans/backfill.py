"""Historical backfill: landed archive documents into the league tables, idempotently.

One scan of the archive feeds every step: documents are parsed once, their
registries upsert players, their headers resolve teams and venues and upsert
fixtures and the match crosswalk, and their balls are resolved to ids and
appended when their natural key is new.  A per-season run log counts
documents, inserted and updated matches, inserted balls and failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import identity as ident
from crease.plans.store import run_folder, save
from crease.sources import archive
from crease.sources.tables import Tables

STATE_TABLES = ["fixtures", "match_sources", "players", "player_aliases", "teams", "venues", "deliveries"]


def header_failures(headers: DataFrame) -> DataFrame:
    """Documents whose match header breaks the match rules, with the reasons."""
    rules = F.array_compact(F.array(
        F.when(F.col("season").isNull() | ~F.col("season").between(2008, 2030), F.lit("season_range")),
        F.when(F.col("match_number") < 0, F.lit("match_number_range")),
        F.when(F.col("win_margin") < 0, F.lit("win_margin_range")),
        F.when(F.col("team_a").isNull() | (F.trim("team_a") == ""), F.lit("team_a_missing")),
        F.when(F.col("team_b").isNull() | (F.trim("team_b") == ""), F.lit("team_b_missing")),
        F.when(F.col("toss_decision").isNotNull() & ~F.col("toss_decision").isin("bat", "field"),
               F.lit("toss_decision_value")),
        F.when(F.col("win_type").isNotNull() & ~F.col("win_type").isin("runs", "wickets", "tie", "no_result",
                                                                        "super_over"), F.lit("win_type_value"))))
    return headers.select("source_id", "season", rules.alias("errors")).where(F.size("errors") > 0)


def historical_backfill(state: dict[str, DataFrame], match_archive: DataFrame, player_sources: DataFrame,
                        folder: str, first_season: int | None = None, last_season: int | None = None) -> dict[str, DataFrame]:
    """Load the archive: write the new league tables, the run log and the rejects to ``folder`` and return them.

    Each output is written once, and later steps read it from there.  What several outputs share
    (parsed documents, resolved keys, merged matches) is written once under ``stage``.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        return save(df, f"{folder}/stage/{name}")

    def final(df: DataFrame, name: str) -> DataFrame:
        return save(df, f"{folder}/{name}")

    seasons = None if first_season is None and last_season is None else (first_season or 0, last_season or 9999)
    usable_all, rejects = archive.split_documents(match_archive, stage(archive.judged_documents(match_archive, seasons), "documents"))
    headers = stage(archive.archive_matches(usable_all), "headers")
    failed = header_failures(headers)
    usable = usable_all.join(failed.select("source_id"), "source_id", "left_anti")
    rejects = rejects.unionByName(
        usable_all.join(failed, "source_id").select("id", "file_name", "landed_at",
                                                    F.concat(F.lit("invalid header: "),
                                                             F.array_join("errors", ", ")).alias("reason")))

    people = ident.upsert_players(state["players"], player_sources, state["player_aliases"],
                                  ident.archive_people(usable), stage=stage)
    people = {name: final(people[k], name) for k, name in [("players", "players"), ("crosswalk", "player_sources"),
                                                           ("aliases", "player_aliases"), ("rejects", "player_rejects")]}
    records = ident.archive_match_records(usable, state["teams"])
    resolved = stage(ident.resolve_match_keys(records, state["teams"], state["venues"])["resolved"],
                     "keys_resolved")
    dimensions = ident.created_dimensions(resolved, state["teams"], state["venues"])
    teams, venues = final(dimensions["teams"], "teams"), final(dimensions["venues"], "venues")
    matches = ident.upsert_matches(state["fixtures"], state["match_sources"], resolved, stage=stage)
    match_sources = final(matches["match_sources"], "match_sources")
    result = stage(matches["result"], "result")
    fixtures = save(matches["fixtures"].hint("rebalance", "season"), f"{folder}/fixtures", partition_by=["season"])

    balls = ident.resolve_delivery_keys(archive.archive_deliveries(usable), people["players"], people["player_aliases"],
                                        teams, match_sources, keep=ident.BALL_FACTS)
    balls = stage(ident.resolved_archive_balls(balls).select(*state["deliveries"].columns), "balls")
    # Only stored balls of this run's matches matter.  Where these matches are few, Spark sends their ids to all tasks
    # and does not shuffle the stored balls to find them.
    stored = state["deliveries"].join(result.select("match_id"), "match_id", "left_semi").select(*balls.columns)
    inserted = final(ident.append_deliveries(stored, balls, stage=stage)["inserted"], "deliveries_appended")

    doc_season = headers.select("source_id", "season")
    docs = usable_all.select("source_id").join(doc_season, "source_id").groupBy("season").agg(
        F.count(F.lit(1)).alias("documents"))
    acts = (result.join(doc_season, "source_id").groupBy("season")
            .agg(F.count_if(F.col("action") == "inserted").alias("inserted"),
                 F.count_if(F.col("action") != "inserted").alias("updated")))
    ball_season = (inserted.select("match_id").join(
        result.select("match_id", "source_id").join(doc_season, "source_id")
        .groupBy("match_id").agg(F.min("season").alias("season")), "match_id")
        .groupBy("season").agg(F.count(F.lit(1)).alias("balls_inserted")))
    fails = failed.groupBy("season").agg(F.count(F.lit(1)).alias("failed"))
    log = (docs.join(acts, "season", "left").join(ball_season, "season", "left").join(fails, "season", "left")
           .select("season", "documents", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                             for c in ("inserted", "updated", "balls_inserted", "failed")])
           .withColumn("status", F.when(F.col("failed") == 0, "success").otherwise("partial")))
    return {"run_log": final(log, "run_log"), "rejects": final(rejects, "rejects"), "fixtures": fixtures,
            "match_sources": match_sources, "teams": teams, "venues": venues, "deliveries_appended": inserted, **people}


def historical_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    state = {n: getattr(t, n) for n in STATE_TABLES}
    folder = run_folder(spark, "historical_backfill")
    return historical_backfill(state, t.match_archive, ident.empty_crosswalk(spark), folder)["run_log"]
