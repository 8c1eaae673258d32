"""Data-quality audits: completeness, orphans, duplicates, rule breaks, lineups.

Every audit is a count over a full table, written so that each table is
scanned once: key columns are unpivoted and pre-aggregated to distinct keys
before any anti join, so a join sees distinct keys rather than raw rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.metrics import is_true, phase
from crease.plans.store import run_folder, save
from crease.sources.tables import Tables

# Matches expected per season in the league's official record, 2008-2024.
EXPECTED_MATCHES = {
    2008: 59, 2009: 57, 2010: 60, 2011: 73, 2012: 76, 2013: 76, 2014: 60, 2015: 60, 2016: 60, 2017: 59,
    2018: 60, 2019: 60, 2020: 60, 2021: 60, 2022: 74, 2023: 74, 2024: 74,
}

BALL_PLAYER_KEYS = [("ball_batter", "batsman_id"), ("ball_bowler", "bowler_id"),
                    ("ball_dismissed", "player_dismissed_id"), ("ball_fielder", "fielder_id")]
MATCH_KEYS = [("match_venue", "venue_id", "venues"), ("match_team_a", "team_a_id", "teams"),
              ("match_team_b", "team_b_id", "teams")]


def _with_verdict(rows: DataFrame, value: str = "violations") -> DataFrame:
    return rows.select("check_name", F.col(value).cast("long").alias(value), (F.col(value) == 0).alias("passed"))


def audit_completeness(fixtures: DataFrame, expectations: dict[int, int] | DataFrame | None = None,
                       mode: str = "strict") -> DataFrame:
    """Rows per season against expected counts, strict or tolerant."""
    spark = fixtures.sparkSession
    if expectations is None:
        expectations = EXPECTED_MATCHES
    if isinstance(expectations, dict):
        expectations = spark.createDataFrame(sorted(expectations.items()), "season int, expected bigint")
    actual = fixtures.groupBy("season").agg(F.count(F.lit(1)).alias("actual"))
    j = actual.join(expectations, "season", "full_outer").select(
        "season", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), F.col("expected").cast("long"))
    if mode == "strict":
        passed = F.coalesce(F.col("expected").isNotNull() & (F.col("actual") >= F.col("expected")), F.lit(False))
    elif mode == "tolerant":
        passed = F.col("expected").isNull() | (F.col("actual") * 10 >= F.col("expected") * 9)
    else:
        raise ValueError("mode must be 'strict' or 'tolerant'")
    return j.select("season", "actual", "expected", passed.alias("passed"))


def audit_orphans(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame, teams: DataFrame,
                  venues: DataFrame, match_sources: DataFrame) -> DataFrame:
    """Orphaned references on nine keys; NULL keys exempt except ball to match."""
    keyed = F.explode(F.array(F.struct(F.lit("ball_match").alias("check_name"), F.col("match_id").alias("key")),
                              *[F.struct(F.lit(c).alias("check_name"), F.col(k).alias("key"))
                                for c, k in BALL_PLAYER_KEYS]))
    ball_keys = (deliveries.select(keyed.alias("k")).select("k.*")
                 .groupBy("check_name", "key").agg(F.count(F.lit(1)).alias("n")))
    pid = players.select(F.col("player_id").alias("key"))
    mid = fixtures.select(F.col("match_id").alias("key"))
    ball_match = ball_keys.where(F.col("check_name") == "ball_match").join(mid, "key", "left_anti")
    ball_players = (ball_keys.where((F.col("check_name") != "ball_match") & F.col("key").isNotNull())
                    .join(pid, "key", "left_anti"))
    mkeyed = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(k).alias("key"))
                                 for c, k, _ in MATCH_KEYS]))
    match_keys = (fixtures.select(mkeyed.alias("k")).select("k.*").where(F.col("key").isNotNull())
                  .groupBy("check_name", "key").agg(F.count(F.lit(1)).alias("n")))
    vid = venues.select(F.col("venue_id").alias("key"))
    tid = teams.select(F.col("team_id").alias("key"))
    match_venue = match_keys.where(F.col("check_name") == "match_venue").join(vid, "key", "left_anti")
    match_team = match_keys.where(F.col("check_name") != "match_venue").join(tid, "key", "left_anti")
    src = (match_sources.groupBy(F.col("match_id").alias("key")).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("key").isNotNull()).join(mid, "key", "left_anti")
           .select(F.lit("source_match").alias("check_name"), "key", "n"))
    found = (ball_match.unionByName(ball_players).unionByName(match_venue).unionByName(match_team)
             .unionByName(src).groupBy("check_name").agg(F.sum("n").alias("violations")))
    names = ["ball_match"] + [c for c, _ in BALL_PLAYER_KEYS] + [c for c, _, _ in MATCH_KEYS] + ["source_match"]
    all_checks = deliveries.sparkSession.createDataFrame([(n,) for n in names], "check_name string")
    out = all_checks.join(found, "check_name", "left").withColumn("violations", F.coalesce("violations", F.lit(0)))
    return _with_verdict(out)


def audit_duplicates(match_sources: DataFrame, deliveries: DataFrame, players: DataFrame, fixtures: DataFrame,
                     player_sources: DataFrame | None = None) -> DataFrame:
    """Number of keys occurring more than once, per check."""
    def dup(df, name, *keys):
        return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("duplicated_keys")).select(F.lit(name).alias("check_name"),
                                                                         "duplicated_keys"))
    parts = [dup(match_sources, "match_sources_key", "source", "source_id"),
             dup(deliveries, "deliveries_key", "match_id", "innings", "over_number", "ball_number"),
             dup(players, "player_name", "full_name"),
             dup(fixtures.where(F.col("match_number") > 0), "match_number", "season", "match_number")]
    if player_sources is not None:
        parts.append(dup(player_sources, "player_sources_key", "source", "source_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_verdict(out, "duplicated_keys")


def audit_player_crosswalk(player_sources: DataFrame, players: DataFrame) -> DataFrame:
    """Integrity of the player crosswalk: duplicated (source, source_id) keys, entries naming no player.

    The crosswalk maps each source's player id to one player; a key listed
    twice makes lookups ambiguous, and an entry whose player is NULL or
    absent from ``players`` links balls and lineups to nobody.
    """
    dups = (player_sources.groupBy("source", "source_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("violations")).select(F.lit("player_sources_key").alias("check_name"),
                                                                "violations"))
    orphans = (player_sources.join(players.select("player_id").distinct(), "player_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit("player_sources_player").alias("check_name"), "violations"))
    return _with_verdict(dups.unionByName(orphans))


def audit_quality(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Eight rule-break counts, one scan of each table."""
    balls = deliveries.agg(
        F.count_if(F.col("bowler_id").isNull()).alias("null_bowler"),
        F.count_if(F.col("batsman_id").isNull()).alias("null_batter"),
        F.count_if(F.col("innings") > 4).alias("innings_over_4"),
        F.count_if(F.col("over_number") > 19).alias("over_over_19"),
        F.count_if(F.col("ball_number") < 1).alias("ball_below_1"))
    complete = F.col("match_status") == "complete"
    matches = fixtures.agg(
        F.count_if(complete & F.col("winner_id").isNull()
                   & (F.col("win_type").isNull() | ~F.col("win_type").isin("tie", "no_result")))
        .alias("complete_without_winner"),
        F.count_if(complete & (F.col("toss_winner_id").isNull() | F.col("toss_decision").isNull()))
        .alias("complete_without_toss"),
        F.count_if(F.col("venue_id").isNull()).alias("match_without_venue"))
    b = balls.unpivot([], balls.columns, "check_name", "violations")
    m = matches.unpivot([], matches.columns, "check_name", "violations")
    return _with_verdict(b.unionByName(m))


def audit_null_keys(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """The first 30 balls without a bowler and the first 10 without a batter."""
    order = [F.col("season").asc_nulls_last(), F.col("match_number").asc_nulls_last(), "innings", "over_number",
             "ball_number", F.col("delivery_id").asc_nulls_last()]
    ctx = fixtures.select("match_id", "season", "match_number")
    cols = ["delivery_id", "season", "match_number", "innings", "over_number", "ball_number"]

    def first(cond, kind, n):
        rows = deliveries.where(cond).join(ctx, "match_id").select(*cols).orderBy(*order).limit(n)
        return rows.select(F.lit(kind).alias("kind"), F.row_number().over(Window.orderBy(*order)).cast("int")
                           .alias("rank"), *cols)
    return first(F.col("bowler_id").isNull(), "no_bowler", 30).unionByName(
        first(F.col("batsman_id").isNull(), "no_batter", 10))


ROW_COUNT_TABLES = ["fixtures", "deliveries", "players", "venues", "teams", "playing_xi", "match_sources"]


def audit_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per main table and the load status (success, partial or failed)."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in ROW_COUNT_TABLES]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    core = ["fixtures", "deliveries", "players", "venues"]
    # The status is a count over the seven rows of this table, so an unpartitioned window is bounded.
    filled = F.count_if(F.col("table_name").isin(core) & (F.col("row_count") > 0)).over(Window.partitionBy())
    status = F.when(filled == len(core), "success").when(filled == 0, "failed").otherwise("partial")
    return counts.select("table_name", "row_count", status.alias("load_status"))


def audit_report(t: Tables, expectations: dict[int, int] | None = None) -> DataFrame:
    """Completeness, orphan, duplicate and quality checks with an issue total."""
    comp = audit_completeness(t.fixtures, expectations, "strict").select(
        F.lit("completeness").alias("family"), F.col("season").cast("string").alias("check_name"),
        F.when(F.col("expected").isNull(), F.col("actual"))
        .otherwise(F.greatest(F.col("expected") - F.col("actual"), F.lit(0))).cast("long").alias("violations"),
        "passed")
    orph = audit_orphans(t.deliveries, t.fixtures, t.players, t.teams, t.venues, t.match_sources).select(
        F.lit("orphans").alias("family"), "check_name", "violations", "passed")
    dups = audit_duplicates(t.match_sources, t.deliveries, t.players, t.fixtures).select(
        F.lit("duplicates").alias("family"), "check_name", F.col("duplicated_keys").alias("violations"), "passed")
    qual = audit_quality(t.deliveries, t.fixtures).select(F.lit("quality").alias("family"), "check_name",
                                                          "violations", "passed")
    checks = comp.unionByName(orph).unionByName(dups).unionByName(qual)
    total = checks.agg(F.count_if(~F.col("passed")).alias("violations")).select(
        F.lit("total").alias("family"), F.lit("issues").alias("check_name"), "violations",
        (F.col("violations") == 0).alias("passed"))
    return checks.unionByName(total)


def audit_exit_code(report: DataFrame) -> int:
    """0 when the report's total passes, else 1 (reads the single total row)."""
    row = report.where((F.col("family") == "total") & (F.col("check_name") == "issues")).select("passed").first()
    return 0 if row is not None and row["passed"] else 1


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per (ball row, broken rule) for range, sum and phase rules."""
    o = F.col("over_number")
    parts = F.array(
        F.when(~o.between(0, 19), F.lit("over_range")),
        F.when(~F.col("ball_number").between(1, 10), F.lit("ball_range")),
        F.when(F.coalesce("batsman_runs", F.lit(0)) + F.coalesce("extra_runs", F.lit(0))
               != F.coalesce("total_runs", F.lit(0)), F.lit("runs_sum")),
        F.when(F.col("match_phase").isNotNull() & o.between(0, 19) & (F.col("match_phase") != phase(o)),
               F.lit("phase_mismatch")))
    return (deliveries.select("delivery_id", F.explode(F.array_compact(parts)).alias("rule")))


def check_lineups(playing_xi: DataFrame) -> DataFrame:
    """Per match and team: eleven players, one captain, at least one keeper."""
    agg = (playing_xi.groupBy("match_id", "team_id")
           .agg(F.count_if(~is_true("is_impact_sub")).alias("players"),
                F.count_if(is_true("is_captain")).alias("captains"),
                F.count_if(is_true("is_wicketkeeper")).alias("keepers")))
    ok11, ok_c, ok_k = F.col("players") == 11, F.col("captains") == 1, F.col("keepers") >= 1
    return agg.select("match_id", "team_id", "players", "captains", "keepers", ok11.alias("ok_eleven"),
                      ok_c.alias("ok_captain"), ok_k.alias("ok_keeper"), (ok11 & ok_c & ok_k).alias("passed"))


# ---------------------------------------------------------------- entity rules

WICKET_KINDS = ["bowled", "caught", "lbw", "run out", "stumped", "hit wicket", "caught and bowled", "retired hurt",
                "retired out", "obstructing the field", "timed out", "hit the ball twice"]


def _strip(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.length(_strip(c)) == 0)


def _rule_errors(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Sorted names of the rules whose break condition is true."""
    return F.array_sort(F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules])))


def delivery_rules() -> list[tuple[str, F.Column]]:
    def outside(c, lo, hi):
        return F.col(c).isNull() | ~F.col(c).between(lo, hi)
    return [
        ("innings_range", outside("innings", 1, 10)),
        ("over_range", outside("over_number", 0, 19)),
        ("ball_range", outside("ball_number", 1, 25)),
        ("batsman_runs_range", F.col("batsman_runs").isNull() | (F.col("batsman_runs") < 0)),
        ("extra_runs_range", F.col("extra_runs").isNull() | (F.col("extra_runs") < 0)),
        ("total_runs_range", F.col("total_runs").isNull() | (F.col("total_runs") < 0)),
        ("batter_blank", _blank("batsman_id")),
        ("bowler_blank", _blank("bowler_id")),
        ("extras_type_value", F.col("extras_type").isNotNull()
         & ~F.col("extras_type").isin("wide", "noball", "bye", "legbye", "penalty")),
        ("match_phase_value", F.col("match_phase").isNotNull()
         & ~F.col("match_phase").isin("powerplay", "middle", "death")),
        ("wicket_type_value", F.col("wicket_type").isNotNull() & ~F.col("wicket_type").isin(*WICKET_KINDS)),
    ]


def match_rules() -> list[tuple[str, F.Column]]:
    return [
        ("season_range", F.col("season").isNull() | ~F.col("season").between(2008, 2030)),
        ("match_number_range", F.col("match_number").isNull() | (F.col("match_number") < 0)),
        ("win_margin_range", F.col("win_margin") < 0),
        ("team_a_missing", _blank("team_a_id")),
        ("team_b_missing", _blank("team_b_id")),
        ("toss_decision_value", F.col("toss_decision").isNotNull() & ~F.col("toss_decision").isin("bat", "field")),
        ("win_type_value", F.col("win_type").isNotNull()
         & ~F.col("win_type").isin("runs", "wickets", "tie", "no_result", "super_over")),
        ("match_type_value", F.col("match_type").isNull()
         | ~F.col("match_type").isin("league", "qualifier_1", "eliminator", "qualifier_2", "final")),
        ("match_status_value", F.col("match_status").isNull()
         | ~F.col("match_status").isin("upcoming", "live", "complete", "abandoned", "tied")),
    ]


def player_rules() -> list[tuple[str, F.Column]]:
    n = F.length(_strip("full_name"))
    return [
        ("full_name_length", F.col("full_name").isNull() | (n < 1) | (n > 100)),
        ("short_name_length", F.length("short_name") > 50),
        ("batting_hand_value", F.col("batting_hand").isNotNull() & ~F.col("batting_hand").isin("right", "left")),
        ("bowling_arm_value", F.col("bowling_arm").isNotNull() & ~F.col("bowling_arm").isin("right", "left")),
        ("bowling_type_value", F.col("bowling_type").isNotNull()
         & ~F.col("bowling_type").isin("pace", "spin", "none")),
        ("role_value", F.col("role").isNotNull() & ~F.col("role").isin(
            "batsman", "bowler", "all_rounder", "wicketkeeper", "wicketkeeper_batsman")),
    ]


def validate_records(deliveries: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Every ball, match and player row with its sorted rule breaks and a verdict."""
    def check(df, entity, id_col, rules):
        errs = _rule_errors(rules)
        return df.select(F.lit(entity).alias("entity"), F.col(id_col).alias("row_id"), errs.alias("errors"),
                         (F.size(errs) == 0).alias("accepted"))
    return (check(deliveries, "delivery", "delivery_id", delivery_rules())
            .unionByName(check(fixtures, "match", "match_id", match_rules()))
            .unionByName(check(players, "player", "player_id", player_rules())))


# ---------------------------------------------------------------- jobs

def audit_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_completeness(Tables(spark, base_dir).fixtures)


def audit_orphans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_orphans(t.deliveries, t.fixtures, t.players, t.teams, t.venues, t.match_sources)


def audit_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_duplicates(t.match_sources, t.deliveries, t.players, t.fixtures)


def audit_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_quality(t.deliveries, t.fixtures)


def audit_null_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_null_keys(t.deliveries, t.fixtures)


def audit_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audit_row_counts({n: getattr(t, n) for n in ROW_COUNT_TABLES})


def audit_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_report(Tables(spark, base_dir))


def check_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_deliveries(Tables(spark, base_dir).deliveries)


def check_lineups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_lineups(Tables(spark, base_dir).playing_xi)


def validate_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for every row, written once in folders by ``accepted`` and ``entity``."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "validate_records")
    verdicts = save(validate_records(t.deliveries, t.fixtures, t.players), f"{folder}/verdicts",
                    partition_by=["accepted", "entity"])
    return verdicts.select("entity", "row_id", "errors", "accepted")


def main(argv: list[str] | None = None) -> int:
    """Run the audit report over a table folder; exit status follows the total."""
    args = sys.argv[1:] if argv is None else argv
    if not args:
        print("usage: python -m crease.operators.audit TABLE_DIR", file=sys.stderr)
        return 2
    from crease.session import build_session
    spark = build_session()
    report = audit_report(Tables(spark, args[0])).cache()
    report.orderBy("family", "check_name").show(200, truncate=False)
    return audit_exit_code(report)


# ---------------------------------------------------------------- reference SQL

_EXPECTED_VALUES = ", ".join(f"({s}, {n})" for s, n in sorted(EXPECTED_MATCHES.items()))

AUDIT_COMPLETENESS_SQL = f"""
WITH e(season, expected) AS (VALUES {_EXPECTED_VALUES}),
a AS (SELECT season, count(*) AS actual FROM fixtures GROUP BY season)
SELECT CAST(coalesce(a.season, e.season) AS INTEGER) AS season, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
       CAST(e.expected AS BIGINT) AS expected,
       coalesce(e.expected IS NOT NULL AND coalesce(a.actual, 0) >= e.expected, false) AS passed
FROM a FULL OUTER JOIN e ON a.season = e.season
"""

AUDIT_ORPHANS_SQL = """
WITH c(check_name, violations) AS (
    SELECT 'ball_match', count(*) FROM deliveries WHERE match_id IS NULL OR match_id NOT IN (SELECT match_id FROM fixtures)
    UNION ALL SELECT 'ball_batter', count(*) FROM deliveries
        WHERE batsman_id IS NOT NULL AND batsman_id NOT IN (SELECT player_id FROM players)
    UNION ALL SELECT 'ball_bowler', count(*) FROM deliveries
        WHERE bowler_id IS NOT NULL AND bowler_id NOT IN (SELECT player_id FROM players)
    UNION ALL SELECT 'ball_dismissed', count(*) FROM deliveries
        WHERE player_dismissed_id IS NOT NULL AND player_dismissed_id NOT IN (SELECT player_id FROM players)
    UNION ALL SELECT 'ball_fielder', count(*) FROM deliveries
        WHERE fielder_id IS NOT NULL AND fielder_id NOT IN (SELECT player_id FROM players)
    UNION ALL SELECT 'match_venue', count(*) FROM fixtures
        WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM venues)
    UNION ALL SELECT 'match_team_a', count(*) FROM fixtures
        WHERE team_a_id IS NOT NULL AND team_a_id NOT IN (SELECT team_id FROM teams)
    UNION ALL SELECT 'match_team_b', count(*) FROM fixtures
        WHERE team_b_id IS NOT NULL AND team_b_id NOT IN (SELECT team_id FROM teams)
    UNION ALL SELECT 'source_match', count(*) FROM match_sources
        WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM fixtures))
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
"""

AUDIT_DUPLICATES_SQL = """
WITH c(check_name, duplicated_keys) AS (
    SELECT 'match_sources_key', count(*) FROM (SELECT 1 FROM match_sources GROUP BY source, source_id
                                               HAVING count(*) > 1)
    UNION ALL SELECT 'deliveries_key', count(*) FROM (SELECT 1 FROM deliveries
        GROUP BY match_id, innings, over_number, ball_number HAVING count(*) > 1)
    UNION ALL SELECT 'player_name', count(*) FROM (SELECT 1 FROM players GROUP BY full_name HAVING count(*) > 1)
    UNION ALL SELECT 'match_number', count(*) FROM (SELECT 1 FROM fixtures WHERE match_number > 0
        GROUP BY season, match_number HAVING count(*) > 1))
SELECT check_name, CAST(duplicated_keys AS BIGINT) AS duplicated_keys, duplicated_keys = 0 AS passed FROM c
"""

AUDIT_QUALITY_SQL = """
WITH c(check_name, violations) AS (
    SELECT 'null_bowler', count(*) FILTER (WHERE bowler_id IS NULL) FROM deliveries
    UNION ALL SELECT 'null_batter', count(*) FILTER (WHERE batsman_id IS NULL) FROM deliveries
    UNION ALL SELECT 'innings_over_4', count(*) FILTER (WHERE innings > 4) FROM deliveries
    UNION ALL SELECT 'over_over_19', count(*) FILTER (WHERE over_number > 19) FROM deliveries
    UNION ALL SELECT 'ball_below_1', count(*) FILTER (WHERE ball_number < 1) FROM deliveries
    UNION ALL SELECT 'complete_without_winner', count(*) FILTER (WHERE match_status = 'complete' AND winner_id IS NULL
        AND (win_type IS NULL OR win_type NOT IN ('tie', 'no_result'))) FROM fixtures
    UNION ALL SELECT 'complete_without_toss', count(*) FILTER (WHERE match_status = 'complete'
        AND (toss_winner_id IS NULL OR toss_decision IS NULL)) FROM fixtures
    UNION ALL SELECT 'match_without_venue', count(*) FILTER (WHERE venue_id IS NULL) FROM fixtures)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c
"""

AUDIT_NULL_KEYS_SQL = """
WITH j AS (SELECT d.delivery_id, f.season, f.match_number, d.innings, d.over_number, d.ball_number, d.bowler_id,
                  d.batsman_id
           FROM deliveries d JOIN fixtures f ON f.match_id = d.match_id),
a AS (SELECT 'no_bowler' AS kind, row_number() OVER (ORDER BY season NULLS LAST, match_number NULLS LAST, innings,
             over_number, ball_number, delivery_id NULLS LAST) AS rank, * FROM j WHERE bowler_id IS NULL),
b AS (SELECT 'no_batter' AS kind, row_number() OVER (ORDER BY season NULLS LAST, match_number NULLS LAST, innings,
             over_number, ball_number, delivery_id NULLS LAST) AS rank, * FROM j WHERE batsman_id IS NULL)
SELECT kind, CAST(rank AS INTEGER) AS rank, delivery_id, season, match_number, innings, over_number, ball_number
FROM a WHERE rank <= 30
UNION ALL
SELECT kind, CAST(rank AS INTEGER), delivery_id, season, match_number, innings, over_number, ball_number
FROM b WHERE rank <= 10
"""

AUDIT_ROW_COUNTS_SQL = """
WITH c(table_name, row_count) AS (
    SELECT 'fixtures', count(*) FROM fixtures UNION ALL SELECT 'deliveries', count(*) FROM deliveries
    UNION ALL SELECT 'players', count(*) FROM players UNION ALL SELECT 'venues', count(*) FROM venues
    UNION ALL SELECT 'teams', count(*) FROM teams UNION ALL SELECT 'playing_xi', count(*) FROM playing_xi
    UNION ALL SELECT 'match_sources', count(*) FROM match_sources),
s AS (SELECT count(*) FILTER (WHERE row_count > 0) AS filled FROM c
      WHERE table_name IN ('fixtures', 'deliveries', 'players', 'venues'))
SELECT table_name, CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN filled = 4 THEN 'success' WHEN filled = 0 THEN 'failed' ELSE 'partial' END AS load_status
FROM c, s
"""

AUDIT_REPORT_SQL = f"""
WITH comp AS ({AUDIT_COMPLETENESS_SQL}), orph AS ({AUDIT_ORPHANS_SQL}), dups AS ({AUDIT_DUPLICATES_SQL}),
qual AS ({AUDIT_QUALITY_SQL}),
allc AS (
    SELECT 'completeness' AS family, CAST(season AS VARCHAR) AS check_name,
           CAST(CASE WHEN expected IS NULL THEN actual ELSE greatest(expected - actual, 0) END AS BIGINT) AS violations,
           passed FROM comp
    UNION ALL SELECT 'orphans', check_name, violations, passed FROM orph
    UNION ALL SELECT 'duplicates', check_name, duplicated_keys, passed FROM dups
    UNION ALL SELECT 'quality', check_name, violations, passed FROM qual)
SELECT * FROM allc
UNION ALL
SELECT 'total', 'issues', CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), count(*) FILTER (WHERE NOT passed) = 0
FROM allc
"""

CHECK_DELIVERIES_SQL = """
SELECT delivery_id, rule FROM (
    SELECT delivery_id, 'over_range' AS rule FROM deliveries WHERE NOT (over_number BETWEEN 0 AND 19)
    UNION ALL SELECT delivery_id, 'ball_range' FROM deliveries WHERE NOT (ball_number BETWEEN 1 AND 10)
    UNION ALL SELECT delivery_id, 'runs_sum' FROM deliveries
        WHERE coalesce(batsman_runs, 0) + coalesce(extra_runs, 0) <> coalesce(total_runs, 0)
    UNION ALL SELECT delivery_id, 'phase_mismatch' FROM deliveries
        WHERE match_phase IS NOT NULL AND over_number BETWEEN 0 AND 19
          AND match_phase <> CASE WHEN over_number <= 5 THEN 'powerplay' WHEN over_number <= 14 THEN 'middle'
                                  ELSE 'death' END)
"""

CHECK_LINEUPS_SQL = """
WITH a AS (SELECT match_id, team_id, count(*) FILTER (WHERE NOT coalesce(is_impact_sub, false)) AS players,
                  count(*) FILTER (WHERE coalesce(is_captain, false)) AS captains,
                  count(*) FILTER (WHERE coalesce(is_wicketkeeper, false)) AS keepers
           FROM playing_xi GROUP BY 1, 2)
SELECT match_id, team_id, players, captains, keepers, players = 11 AS ok_eleven, captains = 1 AS ok_captain,
       keepers >= 1 AS ok_keeper, players = 11 AND captains = 1 AND keepers >= 1 AS passed
FROM a
"""

_W = "', '".join(WICKET_KINDS)
VALIDATE_RECORDS_SQL = f"""
WITH d AS (
    SELECT 'delivery' AS entity, delivery_id AS row_id, list_sort(list_filter([
        CASE WHEN innings IS NULL OR NOT innings BETWEEN 1 AND 10 THEN 'innings_range' END,
        CASE WHEN over_number IS NULL OR NOT over_number BETWEEN 0 AND 19 THEN 'over_range' END,
        CASE WHEN ball_number IS NULL OR NOT ball_number BETWEEN 1 AND 25 THEN 'ball_range' END,
        CASE WHEN batsman_runs IS NULL OR batsman_runs < 0 THEN 'batsman_runs_range' END,
        CASE WHEN extra_runs IS NULL OR extra_runs < 0 THEN 'extra_runs_range' END,
        CASE WHEN total_runs IS NULL OR total_runs < 0 THEN 'total_runs_range' END,
        CASE WHEN batsman_id IS NULL OR length(regexp_replace(batsman_id, '^\\s+|\\s+$', '', 'g')) = 0
             THEN 'batter_blank' END,
        CASE WHEN bowler_id IS NULL OR length(regexp_replace(bowler_id, '^\\s+|\\s+$', '', 'g')) = 0
             THEN 'bowler_blank' END,
        CASE WHEN extras_type NOT IN ('wide', 'noball', 'bye', 'legbye', 'penalty') THEN 'extras_type_value' END,
        CASE WHEN match_phase NOT IN ('powerplay', 'middle', 'death') THEN 'match_phase_value' END,
        CASE WHEN wicket_type NOT IN ('{_W}') THEN 'wicket_type_value' END], lambda x: x IS NOT NULL)) AS errors
    FROM deliveries),
m AS (
    SELECT 'match', match_id, list_sort(list_filter([
        CASE WHEN season IS NULL OR NOT season BETWEEN 2008 AND 2030 THEN 'season_range' END,
        CASE WHEN match_number IS NULL OR match_number < 0 THEN 'match_number_range' END,
        CASE WHEN win_margin < 0 THEN 'win_margin_range' END,
        CASE WHEN team_a_id IS NULL OR length(regexp_replace(team_a_id, '^\\s+|\\s+$', '', 'g')) = 0
             THEN 'team_a_missing' END,
        CASE WHEN team_b_id IS NULL OR length(regexp_replace(team_b_id, '^\\s+|\\s+$', '', 'g')) = 0
             THEN 'team_b_missing' END,
        CASE WHEN toss_decision NOT IN ('bat', 'field') THEN 'toss_decision_value' END,
        CASE WHEN win_type NOT IN ('runs', 'wickets', 'tie', 'no_result', 'super_over') THEN 'win_type_value' END,
        CASE WHEN match_type IS NULL OR match_type NOT IN ('league', 'qualifier_1', 'eliminator', 'qualifier_2',
                                                           'final') THEN 'match_type_value' END,
        CASE WHEN match_status IS NULL OR match_status NOT IN ('upcoming', 'live', 'complete', 'abandoned', 'tied')
             THEN 'match_status_value' END], lambda x: x IS NOT NULL))
    FROM fixtures),
p AS (
    SELECT 'player', player_id, list_sort(list_filter([
        CASE WHEN full_name IS NULL OR length(regexp_replace(full_name, '^\\s+|\\s+$', '', 'g')) < 1
                  OR length(full_name) > 100 THEN 'full_name_length' END,
        CASE WHEN length(short_name) > 50 THEN 'short_name_length' END,
        CASE WHEN batting_hand NOT IN ('right', 'left') THEN 'batting_hand_value' END,
        CASE WHEN bowling_arm NOT IN ('right', 'left') THEN 'bowling_arm_value' END,
        CASE WHEN bowling_type NOT IN ('pace', 'spin', 'none') THEN 'bowling_type_value' END,
        CASE WHEN role NOT IN ('batsman', 'bowler', 'all_rounder', 'wicketkeeper', 'wicketkeeper_batsman')
             THEN 'role_value' END], lambda x: x IS NOT NULL))
    FROM players)
SELECT entity, row_id, errors, len(errors) = 0 AS accepted FROM (SELECT * FROM d UNION ALL SELECT * FROM m
                                                                 UNION ALL SELECT * FROM p)
"""

if __name__ == "__main__":
    sys.exit(main())
