"""Normalisation of parsed records: match headers, numbering, balls, players, stats, venues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.numbering import number_rows
from crease.functions.text import (STRIP_PATTERN, classify_bowling_type, classify_hand, classify_role, over_phase,
                                   strip)
from crease.sources import feeds, html_pages
from crease.plans.store import run_folder, save
from crease.sources.tables import Tables

PLACEHOLDER_DATE = "2000-01-01 00:00:00"

# Date layouts accepted for match dates, tried in this order (Spark datetime patterns).
# The first takes a time with or without a fraction and an offset.
DATE_FORMATS = ["yyyy-M-d'T'H:m:s[.SSSSSSSSS][XXX][XX]", "yyyy-M-d H:m:s", "yyyy-M-d", "d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy",
                "MMMM d, yyyy"]


def parse_match_date(text: Column) -> Column:
    """First layout that parses the trimmed text; NULL when none does."""
    t = strip(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in DATE_FORMATS])


def team_aliases(teams: DataFrame) -> DataFrame:
    """Default alias table: every team's name and code, each pointing at its code."""
    names = teams.select(F.col("team_name").alias("alias"), "team_code")
    codes = teams.select(F.col("team_code").alias("alias"), "team_code")
    return names.unionByName(codes)


def _alias_lookup(aliases: DataFrame) -> DataFrame:
    """(key, code) with one code per case-insensitive trimmed spelling (smallest code on conflict)."""
    return (aliases.select(F.lower(strip(F.col("alias"))).alias("key"), "team_code")
            .groupBy("key").agg(F.min("team_code").alias("code")))


def to_codes(df: DataFrame, aliases: DataFrame, cols: list[str]) -> DataFrame:
    """Replace team names in ``cols`` by their codes; unknown names pass through unchanged."""
    lookup = _alias_lookup(aliases)
    out = df
    for c in cols:
        lk = lookup.select(F.col("key").alias(f"_k_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(lk, F.lower(strip(F.col(c))) == F.col(f"_k_{c}"), "left")
               .withColumn(c, F.when(F.col(f"_c_{c}").isNotNull(), F.col(f"_c_{c}")).otherwise(F.col(c)))
               .drop(f"_k_{c}", f"_c_{c}"))
    return out


def parsed_schedules(landed: DataFrame) -> DataFrame:
    """Schedule rows of the three sources in one shape: source, id, scraped_at and match fields."""
    cols = ["id", "season", "match_number", "match_date", "venue_name", "team_a", "team_b", "winner",
            "win_margin", "win_type", "match_status", "match_type", "toss_winner", "toss_decision", "source_id",
            "scraped_at"]
    feed = (feeds.jsonp_schedule(landed, keep=("scraped_at",)).withColumn("source", F.lit("feed"))
            .withColumn("toss_winner", F.lit(None).cast("string"))
            .withColumn("toss_decision", F.lit(None).cast("string"))
            .withColumn("source_id", F.lit(None).cast("string")))
    web = (html_pages.html_match_cards(landed, keep=("scraped_at",)).withColumn("source", F.lit("web"))
           .withColumn("match_type", F.lit("league"))
           .withColumn("toss_winner", F.lit(None).cast("string"))
           .withColumn("toss_decision", F.lit(None).cast("string"))
           .withColumn("source_id", F.lit(None).cast("string")))
    api = feeds.api_schedule_full(landed).withColumn("source", F.lit("api"))
    return feed.select("source", *cols).unionByName(web.select("source", *cols)).unionByName(
        api.select("source", *cols))


def normalize_match_fields(parsed: DataFrame, aliases: DataFrame,
                           team_cols: tuple[str, ...] = ("team_a", "team_b", "winner", "toss_winner")) -> DataFrame:
    """Codes for team names, parsed dates and defaults; other columns pass through.

    ``match_date`` becomes a timestamp (placeholder 2000-01-01 when it does
    not parse), ``venue_name``, ``match_type`` and ``match_status`` take their
    defaults, empty winners become NULL, and ``defaulted`` lists (sorted) the
    fields that took a default.
    """
    date = parse_match_date(F.col("match_date"))
    venue = strip(F.col("venue_name"))
    defaults = {
        "match_date": date.isNull(),
        "venue_name": F.col("venue_name").isNull() | (venue == ""),
        "match_type": F.col("match_type").isNull(),
        "match_status": F.col("match_status").isNull(),
    }
    base = parsed.withColumns({
        "defaulted": F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in defaults.items()]))),
        "match_date": F.coalesce(date, F.to_timestamp(F.lit(PLACEHOLDER_DATE))),
        "venue_name": F.when(defaults["venue_name"], F.lit("Unknown")).otherwise(venue),
        "match_type": F.coalesce("match_type", F.lit("league")),
        "match_status": F.coalesce("match_status", F.lit("upcoming")),
        "winner": F.when(F.col("winner") != "", F.col("winner")),
    })
    return to_codes(base, aliases, [c for c in team_cols if c in parsed.columns])


def normalize_matches(parsed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Franchise codes, parsed dates and defaults, with the list of defaulted fields."""
    return normalize_match_fields(parsed, aliases).select(
        "source", "id", "match_number", "season", "team_a", "team_b", "winner", "match_date", "venue_name",
        "match_type", "match_status", "defaulted")


def number_matches(fixtures: DataFrame) -> DataFrame:
    """Missing or zero match numbers become the match's date-order position in its season."""
    ranked = number_rows(fixtures.select("match_id", "season", "match_number", "match_date"), ["season"], ["match_date"],
                         [F.col("match_date").asc_nulls_last()], [F.col("match_id").asc()], "_pos")
    missing = F.col("match_number").isNull() | (F.col("match_number") == 0)
    return ranked.select("match_id", "season",
                         F.when(missing, F.col("_pos").cast("int")).otherwise(F.col("match_number"))
                         .alias("match_number"))


def _spaced_lower(c: str) -> Column:
    return F.regexp_replace(F.lower(F.trim(F.col(c))), "_", " ")


def normalize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Cast, trim and default raw ball fields; fill a missing phase from the over."""
    over = F.coalesce(F.col("over_number"), F.lit(0))
    return deliveries.select(
        "delivery_id", "match_id",
        F.coalesce("innings", F.lit(1)).alias("innings"), over.alias("over_number"),
        F.coalesce("ball_number", F.lit(1)).alias("ball_number"),
        F.trim("batsman_id").alias("batsman_id"), F.trim("bowler_id").alias("bowler_id"),
        F.coalesce("batsman_runs", F.lit(0)).alias("batsman_runs"),
        F.coalesce("extra_runs", F.lit(0)).alias("extra_runs"),
        F.coalesce("total_runs", F.lit(0)).alias("total_runs"),
        _spaced_lower("extras_type").alias("extras_type"),
        F.coalesce("is_wicket", F.lit(False)).alias("is_wicket"),
        _spaced_lower("wicket_type").alias("wicket_type"),
        F.coalesce(F.col("match_phase"), over_phase(over)).alias("match_phase"))


def normalize_players(players: DataFrame) -> DataFrame:
    """Hand, arm, bowling type and role classified from free text; name trimmed."""
    return players.select(
        "player_id", strip(F.col("full_name")).alias("full_name"),
        classify_hand(F.col("batting_hand")).alias("batting_hand"),
        classify_hand(F.col("bowling_arm")).alias("bowling_arm"),
        classify_bowling_type(F.col("bowling_type")).alias("bowling_type"),
        classify_role(F.col("role")).alias("role"))


# Short stats headers and the season-line columns they fill.
STAT_COUNTS = {"mat": "matches", "inns": "innings", "no": "not_outs", "runs": "runs", "bf": "balls_faced",
               "100s": "hundreds", "50s": "fifties", "4s": "fours", "6s": "sixes", "wkts": "wickets",
               "ct": "catches", "st": "stumpings"}
STAT_RATES = {"ave": "batting_average", "sr": "batting_strike_rate", "overs": "overs_bowled",
              "econ": "bowling_economy"}
STAT_COLUMNS = ["id", "matches", "innings", "not_outs", "runs", "balls_faced", "highest_score",
                "highest_score_not_out", "hundreds", "fifties", "fours", "sixes", "wickets", "catches", "stumpings",
                "batting_average", "batting_strike_rate", "overs_bowled", "bowling_economy"]


def normalize_player_stats(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(season lines, rejects) from the stats map of parsed profiles.

    Missing counts are 0; a count that is present but not a whole number, or
    too large for one, sends the profile to rejects with the offending headers.
    """
    s = F.col("stats")
    whole = r"^\s*[+-]?[0-9]+\s*$"
    bad = [F.when(s[k].isNotNull() & (~s[k].rlike(whole) | F.trim(s[k]).try_cast("int").isNull()), F.lit(k)) for k in STAT_COUNTS]
    highest = F.regexp_extract(s["hs"], r"^\s*([0-9]+)\*?\s*$", 1).try_cast("int")
    bad.append(F.when(s["hs"].isNotNull() & highest.isNull(), F.lit("hs")))
    withbad = profiles.where(s.isNotNull()).withColumn("_bad", F.array_compact(F.array(*bad)))
    counts = [F.coalesce(F.trim(s[k]).try_cast("int"), F.lit(0)).alias(v) for k, v in STAT_COUNTS.items()]
    rates = [strip(s[k]).try_cast("double").alias(v) for k, v in STAT_RATES.items()]
    lines = withbad.where(F.size("_bad") == 0).select(
        "id", *counts,
        F.coalesce(F.regexp_extract(s["hs"], "[0-9]+", 0).try_cast("int"), F.lit(0)).alias("highest_score"),
        F.coalesce(s["hs"].contains("*"), F.lit(False)).alias("highest_score_not_out"), *rates)
    rejects = withbad.where(F.size("_bad") > 0).select("id", F.col("_bad").alias("bad_counts"))
    return lines.select(*STAT_COLUMNS), rejects


def normalize_venues(venues: DataFrame) -> DataFrame:
    """Trimmed names with defaults for a missing name, city or country."""
    name, city = strip(F.col("venue_name")), strip(F.col("city"))
    return venues.select(
        "venue_id",
        F.when(F.col("venue_name").isNull() | (name == ""), "Unknown").otherwise(name).alias("venue_name"),
        F.when(F.col("city").isNull() | (city == ""), "Unknown").otherwise(city).alias("city"),
        F.when(F.col("country").isNull() | (strip(F.col("country")) == ""), "India").otherwise(F.col("country"))
        .alias("country"),
        "capacity")


# ---------------------------------------------------------------- jobs

def normalize_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return normalize_matches(parsed_schedules(t.landed_payloads), team_aliases(t.teams))


def number_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return number_matches(Tables(spark, base_dir).fixtures)


def normalize_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_deliveries(Tables(spark, base_dir).deliveries)


def normalize_players_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_players(Tables(spark, base_dir).players)


def normalize_player_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season lines of every profile with a stats group; unparsable profiles are written as rejects."""
    lines, rejects = normalize_player_stats(feeds.api_player_profiles(Tables(spark, base_dir).landed_payloads))
    save(rejects, f"{run_folder(spark, 'normalize_player_stats')}/rejects")
    return lines


def normalize_venues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_venues(Tables(spark, base_dir).venues)


# ---------------------------------------------------------------- reference SQL

NUMBER_MATCHES_SQL = """
SELECT match_id, season,
       CASE WHEN match_number IS NULL OR match_number = 0
            THEN CAST(row_number() OVER (PARTITION BY season ORDER BY match_date NULLS LAST, match_id) AS INTEGER)
            ELSE match_number END AS match_number
FROM fixtures
"""

NORMALIZE_DELIVERIES_SQL = """
SELECT delivery_id, match_id, coalesce(innings, 1) AS innings, coalesce(over_number, 0) AS over_number,
       coalesce(ball_number, 1) AS ball_number, trim(batsman_id) AS batsman_id, trim(bowler_id) AS bowler_id,
       coalesce(batsman_runs, 0) AS batsman_runs, coalesce(extra_runs, 0) AS extra_runs,
       coalesce(total_runs, 0) AS total_runs, replace(lower(trim(extras_type)), '_', ' ') AS extras_type,
       coalesce(is_wicket, false) AS is_wicket, replace(lower(trim(wicket_type)), '_', ' ') AS wicket_type,
       coalesce(match_phase, CASE WHEN coalesce(over_number, 0) <= 5 THEN 'powerplay'
                                  WHEN coalesce(over_number, 0) <= 14 THEN 'middle' ELSE 'death' END) AS match_phase
FROM deliveries
"""

NORMALIZE_PLAYERS_SQL = f"""
SELECT player_id, regexp_replace(full_name, '{STRIP_PATTERN}', '', 'g') AS full_name,
       CASE WHEN lower(batting_hand) LIKE '%right%' THEN 'right' WHEN lower(batting_hand) LIKE '%left%' THEN 'left'
       END AS batting_hand,
       CASE WHEN lower(bowling_arm) LIKE '%right%' THEN 'right' WHEN lower(bowling_arm) LIKE '%left%' THEN 'left'
       END AS bowling_arm,
       CASE WHEN bowling_type IS NULL OR bowling_type = '' THEN NULL
            WHEN lower(bowling_type) LIKE '%spin%' OR lower(bowling_type) LIKE '%slow%' THEN 'spin'
            WHEN lower(bowling_type) LIKE '%pace%' OR lower(bowling_type) LIKE '%fast%'
                 OR lower(bowling_type) LIKE '%medium%' THEN 'pace' ELSE 'none' END AS bowling_type,
       CASE WHEN lower(role) LIKE '%wicket%' AND lower(role) LIKE '%bat%' THEN 'wicketkeeper_batsman'
            WHEN lower(role) LIKE '%wicket%' THEN 'wicketkeeper' WHEN lower(role) LIKE '%all%' THEN 'all_rounder'
            WHEN lower(role) LIKE '%bat%' THEN 'batsman' WHEN lower(role) LIKE '%bowl%' THEN 'bowler' END AS role
FROM players
"""

NORMALIZE_VENUES_SQL = f"""
SELECT venue_id,
       CASE WHEN venue_name IS NULL OR regexp_replace(venue_name, '{STRIP_PATTERN}', '', 'g') = '' THEN 'Unknown'
            ELSE regexp_replace(venue_name, '{STRIP_PATTERN}', '', 'g') END AS venue_name,
       CASE WHEN city IS NULL OR regexp_replace(city, '{STRIP_PATTERN}', '', 'g') = '' THEN 'Unknown'
            ELSE regexp_replace(city, '{STRIP_PATTERN}', '', 'g') END AS city,
       CASE WHEN country IS NULL OR regexp_replace(country, '{STRIP_PATTERN}', '', 'g') = '' THEN 'India'
            ELSE country END AS country,
       capacity
FROM venues
"""

_COUNT_OK = r"^\s*[+-]?[0-9]+\s*$"

NORMALIZE_PLAYER_STATS_SQL = f"""
WITH pr AS ({feeds.API_PLAYER_PROFILES_SQL}),
s AS (SELECT id, stats AS m FROM pr WHERE stats IS NOT NULL),
ok AS (SELECT * FROM s
       WHERE {" AND ".join(f"(m['{k}'] IS NULL OR regexp_matches(m['{k}'], '{_COUNT_OK}'))" for k in STAT_COUNTS)}
         AND (m['hs'] IS NULL OR regexp_matches(m['hs'], '^\\s*[0-9]+\\*?\\s*$')))
SELECT id,
       {", ".join(f"coalesce(CAST(trim(m['{k}']) AS INTEGER), 0) AS {v}" for k, v in list(STAT_COUNTS.items())[:5])},
       coalesce(TRY_CAST(regexp_extract(m['hs'], '[0-9]+', 0) AS INTEGER), 0) AS highest_score,
       coalesce(contains(m['hs'], '*'), false) AS highest_score_not_out,
       {", ".join(f"coalesce(CAST(trim(m['{k}']) AS INTEGER), 0) AS {v}" for k, v in list(STAT_COUNTS.items())[5:])},
       {", ".join(f"TRY_CAST(regexp_replace(m['{k}'], '{STRIP_PATTERN}', '', 'g') AS DOUBLE) AS {v}"
                  for k, v in STAT_RATES.items())}
FROM ok
"""
