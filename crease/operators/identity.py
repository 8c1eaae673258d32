"""Identity resolution and merges: choosing sources, crosswalks, upserts, appends.

Every merge is a pure function of (stored state, incoming records) that
returns the new state; jobs write the new state to a new folder and never
over the tables they read.  Records whose effects depend on arrival order
carry an explicit order (file name), and sequential effects are computed
with windows over the few records that hit the same target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.ids import stable_id
from crease.functions.numbering import first_rows
from crease.functions.text import STRIP_PATTERN, strip
from crease.operators.normalize import normalize_match_fields, parsed_schedules, team_aliases, to_codes
from crease.plans.store import run_folder, save
from crease.sources import archive
from crease.sources.archive import ARCHIVE_DELIVERIES_SQL
from crease.sources.tables import Tables

SOURCE_PRIORITY = ["feed", "web", "api"]


def _priority(c: Column, order: list[str]) -> Column:
    expr = None
    for i, s in enumerate(order):
        expr = F.when(c == s, i) if expr is None else expr.when(c == s, i)
    return expr.otherwise(len(order))


# ---------------------------------------------------------------- choosing a source per season

def latest_snapshot_ids(landed: DataFrame, kind: str = "schedule") -> DataFrame:
    """(source, season, id) of the newest snapshot per source and season."""
    snaps = landed.where(F.col("kind") == kind).select("source", F.col("ref_id").try_cast("int").alias("season"),
                                                       "id", "scraped_at")
    return (snaps.groupBy("source", "season").agg(F.max_by("id", F.struct("scraped_at", "id")).alias("id")))


def select_source(parsed: DataFrame, landed: DataFrame, seasons: list[int] | None = None,
                  priority: list[str] = SOURCE_PRIORITY) -> tuple[DataFrame, DataFrame]:
    """(rows of each season's first source with data, seasons without any source).

    Rows come from that source's newest snapshot that has matches of the season;
    one row per distinct (season, match_number).
    """
    place = _priority(F.col("source"), priority)
    chosen = (parsed.where(place < len(priority)).groupBy("season")
              .agg(F.max_by(F.struct("source", "id"), F.struct(-place, "scraped_at", "id")).alias("s")).select("season", "s.*"))
    rows = parsed.join(chosen, ["id", "season", "source"])
    out = (rows.groupBy("season", "match_number")
           .agg(F.min(F.struct("source", "team_a", "team_b", "match_status")).alias("r"))
           .select("season", "r.source", "match_number", "r.team_a", "r.team_b", "r.match_status"))
    spark = parsed.sparkSession
    wanted = (spark.createDataFrame([(s,) for s in seasons], "season int") if seasons is not None
              else landed.where(F.col("kind") == "schedule").select(F.col("ref_id").try_cast("int").alias("season"))
              .distinct())
    errors = wanted.join(chosen, "season", "left_anti").withColumn("error", F.lit("no source has matches"))
    return out, errors


# ---------------------------------------------------------------- merging two sources

MERGE_FIELDS = ["match_date", "venue_name", "team_a", "team_b", "winner", "win_margin", "win_type", "match_status"]


def _falsy(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return c.isNull() | (c == "")
    if dtype == "boolean":
        return c.isNull() | ~c
    return c.isNull() | (c == 0)


def merge_match_sources(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """Pair rows on (season, match_number); the fallback fills only falsy primary fields.

    A row that only one side has is kept as it is.
    """
    def side(df, tag):
        one = (df.groupBy("season", "match_number")
               .agg(F.min(F.struct(*MERGE_FIELDS)).alias("r")).select("season", "match_number", "r.*"))
        return one.select("season", "match_number", F.lit(True).alias(f"{tag}_here"), *[F.col(c).alias(f"{tag}_{c}") for c in MERGE_FIELDS])
    p, f = side(primary, "p"), side(fallback, "f")
    j = p.join(f, ["season", "match_number"], "full_outer")
    types = dict(primary.select(*MERGE_FIELDS).dtypes)
    cols = []
    for c in MERGE_FIELDS:
        pc, fc = F.col(f"p_{c}"), F.col(f"f_{c}")
        cols.append(F.when(F.col("p_here").isNull() | (_falsy(pc, types[c]) & ~_falsy(fc, types[c])), fc).otherwise(pc).alias(c))
    return j.select("season", "match_number", *cols)


def season_snapshot(parsed: DataFrame, landed: DataFrame, source: str) -> DataFrame:
    """The rows of one source's newest snapshot of each season."""
    latest = latest_snapshot_ids(landed).where(F.col("source") == source)
    return parsed.where(F.col("source") == source).join(latest.select("id", "season"), ["id", "season"])


# ---------------------------------------------------------------- players

def archive_people(usable: DataFrame) -> DataFrame:
    """(full_name, source_id, file_name) of the registries, in file order."""
    return usable.select("file_name", F.explode("doc.info.registry.people").alias("full_name", "source_id"))


def upsert_players(players: DataFrame, crosswalk: DataFrame, aliases: DataFrame, incoming: DataFrame,
                   source: str = "archive", stage=None) -> dict[str, DataFrame]:
    """Merge (full_name, source_id, file_name) records into players, crosswalk and aliases.

    A source id is first fixed to its earliest name (file order).  A record
    finds its player by the crosswalk, else by exact trimmed name (smallest
    id among namesakes), else creates one with an id derived from the name.
    A known id under a new name adds an alias; a record whose id and name
    point at different players is rejected.  ``stage(df, name)``, when given,
    materialises the resolved records once for all outputs.
    """
    fixed = (incoming.groupBy("source_id")
             .agg(F.min_by("full_name", F.struct("file_name", "full_name")).alias("full_name"))
             .withColumn("source", F.lit(source)))
    by_id = crosswalk.where(F.col("source") == source).select("source_id", F.col("player_id").alias("id_pid"))
    by_name = (players.groupBy(strip(F.col("full_name")).alias("_nm")).agg(F.min("player_id").alias("name_pid")))
    j = (fixed.join(by_id, "source_id", "left")
         .join(by_name, strip(F.col("full_name")) == F.col("_nm"), "left").drop("_nm"))
    conflict = F.col("id_pid").isNotNull() & F.col("name_pid").isNotNull() & (F.col("id_pid") != F.col("name_pid"))
    rejects = j.where(conflict).select("source", "source_id", "full_name", "id_pid", "name_pid",
                                       F.lit("id and name point at different players").alias("reason"))
    if stage is not None:
        j = stage(j, "people_matched")
        conflict = (F.col("id_pid").isNotNull() & F.col("name_pid").isNotNull()
                    & (F.col("id_pid") != F.col("name_pid")))
        rejects = j.where(conflict).select("source", "source_id", "full_name", "id_pid", "name_pid",
                                           F.lit("id and name point at different players").alias("reason"))
    ok = j.where(~conflict)
    new_pid = stable_id("player", strip(F.col("full_name")))
    resolved = ok.select(
        "source", "source_id", "full_name",
        F.coalesce("id_pid", "name_pid", new_pid).alias("player_id"),
        F.when(F.col("id_pid").isNotNull(), "matched_by_id").when(F.col("name_pid").isNotNull(), "matched_by_name")
        .otherwise("inserted").alias("action"))
    new_players = (resolved.where(F.col("action") == "inserted")
                   .groupBy("player_id").agg(F.min(strip(F.col("full_name"))).alias("full_name")))
    players_after = players.unionByName(new_players, allowMissingColumns=True)
    untouched = (crosswalk.join(resolved.select("source", "source_id"), ["source", "source_id"], "left_anti")
                 .select("source", "source_id", "player_id"))
    crosswalk_after = untouched.unionByName(resolved.select("source", "source_id", "player_id"))
    current_names = players_after.select("player_id", F.col("full_name").alias("_stored"))
    new_aliases = (resolved.where(F.col("action") == "matched_by_id").join(current_names, "player_id")
                   .where(strip(F.col("full_name")) != strip(F.col("_stored")))
                   .select("player_id", F.col("full_name").alias("alias_name")).distinct()
                   .join(aliases.select("player_id", "alias_name"), ["player_id", "alias_name"], "left_anti")
                   .select(stable_id("alias", "player_id", "alias_name").alias("alias_id"), "player_id", "alias_name",
                           F.lit(source).alias("source")))
    aliases_after = aliases.unionByName(new_aliases)
    result = (crosswalk_after.join(resolved.select("source", "source_id", "action"), ["source", "source_id"], "left")
              .join(players_after.select("player_id", "full_name"), "player_id", "left")
              .select("source", "source_id", "player_id", "full_name",
                      F.coalesce("action", F.lit("unchanged")).alias("action")))
    return {"result": result, "players": players_after, "crosswalk": crosswalk_after, "aliases": aliases_after,
            "rejects": rejects}


def empty_crosswalk(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "player_id string, source string, source_id string")


# ---------------------------------------------------------------- match keys

def resolve_match_keys(matches: DataFrame, teams: DataFrame, venues: DataFrame) -> dict[str, DataFrame]:
    """Team and venue text of normalised matches to ids, creating unseen teams and venues.

    Each text column is joined once to a lookup built from the
    dimension tables (code first, then name); text not found gets an id
    derived from the text itself, so the same unseen text gets the same id on
    every row and every rerun.
    """
    team_cols = ["team_a", "team_b", "toss_winner", "winner"]
    lookup = team_text_lookup(teams)
    vlookup = venues.groupBy(F.col("venue_name").alias("_v")).agg(F.min("venue_id").alias("_vid"))
    out = matches
    for c in team_cols:
        lk = lookup.select(F.col("text").alias(f"_t_{c}"), F.col("team_id").alias(f"_id_{c}"))
        out = out.join(lk, F.col(c) == F.col(f"_t_{c}"), "left")
        unseen = F.col(f"_id_{c}").isNull() & F.col(c).isNotNull() & (F.col(c) != "")
        out = out.withColumns({f"{c}_id": F.when(unseen, stable_id("team", c)).otherwise(F.col(f"_id_{c}")),
                               f"_n_{c}": unseen})
    out = out.join(vlookup, F.col("venue_name") == F.col("_v"), "left")
    vunseen = F.col("_vid").isNull() & F.col("venue_name").isNotNull()
    out = out.withColumns({"venue_id": F.when(vunseen, stable_id("venue", "venue_name")).otherwise(F.col("_vid")),
                           "new_venue": vunseen})
    created = F.array_distinct(F.array_compact(F.array(*[F.when(F.col(f"_n_{c}"), F.col(c)) for c in team_cols])))
    resolved = out.withColumn("new_teams", F.size(created)).drop(
        *[f"_t_{c}" for c in team_cols], *[f"_id_{c}" for c in team_cols], *[f"_n_{c}" for c in team_cols],
        "_v", "_vid")
    return {"resolved": resolved, **created_dimensions(resolved, teams, venues)}


def created_dimensions(resolved: DataFrame, teams: DataFrame, venues: DataFrame) -> dict[str, DataFrame]:
    """Teams and venues that :func:`resolve_match_keys` created, and the dimension tables with them."""
    team_cols = ["team_a", "team_b", "toss_winner", "winner"]
    new_texts = (resolved.select(F.explode(F.array(*[F.when(F.col(f"{c}_id") == stable_id("team", c), F.col(c))
                                                      for c in team_cols])).alias("text"))
                 .where(F.col("text").isNotNull()).distinct())
    new_teams = new_texts.select(
        stable_id("team", "text").alias("team_id"), F.col("text").alias("team_code"), F.col("text").alias("team_name"),
        F.lit(None).cast("string").alias("home_venue_id"), F.lit(None).cast("int").alias("founded_year"))
    new_venues = resolved.where("new_venue").select("venue_id", "venue_name").distinct().select(
        "venue_id", "venue_name", F.lit("Unknown").alias("city"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("int").alias("capacity"), F.lit(None).cast("string").alias("pitch_type"))
    return {"new_teams": new_teams, "new_venues": new_venues,
            "teams": teams.unionByName(new_teams), "venues": venues.unionByName(new_venues)}


def archive_match_records(usable: DataFrame, teams: DataFrame) -> DataFrame:
    """Archive match headers normalised (codes, dates, defaults) with their file names."""
    headers = archive.archive_matches(usable).join(usable.select("source_id", "file_name"), "source_id")
    return normalize_match_fields(headers, team_aliases(teams))


# ---------------------------------------------------------------- matches

MATCH_FIELDS = ["season", "match_number", "match_date", "venue_id", "team_a_id", "team_b_id", "toss_winner_id",
                "toss_decision", "winner_id", "win_margin", "win_type", "match_type", "match_status"]


def upsert_matches(fixtures: DataFrame, match_sources: DataFrame, incoming: DataFrame,
                   source: str = "archive", stage=None) -> dict[str, DataFrame]:
    """Merge resolved match records (with ``source_id``, ``file_name``, ``defaulted``) into fixtures.

    A record finds its match by the crosswalk, else by (season, number > 0)
    with the smallest match_id, else it is inserted; records of one run that
    share a new (season, number) go to the match the first of them creates.
    Non-NULL fields overwrite except those the normaliser defaulted.
    ``stage(df, name)``, when given, materialises the per-match merge (one
    row per touched match) once so that the several outputs do not each
    recompute it.
    """
    inc = incoming.select("source_id", "file_name", "defaulted", *MATCH_FIELDS)
    by_id = (match_sources.where(F.col("source") == source)
             .groupBy("source_id").agg(F.min("match_id").alias("id_mid")))
    by_num = (fixtures.where(F.col("match_number") > 0).groupBy("season", "match_number")
              .agg(F.min("match_id").alias("num_mid")))
    j = inc.join(by_id, "source_id", "left").join(by_num, ["season", "match_number"], "left")
    # Records creating a match: new records of one (season, number) share the key of the first record
    # (in file order) of that (season, number).  An aggregate rather than a window, so that many copies
    # of one match combine map-side instead of meeting in one task.
    owners = (j.where(F.col("match_number") > 0).groupBy("season", "match_number")
              .agg(F.min_by("source_id", F.struct("file_name", "source_id")).alias("_owner"))
              .select(F.col("season").alias("_o_season"), F.col("match_number").alias("_o_number"), "_owner"))
    j = (j.join(owners, F.col("season").eqNullSafe(F.col("_o_season")) & (F.col("match_number") == F.col("_o_number")),
                "left").drop("_o_season", "_o_number"))
    new_key = F.when(F.col("match_number") > 0, F.col("_owner")).otherwise(F.col("source_id"))
    j = j.withColumn("_new_owner", F.when(F.col("id_mid").isNull() & F.col("num_mid").isNull(), new_key))
    j = j.withColumn("match_id", F.coalesce("id_mid", "num_mid", stable_id("match", F.lit(source), "_new_owner")))
    action = (F.when(F.col("id_mid").isNotNull(), "matched_by_id").when(F.col("num_mid").isNotNull(), "matched_by_number")
              .when(F.col("_new_owner") == F.col("source_id"), "inserted").otherwise("matched_by_number"))
    j = j.withColumn("action", action)
    # Records hitting one match apply in file order; each field ends with the last non-NULL value
    # supplied (defaulted values never count).  Per match and field, max_by over the file order picks
    # that value and the record that wrote it; NULL orderings (fields a record does not supply) are skipped.
    order = F.struct("file_name", "source_id")
    picks = []
    for c in MATCH_FIELDS:
        applied = F.when(F.col("defaulted").isNull() | ~F.array_contains(F.col("defaulted"), c), F.col(c))
        picks.append(F.max_by(F.struct(F.col("source_id").alias("w"), applied.alias("v")),
                              F.when(applied.isNotNull(), order)).alias(f"_m_{c}"))
    stored = fixtures.select("match_id", *[F.col(c).alias(f"_s_{c}") for c in MATCH_FIELDS])
    per_match = (j.groupBy("match_id").agg(*picks).join(stored, "match_id", "left")
                 .select("match_id", *[F.col(f"_s_{c}") for c in MATCH_FIELDS],
                         *[F.col(f"_m_{c}.w").alias(f"_w_{c}") for c in MATCH_FIELDS],
                         *[F.coalesce(F.col(f"_m_{c}.v"), F.col(f"_s_{c}")).alias(f"_f_{c}") for c in MATCH_FIELDS]))
    if stage is not None:
        per_match = stage(per_match, "merged_matches")
    # A field is reported as changed on the record that supplied its final value, when that value
    # differs from the one stored before the run.
    k = j.select("source_id", "action", "match_id").join(per_match, "match_id")
    # Matches that the run itself has inserted have no value before it.
    changed = [F.when(F.col("_s_season").isNotNull() & (F.col(f"_w_{c}") == F.col("source_id"))
                      & ~F.col(f"_f_{c}").eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in MATCH_FIELDS]
    result = k.select("source_id", "action", "match_id",
                      F.array_sort(F.array_compact(F.array(*changed))).alias("changed_fields"))
    touched = per_match.select("match_id", *[F.col(f"_f_{c}").alias(c) for c in MATCH_FIELDS],
                               F.col("_s_season").isNull().alias("_is_new"))
    base_cols = fixtures.columns
    untouched = fixtures.join(touched.select("match_id"), "match_id", "left_anti")
    kept = fixtures.join(touched.where(~F.col("_is_new")).select("match_id"), "match_id", "left_semi")
    updated = (kept.drop(*MATCH_FIELDS).join(touched.drop("_is_new"), "match_id"))
    inserted = touched.where("_is_new").drop("_is_new").withColumn("source", F.lit(source))
    fixtures_after = untouched.unionByName(updated.select(*base_cols)).unionByName(
        inserted, allowMissingColumns=True).select(*base_cols)
    cw_new = (j.select("match_id", F.lit(source).alias("source"), "source_id")
              .join(match_sources, ["match_id", "source", "source_id"], "left_anti").distinct())
    return {"result": result, "fixtures": fixtures_after, "match_sources": match_sources.unionByName(cw_new),
            "touched_seasons": per_match.select(F.explode(F.array_compact(F.array("_f_season", "_s_season"))).alias("season"))
            .distinct()}


# ---------------------------------------------------------------- ball keys

def player_name_lookup(players: DataFrame, aliases: DataFrame) -> DataFrame:
    """(name, player_id): exact trimmed full names first, then aliases not shadowed by a full name."""
    full = players.groupBy(strip(F.col("full_name")).alias("name")).agg(F.min("player_id").alias("player_id"))
    al = (aliases.where(F.col("player_id").isNotNull())
          .groupBy(F.col("alias_name").alias("name")).agg(F.min("player_id").alias("player_id"))
          .join(full.select("name"), "name", "left_anti"))
    return full.unionByName(al)


def team_text_lookup(teams: DataFrame) -> DataFrame:
    """(text, team_id) for team codes, then team names not equal to a code."""
    code = teams.groupBy(F.col("team_code").alias("text")).agg(F.min("team_id").alias("team_id"))
    name = (teams.groupBy(F.col("team_name").alias("text")).agg(F.min("team_id").alias("team_id"))
            .join(code.select("text"), "text", "left_anti"))
    return code.unionByName(name)


BALL_NAME_COLS = {"batter": "batsman_id", "non_striker": "non_striker_id", "bowler": "bowler_id",
                  "player_dismissed": "player_dismissed_id", "fielder": "fielder_id"}


def resolve_delivery_keys(balls: DataFrame, players: DataFrame, aliases: DataFrame, teams: DataFrame,
                          match_sources: DataFrame, source: str = "archive", keep: tuple[str, ...] = ()) -> DataFrame:
    """Player, team and match ids for parsed archive balls, and ball columns to ``keep``; unresolved keys stay NULL.

    The lookups are small next to the balls; Spark broadcasts those below its
    size threshold and shuffles for the rest.
    """
    names = player_name_lookup(players, aliases)
    coded = normalize_team_text(balls, teams, ["batting_team", "bowling_team"])
    tl = team_text_lookup(teams)
    out = coded
    for c, idc in BALL_NAME_COLS.items():
        out = out.join(names.select(F.col("name").alias(f"_n_{c}"), F.col("player_id").alias(idc)),
                       strip(F.col(c)) == F.col(f"_n_{c}"), "left").drop(f"_n_{c}")
    for c in ["batting_team", "bowling_team"]:
        out = out.join(tl.select(F.col("text").alias(f"_t_{c}"), F.col("team_id").alias(f"{c}_id")),
                       F.col(c) == F.col(f"_t_{c}"), "left").drop(f"_t_{c}")
    ms = (match_sources.where(F.col("source") == source).groupBy("source_id")
          .agg(F.min("match_id").alias("match_id")))
    out = out.join(ms, "source_id", "left")
    return out.select("source_id", "innings", "over_number", "ball_number", "match_id", "batting_team_id",
                      "bowling_team_id", *BALL_NAME_COLS.values(), *keep)


def normalize_team_text(df: DataFrame, teams: DataFrame, cols: list[str]) -> DataFrame:
    return to_codes(df, team_aliases(teams), cols)


BALL_FACTS = ("batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket", "wicket_type")


def resolved_archive_balls(resolved: DataFrame) -> DataFrame:
    """Rows with the columns of ``deliveries`` from balls with resolved ids that kept their ``BALL_FACTS``."""
    return resolved.select(
        stable_id("ball", "match_id", "innings", "over_number", "ball_number").alias("delivery_id"), "match_id",
        "innings", "over_number", "ball_number", "batting_team_id", "bowling_team_id", "batsman_id",
        "non_striker_id", "bowler_id", "batsman_runs", "extra_runs", "total_runs", "extras_type", "is_wicket",
        "wicket_type", "player_dismissed_id", "fielder_id",
        F.when(F.col("over_number") <= 5, "powerplay").when(F.col("over_number") <= 14, "middle")
        .otherwise("death").alias("match_phase"), F.lit("archive").alias("source"))


# ---------------------------------------------------------------- ball append

BALL_KEY = ["match_id", "innings", "over_number", "ball_number"]


def append_deliveries(stored: DataFrame, incoming: DataFrame, stage=None) -> dict[str, DataFrame]:
    """Insert balls whose natural key is new; within the batch the lowest delivery_id wins.

    Keys are compared without the rest of their balls, and only balls with a new key are read as a whole.
    ``stage(df, name)``, when given, materialises the new keys: where they are few, no ball is shuffled.
    """
    valid = incoming.where(F.col("match_id").isNotNull())
    rejects = incoming.where(F.col("match_id").isNull())
    # Only stored balls of the incoming matches can collide; the semi join keeps the comparison to
    # those matches instead of shuffling every stored key.
    stored_keys = stored.select(*BALL_KEY).dropna().join(valid.select("match_id").distinct(), "match_id", "left_semi")
    keys = (valid.select(*BALL_KEY, F.lit(0).alias("stored")).union(stored_keys.select(*BALL_KEY, F.lit(1)))
            .groupBy(*BALL_KEY).agg(F.max("stored").alias("stored")).where("stored = 0").drop("stored"))
    keys = stage(keys, "new_keys") if stage else keys
    # One struct as key: it matches on NULL fields too, and the join and the choice of the first copy share one shuffle.
    # It stands in for the columns in it, so that they are shuffled once.
    key = F.struct(*BALL_KEY).alias("key")
    balls = valid.select(key, *[c for c in stored.columns if c not in BALL_KEY]).join(keys.select(key), "key", "left_semi")
    new = first_rows(balls, ["key"], "delivery_id").select(*[F.col(f"key.{c}") if c in BALL_KEY else c for c in stored.columns])
    count = new.agg(F.count(F.lit(1)).alias("inserted"))
    return {"inserted": new, "deliveries": stored.unionByName(new), "inserted_count": count, "rejects": rejects}


# ---------------------------------------------------------------- dimensions

TEAM_COLUMNS = ["team_code", "team_id", "team_name", "home_venue_id", "founded_year"]


def upsert_dimensions(teams: DataFrame, venues: DataFrame, new_teams: DataFrame, new_venues: DataFrame,
                      mode: str = "seed") -> dict[str, DataFrame]:
    """Seed or upsert teams (by team_code) and venues (by venue_name).

    ``new_teams`` has team_code, team_name, founded_year and an optional
    ``home_venue_name``; ``new_venues`` has venue_name and optional city,
    country, capacity, pitch_type.  Seed inserts absent keys and fills a
    missing home ground; upsert overwrites every supplied column, NULLs too.
    """
    vcols = [c for c in ["city", "country", "capacity", "pitch_type"] if c in new_venues.columns]
    if mode == "seed":
        add_v = (new_venues.join(venues.select("venue_name"), "venue_name", "left_anti")
                 .withColumn("venue_id", stable_id("venue", "venue_name")))
        venues_after = venues.unionByName(add_v.select("venue_id", "venue_name", *vcols), allowMissingColumns=True)
    elif mode == "upsert":
        marker = new_venues.select("venue_name", F.lit(True).alias("_hit"))
        upd = venues.join(marker, "venue_name", "left").join(
            new_venues.select("venue_name", *[F.col(c).alias(f"_n_{c}") for c in vcols]), "venue_name", "left")
        kept = upd.select("venue_id", "venue_name", *[
            (F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)) if c in vcols else F.col(c)).alias(c)
            for c in venues.columns if c not in ("venue_id", "venue_name")])
        add_v = (new_venues.join(venues.select("venue_name"), "venue_name", "left_anti")
                 .withColumn("venue_id", stable_id("venue", "venue_name")))
        venues_after = kept.unionByName(add_v.select("venue_id", "venue_name", *vcols), allowMissingColumns=True)
    else:
        raise ValueError("mode must be 'seed' or 'upsert'")
    home = venues_after.groupBy("venue_name").agg(F.min("venue_id").alias("_home_id"))
    inc = new_teams
    if "home_venue_name" in inc.columns:
        inc = inc.join(home, inc["home_venue_name"] == home["venue_name"], "left").drop("venue_name")
    else:
        inc = inc.withColumn("_home_id", F.lit(None).cast("string"))
    tcols = [c for c in ["team_name", "founded_year"] if c in new_teams.columns]
    if mode == "seed":
        add_t = (inc.join(teams.select("team_code"), "team_code", "left_anti")
                 .select(stable_id("team", "team_code").alias("team_id"), "team_code", *tcols,
                         F.col("_home_id").alias("home_venue_id")))
        fill = inc.select("team_code", "_home_id")
        kept = (teams.join(fill, "team_code", "left")
                .withColumn("home_venue_id", F.coalesce("home_venue_id", "_home_id")).drop("_home_id"))
        teams_after = kept.unionByName(add_t, allowMissingColumns=True)
    else:
        marker = inc.select("team_code", F.lit(True).alias("_hit"), "_home_id",
                            *[F.col(c).alias(f"_n_{c}") for c in tcols])
        j = teams.join(marker, "team_code", "left")
        kept = j.select("team_id", "team_code", *[
            F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in tcols],
            F.when(F.col("_hit") & F.lit("home_venue_name" in new_teams.columns), F.col("_home_id"))
            .otherwise(F.col("home_venue_id")).alias("home_venue_id"),
            *[F.col(c) for c in teams.columns if c not in tcols + ["team_id", "team_code", "home_venue_id"]])
        add_t = (inc.join(teams.select("team_code"), "team_code", "left_anti")
                 .select(stable_id("team", "team_code").alias("team_id"), "team_code", *tcols,
                         F.col("_home_id").alias("home_venue_id")))
        teams_after = kept.unionByName(add_t, allowMissingColumns=True)
    return {"teams": teams_after.select(*TEAM_COLUMNS), "venues": venues_after.select(*venues.columns)}


def discovered_dimensions(landed: DataFrame, teams: DataFrame, stage=None) -> tuple[DataFrame, DataFrame]:
    """Team and venue rows named in parsed schedules, as seed input for :func:`upsert_dimensions`.

    ``stage(df, name)``, when given, materialises the parsed schedules once for both outputs.
    """
    norm = normalize_match_fields(parsed_schedules(landed), team_aliases(teams))
    if stage is not None:
        norm = stage(norm, "schedules")
    names = (norm.select(F.explode(F.array("team_a", "team_b")).alias("team_code"))
             .where(F.col("team_code").isNotNull() & (F.col("team_code") != "")).distinct()
             .withColumn("team_name", F.col("team_code")).withColumn("founded_year", F.lit(None).cast("int")))
    vens = (norm.select("venue_name").where(F.col("venue_name") != "Unknown").distinct()
            .withColumn("city", F.lit("Unknown")))
    return names, vens


# ---------------------------------------------------------------- reported season lines

LINE_FIELDS = ["matches", "innings", "runs", "wickets", "batting_average", "batting_strike_rate"]


def upsert_player_stats(stored: DataFrame, incoming: DataFrame) -> dict[str, DataFrame]:
    """Merge reported lines on (player_id, season); non-NULL incoming values overwrite.

    ``incoming`` carries player_id, season, scraped_at, id and the line
    fields; within the batch the latest scraped profile wins.
    """
    rejects = incoming.where(F.col("player_id").isNull())
    scraped = F.coalesce(F.col("scraped_at"), F.to_timestamp(F.lit("0001-01-01 00:00:00")))
    latest = (incoming.where(F.col("player_id").isNotNull()).groupBy("player_id", "season")
              .agg(F.max_by(F.struct(*LINE_FIELDS), F.struct(scraped.alias("t"), "id")).alias("r"))
              .select("player_id", "season", *[F.col(f"r.{c}").alias(f"_n_{c}") for c in LINE_FIELDS]))
    j = stored.join(latest, ["player_id", "season"], "full_outer")
    out = j.select("player_id", "season", *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) for c in LINE_FIELDS])
    return {"lines": out, "rejects": rejects}


def empty_player_stats(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "player_id string, season int, matches int, innings int, runs int, wickets int, "
                                     "batting_average double, batting_strike_rate double")


# ---------------------------------------------------------------- jobs

def select_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    folder = run_folder(spark, "select_source")
    rows, errors = select_source(save(parsed_schedules(t.landed_payloads), f"{folder}/parsed"), t.landed_payloads)
    save(errors, f"{folder}/seasons_without_source")
    return rows


def merge_match_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    parsed = parsed_schedules(t.landed_payloads)
    return merge_match_sources(season_snapshot(parsed, t.landed_payloads, "feed"),
                               season_snapshot(parsed, t.landed_payloads, "api"))


# ---------------------------------------------------------------- reference SQL

# Appending the stored balls to themselves inserts nothing: every key is already stored.
APPEND_DELIVERIES_SQL = """
SELECT delivery_id, match_id, innings, over_number, ball_number FROM deliveries
"""


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '{STRIP_PATTERN}', '', 'g')"


def _stable_id_sql(kind: str, *parts: str) -> str:
    joined = " || chr(1) || ".join([f"'{kind}'"] + [f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts])
    h = f"md5({joined})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")


# Team text to franchise code: names and codes of the teams table, compared trimmed and case-blind.
_TEAM_CODES_SQL = f"""
    SELECT lower({_strip_sql('alias')}) AS key, min(team_code) AS code
    FROM (SELECT team_name AS alias, team_code FROM teams UNION ALL SELECT team_code, team_code FROM teams)
    GROUP BY 1"""

# Team text to team id: codes first, then names that are not also a code.
_TEAM_IDS_SQL = """
    SELECT team_code AS text, min(team_id) AS team_id FROM teams GROUP BY 1
    UNION ALL
    SELECT team_name, min(team_id) FROM teams WHERE team_name NOT IN (SELECT team_code FROM teams) GROUP BY 1"""

# Player name to id: trimmed full names first, then aliases not shadowed by a full name.
_PLAYER_NAMES_SQL = f"""
    SELECT {_strip_sql('full_name')} AS name, min(player_id) AS player_id FROM players GROUP BY 1
    UNION ALL
    SELECT alias_name, min(player_id) FROM player_aliases
    WHERE player_id IS NOT NULL AND alias_name NOT IN (SELECT {_strip_sql('full_name')} FROM players)
    GROUP BY 1"""


def _coded(col: str) -> str:
    return f"coalesce((SELECT code FROM tc WHERE tc.key = lower({_strip_sql(col)})), {col})"


RESOLVE_DELIVERY_KEYS_SQL = f"""
WITH b AS ({ARCHIVE_DELIVERIES_SQL}),
tc AS ({_TEAM_CODES_SQL}), ti AS ({_TEAM_IDS_SQL}), pn AS ({_PLAYER_NAMES_SQL}),
ms AS (SELECT source_id, min(match_id) AS match_id FROM match_sources WHERE source = 'archive' GROUP BY 1),
c AS (SELECT *, {_coded('batting_team')} AS bat_code, {_coded('bowling_team')} AS bowl_code FROM b)
SELECT c.source_id, innings, over_number, ball_number, ms.match_id,
       (SELECT team_id FROM ti WHERE ti.text = bat_code) AS batting_team_id,
       (SELECT team_id FROM ti WHERE ti.text = bowl_code) AS bowling_team_id,
       (SELECT player_id FROM pn WHERE pn.name = {_strip_sql('batter')}) AS batsman_id,
       (SELECT player_id FROM pn WHERE pn.name = {_strip_sql('non_striker')}) AS non_striker_id,
       (SELECT player_id FROM pn WHERE pn.name = {_strip_sql('bowler')}) AS bowler_id,
       (SELECT player_id FROM pn WHERE pn.name = {_strip_sql('player_dismissed')}) AS player_dismissed_id,
       (SELECT player_id FROM pn WHERE pn.name = {_strip_sql('fielder')}) AS fielder_id
FROM c LEFT JOIN ms ON ms.source_id = c.source_id
"""

UPSERT_PLAYERS_SQL = f"""
WITH u AS (SELECT file_name, content FROM match_archive
           WHERE id IN (SELECT arg_max(id, (landed_at, id)) FROM match_archive GROUP BY file_name)
             AND regexp_matches(file_name, '^[0-9]+\\.json$') AND json_valid(content)
             AND json_type(content) = 'OBJECT' AND length(json_extract_string(content, '$.info.dates[0]')) >= 4),
e AS (SELECT file_name, unnest(map_entries(CAST(json_extract(content, '$.info.registry.people')
                                                AS MAP(VARCHAR, VARCHAR)))) AS kv FROM u),
fx AS (SELECT kv.value AS source_id, arg_min(kv.key, (file_name, kv.key)) AS full_name FROM e GROUP BY 1),
bn AS (SELECT {_strip_sql('full_name')} AS nm, min(player_id) AS pid FROM players GROUP BY 1),
r AS (SELECT 'archive' AS source, source_id, fx.full_name, coalesce(bn.pid, {_stable_id_sql('player', _strip_sql('fx.full_name'))})
                 AS player_id, CASE WHEN bn.pid IS NOT NULL THEN 'matched_by_name' ELSE 'inserted' END AS action
      FROM fx LEFT JOIN bn ON bn.nm = {_strip_sql('fx.full_name')}),
np AS (SELECT player_id, min({_strip_sql('full_name')}) AS full_name FROM r WHERE action = 'inserted' GROUP BY 1),
pa AS (SELECT player_id, full_name FROM players UNION ALL SELECT player_id, full_name FROM np)
SELECT r.source, r.source_id, r.player_id, pa.full_name, r.action FROM r LEFT JOIN pa ON pa.player_id = r.player_id
"""


def _team_id_sql(col: str) -> str:
    found = f"(SELECT team_id FROM ti WHERE ti.text = {col})"
    return (f"coalesce({found}, CASE WHEN {col} IS NOT NULL AND {col} <> '' THEN {_stable_id_sql('team', col)} END)")


def _team_new_sql(col: str) -> str:
    return f"((SELECT team_id FROM ti WHERE ti.text = {col}) IS NULL AND {col} IS NOT NULL AND {col} <> '')"


RESOLVE_MATCH_KEYS_SQL = f"""
WITH h AS ({archive.ARCHIVE_MATCHES_SQL}),
tc AS ({_TEAM_CODES_SQL}), ti AS ({_TEAM_IDS_SQL}),
vn AS (SELECT venue_name, min(venue_id) AS venue_id FROM venues GROUP BY 1),
n AS (SELECT source_id, {_coded('team_a')} AS team_a, {_coded('team_b')} AS team_b,
             {_coded('toss_winner')} AS toss_winner,
             {_coded("CASE WHEN winner <> '' THEN winner END")} AS winner,
             CASE WHEN venue_name IS NULL OR {_strip_sql('venue_name')} = '' THEN 'Unknown'
                  ELSE {_strip_sql('venue_name')} END AS venue_name
      FROM h)
SELECT source_id, {_team_id_sql('team_a')} AS team_a_id, {_team_id_sql('team_b')} AS team_b_id,
       {_team_id_sql('toss_winner')} AS toss_winner_id, {_team_id_sql('winner')} AS winner_id,
       coalesce(vn.venue_id, {_stable_id_sql('venue', 'n.venue_name')}) AS venue_id,
       CAST(len(list_distinct(list_filter([CASE WHEN {_team_new_sql('team_a')} THEN team_a END,
                                          CASE WHEN {_team_new_sql('team_b')} THEN team_b END,
                                          CASE WHEN {_team_new_sql('toss_winner')} THEN toss_winner END,
                                          CASE WHEN {_team_new_sql('winner')} THEN winner END],
                                         lambda x: x IS NOT NULL))) AS INTEGER) AS new_teams,
       vn.venue_id IS NULL AS new_venue
FROM n LEFT JOIN vn ON vn.venue_name = n.venue_name
"""
