"""Landed JSON and JSONP payloads of the schedule feed and the match API.

Payloads sit in ``landed_payloads`` (``source``, ``kind``, ``ref_id``,
``page``, ``payload``, ``scraped_at``).  Each parser reads one (source, kind)
slice with ``from_json`` into a declared schema that lists every alternative
key; alternatives are then resolved with ``coalesce`` and lists flattened
with ``posexplode``.  Fields whose JSON type varies (a player given as a
string or an object, runs as a number or an object) are declared as text and
resolved per row.  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.text import classify_role, name_of, over_phase, result_text
from crease.plans.store import run_folder, save
from crease.sources.tables import Tables


def payloads(landed: DataFrame, source: str, kind: str) -> DataFrame:
    return landed.where((F.col("source") == source) & (F.col("kind") == kind))


def latest_per_ref(landed: DataFrame, keys: tuple[str, ...] = ("source", "kind", "ref_id")) -> DataFrame:
    """The newest landed payload per key: greatest scraped_at (missing counts as oldest), then greatest id."""
    order = F.struct(F.coalesce(F.col("scraped_at"), F.to_timestamp(F.lit("0001-01-01 00:00:00"))), F.col("id"))
    return (landed.groupBy(*keys)
            .agg(F.max_by(F.struct(*[c for c in landed.columns if c not in keys]), order).alias("r"))
            .select(*keys, "r.*"))


# ---------------------------------------------------------------- schedule feed (JSONP)

FEED_SCHEMA = ("Matchsummary array<struct<RowNo:int, MatchDate:string, GroundName:string, "
               "FirstBattingTeamName:string, HomeTeamName:string, SecondBattingTeamName:string, "
               "AwayTeamName:string, MatchStatus:string, Comments:string>>")


def jsonp_schedule(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Matches of the JSONP schedule feed with the result parsed from the comment, and payload columns to ``keep``."""
    p = payloads(landed, "feed", "schedule")
    body = F.regexp_extract("payload", r"(?s)^[^(]*\((.*)\)[^)]*$", 1)
    items = p.select("id", F.col("ref_id").try_cast("int").alias("season"), *keep,
                     F.posexplode(F.from_json(body, FEED_SCHEMA)["Matchsummary"]).alias("pos", "m"))
    m = F.col("m")
    comments = F.coalesce(m["Comments"], F.lit(""))
    winner, margin, kind = result_text(comments)
    status = (F.when(comments.contains("Abandoned") | comments.contains("No Result"), "abandoned")
              .when(m["MatchStatus"] == "Post", "complete").otherwise("upcoming"))
    return items.select(
        "id", "season", F.coalesce(m["RowNo"], F.lit(0)).alias("match_number"),
        F.coalesce(m["MatchDate"], F.lit("")).alias("match_date"),
        F.coalesce(m["GroundName"], F.lit("")).alias("venue_name"),
        F.coalesce(m["FirstBattingTeamName"], m["HomeTeamName"], F.lit("")).alias("team_a"),
        F.coalesce(m["SecondBattingTeamName"], m["AwayTeamName"], F.lit("")).alias("team_b"),
        winner.alias("winner"), margin.alias("win_margin"), kind.alias("win_type"), status.alias("match_status"),
        F.lit("league").alias("match_type"), *keep)


# ---------------------------------------------------------------- API schedule

_TEAM = "struct<team:struct<id:string, longName:string, name:string>>"
_GROUND = "struct<longName:string, name:string, smallName:string>"
_TOSS = "struct<team:struct<longName:string, name:string>, decision:string>"
_MATCH_FIELDS = (f"objectId:string, id:string, slug:string, matchNumber:int, startDate:string, startTime:string, "
                 f"teams:array<{_TEAM}>, ground:{_GROUND}, venue:{_GROUND}, state:string, status:string, "
                 f"statusText:string, tpiResult:{_TOSS}, toss:{_TOSS}, winnerTeamId:string, winnerMargin:int, "
                 f"winnerMarginType:string, stage:string, matchType:string, "
                 f"playerOfTheMatch:struct<longName:string>, isDLApplied:boolean")
_MATCH_ITEM = f"array<struct<{_MATCH_FIELDS}, match:struct<{_MATCH_FIELDS}>>>"
API_SCHEDULE_SCHEMA = (f"content struct<matches:{_MATCH_ITEM}, matchEvents:{_MATCH_ITEM}>, matches {_MATCH_ITEM}")

MATCH_TYPES = {"LEAGUE": "league", "QUALIFIER_1": "qualifier_1", "QUALIFIER1": "qualifier_1",
               "ELIMINATOR": "eliminator", "QUALIFIER_2": "qualifier_2", "QUALIFIER2": "qualifier_2",
               "FINAL": "final"}


def _nonempty_list(c: Column) -> Column:
    return F.when(F.size(c) > 0, c)


def map_status(text: Column) -> Column:
    u = F.upper(text)
    return (F.when(u.isin("FINISHED", "COMPLETE", "RESULT", "POST"), "complete")
            .when(u.isin("LIVE", "RUNNING", "IN_PROGRESS"), "live")
            .when(u.isin("ABANDONED", "NO_RESULT"), "abandoned").otherwise("upcoming"))


def map_match_type(stage: Column) -> Column:
    u = F.upper(stage)
    out = None
    for k, v in MATCH_TYPES.items():
        out = F.when(u == k, v) if out is None else out.when(u == k, v)
    return out.otherwise("league")


def api_schedule_full(landed: DataFrame) -> DataFrame:
    """API schedule matches with every parsed field (type, player of the match, win type)."""
    p = payloads(landed, "api", "schedule")
    doc = F.from_json("payload", API_SCHEDULE_SCHEMA)
    lst = F.coalesce(_nonempty_list(doc["content"]["matches"]), _nonempty_list(doc["content"]["matchEvents"]),
                     _nonempty_list(doc["matches"]))
    items = p.select("id", F.col("ref_id").try_cast("int").alias("season"), "scraped_at",
                     F.posexplode(lst).alias("pos", "e"))
    e = F.col("e")
    wrapped = e["match"].isNotNull()

    def fld(n: str) -> Column:
        return F.when(wrapped, e["match"][n]).otherwise(e[n])

    teams = fld("teams")
    t0, t1 = F.get(teams, 0)["team"], F.get(teams, 1)["team"]
    ground = F.coalesce(fld("ground"), fld("venue"))
    status = map_status(F.coalesce(fld("state"), fld("status"), fld("statusText"), F.lit("")))
    toss = F.coalesce(fld("tpiResult"), fld("toss"))
    decision = F.lower(toss["decision"])
    toss_decision = (F.when(decision.isNull() | (decision == ""), F.lit(None).cast("string"))
                     .when(decision.isin("bat", "field"), decision)
                     .when(decision.contains("bat"), "bat").otherwise("field"))
    winner_id = fld("winnerTeamId")
    complete = status == "complete"
    winner = F.when(complete, F.coalesce(
        F.when((t1["id"] == winner_id), F.coalesce(t1["longName"], t1["name"])),
        F.when((t0["id"] == winner_id), F.coalesce(t0["longName"], t0["name"]))))
    wt = F.lower(fld("winnerMarginType"))
    return items.select(
        "id", (F.col("pos") + 1).alias("position"), "season", "scraped_at",
        F.coalesce(fld("objectId"), fld("id"), fld("slug"), F.lit("")).alias("source_id"),
        F.coalesce(fld("matchNumber"), F.col("pos") + 1).alias("match_number"),
        F.coalesce(fld("startDate"), fld("startTime"), F.lit("")).alias("match_date"),
        F.coalesce(t0["longName"], t0["name"], F.lit("")).alias("team_a"),
        F.coalesce(t1["longName"], t1["name"], F.lit("")).alias("team_b"),
        F.coalesce(ground["longName"], ground["name"], ground["smallName"], F.lit("Unknown")).alias("venue_name"),
        F.coalesce(toss["team"]["longName"], toss["team"]["name"]).alias("toss_winner"),
        toss_decision.alias("toss_decision"),
        winner.alias("winner"),
        F.when(complete, fld("winnerMargin")).alias("win_margin"),
        F.when(complete & wt.isin("runs", "wickets"), wt).alias("win_type"),
        status.alias("match_status"),
        F.coalesce(fld("isDLApplied"), F.lit(False)).alias("dl_applied"),
        map_match_type(F.coalesce(fld("stage"), fld("matchType"), F.lit("LEAGUE"))).alias("match_type"),
        fld("playerOfTheMatch")["longName"].alias("player_of_match"))


API_SCHEDULE_COLUMNS = ["id", "position", "season", "source_id", "match_number", "match_date", "team_a", "team_b",
                        "venue_name", "toss_winner", "toss_decision", "winner", "win_margin", "match_status",
                        "dl_applied"]


def api_schedule(landed: DataFrame) -> DataFrame:
    return api_schedule_full(landed).select(*API_SCHEDULE_COLUMNS)


# ---------------------------------------------------------------- API scorecards

_BATTER = ("struct<player:struct<longName:string>, runs:int, balls:int, fours:int, sixes:int, strikeRate:double, "
           "dismissalText:struct<long:string>>")
_BOWLER = ("struct<player:struct<longName:string>, overs:double, maidens:int, conceded:int, wickets:int, "
           "economy:double>")
_INNINGS = (f"array<struct<inningsNumber:int, team:struct<longName:string>, runs:int, wickets:int, overs:double, "
            f"inningBatsmen:array<{_BATTER}>, inningBowlers:array<{_BOWLER}>>>")
_CARD = f"scorecard:struct<innings:{_INNINGS}>, innings:{_INNINGS}"
SCORECARD_SCHEMA = f"content struct<{_CARD}>, scorecard struct<innings:{_INNINGS}>, innings {_INNINGS}"


def scorecard_innings(landed: DataFrame) -> DataFrame:
    """One row per (payload, innings list position) of API scorecards: id, ref_id, scraped_at, ipos, inn."""
    doc = F.from_json("payload", SCORECARD_SCHEMA)
    obj_has_content = F.json_object_keys("payload").isNotNull() & F.array_contains(F.json_object_keys("payload"),
                                                                                    "content")
    inner = F.when(obj_has_content, doc["content"]["scorecard"]["innings"]).otherwise(doc["scorecard"]["innings"])
    plain = F.when(obj_has_content, doc["content"]["innings"]).otherwise(doc["innings"])
    return landed.select("id", "ref_id", "scraped_at",
                         F.posexplode(F.coalesce(inner, plain)).alias("ipos", "inn"))


def api_scorecards(landed: DataFrame) -> DataFrame:
    """Reported innings totals and batter lines of API scorecards."""
    inn = scorecard_innings(payloads(landed, "api", "scorecard"))
    lines = inn.select("*", F.posexplode("inn.inningBatsmen").alias("lpos", "b"))
    i, b = F.col("inn"), F.col("b")
    return lines.select(
        "id", "ref_id", (F.col("ipos") + 1).alias("innings_position"), (F.col("lpos") + 1).alias("line"),
        i["inningsNumber"].alias("innings_number"), i["team"]["longName"].alias("team"),
        i["runs"].alias("innings_runs"), i["wickets"].alias("innings_wickets"), i["overs"].alias("innings_overs"),
        b["player"]["longName"].alias("batter"), b["runs"].alias("runs"), b["balls"].alias("balls"),
        b["fours"].alias("fours"), b["sixes"].alias("sixes"), b["strikeRate"].alias("strike_rate"),
        b["dismissalText"]["long"].alias("dismissal"))


def api_scorecard_bowlers(landed: DataFrame) -> DataFrame:
    """Bowler lines of API scorecards (second output of :func:`api_scorecards`)."""
    inn = scorecard_innings(payloads(landed, "api", "scorecard"))
    lines = inn.select("*", F.posexplode("inn.inningBowlers").alias("lpos", "w"))
    i, w = F.col("inn"), F.col("w")
    return lines.select(
        "id", "ref_id", (F.col("ipos") + 1).alias("innings_position"), (F.col("lpos") + 1).alias("line"),
        i["inningsNumber"].alias("innings_number"), i["team"]["longName"].alias("team"),
        w["player"]["longName"].alias("bowler"), w["overs"].alias("overs"), w["maidens"].alias("maidens"),
        w["conceded"].alias("conceded"), w["wickets"].alias("wickets"), w["economy"].alias("economy"))


def reported_innings(landed: DataFrame) -> DataFrame:
    """Reported runs per innings from the newest API scorecard of each reference."""
    latest = latest_per_ref(payloads(landed, "api", "scorecard"))
    inn = scorecard_innings(latest)
    return inn.select("id", "ref_id", F.col("inn.inningsNumber").alias("innings_number"),
                      F.col("inn.runs").alias("runs"))


# ---------------------------------------------------------------- commentary

_ITEM = ("array<struct<isBall:boolean, over:string, overNumber:string, runs:string, batsman:string, "
         "batsmanStriker:string, bowler:string, isWicket:boolean, dismissalType:struct<value:string>, "
         "dismissedBatsman:struct<longName:string>>>")
COMMENTARY_SCHEMA = f"content struct<comments:{_ITEM}, commentList:{_ITEM}>, comments {_ITEM}, commentList {_ITEM}"


def commentary_deliveries(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Balls from paged commentary, and payload columns to ``keep``; items that are not balls are dropped."""
    p = payloads(landed, "api", "commentary")
    doc = F.from_json("payload", COMMENTARY_SCHEMA)
    items = F.coalesce(doc["content"]["comments"], doc["content"]["commentList"], doc["comments"],
                       doc["commentList"])
    rows = p.select("id", *keep,
                    F.split_part("ref_id", F.lit(":"), F.lit(1)).alias("source_id"),
                    F.split_part("ref_id", F.lit(":"), F.lit(2)).try_cast("int").alias("innings"),
                    F.posexplode(items).alias("pos", "c"))
    c = F.col("c")
    over_text = F.coalesce(c["over"], c["overNumber"])
    parts = F.split(over_text, r"\.")
    over_num = F.get(parts, 0).try_cast("int")
    ball_num = F.when(F.size(parts) > 1, F.get(parts, 1).try_cast("int")).otherwise(F.lit(1))
    parsable = over_num.isNotNull() & ball_num.isNotNull() & (F.size(parts) <= 2)
    batter = name_of(F.coalesce(c["batsman"], c["batsmanStriker"]))
    bowler = name_of(c["bowler"])
    runs_raw = c["runs"]
    runs_obj = F.from_json(runs_raw, "batsman int, extras int, total int")
    is_obj = F.ltrim(runs_raw).startswith("{")
    runs_int = runs_raw.try_cast("int")
    is_ball = ((F.coalesce(c["isBall"], F.lit(False)) | over_text.isNotNull()) & parsable
               & batter.isNotNull() & (batter != "") & bowler.isNotNull() & (bowler != ""))
    return rows.where(is_ball).select(
        "id", (F.col("pos") + 1).alias("item"), "source_id", "innings",
        over_num.alias("over_number"), ball_num.alias("ball_number"),
        batter.alias("batsman_name"), bowler.alias("bowler_name"),
        F.coalesce(F.when(is_obj, runs_obj["batsman"]).otherwise(runs_int), F.lit(0)).alias("batsman_runs"),
        F.coalesce(F.when(is_obj, runs_obj["extras"]).otherwise(F.lit(0)), F.lit(0)).alias("extra_runs"),
        F.coalesce(F.when(is_obj, runs_obj["total"]).otherwise(runs_int), F.lit(0)).alias("total_runs"),
        F.coalesce(c["isWicket"], F.lit(False)).alias("is_wicket"),
        c["dismissalType"]["value"].alias("wicket_type"),
        c["dismissedBatsman"]["longName"].alias("dismissed_name"),
        F.lit(None).cast("string").alias("extras_type"),
        over_phase(over_num).alias("match_phase"), *keep)


# ---------------------------------------------------------------- player profiles

PROFILE_SCHEMA = ("player struct<longName:string, name:string, shortName:string, battingStyle:string, "
                  "bowlingStyle:string, playingRole:string, country:string, dateOfBirth:string>, "
                  "groups array<map<string,string>>, stats array<map<string,string>>")

# The league's three-letter abbreviation as it appears in stats-group titles.
LEAGUE_TITLE = "ipl"


def api_player_profiles(landed: DataFrame) -> DataFrame:
    """Profile fields, a mapped role and the first T20-league stats group (unparsable payloads give no row)."""
    p = payloads(landed, "api", "profile").where(F.json_object_keys("payload").isNotNull())
    doc = F.from_json("payload", PROFILE_SCHEMA)
    pl = doc["player"]
    country = pl["country"]
    country_obj = F.from_json(country, "name string")
    nationality = F.when(F.ltrim(country).startswith("{"), country_obj["name"]).otherwise(country)
    groups = F.coalesce(doc["groups"], doc["stats"])
    wanted = F.filter(groups, lambda g: F.coalesce(F.lower(g["title"]).contains(LEAGUE_TITLE), F.lit(False))
                      | F.coalesce(F.lower(g["type"]).contains("t20"), F.lit(False)))
    return p.select(
        "id", "ref_id", F.coalesce(pl["longName"], pl["name"]).alias("full_name"),
        pl["shortName"].alias("short_name"), pl["battingStyle"].alias("batting_style"),
        pl["playingRole"].alias("playing_role"), classify_role(pl["playingRole"]).alias("role"),
        nationality.alias("nationality"), pl["dateOfBirth"].alias("date_of_birth"),
        F.get(wanted, 0).alias("stats"))


# ---------------------------------------------------------------- lineups and squads

_PLAYER = "id:string, objectId:string, longName:string, name:string, shortName:string, playingRole:string, " \
          "country:struct<name:string>, isSubstitute:boolean"
_ENTRY = f"array<struct<player:struct<{_PLAYER}>, {_PLAYER}>>"
_SIDE = (f"array<struct<team:struct<longName:string, name:string>, captain:struct<id:string>, "
         f"wicketKeeper:struct<id:string>, players:{_ENTRY}>>")
LINEUP_SCHEMA = f"content struct<matchPlayers:{_SIDE}, squads:{_SIDE}>, matchPlayers {_SIDE}, squads {_SIDE}"


def _entry_player(e: Column, field: str) -> Column:
    return F.when(e["player"].isNotNull(), e["player"][field]).otherwise(e[field])


def api_lineups(landed: DataFrame) -> DataFrame:
    """Players of API lineups with position and captain, keeper and substitute flags."""
    p = payloads(landed, "api", "lineup")
    doc = F.from_json("payload", LINEUP_SCHEMA)
    sides = F.coalesce(doc["content"]["matchPlayers"], doc["content"]["squads"], doc["matchPlayers"],
                       doc["squads"])
    teams = p.select("id", "ref_id", F.posexplode(sides).alias("tpos", "t"))
    players = teams.select("*", F.posexplode("t.players").alias("ppos", "e"))
    e = F.col("e")
    pid = F.coalesce(_entry_player(e, "id"), _entry_player(e, "objectId"))
    return players.select(
        "id", "ref_id", (F.col("tpos") + 1).alias("team_position"), F.col("t.team.longName").alias("team_name"),
        (F.col("ppos") + 1).alias("position"), pid.alias("player_source_id"),
        F.coalesce(_entry_player(e, "longName"), _entry_player(e, "name")).alias("player_name"),
        F.coalesce(pid == F.col("t.captain.id"), F.lit(False)).alias("is_captain"),
        F.coalesce(pid == F.col("t.wicketKeeper.id"), F.lit(False)).alias("is_wicketkeeper"),
        F.coalesce(e["isSubstitute"], e["player"]["isSubstitute"], F.lit(False)).alias("is_substitute"))


def api_squads(landed: DataFrame) -> DataFrame:
    """Every team's squad players from API squad payloads."""
    p = payloads(landed, "api", "squad")
    doc = F.from_json("payload", f"squads {_SIDE}")
    teams = p.select("id", F.col("ref_id").try_cast("int").alias("season"),
                     F.posexplode(doc["squads"]).alias("tpos", "t"))
    players = teams.select("*", F.posexplode("t.players").alias("ppos", "e"))
    e = F.col("e")
    return players.select(
        "id", "season", (F.col("tpos") + 1).alias("team_position"), (F.col("ppos") + 1).alias("position"),
        F.coalesce(F.col("t.team.longName"), F.col("t.team.name")).alias("team_name"),
        F.coalesce(_entry_player(e, "id"), _entry_player(e, "objectId")).alias("player_source_id"),
        F.coalesce(_entry_player(e, "longName"), _entry_player(e, "name")).alias("full_name"),
        _entry_player(e, "shortName").alias("short_name"), _entry_player(e, "playingRole").alias("playing_role"),
        _entry_player(e, "country")["name"].alias("nationality"))


# ---------------------------------------------------------------- jobs

def jsonp_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return jsonp_schedule(Tables(spark, base_dir).landed_payloads)


def api_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_schedule(Tables(spark, base_dir).landed_payloads)


def api_scorecards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batter lines; the bowler lines are written beside them as the second output."""
    landed = Tables(spark, base_dir).landed_payloads
    save(api_scorecard_bowlers(landed), f"{run_folder(spark, 'api_scorecards')}/bowler_lines")
    return api_scorecards(landed)


def commentary_deliveries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return commentary_deliveries(Tables(spark, base_dir).landed_payloads)


def api_player_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_player_profiles(Tables(spark, base_dir).landed_payloads)


def api_lineups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_lineups(Tables(spark, base_dir).landed_payloads)


def api_squads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_squads(Tables(spark, base_dir).landed_payloads)


# ---------------------------------------------------------------- reference SQL

def _positions(json_expr: str, path: str) -> str:
    """SQL for the 0-based positions of the JSON array at ``path`` (none when absent)."""
    return f"unnest(range(CAST(coalesce(json_array_length({json_expr}, '{path}'), 0) AS BIGINT)))"


API_SQUADS_SQL = f"""
WITH p AS (SELECT id, TRY_CAST(ref_id AS INTEGER) AS season, payload AS j FROM landed_payloads
           WHERE source = 'api' AND kind = 'squad' AND json_valid(payload)),
t AS (SELECT id, season, j, {_positions('j', '$.squads')} AS ti FROM p),
tt AS (SELECT id, season, ti, json_extract(j, '$.squads[' || ti || ']') AS t FROM t),
pl AS (SELECT id, season, ti, t, {_positions('t', '$.players')} AS pi FROM tt),
e AS (SELECT id, season, ti, pi, t, json_extract(t, '$.players[' || pi || ']') AS e FROM pl),
q AS (SELECT *, CASE WHEN json_type(e, '$.player') = 'OBJECT' THEN json_extract(e, '$.player') ELSE e END AS p FROM e)
SELECT id, season, CAST(ti + 1 AS INTEGER) AS team_position, CAST(pi + 1 AS INTEGER) AS position,
       coalesce(json_extract_string(t, '$.team.longName'), json_extract_string(t, '$.team.name')) AS team_name,
       coalesce(json_extract_string(p, '$.id'), json_extract_string(p, '$.objectId')) AS player_source_id,
       coalesce(json_extract_string(p, '$.longName'), json_extract_string(p, '$.name')) AS full_name,
       json_extract_string(p, '$.shortName') AS short_name, json_extract_string(p, '$.playingRole') AS playing_role,
       json_extract_string(p, '$.country.name') AS nationality
FROM q
"""

API_LINEUPS_SQL = f"""
WITH p AS (SELECT id, ref_id,
                  CASE WHEN json_type(payload, '$.content') = 'OBJECT' THEN json_extract(payload, '$.content')
                       ELSE payload END AS o
           FROM landed_payloads WHERE source = 'api' AND kind = 'lineup' AND json_valid(payload)),
s AS (SELECT id, ref_id, CASE WHEN json_type(o, '$.matchPlayers') = 'ARRAY' THEN json_extract(o, '$.matchPlayers')
                              ELSE json_extract(o, '$.squads') END AS sides FROM p),
t AS (SELECT id, ref_id, sides, {_positions('sides', '$')} AS ti FROM s),
tt AS (SELECT id, ref_id, ti, json_extract(sides, '$[' || ti || ']') AS t FROM t),
pl AS (SELECT id, ref_id, ti, t, {_positions('t', '$.players')} AS pi FROM tt),
e AS (SELECT *, json_extract(t, '$.players[' || pi || ']') AS e FROM pl),
q AS (SELECT *, CASE WHEN json_type(e, '$.player') = 'OBJECT' THEN json_extract(e, '$.player') ELSE e END AS p FROM e),
r AS (SELECT *, coalesce(json_extract_string(p, '$.id'), json_extract_string(p, '$.objectId')) AS pid FROM q)
SELECT id, ref_id, CAST(ti + 1 AS INTEGER) AS team_position, json_extract_string(t, '$.team.longName') AS team_name,
       CAST(pi + 1 AS INTEGER) AS position, pid AS player_source_id,
       coalesce(json_extract_string(p, '$.longName'), json_extract_string(p, '$.name')) AS player_name,
       coalesce(pid = json_extract_string(t, '$.captain.id'), false) AS is_captain,
       coalesce(pid = json_extract_string(t, '$.wicketKeeper.id'), false) AS is_wicketkeeper,
       coalesce(CAST(json_extract(e, '$.isSubstitute') AS BOOLEAN),
                CAST(json_extract(e, '$.player.isSubstitute') AS BOOLEAN), false) AS is_substitute
FROM r
"""

def _api_innings_sql(where: str) -> str:
    """CTEs p..ij: one row per (payload, innings list position) of API scorecards matching ``where``."""
    return f"""p AS (SELECT id, ref_id,
                  CASE WHEN list_contains(json_keys(payload), 'content') THEN json_extract(payload, '$.content')
                       ELSE payload END AS o
           FROM landed_payloads
           WHERE {where} AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
q AS (SELECT id, ref_id, CASE WHEN json_type(o, '$.scorecard.innings') = 'ARRAY' THEN json_extract(o, '$.scorecard.innings')
                              WHEN json_type(o, '$.innings') = 'ARRAY' THEN json_extract(o, '$.innings') END AS inns
      FROM p),
i AS (SELECT id, ref_id, inns, {_positions('inns', '$')} AS ii FROM q),
ij AS (SELECT id, ref_id, ii, json_extract(inns, '$[' || ii || ']') AS inn FROM i)"""


API_SCORECARDS_SQL = f"""
WITH {_api_innings_sql("source = 'api' AND kind = 'scorecard'")},
b AS (SELECT *, {_positions('inn', '$.inningBatsmen')} AS bi FROM ij),
bb AS (SELECT *, json_extract(inn, '$.inningBatsmen[' || bi || ']') AS bt FROM b)
SELECT id, ref_id, CAST(ii + 1 AS INTEGER) AS innings_position, CAST(bi + 1 AS INTEGER) AS line,
       CAST(json_extract(inn, '$.inningsNumber') AS INTEGER) AS innings_number,
       json_extract_string(inn, '$.team.longName') AS team,
       CAST(json_extract(inn, '$.runs') AS INTEGER) AS innings_runs,
       CAST(json_extract(inn, '$.wickets') AS INTEGER) AS innings_wickets,
       CAST(json_extract(inn, '$.overs') AS DOUBLE) AS innings_overs,
       json_extract_string(bt, '$.player.longName') AS batter, CAST(json_extract(bt, '$.runs') AS INTEGER) AS runs,
       CAST(json_extract(bt, '$.balls') AS INTEGER) AS balls, CAST(json_extract(bt, '$.fours') AS INTEGER) AS fours,
       CAST(json_extract(bt, '$.sixes') AS INTEGER) AS sixes,
       CAST(json_extract(bt, '$.strikeRate') AS DOUBLE) AS strike_rate,
       json_extract_string(bt, '$.dismissalText.long') AS dismissal
FROM bb
"""

# Reported innings runs of the newest API scorecard per reference, mapped to matches.
REPORTED_TOTALS_SQL = f"""
WITH latest AS (SELECT arg_max(id, (coalesce(scraped_at, TIMESTAMP '0001-01-01 00:00:00'), id)) AS id
                FROM landed_payloads WHERE source = 'api' AND kind = 'scorecard' GROUP BY ref_id),
{_api_innings_sql("source = 'api' AND kind = 'scorecard' AND id IN (SELECT id FROM latest)")},
ms AS (SELECT source_id AS ref_id, min(match_id) AS match_id FROM match_sources WHERE source = 'api'
       GROUP BY source_id)
SELECT ms.match_id, CAST(json_extract(inn, '$.inningsNumber') AS INTEGER) AS innings_number,
       CAST(json_extract(inn, '$.runs') AS INTEGER) AS runs
FROM ij JOIN ms ON ms.ref_id = ij.ref_id
"""


def _name_sql(item: str, *keys: str) -> str:
    """A player written as a string or as an object with longName / name, under the first present key."""
    key = "CASE " + " ".join(f"WHEN json_type({item}, '$.{k}') NOT IN ('NULL') THEN '$.{k}'" for k in keys) + " END"
    return (f"(CASE WHEN json_type({item}, {key}) = 'OBJECT' THEN coalesce(json_extract_string({item}, {key} || "
            f"'.longName'), json_extract_string({item}, {key} || '.name')) "
            f"ELSE json_extract_string({item}, {key}) END)")


COMMENTARY_DELIVERIES_SQL = f"""
WITH p AS (SELECT id, ref_id, payload AS j FROM landed_payloads
           WHERE source = 'api' AND kind = 'commentary' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
l AS (SELECT id, ref_id,
             CASE WHEN json_type(j, '$.content.comments') = 'ARRAY' THEN json_extract(j, '$.content.comments')
                  WHEN json_type(j, '$.content.commentList') = 'ARRAY' THEN json_extract(j, '$.content.commentList')
                  WHEN json_type(j, '$.comments') = 'ARRAY' THEN json_extract(j, '$.comments')
                  WHEN json_type(j, '$.commentList') = 'ARRAY' THEN json_extract(j, '$.commentList') END AS items
      FROM p),
i AS (SELECT id, ref_id, items, {_positions('items', '$')} AS pos FROM l),
c AS (SELECT id, ref_id, pos, json_extract(items, '$[' || pos || ']') AS c FROM i),
f AS (SELECT id, ref_id, pos, c,
             coalesce(json_extract_string(c, '$.over'), json_extract_string(c, '$.overNumber')) AS over_text,
             {_name_sql('c', 'batsman', 'batsmanStriker')} AS batsman_name, {_name_sql('c', 'bowler')} AS bowler_name,
             json_type(c, '$.runs') = 'OBJECT' AS runs_obj, TRY_CAST(json_extract_string(c, '$.runs') AS INTEGER) AS runs_int
      FROM c),
g AS (SELECT *, string_split(over_text, '.') AS parts FROM f),
h AS (SELECT *, TRY_CAST(parts[1] AS INTEGER) AS over_number,
             CASE WHEN len(parts) > 1 THEN TRY_CAST(parts[2] AS INTEGER) ELSE 1 END AS ball_number FROM g)
SELECT id, CAST(pos + 1 AS INTEGER) AS item, split_part(ref_id, ':', 1) AS source_id,
       TRY_CAST(split_part(ref_id, ':', 2) AS INTEGER) AS innings, over_number, ball_number, batsman_name, bowler_name,
       coalesce(CASE WHEN runs_obj THEN CAST(json_extract(c, '$.runs.batsman') AS INTEGER) ELSE runs_int END, 0)
           AS batsman_runs,
       coalesce(CASE WHEN runs_obj THEN CAST(json_extract(c, '$.runs.extras') AS INTEGER) ELSE 0 END, 0) AS extra_runs,
       coalesce(CASE WHEN runs_obj THEN CAST(json_extract(c, '$.runs.total') AS INTEGER) ELSE runs_int END, 0)
           AS total_runs,
       coalesce(CAST(json_extract(c, '$.isWicket') AS BOOLEAN), false) AS is_wicket,
       json_extract_string(c, '$.dismissalType.value') AS wicket_type,
       json_extract_string(c, '$.dismissedBatsman.longName') AS dismissed_name,
       CAST(NULL AS VARCHAR) AS extras_type,
       CASE WHEN over_number <= 5 THEN 'powerplay' WHEN over_number <= 14 THEN 'middle'
            WHEN over_number IS NOT NULL THEN 'death' END AS match_phase
FROM h
WHERE (coalesce(CAST(json_extract(c, '$.isBall') AS BOOLEAN), false) OR over_text IS NOT NULL)
  AND over_number IS NOT NULL AND ball_number IS NOT NULL AND len(parts) <= 2
  AND batsman_name IS NOT NULL AND batsman_name <> '' AND bowler_name IS NOT NULL AND bowler_name <> ''
"""

JSONP_SCHEDULE_SQL = f"""
WITH p AS (SELECT id, TRY_CAST(ref_id AS INTEGER) AS season,
                  regexp_extract(payload, '(?s)^[^(]*\\((.*)\\)[^)]*$', 1) AS body
           FROM landed_payloads WHERE source = 'feed' AND kind = 'schedule'),
v AS (SELECT id, season, body FROM p WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
i AS (SELECT id, season, body, {_positions('body', '$.Matchsummary')} AS pos FROM v),
m AS (SELECT id, season, json_extract(body, '$.Matchsummary[' || pos || ']') AS m FROM i),
c AS (SELECT *, coalesce(json_extract_string(m, '$.Comments'), '') AS comments FROM m),
r AS (SELECT *, regexp_matches(comments, '(?i)(.+?)\\s+Won by\\s+(\\d+)\\s+(Run|Wicket)') AS hit FROM c)
SELECT id, season, coalesce(CAST(json_extract(m, '$.RowNo') AS INTEGER), 0) AS match_number,
       coalesce(json_extract_string(m, '$.MatchDate'), '') AS match_date,
       coalesce(json_extract_string(m, '$.GroundName'), '') AS venue_name,
       coalesce(json_extract_string(m, '$.FirstBattingTeamName'), json_extract_string(m, '$.HomeTeamName'), '')
           AS team_a,
       coalesce(json_extract_string(m, '$.SecondBattingTeamName'), json_extract_string(m, '$.AwayTeamName'), '')
           AS team_b,
       CASE WHEN hit THEN regexp_replace(regexp_extract(comments, '(?i)(.+?)\\s+Won by\\s+(\\d+)\\s+(Run|Wicket)', 1),
                                         '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') END AS winner,
       CASE WHEN hit THEN TRY_CAST(regexp_extract(comments, '(?i)(.+?)\\s+Won by\\s+(\\d+)\\s+(Run|Wicket)', 2)
                                   AS INTEGER) END AS win_margin,
       CASE WHEN hit THEN CASE WHEN lower(regexp_extract(comments,
                                          '(?i)(.+?)\\s+Won by\\s+(\\d+)\\s+(Run|Wicket)', 3)) LIKE '%run%'
                               THEN 'runs' ELSE 'wickets' END END AS win_type,
       CASE WHEN comments LIKE '%Abandoned%' OR comments LIKE '%No Result%' THEN 'abandoned'
            WHEN json_extract_string(m, '$.MatchStatus') = 'Post' THEN 'complete' ELSE 'upcoming' END AS match_status,
       'league' AS match_type
FROM r
"""

def _first_nonempty(j: str, *paths: str) -> str:
    return "CASE " + " ".join(f"WHEN json_array_length({j}, '{p}') > 0 THEN json_extract({j}, '{p}')"
                              for p in paths) + " END"


def _first_object(j: str, *paths: str) -> str:
    return "CASE " + " ".join(f"WHEN json_type({j}, '{p}') = 'OBJECT' THEN json_extract({j}, '{p}')"
                              for p in paths) + " END"


API_SCHEDULE_SQL = f"""
WITH p AS (SELECT id, TRY_CAST(ref_id AS INTEGER) AS season, payload AS j FROM landed_payloads
           WHERE source = 'api' AND kind = 'schedule' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
l AS (SELECT id, season, {_first_nonempty('j', '$.content.matches', '$.content.matchEvents', '$.matches')} AS lst
      FROM p),
i AS (SELECT id, season, lst, {_positions('lst', '$')} AS pos FROM l),
e AS (SELECT id, season, pos, json_extract(lst, '$[' || pos || ']') AS e FROM i),
m AS (SELECT id, season, pos, CASE WHEN json_type(e, '$.match') = 'OBJECT' THEN json_extract(e, '$.match') ELSE e END
             AS m FROM e),
f AS (SELECT id, season, pos, m,
             json_extract(m, '$.teams[0].team') AS t0, json_extract(m, '$.teams[1].team') AS t1,
             {_first_object('m', '$.ground', '$.venue')} AS g, {_first_object('m', '$.tpiResult', '$.toss')} AS toss,
             upper(coalesce(json_extract_string(m, '$.state'), json_extract_string(m, '$.status'),
                            json_extract_string(m, '$.statusText'), '')) AS st
      FROM m),
s AS (SELECT *, CASE WHEN st IN ('FINISHED', 'COMPLETE', 'RESULT', 'POST') THEN 'complete'
                     WHEN st IN ('LIVE', 'RUNNING', 'IN_PROGRESS') THEN 'live'
                     WHEN st IN ('ABANDONED', 'NO_RESULT') THEN 'abandoned' ELSE 'upcoming' END AS match_status,
             lower(json_extract_string(toss, '$.decision')) AS dec, json_extract_string(m, '$.winnerTeamId') AS wid
      FROM f)
SELECT id, CAST(pos + 1 AS INTEGER) AS position, season,
       coalesce(json_extract_string(m, '$.objectId'), json_extract_string(m, '$.id'), json_extract_string(m, '$.slug'),
                '') AS source_id,
       coalesce(CAST(json_extract(m, '$.matchNumber') AS INTEGER), CAST(pos + 1 AS INTEGER)) AS match_number,
       coalesce(json_extract_string(m, '$.startDate'), json_extract_string(m, '$.startTime'), '') AS match_date,
       coalesce(json_extract_string(t0, '$.longName'), json_extract_string(t0, '$.name'), '') AS team_a,
       coalesce(json_extract_string(t1, '$.longName'), json_extract_string(t1, '$.name'), '') AS team_b,
       coalesce(json_extract_string(g, '$.longName'), json_extract_string(g, '$.name'),
                json_extract_string(g, '$.smallName'), 'Unknown') AS venue_name,
       coalesce(json_extract_string(toss, '$.team.longName'), json_extract_string(toss, '$.team.name')) AS toss_winner,
       CASE WHEN dec IS NULL OR dec = '' THEN NULL WHEN dec IN ('bat', 'field') THEN dec
            WHEN dec LIKE '%bat%' THEN 'bat' ELSE 'field' END AS toss_decision,
       CASE WHEN match_status = 'complete' THEN coalesce(
            CASE WHEN json_extract_string(t1, '$.id') = wid
                 THEN coalesce(json_extract_string(t1, '$.longName'), json_extract_string(t1, '$.name')) END,
            CASE WHEN json_extract_string(t0, '$.id') = wid
                 THEN coalesce(json_extract_string(t0, '$.longName'), json_extract_string(t0, '$.name')) END) END
           AS winner,
       CASE WHEN match_status = 'complete' THEN CAST(json_extract(m, '$.winnerMargin') AS INTEGER) END AS win_margin,
       match_status, coalesce(CAST(json_extract(m, '$.isDLApplied') AS BOOLEAN), false) AS dl_applied
FROM s
"""

API_PLAYER_PROFILES_SQL = f"""
WITH p AS (SELECT id, ref_id, payload AS j FROM landed_payloads
           WHERE source = 'api' AND kind = 'profile' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
g AS (SELECT *, CASE WHEN json_type(j, '$.groups') = 'ARRAY' THEN json_extract(j, '$.groups')
                     WHEN json_type(j, '$.stats') = 'ARRAY' THEN json_extract(j, '$.stats') END AS groups,
             json_extract_string(j, '$.player.playingRole') AS playing_role FROM p)
SELECT id, ref_id,
       coalesce(json_extract_string(j, '$.player.longName'), json_extract_string(j, '$.player.name')) AS full_name,
       json_extract_string(j, '$.player.shortName') AS short_name,
       json_extract_string(j, '$.player.battingStyle') AS batting_style, playing_role,
       CASE WHEN lower(playing_role) LIKE '%wicket%' AND lower(playing_role) LIKE '%bat%' THEN 'wicketkeeper_batsman'
            WHEN lower(playing_role) LIKE '%wicket%' THEN 'wicketkeeper' WHEN lower(playing_role) LIKE '%all%'
            THEN 'all_rounder' WHEN lower(playing_role) LIKE '%bat%' THEN 'batsman'
            WHEN lower(playing_role) LIKE '%bowl%' THEN 'bowler' END AS role,
       CASE WHEN json_type(j, '$.player.country') = 'OBJECT' THEN json_extract_string(j, '$.player.country.name')
            ELSE json_extract_string(j, '$.player.country') END AS nationality,
       json_extract_string(j, '$.player.dateOfBirth') AS date_of_birth,
       list_filter(CAST(groups AS MAP(VARCHAR, VARCHAR)[]),
                   lambda m: coalesce(contains(lower(m['title']), '{LEAGUE_TITLE}'), false)
                             OR coalesce(contains(lower(m['type']), 't20'), false))[1] AS stats
FROM g
"""
