"""Repairs of stored tables: faulty balls, and players stored more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.ids import stable_id
from crease.functions.metrics import is_true, phase
from crease.functions.numbering import first_rows
from crease.functions.similarity import normalize_name
from crease.functions.sqltext import PHASE, b

BALL_KEY = ["match_id", "innings", "over_number", "ball_number"]
REPAIRED = ["batting_team_id", "bowling_team_id", "batsman_id", "bowler_id", "total_runs", "wicket_type", "match_phase"]
#: Columns of a ball that name a player.
PLAYER_COLUMNS = ["batsman_id", "non_striker_id", "bowler_id", "player_dismissed_id", "fielder_id"]


def unusable_balls(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Balls that no repair can place, with the ``reason``."""
    known = fixtures.select("match_id", F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "unknown match").when(~F.col("over_number").between(0, 19), "over out of range")
    return deliveries.join(known, "match_id", "left").withColumn("reason", reason).drop("known").where("reason IS NOT NULL")


def _other_batter(ball: str) -> Column:
    """Who faces, if this ball's non-striker also batted at the neighbouring ball ``ball``."""
    batter, partner = F.col(f"{ball}.batsman_id"), F.col(f"{ball}.non_striker_id")
    return F.when(F.col("non_striker_id") == batter, partner).when(F.col("non_striker_id") == partner, batter)


def repair_deliveries(deliveries: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row per ball of a known match, with gaps filled and derived fields corrected; ``repaired`` names the changed columns.

    Gaps are filled from stored values only, never from filled ones.  The balls are shuffled once, by match,
    and sorted once: first copies, neighbours, the over's bowlers and the toss all use that order.  Copies are
    dropped first, so the windows hold the places of one innings, however often its balls were stored.
    """
    toss = fixtures.select("match_id", "team_a_id", "team_b_id", "toss_winner_id", "toss_decision")
    usable = deliveries.where(F.col("over_number").between(0, 19) & F.col("match_id").isNotNull())
    balls = first_rows(usable.repartition("match_id"), BALL_KEY, "delivery_id")
    order = Window.partitionBy("match_id", "innings").orderBy("over_number", "ball_number")
    over = Window.partitionBy("match_id", "innings", "over_number")
    facts = F.struct("batsman_id", "non_striker_id", is_true("is_wicket").alias("wicket"))
    balls = balls.withColumns({"earlier": F.lag(facts).over(order), "later": F.lead(facts).over(order),
                               "low": F.min("bowler_id").over(over), "high": F.max("bowler_id").over(over)}).join(toss, "match_id")
    loser = F.when(F.col("toss_winner_id") == F.col("team_a_id"), F.col("team_b_id")).when(
        F.col("toss_winner_id") == F.col("team_b_id"), F.col("team_a_id"))
    winner = F.when(F.col("toss_winner_id").isin(F.col("team_a_id"), F.col("team_b_id")), F.col("toss_winner_id"))
    first = F.when(F.col("toss_decision") == "bat", winner).when(F.col("toss_decision") == "field", loser)
    second = F.when(F.col("toss_decision") == "bat", loser).when(F.col("toss_decision") == "field", winner)
    bats_first, bats_second = F.col("innings").isin(1, 4), F.col("innings").isin(2, 3)
    no_teams = F.col("batting_team_id").isNull() & F.col("bowling_team_id").isNull()
    new = {
        "batting_team_id": F.when(no_teams, F.when(bats_first, first).when(bats_second, second)).otherwise(F.col("batting_team_id")),
        "bowling_team_id": F.when(no_teams, F.when(bats_first, second).when(bats_second, first)).otherwise(F.col("bowling_team_id")),
        "batsman_id": F.coalesce("batsman_id", F.when(~F.col("earlier.wicket"), _other_batter("earlier")),
                                 F.when(~is_true("is_wicket"), _other_batter("later"))),
        "bowler_id": F.coalesce("bowler_id", F.when(F.col("low") == F.col("high"), F.col("low"))),
        "total_runs": F.coalesce(F.col("batsman_runs") + F.col("extra_runs"), F.col("total_runs")),
        "wicket_type": F.translate("wicket_type", "_", " "),
        "match_phase": phase(),
    }
    changed = F.array_sort(F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(v), F.lit(c)) for c, v in new.items()])))
    return balls.select(*[new[c].alias(c) if c in new else F.col(c) for c in deliveries.columns], changed.alias("repaired"))


def duplicate_players(players: DataFrame) -> DataFrame:
    """``player_id`` and ``kept_id``, the smallest id of the same person, for every player.

    Players of one name are the same person if they were born on the same day.  Those without a date
    join the others only where the name has no second date.  A player without a name is like no other.
    """
    named = players.select("player_id", F.col("date_of_birth").alias("born"), normalize_name(F.col("full_name")).alias("name"))
    dates = named.where("name <> ''").groupBy("name").agg((F.min("born").eqNullSafe(F.max("born"))).alias("one_date"))
    person = F.when(F.col("one_date"), F.struct("name", F.lit("").alias("which"))).when(
        F.col("one_date").isNotNull() & F.col("born").isNotNull(), F.struct("name", F.col("born").cast("string").alias("which"))
    ).otherwise(F.struct(F.lit("").alias("name"), F.col("player_id").alias("which")))
    people = named.join(dates, "name", "left").select("player_id", person.alias("person"))
    return people.join(people.groupBy("person").agg(F.min("player_id").alias("kept_id")), "person").select("player_id", "kept_id")


def merged_players(players: DataFrame, kept: DataFrame) -> DataFrame:
    """``players`` without duplicates; what the kept one lacks comes from the merged one with the smallest id that has it."""
    rows = players.join(kept, "player_id")
    fields = [c for c in players.columns if c != "player_id"]
    return rows.groupBy("kept_id").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("player_id"))).alias(c) for c in fields]).select(
        F.col("kept_id").alias("player_id"), *fields)


def with_kept_ids(table: DataFrame, merged: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with the ids of merged players in ``columns`` replaced by the ids that were kept."""
    names = table.columns
    for column in columns:
        ids = merged.select(F.col("player_id").alias(column), F.col("kept_id").alias("_kept"))
        table = table.join(ids, column, "left").withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    return table.select(*names)


def merged_aliases(aliases: DataFrame, players: DataFrame, merged: DataFrame) -> DataFrame:
    """Aliases under the kept ids, with each other spelling that a merged player was stored under."""
    moved = with_kept_ids(aliases, merged, ["player_id"])
    kept_names = players.select(F.col("player_id").alias("kept_id"), F.col("full_name").alias("kept_name"))
    spelled = (players.select("player_id", F.col("full_name").alias("alias_name")).join(merged, "player_id").join(kept_names, "kept_id")
               .where("alias_name <> kept_name").select(F.col("kept_id").alias("player_id"), "alias_name").distinct()
               .join(moved.select("player_id", "alias_name"), ["player_id", "alias_name"], "left_anti"))
    return moved.unionByName(spelled.select(stable_id("alias", "player_id", "alias_name").alias("alias_id"), "player_id", "alias_name",
                                            F.lit("merge").alias("source")))


def rewritten_balls(deliveries: DataFrame, kept: DataFrame) -> DataFrame:
    """``kept`` with the number of ball rows that name each merged player, and so change; 0 for kept players."""
    named = deliveries.select(F.explode(F.array_distinct(F.array(*PLAYER_COLUMNS))).alias("player_id"))
    counts = named.groupBy("player_id").agg(F.count("*").alias("n"))
    return kept.join(counts, "player_id", "left").select("player_id", "kept_id", F.when(
        F.col("player_id") != F.col("kept_id"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rewritten"))


# ---------------------------------------------------------------- reference SQL

REPAIR_DELIVERIES_SQL = f"""
WITH balls AS (
    SELECT d.*, f.toss_decision, f.toss_winner_id AS w, CASE f.toss_winner_id WHEN f.team_a_id THEN f.team_b_id WHEN f.team_b_id THEN f.team_a_id END AS l
    FROM deliveries d JOIN fixtures f USING (match_id) WHERE over_number BETWEEN 0 AND 19
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_number, ball_number ORDER BY delivery_id) = 1),
near AS (
    SELECT *, lag(batsman_id) OVER o AS pb, lag(non_striker_id) OVER o AS pn, lag(coalesce(is_wicket, false)) OVER o AS pw,
           lead(batsman_id) OVER o AS nb, lead(non_striker_id) OVER o AS nn
    FROM balls WINDOW o AS (PARTITION BY match_id, innings ORDER BY over_number, ball_number)),
bowlers AS (
    SELECT match_id, innings, over_number, min(bowler_id) AS only_bowler FROM balls GROUP BY ALL HAVING count(DISTINCT bowler_id) = 1),
new AS (
    SELECT n.*, batting_team_id IS NULL AND bowling_team_id IS NULL AS no_teams,
           CASE WHEN (toss_decision = 'bat') = (innings IN (1, 4)) THEN w ELSE l END AS bat,
           CASE WHEN (toss_decision = 'bat') = (innings IN (1, 4)) THEN l ELSE w END AS bowl,
           coalesce(batsman_id, CASE WHEN NOT pw AND non_striker_id = pb THEN pn WHEN NOT pw AND non_striker_id = pn THEN pb END,
                    CASE WHEN coalesce(is_wicket, false) THEN NULL WHEN non_striker_id = nb THEN nn WHEN non_striker_id = nn THEN nb END) AS batter,
           coalesce(bowler_id, only_bowler) AS bowler, coalesce(batsman_runs + extra_runs, total_runs) AS total,
           replace(wicket_type, '_', ' ') AS kind, {PHASE} AS part,
           toss_decision IN ('bat', 'field') AND innings BETWEEN 1 AND 4 AND w IS NOT NULL AS tossed
    FROM near n LEFT JOIN bowlers USING (match_id, innings, over_number)),
filled AS (
    SELECT *, CASE WHEN no_teams AND tossed THEN bat ELSE batting_team_id END AS bat_id,
           CASE WHEN no_teams AND tossed THEN bowl ELSE bowling_team_id END AS bowl_id FROM new)
SELECT delivery_id, match_id, innings, over_number, ball_number, bat_id AS batting_team_id, bowl_id AS bowling_team_id,
       batter AS batsman_id, bowler AS bowler_id, total AS total_runs, kind AS wicket_type, part AS match_phase,
       list_filter([CASE WHEN batter IS DISTINCT FROM batsman_id THEN 'batsman_id' END,
                    CASE WHEN bat_id IS DISTINCT FROM batting_team_id THEN 'batting_team_id' END,
                    CASE WHEN bowler IS DISTINCT FROM bowler_id THEN 'bowler_id' END,
                    CASE WHEN bowl_id IS DISTINCT FROM bowling_team_id THEN 'bowling_team_id' END,
                    CASE WHEN part IS DISTINCT FROM match_phase THEN 'match_phase' END,
                    CASE WHEN total IS DISTINCT FROM total_runs THEN 'total_runs' END,
                    CASE WHEN kind IS DISTINCT FROM wicket_type THEN 'wicket_type' END], lambda x: x IS NOT NULL) AS repaired
FROM filled
"""

DUPLICATE_PLAYERS_SQL = f"""
WITH named AS (
    SELECT player_id, date_of_birth AS born,
           list_aggregate(list_filter(string_split_regex(replace(lower(full_name), '.', ' '), '\\s+'), lambda x: x NOT IN ('', 'jr', 'sr')),
                          'string_agg', ' ') AS name
    FROM players),
kept AS (
    SELECT p.player_id, min(q.player_id) AS kept_id
    FROM named p JOIN named q ON p.player_id = q.player_id OR (p.name <> '' AND p.name = q.name AND (p.born = q.born
         OR (SELECT count(DISTINCT r.born) FROM named r WHERE r.name = p.name) <= 1))
    GROUP BY p.player_id),
uses AS (
    SELECT p.player_id, count(*) AS n
    FROM kept p JOIN deliveries d ON p.player_id IN (d.batsman_id, d.non_striker_id, d.bowler_id, d.player_dismissed_id, d.fielder_id)
    WHERE p.player_id <> p.kept_id GROUP BY p.player_id)
SELECT player_id, kept_id, {b('coalesce(n, 0)')} AS rewritten FROM kept LEFT JOIN uses USING (player_id)
"""
