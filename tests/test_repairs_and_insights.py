"""Repaired balls, merged players, venue factors and scouting verdicts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import repair
from crease.sources.tables import SCHEMAS, Tables


def rows(spark, table, *values):
    """Rows of a league table, made up for the test; columns that are not named are NULL."""
    schema = spark.createDataFrame([], SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)


def test_every_ball_is_repaired_or_set_aside(spark, sf001):
    t = Tables(spark, sf001)
    aside = repair.unusable_balls(t.deliveries, t.fixtures)
    places = t.deliveries.join(aside, "delivery_id", "left_anti").select(*repair.BALL_KEY).distinct()
    fixed = repair.repair_deliveries(t.deliveries, t.fixtures)
    assert fixed.count() == places.count()
    assert repair.repair_deliveries(fixed.drop("repaired"), t.fixtures).where(F.array_contains("repaired", "total_runs")).count() == 0


def test_gaps_are_filled_from_neighbouring_balls(spark):
    match = rows(spark, "fixtures", {"match_id": "m", "team_a_id": "A", "team_b_id": "B", "toss_winner_id": "B", "toss_decision": "field"})
    ball = lambda n, **more: {"delivery_id": f"d{n}", "match_id": "m", "innings": 1, "over_number": 0, "ball_number": n} | more
    balls = rows(spark, "deliveries", ball(1, batsman_id="x", non_striker_id="y", bowler_id="b"), ball(2, non_striker_id="x"),
                 ball(3, non_striker_id="z", is_wicket=True, wicket_type="run_out"), ball(4, batsman_id="q", non_striker_id="z"),
                 ball(5, match_id="other"), ball(6, over_number=20))
    got = {r["ball_number"]: r for r in repair.repair_deliveries(balls, match).collect()}
    assert [got[n]["batsman_id"] for n in (1, 2, 3, 4)] == ["x", "y", None, "q"]
    assert {(r["bowler_id"], r["batting_team_id"], r["bowling_team_id"]) for r in got.values()} == {("b", "A", "B")}
    assert got[3]["wicket_type"] == "run out" and "wicket_type" in got[3]["repaired"]
    assert {r["delivery_id"]: r["reason"] for r in repair.unusable_balls(balls, match).collect()} == {
        "d5": "unknown match", "d6": "over out of range"}


def test_merged_players(spark):
    born = dt.date(1990, 1, 2)
    players = rows(spark, "players", {"player_id": "1", "full_name": "A. Ode"}, {"player_id": "2", "full_name": "a ode jr", "date_of_birth": born},
                   {"player_id": "3", "full_name": "."}, {"player_id": "4", "full_name": None}, {"player_id": "5", "full_name": "."})
    kept = repair.duplicate_players(players)
    assert {tuple(r) for r in kept.collect()} == {("1", "1"), ("2", "1"), ("3", "3"), ("4", "4"), ("5", "5")}
    left = repair.merged_players(players, kept)
    assert {r["player_id"]: (r["full_name"], r["date_of_birth"]) for r in left.collect()}["1"] == ("A. Ode", born)
    assert repair.duplicate_players(left).where("player_id <> kept_id").count() == 0
    merged = kept.where("player_id <> kept_id")
    aliases = repair.merged_aliases(rows(spark, "player_aliases", {"alias_id": "a", "player_id": "2", "alias_name": "Ody"}), players, merged)
    assert {(r["player_id"], r["alias_name"]) for r in aliases.collect()} == {("1", "Ody"), ("1", "a ode jr")}
    balls = rows(spark, "deliveries", {"delivery_id": "d", "batsman_id": "2", "player_dismissed_id": "2", "bowler_id": "3"})
    assert {r["player_id"]: r["rewritten"] for r in repair.rewritten_balls(balls, kept).collect()}["2"] == 1
    assert repair.with_kept_ids(balls, merged, repair.PLAYER_COLUMNS).first()["player_dismissed_id"] == "1"
