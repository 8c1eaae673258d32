"""Partnerships, season lines and availability of players."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from crease.operators import availability, batting, partnerships, player_lines
from crease.sources.tables import SCHEMAS, Tables


def test_partnerships_ignore_repeated_balls(spark, sf0001):
    balls = Tables(spark, sf0001).deliveries
    once = sorted(partnerships.partnerships(balls).collect(), key=str)
    assert sorted(partnerships.partnerships(balls.union(balls)).collect(), key=str) == once


def test_season_lines_agree_with_batting(spark, sf001):
    t = Tables(spark, sf001)
    lines = player_lines.player_season_lines(t.deliveries, t.fixtures, t.players).where("innings > 0")
    got = {(r[0], r[1]): r[2] for r in lines.groupBy("player_id", "season").agg(F.sum("runs")).collect()}
    want = {(r[0], r[1]): r[2] or 0 for r in batting.batting_season(t.deliveries, t.fixtures, t.players)
            .select("player_id", "season", "total_runs").collect()}
    assert got == want


def test_names_stand_as_whole_words(spark):
    """Players and articles made up for the test."""
    players = spark.createDataFrame([("p1", "Ann  Ode"), ("p2", "Bo O'Lee"), ("p3", "ann ode"), ("p4", "Cy (jr)"), ("p5", " "), ("p6", "Di")],
                                    "player_id string, full_name string")
    aliases = spark.createDataFrame([("p2", "Ann Ode"), ("p4", "Cyclone"), ("p9", "Nobody"), ("p6", "-"), ("p2", None)],
                                    "player_id string, alias_name string")
    names = availability.player_names(players, aliases)
    articles = spark.createDataFrame([
        ("a", "ANN\n ode hurt", "Nobody - said"), ("b", "Ann", "Ode"), ("c", None, "xbo o'lee, bo o'lees; cyclone2"),
        ("d", "x", "See Bo O'Lee."), ("e", "Cy (jr)", None), ("f", "Cy jr", "Divan, di"), ("g", None, None)],
        "url string, title string, text string")
    assert {tuple(r) for r in availability.named_players(articles, names).collect()} == {
        ("a", "p1"), ("d", "p2"), ("e", "p4"), ("f", "p6")}


def test_availability_of_no_news(spark, sf0001):
    t = Tables(spark, sf0001)
    assert availability.player_availability(spark.createDataFrame([], SCHEMAS["news_pages"]), t.players, t.player_aliases).count() == 0
