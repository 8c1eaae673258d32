"""Pinned semantic decisions of the statistics and resolvers.

Every team, player and ball below is made up for these tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from crease.operators import batting, bowling, identity, news, normalize, star, teams
from tests.test_semantics import BALL_COLS, _ball

FIX = ("match_id string, season int, match_number int, match_date timestamp, venue_id string, team_a_id string, "
       "team_b_id string, toss_winner_id string, toss_decision string, winner_id string, match_status string, "
       "win_type string")
D = dt.datetime(2021, 4, 1)


def test_run_out_spelling(spark):
    balls = spark.createDataFrame([_ball(1, "A", 0, 0, wicket="run_out", out="A"),
                                   _ball(2, "A", 0, 0, wicket="run out", out="A")], BALL_COLS)
    players = spark.createDataFrame([("A", "a"), ("Z", "z")], "player_id string, full_name string")
    raw = bowling.bowling_career(balls, players).first()
    assert raw.wickets == 1
    fixed = normalize.normalize_deliveries(balls).select(*[c for c in balls.columns if c in (
        "delivery_id", "match_id", "innings", "over_number", "ball_number", "batsman_id", "bowler_id", "batsman_runs",
        "extra_runs", "total_runs", "extras_type", "is_wicket", "wicket_type")]).withColumn(
        "player_dismissed_id", F.lit("A"))
    assert bowling.bowling_career(fixed, players).first().wickets == 0


def test_dismissals_and_balls_faced(spark):
    balls = spark.createDataFrame([
        _ball(1, "A", 0, 0, wicket="run out", out="B"),        # non-striker run out: nobody's dismissal
        _ball(2, "A", 4, 1, "noball"),                          # runs count, ball not faced
        _ball(3, "A", 0, 0, wicket="retired hurt", out="A"),  # striker retiring hurt is a dismissal
    ], BALL_COLS)
    players = spark.createDataFrame([("A", "a"), ("B", "b")], "player_id string, full_name string")
    car = {r.player_id: r for r in batting.batting_career(balls, players).collect()}
    assert (car["A"].total_runs, car["A"].balls_faced, car["A"].dismissals) == (4, 2, 1)
    assert "B" not in car


def test_toss_and_ties(spark):
    fx = spark.createDataFrame([
        ("m1", 2021, 1, D, "v", "T1", "T2", "T1", "bat", "T1", "complete", "runs"),     # bat-first win
        ("m2", 2021, 2, D, "v", "T1", "T2", "T2", "bat", "T1", "complete", "wickets"),  # won, not after own toss
        ("m3", 2021, 3, D, "v", "T1", "T2", "T2", "field", None, "tied", "tie"),        # tie: a no-result
        ("m4", 2021, 4, D, "v", "T1", "T2", None, None, None, "abandoned", None),       # not played
    ], FIX)
    tm = spark.createDataFrame([("T1", "ONE", "One"), ("T2", "TWO", "Two")], "team_id string, team_code string, "
                                                                             "team_name string")
    rows = {r.team_id: r for r in teams.team_season(fx, tm).collect()}
    t1 = rows["T1"]
    assert (t1.matches_played, t1.wins, t1.losses, t1.no_results, t1.bat_first_wins) == (3, 2, 0, 1, 1)
    assert rows["T2"].losses == 2 and rows["T2"].chase_wins == 0
    seasons = star.dim_seasons(fx).first()
    assert (seasons.teams_participated, seasons.distinct_teams) == (2, 2)


def test_team_on_both_sides_counts_twice_in_participation(spark):
    fx = spark.createDataFrame([("m1", 2021, 1, D, "v", "T1", "T2", None, None, None, "upcoming", None),
                                ("m2", 2021, 2, D, "v", "T2", "T1", None, None, None, "upcoming", None)], FIX)
    s = star.dim_seasons(fx).first()
    assert (s.teams_participated, s.distinct_teams) == (4, 2)


def test_in_word_news_matches(spark):
    df = spark.createDataFrame([(1, "He misses the next game")], "id long, text string")
    e = news.injury_entities(df).first()
    assert e.teams == ["MI"] and e.status == "injured"


def test_ball_teams_resolve_through_codes(spark):
    teams_df = spark.createDataFrame([("T1", "ALK", "Alpha Kings", None, None)],
                                     "team_id string, team_code string, team_name string, home_venue_id string, "
                                     "founded_year int")
    balls = spark.createDataFrame([("s1", 1, 0, 1, " alpha kings ", "Nobody", "P A", "P B", "P C", None, None)],
                                  "source_id string, innings int, over_number int, ball_number int, "
                                  "batting_team string, bowling_team string, batter string, non_striker string, "
                                  "bowler string, player_dismissed string, fielder string")
    players = spark.createDataFrame([("p1", "P A"), ("p2", " P C ")], "player_id string, full_name string")
    aliases = spark.createDataFrame([("a1", "p2", "P B", None)], "alias_id string, player_id string, "
                                                                  "alias_name string, source string")
    ms = spark.createDataFrame([("m1", "archive", "s1")], "match_id string, source string, source_id string")
    r = identity.resolve_delivery_keys(balls, players, aliases, teams_df, ms).first()
    assert (r.batting_team_id, r.bowling_team_id, r.match_id) == ("T1", None, "m1")
    assert (r.batsman_id, r.non_striker_id, r.bowler_id) == ("p1", "p2", "p2")


def test_player_stats_rules_fire_on_planted_faults(spark):
    from crease.operators import reported
    # made-up reported lines: one clean, one with each fault
    lines = spark.createDataFrame([
        (1, 10, 2, 400, 300, 50.0, 133.33),    # clean: 400 / 8 = 50, 100 * 400 / 300 = 133.33
        (2, 10, 2, 400, 300, 52.0, 133.33),    # average off by 2
        (3, 10, 2, 400, 80, 50.0, 450.0),      # strike rate too high and inconsistent (400 runs off 80 is 500)
        (4, 10, 10, 40, 0, 4.0, None),         # innings equal not-outs, no balls: nothing to check
    ], "id long, innings int, not_outs int, runs int, balls_faced int, batting_average double, "
       "batting_strike_rate double")
    got = sorted((r.id, r.rule) for r in reported.check_player_stats(lines).collect())
    assert got == [(2, "average_mismatch"), (3, "strike_rate_high"), (3, "strike_rate_mismatch")]
