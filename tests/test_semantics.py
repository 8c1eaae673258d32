"""Hand-worked cases and properties of the statistics.

The players, match and balls below are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.functions.metrics import phase, ratio
from crease.operators import batting, bowling, teams, venues

BALL_COLS = ("delivery_id string, match_id string, innings int, over_number int, ball_number int, "
             "batting_team_id string, bowling_team_id string, batsman_id string, non_striker_id string, "
             "bowler_id string, batsman_runs int, extra_runs int, total_runs int, extras_type string, "
             "is_wicket boolean, wicket_type string, player_dismissed_id string, fielder_id string, "
             "match_phase string, source string")


def _ball(i, striker, br, er, extras=None, wicket=None, out=None, over=0, innings=1, bowler="Z", match="m1"):
    return (f"d{match}{innings}{over}{i}", match, innings, over, i, "T1", "T2", striker, "B", bowler, br, er, br + er,
            extras, wicket is not None, wicket, out, None, None, "test")


@pytest.fixture(scope="module")
def innings(spark):
    rows = [_ball(1, "A", 4, 0), _ball(2, "A", 0, 1, "wide"), _ball(3, "A", 6, 1, "noball"),
            _ball(4, "A", 0, 2, "bye"), _ball(5, "A", 0, 0, wicket="run out", out="B"),
            _ball(6, "A", 0, 0, wicket="bowled", out="A"), _ball(7, "C", 1, 0)]
    balls = spark.createDataFrame(rows, BALL_COLS)
    players = spark.createDataFrame([(p, f"Player {p}") for p in "ABCZ"], "player_id string, full_name string")
    fixtures = spark.createDataFrame(
        [("m1", 2020, 1, dt.datetime(2020, 4, 1), "v1", "T1", "T2", "T1", "bat", "T1", "complete", "runs")],
        "match_id string, season int, match_number int, match_date timestamp, venue_id string, team_a_id string, "
        "team_b_id string, toss_winner_id string, toss_decision string, winner_id string, match_status string, "
        "win_type string")
    return balls, players, fixtures


def test_batting_worked_example(innings):
    balls, players, fixtures = innings
    car = {r.player_id: r for r in batting.batting_career(balls, players).collect()}
    a, c = car["A"], car["C"]
    assert (a.total_runs, a.balls_faced, a.dot_balls, a.dismissals) == (10, 4, 3, 1)
    assert (a.strike_rate, a.boundary_percentage, a.batting_average, a.runs_per_dismissal) == (250.0, 50.0, None, 10.0)
    assert (c.total_runs, c.not_outs, c.batting_average) == (1, 1, 1.0)
    assert "B" not in car
    vs = {(r.batsman_id, r.bowler_id): r for r in batting.batter_vs_bowler(balls).collect()}
    assert vs[("A", "Z")].dots == 2
    form = {r.batsman_id: r for r in batting.batting_form(balls, fixtures).collect()}
    assert form["A"].form_index == 62.5


def test_bowling_worked_example(innings):
    balls, players, _ = innings
    z = bowling.bowling_career(balls, players).where("player_id = 'Z'").first()
    assert (z.legal_balls, z.overs_bowled, z.runs_conceded, z.wickets, z.dot_balls) == (5, 0.8, 15, 1, 2)
    assert (z.economy_rate, z.bowling_average, z.bowling_strike_rate, z.dot_ball_percentage) == (18.0, 15.0, 5.0, 40.0)


def test_phase_edges(spark):
    df = spark.createDataFrame([(o,) for o in (5, 6, 14, 15, 19, 20, -1)], "over_number int")
    assert [r[0] for r in df.select(phase()).collect()] == ["powerplay", "middle", "middle", "death", "death",
                                                            "super_over", "super_over"]


def test_half_up_rates(spark):
    df = spark.createDataFrame([(49, 48), (201, 200), (2675, 1000), (0, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n") * 6, "d", 2)).collect()]
    assert got == [6.13, 6.03, 16.05, None, 2.0]
    assert [r[0] for r in df.select(ratio("n", "d", 2)).collect()][2] == 2.68


def test_ties_at_the_cut(spark):
    players = spark.createDataFrame([(f"p{i}", f"P {i}") for i in range(30)], "player_id string, full_name string")
    rows = [_ball(1, f"p{i}", 4 if i < 28 else 6, 0, match=f"m{i}") for i in range(30)]
    balls = spark.createDataFrame(rows, BALL_COLS)
    lead = batting.batting_leaders(batting.batting_career(balls, players), None).orderBy("rank").collect()
    assert len(lead) == 25 and [r.player_id for r in lead[:2]] == ["p28", "p29"]
    assert [r.player_id for r in lead[2:5]] == ["p0", "p1", "p10"]


def test_seasons_and_phases_sum_to_career(spark, sf001):
    d = spark.read.parquet(f"{sf001}/deliveries.parquet")
    f = spark.read.parquet(f"{sf001}/fixtures.parquet")
    p = spark.read.parquet(f"{sf001}/players.parquet")
    known = d.join(f.select("match_id"), "match_id", "left_semi")
    car = {r.player_id: r.total_runs for r in batting.batting_career(known, p).collect()}
    seas = batting.batting_season(d, f, p).groupBy("player_id").agg(F.sum("total_runs").alias("r")).collect()
    assert {r.player_id: r.r for r in seas} == car
    ph = batting.batting_by_phase(d, f).groupBy("batsman_id").agg(F.sum("runs").alias("r")).collect()
    all_known = {r.batsman_id: r.r for r in ph}
    assert all(all_known[k] == v for k, v in car.items())
    bcar = {r.player_id: r.wickets for r in bowling.bowling_career(known, p).collect()}
    bseas = bowling.bowling_season(d, f, p).groupBy("player_id").agg(F.sum("wickets").alias("w")).collect()
    assert {r.player_id: r.w for r in bseas} == bcar


def test_wins_equal_losses(spark, sf001):
    f = spark.read.parquet(f"{sf001}/fixtures.parquet")
    t = spark.read.parquet(f"{sf001}/teams.parquet")
    decided = f.where("match_status = 'complete' AND winner_id IS NOT NULL AND team_a_id != team_b_id "
                      "AND winner_id IN (team_a_id, team_b_id)")
    tot = teams.team_season(decided, t).agg(F.sum("wins"), F.sum("losses")).first()
    assert tot[0] == tot[1]
    h2h = teams.head_to_head(f, spark.read.parquet(f"{sf001}/venues.parquet"))
    agg = h2h.agg(F.sum("team_wins"), F.sum("opponent_wins")).first()
    assert agg[0] == agg[1]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    d = spark.read.parquet(f"{sf001}/deliveries.parquet")
    f = spark.read.parquet(f"{sf001}/fixtures.parquet")
    v = spark.read.parquet(f"{sf001}/venues.parquet")
    p = spark.read.parquet(f"{sf001}/players.parquet")
    base = sorted(map(tuple, venues.venue_profile(d, f, v).collect()))
    form = sorted(map(tuple, batting.batting_form(d, f).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        d2 = d.repartition(7)
        assert sorted(map(tuple, venues.venue_profile(d2, f, v).collect())) == base
        assert sorted(map(tuple, batting.batting_form(d2, f).collect())) == form
        assert batting.batting_career(d2, p).count() == batting.batting_career(d, p).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_number_rows_equals_row_number(spark):
    from pyspark.sql import Window

    from crease.functions.numbering import number_rows
    df = spark.range(0, 5000).select(F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("g"), ((F.col("id") * 7919) % 500).alias("v"),
                                     "id").withColumn("b", F.when(F.col("v") > 9, F.floor(F.col("v") / 10))).repartition(6)
    buckets, order = [F.col("b").desc_nulls_last()], [F.col("v").desc(), F.col("id").asc()]
    for group in (["g"], []):
        window = Window.partitionBy(*group)
        expect = df.withColumn("r", F.row_number().over(window.orderBy(*order))).withColumn("n", F.count("*").over(window))
        got = number_rows(df, group, ["b"], buckets, order, "r", "n")
        assert sorted(got.select("id", "r", "n").collect()) == sorted(expect.select("id", "r", "n").collect())


def test_partnerships_are_the_same_when_innings_are_split(spark, monkeypatch):
    """Made-up balls with copies, missing players and innings, and wickets in the middle and at the end of overs."""
    from crease.functions import numbering
    from crease.operators.partnerships import partnerships
    n = F.col("id")
    balls = spark.range(0, 960).select(
        F.format_string("d%04d", n).alias("delivery_id"), F.when(n % 97 > 0, F.concat(F.lit("m"), n % 2)).alias("match_id"),
        F.when(n % 3 > 0, n % 3).cast("int").alias("innings"), F.floor(n / 48).cast("int").alias("over_number"),
        (F.floor(n / 6) % 8 + 1).cast("int").alias("ball_number"), F.when(n % 5 > 0, F.concat(F.lit("p"), F.floor(n / 100))).alias("batsman_id"),
        F.concat(F.lit("p"), F.floor(n / 70)).alias("non_striker_id"), F.when(n % 11 > 0, n % 7).cast("int").alias("total_runs"),
        F.when(n % 13 == 0, "wide").alias("extras_type"), F.when(n % 4 > 0, (F.floor(n / 6) % 21).isin(7, 12)).alias("is_wicket"),
        F.lit("bowled").alias("wicket_type"), F.lit("p1").alias("player_dismissed_id"))
    balls = balls.union(balls.where("delivery_id LIKE '%0'"))
    whole = sorted(map(str, partnerships(balls).collect()))
    monkeypatch.setattr(numbering, "LARGE_GROUP", 100)
    assert numbering.split_large_groups(balls, ["match_id", "innings"], ["over_number"]).where("_part IS NOT NULL").count() > 0
    assert sorted(map(str, partnerships(balls).collect())) == whole and len(whole) > 12
