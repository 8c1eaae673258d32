import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import normalize as norm
from crease.sources import feeds
from tests.oracle import assert_same

CASES = [
    (norm.number_matches_job, norm.NUMBER_MATCHES_SQL),
    (norm.normalize_deliveries_job, norm.NORMALIZE_DELIVERIES_SQL),
    (norm.normalize_players_job, norm.NORMALIZE_PLAYERS_SQL),
    (norm.normalize_venues_job, norm.NORMALIZE_VENUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_dates_and_defaults(spark):
    # made-up schedule rows for this test
    rows = [("feed", 1, 1, 2020, " alpha kings ", "BK", "Alpha Kings", "10 May 2020", "", None, None),
            ("api", 2, 2, 2020, "Gamma", "bk", None, "2020-04-07T14:00:00+05:30", "Oval", "final", "complete"),
            ("web", 3, 3, 2020, "x", "y", "", None, " Park ", None, "upcoming")]
    df = spark.createDataFrame(rows, "source string, id long, match_number int, season int, team_a string, "
                                     "team_b string, winner string, match_date string, venue_name string, "
                                     "match_type string, match_status string").withColumn("toss_winner", F.lit(None).cast("string"))
    aliases = spark.createDataFrame([("Alpha Kings", "AK"), ("AK", "AK"), ("Beta Knights", "BK"), ("BK", "BK")],
                                    "alias string, team_code string")
    got = {r.id: r for r in norm.normalize_matches(df, aliases).collect()}
    assert (got[1].team_a, got[1].team_b, got[1].winner) == ("AK", "BK", "AK")
    assert got[1].match_date == dt.datetime(2020, 5, 10) and got[1].venue_name == "Unknown"
    assert got[1].defaulted == ["match_status", "match_type", "venue_name"]
    assert got[2].match_date == dt.datetime(2020, 4, 7, 8, 30) and got[2].team_b == "BK" and got[2].defaulted == []
    assert got[3].match_date == dt.datetime(2000, 1, 1) and got[3].venue_name == "Park"
    assert got[3].winner is None and got[3].defaulted == ["match_date", "match_type"]


def test_player_stats_counts_and_rejects(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        prof = feeds.api_player_profiles(spark.read.parquet(f"{d}/landed_payloads.parquet"))
        lines, rejects = norm.normalize_player_stats(prof)
        with_stats = prof.where("stats IS NOT NULL").count()
        assert lines.count() + rejects.count() == with_stats
        assert lines.where("matches < 0 OR highest_score < 0").count() == 0
    spark_rows = [(1, {"mat": "12", "hs": "87*", "ave": "-", "sr": "140.5"}), (2, {"mat": "n/a"}), (3, None)]
    prof = spark.createDataFrame(spark_rows, "id long, stats map<string,string>")
    lines, rejects = norm.normalize_player_stats(prof)
    r = lines.collect()
    assert len(r) == 1 and r[0].matches == 12 and r[0].highest_score == 87 and r[0].highest_score_not_out
    assert r[0].batting_average is None and r[0].batting_strike_rate == 140.5 and r[0].runs == 0
    assert [x.id for x in rejects.collect()] == [2]


def test_stats_lines_and_checks_match_reference_sql(spark, sf001, odd_dir):
    from crease.operators import reported
    for d in (sf001, odd_dir):
        assert_same(norm.normalize_player_stats_job(spark, d), norm.NORMALIZE_PLAYER_STATS_SQL, d)
        assert_same(reported.check_player_stats_job(spark, d), reported.CHECK_PLAYER_STATS_SQL, d)
