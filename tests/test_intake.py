"""Damaged or unusual input: each document or row ends up somewhere, and no job stops."""

import datetime as dt
import json
import zipfile

from pyspark.sql import functions as F

from crease.functions import html
from crease.operators.identity import MERGE_FIELDS, merge_match_sources, select_source
from crease.operators.normalize import STAT_COUNTS, normalize_player_stats, parse_match_date
from crease.sources import export
from crease.sources.tables import SCHEMAS

LANDED = "id long, file_name string, content string, landed_at timestamp"


def _document(date):
    return json.dumps({"info": {"dates": [date], "teams": ["A", "B"]}, "innings": []})


def test_deep_and_unclosed_html():
    root = html.parse("<div>" * 5000 + "x" + "<p>a" * 5000)
    assert root.text().startswith("xaaa") and len(root.select(lambda n: n.tag == "p")) == 5000
    items = html.parse("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>").select(lambda n: n.tag == "li")
    assert [i.text() for i in items] == ["a", "bc", "c", "d"]


def test_unpaired_fallback_row_stays_as_it_is(spark):
    types = {"win_margin": "int", "match_date": "string"}
    schema = "season int, match_number int, " + ", ".join(f"{c} {types.get(c, 'string')}" for c in MERGE_FIELDS)
    row = [0 if c == "win_margin" else "" for c in MERGE_FIELDS]
    merged = merge_match_sources(spark.createDataFrame([], schema), spark.createDataFrame([(2015, 1, *row)], schema))
    assert [list(r)[2:] for r in merged.collect()] == [row]


def test_oversized_count_rejects_the_profile(spark, sf0001):
    from crease.sources.feeds import api_player_profiles
    from crease.sources.tables import Tables
    profiles = api_player_profiles(Tables(spark, sf0001).landed_payloads)
    key = next(iter(STAT_COUNTS))
    oversized = profiles.where("stats IS NOT NULL").withColumn("stats", F.col("stats").withField(key, F.lit("99999999999"))) \
        if dict(profiles.dtypes)["stats"].startswith("struct") else \
        profiles.where("stats IS NOT NULL").withColumn("stats", F.map_concat(
            F.map_filter("stats", lambda k, v: k != key), F.create_map(F.lit(key), F.lit("99999999999"))))
    lines, rejects = normalize_player_stats(oversized)
    assert lines.count() == 0 and rejects.count() == oversized.count() > 0


def test_exports_read_back_exactly(spark, tmp_path):
    """All names here are made up for the test."""
    odd = [" A ", "line\nbreak", 'quo"te, comma', "back\\slash\\", "", None, "é", "\tTab", '"', "#x"]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in export.EXPORT_TABLES}
    tables["teams"] = spark.createDataFrame([(str(i), text, text, None, i) for i, text in enumerate(odd)], SCHEMAS["teams"])
    played = [("m1", 2020, dt.datetime(2020, 1, 2, 3, 4, 5, 678901)), ("m2", 2021, dt.datetime(2021, 1, 2))]
    columns = [field.name for field in tables["fixtures"].schema]
    tables["fixtures"] = spark.createDataFrame(
        [tuple({"match_id": m, "season": s, "match_date": d}.get(c) for c in columns) for m, s, d in played], SCHEMAS["fixtures"])
    for fmt in export.FORMATS:
        report = {r["table_name"]: r["rows_written"] for r in export.export_tables(tables, f"{tmp_path}/{fmt}", fmt, season=2020).collect()}
        assert report == {"fixtures": 1, "players": 0, "teams": len(odd), "venues": 0, "playing_xi": 0}
        for name, want in (("teams", tables["teams"]), ("fixtures", tables["fixtures"].where("season = 2020"))):
            assert sorted(export.read_export(spark, f"{tmp_path}/{fmt}", name, fmt).collect(), key=repr) == sorted(want.collect(), key=repr), fmt


def test_a_season_takes_its_newest_snapshot_with_matches(spark):
    """Schedule rows are made up for the test."""
    parsed = spark.createDataFrame(
        [(1, 2020, "feed", 1, "old"), (2, 2020, "feed", 1, "new"), (2, 2020, "feed", 1, "new"), (5, 2020, "web", 2, "web"), (6, 2021, "api", 7, "api")],
        "id long, season int, source string, match_number int, team_a string").selectExpr(
        "*", "'x' AS team_b", "'upcoming' AS match_status", "timestamp_seconds(id) AS scraped_at")
    # The newest feed snapshot of 2020 has no match that could be read, and 2022 has none at all.
    landed = spark.createDataFrame([(i, "feed", "schedule", s) for i, s in ((1, "2020"), (2, "2020"), (3, "2020"), (9, "2022"), (6, "2021"))],
                                   "id long, source string, kind string, ref_id string").selectExpr("*", "timestamp_seconds(id) AS scraped_at")
    rows, errors = select_source(parsed, landed)
    assert sorted((r["season"], r["source"], r["match_number"], r["team_a"]) for r in rows.collect()) == [(2020, "feed", 1, "new"), (2021, "api", 7, "api")]
    assert [r["season"] for r in errors.collect()] == [2022]


def test_match_dates_with_fractions_and_offsets(spark):
    want = {"2024-03-22T14:00:00.000+05:30": "2024-03-22 08:30:00", "2024-03-22T14:00:00.25": "2024-03-22 14:00:00.25",
            "2024-03-22T14:00:00Z": "2024-03-22 14:00:00", "2024-03-22T14:00:00.123456Z": "2024-03-22 14:00:00.123456",
            "2024-3-2T4:05:06+0530": "2024-03-01 22:35:06", "2024-03-22T14:00:00": "2024-03-22 14:00:00", "2024-03-22 14:00:00": "2024-03-22 14:00:00",
            "2024-03-22": "2024-03-22 00:00:00", "22 Mar 2024": "2024-03-22 00:00:00", "March 22, 2024": "2024-03-22 00:00:00", "soon": None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", parse_match_date(F.col("t")).cast("string").alias("at"))
    assert {r["t"]: r["at"] for r in rows.collect()} == want
