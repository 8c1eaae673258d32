"""Merges: idempotent reruns and hand-made cases.

Names, ids and records below are made up for these tests.
"""

import datetime as dt



from crease.operators import identity as ident
from crease.plans import backfill
from crease.plans.store import run_folder
from crease.sources.tables import Tables


def _rows(df, *order):
    return sorted(tuple(r) for r in df.select(*order).collect()) if order else sorted(map(tuple, df.collect()))


def test_backfill_twice_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    state = {n: getattr(t, n) for n in backfill.STATE_TABLES}
    folder = run_folder(spark, "test_backfill")
    first = backfill.historical_backfill(state, t.match_archive, ident.empty_crosswalk(spark), f"{folder}/a")
    log1 = {r.season: r for r in first["run_log"].collect()}
    assert sum(r.inserted for r in log1.values()) > 0 and sum(r.balls_inserted for r in log1.values()) > 0
    state2 = {"fixtures": first["fixtures"], "match_sources": first["match_sources"], "players": first["players"],
              "player_aliases": first["player_aliases"], "teams": first["teams"], "venues": first["venues"],
              "deliveries": t.deliveries.unionByName(first["deliveries_appended"])}
    second = backfill.historical_backfill(state2, t.match_archive, first["player_sources"], f"{folder}/b")
    log2 = {r.season: r for r in second["run_log"].collect()}
    assert set(log2) == set(log1)
    for s, r in log2.items():
        assert r.inserted == 0 and r.balls_inserted == 0 and r.updated == log1[s].inserted + log1[s].updated
    cols = [c for c in first["fixtures"].columns]
    assert _rows(second["fixtures"], *cols) == _rows(first["fixtures"], *cols)
    assert _rows(second["players"], "player_id", "full_name") == _rows(first["players"], "player_id", "full_name")
    assert second["deliveries_appended"].count() == 0
    assert second["match_sources"].count() == first["match_sources"].count()
    # every landed row is loaded or set aside with a reason
    assert first["rejects"].where("reason IS NULL").count() == 0


def test_upsert_players_cases(spark):
    players = spark.createDataFrame([("p1", "Ann Lee"), ("p2", "Bo Ray"), ("p3", "Bo Ray")],
                                    "player_id string, full_name string")
    aliases = spark.createDataFrame([], "alias_id string, player_id string, alias_name string, source string")
    cw = spark.createDataFrame([("p1", "archive", "a1"), ("p2", "archive", "old")],
                               "player_id string, source string, source_id string")
    incoming = spark.createDataFrame([
        ("Ann L", "a1", "1.json"), ("Ann Lee", "a1", "2.json"),   # known id, earliest name differs -> alias
        ("Bo Ray", "b1", "1.json"),                               # namesakes -> smallest id
        ("Cy New", "c1", "3.json"), ("Cy New", "c2", "4.json"),   # two ids, one new player
        ("Bo Ray", "old", "5.json"),                              # id and name agree (p2) -> matched by id
        ("Ann Lee", "x9", "6.json")], "full_name string, source_id string, file_name string")
    out = ident.upsert_players(players, cw, aliases, incoming)
    res = {r.source_id: (r.player_id, r.action) for r in out["result"].collect()}
    assert res["a1"] == ("p1", "matched_by_id") and res["b1"] == ("p2", "matched_by_name")
    assert res["c1"][0] == res["c2"][0] and res["c1"][1] == "inserted"
    assert res["old"] == ("p2", "matched_by_id") and res["x9"] == ("p1", "matched_by_name")
    assert [(r.player_id, r.alias_name) for r in out["aliases"].collect()] == [("p1", "Ann L")]
    assert out["players"].count() == 4
    again = ident.upsert_players(out["players"], out["crosswalk"], out["aliases"], incoming)
    assert {r.source_id: r.action for r in again["result"].collect()} == {k: "matched_by_id" for k in res}
    assert again["players"].count() == 4 and again["aliases"].count() == 1


def test_conflicting_record_is_rejected(spark):
    players = spark.createDataFrame([("p1", "Ann Lee"), ("p2", "Bo Ray")], "player_id string, full_name string")
    aliases = spark.createDataFrame([], "alias_id string, player_id string, alias_name string, source string")
    cw = spark.createDataFrame([("p1", "archive", "a1")], "player_id string, source string, source_id string")
    incoming = spark.createDataFrame([("Bo Ray", "a1", "1.json")], "full_name string, source_id string, file_name string")
    out = ident.upsert_players(players, cw, aliases, incoming)
    assert out["rejects"].count() == 1 and out["result"].where("action != 'unchanged'").count() == 0


def test_upsert_matches_cases(spark):
    fx_schema = ("match_id string, source string, season int, match_number int, match_date timestamp, venue_id string, "
                 "team_a_id string, team_b_id string, toss_winner_id string, toss_decision string, winner_id string, "
                 "win_margin int, win_type string, player_of_match_id string, dl_applied boolean, match_type string, "
                 "match_status string")
    d = dt.datetime(2020, 4, 1)
    fixtures = spark.createDataFrame([("m1", "api", 2020, 5, d, "v1", "t1", "t2", None, None, None, None, None, None,
                                       False, "league", "upcoming")], fx_schema)
    ms = spark.createDataFrame([], "match_id string, source string, source_id string")
    rec = ("source_id string, file_name string, defaulted array<string>, season int, match_number int, "
           "match_date timestamp, venue_id string, team_a_id string, team_b_id string, toss_winner_id string, "
           "toss_decision string, winner_id string, win_margin int, win_type string, match_type string, "
           "match_status string")
    incoming = spark.createDataFrame([
        ("s1", "1.json", ["match_date"], 2020, 5, dt.datetime(2000, 1, 1), "v1", "t1", "t2", "t1", "bat", "t1", 10,
         "runs", "league", "complete"),
        ("s2", "2.json", [], 2021, 3, d, "v2", "t3", "t4", None, None, None, None, None, "league", "upcoming"),
        ("s3", "3.json", [], 2021, 3, d, "v2", "t3", "t4", "t3", "field", "t4", 2, "wickets", "league", "complete"),
    ], rec)
    out = ident.upsert_matches(fixtures, ms, incoming)
    res = {r.source_id: r for r in out["result"].collect()}
    assert res["s1"].match_id == "m1" and res["s1"].action == "matched_by_number"
    assert "match_date" not in res["s1"].changed_fields and "winner_id" in res["s1"].changed_fields
    assert res["s2"].action == "inserted" and res["s3"].action == "matched_by_number"
    assert res["s2"].match_id == res["s3"].match_id
    assert res["s2"].changed_fields == res["s3"].changed_fields == []  # the run itself inserted this match
    fx = {r.match_id: r for r in out["fixtures"].collect()}
    assert fx["m1"].match_date == d and fx["m1"].winner_id == "t1" and fx["m1"].match_status == "complete"
    assert fx[res["s3"].match_id].winner_id == "t4" and len(fx) == 2
    again = ident.upsert_matches(out["fixtures"], out["match_sources"], incoming)
    assert {r.action for r in again["result"].collect()} == {"matched_by_id"}
    assert all(not r.changed_fields for r in again["result"].collect())


def test_append_deliveries_first_copy_wins(spark):
    cols = "delivery_id string, match_id string, innings int, over_number int, ball_number int"
    stored = spark.createDataFrame([("d1", "m", 1, 0, 1)], cols)
    batch = spark.createDataFrame([("d3", "m", 1, 0, 2), ("d2", "m", 1, 0, 2), ("d4", "m", 1, 0, 1),
                                   ("d5", None, 1, 0, 3)], cols)
    out = ident.append_deliveries(stored, batch)
    assert [r.delivery_id for r in out["inserted"].collect()] == ["d2"]
    assert out["inserted_count"].first().inserted == 1 and out["rejects"].count() == 1
    twice = ident.append_deliveries(out["deliveries"], batch)
    assert twice["inserted"].count() == 0


def test_append_deliveries_keeps_one_ball_of_a_key_with_nulls(spark):
    cols = "delivery_id string, match_id string, innings int, over_number int, ball_number int, total_runs int"
    stored = spark.createDataFrame([("d1", "m", None, 0, 1, 1)], cols)
    batch = spark.createDataFrame([("d3", "m", None, 0, 1, 4), ("d2", "m", None, 0, 1, 6), ("d4", "m", 1, 0, None, None)], cols)
    out = ident.append_deliveries(stored, batch)["inserted"]
    assert out.columns == stored.columns
    assert sorted(map(tuple, out.collect())) == [("d2", "m", None, 0, 1, 6), ("d4", "m", 1, 0, None, None)]


def test_merge_sources_falsy_fill(spark):
    cols = ("season int, match_number int, match_date string, venue_name string, team_a string, team_b string, "
            "winner string, win_margin int, win_type string, match_status string")
    p = spark.createDataFrame([(2020, 1, "", "Oval", "A", "B", None, 0, None, "complete"),
                               (2020, 2, "d", "", "C", "D", None, None, None, "upcoming")], cols)
    f = spark.createDataFrame([(2020, 1, "2020-04-01", "Park", "X", "Y", "A", 5, "runs", "upcoming"),
                               (2020, 3, "e", "V", "E", "F", None, None, None, "upcoming")], cols)
    got = {r.match_number: r for r in ident.merge_match_sources(p, f).collect()}
    assert (got[1].match_date, got[1].venue_name, got[1].team_a, got[1].winner, got[1].win_margin) == \
        ("2020-04-01", "Oval", "A", "A", 5)
    assert got[2].venue_name == "" and got[3].team_a == "E" and len(got) == 3


def test_dimensions_seed_is_idempotent(spark):
    teams = spark.createDataFrame([("t1", "AK", "Alpha Kings", None, 2008)],
                                  "team_id string, team_code string, team_name string, home_venue_id string, "
                                  "founded_year int")
    venues = spark.createDataFrame([("v1", "Oval", "Town", "India", None, None)],
                                   "venue_id string, venue_name string, city string, country string, capacity int, "
                                   "pitch_type string")
    nt = spark.createDataFrame([("AK", "Other Name", None, "Park"), ("BL", "Beta Lions", 2010, "Oval")],
                               "team_code string, team_name string, founded_year int, home_venue_name string")
    nv = spark.createDataFrame([("Park", "City2")], "venue_name string, city string")
    once = ident.upsert_dimensions(teams, venues, nt, nv, "seed")
    twice = ident.upsert_dimensions(once["teams"], once["venues"], nt, nv, "seed")
    assert _rows(once["teams"]) == _rows(twice["teams"]) and once["venues"].count() == 2
    t = {r.team_code: r for r in once["teams"].collect()}
    assert t["AK"].team_name == "Alpha Kings" and t["AK"].home_venue_id is not None and t["BL"].home_venue_id == "v1"
    up = {r.team_code: r for r in ident.upsert_dimensions(teams, venues, nt, nv, "upsert")["teams"].collect()}
    assert up["AK"].team_name == "Other Name" and up["AK"].founded_year is None


def test_player_stats_merge(spark):
    stored = spark.createDataFrame([("p1", 2024, 5, 5, 100, 1, 20.0, 120.0)],
                                   "player_id string, season int, matches int, innings int, runs int, wickets int, "
                                   "batting_average double, batting_strike_rate double")
    t0 = dt.datetime(2024, 1, 1)
    inc = spark.createDataFrame([
        ("p1", 2024, 7, None, 150, 2, None, 130.0, t0, 1), ("p1", 2024, 9, None, 200, 2, None, 131.0,
                                                            t0 + dt.timedelta(days=1), 2),
        (None, 2024, 1, 1, 1, 1, None, None, t0, 3)],
        "player_id string, season int, matches int, innings int, runs int, wickets int, batting_average double, "
        "batting_strike_rate double, scraped_at timestamp, id long")
    out = ident.upsert_player_stats(stored, inc)
    r = out["lines"].first()
    assert (r.matches, r.innings, r.runs, r.batting_average, r.batting_strike_rate) == (9, 5, 200, 20.0, 131.0)
    assert out["rejects"].count() == 1
    assert _rows(ident.upsert_player_stats(out["lines"], inc)["lines"]) == _rows(out["lines"])



def test_refresh_writes_the_six_aggregates_identically(spark, sf001):
    from crease.operators import batting as bat
    from crease.plans import refresh
    t = Tables(spark, sf001)
    target = run_folder(spark, "test_refresh")
    first = {r.name: r.row_count for r in refresh.refresh_aggregates(
        spark, refresh.aggregate_frames(t, f"{target}/_r1"), target).collect()}
    career = _rows(spark.read.parquet(f"{target}/batting_career"))
    again = {r.name: r.row_count for r in refresh.refresh_aggregates(
        spark, refresh.aggregate_frames(t, f"{target}/_r2"), target).collect()}
    assert first == again and set(first) == set(refresh.AGGREGATES)
    assert _rows(spark.read.parquet(f"{target}/batting_career")) == career == _rows(
        bat.batting_career(t.deliveries, t.players))
    assert {r.name: r.exists for r in refresh.view_status(spark, target).collect()} == \
        {n: True for n in refresh.AGGREGATES}


def test_upsert_matches_many_copies_of_one_match(spark):
    """Hundreds of records of one stored match and one new match: per field, the last supplied value wins."""
    import random
    rng = random.Random(7)
    fx_schema = ("match_id string, source string, season int, match_number int, match_date timestamp, venue_id string, "
                 "team_a_id string, team_b_id string, toss_winner_id string, toss_decision string, winner_id string, "
                 "win_margin int, win_type string, player_of_match_id string, dl_applied boolean, match_type string, "
                 "match_status string")
    d = dt.datetime(2020, 4, 1)
    stored = ("m1", "api", 2020, 5, d, "v1", "t1", "t2", None, None, None, None, None, None, False, "league",
              "upcoming")
    fixtures = spark.createDataFrame([stored], fx_schema)
    ms = spark.createDataFrame([], "match_id string, source string, source_id string")
    rec = ("source_id string, file_name string, defaulted array<string>, season int, match_number int, "
           "match_date timestamp, venue_id string, team_a_id string, team_b_id string, toss_winner_id string, "
           "toss_decision string, winner_id string, win_margin int, win_type string, match_type string, "
           "match_status string")
    fields = ident.MATCH_FIELDS
    rows = []
    for i in range(400):
        number = 5 if i % 3 else 9  # two thirds hit the stored match (2020, 5), the rest create (2020, 9)
        vals = {"season": 2020, "match_number": number,
                "match_date": rng.choice([None, d, dt.datetime(2020, 4, 2)]),
                "venue_id": rng.choice([None, "v1", "v2"]), "team_a_id": "t1", "team_b_id": "t2",
                "toss_winner_id": rng.choice([None, "t1", "t2"]), "toss_decision": rng.choice([None, "bat", "field"]),
                "winner_id": rng.choice([None, "t1", "t2"]), "win_margin": rng.choice([None, 1, 2, 30]),
                "win_type": rng.choice([None, "runs", "wickets"]), "match_type": "league",
                "match_status": rng.choice([None, "complete", "upcoming"])}
        defaulted = rng.sample(["match_date", "venue_id", "win_margin"], rng.randint(0, 2)) if i % 5 == 0 else None
        rows.append((f"s{i:03d}", f"{rng.randint(0, 40):02d}.json", defaulted, *[vals[c] for c in fields]))
    incoming = spark.createDataFrame(rows, rec)
    out = ident.upsert_matches(fixtures, ms, incoming)
    res = {r.source_id: r for r in out["result"].collect()}
    fx = {r.match_id: r for r in out["fixtures"].collect()}

    # Plain reading of the rule, one record at a time in file order.
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    new_owner = next(r[0] for r in ordered if r[4] == 9)
    assert {res[r[0]].match_id for r in rows if r[4] == 5} == {"m1"}
    assert len({res[r[0]].match_id for r in rows if r[4] == 9}) == 1
    assert [s for s, r in res.items() if r.action == "inserted"] == [new_owner]
    before = {"m1": dict(zip(fields, stored[2:13] + stored[15:17])), "new": {c: None for c in fields}}
    for key, number in (("m1", 5), ("new", 9)):
        final, writer = dict(before[key]), {}
        for r in (x for x in ordered if x[4] == number):
            for c, v in zip(fields, r[3:]):
                if v is not None and c not in (r[2] or []):
                    final[c], writer[c] = v, r[0]
        mid = "m1" if key == "m1" else res[new_owner].match_id
        assert {c: getattr(fx[mid], c) for c in fields} == final
        for r in (x for x in ordered if x[4] == number):
            expect = sorted(c for c in fields if key != "new" and writer.get(c) == r[0] and final[c] != before[key][c])
            assert list(res[r[0]].changed_fields) == expect
