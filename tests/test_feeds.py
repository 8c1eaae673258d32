"""API and feed parsers checked against a direct Python reading of the payloads."""

import json
import re

import pandas as pd
import pytest

from crease.sources import feeds


def _rows(base, source, kind):
    lp = pd.read_parquet(f"{base}/landed_payloads.parquet")
    return lp[(lp.source == source) & (lp.kind == kind)]


def _load(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _key(rows):
    return sorted(rows, key=repr)


def _spark(df):
    return _key([tuple(r) for r in df.collect()])


def py_jsonp(base):
    out = []
    for r in _rows(base, "feed", "schedule").itertuples():
        m = re.search(r"(?s)^[^(]*\((.*)\)[^)]*$", r.payload or "")
        doc = _load(m.group(1)) if m else None
        for it in (doc or {}).get("Matchsummary") or []:
            c = it.get("Comments") or ""
            w = re.search(r"(.+?)\s+Won by\s+(\d+)\s+(Run|Wicket)", c, re.I)
            status = "complete" if it.get("MatchStatus") == "Post" else "upcoming"
            if "Abandoned" in c or "No Result" in c:
                status = "abandoned"
            out.append((r.id, int(r.ref_id), it.get("RowNo") or 0, it.get("MatchDate") or "",
                        it.get("GroundName") or "",
                        it.get("FirstBattingTeamName") or it.get("HomeTeamName") or "",
                        it.get("SecondBattingTeamName") or it.get("AwayTeamName") or "",
                        w.group(1).strip() if w else None, int(w.group(2)) if w else None,
                        ("runs" if "run" in w.group(3).lower() else "wickets") if w else None, status, "league"))
    return _key(out)


def _first(d, *keys):
    for k in keys:
        if isinstance(d, dict) and d.get(k) is not None:
            return d[k]
    return None


def py_api_schedule(base):
    out = []
    for r in _rows(base, "api", "schedule").itertuples():
        doc = _load(r.payload) or {}
        c = doc.get("content") or {}
        lst = c.get("matches") or c.get("matchEvents") or doc.get("matches") or []
        for i, e in enumerate(lst):
            m = e.get("match") if e.get("match") is not None else e
            teams = m.get("teams") or []
            tm = [(t.get("team") or {}) for t in teams]
            ground = _first(m, "ground", "venue") or {}
            status_text = (_first(m, "state", "status", "statusText") or "").upper()
            status = ("complete" if status_text in ("FINISHED", "COMPLETE", "RESULT", "POST") else
                      "live" if status_text in ("LIVE", "RUNNING", "IN_PROGRESS") else
                      "abandoned" if status_text in ("ABANDONED", "NO_RESULT") else "upcoming")
            toss = _first(m, "tpiResult", "toss") or {}
            dec = (toss.get("decision") or "").lower() or None
            if dec and dec not in ("bat", "field"):
                dec = "bat" if "bat" in dec else "field"
            winner = None
            if status == "complete":
                for t in tm:
                    if t.get("id") is not None and str(t.get("id")) == str(m.get("winnerTeamId")):
                        winner = _first(t, "longName", "name")
            sid = _first(m, "objectId", "id", "slug")
            out.append((r.id, i + 1, int(r.ref_id), str(sid) if sid is not None else "",
                        m.get("matchNumber") if m.get("matchNumber") is not None else i + 1,
                        _first(m, "startDate", "startTime") or "",
                        (_first(tm[0], "longName", "name") if tm else None) or "",
                        (_first(tm[1], "longName", "name") if len(tm) > 1 else None) or "",
                        _first(ground, "longName", "name", "smallName") or "Unknown",
                        _first(toss.get("team") or {}, "longName", "name"), dec, winner,
                        m.get("winnerMargin") if status == "complete" else None, status,
                        bool(m.get("isDLApplied") or False)))
    return _key(out)


def _obj(doc):
    return doc["content"] if isinstance(doc.get("content"), dict) else doc


def _pname(v):
    if isinstance(v, dict):
        return _first(v, "longName", "name")
    return v


def py_commentary(base):
    out = []
    for r in _rows(base, "api", "commentary").itertuples():
        doc = _load(r.payload) or {}
        o = _obj(doc)
        items = _first(o, "comments", "commentList") or []
        sid, _, inn = r.ref_id.partition(":")
        for k, c in enumerate(items):
            over = _first(c, "over", "overNumber")
            if not c.get("isBall") and over is None:
                continue
            try:
                parts = str(over).split(".")
                if len(parts) > 2:
                    continue
                ov, ball = int(parts[0]), (int(parts[1]) if len(parts) > 1 else 1)
            except ValueError:
                continue
            bat, bowl = _pname(_first(c, "batsman", "batsmanStriker")), _pname(c.get("bowler"))
            if not bat or not bowl:
                continue
            runs = c.get("runs")
            if isinstance(runs, dict):
                br, er, tr = runs.get("batsman") or 0, runs.get("extras") or 0, runs.get("total") or 0
            else:
                br, er, tr = runs or 0, 0, runs or 0
            phase = "powerplay" if ov <= 5 else "middle" if ov <= 14 else "death"
            out.append((r.id, k + 1, sid, int(inn), ov, ball, bat, bowl, br, er, tr, bool(c.get("isWicket") or False),
                        (c.get("dismissalType") or {}).get("value"), (c.get("dismissedBatsman") or {}).get("longName"),
                        None, phase))
    return _key(out)


def py_lineups(base):
    out = []
    for r in _rows(base, "api", "lineup").itertuples():
        o = _obj(_load(r.payload) or {})
        for ti, t in enumerate(_first(o, "matchPlayers", "squads") or []):
            cap, wk = (t.get("captain") or {}).get("id"), (t.get("wicketKeeper") or {}).get("id")
            for pi, e in enumerate(t.get("players") or []):
                p = e.get("player") if e.get("player") is not None else e
                pid = _first(p, "id", "objectId")
                out.append((r.id, r.ref_id, ti + 1, (t.get("team") or {}).get("longName"), pi + 1,
                            None if pid is None else str(pid), _first(p, "longName", "name"),
                            pid is not None and str(pid) == str(cap), pid is not None and str(pid) == str(wk),
                            bool(_first(e, "isSubstitute") or _first(p, "isSubstitute") or False)))
    return _key(out)


def py_squads(base):
    out = []
    for r in _rows(base, "api", "squad").itertuples():
        doc = _load(r.payload) or {}
        for ti, t in enumerate(doc.get("squads") or []):
            for pi, e in enumerate(t.get("players") or []):
                p = e.get("player") if e.get("player") is not None else e
                pid = _first(p, "id", "objectId")
                out.append((r.id, int(r.ref_id), ti + 1, pi + 1, _first(t.get("team") or {}, "longName", "name"),
                            None if pid is None else str(pid), _first(p, "longName", "name"), p.get("shortName"),
                            p.get("playingRole"), (p.get("country") or {}).get("name")))
    return _key(out)


def test_profiles_pick_league_group(spark, sf001):
    rows = feeds.api_player_profiles(spark.read.parquet(f"{sf001}/landed_payloads.parquet")).collect()
    assert rows
    for r in rows:
        if r["stats"] is not None:
            title, typ = (r["stats"].get("title") or "").lower(), (r["stats"].get("type") or "").lower()
            assert feeds.LEAGUE_TITLE in title or "t20" in typ


SQL_CASES = [(feeds.jsonp_schedule_job, feeds.JSONP_SCHEDULE_SQL), (feeds.api_scorecards_job, feeds.API_SCORECARDS_SQL),
             (feeds.commentary_deliveries_job, feeds.COMMENTARY_DELIVERIES_SQL),
             (feeds.api_lineups_job, feeds.API_LINEUPS_SQL), (feeds.api_squads_job, feeds.API_SQUADS_SQL),
             (feeds.api_schedule_job, feeds.API_SCHEDULE_SQL),
             (feeds.api_player_profiles_job, feeds.API_PLAYER_PROFILES_SQL)]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_parsers_match_reference_sql(spark, sf001, odd_dir, job, sql):
    from tests.oracle import assert_same
    for d in (sf001, odd_dir):
        assert_same(job(spark, d), sql, d)
