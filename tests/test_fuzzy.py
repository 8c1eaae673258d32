"""Name linking checked against comparing every query with every roster entry in Python."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crease.functions.similarity import sorted_name, token_sort_scores
from crease.operators import fuzzy


def lcs_length(x, y):
    previous = [0] * (len(y) + 1)
    for a in x:
        row = [0]
        for j, b in enumerate(y):
            row.append(previous[j] + 1 if a == b else max(previous[j + 1], row[j]))
        previous = row
    return previous[-1]


def token_sort_score(x, y):
    return 200 * lcs_length(x, y) // (len(x) + len(y)) if x or y else 100


def _norm(s):
    toks = [t for t in s.lower().replace(".", " ").split() if t not in ("jr", "sr")]
    return " ".join(toks), " ".join(sorted(toks))


def brute_force(queries, roster, threshold=80):
    out = {}
    for q in queries:
        qn, qs = _norm(q)
        exact = sorted((pid, name) for pid, name in roster if _norm(name)[0] == qn)
        if exact:
            out[q] = (exact[0][0], exact[0][1], 100)
            continue
        best = None
        for pid, name in roster:
            sc = token_sort_score(qs, _norm(name)[1])
            if sc >= threshold:
                key = (-sc, pid, name)
                if best is None or key < best:
                    best = key
        out[q] = (best[1], best[2], -best[0]) if best else (None, None, None)
    return out


def test_lcs():
    assert lcs_length("abcbdab", "bdcaba") == 4
    assert token_sort_score("kohli virat", "kohli virat") == 100
    assert token_sort_score("abcd", "abce") == 75
    assert token_sort_score("", "") == 100


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_linking_equals_all_pairs(spark, request, which):
    base = request.getfixturevalue(which)
    players = spark.read.parquet(f"{base}/players.parquet")
    aliases = spark.read.parquet(f"{base}/player_aliases.parquet")
    roster = fuzzy.roster_entries(players, aliases)
    queries = fuzzy.payload_names(spark.read.parquet(f"{base}/landed_payloads.parquet"))
    # made-up query spellings that exercise reordering, initials, suffixes and near misses
    extra = spark.createDataFrame([(q,) for q in ["kethmirsen ravind", "R. Kethmirsen", "Quill  Beknene Jr.",
                                                  "Zzzz Qqqq", "", "Ravind Kethmirsem"]], "query string")
    queries = queries.unionByName(extra).distinct()
    got = {r.query: (r.player_id, r.matched_name, r.score) for r in fuzzy.fuzzy_match_names(queries, roster).collect()}
    exp = brute_force([r.query for r in queries.collect()], [(r.player_id, r.matched_name) for r in roster.collect()])
    assert got == exp
    blocked = {r.query: (r.player_id, r.matched_name, r.score)
               for r in fuzzy.fuzzy_match_names_blocked(queries, roster).collect()}
    linked = [q for q, v in exp.items() if v[0] is not None]
    misses = [q for q in linked if blocked[q][0] != exp[q][0]]
    assert len(misses) <= max(1, len(linked) // 100)
    for q, (pid, name, sc) in blocked.items():
        if pid is not None:
            assert sc >= 80 and sc == token_sort_score(_norm(q)[1], _norm(name)[1]) or sc == 100


_names = st.text(alphabet=st.sampled_from(list("abcxyz .é\x00")), max_size=150)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_names, _names), max_size=40))
def test_batch_scores_equal_the_dynamic_programme(pairs):
    xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
    assert [int(s) for s in token_sort_scores(xs, ys)] == [token_sort_score(x, y) for x, y in pairs]


def test_batch_scores_at_the_word_boundary():
    xs = ["a" * 63, "a" * 64, "a" * 65, "ab" * 32, "", "z"]
    ys = ["a" * 64, "a" * 64, "a" * 64, "ba" * 40, "", ""]
    assert [int(s) for s in token_sort_scores(xs, ys)] == [token_sort_score(x, y) for x, y in zip(xs, ys)]


def test_candidates_are_a_small_share_of_all_pairs(spark, sf001):
    """A roster of made-up names, ten times the size of the stored one, built from the stored names' parts."""
    players = spark.read.parquet(f"{sf001}/players.parquet")
    first = players.select(F.split("full_name", " ")[0].alias("a")).distinct().orderBy("a").limit(50)
    last = players.select(F.element_at(F.split("full_name", " "), -1).alias("b")).distinct().orderBy("b").limit(50)
    names = first.join(last, F.col("a") != F.col("b")).select(sorted_name(F.concat_ws(" ", "a", "b")).alias("sorted")).distinct()
    n = names.count()
    assert fuzzy.candidate_pairs(names, names).count() < n * n / 10


def test_long_names_are_linked_with_few_rows(spark):
    """Names as broken pages give them, made up for the test: all lengths around the limit, and some very long."""
    rng = random.Random(7)
    word = lambda n: "".join(rng.choices("abcdefghij ", k=n)).strip() or "x"
    roster = [word(n) for n in (*range(12, 60, 3), 300, 1000)]
    edited = lambda name: "".join(c for c in name if rng.random() > .12)
    queries = [edited(name) for name in roster for _ in range(3)] + [word(n) for n in (25, 35, 900)]
    q = spark.createDataFrame([(name,) for name in queries], "query string")
    r = spark.createDataFrame([(str(i), name) for i, name in enumerate(roster)], "player_id string, matched_name string")
    want = brute_force(set(queries), [(str(i), name) for i, name in enumerate(roster)])
    got = {row.query: (row.player_id, row.matched_name, row.score) for row in fuzzy.fuzzy_match_names(q, r).collect()}
    assert got == want and sum(v[0] is not None for v in want.values()) > 30
    tokens = fuzzy._rarest_first(spark.createDataFrame([(sorted_text,) for sorted_text in (roster[-1], roster[5])], "sorted string"))
    assert fuzzy._long_postings(tokens, 80).count() < 400


@pytest.mark.parametrize("link,pairs", [("fuzzy_match_names", "candidate_pairs"), ("fuzzy_match_names_blocked", "gram_pairs")])
def test_only_names_without_an_exact_hit_are_compared(spark, monkeypatch, link, pairs):
    """An exact hit cannot be beaten, so its query meets no other roster entry.  The names are made up."""
    compared, find = [], getattr(fuzzy, pairs)
    monkeypatch.setattr(fuzzy, pairs, lambda queries, *rest: compared.append(queries) or find(queries, *rest))
    q = spark.createDataFrame([("Tarn Oldevik",), ("T. Oldevik jr",), ("Tarn Oldevick",)], "query string")
    r = spark.createDataFrame([("1", "tarn oldevik"), ("2", "T Oldevik"), ("3", "Tarn Oldevig")], "player_id string, matched_name string")
    got = {row.query: (row.player_id, row.score) for row in getattr(fuzzy, link)(q, r).collect()}
    assert got == {"Tarn Oldevik": ("1", 100), "T. Oldevik jr": ("2", 100), "Tarn Oldevick": ("1", 96)}
    assert [row.query for row in compared[0].collect()] == ["Tarn Oldevick"]
