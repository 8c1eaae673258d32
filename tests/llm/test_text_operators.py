"""Operators on texts against plain readings of the same rule; all texts are made up for the tests."""

import math
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crease.llm import decontaminate, host_rules, language, mixing, near_duplicates, personal_data, quality_rules
from crease.llm import toxicity, url_filter, words
from crease.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, quality int"


def _text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}{'.' * (rng.random() < .1)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_text(rng, 120) for _ in range(30)]
    near = [" ".join("new" if i == k else w for i, w in enumerate(base[0].split())) for k in (10, 60)]
    passage = _text(rng, 70, 9999)
    sharing = [f"{_text(rng, 90)} {passage} {_text(rng, 40)}" for _ in range(3)]
    return [*base, base[1], *near, *sharing, None, "", " \n", "é", "Ünique wörds", "a b", "a b", "x " * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", [None, "a", "b"][i % 3], 7) for i, t in enumerate(texts)], SCHEMA).cache()


def _shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))} if tokens else set()


def test_word_hashes_follow_text_borders():
    data = np.frombuffer(b"ab cdab  x", np.uint8)
    hashes, start, end, first = words.hash_words(data, np.array([0, 5, 5, 10]), words.SPACED)
    assert start.tolist() == [0, 3, 5, 9] and end.tolist() == [2, 5, 7, 10] and first.tolist() == [0, 2, 2, 4]
    assert hashes[0] == hashes[2] != hashes[1]


def test_fm_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 500), 0)
    phrases = np.array([[0, 1, 2], [1, 1, 1], [3, 2, 1], [0, 0, 3]])
    which, at = FMIndex(text, 3).find(phrases)
    want = {(p, i) for p, row in enumerate(phrases) for i in range(len(text))
            if (k := row[row > 0].tolist()) == text[i:i + len(k)].tolist()}
    assert {*zip(which.tolist(), at.tolist())} == want and len(which) == len(want)


def test_benchmark_passages(spark, documents, texts, monkeypatch):
    items = [(1, " ".join(texts[3].split()[20:45])), (2, "Ünique"), (3, None), (4, "!!"), (10, "A B"), (10, "A B")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r["doc_id"]: r["hits"] for r in decontaminate.find_passages(documents, benchmark).collect()}
    assert {i: h["items"] for i, h in once.items() if h["items"]} == {3: ["1"], len(texts) - 4: ["2"], len(texts) - 3: ["10"], len(texts) - 2: ["10"]}
    assert [(s["first_word"], s["end_word"]) for s in once[3]["spans"]] == [(20, 45)]
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 60)  # several passes give the same
    assert {r["doc_id"]: r["hits"] for r in decontaminate.find_passages(documents, benchmark).collect()} == once
    assert decontaminate.find_passages(documents, benchmark.limit(0)).where("size(hits.spans) > 0").count() == 0


def test_host_rules(spark, documents, texts):
    for row in host_rules.judge(documents).collect():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        places = {}
        for i in range(len(tokens) - 7):
            places.setdefault(tuple(tokens[i:i + 8]), []).append(i)
        repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
        q = row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(tokens), sum(map(len, tokens)), len(repeated))
        assert q["base_failed"] == (len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))
    junk = spark.createDataFrame([(i, "# " * 50 if i % 2 else _text(random.Random(i), 50), "en", "bad" if i % 2 else "good", 0)
                                  for i in range(200)], SCHEMA)
    assert host_rules.judge(junk).groupBy("source").agg(F.max("quality.kept").alias("k")).where("k").count() == 1
    assert host_rules.judge(documents.limit(0)).count() == 0


def _all_pairs_groups(texts, width, percent):
    """Size of each text's shingle set and the smallest text it is linked to, from comparing all pairs."""
    sets, root = [_shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, texts, width, percent):
    rows = near_duplicates.near_duplicate_groups(documents, width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _all_pairs_groups(texts, width, percent)
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_near_duplicates_in_a_cluster_of_many_parts(spark, monkeypatch):
    """Copies with random edits, about as many below the threshold as above, split over several tasks."""
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 700)
    rng = random.Random(8)
    base = _text(rng, 150, 9999).split()
    texts = [" ".join("new" if rng.random() < share else w for w in base) for share in (.01, .02, .03, .04) for _ in range(15)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(documents, 5, 75).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _all_pairs_groups(texts, 5, 75)


def test_personal_data():
    text = "mail a.b@c.example or x@y, ip 10.0.0.255 300.1.1.1 card 4111 1111 1111 1111, 4111111111111112, tel +1 (555) 555-0100"
    found = [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert personal_data.redact("iban GB82 WEST 1234 5698 7654 32, token=0123456789abcdef0123") == "iban <IBAN>, token=<SECRET>"
    assert personal_data.redact(None) is None and personal_data.find_spans("0123456789abcdef0123") == []
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("ab@@.._- ") for _ in range(25))
        assert personal_data._emails(text) == [m.span() for m in pattern.finditer(text)]


def test_mix_fills_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 5 + [("b", 100)] * 50 + [("c", 300)] * 4 + [(None, 7), ("d", 0)])]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mixing.mix(sizes).collect()
    taken, target = {}, {}
    for r in out:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert target["a"] == 150 and target[None] == 21 and all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert abs(sum(target.values()) - sum(r[2] for r in rows)) < 1e-6
    assert sorted(out) == sorted(mixing.mix(sizes.repartition(5)).collect())


def test_stages_keep_rows_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(7)
    a, b, c, d = (_text(rng, 60, 9999) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, d), (None, d), (None, b), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    order = lambda found: sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    kept = [(1, a), (3, b), (3, c), (None, d), (4, None)]
    assert order(corpus_pipeline.near_duplicates(spark, docs, str(tmp_path))) == sorted(kept, key=str)
    assert order(corpus_pipeline.source_mix(spark, docs, str(tmp_path))) == sorted((r for r in rows if r[1]), key=str)


def test_url_rules_and_reputation(spark):
    rows = [(1, "http://A.example.org/es/1"), (2, "https://x.org/?q"), (3, None), (4, "no scheme"), (5, "http://q.com"),
            *[(10 + i, "http://spam.bad.com/de/1") for i in range(40)], (60, "http://spam.bad.com/en/1")]
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(
        spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert got[1] == ("a.example.org", "example.org/es/", "block") and got[2] == ("x.org", "org/", "allow")
    assert got[3] == got[4] == ("", None, "allow") and got[60] == ("spam.bad.com", None, "block")


def test_language_profiles(spark):
    rng = random.Random(3)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, say("abcde" if i % 2 else "cdefg"), "x" if i % 2 else "y") for i in range(60)]
    table = spark.createDataFrame([*rows, (90, None, "x"), (91, "12 !", "y")], "doc_id long, text string, lang string")
    model = language.language_prototypes(table.where("doc_id < 30"))
    got = {r["doc_id"]: r["language"] for r in language.predict_language(table, model).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 < got[i]["score"] <= 1 for i, _, lang in rows)
    assert got[90]["lang_pred"] == got[91]["lang_pred"] == "und"


def test_language_of_short_texts_does_not_depend_on_their_neighbours():
    texts = ["A.", "ab", "", "(b)", "x y", "12", "end", "é"]
    alone = {t: language.text_vectors([t])[0] for t in texts}
    assert {t for t, v in alone.items() if not v.any()} == {"", "12"}
    rng = random.Random(6)
    for _ in range(20):
        rng.shuffle(texts)
        assert all((v == alone[t]).all() for t, v in zip(texts, language.text_vectors(texts), strict=True))


def test_learned_scores(spark):
    rng = random.Random(4)
    rows = [(1 - i % 2, _text(rng, 60) if i % 2 == 0 else _text(rng, 60).replace(" ", "## ")) for i in range(300)]
    table = spark.createDataFrame(rows, "label int, text string")
    model = quality_rules.learn_rules(table.select("label", quality_rules.text_statistics("text").alias("statistics")), {0: 150, 1: 150})
    assert quality_rules.score_quality(table, model).where("(score >= 0.5) <> (label = 1)").count() == 0
    rows = [(i % 2, _text(rng, 60) + (f" you {rng.choice(['blargon', 'blargish'])} {''.join(rng.choices('abcdefg', k=4))}" if i % 2 else "")) for i in range(300)]
    table = spark.createDataFrame([*rows, (0, None)], "label int, text string")
    insults, weights = toxicity.fit_toxicity(table.where("text IS NOT NULL"), {0: 150, 1: 150})
    assert any("blargon".startswith(term.rstrip("*")) for term in insults)
    scored = table.withColumn("score", toxicity.score_toxicity(F.col("text"), (insults, weights)))
    assert scored.where("(score >= 0.5) <> (label = 1)").count() == 0
    grammar = toxicity.Grammar({"fool": 4.0})
    assert grammar.read("you fool") > grammar.read("a fool") > grammar.read("not a fool") > 0 == grammar.read("a tool")


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Every stage on a table whose further columns have the names that stages use themselves."""
    rng = random.Random(11)
    rows = [(i, None if i == 4 else _text(rng, 60), "en", "ab"[i % 2], 7, i, i, i, i, i, i) for i in range(40)]
    names = "quality int, row int, benchmark_hits int, place int, slice int, sent int"
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars int, {names}")
    spark.createDataFrame([(1, _text(rng, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns + (["taken", "finish"] if name == "source_mix" else [])
        found = kept.collect()
        assert len(found) > 20 and all({r[c] for c in docs.columns[5:]} == {r["doc_id"]} for r in found)
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_sets_of_one_template_are_hardly_compared(monkeypatch):
    rng = np.random.default_rng(3)
    template = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    own = lambda n: rng.integers(1, 1 << 62, n).astype(np.uint64)
    sets = [np.unique(np.concatenate([template, own(100)])) for _ in range(400)]  # 60 % alike
    sets += [np.unique(np.concatenate([s[:380], own(20)])) for s in sets[:30]]  # near copies of some
    calls, compare = [], near_duplicates.are_alike
    monkeypatch.setattr(near_duplicates, "are_alike", lambda *pair: calls.append(1) or compare(*pair))
    links = near_duplicates.similar_sets(sets, 85)
    assert sorted(links) == [(400 + i, i) for i in range(30)] and len(calls) < 400


def test_personal_data_of_crowded_texts():
    """Addresses and secrets made up for the test, thousands in one text."""
    text = " ".join(f"a{i}@mail.test.org password: Zx{i:06d}abcdefghijk 10.0.{i % 256}.1" for i in range(6000))
    begin = time.perf_counter()
    spans = personal_data.find_spans(text)
    assert time.perf_counter() - begin < 5
    assert [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "secret")] == [6000] * 3


def _all_outputs(part, symbols):
    """Every way in which one transducer can rewrite a clause: symbols with their marks."""
    def walk(state, rest):
        if not rest:
            return [()] if state in part.ends else []
        (symbol, marks), found = rest[0], []
        for after, written, more in part.steps(state, symbol):
            found += [((written, marks + more), *others) for others in walk(after, rest[1:])]
        return found
    return [out for start in part.starts for out in walk(start, symbols)]


def test_composed_grammar_weighs_like_all_paths_of_its_parts():
    """Clauses made up for the test from one word of each kind."""
    rng, grammar = random.Random(5), toxicity.Grammar({"fool": 3.0, "clown": 5.0})
    factor = {"insult": 1.0} | {mark: usual for mark, (usual, _, _) in toxicity.MARKS.items()}
    for _ in range(300):
        clause = " ".join(rng.choices(["fool", "clown", "hurt", "you", "not", "said", "tree"], k=rng.randrange(7)))
        found = list(grammar.symbols(clause))
        tapes = [tuple((symbol, ()) for symbol, _ in found)]
        for part in toxicity.PARTS:
            tapes = [out for tape in tapes for out in _all_outputs(part, tape)]
        best = max(sum(math.prod(factor[m] for m in marks) * weight for (symbol, marks), (_, weight) in zip(tape, found, strict=True)
                       if symbol == "weight") for tape in tapes)
        assert grammar.read(clause) == pytest.approx(best), clause


def test_marks_are_learned_from_labels(spark):
    """Texts made up for the test: insults after "not" stand in texts of both labels alike."""
    rows = [(1, "you fool")] * 100 + [(i % 2, "he is not a fool") for i in range(200)]
    marks = toxicity.learn_marks(spark.createDataFrame(rows, "label int, text string"), {"fool": 4.0})
    assert marks["negated"] < 0.5 and marks["targeted"] >= 1 and marks["threat"] == pytest.approx(4) and marks["reported"] == pytest.approx(0.7)


def test_language_vectors_in_bounded_memory(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(n)) for n in (60_000, 10, 0, 500)]
    tracemalloc.start()
    found = language.text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
    monkeypatch.setattr(language, "CELLS", 1 << 16)
    assert (language.text_vectors(texts) == found).all()


def test_benchmark_items_that_share_their_instructions(spark, monkeypatch):
    """Items and documents made up for the test; 300 items begin with the same 25 words."""
    rng = random.Random(14)
    shared = _text(rng, 25, 9999)
    items = [(i, f"{shared} {_text(rng, 12, 9999)}") for i in range(300)]
    documents = spark.createDataFrame([(i, f"{_text(rng, 20, 9999)} {items[i][1] if i % 2 else shared} end") for i in range(40)],
                                      "doc_id long, text string")
    monkeypatch.setattr(decontaminate, "PAIRS", 1000)
    rows = decontaminate.find_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    names = sorted(str(i) for i in range(300))
    assert all(r["hits"]["items"] == names for r in rows)
    assert [(s["first_word"], s["end_word"]) for r in rows for s in r["hits"]["spans"]] == [(20, 57 if i % 2 else 45) for i in range(40)]


def test_registered_domains(spark):
    hosts = ["a.b.example.co.uk", "example.org", "org", "10.0.0.1", "10.0.0.1:80", "x.shop.city.test:8080", "[::1]:80", ""]
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = lambda **given: {r["host"]: (r["suffix"], r["domain"]) for r in url_filter.with_registered_domain(table, **given).collect()}
    assert found() == {
        "a.b.example.co.uk": ("co.uk", "example.co.uk"), "example.org": ("org", "example.org"), "org": ("org", "org"),
        "10.0.0.1": ("10.0.0.1",) * 2, "10.0.0.1:80": ("10.0.0.1",) * 2, "x.shop.city.test:8080": ("test", "city.test"),
        "[::1]:80": ("[::1]",) * 2, "": ("", "")}
    known = spark.createDataFrame([("city.test",), ("test",), (None,)], "suffix string")
    assert found(suffixes=known)["x.shop.city.test:8080"] == ("city.test", "shop.city.test")
