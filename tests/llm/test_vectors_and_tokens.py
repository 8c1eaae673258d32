"""Token counts, clustering and hard negatives against plain versions; all rows are made up for the tests."""

import json
import os
import random

import numpy as np
import pytest

from crease.llm import centroid_clusters, hard_negatives, token_counts
from crease.llm.vectors import whole_components

VECTORS = "vec_id long, embedding array<float>, label int"


def _tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _odd_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\r\n", "\t", " ", "　 ", "\x1c", "\x85", "a", "Wort", "don't", "'s", "12", "é", "漢字", "🙂", "...", "<|endoftext|>", "<|endof"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)]


@pytest.mark.parametrize("frequent", [0, 20, token_counts.FREQUENT])
def test_token_counts_equal_those_of_whole_texts(spark, monkeypatch, frequent):
    from tokenizers import Tokenizer

    path = _tokenizer_file()
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    texts = [*_odd_texts(), None, "", "x" * 5000, "ab1" * 50 + " " * 90, "the cat " * 400, "same", "same"]
    rows = [(None if i % 50 == 0 else i // 2, t, i) for i, t in enumerate(texts)]  # null and repeated ids
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int")
    encode = Tokenizer.from_file(path).encode
    want = sorted((d or -1, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for d, t, _ in rows)
    got = token_counts.token_counts(documents, path).collect()
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert token_counts.token_counts(documents.limit(0), path).count() == 0


def test_long_texts_are_cut_at_the_same_places(monkeypatch):
    pre = token_counts.PreTokens(token_counts.read_definition(_tokenizer_file()))
    whole = [list(pre.of(t)) for t in _odd_texts()]
    monkeypatch.setattr(token_counts, "WHOLE", 3)
    assert [list(pre.of(t)) for t in _odd_texts()] == whole
    assert all("".join(pieces) == t for pieces, t in zip(whole, _odd_texts(), strict=True))


def test_tokenizers_that_change_texts_are_refused(tmp_path):
    with open(_tokenizer_file(), encoding="utf-8") as file:
        definition = json.load(file)
    (tmp_path / "lower.json").write_text(json.dumps(definition | {"normalizer": {"type": "Lowercase"}}))
    with pytest.raises(ValueError):
        token_counts.read_definition(str(tmp_path / "lower.json"))


def _clustered(rng, n, width, centres=6):
    middle = rng.normal(0, 60, (centres, width))
    return np.floor(middle[rng.integers(0, centres, n)] + rng.normal(0, 12, (n, width))).astype(np.int64)


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([_clustered(rng, 600, 8), np.full((300, 8), 5), np.zeros((1, 8), np.int64)])  # a third are one vector
    centroids = start = np.concatenate([x[:9], x[:1]])  # one centroid twice: ties go to the first, the other stays empty
    nearest = lambda: ((x[:, None, :] - centroids) ** 2).sum(2)
    for _ in range(4):
        own = nearest().argmin(1)
        centroids = np.stack([x[own == k].sum(0) // max(1, (own == k).sum()) if (own == k).any() else c for k, c in enumerate(centroids)])
    rows = spark.createDataFrame([(i // 2, v) for i, v in enumerate(x.tolist())], "vec_id long, vector array<long>").repartition(3)
    got, found = centroid_clusters.cluster_vectors(rows, start, rounds=4)
    assert (found == centroids).all()
    assert sorted(map(tuple, got.collect())) == sorted((i // 2, int(row.argmin()), int(row.min())) for i, row in enumerate(nearest()))
    empty, same = centroid_clusters.cluster_vectors(rows.limit(0), start)
    assert empty.count() == 0 and (same == start).all()


def test_loosened_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(4)
    old = rng.integers(-150, 150, (8, 16))
    x = old[rng.integers(0, 8, 2000)] + rng.integers(-25, 25, (2000, 16))
    new = old + rng.integers(-9, 9, old.shape)
    new[3] = old[3]
    before, after = (np.sqrt(centroid_clusters.squared_distances(x, c)) for c in (old, new))
    own = before.argmin(1)
    radius = np.array([before[own == k, k].max(initial=0) for k in range(8)])
    loosen, drift = centroid_clusters.loosening(old, new, radius), np.sqrt(((new - old) ** 2).sum(1))
    shrunk = before - after
    shrunk[np.arange(len(x)), own] = 0
    assert (shrunk.max(1) <= loosen[own] + 1e-9).all()
    assert (loosen < .8 * drift.max()).all()
    state = np.zeros(len(x), int), np.full(len(x), np.inf), np.zeros(len(x))
    *state, _ = centroid_clusters.Assignment(old, drift * 0, drift * 0)(x, *state)
    moved = centroid_clusters.Assignment(new, drift, loosen)
    cluster, _, _, scanned = moved(x, *state)
    assert (cluster == centroid_clusters.squared_distances(x, new).argmin(1)).all() and len(scanned) < len(x) / 2


def test_rows_without_a_whole_vector_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.26]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [])]
    table = spark.createDataFrame(rows, "id int, v array<float>").select("id", whole_components("v", 4).alias("v"))
    assert {r["id"]: r["v"] for r in table.collect()} == {1: [2, -2], 2: None, 3: None, 4: None, 5: None, 6: []}


def _plain_hard_negatives(rows, anchors, positives, negatives):
    found = set()
    for id_, label, vector in anchors:
        score = lambda row: sum(a * b for a, b in zip(row[2], vector))
        near = sorted(rows, key=lambda row: (-score(row), row[0]))
        for p in [r for r in near if r[1] == label and r[0] != id_][:positives]:
            window = [r for r in near if r[1] != label and r[0] != id_ and 30 * score(p) <= 100 * score(r) <= 90 * score(p)]
            found |= {(id_, p[0], k, r[0], score(p), score(r)) for k, r in enumerate(window[:negatives], 1)}
    return found


@pytest.mark.parametrize("block", [hard_negatives.ANCHORS, 4])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 6)
    monkeypatch.setattr(hard_negatives, "TILE", 500)
    monkeypatch.setattr(hard_negatives, "HELD", 100)
    rng = np.random.default_rng(6)
    x = np.concatenate([_clustered(rng, 500, 10, 4), np.full((200, 10), 40)]).tolist()  # many equal scores
    x[7], x[11] = x[7][:4], [0] * 10  # a shorter vector, and one without any score
    rows = [(i, int(rng.integers(0, 3)) if i != 20 else 9, v) for i, v in enumerate(x)]  # anchor 20 has no positive
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>").repartition(3)
    anchors = [r for r in rows if r[0] % 20 == 0]
    want = _plain_hard_negatives(rows, anchors, 3, 5)
    got = hard_negatives.mine_hard_negatives(table, table.where("id % 20 = 0"), positives=3, negatives=5).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.mine_hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.where("id % 20 = 0")).count() == 0


def test_pairs_above_a_threshold_are_all_found():
    rng = np.random.default_rng(8)
    a, b = rng.normal(0, 1, (50, 12)), rng.normal(0, 1, (80, 12)) * np.geomspace(.01, 3, 80)[:, None]
    edges = np.array([0, 4, 8, 12])
    for threshold in (-np.inf, 0., 2., 9.):
        i, j, score = hard_negatives.pairs_above(a, hard_negatives.tail_norms(a, edges), b, hard_negatives.tail_norms(b, edges),
                                                 np.full(50, threshold), edges)
        assert {*zip(i.tolist(), j.tolist())} == {*zip(*map(np.ndarray.tolist, np.nonzero(a @ b.T >= threshold)))}
        assert np.allclose(score, (a @ b.T)[i, j])
