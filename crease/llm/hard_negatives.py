"""Mine hard negatives: for each anchor and positive, the best-scoring vectors with another label.

Anchors are searched against all rows, ``ANCHORS`` at a time.  Such a block goes to every task, and each
task joins it with its own rows by a similarity join with thresholds:

* A row's trailing dimensions are left out of the index while their norm, times the largest norm that the
  anchors have there, stays below the threshold: alone they cannot make a match.
* Scores are added up dimension by dimension over the indexed parts.  A pair is given up once its partial
  score and the product of the norms that remain cannot reach the anchor's threshold.
* What is left is completed with the dimensions that were not indexed.

The first threshold of an anchor is the best score it has in a sample of rows.  Where that does not fill
the anchor's windows, its threshold is lowered and only such anchors are searched again, down to
the lower end of their windows, so every result is exact.  A task returns at most one full window of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.vectors import collected, matrix, whole_components
from crease.plans.store import run_folder, save

ANCHORS = 1 << 14
SAMPLE = 512
#: Places in the sample whose scores serve as thresholds, one after the other, before the window's own end.
PLACES = (1, 4)
STEPS = 4
#: Scores held at once, and found rows held before the best are picked.
TILE, HELD = 1 << 21, 1 << 20
FOUND = "anchor long, slot int, id long, score long"


def tail_norms(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Norm of each row from each edge on, rounded up so that it stays a bound."""
    squares = np.add.reduceat(x * x, edges[:-1], axis=1) if x.shape[1] else np.zeros((len(x), 0))
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.column_stack([tails, np.zeros(len(x))])


def pairs_above(a: np.ndarray, a_tails: np.ndarray, b: np.ndarray, b_tails: np.ndarray, threshold: np.ndarray, edges: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``a``, row of ``b``, score) of all pairs whose inner product reaches the threshold of the row of ``a``."""
    left_out = b_tails * a_tails.max(0) < threshold.min()
    indexed = np.where(left_out.any(1), left_out.argmax(1), len(edges) - 1)  # parts of each row that are indexed
    order = np.argsort(-indexed, kind="stable")
    order = order[:np.count_nonzero(indexed)]
    b, b_tails, indexed = b[order], b_tails[order], indexed[order]
    score = np.zeros((len(a), len(b)))
    for part, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        n = np.count_nonzero(indexed > part)  # the rows posted under these dimensions come first
        score[:, :n] += a[:, low:high] @ b[:n, low:high].T
    alive = score + a_tails[:, indexed] * b_tails[np.arange(len(b)), indexed] >= threshold[:, None]
    for part in np.unique(indexed[indexed < len(edges) - 1]):
        rows = np.flatnonzero((indexed == part) & alive.any(0))
        score[:, rows] += a[:, edges[part]:] @ b[rows, edges[part]:].T
    i, j = np.nonzero(alive & (score >= threshold[:, None]))
    return i, order[j], score[i, j]


@dataclass
class Search:
    """A block of anchors and what they look for; all arrays have one row for each anchor.

    ``low`` and ``high`` are the ends of each anchor's windows, one column for each, and ``threshold`` the
    score from which rows are looked for now.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    threshold: np.ndarray
    size: int
    same_label: bool

    def among(self, rows: np.ndarray) -> Search:
        return replace(self, **{name: getattr(self, name)[rows] for name in ("ids", "labels", "vectors", "low", "high", "threshold")})


def best_of(found: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` columns of each (anchor, slot); rows are anchor, slot, -score and id."""
    found = found[:, np.lexsort(found[::-1])]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:2, 1:] != found[:2, :-1]).any(0)
    begin = np.flatnonzero(new)
    return found[:, np.arange(len(new)) - begin[np.cumsum(new) - 1] < size]


def matches(search: Search, i: np.ndarray, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Pairs with the right label, once for each window that the score is in, as ``best_of`` takes them."""
    right = ((search.labels[i] == labels) == search.same_label) & (search.ids[i] != ids)
    i, ids, score = i[right], ids[right], score[right]
    which, slot = np.nonzero((search.low[i] <= score[:, None]) & (score[:, None] <= search.high[i]))
    return np.stack([i[which], slot, -score[which].astype(np.int64), ids[which]])


def _searcher(search: Search):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, slots = search.vectors.shape[1], search.low.shape[1]
        edges = np.unique(np.linspace(0, width, STEPS + 1).astype(int))
        order = np.argsort(search.threshold, kind="stable")  # anchors with like thresholds side by side
        mine = search.among(order)
        a, threshold = mine.vectors.astype(float), mine.threshold.copy()
        a_tails, best, fresh = tail_norms(a, edges), np.zeros((4, 0), np.int64), []

        def pick() -> np.ndarray:
            kept = best_of(np.concatenate([best, *fresh], axis=1), search.size)
            fresh.clear()
            place, count = np.unique(kept[0] * slots + kept[1], return_counts=True)
            last = np.full(len(a) * slots, -np.inf)
            last[place[count == search.size]] = -kept[2, np.cumsum(count)[count == search.size] - 1]
            last[np.isinf(mine.low.ravel()) & (mine.low.ravel() > 0)] = np.inf  # no such window
            np.maximum(threshold, last.reshape(-1, slots).min(1), out=threshold)
            return kept

        for batch in batches:
            ids, labels, vectors = batch.columns
            ids, labels, b = ids.to_numpy(), labels.to_numpy(), matrix(vectors, width).astype(float)
            b_tails, tile = tail_norms(b, edges), max(1, TILE // max(1, len(b)))
            for first in range(0, len(a), tile):
                part = slice(first, first + tile)
                i, j, score = pairs_above(a[part], a_tails[part], b, b_tails, threshold[part], edges)
                fresh.append(matches(mine, i + first, ids[j], labels[j], score))
                if sum(f.shape[1] for f in fresh) > HELD:
                    best = pick()
        best = pick()
        yield pa.RecordBatch.from_arrays([pa.array(mine.ids[best[0]]), pa.array(best[1], pa.int32()), pa.array(best[3]), pa.array(-best[2])],
                                         names=["anchor", "slot", "id", "score"])
    return scan


def sample_scores(search: Search) -> np.ndarray:
    """Scores of ``PLACES`` in each anchor's least filled window among the first ``SAMPLE`` anchors; -inf where it has fewer."""
    scores = np.full((len(PLACES), len(search.ids)), -np.inf)
    others = search.vectors[:SAMPLE].astype(float)
    for k, vector in enumerate(search.vectors):
        all_ = others @ vector
        right = (((search.labels[:SAMPLE] == search.labels[k]) == search.same_label) & (search.ids[:SAMPLE] != search.ids[k]))
        inside = [np.sort(all_[right & (low <= all_) & (all_ <= high)])[::-1]
                  for low, high in zip(search.low[k], search.high[k], strict=True) if low <= high]
        for n, place in enumerate(PLACES):
            scores[n, k] = min((s[place - 1] if len(s) >= place else -np.inf for s in inside), default=-np.inf)
    return scores


def fill_windows(rows: DataFrame, search: Search, folder: str) -> DataFrame:
    """``anchor``, ``slot``, ``id``, ``score`` and ``rank`` of the best rows in each window of each anchor."""
    end, result, spark = search.low.min(1, initial=np.inf), None, rows.sparkSession
    wanted = (search.low <= search.high).sum(1) * search.size
    open_, first = np.flatnonzero(wanted), sample_scores(search)
    for step in range(len(PLACES) + 1):
        threshold = np.maximum(end, first[step] if step < len(PLACES) else -np.inf)
        now = replace(search, threshold=threshold).among(open_)
        ranked = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        found = save(rows.mapInArrow(_searcher(now), FOUND).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= search.size),
                     f"{folder}-{step}")
        count = {r["anchor"]: r["count"] for r in found.groupBy("anchor").count().collect()}
        full = np.array([count.get(i, 0) for i in search.ids[open_].tolist()]) == wanted[open_]
        done = full | (threshold[open_] <= end[open_])
        closed = spark.createDataFrame([(i,) for i in search.ids[open_[done]].tolist()], "anchor long")
        found = found.join(F.broadcast(closed), "anchor", "left_semi")
        result, open_ = found if result is None else result.union(found), open_[~done]
        if not len(open_):
            break
    return result


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``id``, ``label`` and ``vector`` (integers), none of them null; scores are inner
    products, with products of norms below 2^53.  An anchor's positives are its ``positives`` best rows
    with its label.  For each of them, the best ``negatives`` rows with another label follow whose score
    is ``low`` to ``high`` percent of the positive's.  Ties go to the smaller id.  A row is never compared
    with one of its own id, and anchors that repeat an id count once.  Of vectors with different lengths,
    the shorter ends in zeros.  Without anchors, positives or negatives there are no rows.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    rows = save(rows.select("id", "label", "vector"), f"{folder}/rows")
    anchors = save(anchors.select("id", "label", "vector").dropDuplicates(["id"]), f"{folder}/anchors")
    blocks, result = max(1, -(-anchors.count() // ANCHORS)), None
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy(F.xxhash64("id")).toArrow()
        ids, labels, vectors = mine["id"].to_numpy(), mine["label"].to_numpy(), collected(mine["vector"])
        always = np.full((len(ids), 1), np.inf)
        near = fill_windows(rows, Search(ids, labels, vectors, -always, always, always[:, 0], positives, True), f"{folder}/positives-{block}")
        near = save(near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                    f"{folder}/near-{block}")
        ends = np.full((2, len(ids), positives), np.array([np.inf, -np.inf])[:, None, None])  # no window without a positive
        row_of = {i: k for k, i in enumerate(ids.tolist())}
        for r in near.collect():
            ends[:, row_of[r["anchor"]], r["slot"]] = -(-low * r["positive_score"] // 100), high * r["positive_score"] // 100
        ends[:, ends[0] > ends[1]] = np.array([np.inf, -np.inf])[:, None]
        far = fill_windows(rows, Search(ids, labels, vectors, *ends, always[:, 0], negatives, False), f"{folder}/negatives-{block}")
        found = save(far.join(near, ["anchor", "slot"]), f"{folder}/found-{block}")
        result = found if result is None else result.union(found)
    return result.select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                         "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, table_dir: str, scale: int = 256) -> DataFrame:
    """Hard negatives for every hundredth vector of the ``embeddings`` table.

    A seventh of the labels is first moved on by one, as mislabelled rows that training has to stand.
    Rows with a null label or vector, or a component that is null or not finite, take no part.
    """
    embeddings = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), label.alias("label"), whole_components("embedding", scale).alias("vector")).dropna()
    return mine_hard_negatives(rows, rows.where("id % 100 = 0"))
