"""Find benchmark passages in training documents with a full-text index per shard of documents.

A benchmark item is searched by its windows of ten consecutive words (a shorter item is one
window).  Every shard's text is indexed, all windows are searched in it backwards word by word, and
the words they cover are merged into spans to remove.

Only stretches of text in which each pair of neighbouring words also stands in some window are
indexed; no occurrence can lie elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.llm.fm_index import FMIndex
from crease.plans.store import run_folder, save

WINDOW = 10
SHARD_BYTES = 4 << 20
#: Text of benchmark items searched in one pass; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 << 20
#: Pairs of text and item written out at a time.
PAIRS = 1 << 20
SPAN = ["first_word", "end_word", "start", "end"]
HITS = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in SPAN])))])


class Phrases:
    """The windows of benchmark items as rows of word numbers, and the items each window is from."""

    def __init__(self, item_ids: list[str], texts: list[str]):
        hashes, _, _, first = words.hash_words(*words.utf8(pa.array(texts, pa.string())), words.ALPHANUMERIC_FOLDED)
        self.vocabulary, number = np.unique(hashes, return_inverse=True)
        rows, items = [np.zeros((0, WINDOW), np.int64)], []
        for item, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b > a:
                text = np.concatenate([np.zeros(max(0, WINDOW - (b - a)), np.int64), number[a:b] + 1])
                rows.append(np.lib.stride_tricks.sliding_window_view(text, WINDOW))
                items += [item] * len(rows[-1])
        self.windows, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        names = sorted({name for name in item_ids if name is not None})
        self.names, place = pa.array(names, pa.string()), {name: i for i, name in enumerate(names)}
        item = np.array([place.get(name, -1) for name in item_ids], np.int64)[np.array(items, np.int64)]
        owned = np.unique((window * max(1, len(names)) + item)[item >= 0])
        owner, self.items = np.divmod(owned, max(1, len(names)))
        self.first_item = np.searchsorted(owner, np.arange(len(self.windows) + 1))
        known: dict[bytes, int] = {}  # the first window that has the same items stands for all of them
        self.like = np.array([known.setdefault(self.items[a:b].tobytes(), i) for i, (a, b) in
                              enumerate(zip(self.first_item[:-1], self.first_item[1:], strict=True))], np.int64)
        self.lengths = (self.windows > 0).sum(axis=1)
        left, right = self.windows[:, :-1].ravel(), self.windows[:, 1:].ravel()
        self.pairs = np.unique((left * (len(self.vocabulary) + 1) + right)[left > 0])

    def items_of(self, text: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of text and item, sorted, from the windows that the texts hold."""
        text, window = np.divmod(np.unique(text * max(1, len(self.windows)) + self.like[window]), max(1, len(self.windows)))
        first = self.first_item[window]
        count, found = self.first_item[window + 1] - first, [np.zeros(0, np.int64)]
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // PAIRS)) + 1
        for t, f, c in zip(*(np.split(column, cuts) for column in (text, first, count)), strict=True):
            item = self.items[np.repeat(f - (np.cumsum(c) - c), c) + np.arange(c.sum())]
            found.append(np.unique(np.repeat(t, c) * max(1, len(self.names)) + item))
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.names)))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, 0 for those in no window."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window number and first word of every occurrence in the texts that begin at ``first``."""
        if not len(self.windows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number = self.number(hashes)
        joined = np.zeros(len(number) + 1, bool)  # does word i follow word i - 1 in some window?
        both = np.flatnonzero((number[:-1] > 0) & (number[1:] > 0))
        pair = number[both] * (len(self.vocabulary) + 1) + number[both + 1]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both[self.pairs[at] == pair] + 1] = True
        joined[first] = False
        start = np.flatnonzero(~joined[:-1])
        length = np.diff(np.append(start, len(number)))
        fits = (length >= self.lengths.min()) & (number[start] > 0)
        start, length = start[fits], length[fits]
        if not len(start):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin = np.concatenate([[0], np.cumsum(length + 1)])  # each stretch is followed by a 0
        word = np.repeat(start - begin[:-1], length + 1) + np.arange(begin[-1])
        symbols = number[np.minimum(word, len(number) - 1)]
        symbols[begin[1:] - 1] = 0
        window, position = FMIndex(symbols, len(self.vocabulary)).find(self.windows)
        return window, word[position]


def _ragged(owner: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Lists of the values of owners 0 to n - 1; ``owner`` is sorted."""
    return pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(n + 1)), values).cast(pa.list_(values.type))


def _search(phrases: Phrases, data: np.ndarray, offsets: np.ndarray, earlier: list[dict] | None) -> pa.Array:
    n = len(offsets) - 1
    hashes, start, end, first = words.hash_words(data, offsets, words.ALPHANUMERIC_FOLDED)
    window, at = phrases.find(hashes, first)
    low, high = at, at + phrases.lengths[window]
    owner, item = phrases.items_of(np.searchsorted(first, at, "right") - 1, window)
    items = _ragged(owner, n, phrases.names.take(pa.array(item)))
    if earlier:
        old = [(t, s) for t, hits in enumerate(earlier) for s in hits["spans"]]
        low = np.append(low, [first[t] + s["first_word"] for t, s in old]).astype(np.int64)
        high = np.append(high, [first[t] + s["end_word"] for t, s in old]).astype(np.int64)
        items = pa.array([sorted({*hits["items"], *new}) for hits, new in zip(earlier, items.to_pylist(), strict=True)],
                         pa.list_(pa.string()))
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, high, -1)
    hit = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    new_text = np.zeros(len(hashes) + 1, bool)
    new_text[first] = True
    low = np.flatnonzero(hit[1:] & (~hit[:-1] | new_text))
    high = np.flatnonzero(hit[:-1] & (~hit[1:] | new_text))
    text = np.searchsorted(first, low, "right") - 1
    columns = [low - first[text], high - first[text]]
    if len(low):
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        columns += [chars[start[low]] - chars[offsets[text]], chars[end[high - 1]] - chars[offsets[text]]]
    else:
        columns += columns
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], SPAN)
    return pa.StructArray.from_arrays([pa.array(np.diff(first), pa.int64()), items, _ragged(text, n, spans)],
                                      HITS.fieldNames())


def _searcher(phrases: Phrases):
    @F.arrow_udf(HITS)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        done, out = 0, []
        for data, offsets in words.blocks(texts, SHARD_BYTES):
            n = len(offsets) - 1
            known = None if earlier.null_count else earlier[done:done + n].to_pylist()
            out.append(_search(phrases, data, offsets, known))
            done += n
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("n_words", pa.int64()), ("items", pa.list_(pa.string())),
             ("spans", pa.list_(pa.struct([(name, pa.int64()) for name in SPAN])))]))
    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "hits") -> DataFrame:
    """Add the column ``into``: number of words, item ids found (as strings, sorted), spans to remove.

    A span has its words and characters, ends exclusive; spans of a document never touch.  A null
    or empty document has no words and no hits.  Items without words are never found; items that
    repeat an id count once.  An item with a null id adds spans but no id.  The benchmark is read
    ``BENCHMARK_BYTES`` at a time, with one pass over the documents for each such part.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // BENCHMARK_BYTES) or 1
    found = documents.withColumn(into, F.lit(None).cast(HITS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        phrases = Phrases([r["item_id"] for r in rows], [r["text"] for r in rows])
        if part:
            found = save(found, run_folder(spark, "passages"))
        found = found.withColumn(into, _searcher(phrases)(text, into))
    return found


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark passages in every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    hits = find_passages(documents, spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return hits.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (F.size("hits.spans") > 0).alias("contaminated"), F.col("hits.spans").alias("removal_spans"))
