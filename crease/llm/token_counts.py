"""Count the tokens of documents by counting each distinct pre-token once.

A byte-level tokenizer never merges across the start of a whitespace run, across the last character of
one, or after a run of ASCII letters that another ASCII character follows.  A text is cut into pre-tokens
there.  Its tokens are the sum over its pre-tokens, and no token id is kept.

1. The pre-tokens of a sample of documents are counted.  The ``FREQUENT`` most frequent ones are encoded
   once each, and go to every task as a table of token counts.
2. One pass over all texts adds up the pre-tokens in that table and keeps the others with how often each
   stands in its document.
3. Those others are joined with their counts by being dealt to tasks by pre-token: the one task that has
   all rows of a pre-token encodes it once.  A pre-token that could make such a task hot is in the
   sample, and so in the table.
4. Pre-tokens of more than ``LONGEST`` characters rarely repeat; they are encoded where they stand, so
   that neither the table nor the join holds long keys.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.plans.store import run_folder, save

FREQUENT = 1 << 18
SAMPLE_ROWS = 20_000
LONGEST = 64
#: Characters of a text that are cut into one list.
WHOLE = 1 << 20
#: Distinct pre-tokens that a task holds before it passes them on.
HELD = 1 << 20
#: Characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = re.compile(f" ?[A-Za-z]++(?![^\\x00-\\x7f])|[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")
COUNTED = T.StructType([T.StructField("known", T.LongType()), T.StructField("rest", T.ArrayType(T.StructType(
    [T.StructField("piece", T.StringType()), T.StructField("times", T.LongType())])))])


def _cut(text: str) -> Iterable[str]:
    return _PRE_TOKEN.findall(text) if len(text) < WHOLE else map(itemgetter(0), _PRE_TOKEN.finditer(text))


class PreTokens:
    """Cuts texts for one byte-level tokenizer and counts the tokens of a piece."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(definition).encode
        special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def of(self, text: str) -> Iterable[str]:
        """The pre-tokens of ``text`` in order; the tokenizer's special strings are pieces of their own."""
        parts = self.special.split(text) if self.special else [text]
        return _cut(text) if len(parts) == 1 else chain.from_iterable([part] if k % 2 else _cut(part) for k, part in enumerate(parts))

    def tokens(self, piece: str) -> int:
        return len(self.encode(piece, add_special_tokens=False))


@lru_cache(maxsize=2)
def _pre_tokens(definition: str) -> PreTokens:
    return PreTokens(definition)


def read_definition(path: str) -> str:
    """The tokenizer file at ``path``; fails unless it is byte-level and leaves texts as they are."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    cuts = parts["pre_tokenizer"] or {}
    if (cuts.get("type") != "ByteLevel" or not cuts.get("use_regex", True) or cuts.get("add_prefix_space") or parts["normalizer"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
        raise ValueError(f"{path}: only byte-level tokenizers without a normalizer or added spaces are supported")
    return definition


def frequent_pieces(documents: DataFrame, text: str, definition: str) -> dict[str, int]:
    """Token counts of the ``FREQUENT`` most frequent short pre-tokens in about ``SAMPLE_ROWS`` documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cut = Counter(), _pre_tokens(definition).of
        passed_on = lambda: pa.RecordBatch.from_pydict({"piece": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
        for batch in batches:
            for row in batch.column(0):
                held.update(p for p in cut(row.as_py() or "") if len(p) <= LONGEST)
                if len(held) > HELD:
                    yield passed_on()
                    held = Counter()
        yield passed_on()

    @F.arrow_udf(T.LongType())
    def tokens(pieces: pa.Array) -> pa.Array:
        return pa.array(map(_pre_tokens(definition).tokens, pieces.to_pylist()), pa.int64())

    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    counted = documents.select(text).sample(share, seed=1).mapInArrow(count, "piece string, n long")
    common = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    table = common.repartition(documents.sparkSession.sparkContext.defaultParallelism).select("piece", tokens("piece").alias("tokens")).toArrow()
    return dict(zip(table["piece"].to_pylist(), table["tokens"].to_pylist(), strict=True))


class _Known(dict):
    """Token counts by piece; pieces without one count 0 and are noted in ``missed``."""

    def __missing__(self, piece: str) -> int:
        self.missed.append(piece)
        return 0


def _summed(known: dict[str, int], definition: str):
    @F.arrow_udf(COUNTED)
    def add_up(texts: pa.Array) -> pa.Array:
        pre, table = _pre_tokens(definition), _Known(known)
        totals, pieces, times, ends = [], [], [], [0]
        for text in texts:
            table.missed = []
            total = sum(map(table.__getitem__, pre.of(text.as_py() or "")))
            rest = Counter(table.missed)
            for piece in [p for p in rest if len(p) > LONGEST]:
                total += pre.tokens(piece) * rest.pop(piece)
            totals.append(total)
            pieces += rest.keys()
            times += rest.values()
            ends.append(len(pieces))
        rest = pa.StructArray.from_arrays([pa.array(pieces, pa.string()), pa.array(times, pa.int64())], ["piece", "times"])
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.ListArray.from_arrays(np.array(ends, np.int32), rest)], COUNTED.fieldNames())
    return add_up


def _tokens_of_rest(rest: DataFrame, definition: str) -> DataFrame:
    """``row`` and the tokens ``more`` that the pre-tokens ``piece`` of ``rest`` add to it."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = lru_cache(maxsize=HELD)(_pre_tokens(definition).tokens)
        for batch in batches:
            count = np.fromiter(map(tokens, batch["piece"].to_pylist()), np.int64, len(batch))
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "more": count * batch["times"].to_numpy()})

    return rest.repartition("piece").mapInArrow(add_up, "row long, more long").groupBy("row").agg(F.sum("more").alias("more"))


def token_counts(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, as the tokenizer gives them for the whole text.

    No tokens are added at either end, and a special string inside a text is one token.  A null text
    is empty and has none.  Rows with null or repeated ids are counted one by one, and other columns
    are left aside.  ``tokenizer_file`` is read where the job is started; an empty table gives no rows.
    """
    spark, definition = documents.sparkSession, read_definition(tokenizer_file)
    known = frequent_pieces(documents, text, definition)
    counted = save(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        _summed(known, definition)(text).alias("c")).select("row", "doc_id", "n_bytes", "c.*"), run_folder(spark, "token-counts"))
    more = _tokens_of_rest(counted.select("row", F.inline("rest")), definition)
    return counted.join(more, "row", "left").select("doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def document_tokens(spark: SparkSession, table_dir: str, limit: int = 512) -> DataFrame:
    """Tokens of every document of the ``documents`` table, and whether they exceed ``limit``.

    The tokenizer is ``byte_bpe_50k.json`` of the folder that the environment variable TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    counts = token_counts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
