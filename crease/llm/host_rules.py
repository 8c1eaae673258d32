"""Quality rules judged per host: documents of hosts that keep breaking the rules are rejected.

Each document is measured once.  The share of rule-breaking documents of every host is shrunk
towards the corpus by a beta prior fitted to all hosts, so a host with few documents is judged
mostly by what is usual, and a host falls only when even the lower end of its rate is too high.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.llm.shrinkage import prior_strength
from crease.plans.store import run_folder, save

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_is_symbol = np.isin(np.arange(256), list(SYMBOLS))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in an 8-word window found twice or more in it."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    grams = words.windows(hashes, REPEAT_WINDOW)
    whole = np.flatnonzero(text[:len(grams)] == text[REPEAT_WINDOW - 1:])
    keys = words.mix(grams[whole] + text[whole] * np.uint64(words.BASE))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + REPEAT_WINDOW + 1, np.int32)
    edges[whole[twice]] += 1
    edges[whole[twice] + REPEAT_WINDOW] -= 1
    return words.sums(np.cumsum(edges)[:len(hashes)] > 0, first)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    rows = [[np.zeros(0, np.int64)] for _ in MEASURES]
    for data, offsets in words.blocks(texts):
        hashes, _, _, first = words.hash_words(data, offsets, words.SPACED)
        begins_char = (data & 0xC0) != 0x80
        raw = data.tobytes()
        repeated = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            lines = [line for line in raw[a:b].split(b"\n") if line.strip(words.WHITESPACE)]
            repeated.append(len(lines) - len(set(lines)))
        for row, values in zip(rows, (np.diff(first), words.sums(begins_char & (words.SPACED[data] != 0), offsets),
                                      words.sums(_is_symbol[data], offsets), np.array(repeated, np.int64),
                                      _repeated_words(hashes, first)), strict=True):
            row.append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(row), pa.int64()) for row in rows], MEASURES)


def breaks_base_rules(m: Column) -> Column:
    """Under 20 words, or over 30% of the words in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def breaks_any_rule(m: Column) -> Column:
    """A base rule, over one symbol in ten characters, or over three repeated lines per hundred words."""
    return breaks_base_rules(m) | (10 * m["n_symbols"] > m["word_chars"]) | (100 * m["n_dup_lines"] > 3 * m["n_words"])


def host_verdicts(measured: DataFrame, max_rate: float = 0.5, z: float = 2.0) -> DataFrame:
    """One row per host: documents, rule breakers, shrunk rate, and whether the host is rejected.

    ``measured`` has ``host`` and ``quality``.  A host is rejected when its posterior mean less
    ``z`` standard deviations is above ``max_rate``.  Documents without a host form no host.
    """
    hosts = (measured.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n"), F.count_if(breaks_any_rule(F.col("quality"))).alias("broken")))
    n, broken = hosts.agg(F.sum("n"), F.sum("broken")).first()
    mean = ((broken or 0) + 0.5) / ((n or 0) + 1)
    strength = prior_strength(hosts, "n", "broken", F.lit(mean))
    total = F.col("n") + strength
    rate = (F.col("broken") + mean * strength) / total
    return hosts.select("host", "n", "broken", rate.alias("host_rate"),
                        (rate - z * F.sqrt(rate * (1 - rate) / (total + 1)) > max_rate).alias("host_rejected"))


def add_verdicts(measured: DataFrame, verdicts: DataFrame, host: str, into: str = "quality") -> DataFrame:
    """Complete the column ``into``, the measures, with ``base_failed``, the host's rate and ``kept``."""
    d, measures = measured.alias("d"), F.col(f"d.`{into}`")
    failed = breaks_base_rules(measures)
    quality = (measures.withField("base_failed", failed).withField("host_rate", F.col("v.host_rate"))
               .withField("kept", ~failed & ~F.coalesce("v.host_rejected", F.lit(False))))
    return (d.join(verdicts.alias("v"), F.col(f"d.`{host}`") == F.col("v.host"), "left")
            .select(*[F.col(f"d.`{c}`") for c in measured.columns if c != into], quality.alias(into)))


def judge(documents: DataFrame, text: str = "text", host: str = "source", into: str = "quality") -> DataFrame:
    """Add the column ``into``: the measures, ``base_failed``, ``host_rate`` and ``kept``.

    A null text has no words and fails.  A null host is never rejected.  Repeated rows are judged
    alike and all stay.  An existing column of that name is replaced.  No rows give no rows.
    """
    measured = documents.withColumn(into, measure(text))
    hosts = save(measured.select(F.col(host).alias("host"), F.col(f"`{into}`").alias("quality")), run_folder(documents.sparkSession, "host-rules"))
    return add_verdicts(measured, save(host_verdicts(hosts), run_folder(documents.sparkSession, "host-verdicts")), host, into)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    measured = save(documents.select("doc_id", F.col("source").alias("host"), measure("text").alias("quality")),
                    run_folder(spark, "document-quality"))
    return add_verdicts(measured, host_verdicts(measured), "host").select(
        "doc_id", *[f"quality.{m}" for m in MEASURES], "quality.base_failed", "quality.kept", "quality.host_rate")
