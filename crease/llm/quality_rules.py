"""Score text quality with a sparse ensemble of rules learned from labelled documents.

A random forest is grown over statistics of the text.  Every path from a root to a node is a rule,
a conjunction of bounds on statistics.  A logistic regression with a lasso penalty keeps few of the
rules, and the kept rules become one Spark column expression.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.llm.training import fold, sample_per_class
from crease.plans.store import run_folder, save

#: Labelled documents of each class to learn from, at most (more or less: they are chosen by hash).
MAX_TRAINING_ROWS = 5000
TREES, DEPTH, PENALTY = 24, 4, 0.002
STATISTICS = ["words", "word_length", "upper", "digits", "symbols", "stops", "shouts", "non_ascii", "distinct_words",
              "repeated_pairs", "short_words", "words_per_line"]
#: A rule: (number of the statistic, whether it is at most the bound, bound) for each condition.
Rule = tuple[tuple[int, bool, float], ...]


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_upper, _digits, _stops, _shouts = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes(".,;:?"), _bytes("!")
_symbols = _bytes("#*$%&|<>=_~^{}[]\\@+/")


def _distinct(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of different keys of each text."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    order = np.argsort(words.mix(keys + text * np.uint64(words.BASE)))
    same = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.diff(first) - np.bincount(text[order][1:][same].astype(np.int64), minlength=len(first) - 1)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The ``STATISTICS`` of each text; all but the first are shares or means, 0 without words."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for data, offsets in words.blocks(texts):
        hashes, start, end, first = words.hash_words(data, offsets, words.SPACED_FOLDED)
        n = np.diff(first)
        per_word = lambda values: values / np.maximum(n, 1)
        share = lambda kind: words.sums(kind[data], offsets) / np.maximum(np.diff(offsets), 1)
        pairs = hashes.copy()
        pairs[:-1] = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        rows.append(np.stack([
            n, per_word(words.sums(end - start, first)), share(_upper), share(_digits), share(_symbols), share(_stops),
            share(_shouts), words.sums(data >= 0xC0, offsets) / np.maximum(np.diff(offsets), 1), per_word(_distinct(hashes, first)),
            1 - per_word(_distinct(pairs, first)) - (n == 0), per_word(words.sums(end - start <= 3, first)),
            n / (1 + words.sums(data == 10, offsets))], axis=1))
    table = np.concatenate(rows)
    return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(STATISTICS), pa.array(table.ravel()))


def tree_rules(description: str) -> set[Rule]:
    """The path to every node below the root of a tree that Spark describes in words."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [step for step in path if step[0] < len(found[1])]  # deeper lines are indented more
            path.append((len(found[1]), (int(found[2]), found[3] == "<=", float(found[4]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def learn_rules(rows: DataFrame, counts: dict, penalty: float = PENALTY) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules, from ``statistics`` and ``label`` (0 or 1).

    ``counts`` has the number of documents of each class, which the sampled rows are weighted to.
    With labels of one class only, or none, there are no rules.
    """
    total = sum(counts.values())
    if len(counts) < 2:
        return (8.0 if counts.get(1) else -8.0 if counts else 0.0), []
    sampled = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for value, count in sampled.items():
        weight = F.when(F.col("label") == value, counts[value] / total * sum(sampled.values()) / count).otherwise(weight)
    rows = rows.select("label", "statistics", weight.alias("weight"), array_to_vector("statistics").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight", subsamplingRate=0.5,
                                    minInstancesPerNode=5).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return float(np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))), []

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def matches(statistics: pa.Array) -> pa.Array:
        table = statistics.flatten().to_numpy().reshape(len(statistics), -1)
        hits = np.ones((len(table), len(rules)))
        for k, rule in enumerate(rules):
            for number, at_most, bound in rule:
                hits[:, k] *= (table[:, number] <= bound) == at_most
        return pa.ListArray.from_arrays(np.arange(len(hits) + 1, dtype=np.int32) * len(rules), pa.array(hits.ravel()))

    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="weight", standardization=False, maxIter=60)
    model = lasso.fit(rows.select("label", "weight", array_to_vector(matches("statistics")).alias("features")))
    return model.intercept, [(float(w), rule) for w, rule in zip(model.coefficients, rules, strict=True) if w]


def rule_score(statistics: Column, model: tuple[float, list[tuple[float, Rule]]]) -> Column:
    """Probability of label 1 as a Spark expression over the statistics."""
    total = F.lit(model[0])
    for weight, rule in model[1]:
        holds = F.lit(True)
        for number, at_most, bound in rule:
            holds &= statistics[number] <= bound if at_most else statistics[number] > bound
        total += F.when(holds, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, model: tuple[float, list[tuple[float, Rule]]], text: str = "text",
                  into: str = "score") -> DataFrame:
    """Add ``into``: how likely the text is a good one, 0 to 1.  A null text counts as an empty one."""
    return (documents.withColumn(into, text_statistics(text))
            .withColumn(into, rule_score(F.col(into), model)))


def document_quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document of the ``documents`` table, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{table_dir}/labels.parquet").where(F.col("quality").isin(0, 1) & (fold("doc_id", 5) != 0))
              .select("doc_id", F.col("quality").alias("label")))
    sample, counts = sample_per_class(labels, "label", MAX_TRAINING_ROWS)
    known = documents.join(F.broadcast(sample), "doc_id")  # at most some thousand ids
    rows = save(known.repartition(8, "doc_id").select("label", text_statistics("text").alias("statistics")),
                run_folder(spark, "quality-sample"))
    scored = score_quality(documents, learn_rules(rows, counts))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
