"""Score toxicity with a weighted grammar of finite-state patterns over clauses.

Five small transducers read the words of a clause by their kind: one for negations, one for
reported speech, one for targets (who is spoken to), one for threats and one for insults.  Each
rewrites what it reads for the next one; composed, they are a single table of transitions.  A
clause weighs what its heaviest path through that table does.

Insults and their stems are learned from labelled documents, as is how much a target, a negation
or reported speech changes them; the other kinds are closed classes of words.  The score of a text
is a logistic function of its heaviest clause and of the sum of its clauses, fitted to the labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.training import fold, sample_per_class
from crease.plans.store import run_folder, save

#: Labelled documents of each class to learn from, at most (more or less: they are chosen by hash).
MAX_TRAINING_ROWS = 2500
STEM_LENGTHS = (4, 5, 6)
#: An insult stands in at least so many different places of toxic texts, and is this much likelier there.
MIN_PLACES, MIN_LOG_RATIO = 12, 3.0

# Closed word classes in English, German, French and Spanish.
THREATS = frozenset("kill kills killing hurt hurting destroy destroying beat beating burn burning shoot shooting stab stabbing "
                    "töten töte umbringen umbringe schlagen schlage verbrennen verbrenne erschießen erschieße "
                    "tuer tue tuerai frapper frapperai brûler brûlerai matar mataré golpear golpearé quemar quemaré".split())
TARGETS = frozenset("you your yourself they them he him she her du dich dir euch sie tu toi te vous ils tú ti usted ellos".split())
NEGATIONS = frozenset("not no never nor isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás".split())
REPORTS = frozenset("said says wrote writes called quoted claims sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
KINDS = {word: kind for kind, words in (("threat", THREATS), ("target", TARGETS), ("report", REPORTS), ("negation", NEGATIONS))
         for word in words}
SYMBOLS = ("insult", "threat", "target", "negation", "report", "word")
#: What each mark multiplies the weight of an insult or threat by, before anything is learned, and its limits.
MARKS = {"targeted": (1.25, 1.0, 1.5), "negated": (0.6, 0.1, 1.0), "reported": (0.7, 0.1, 1.0), "threat": (4.0, 0.0, 8.0)}
#: A mark's learned share of toxic texts starts from so many texts like all others.
PRIOR_TEXTS = 20
_clause_end = re.compile(r"[.,;:!?\n|]")
_word = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Transducer(NamedTuple):
    """``arcs[state][symbol]`` lists (next state, symbol written, marks); ``None`` is any other symbol, which is copied."""

    starts: tuple
    ends: frozenset
    arcs: dict

    def steps(self, state, symbol: str) -> Iterator[tuple]:
        arcs = self.arcs[state]
        for after, written, marks in arcs.get(symbol, arcs.get(None, ())):
            yield after, written or symbol, marks


def _copy(state) -> list[tuple]:
    return [(state, None, ())]


#: A negation weakens insults and lifts threats among the two words after it.
NEGATED = Transducer((0,), frozenset({0, 1, 2}), {0: {"negation": [(2, "word", ())], None: _copy(0)}} | {
    left: {"negation": [(2, "word", ())], "insult": [(left - 1, "insult", ("negated",))], "threat": [(left - 1, "word", ())],
           None: _copy(left - 1)} for left in (1, 2)})
#: What follows a word of saying is someone else's.
REPORTED = Transducer((0,), frozenset({0, 1}), {
    0: {"report": [(1, "word", ())], None: _copy(0)},
    1: {"insult": [(1, "insult", ("reported",))], "threat": [(1, "threat", ("reported",))], None: _copy(1)}})
#: Either no target counts, and then threats are none, or one has to stand anywhere in the clause.
TARGETED = Transducer(("none", "awaited"), frozenset({"none", "met"}), {
    "none": {"threat": [("none", "word", ())], None: _copy("none")}} | {
    state: {"target": [("met", "word", ())], "insult": [(state, "insult", ("targeted",))], None: _copy(state)}
    for state in ("awaited", "met")})
#: Only the first threat of a clause counts.
THREATENING = Transducer((0,), frozenset({0, 1}), {
    0: {"threat": [(1, "weight", ("threat",))], None: _copy(0)}, 1: {"threat": [(1, "word", ())], None: _copy(1)}})
INSULTING = Transducer((0,), frozenset({0}), {0: {"insult": [(0, "weight", ("insult",))], None: _copy(0)}})
PARTS = (NEGATED, REPORTED, TARGETED, THREATENING, INSULTING)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that writes what ``second`` makes of the output of ``first``."""
    starts = tuple((a, b) for a in first.starts for b in second.starts)
    arcs, open_ = {}, list(starts)
    while open_:
        state = open_.pop()
        if state not in arcs:
            arcs[state] = {symbol: [((a, b), written, marks + more) for a, middle, marks in first.steps(state[0], symbol)
                                    for b, written, more in second.steps(state[1], middle)] for symbol in SYMBOLS}
            open_ += [after for found in arcs[state].values() for after, _, _ in found]
    return Transducer(starts, frozenset(s for s in arcs if s[0] in first.ends and s[1] in second.ends), arcs)


GRAMMAR = reduce(compose, PARTS)


class Grammar:
    """Finds and weighs clauses; ``insults`` maps words, and stems ending in ``*``, to weights."""

    def __init__(self, insults: dict[str, float], marks: dict[str, float] | None = None):
        self.insults = insults
        self.stems = sorted({len(term) - 1 for term in insults if term.endswith("*")})
        self.automaton = ahocorasick.Automaton()
        for term in {term.removesuffix("*") for term in insults} | THREATS:
            self.automaton.add_word(term, len(term))
        self.automaton.make_automaton()
        factor = {"insult": 1.0} | {mark: usual for mark, (usual, _, _) in MARKS.items()} | (marks or {})
        self.table = {state: {symbol: [(after, math.prod(factor[m] for m in used) if written == "weight" else 0.0, used)
                                       for after, written, used in found] for symbol, found in arcs.items()}
                      for state, arcs in GRAMMAR.arcs.items()}

    def weight(self, word: str) -> float:
        terms = [word, *[word[:n] + "*" for n in self.stems if len(word) > n]]
        return max((self.insults.get(term, 0.0) for term in terms), default=0.0)

    def symbols(self, clause: str) -> Iterator[tuple[str, float]]:
        """Kind and own weight of each word."""
        for word in _word.findall(clause):
            kind = KINDS.get(word)
            weight = 1.0 if kind else self.weight(word)
            yield kind or ("insult" if weight else "word"), weight

    def heaviest_path(self, clause: str) -> tuple[float, frozenset]:
        """Weight of the clause, and the marks of all that adds to it."""
        paths = {start: (0.0, frozenset()) for start in GRAMMAR.starts}
        for symbol, weight in self.symbols(clause):
            longer: dict = {}
            for state, (total, marks) in paths.items():
                for after, factor, used in self.table[state][symbol]:
                    reached = total + factor * weight
                    if after not in longer or reached > longer[after][0]:
                        longer[after] = reached, marks.union(used) if factor else marks
            paths = longer
        return max((path for state, path in paths.items() if state in GRAMMAR.ends), key=lambda path: path[0])

    def read(self, clause: str) -> float:
        return self.heaviest_path(clause)[0]

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of the clauses that weigh anything."""
        found, text, done = [], text.lower(), 0
        for last, size in self.automaton.iter(text):
            start = last - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            end = _clause_end.search(text, last)
            end = end.start() if end else len(text)
            begin = max(text.rfind(mark, done, start) for mark in ".,;:!?\n|") + 1
            begin = max(begin, done)
            if weight := self.read(text[begin:end]):
                found.append((begin, end, weight))
            done = end
        return found


def term_places(texts: DataFrame) -> DataFrame:
    """For each word and stem in how many different places it stands, by ``label``: column ``n``.

    A place is the word with the one after it, counted once however often it repeats, so passages
    copied from text to text do not make their words look typical.
    """
    tokens = texts.select("label", F.split(F.lower("text"), r"[^\p{L}]+").alias("t"))
    pairs = tokens.select("label", F.explode(F.arrays_zip(F.col("t").alias("word"), F.slice("t", F.lit(2), F.size("t")).alias("next"))).alias("p"))
    places = pairs.select("label", F.col("p.word").alias("word"), F.col("p.next").alias("next")).where("word <> ''").distinct()
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    return (places.select("label", F.explode(F.array("word", *stems)).alias("term")).where("term IS NOT NULL")
            .groupBy("term").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))


def learn_insults(texts: DataFrame) -> dict[str, float]:
    """Words and stems typical of toxic texts, with the logarithm of how much likelier they are there."""
    places = term_places(texts)
    rows = places.where(F.col("toxic") >= MIN_PLACES).withColumn(
        "weight", F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))).where(F.col("weight") >= MIN_LOG_RATIO).collect()
    found = {row["term"]: row["weight"] for row in rows}
    covered = lambda term: any(term.removesuffix("*")[:n] + "*" in found for n in STEM_LENGTHS if n < len(term.removesuffix("*")))
    return {term: min(weight, 8.0) for term, weight in found.items() if not covered(term)}


def _clause_udf(insults: dict[str, float], marks: dict[str, float]):
    made: list[Grammar] = []

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def clause_weights(texts: pa.Array) -> pa.Array:
        """The heaviest clause, and the logarithm of one plus the sum of all clauses."""
        if not made:
            made.append(Grammar(insults, marks))
        weights = [[w for _, _, w in made[0].clauses(t.as_py() or "")] for t in texts]
        return pa.array([[max(w, default=0.0), math.log1p(sum(w))] for w in weights], pa.list_(pa.float64()))
    return clause_weights


def learn_marks(texts: DataFrame, insults: dict[str, float]) -> dict[str, float]:
    """How much each mark changes a weight: log-odds that a text with such a clause is toxic, against any text with an insult.

    Marks that hardly any text has keep about their usual factor.
    """
    @F.arrow_udf(T.ArrayType(T.StringType()))
    def marks_of(batch: pa.Array) -> pa.Array:
        grammar = Grammar(insults)
        found = []
        for text in batch.to_pylist():
            low = text.lower()
            found.append(sorted({m for a, b, _ in grammar.clauses(low) for m in grammar.heaviest_path(low[a:b])[1]}))
        return pa.array(found, pa.list_(pa.string()))

    seen = {row["mark"]: (row["toxic"], row["n"]) for row in texts.select("label", F.explode(marks_of("text")).alias("mark"))
            .groupBy("mark").agg(F.sum("label").alias("toxic"), F.count("label").alias("n")).collect()}
    toxic, n = seen.get("insult", (0, 0))
    usual = max(1.0, math.log((toxic + 1) / (n - toxic + 1)))  # log-odds of a text with any insult
    learned = {}
    for mark, (factor, least, most) in MARKS.items():
        unit = 1.0 if mark == "threat" else usual
        prior = 1 / (1 + math.exp(-factor * unit))
        toxic, n = seen.get(mark, (0, 0))
        share = (toxic + PRIOR_TEXTS * prior) / (n + PRIOR_TEXTS)
        learned[mark] = min(max(math.log(share / (1 - share)) / unit, least), most)
    return learned


def fit_toxicity(texts: DataFrame, counts: dict) -> tuple[dict[str, float], dict[str, float]]:
    """Insults with their weights, and all other weights by name, from ``text`` and ``label``.

    The others are those of the marks, the ``intercept``, and those of the ``heaviest`` clause and
    of the ``total``.  ``counts`` has the number of documents of each class.  With labels of one
    class only, or none, every text scores alike.
    """
    if len(counts) < 2:
        return {}, {"intercept": 8.0 if counts.get(1) else -8.0, "heaviest": 0.0, "total": 0.0}
    insults = learn_insults(texts)
    marks = learn_marks(texts, insults)
    sampled = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for value, count in sampled.items():
        weight = F.when(F.col("label") == value, counts[value] / sum(counts.values()) * sum(sampled.values()) / count).otherwise(weight)
    rows = texts.select("label", weight.alias("weight"), array_to_vector(_clause_udf(insults, marks)("text")).alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False).fit(rows)
    heaviest, total = map(float, model.coefficients)
    return insults, marks | {"intercept": float(model.intercept), "heaviest": heaviest, "total": total}


def score_toxicity(text: Column, model: tuple[dict[str, float], dict[str, float]]) -> Column:
    """How likely a text is toxic, 0 to 1.  A null text counts as an empty one."""
    insults, weights = model
    clauses = _clause_udf(insults, {mark: weights[mark] for mark in MARKS if mark in weights})(text)
    return F.transform(F.array(clauses), lambda c: 1 / (1 + F.exp(-(
        weights["intercept"] + weights["heaviest"] * c[0] + weights["total"] * c[1]))))[0]


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from three quarters of the labels."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    labels = (spark.read.parquet(f"{table_dir}/labels.parquet").where(F.col("toxic").isin(0, 1) & (fold("doc_id", 4) != 2))
              .select("doc_id", F.col("toxic").alias("label")))
    sample, counts = sample_per_class(labels, "label", MAX_TRAINING_ROWS)
    known = documents.join(F.broadcast(sample), "doc_id")  # at most some thousand ids
    texts = save(known.where("text IS NOT NULL").select("label", "text").repartition(8),
                 run_folder(spark, "toxicity-sample"))
    scored = documents.withColumn("score", score_toxicity(F.col("text"), fit_toxicity(texts, counts)))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
