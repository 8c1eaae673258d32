"""Linking free-text player names to the roster (full names and aliases).

An exact hit on the normalised name scores 100 and beats all others.  Only names
without one are compared by token-sort ratio at a threshold (80 by default).  Comparing every name
with every roster entry grows with the product of the two; instead:

* A ratio of at least ``T`` between names of ``a`` and ``b`` characters needs a longest common
  subsequence of ``t = T/200 * (a + b)`` characters, so the names share at least that many
  (character, occurrence) tokens.  With all tokens sorted rarest first, two such names share two
  tokens among the first ``a - t + 2`` of one and ``b - t + 2`` of the other.
* Each name is therefore posted under every pair of those tokens, once per partner length, and
  names that meet in a join on (lengths, two tokens) are scored exactly.  No link is lost.
* That takes many rows for a long name, and only broken pages have names of over ``SHORT`` characters.
  A pair with such a name is met by single tokens: a partner has at least ``T / (200 - T)`` of a name's
  characters in common with it, so it has one of all its other tokens and one more.
* :func:`fuzzy_match_names_blocked` uses an index of character 3-grams instead.  Each name is posted under
  its rarest ones, enough to meet every name that has a third of its 3-grams, and may miss a few links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.similarity import normalize_name, sorted_name, token_sort_score_udf
from crease.plans.store import run_folder, save
from crease.sources import feeds, html_pages
from crease.sources.tables import Tables

THRESHOLD = 80
#: Characters up to which names are met by two tokens and both lengths.
SHORT = 30
#: Parts of the queries under one 3-gram.
SLICES = 8


def roster_entries(players: DataFrame, aliases: DataFrame) -> DataFrame:
    """(player_id, matched_name) for every full name and every alias of a known player."""
    names = players.select("player_id", F.col("full_name").alias("matched_name"))
    al = (aliases.join(players.select("player_id"), "player_id")
          .select("player_id", F.col("alias_name").alias("matched_name")))
    return names.unionByName(al).where(F.col("matched_name").isNotNull()).distinct()


def payload_names(landed: DataFrame) -> DataFrame:
    """Distinct player names written in scorecards, lineups and commentary.

    Each payload kind is parsed once and all of its name fields are exploded
    from that one parse.
    """
    api_cards = feeds.scorecard_innings(feeds.payloads(landed, "api", "scorecard")).select(
        F.explode(F.concat(F.transform("inn.inningBatsmen", lambda b: b["player"]["longName"]),
                           F.transform("inn.inningBowlers", lambda b: b["player"]["longName"]))).alias("query"))
    com = feeds.commentary_deliveries(landed).select(
        F.explode(F.array("batsman_name", "bowler_name", "dismissed_name")).alias("query"))
    parts = [api_cards, com,
             html_pages.html_scorecards(landed).select(F.col("batter_name").alias("query")),
             feeds.api_lineups(landed).select(F.col("player_name").alias("query")),
             html_pages.html_lineups(landed).select(F.col("player_name").alias("query"))]
    out = parts[0]
    for c in parts[1:]:
        out = out.unionByName(c)
    return out.where(F.col("query").isNotNull()).distinct()


def _prepared(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("norm", normalize_name(F.col(col))).withColumn("sorted", sorted_name(F.col(col)))


def _rarest_first(names: DataFrame) -> DataFrame:
    """Each distinct ``sorted`` name with its (character, occurrence) tokens, the rarest among all names first."""
    chars = (names.select("sorted").distinct()
             .select("sorted", F.explode(F.regexp_extract_all("sorted", F.lit("(?s)."), F.lit(0))).alias("ch"))
             .groupBy("sorted", "ch").agg(F.count(F.lit(1)).alias("n")))
    tokens = chars.select("sorted", "ch", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k"))
    frequency = tokens.groupBy("ch", "k").agg(F.count(F.lit(1)).alias("names"))
    return (tokens.join(frequency, ["ch", "k"]).groupBy("sorted")
            .agg(F.array_sort(F.collect_list(F.struct("names", "ch", "k"))).alias("tokens")))


def _postings(names: DataFrame, threshold: int, partner_first: bool) -> DataFrame:
    """``sorted`` and ``key``: a hash of both names' lengths and two tokens that the names must share."""
    own, other = F.size("tokens"), F.col("partner")
    lengths = F.sequence(F.ceil(own * threshold / (200 - threshold)).cast("int"),
                         F.floor(own * (200 - threshold) / threshold).cast("int"))
    shared = F.ceil((own + other) * threshold / 200).cast("int")
    pair = [other, own] if partner_first else [own, other]
    place = F.sequence(F.lit(1), F.size("prefix") - 1)
    two = F.flatten(F.transform(place, lambda i: F.transform(
        F.slice("prefix", i + 1, F.size("prefix")), lambda later: F.xxhash64(*pair, F.element_at("prefix", i), later))))
    one = F.transform("prefix", lambda token: F.xxhash64(*pair, token))
    return (names.withColumn("partner", F.explode(lengths)).withColumn("shared", shared)
            .withColumn("prefix", F.slice("tokens", F.lit(1), own - F.col("shared") + F.least("shared", F.lit(2))))
            .select("sorted", F.explode(F.when(F.col("shared") > 1, two).otherwise(one)).alias("key")))


def _long_postings(names: DataFrame, threshold: int) -> DataFrame:
    """``sorted`` and ``key``: tokens of which a name must share one with each partner, however long that is."""
    own = F.size("tokens")
    return (names.where(own * (200 - threshold) > SHORT * threshold)  # a shorter name has no partner over SHORT
            .withColumn("key", F.explode(F.slice("tokens", F.lit(1), own - F.ceil(own * threshold / (200 - threshold)).cast("int") + 1)))
            .select("sorted", "key", own.alias("size")))


def _spread(postings: DataFrame, *key: str) -> DataFrame:
    """``postings`` dealt by ``key`` over all shuffle partitions: a few bytes of them can meet in very many pairs."""
    return postings.repartition(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def candidate_pairs(queries: DataFrame, roster: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Distinct pairs ``qs``, ``rs`` of ``sorted`` names, among them all that reach ``threshold``."""
    tokens = _rarest_first(queries.select("sorted").unionByName(roster.select("sorted")))
    q, r = (tokens.join(names, "sorted", "left_semi") for names in (queries, roster))
    short = F.size("tokens") <= SHORT
    mine = _postings(q.where(short), threshold, False).withColumnRenamed("sorted", "qs")
    theirs = _postings(r.where(short), threshold, True).withColumnRenamed("sorted", "rs")
    long_q = _long_postings(q, threshold).withColumnsRenamed({"sorted": "qs", "size": "a"})
    long_r = _long_postings(r, threshold).withColumnsRenamed({"sorted": "rs", "size": "b"})
    fits = (F.greatest("a", "b") > SHORT) & (F.greatest("a", "b") * threshold <= F.least("a", "b") * (200 - threshold))
    pairs = (_spread(mine, "key").join(theirs, "key").select("qs", "rs")
             .union(_spread(long_q, "key").join(long_r, "key").where(fits).select("qs", "rs")))
    return _spread(pairs.distinct(), "rs")


def _grams(s: F.Column, n: int = 3) -> F.Column:
    """Distinct character n-grams of ``s`` (the whole string when shorter than n)."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - n + 1, F.lit(1))),
                                        lambda i: F.substring(s, i, n)))


def gram_pairs(queries: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct pairs ``qs``, ``rs`` of ``sorted`` names with one of both names' rarest 3-grams in common.

    Names meet under a hash of the gram, so the grams of each pair are tested.  The queries under one gram
    are cut into ``SLICES``, which different tasks compare with the roster.
    """
    grams = (queries.select("sorted").unionByName(roster.select("sorted")).distinct()
             .select("sorted", F.explode(_grams(F.col("sorted"))).alias("gram")))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    rarest = (grams.join(frequency, "gram").groupBy("sorted").agg(F.array_sort(F.collect_list(F.struct("names", "gram"))).alias("g"))
              .select("sorted", F.explode(F.slice("g", F.lit(1), F.size("g") - F.ceil(F.size("g") / 3).cast("int") + 1)).alias("g"))
              .select("sorted", F.hash("g.gram").alias("key")))
    mine = (rarest.join(queries, "sorted", "left_semi").withColumnRenamed("sorted", "qs")
            .withColumn("slice", F.pmod(F.hash("qs"), F.lit(SLICES))))
    theirs = (rarest.join(roster, "sorted", "left_semi").withColumnRenamed("sorted", "rs")
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))))
    pairs = _spread(mine, "key", "slice").join(theirs, ["key", "slice"]).select("qs", "rs").distinct()
    return _spread(pairs, "rs").where(F.arrays_overlap(_grams(F.col("qs")), _grams(F.col("rs"))))


def unlinked(queries: DataFrame, roster: DataFrame) -> DataFrame:
    """The prepared ``queries`` whose normalised name is not in the roster."""
    return queries.join(roster.select("norm"), "norm", "left_anti")


def _link(queries: DataFrame, roster: DataFrame, threshold: int, blocked: bool) -> DataFrame:
    q = _prepared(queries.select("query").distinct(), "query")
    r = _prepared(roster, "matched_name")
    exact = (q.select("query", "norm").join(r.select("player_id", "matched_name", "norm"), "norm")
             .select("query", "player_id", "matched_name", F.lit(100).alias("score"), F.lit(0).alias("tier")))
    others = unlinked(q, r)
    pairs = gram_pairs(others, r) if blocked else candidate_pairs(others, r, threshold)
    alike = pairs.withColumn("score", token_sort_score_udf("qs", "rs")).where(F.col("score") >= threshold)
    scored = (alike.join(others.select("query", F.col("sorted").alias("qs")), "qs")
              .join(r.select("player_id", "matched_name", F.col("sorted").alias("rs")), "rs"))
    scored = scored.select("query", "player_id", "matched_name", "score", F.lit(1).alias("tier"))
    best = (exact.unionByName(scored).groupBy("query")
            .agg(F.min_by(F.struct("player_id", "matched_name", "score"),
                          F.struct("tier", (-F.col("score")).alias("s"), "player_id", "matched_name")).alias("b")))
    return (queries.select("query").distinct().join(best, "query", "left")
            .select("query", F.col("b.player_id").alias("player_id"), F.col("b.matched_name").alias("matched_name"),
                    F.col("b.score").cast("int").alias("score")))


def fuzzy_match_names(queries: DataFrame, roster: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Best roster link per query name: exact hit, else best ratio at or above the threshold."""
    return _link(queries, roster, threshold, blocked=False)


def fuzzy_match_names_blocked(queries: DataFrame, roster: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """As :func:`fuzzy_match_names`, comparing only names that share a rare character 3-gram."""
    return _link(queries, roster, threshold, blocked=True)


# ---------------------------------------------------------------- jobs

def _link_stored(spark: SparkSession, base_dir: str, job: str, blocked: bool) -> DataFrame:
    """Link the payloads' names to the roster; both are read several times, so each is written once first."""
    t = Tables(spark, base_dir)
    folder = run_folder(spark, job)
    return _link(save(payload_names(t.landed_payloads), f"{folder}/names"),
                 save(roster_entries(t.players, t.player_aliases), f"{folder}/roster"), THRESHOLD, blocked)


def fuzzy_match_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _link_stored(spark, base_dir, "fuzzy_match_names", blocked=False)


def fuzzy_match_names_blocked_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _link_stored(spark, base_dir, "fuzzy_match_names_blocked", blocked=True)
