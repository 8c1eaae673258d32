"""Who is injured, suspended or available, by the latest injury news that names the player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.news import article_text, entity_columns, first_seen_articles, has_keyword

WORD = r"[\p{L}\p{N}]+"


def _plain(text: str) -> Column:
    """Lower case, trimmed, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+", " "))


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def player_names(players: DataFrame, player_aliases: DataFrame) -> DataFrame:
    """Each ``name`` with the one player it means: the smallest id with it as full name, else as alias.

    Aliases of unknown players and names without a letter or digit mean nobody.
    """
    full = players.select(_plain("full_name").alias("name"), F.struct(F.lit(0).alias("rank"), "player_id").alias("player"))
    alias = player_aliases.join(players.select("player_id"), "player_id", "left_semi").select(
        _plain("alias_name").alias("name"), F.struct(F.lit(1).alias("rank"), "player_id").alias("player"))
    return (full.unionByName(alias).where(F.col("name").rlike(WORD)).groupBy("name").agg(F.min("player").alias("player"))
            .select("name", "player.player_id"))


def named_players(articles: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct ``url`` and ``player_id``: whose name stands in the title or text as whole words.

    Articles meet only names whose first two words (or only word) they have side by side; the whole
    name is looked for in those.
    """
    bodies = articles.select("url", F.concat(_plain("title"), F.lit("\u0001"), _plain("text")).alias("body"))
    words = bodies.select("url", _words("body").alias("w"))
    pairs = F.zip_with("w", F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.concat_ws(" ", a, b))
    keys = words.select("url", F.explode(F.array_distinct(F.concat("w", pairs))).alias("key"))
    keyed = names.withColumn("key", F.array_join(F.slice(_words("name"), 1, 2), " "))
    met = keys.join(keyed, "key").select("url", "name", "player_id")
    quoted = F.concat(F.lit("\\Q"), F.replace("name", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    return met.join(bodies, "url").where(F.rlike("body", whole)).select("url", "player_id").distinct()


def player_availability(news_pages: DataFrame, players: DataFrame, player_aliases: DataFrame, stage=None) -> DataFrame:
    """The latest reported status per player and season, with the article that reports it.

    Only injury articles with a status and a date count, each URL by its first copy.  ``stage(df,
    name)``, when given, writes the parsed articles once, as they are read three times.
    """
    parsed = article_text(news_pages, keep=("published_at", "fetched_at")).where(has_keyword(F.col("title")))
    found = entity_columns(F.col("text"))
    articles = (first_seen_articles(parsed).withColumns({name: found[name] for name in ("status", "injury_types", "confidence")})
                .withColumn("reported", F.coalesce("published_at", "fetched_at")).where("status IS NOT NULL AND reported IS NOT NULL"))
    if stage is not None:
        articles = stage(articles, "injury_articles")
    reports = articles.select("url", "status", "injury_types", "confidence", "reported").join(
        named_players(articles, player_names(players, player_aliases)), "url")
    newest = F.struct(-F.unix_micros("reported"), "url")
    return (reports.groupBy("player_id", F.year("reported").alias("season"))
            .agg(F.min_by(F.struct("status", "injury_types", "confidence", F.col("url").alias("source_url"),
                                   F.col("reported").alias("last_updated")), newest).alias("latest"))
            .select("player_id", "season", "latest.*"))
