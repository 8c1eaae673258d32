"""Injury news: listing headlines, article text, entity extraction, article store.

Listing and article pages are parsed in ``mapInPandas`` tasks that return
raw text; keyword filters, link fixing and entity extraction are Spark
column expressions over that text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import html
from crease.functions.numbering import number_rows
from crease.functions.text import strip
from crease.sources.tables import Tables

# Headline keywords that mark a story as injury or availability news.
INJURY_KEYWORDS = [
    "injury", "injured", "ruled out", "replaced by", "replacement",
    "withdrawn", "unavailable", "sidelined", "hamstring", "shoulder",
    "knee", "back", "groin", "calf", "ankle", "concussion", "fracture",
    "surgery", "rehabilitation", "fitness", "recovery", "pull out",
    "miss", "absent", "doubtful", "strain", "tear", "sprain",
    "impact player", "squad change", "released", "traded",
]

# Franchise names and codes looked for in article text, in this order.
FRANCHISES = [
    "Chennai Super Kings", "CSK",
    "Mumbai Indians", "MI",
    "Royal Challengers Bengaluru", "Royal Challengers Bangalore", "RCB",
    "Kolkata Knight Riders", "KKR",
    "Sunrisers Hyderabad", "SRH",
    "Delhi Capitals", "DC",
    "Rajasthan Royals", "RR",
    "Punjab Kings", "PBKS",
    "Gujarat Titans", "GT",
    "Lucknow Super Giants", "LSG",
]

# Injury kinds looked for in article text, in this order.
INJURY_TYPES = [
    "hamstring", "shoulder", "knee", "back", "groin", "calf", "ankle",
    "concussion", "fracture", "finger", "thumb", "elbow", "hip",
    "quadriceps", "abdominal", "side strain", "stress fracture",
    "tendon", "ligament", "ACL", "MCL", "muscle", "sprain", "strain",
]

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Date forms recognised in article text, searched pattern by pattern.
DATE_PATTERNS = [
    rf"\d{{1,2}}\s+(?:{_MONTHS})\s+\d{{4}}",
    rf"(?:{_MONTHS})\s+\d{{1,2}},?\s+\d{{4}}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{1,2}/\d{1,2}/\d{4}",
]

# Availability status: the first group whose pattern hits the lower-cased text.
STATUS_PATTERNS = [
    ("injured", r"ruled\s+out|sidelined|miss(?:es|ing)|withdrawn"),
    ("available", r"return|recover|fit|available|back\s+in"),
    ("suspended", r"suspend|ban"),
    ("unavailable", r"replace|traded|released"),
]

ARTICLE_TEXT_LIMIT = 5000

# ---------------------------------------------------------------- page extraction

LISTING_SCHEMA = "page_id long, site string, page_url string, card int, title string, href string"


def _listing_cards(root: html.Node, site: str) -> list[tuple[str | None, str]]:
    out = []
    if site == "alpha":
        for card in root.select(lambda n: n.is_("a", "story-card")):
            head = html.first_of(card, lambda n: n.tag == "h3", lambda n: n.tag == "h2")
            link = card.attrs.get("href") or ((card.select_one(lambda n: n.tag == "a") or card).attrs.get("href"))
            out.append((head.text() if head else None, link or ""))
    elif site == "beta":
        for card in root.select(lambda n: n.is_("a", "cb-nws-hdln-ancr")):
            head = html.first_of(card, lambda n: n.tag == "h3", lambda n: n.tag == "h2") or card
            out.append((head.text(), card.attrs.get("href") or ""))
    elif site == "gamma":
        for card in root.select(lambda n: n.is_("div", "news-card")):
            head = html.first_of(card, lambda n: n.tag == "h2", lambda n: n.tag == "h3")
            link = card.select_one(lambda n: n.tag == "a")
            out.append((head.text() if head else None, (link.attrs.get("href") if link else "") or ""))
    return out


def _listings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for pid, site, url, page in zip(pdf["id"], pdf["site"], pdf["url"], pdf["html"]):
            for i, (title, href) in enumerate(_listing_cards(html.parse(page), site)):
                rows.append((pid, site, url, i + 1, title, href))
        yield pd.DataFrame(rows, columns=["page_id", "site", "page_url", "card", "title", "href"])


def _article(page: str | None) -> tuple[str, str]:
    root = html.parse(page)
    body = html.first_of(root, lambda n: n.tag == "article", lambda n: n.is_("div", "story-content"),
                         lambda n: n.is_("div", "article-body"), lambda n: n.is_("div", "cb-nws-dtl"))
    if body is None:
        body = root.select_one(lambda n: n.tag == "body")
    title = html.first_of(root, lambda n: n.tag == "h1", lambda n: n.is_("h2", "article-title"))
    return (title.text() if title else ""), (body.text("\n") if body else "")


@F.pandas_udf(T.StructType([T.StructField("title", T.StringType()), T.StructField("text", T.StringType())]))
def _parsed_articles(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_article(page) for page in pages], columns=["title", "text"])


#: Declared so that a filter on title or text does not make Spark parse each page a second time.
_parsed_articles = _parsed_articles.asNondeterministic()


# ---------------------------------------------------------------- operators

def has_keyword(text: F.Column) -> F.Column:
    low = F.lower(text)
    return F.exists(F.array(*[F.lit(k) for k in INJURY_KEYWORDS]), lambda k: low.contains(k))


def injury_headlines(news_pages: DataFrame) -> DataFrame:
    """Injury-related headlines of listing pages, with absolute links."""
    listings = news_pages.where(F.col("kind") == "listing").select("id", "site", "url", "html")
    cards = listings.mapInPandas(_listings, LISTING_SCHEMA)
    title = strip(F.col("title"))
    host = F.regexp_extract("page_url", r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    href = F.col("href")
    url = F.when((href != "") & ~href.startswith("http"), F.concat(host, href)).otherwise(href)
    return (cards.where(F.col("title").isNotNull() & has_keyword(title))
            .select("page_id", "card", title.alias("title"), url.alias("url"), "site"))


def article_text(news_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Title and newline-joined body text of every article page, and page columns to ``keep``."""
    arts = news_pages.where(F.col("kind") == "article").select("id", "url", *keep, _parsed_articles("html").alias("a"))
    return arts.select("id", "url", "a.title", "a.text", *keep)


def entity_columns(text: F.Column) -> dict[str, F.Column]:
    """Teams, injury kinds, dates, a status and a confidence, as columns over article text."""
    text = F.coalesce(text, F.lit(""))
    low = F.lower(text)
    teams = F.filter(F.array(*[F.lit(t) for t in FRANCHISES]), lambda t: low.contains(F.lower(t)))
    kinds = F.filter(F.array(*[F.lit(t) for t in INJURY_TYPES]), lambda t: low.contains(F.lower(t)))
    dates = F.concat(*[F.regexp_extract_all(text, F.lit("(?i)" + p), 0) for p in DATE_PATTERNS])
    status = None
    for name, pattern in STATUS_PATTERNS:
        status = F.when(low.rlike(pattern), name) if status is None else status.when(low.rlike(pattern), name)
    signals = ((F.size(kinds) > 0).cast("int") + (F.size(teams) > 0).cast("int")
               + status.isNotNull().cast("int") + (F.size(dates) > 0).cast("int"))
    return {"teams": teams, "injury_types": kinds, "dates": dates, "status": status, "confidence": signals / 4.0}


def injury_entities(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Teams, injury kinds, dates, a status and a confidence from article text."""
    return articles.select("id", F.array().cast("array<string>").alias("players"),
                           *[column.alias(name) for name, column in entity_columns(F.col(text_col)).items()])


def first_seen_articles(articles: DataFrame) -> DataFrame:
    """One article per URL (exact text): the earliest fetched_at, then lowest id."""
    return (articles.groupBy("url")
            .agg(F.min_by(F.struct(*[c for c in articles.columns if c != "url"]),
                          F.struct("fetched_at", "id")).alias("r"))
            .select("url", "r.*"))


def recent_articles(news_pages: DataFrame) -> DataFrame:
    """The article store: first copy per URL, text cut to 5,000 characters, ranked newest first."""
    first = first_seen_articles(article_text(news_pages, keep=("published_at", "fetched_at")))
    found = entity_columns(F.col("text"))
    j = first.withColumns({name: found[name] for name in ("status", "confidence")})
    ranked = number_rows(j.withColumn("_hour", F.date_trunc("hour", "fetched_at")), [], ["_hour"],
                         [F.col("_hour").desc_nulls_last()], [F.col("fetched_at").desc_nulls_last(), F.col("url").asc()], "recency")
    return ranked.select("url", "title", F.substring("text", 1, ARTICLE_TEXT_LIMIT).alias("content_text"),
                         "published_at", F.col("fetched_at").alias("scraped_at"), "status", "confidence", "recency")


def latest_recent_articles(store: DataFrame, limit: int = 50) -> DataFrame:
    """The default read of the store: the newest ``limit`` articles."""
    return store.where(F.col("recency") <= limit)


# ---------------------------------------------------------------- jobs

def injury_headlines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return injury_headlines(Tables(spark, base_dir).news_pages)


def article_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_text(Tables(spark, base_dir).news_pages)


def injury_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return injury_entities(article_text(Tables(spark, base_dir).news_pages))


def recent_articles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_articles(Tables(spark, base_dir).news_pages)
