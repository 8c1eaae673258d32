"""Allow or block pages by url rules, and pages without a rule by the reputation of their host.

Pages that a rule decides are the labelled outcomes.  The share of blocked pages of a host is
shrunk towards that of its registered domain, that one towards the suffix, and that one towards
all pages, each by a beta prior fitted to the groups of its level.  A host's other pages are
blocked when even the lower bound of its rate is above one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.shrinkage import prior_strength
from crease.plans.store import run_folder, save

#: (verdict, rule): a host, which stands for its subdomains too, and the beginning of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"))
LEVELS = ("suffix", "domain", "host")
#: Suffixes of two parts under which domains are registered, where no table of suffixes is given.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.in", "co.nz", "com.br", "co.za")


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_registered_domain(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add ``suffix`` and ``domain`` to rows with distinct ``host``.

    ``suffixes`` has a column ``suffix``, such as the entries of a public suffix list; the longest
    one that a host ends with counts, else its last part.  The domain has one part more.  A port is
    no part of either, and a numeric address is its own suffix and domain.
    """
    spark = hosts.sparkSession
    known = (spark.createDataFrame([(s,) for s in TWO_PART_SUFFIXES], "suffix string") if suffixes is None
             else suffixes.select("suffix")).where("suffix IS NOT NULL").distinct()
    named = hosts.withColumn("_name", F.regexp_replace("host", ":[0-9]*$", ""))
    parts = F.split("_name", r"\.")
    tails = named.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
        F.array_join(F.slice(parts, n, F.size(parts)), ".").alias("suffix"), n.alias("from")))).alias("tail")).select("host", "tail.*")
    longest = tails.join(known, "suffix").groupBy("host").agg(F.min_by("suffix", "from").alias("_known"))
    suffix = F.when(F.col("_name").rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*)$"), F.col("_name")) \
        .otherwise(F.coalesce("_known", F.substring_index("_name", ".", -1)))
    return (named.join(longest, "host", "left").withColumn("suffix", suffix)
            .withColumn("domain", F.expr("substring_index(_name, '.', -1 - size(split(suffix, '[.]')))")).drop("_name", "_known"))


def host_reputation(outcomes: DataFrame, z: float = 1.64, suffixes: DataFrame | None = None) -> DataFrame:
    """``host``, posterior ``block_rate`` and its lower ``bound``, from ``host`` and ``blocked`` (0, 1 or unknown)."""
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.count_if(F.col("blocked") == 1).alias("k"))
    hosts = with_registered_domain(hosts, suffixes)
    hosts = save(hosts, run_folder(outcomes.sparkSession, "host-outcomes"))
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    rates = hosts.withColumn("rate", F.lit(((k or 0) + 0.5) / ((n or 0) + 1)))
    for level in LEVELS:
        groups = rates.groupBy(level).agg(F.sum("n").alias("group_n"), F.sum("k").alias("group_k"),
                                          F.first("rate").alias("prior"))
        strength = prior_strength(groups, "group_n", "group_k", F.col("prior"))
        shrunk = groups.select(level, ((F.col("group_k") + strength * F.col("prior")) / (F.col("group_n") + strength))
                               .alias("rate"), (F.col("group_n") + strength).alias("evidence"))
        rates = rates.drop("rate", "evidence").join(shrunk, level)
    rate = F.col("rate")
    return rates.select("host", rate.alias("block_rate"),
                        (rate - z * F.sqrt(rate * (1 - rate) / (F.col("evidence") + 1))).alias("bound"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, suffixes: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_rate`` of every page.

    A null url and one without ``://`` have an empty host, no rule and no reputation, and are
    allowed.  A host without labelled pages has its domain's rate.  Repeated rows all stay.
    """
    host, path = lower_ascii(url_part(F.col("url"), 1)), url_part(F.col("url"), 2)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    outcomes = judged.where("host <> ''").select("host", (F.col("found.verdict") == "block").cast("int").alias("blocked"))
    by_host = F.when(F.col("bound") > 0.5, "block").otherwise("allow")
    return judged.join(host_reputation(outcomes, suffixes=suffixes), "host", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "block_rate")


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Verdict on every url of the ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url"))
