"""Reading back landed pages: the newest copy per reference, and paged commentary in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import Tables

SNAPSHOT_KEY = ["source", "kind", "ref_id", "page"]
OLDEST = "0001-01-01 00:00:00"


def landing_order() -> F.Column:
    """Order of landed copies: scrape time (a missing time counts as oldest), then id."""
    return F.struct(F.coalesce(F.col("scraped_at"), F.to_timestamp(F.lit(OLDEST))).alias("t"), F.col("id"))


def latest_snapshots(landed: DataFrame) -> DataFrame:
    """One row per (source, kind, ref_id, page): the greatest scraped_at, ties to the greatest id.

    Landing order does not matter, so a late-landed older copy never
    replaces a newer one; ``versions`` counts the landed copies.
    """
    return (landed.groupBy(*SNAPSHOT_KEY)
            .agg(F.max_by(F.struct("id", "scraped_at", "payload"), landing_order()).alias("r"),
                 F.count(F.lit(1)).alias("versions"))
            .select(*SNAPSHOT_KEY, "r.id", "r.scraped_at", "r.payload", "versions"))


def latest_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_snapshots(Tables(spark, base_dir).landed_payloads)


LATEST_SNAPSHOTS_SQL = """
SELECT source, kind, ref_id, page, r.id, r.scraped_at, r.payload, versions
FROM (SELECT source, kind, ref_id, page,
             arg_max({'id': id, 'scraped_at': scraped_at, 'payload': payload},
                     (coalesce(scraped_at, TIMESTAMP '0001-01-01 00:00:00'), id)) AS r,
             count(*) AS versions
      FROM landed_payloads GROUP BY source, kind, ref_id, page)
"""
