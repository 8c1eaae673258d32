"""Exporting league tables to CSV, Parquet or JSON-lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.store import run_folder, write_counted
from crease.sources.tables import SCHEMAS, Tables

EXPORT_TABLES = ["fixtures", "players", "teams", "venues", "playing_xi"]
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: Options of each format under which a table reads back exactly as it was written.
FORMATS = {"csv": {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", **_TIMES},
           "parquet": {}, "json": _TIMES}


def export_tables(tables: dict[str, DataFrame], output: str, fmt: str = "parquet",
                  season: int | None = None) -> DataFrame:
    """Write one folder per non-empty table; ``season`` filters fixtures only.

    Returns (table_name, rows_written, written).  CSV folders carry a header
    line; JSON is one record per line.  :func:`read_export` reads a folder back.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {sorted(FORMATS)}")
    spark = next(iter(tables.values())).sparkSession
    report = []
    for name in EXPORT_TABLES:
        df = tables[name]
        if name == "fixtures" and season is not None:
            df = df.where(F.col("season") == season)
        written = not df.isEmpty()
        rows = write_counted(df, f"{output.rstrip('/')}/{name}", fmt, **FORMATS[fmt]) if written else 0
        report.append((name, rows, written))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, written boolean")


def read_export(spark: SparkSession, output: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The exported table ``name`` with its columns and types.

    In CSV, values may span lines, and NULL is nothing at all while an empty text is two quotes: a null
    marker that no text has keeps them apart.
    """
    more = {"multiLine": "true", "nullValue": "\0"} if fmt == "csv" else {}
    return spark.read.format(fmt).schema(SCHEMAS[name]).options(**FORMATS[fmt], **more).load(f"{output.rstrip('/')}/{name}")


def export_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return export_tables({n: getattr(t, n) for n in EXPORT_TABLES}, run_folder(spark, "export"), "parquet")


EXPORT_TABLES_SQL = """
SELECT table_name, rows_written, rows_written > 0 AS written FROM (
    SELECT 'fixtures' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM fixtures
    UNION ALL SELECT 'players', count(*) FROM players
    UNION ALL SELECT 'teams', count(*) FROM teams
    UNION ALL SELECT 'venues', count(*) FROM venues
    UNION ALL SELECT 'playing_xi', count(*) FROM playing_xi)
"""
