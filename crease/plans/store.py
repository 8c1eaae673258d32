"""Writing job outputs: every run writes to its own new folder under the shared root."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crease.session import scratch_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's ``spark.checkpoint.dir``."""
    return scratch_dir(spark, job)


def save(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
         mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table read back (which also cuts the lineage)."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path) if fmt == "parquet" \
        else df.sparkSession.read.format(fmt).load(path)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> int:
    """Write ``df`` and return its number of rows, counted in the pass that writes them."""
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").format(fmt).options(**options).save(path)
    return rows.get["n"]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
     .parquet(path))
