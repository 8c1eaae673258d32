"""From raw documents to a training mix, in five stages that each write a table and pass it on.

``run(spark, table_dir)`` applies all stages to the ``documents`` table.  Stages can be run one by one:
each takes the session, the documents its predecessor kept and the folder of tables, and returns
documents with their columns unchanged; the last one adds what the mix takes of each document.  Columns
may be null and of any name, rows may repeat, and a stage without documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.decontaminate import find_passages
from crease.llm.host_rules import judge
from crease.llm.mixing import mix, word_count
from crease.llm.near_duplicates import near_duplicate_groups
from crease.llm.personal_data import redacted
from crease.plans.store import run_folder, save


def _columns(documents: DataFrame) -> list:
    return [F.col(f"`{name}`") for name in documents.columns]


def _new_name(documents: DataFrame, name: str) -> str:
    """``name``, made longer until the table has no such column."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame, row: str, job: str) -> DataFrame:
    """The documents, written with ``row``: a number of each row, as ids may be null or repeat."""
    return save(docs.withColumn(row, F.monotonically_increasing_id()), run_folder(spark, job))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rules, null and short texts among them, and those of hosts that keep breaking rules."""
    quality = _new_name(docs, "quality")
    return judge(docs, into=quality).where(F.col(f"{quality}.kept")).select(*_columns(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, null last.

    Texts without words are like no other; of those, only rows that repeat an id are dropped.
    """
    row = _new_name(docs, "row")
    rows = _numbered(spark, docs, row, "numbered-documents")
    groups = near_duplicate_groups(rows, width=5, percent=80, doc_id=row).withColumnRenamed("doc_id", row)
    wordless = F.expr("n_shingles = 0 AND doc_id IS NOT NULL")
    kept = (rows.select(row, "doc_id").join(groups, row)
            .groupBy(wordless.alias("wordless"), F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("name"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")).select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(*_columns(docs))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; a null or empty text holds none."""
    benchmark, hits = spark.read.parquet(f"{sf_dir}/benchmark.parquet"), _new_name(docs, "benchmark_hits")
    return find_passages(docs, benchmark, into=hits).where(F.size(f"{hits}.spans") == 0).select(*_columns(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count characters anew; null texts stay null."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*_columns(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with ``taken`` (words, repeats counted) and ``finish`` (their place in its order).

    Columns that already have one of these two names are replaced.  A null source is a source like others.
    """
    docs = docs.drop("taken", "finish")
    row = _new_name(docs, "row")
    rows = _numbered(spark, docs, row, "numbered-mix")
    sizes = save(rows.select(row, "doc_id", "source", word_count(F.col("text")).alias("size")), run_folder(spark, "mix-sizes"))
    taken = mix(sizes).where("taken > 0").select(row, "taken", "finish")
    return rows.join(taken, row).select(*_columns(docs), "taken", "finish")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return the mix."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
