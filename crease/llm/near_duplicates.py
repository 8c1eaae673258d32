"""Group near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Documents with the same set of shingles form one class, which its smallest id stands for.
2. Each class is posted under every (coordinate, value) pair of its signature.  Similar sets agree in
   most coordinates, so a class that shares fewer than ``matches`` of its pairs with any other has no
   link, and of the pairs it shares the rarest ``shared - matches + 1`` are enough to meet every
   partner: pairs that many classes have in common are skipped.
3. Each class is compared, on full sets, with the earlier class that shares most of its pairs.  That
   is one comparison a class, however many copies there are, and it links most near-copies.
4. Classes that meet form clusters.  Where step 3 has not linked all of a cluster, the classes outside
   its largest linked group, its core, are compared with all others; no two classes of the core are
   sent to a task for each other.  A cluster with many shingles is cut into parts, and each pair of
   parts is a group of its own, so no task holds more than two parts.  Where sets share many shingles,
   as pages of one template do, only pairs that agree in enough of ``CHECKED`` coordinates are compared.
5. The links of steps 3 and 4 give the components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.llm.components import connected_components
from crease.plans.store import run_folder, save

COORDINATES = 32
CHECKED = 128
#: Standard deviations below the expected number of equal coordinates at which a pair is given up.
MARGIN = 4.5
PART_SHINGLES = 1_000_000
_factors = words.mix(np.arange(1, CHECKED + 1, dtype=np.uint64)) | np.uint64(1)
SKETCH = T.StructType([T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()),
                       T.StructField("signature", T.ArrayType(T.LongType()))])


def signature(shingles: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The smallest value that each of ``coordinates`` hash functions takes on the set."""
    least = np.full(coordinates, ~np.uint64(0))
    for start in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, (shingles[start:start + (1 << 14)] * _factors[:coordinates, None]).min(axis=1))
    return least


def _sketcher(width: int):
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        n, digests, signatures = [], [], []
        for data, offsets in words.blocks(texts):
            for shingles in words.shingle_sets(data, offsets, width):
                n.append(len(shingles))
                digests.append(np.array([words.mix(shingles).sum(), words.mix(~shingles).sum()], np.uint64).tobytes())
                signatures.append(signature(shingles))
        rows = np.concatenate([np.zeros(0, np.uint64), *signatures]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * COORDINATES, pa.array(rows))], SKETCH.fieldNames())
    return sketch


def _shingler(width: int):
    @F.arrow_udf(T.BinaryType())
    def shingle(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for data, offsets in words.blocks(texts)
                         for s in words.shingle_sets(data, offsets, width)], pa.binary())
    return shingle


def matches_needed(percent: int, coordinates: int = COORDINATES) -> int:
    """Equal coordinates that practically every pair of sets at least ``percent`` % alike has."""
    share = percent / 100
    return max(1, math.floor(coordinates * share - MARGIN * math.sqrt(coordinates * share * (1 - share))))


def meeting_classes(classes: DataFrame, matches: int) -> DataFrame:
    """Links ``a < b`` that join all classes which may agree in ``matches`` coordinates, and how many keys ``met``."""
    spark = classes.sparkSession
    posted = classes.select("doc", F.posexplode("signature")).select("doc", F.xxhash64("pos", "col").alias("key"))
    common = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    mine = Window.partitionBy("doc")
    rarest = save(posted.join(common, "key")
                  .select("doc", "key", F.count("*").over(mine).alias("shared"),
                          F.row_number().over(mine.orderBy("n", "key")).alias("place"))
                  .where(F.col("place") <= F.col("shared") - matches + 1).select("doc", "key"), run_folder(spark, "postings"))
    first = rarest.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("last")).where("a < last")
    return rarest.join(first, "key").where("doc <> a").groupBy("a", F.col("doc").alias("b")).agg(F.count("*").alias("met"))


def are_alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets at least ``percent`` % alike, one fewer than the sets in each component."""
    sizes = np.array([len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(number, kind="stable")]
    begin = np.cumsum(count) - count
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links, at, marks = [], 0, None
    for i, size in enumerate(sizes.tolist()):
        mine = number[at:at + size]
        at += size
        many, mine = count[mine], begin[mine]
        if many.sum() > CHECKED // 8 * len(sets):  # comparing marks takes less than going through all that share a shingle
            if marks is None:
                marks = np.stack([signature(s, CHECKED) for s in sets]).astype(np.uint8)
            for j in np.flatnonzero((marks[:i] == marks[i]).sum(axis=1) >= matches_needed(percent, CHECKED)).tolist():
                if (a := find(i)) != (b := find(j)) and are_alike(sets[i], sets[j], percent):
                    root[max(a, b)] = min(a, b)
                    links.append((i, j))
            continue
        rows = np.repeat(mine - (np.cumsum(many) - many), many) + np.arange(many.sum())
        common = np.bincount(owner[rows], minlength=len(sets))
        for j in np.flatnonzero(100 * common[:i] >= percent * (size + sizes[:i] - common[:i])).tolist():
            if (a := find(i)) != (b := find(j)):
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _alike(percent: int):
    @F.arrow_udf(T.BooleanType())
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([are_alike(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), percent)
                         for x, y in zip(a, b, strict=True)], pa.bool_())
    return alike


def links_to_nearest(texts: DataFrame, meetings: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between each class and the earlier one it meets most often, where their sets are alike."""
    nearest = meetings.groupBy("b").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("a"))
    mine = texts.join(nearest, F.col("doc") == F.col("b")).select("a", "b", _shingler(width)("text").alias("set"))
    theirs = texts.join(nearest.select("a").distinct(), F.col("doc") == F.col("a")).select(
        "a", _shingler(width)("text").alias("other"))
    return mine.join(theirs, "a").where(_alike(percent)("set", "other")).select("a", "b")


def comparison_parts(clusters: DataFrame, linked: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc``, ``component``, ``part`` and ``others``, the parts to compare it with, for classes with open comparisons.

    Parts from 0 hold the classes outside the cluster's core, and meet all parts; the core's parts come
    after them and meet only those.  A cluster that fits one part is one.
    """
    members = (clusters.join(connected_components(linked).withColumnRenamed("component", "core"), "node", "left")
               .withColumn("core", F.coalesce("core", "node")).join(classes.select(F.col("doc").alias("node"), "n"), "node"))
    sizes = (members.groupBy("component", "core").agg(F.sum("n").alias("n"), F.count("*").alias("members"))
             .groupBy("component").agg(F.max_by("core", F.struct("n", "core")).alias("main"), F.max("n").alias("inside"),
                                       F.sum("n").alias("n"), F.count("*").alias("cores"), F.sum("members").alias("members"))
             .where("cores > 1 AND members > 2"))  # the one comparison of a pair is done
    parts = lambda n: F.ceil(n / PART_SHINGLES).cast("int")
    single = F.col("n") <= PART_SHINGLES
    sizes = sizes.select("component", F.when(~single, F.col("main")).alias("main"),
                         F.when(single, 1).otherwise(parts(F.col("n") - F.col("inside"))).alias("outer"),
                         F.when(single, 0).otherwise(parts(F.col("inside"))).alias("inner"))
    in_core = F.col("core").eqNullSafe(F.col("main"))
    place = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    return members.drop("n").join(sizes, "component").select(
        F.col("node").alias("doc"), "component",
        F.when(in_core, F.col("outer") + place(F.col("inner"))).otherwise(place(F.col("outer"))).alias("part"),
        F.sequence(F.lit(0), F.when(in_core, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1).alias("others"))


def near_duplicate_links(documents: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes whose full sets are at least ``percent`` % alike."""
    spark = documents.sparkSession
    meetings = save(meeting_classes(classes, matches_needed(percent)), run_folder(spark, "meetings"))
    clusters = connected_components(meetings)
    linked = save(links_to_nearest(documents, meetings, width, percent), run_folder(spark, "nearest-links"))
    members = save(comparison_parts(clusters, linked, classes), run_folder(spark, "comparison-parts"))
    grouped = (documents.join(members, "doc").withColumn("set", _shingler(width)("text"))
               .select("doc", "component", "part", "set", F.explode("others").alias("other"))
               .groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        docs = group["doc"].to_pylist()
        links = similar_sets([np.frombuffer(s.as_py(), np.uint64) for s in group["set"]], percent)
        return pa.table({"a": pa.array([docs[i] for i, _ in links], pa.int64()), "b": pa.array([docs[j] for _, j in links], pa.int64())})

    return linked.union(grouped.applyInArrow(compare, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when the sets of their distinct ``width``-word shingles (without case; a
    shorter text is one shingle) are at least ``percent`` % alike; a component has its smallest id
    as name, and that document is kept.  Texts that are null or have no words are linked with
    nothing.  Ids are integers and not null; a row that repeats is a copy.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    sketched = save(documents.select("doc", _sketcher(width)("text").alias("s")).select("doc", "s.*"), run_folder(spark, "sketches"))
    standing = sketched.where("n > 0").groupBy("digest").agg(F.min("doc").alias("doc"))
    classes = save(sketched.join(standing, ["digest", "doc"]).dropDuplicates(["digest"]), run_folder(spark, "classes"))
    components = connected_components(near_duplicate_links(documents, classes, width, percent))
    named = classes.select("digest", F.col("doc").alias("node")).join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    found = sketched.select("doc", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    component = F.coalesce("component", "doc")
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                        (F.col("doc") == component).alias("kept"))


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table, by three-word shingles 85 % alike."""
    return near_duplicate_groups(spark.read.parquet(f"{table_dir}/documents.parquet"), width=3, percent=85)
