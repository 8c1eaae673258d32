"""Identify languages with hyperdimensional profiles of letter trigrams.

Every letter has a random vector of signs.  A trigram's vector binds those of its letters, each
permuted by its place, by multiplying them; a text's vector bundles its trigrams by adding them.
A language's prototype is the sum of the vectors of its training texts, and a text has the language
whose prototype makes the smallest angle with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm import words
from crease.llm.training import fold, sample_per_class

#: Bytes of text whose distinct trigrams get their vectors together.
BLOCK_BYTES = 1 << 20
DIMENSIONS = 1024
#: Numbers held at a time while the vectors of distinct trigrams are added up.
CELLS = 1 << 22
#: Training documents of each language, at most (more or less: they are chosen by hash).
MAX_TRAINING_ROWS = 3000
TRAINING_TASKS = 16
UNKNOWN = "und"
_tables: dict[str, np.ndarray] = {}


def _letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    if "letters" not in _tables:
        _tables["letters"] = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _tables["letters"]


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random signs of each letter, packed 64 to a number; they depend on the letter alone."""
    place = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return words.mix(letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + place + np.uint64(words.BASE))


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row for each text: the sum of its trigrams' vectors; all zero for a text without letters."""
    # Every text brings the gaps before its first and after its last word, so its neighbours do not matter.
    joined = "".join("\n" + text.replace("\n", " ") + " " for text in texts)
    points = np.frombuffer(joined.lower().encode("utf-32-le"), np.uint32)
    begin = points == 10
    text = np.cumsum(begin) - 1
    letter = _letter_table()[points]
    # Each word keeps one gap before and after it; further characters between words are dropped.
    keep = letter | begin
    keep[1:] |= letter[:-1]
    points, text = np.where(letter, points, 0)[keep], text[keep]
    letters, number = np.unique(points, return_inverse=True)
    whole = np.flatnonzero((text[:-2] == text[2:]) & (points[1:-1] > 0))
    size = len(letters)
    key = (number[whole] * size + number[whole + 1]) * size + number[whole + 2]
    if size ** 3 <= 1 << 22:
        column = np.cumsum(np.bincount(key, minlength=1) > 0) - 1
        grams, column = np.flatnonzero(np.bincount(key, minlength=1)), column[key] if len(key) else key
    else:
        grams, column = np.unique(key, return_inverse=True)
    signs, owner = letter_vectors(letters), text[whole]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total, step = np.zeros((len(texts), DIMENSIONS), np.float32), max(1, CELLS // max(DIMENSIONS, len(texts)))
    for low in range(0, len(grams), step):
        some = grams[low:low + step]
        bits = signs[some // size ** 2] ^ np.roll(signs, 1, axis=1)[some // size % size] ^ np.roll(signs, 2, axis=1)[some % size]
        vectors = 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)
        a, b = np.searchsorted(column, (low, low + len(some)))
        counts = np.bincount(owner[a:b] * len(some) + column[a:b] - low, minlength=len(texts) * len(some))
        total += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
    return total


def _blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    done = 0
    for _, offsets in words.blocks(texts, BLOCK_BYTES):
        n = len(offsets) - 1
        yield text_vectors([t or "" for t in texts[done:done + n].to_pylist()])
        done += n


def language_prototypes(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their prototypes, scaled to length 1, from ``text`` and ``lang``."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors, langs = np.concatenate([*_blocks(batch["text"])] or [np.zeros((0, DIMENSIONS))]), np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(total, pa.string()), "vector": pa.array(
            [v.tolist() for v in total.values()], pa.list_(pa.float64()))})

    total: dict[str, np.ndarray] = {}
    for row in rows.select("lang", "text").repartition(TRAINING_TASKS).mapInArrow(bundle, "lang string, vector array<double>").collect():
        total[row["lang"]] = total.get(row["lang"], 0) + np.array(row["vector"])
    names = sorted(name for name, v in total.items() if v.any())
    return names, np.array([total[name] / np.linalg.norm(total[name]) for name in names]).reshape(-1, DIMENSIONS)


def predict_language(documents: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
                     into: str = "language") -> DataFrame:
    """Add ``into``: ``lang_pred`` and ``score``, the cosine with its prototype (0 if negative).

    A text that is null or has no letter, and any text where no language was learned, is ``und``
    with score 0.  Of equally near languages the first by name is taken.
    """
    names, prototypes = model
    prototypes = prototypes.astype(np.float32)

    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for vectors in _blocks(texts):
            length = np.linalg.norm(vectors, axis=1)
            if not names:
                length[:] = 0
            cosine = vectors @ prototypes.T / np.where(length, length, 1)[:, None] if names else np.zeros((len(vectors), 1))
            best = cosine.argmax(axis=1)
            langs += [names[b] if n else UNKNOWN for b, n in zip(best, length, strict=True)]
            scores += [float(s) if n else 0.0 for s, n in zip(np.clip(cosine.max(axis=1), 0, 1), length, strict=True)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return documents.withColumn(into, predict(text))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table, learned from three quarters of them."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    known, _ = sample_per_class(documents.where(~held_out & F.col("lang").isNotNull()), "lang", MAX_TRAINING_ROWS)
    return predict_language(documents.select("doc_id", "text", held_out.alias("held_out")), language_prototypes(known)) \
        .select("doc_id", "held_out", "language.lang_pred", "language.score")
