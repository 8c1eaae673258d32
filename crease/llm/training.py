"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAINS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """Fold number of a document, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, max_rows: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``max_rows`` rows of each class, chosen by a hash of ``key``, and each class's full count.

    A class with fewer rows is taken whole.  Classes are read to the driver with their counts, so
    ``label`` must be one with few values.
    """
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_GRAINS))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen |= (F.col(label) == F.lit(value)) & (place < int(_GRAINS * min(1.0, max_rows / count)))
    return rows.where(chosen), counts
