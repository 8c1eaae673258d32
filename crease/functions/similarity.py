"""Name similarity: normalisation and the token-sort ratio.

The ratio of two names is ``200 * L / (a + b)`` where both names have their
tokens sorted and joined by one space, ``L`` is the length of the longest
common subsequence of the two strings and ``a``, ``b`` their lengths.

Scores are computed a whole Arrow batch at a time: the longest common
subsequence uses the bit-parallel method of Allison and Dix (1986, in the
form given by Hyyrö 2004), vectorised over all pairs of the batch with
numpy.  A name takes as many 64-bit words as its length needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROPPED_TOKENS = ["jr", "sr"]


def name_tokens(c: Column) -> Column:
    """Lower-cased tokens of a name, dots read as spaces, 'jr' and 'sr' dropped."""
    toks = F.split(F.regexp_replace(F.lower(c), r"\.", " "), r"\s+")
    return F.filter(toks, lambda t: (t != "") & ~t.isin(*DROPPED_TOKENS))


def normalize_name(c: Column) -> Column:
    return F.array_join(name_tokens(c), " ")


def sorted_name(c: Column) -> Column:
    return F.array_join(F.array_sort(name_tokens(c)), " ")


WORD = 64


def _code_points(strings: list[str], width: int) -> np.ndarray:
    """(n, width) array of the strings' code points, padded with 0."""
    if not strings:
        return np.zeros((0, width), dtype=np.uint32)
    return np.array(strings, dtype=f"<U{width}").view(np.uint32).reshape(len(strings), width)


def lcs_lengths(xs: list[str], ys: list[str]) -> np.ndarray:
    """Longest common subsequence length of each pair.

    Bit ``k`` of ``v`` stands for position ``k`` of ``x``; for each character
    of ``y`` the update ``v = (v + u) | (v - u)`` with ``u = v & match`` keeps
    the zero bits of ``v`` equal to the LCS so far.  The addition carries from word to word.
    """
    n = len(xs)
    lx = np.fromiter((len(x) for x in xs), dtype=np.int64, count=n)
    ly = np.fromiter((len(y) for y in ys), dtype=np.int64, count=n)
    if n == 0:
        return lx
    n_words = max(-(-int(lx.max()) // WORD), 1)
    xc = _code_points(xs, n_words * WORD)
    yc = _code_points(ys, max(int(ly.max()), 1))
    in_x = np.arange(n_words * WORD) < lx[:, None]
    v = np.full((n, n_words), np.iinfo(np.uint64).max, dtype=np.uint64)
    for j in range(yc.shape[1]):
        c = yc[:, j]
        eq = (xc == c[:, None]) & in_x & (j < ly)[:, None]
        match = np.packbits(eq, axis=1, bitorder="little").view("<u8")
        carry = np.zeros(n, dtype=np.uint64)
        for w in range(n_words):
            u = v[:, w] & match[:, w]
            part = v[:, w] + u
            total = part + carry
            carry = ((part < u) | (total < part)).astype(np.uint64)
            v[:, w] = total | (v[:, w] - u)
    return lx - np.bitwise_count(np.packbits(in_x, axis=1, bitorder="little").view("<u8") & v).sum(axis=1).astype(np.int64)


def token_sort_scores(xs: list[str], ys: list[str]) -> np.ndarray:
    """Exact scores of many pairs of sorted-token names."""
    pairs = [sorted(pair, key=len) for pair in zip(xs, ys)]
    total = np.fromiter((len(x) + len(y) for x, y in pairs), dtype=np.int64, count=len(pairs))
    lcs = lcs_lengths([x for x, _ in pairs], [y for _, y in pairs])
    return np.where(total == 0, 100, (200 * lcs) // np.maximum(total, 1)).astype(np.int32)


@F.pandas_udf(T.IntegerType())
def token_sort_score_udf(x: pd.Series, y: pd.Series) -> pd.Series:
    """Arrow-batched exact score of sorted-token names."""
    return pd.Series(token_sort_scores(x.fillna("").tolist(), y.fillna("").tolist()), dtype="int32")
