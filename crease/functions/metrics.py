"""Shared cricket terms as Spark column expressions.

Each definition lives here once so that every statistic agrees on what a
legal ball, a dot or a bowler's wicket is.  Rates are computed as exact
integer ratios rounded half up, so results do not depend on floating-point
rounding of the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds not credited to the bowler, spelled as stored.
NON_BOWLER_WICKETS = ["run out", "retired hurt", "retired out", "obstructing the field"]

# Phase of a zero-based over number.
PHASES = [("powerplay", 0, 5), ("middle", 6, 14), ("death", 15, 19)]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legal(extras_type: str | Column = "extras_type") -> Column:
    """A ball that counts toward the over: no wide and no no-ball."""
    e = col(extras_type)
    return e.isNull() | ~e.isin("wide", "noball")


def is_true(c: str | Column) -> Column:
    """NULL-safe truth test of a boolean column."""
    return F.coalesce(col(c), F.lit(False))


def is_bowler_wicket(is_wicket: str | Column = "is_wicket", wicket_type: str | Column = "wicket_type") -> Column:
    wt = col(wicket_type)
    return is_true(is_wicket) & wt.isNotNull() & ~wt.isin(*NON_BOWLER_WICKETS)


def is_dismissal_of(batter: str | Column = "batsman_id") -> Column:
    """The ball dismissed the given player (the striker by default)."""
    return is_true("is_wicket") & (F.col("player_dismissed_id") == col(batter))


def is_dot(batsman_runs: str | Column = "batsman_runs", extra_runs: str | Column = "extra_runs") -> Column:
    """No run of any kind off the ball."""
    return (col(batsman_runs) == 0) & (col(extra_runs) == 0)


def phase(over_number: str | Column = "over_number") -> Column:
    o = col(over_number)
    expr = F.when(o.between(0, 5), "powerplay").when(o.between(6, 14), "middle").when(o.between(15, 19), "death")
    return expr.otherwise("super_over")


def phase_order(phase_col: str | Column) -> Column:
    p = col(phase_col)
    return F.when(p == "powerplay", 1).when(p == "middle", 2).when(p == "death", 3).otherwise(4)


def _floor_div(a: Column, b: Column) -> Column:
    # Exact integer division on long values; the result is a whole number.
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio(num: str | Column, den: str | Column, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, exactly.

    Uses ``(2*num*10^k + den) div (2*den) / 10^k`` on integers, so the
    result is the correctly rounded decimal; NULL when ``den`` is not
    positive.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    k = 10 ** scale
    q = _floor_div(n * (2 * k) + d, d * 2)
    return F.when(d > 0, q.cast("double") / F.lit(float(k)))


def ratio_or_zero(num: str | Column, den: str | Column, scale: int) -> Column:
    """As :func:`ratio`, but 0.0 when the divisor is not positive."""
    return F.coalesce(ratio(num, den, scale), F.when(col(den).isNull() | (col(den) <= 0), F.lit(0.0)))


def frac_half_up(num: Column, den: Column, scale: int) -> Column:
    """Round a non-negative rational num/den (both long) half up, as double."""
    k = 10 ** scale
    q = _floor_div(num * (2 * k) + den, den * 2)
    return F.when(den > 0, q.cast("double") / F.lit(float(k)))


def count_if(cond: Column) -> Column:
    return F.count_if(cond)
