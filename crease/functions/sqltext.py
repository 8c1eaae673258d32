"""Text snippets for writing reference SQL of the statistics.

The reference queries that sit beside each operator are plain SQL over the
tables registered under their own names; these helpers spell the shared
terms once so the SQL stays readable.
"""

LEGAL = "(extras_type IS NULL OR extras_type NOT IN ('wide', 'noball'))"
BOWLER_WICKET = ("(coalesce(is_wicket, false) AND wicket_type IS NOT NULL AND wicket_type NOT IN "
                 "('run out', 'retired hurt', 'retired out', 'obstructing the field'))")
DISMISSAL = "(coalesce(is_wicket, false) AND player_dismissed_id = batsman_id)"
DOT = "(batsman_runs = 0 AND extra_runs = 0)"
PHASE = ("(CASE WHEN over_number BETWEEN 0 AND 5 THEN 'powerplay' WHEN over_number BETWEEN 6 AND 14 THEN 'middle' "
         "WHEN over_number BETWEEN 15 AND 19 THEN 'death' ELSE 'super_over' END)")


def r(num: str, den: str, k: int) -> str:
    """num / den rounded half up to k decimals; NULL unless den > 0."""
    m = 10 ** k
    n = f"CAST({num} AS BIGINT)"
    d = f"CAST({den} AS BIGINT)"
    return f"(CASE WHEN {d} > 0 THEN CAST((2 * {m} * {n} + {d}) // (2 * {d}) AS DOUBLE) / {m} END)"


def r0(num: str, den: str, k: int) -> str:
    """As r, but 0.0 when den is not positive."""
    d = f"CAST({den} AS BIGINT)"
    return f"(CASE WHEN {d} IS NULL OR {d} <= 0 THEN 0.0 ELSE {r(num, den, k)} END)"


def b(expr: str) -> str:
    return f"CAST({expr} AS BIGINT)"
