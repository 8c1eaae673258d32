"""Column helpers for loosely shaped payload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_of(raw: Column) -> Column:
    """A player given either as a string or as an object with longName / name.

    ``raw`` is the field read as text, so an object arrives as its JSON text.
    """
    obj = F.from_json(raw, "longName string, name string")
    is_obj = F.ltrim(raw).startswith("{")
    return F.when(is_obj, F.coalesce(obj["longName"], obj["name"])).otherwise(raw)


# Surrounding white space removed by ``strip``: space, tab, newline, carriage return, form feed, vertical tab.
STRIP_PATTERN = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space (``trim`` removes only spaces)."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def classify_role(text: Column) -> Column:
    """Free-text playing role to one of five roles; first matching rule wins."""
    t = F.lower(text)
    return (F.when(t.contains("wicket") & t.contains("bat"), "wicketkeeper_batsman")
            .when(t.contains("wicket"), "wicketkeeper")
            .when(t.contains("all"), "all_rounder")
            .when(t.contains("bat"), "batsman")
            .when(t.contains("bowl"), "bowler"))


def classify_hand(text: Column) -> Column:
    t = F.lower(text)
    return F.when(t.contains("right"), "right").when(t.contains("left"), "left")


def classify_bowling_type(text: Column) -> Column:
    t = F.lower(text)
    return (F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
            .when(t.contains("spin") | t.contains("slow"), "spin")
            .when(t.contains("pace") | t.contains("fast") | t.contains("medium"), "pace")
            .otherwise("none"))


def over_phase(over: Column) -> Column:
    """Phase of a zero-based over as payload parsers assign it (above 14 is death)."""
    return F.when(over <= 5, "powerplay").when(over <= 14, "middle").when(over.isNotNull(), "death")


def result_text(comments: Column) -> tuple[Column, Column, Column]:
    """(winner, margin, type) from text like 'X won by 6 wickets'; NULLs otherwise."""
    pattern = r"(?i)(.+?)\s+Won by\s+(\d+)\s+(Run|Wicket)"
    hit = comments.rlike(pattern)
    winner = F.when(hit, strip(F.regexp_extract(comments, pattern, 1)))
    margin = F.when(hit, F.regexp_extract(comments, pattern, 2).try_cast("int"))
    kind = F.when(hit, F.when(F.lower(F.regexp_extract(comments, pattern, 3)).contains("run"), "runs")
                  .otherwise("wickets"))
    return winner, margin, kind
