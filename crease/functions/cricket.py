"""Cricket-specific Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modes of dismissal credited to the bowler (written with spaces).
BOWLER_WICKETS = ("bowled", "caught", "lbw", "stumped", "hit wicket")

# Over ranges of the powerplay, middle and death phases, per format family.
PHASES = {
    "t20": (("powerplay", 1, 6), ("middle", 7, 15), ("death", 16, 20)),
    "odi": (("powerplay", 1, 10), ("middle", 11, 40), ("death", 41, 50)),
}

# Formats of each family, compared trimmed and lower-cased.
FORMAT_FAMILIES = {"t20": ("t20", "t20i"), "odi": ("odi", "list a")}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date(col: Column | str) -> Column:
    """Date from an ISO ``yyyy-mm-dd`` string; NULL when it does not parse."""
    return F.try_to_date(_c(col))


def overs_to_balls(col: Column | str) -> Column:
    """Balls implied by overs in O.B notation: whole overs times 6 plus the digit after the point.

    4.3 overs are 27 balls.  The arithmetic stays in integers, so no float rounding
    creeps in.
    """
    tenths = (_c(col) * 10).cast("int")
    return (F.floor(tenths / 10) * 6 + tenths % 10).cast("int")


def format_key(col: Column | str = "format") -> Column:
    """Trimmed, lower-cased format; ``unknown`` when missing."""
    return F.coalesce(F.lower(F.nullif(F.trim(_c(col)), F.lit(""))), F.lit("unknown"))


def format_or_unknown(col: Column | str = "format") -> Column:
    """Trimmed, lower-cased format; ``unknown`` when null (an empty string is kept)."""
    return F.coalesce(F.lower(F.trim(_c(col))), F.lit("unknown"))


def bowler_credited(wicket_type: Column | str) -> Column:
    """True when the dismissal mode is credited to the bowler ('_' read as a space)."""
    mode = F.replace(F.lower(_c(wicket_type)), F.lit("_"), F.lit(" "))
    return F.coalesce(mode.isin(*BOWLER_WICKETS), F.lit(False))


def is_not_out(how_out: Column | str) -> Column:
    """A batting card is not out when ``how_out`` is null or reads 'not out'."""
    h = F.lower(F.trim(_c(how_out)))
    return h.isNull() | (h == "not out")


def nz(col: Column | str) -> Column:
    """Null as 0."""
    return F.coalesce(_c(col), F.lit(0))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))
