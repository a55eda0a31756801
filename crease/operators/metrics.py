"""Derived measures of feed innings, balls and per-match player figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import nz


def round_half_even_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half-to-even at ``places`` decimals, decided exactly.

    Both operands are integers; the rounding is done on the integer quotient and
    remainder, so a true half is recognised even where the double nearest to it
    is not exactly half-way.
    """
    scale = 10**places
    n = num.cast("long") * scale
    d = den.cast("long")
    q = F.floor(n / d).cast("long")
    rem = n - q * d
    twice = rem * 2
    up = (twice > d) | ((twice == d) & (q % 2 != 0))
    return (q + F.when(up, 1).otherwise(0)).cast("double") / scale


def innings_metrics(innings: DataFrame) -> DataFrame:
    """Total extras, overs as a decimal (45 overs 3 balls = 45.5) and run rate to 2 places."""
    overs, balls, runs = nz("overs_bowled"), nz("balls_bowled"), nz("runs_scored")
    extras = nz("byes") + nz("leg_byes") + nz("wides") + nz("no_balls") + nz("penalty_runs")
    total_balls = overs * 6 + balls
    # runs / (overs + balls / 6) = 6 * runs / total balls
    rate = F.when(total_balls == 0, F.lit(0.0)).otherwise(round_half_even_ratio(runs * 6, total_balls, 2))
    return innings.select(
        "id",
        extras.cast("int").alias("extras"),
        (overs.cast("double") + balls.cast("double") / 6).alias("decimal_overs"),
        rate.alias("run_rate"),
    )


def ball_metrics(balls: DataFrame) -> DataFrame:
    """Legality and total runs of each received ball (a wide or no-ball adds one run)."""
    wide = F.coalesce("is_wide", F.lit(False))
    no_ball = F.coalesce("is_no_ball", F.lit(False))
    return balls.select(
        "id",
        "inning_id",
        "over_number",
        "ball_number",
        (~wide & ~no_ball).alias("is_legal"),
        (nz("runs_scored") + wide.cast("int") + no_ball.cast("int")).cast("int").alias("total_runs"),
    )


def whole_years(born: Column, as_of: Column) -> Column:
    """Completed years between two dates (an age)."""
    before_birthday = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born))
    )
    return (F.year(as_of) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def player_match_metrics(
    stats: DataFrame, players: DataFrame, matches: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)
) -> DataFrame:
    """Batting average, decimal overs, age at ``as_of`` and match state per stats row.

    Players and matches are dimension lookups joined on their unique ids, so the
    joins never multiply stats rows; adaptive execution broadcasts them when small.
    """
    p = players.select(F.col("id").alias("player_id"), "date_of_birth")
    m = matches.select(F.col("id").alias("match_id"), F.lower(F.trim("status")).alias("match_status"))
    s = stats.join(p, "player_id", "left").join(m, "match_id", "left")
    outs = nz("batting_innings") - F.when(F.coalesce("not_out", F.lit(False)), 1).otherwise(0)
    avg = F.when(outs <= 0, F.lit(0.0)).otherwise(nz("runs_scored").cast("double") / outs)
    status = F.col("match_status")
    return s.select(
        "id",
        avg.alias("batting_average"),
        (nz("overs_bowled").cast("double") + nz("balls_bowled").cast("double") / 6).alias("decimal_overs"),
        whole_years(F.col("date_of_birth"), F.lit(as_of)).alias("age"),
        F.coalesce(status == "completed", F.lit(False)).alias("is_completed"),
        F.coalesce(status == "live", F.lit(False)).alias("is_live"),
    )


def filter_match_window(
    matches: DataFrame,
    innings: DataFrame,
    balls: DataFrame,
    as_of: dt.date = dt.date(2026, 12, 31),
    days_back: int = 7,
    match_type: str | None = None,
) -> dict[str, DataFrame]:
    """Matches of the last ``days_back`` days (inclusive), with their innings and balls.

    The date filter reaches the Parquet scan; the window's innings become a small
    semi-join set, so only the balls of those innings survive the scan stage and the
    large ball table is never shuffled whole.
    """
    lo = F.date_sub(F.lit(as_of), days_back)
    cond = F.col("match_date").between(lo, F.lit(as_of))
    if match_type is not None:
        cond = cond & (F.lower(F.trim("match_type")) == match_type)
    kept = matches.where(cond)
    kept_ids = kept.select(F.col("id").alias("match_id"))
    inn = innings.join(kept_ids, "match_id", "left_semi")
    inn_ids = inn.select(F.col("id").alias("inning_id"), "match_id")
    ball_rows = balls.join(inn_ids, "inning_id", "inner")
    return {"matches": kept, "innings": inn, "balls": ball_rows}


def match_window_counts(window: dict[str, DataFrame]) -> DataFrame:
    """One row per kept match: its date, innings rows and received ball rows."""
    n_inn = window["innings"].groupBy("match_id").agg(F.count("*").alias("n_innings"))
    n_balls = window["balls"].groupBy("match_id").agg(F.count("*").alias("n_balls"))
    kept = window["matches"].select("id", "match_date")
    return (
        kept.join(n_inn.withColumnRenamed("match_id", "id"), "id", "left")
        .join(n_balls.withColumnRenamed("match_id", "id"), "id", "left")
        .select("id", "match_date", nz("n_innings").cast("long").alias("n_innings"),
                nz("n_balls").cast("long").alias("n_balls"))
    )
