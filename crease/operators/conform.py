"""Clean and validate provider feed entities, keeping rejects with their violations.

Each ``conform_*`` function returns every input row, cleaned, with ``valid`` and a
``violations`` array naming the broken rules in a fixed order.  Rules are plain
Column predicates: ``array_compact(array(when(broken, name), ...))`` collects the
names of the rules that fire, all inside one projection, so validation costs one
pass over the data and no shuffle.  :func:`split_valid` turns the result into the
valid and rejected outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.text import blank_to_null

# Allowed values of the enumerations the feed schema declares.
MATCH_TYPES = ("test", "odi", "t20", "t20i", "first_class", "list_a")
MATCH_STATUSES = ("scheduled", "live", "completed", "abandoned", "cancelled", "postponed")
INNINGS_STATUSES = ("not_started", "in_progress", "completed", "declared", "forfeited")
TOSS_DECISIONS = ("bat", "bowl")
WIN_TYPES = ("wickets", "runs", "tie", "no_result")
ROLES = ("Batsman", "Bowler", "All-rounder", "Wicket-keeper")
BATTING_STYLES = ("Left", "Right")
WICKET_TYPES = (
    "bowled", "caught", "lbw", "run_out", "stumped", "hit_wicket",
    "obstructing_field", "handled_ball", "hit_ball_twice", "timed_out",
)
BALL_TYPES = (
    "normal", "yorker", "bouncer", "full_toss", "beamer", "slower_ball",
    "googly", "doosra", "reverse_swing",
)
SHOT_TYPES = (
    "drive", "cut", "pull", "hook", "sweep", "reverse_sweep", "flick",
    "glance", "defensive", "leave", "block",
)

Rule = tuple[str, Column]


def violations(rules: Sequence[Rule]) -> Column:
    """Names of the rules whose predicate is true, in rule order (a NULL predicate passes)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def with_rules(df: DataFrame, rules: Sequence[Rule], *out: str | Column) -> DataFrame:
    v = violations(rules)
    return df.select(*out, (F.size(v) == 0).alias("valid"), v.alias("violations"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their violations)."""
    return checked.where("valid"), checked.where("NOT valid")


def _missing(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _too_long(c: Column, n: int) -> Column:
    return F.length(c) > n


def _is_http_url(c: Column) -> Column:
    scheme = F.lower(F.try_parse_url(c, F.lit("PROTOCOL")))
    host = F.try_parse_url(c, F.lit("HOST"))
    return F.coalesce(scheme.isin("http", "https") & host.isNotNull() & (host != ""), F.lit(False))


def _enum_norm(c: str) -> Column:
    return F.nullif(F.lower(F.trim(F.col(c))), F.lit(""))


def conform_teams(teams: DataFrame, *extra: str | Column) -> DataFrame:
    name = F.trim("name")
    short = F.upper(F.trim("short_name"))
    country = F.trim("country")
    logo = blank_to_null("logo_url")
    site = blank_to_null("website_url")
    desc = blank_to_null("description")
    rules = [
        ("name_missing", _missing(name)),
        ("short_name_missing", _missing(short)),
        ("country_missing", _missing(country)),
        ("name_too_long", _too_long(name, 100)),
        ("short_name_too_long", _too_long(short, 10)),
        ("country_too_long", _too_long(country, 50)),
        ("logo_url_invalid", logo.isNotNull() & ~_is_http_url(logo)),
        ("website_url_invalid", site.isNotNull() & ~_is_http_url(site)),
        ("description_too_long", _too_long(desc, 1000)),
    ]
    return with_rules(
        teams,
        rules,
        "id",
        name.alias("name"),
        short.alias("short_name"),
        country.alias("country"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        F.coalesce("is_test_playing", F.lit(False)).alias("is_test_playing"),
        *extra,
    )


def conform_players(players: DataFrame, *extra: str | Column) -> DataFrame:
    name = F.trim("name")
    height = F.nullif(F.col("height_cm"), F.lit(0))
    weight = F.nullif(F.col("weight_kg"), F.lit(0))
    primary = F.trim("primary_role")
    secondary = blank_to_null("secondary_role")
    style = blank_to_null("batting_style")
    rules = [
        ("name_missing", _missing(name)),
        ("nationality_missing", _missing(F.col("nationality"))),
        ("team_missing", F.col("team_id").isNull()),
        ("height_out_of_range", height.isNotNull() & ~height.between(100, 250)),
        ("weight_out_of_range", weight.isNotNull() & ~weight.between(30, 200)),
        ("primary_role_invalid", F.coalesce(~primary.isin(*ROLES), F.lit(True))),
        ("secondary_role_invalid", secondary.isNotNull() & ~secondary.isin(*ROLES)),
        ("batting_style_invalid", style.isNotNull() & ~style.isin(*BATTING_STYLES)),
        ("retirement_before_debut", F.col("retirement_date") < F.col("debut_date")),
    ]
    return with_rules(players, rules, "id", name.alias("name"), height.alias("height_cm"), weight.alias("weight_kg"), *extra)


def conform_matches(matches: DataFrame, *extra: str | Column) -> DataFrame:
    mtype, status, toss, win = (_enum_norm(c) for c in ("match_type", "status", "toss_decision", "win_type"))
    capacity = F.nullif(F.col("venue_capacity"), F.lit(0))
    number = F.nullif(F.col("match_number"), F.lit(0))
    size = F.nullif(F.col("total_matches_in_series"), F.lit(0))
    rules = [
        ("match_type_invalid", F.coalesce(~mtype.isin(*MATCH_TYPES), F.lit(True))),
        ("status_invalid", F.coalesce(~status.isin(*MATCH_STATUSES), F.lit(True))),
        ("toss_decision_invalid", toss.isNotNull() & ~toss.isin(*TOSS_DECISIONS)),
        ("win_type_invalid", win.isNotNull() & ~win.isin(*WIN_TYPES)),
        ("date_missing", F.col("match_date").isNull()),
        ("same_teams", F.col("home_team_id") == F.col("away_team_id")),
        ("end_before_start", F.col("end_time") < F.col("start_time")),
        ("capacity_negative", capacity < 0),
        ("match_number_invalid", number < 1),
        ("series_size_invalid", size < 1),
    ]
    return with_rules(
        matches, rules, "id",
        mtype.alias("match_type"), status.alias("status"), toss.alias("toss_decision"), win.alias("win_type"), *extra,
    )


INNINGS_COUNTS = ("runs_scored", "overs_bowled", "byes", "leg_byes", "wides", "no_balls", "penalty_runs")


def conform_innings(innings: DataFrame, *extra: str | Column) -> DataFrame:
    number = F.coalesce("inning_number", F.lit(1))
    status = F.coalesce("status", F.lit("not_started"))
    negative = F.lit(False)
    for c in INNINGS_COUNTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    rules = [
        ("inning_number_invalid", ~number.between(1, 4)),
        ("wickets_invalid", ~F.col("wickets_lost").between(0, 10)),
        ("balls_invalid", ~F.col("balls_bowled").between(0, 5)),
        ("negative_count", negative),
        ("same_teams", F.col("batting_team_id") == F.col("bowling_team_id")),
        ("status_invalid", ~status.isin(*INNINGS_STATUSES)),
    ]
    return with_rules(innings, rules, "id", number.alias("inning_number"), status.alias("status"), *extra)


def ball_rules(balls: DataFrame | None = None) -> list[Rule]:
    """The received-ball rules, shared by the batch and the streaming ball loads."""
    ball_no = F.coalesce("ball_number", F.lit(1))
    wt, bt, st = _enum_norm("wicket_type"), _enum_norm("ball_type"), _enum_norm("shot_type")
    runs = F.col("runs_scored")
    return [
        ("over_invalid", F.col("over_number") < 1),
        ("ball_invalid", ~ball_no.between(1, 10)),
        ("runs_invalid", ~runs.between(0, 6)),
        ("player_missing", F.col("batsman_id").isNull() | F.col("bowler_id").isNull()),
        ("wicket_type_invalid", wt.isNotNull() & ~wt.isin(*WICKET_TYPES)),
        ("ball_type_invalid", bt.isNotNull() & ~bt.isin(*BALL_TYPES)),
        ("shot_type_invalid", st.isNotNull() & ~st.isin(*SHOT_TYPES)),
        ("six_flag_mismatch", F.coalesce(F.col("is_six"), F.lit(False)) & (runs != 6)),
        ("four_flag_mismatch", F.coalesce(F.col("is_four"), F.lit(False)) & (runs != 4)),
    ]


def conform_balls(balls: DataFrame, *extra: str | Column) -> DataFrame:
    return with_rules(
        balls,
        ball_rules(),
        "id",
        "inning_id",
        "over_number",
        F.coalesce("ball_number", F.lit(1)).alias("ball_number"),
        _enum_norm("wicket_type").alias("wicket_type"),
        _enum_norm("ball_type").alias("ball_type"),
        *extra,
    )


STAT_MEASURES = (
    "batting_innings", "runs_scored", "balls_faced", "fours", "sixes", "bowling_innings",
    "overs_bowled", "balls_bowled", "runs_conceded", "wickets_taken", "maidens", "catches",
    "stumpings", "run_outs", "strike_rate", "economy_rate", "bowling_average",
)


def conform_player_stats(stats: DataFrame, *extra: str | Column) -> DataFrame:
    negative = F.lit(False)
    for c in STAT_MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    rules = [
        ("ids_missing", F.col("player_id").isNull() | F.col("match_id").isNull() | F.col("team_id").isNull()),
        ("date_missing", F.col("match_date").isNull()),
        ("type_missing", _missing(F.col("match_type"))),
        ("negative_measure", negative),
    ]
    return with_rules(stats, rules, "id", *extra)
