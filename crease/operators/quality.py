"""Data-quality checks over the match warehouse and the provider feed.

A check returns ``(check_name, issue_count)``; zero counts are included.  Checks on
one table share one aggregate (``count_if`` per rule), so an audit scans each table
once.  Nested document checks count with higher-order array functions inside that
single pass instead of exploding innings, cards and deliveries into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import iso_date, overs_to_balls
from crease.functions.text import blank_to_null, decompose, fold
from crease.operators.documents import bowling_cards, deliveries, innings, player_names


def _as_rows(agg: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per check into (check_name, issue_count) rows."""
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("issue_count")) for n in names
        ])).alias("r")
    ).select("r.check_name", "r.issue_count")


def _count_in(arr: Column, pred) -> Column:
    """How many elements meet the condition; none in a null array."""
    return F.coalesce(F.size(F.filter(arr, pred)), F.lit(0))


def _sum_over(arr: Column, fn) -> Column:
    return F.coalesce(F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + fn(x)), F.lit(0))


COMPLETENESS_CHECKS = [
    "matches_missing_venue", "matches_missing_series", "matches_missing_format",
    "innings_missing_teams", "batting_missing_player", "bowling_missing_player",
    "deliveries_missing_players", "players_missing_dob", "teams_missing_country",
    "venues_missing_country", "series_missing_season",
]


# What each of the 23 audit checks counts.
CHECK_DESCRIPTIONS = {
    "matches_missing_venue": "matches without a venue",
    "matches_missing_series": "matches without a series",
    "matches_missing_format": "matches without a format",
    "innings_missing_teams": "innings without a batting or bowling team",
    "batting_missing_player": "batting cards without a player",
    "bowling_missing_player": "bowling cards without a player",
    "deliveries_missing_players": "deliveries without a striker, non-striker or bowler",
    "players_missing_dob": "players without a birth date",
    "teams_missing_country": "teams without a country",
    "venues_missing_country": "venues without a country",
    "series_missing_season": "series of matches without a start date",
    "invalid_date_ranges": "matches that end before they start",
    "seasons_invalid_dates": "seasons that end before they start",
    "players_future_dob": "players born after the audit date",
    "innings_total_mismatch": "innings runs differ from batting runs plus extras",
    "bowling_overs_mismatch": "bowling overs differ from legal balls bowled",
    "duplicate_source_keys": "source keys registered more than once",
    "players_multiple_aliases": "players with more than two spellings",
    "teams_multiple_aliases": "teams with more than two spellings",
    "duplicate_matches": "matches with the same format, venue and teams within a day",
    "duplicate_player_names": "namesakes born more than 30 days apart",
    "similar_team_names": "teams of one country with similar names",
    "similar_venue_names": "venues of one country with similar names",
}


def completeness_checks(cur: DataFrame, legacy_players: DataFrame, legacy_teams: DataFrame) -> DataFrame:
    """Eleven NULL counts over the warehouse built from current documents and legacy tables."""
    inn = F.col("innings")
    docs = cur.agg(
        F.count_if(fold("venue.name").isNull()).alias("matches_missing_venue"),
        F.count_if(F.col("series_name").isNull()).alias("matches_missing_series"),
        F.count_if(F.col("format").isNull() | (F.col("format") == "")).alias("matches_missing_format"),
        F.sum(_count_in(inn, lambda x: x["batting_team"]["name"].isNull() | x["bowling_team"]["name"].isNull()))
        .alias("innings_missing_teams"),
        F.sum(_sum_over(inn, lambda x: _count_in(x["batting"], lambda c: c["player"]["name"].isNull())))
        .alias("batting_missing_player"),
        F.sum(_sum_over(inn, lambda x: _count_in(x["bowling"], lambda c: c["player"]["name"].isNull())))
        .alias("bowling_missing_player"),
        F.sum(_sum_over(inn, lambda x: _count_in(
            x["deliveries"],
            lambda d: d["striker"]["name"].isNull() | d["non_striker"]["name"].isNull() | d["bowler"]["name"].isNull(),
        ))).alias("deliveries_missing_players"),
        F.count_if(F.col("series_name").isNotNull() & F.col("start_date").isNull()).alias("series_missing_season"),
    )
    venues = (
        cur.select(fold("venue.name").alias("v"), F.col("venue.country").alias("c"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count("c").alias("n"))
        .agg(F.count_if(F.col("n") == 0).alias("venues_missing_country"))
    )
    players = legacy_players.agg(F.count_if(F.col("born_date").isNull()).alias("players_missing_dob"))
    teams = legacy_teams.agg(F.count_if(blank_to_null("country_name").isNull()).alias("teams_missing_country"))
    return (
        _as_rows(docs, [c for c in COMPLETENESS_CHECKS if c in docs.columns])
        .unionByName(_as_rows(venues, ["venues_missing_country"]))
        .unionByName(_as_rows(players, ["players_missing_dob"]))
        .unionByName(_as_rows(teams, ["teams_missing_country"]))
    )


def date_checks(cur: DataFrame, legacy_players: DataFrame, as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Matches ending before they start, seasons whose dates run backwards, future birth dates."""
    sd, ed = iso_date("start_date"), iso_date("end_date")
    ranges = cur.agg(F.count_if(ed < sd).alias("invalid_date_ranges"))
    seasons = (
        cur.select(F.substring("start_date", 1, 4).alias("season"), sd.alias("sd"), ed.alias("ed"))
        .where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.min("sd").alias("first"), F.max("ed").alias("last"))
        .agg(F.count_if(F.col("last") < F.col("first")).alias("seasons_invalid_dates"))
    )
    dob = legacy_players.agg(F.count_if(F.col("born_date") > F.lit(as_of)).alias("players_future_dob"))
    return (
        _as_rows(ranges, ["invalid_date_ranges"])
        .unionByName(_as_rows(seasons, ["seasons_invalid_dates"]))
        .unionByName(_as_rows(dob, ["players_future_dob"]))
    )


EXTRAS = ("extras_bye", "extras_legbye", "extras_wide", "extras_noball", "extras_penalty")


def innings_total_mismatch(cur: DataFrame) -> DataFrame:
    """Innings whose runs differ from batting-card runs plus delivery extras.

    Each child list is summed on its own, inside the innings row, so neither sum is
    multiplied by the other list's length.
    """
    inn = innings(cur.select("doc_id", "match_key", "innings"))
    batting_runs = _sum_over(F.col("inn.batting"), lambda c: F.coalesce(c["runs"], F.lit(0)))
    extras = _sum_over(
        F.col("inn.deliveries"), lambda d: sum((F.coalesce(d[e], F.lit(0)) for e in EXTRAS), F.lit(0))
    )
    rows = inn.where(F.col("inn.runs") > 0).select(
        "match_key",
        F.col("inn.innings_no").alias("innings_no"),
        F.col("inn.runs").alias("runs"),
        F.coalesce(batting_runs, F.lit(0)).alias("batting_runs"),
        F.coalesce(extras, F.lit(0)).alias("extras"),
    )
    return rows.where(F.col("runs") != F.col("batting_runs") + F.col("extras"))


def bowling_overs_mismatch(cur: DataFrame) -> DataFrame:
    """Bowling cards whose legal balls in the deliveries differ by more than one from their overs."""
    inn = innings(cur.select("doc_id", "match_key", "innings"))
    cards = bowling_cards(inn).select(
        "doc_id", "innings_pos", "match_key", "innings_no",
        fold("card.player.name").alias("player"),
        overs_to_balls("card.overs").alias("expected_balls"),
    ).where(F.col("expected_balls").isNotNull())
    d = deliveries(inn)
    legal = (F.coalesce(F.col("d.extras_wide"), F.lit(0)) == 0) & (F.coalesce(F.col("d.extras_noball"), F.lit(0)) == 0)
    actual = (
        d.where(legal)
        .groupBy("doc_id", "innings_pos", fold("d.bowler.name").alias("player"))
        .agg(F.count("*").alias("actual_balls"))
    )
    joined = cards.join(actual, ["doc_id", "innings_pos", "player"], "left").select(
        "match_key", "innings_no", "player", "expected_balls",
        F.coalesce("actual_balls", F.lit(0)).cast("long").alias("actual_balls"),
    )
    return joined.where(F.abs(F.col("expected_balls") - F.col("actual_balls")) > 1)


def duplicate_source_keys(registrations: DataFrame) -> DataFrame:
    """Source keys registered more than once for one entity type and source, with their ids."""
    g = registrations.groupBy("entity_type", "source", "source_key").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return g.where(F.col("n") > 1)


def multiple_aliases(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Players and teams known under more than two spellings, with the sorted spellings."""
    team_dim = (
        teams.select(fold("name").alias("key"), "id", F.trim("country").alias("country"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min_by(F.struct("id", "country"), "id").alias("t"))
        .select("key", F.col("t.id").alias("team_id"), F.col("t.country").alias("country"))
    )
    spellings = (
        docs.select(F.explode("teams").alias("t"))
        .select(F.trim("t.name").alias("alias"))
        .where(F.col("alias").isNotNull())
        .distinct()
        .withColumn("key", fold("alias"))
    )
    team_aliases = (
        spellings.join(team_dim, "key")
        .where(F.col("country").isNotNull() & (F.col("country") != ""))
        .groupBy("team_id")
        .agg(F.count("*").alias("n_aliases"), F.array_sort(F.collect_list("alias")).alias("aliases"))
        .select(
            F.lit("teams_multiple_aliases").alias("check_name"),
            F.col("team_id").cast("string").alias("entity"), "n_aliases", "aliases",
        )
    )
    player_aliases = (
        player_names(docs)
        .select(F.trim("name").alias("alias"))
        .where(F.col("alias").isNotNull())
        .distinct()
        .withColumn("entity", fold("alias"))
        .groupBy("entity")
        # Blank names count nothing; a filter would fold every mention, not each spelling once.
        .agg(F.count("entity").alias("n_aliases"), F.array_sort(F.collect_list("alias")).alias("aliases"))
        .select(F.lit("players_multiple_aliases").alias("check_name"), "entity", "n_aliases", "aliases")
    )
    return team_aliases.unionByName(player_aliases).where(F.col("n_aliases") > 2)


def legacy_duplicate_players(players: DataFrame) -> DataFrame:
    """Legacy (folded name, birth date) groups holding more than one row; NULL dates group together."""
    g = players.groupBy(fold("full_name").alias("name_key"), "born_date").agg(F.count("*").alias("n"))
    return g.where(F.col("n") > 1).orderBy(F.desc("n"), "name_key")


# --------------------------------------------------------------------------- feed


def collation_key(col: Column | str) -> Column:
    """String as the source database's accent- and case-insensitive collation compares it:
    folded, repeated white space collapsed, trailing white space ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.regexp_replace(F.lower(decompose(c)), r"(?U)\s+", " "))


FEED_KEYS = {
    "duplicate_names": ("teams", ["name"]),
    "duplicate_players": ("players", ["name", "team_id"]),
    "duplicate_matches": ("matches", ["home_team_id", "away_team_id", "match_date"]),
    "duplicate_innings": ("innings", ["match_id", "inning_number"]),
    "duplicate_balls": ("balls", ["inning_id", "over_number", "ball_number"]),
    "duplicate_stats": ("stats", ["player_id", "match_id"]),
}


def duplicate_key_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups with more than one row; string key parts compare by :func:`collation_key`."""
    schema = dict(df.dtypes)
    cols = [collation_key(k).alias(k) if schema[k] == "string" else F.col(k) for k in keys]
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def duplicate_keys(feed: dict[str, DataFrame]) -> DataFrame:
    """Per preset natural key, the number of key groups holding more than one row."""
    parts = [
        duplicate_key_groups(feed[table], keys).agg(F.count("*").alias("issue_count")).select(
            F.lit(name).alias("check_name"), F.col("issue_count").cast("long")
        )
        for name, (table, keys) in FEED_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_checks(feed: dict[str, DataFrame], as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """Twelve row-level domain rules across the six feed tables; one aggregate per table."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(c) == "")

    after = F.lit(as_of)
    per_table = {
        "teams": {
            "missing_names": missing("name"),
            "invalid_countries": missing("country"),
        },
        "players": {
            "missing_names": missing("name"),
            "invalid_team_references": F.col("team_id").isNull(),
            "future_birth_dates": F.col("date_of_birth") > after,
        },
        "matches": {
            "future_completed_matches": (F.lower(F.trim("status")) == "completed") & (F.col("match_date") > after),
            "same_team_matches": F.col("home_team_id") == F.col("away_team_id"),
        },
        "innings": {
            "invalid_scores": (F.col("runs_scored") < 0) | ~F.col("wickets_lost").between(0, 10),
            "invalid_overs": (F.col("overs_bowled") < 0) | ~F.col("balls_bowled").between(0, 5),
        },
        "balls": {
            "invalid_runs": ~F.col("runs_scored").between(0, 6),
            "inconsistent_boundary_flags": (F.col("is_six") & (F.col("runs_scored") != 6))
            | (F.col("is_four") & (F.col("runs_scored") != 4)),
        },
        "stats": {
            "invalid_statistics": (F.col("runs_scored") < 0) | (F.col("balls_faced") < 0)
            | (F.col("wickets_taken") < 0) | (F.col("runs_conceded") < 0),
        },
    }
    out = None
    for table, rules in per_table.items():
        agg = feed[table].agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"{table}.{n}") for n, p in rules.items()])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{n}").alias("check_name"), F.col(f"`{table}.{n}`").cast("long").alias("issue_count"))
            for n in rules
        ])).alias("r")).select("r.check_name", "r.issue_count")
        out = rows if out is None else out.unionByName(rows)
    return out


def _orphans(child: DataFrame, key_cols: list[str], parent: DataFrame, check: str) -> DataFrame:
    """Per check, the parts needed for NOT IN semantics: non-null orphan rows, null-key rows
    and the parent row count; combined by :func:`referential_checks` without a cross join."""
    ids = parent.select(F.col("id").alias("_pid")).distinct()
    flagged = child.select(*key_cols)
    for i, k in enumerate(key_cols):
        hit = ids.withColumnRenamed("_pid", f"_p{i}").withColumn(f"_h{i}", F.lit(True))
        flagged = flagged.join(hit, flagged[k] == hit[f"_p{i}"], "left").drop(f"_p{i}")
    orphan_nonnull = F.lit(False)
    has_null = F.lit(False)
    for i, k in enumerate(key_cols):
        orphan_nonnull = orphan_nonnull | (F.col(k).isNotNull() & F.col(f"_h{i}").isNull())
        has_null = has_null | F.col(k).isNull()
    rows = flagged.agg(
        F.count_if(orphan_nonnull).alias("orphans"),
        F.count_if(~orphan_nonnull & has_null).alias("null_keys"),
    ).select(F.lit(check).alias("check_name"), "orphans", "null_keys", F.lit(None).cast("long").alias("parents"))
    parents = parent.agg(F.count("*").alias("parents")).select(
        F.lit(check).alias("check_name"), F.lit(0).cast("long").alias("orphans"),
        F.lit(0).cast("long").alias("null_keys"), "parents",
    )
    return rows.unionByName(parents)


def referential_checks(feed: dict[str, DataFrame]) -> DataFrame:
    """Rows whose references point to no parent row, under SQL ``NOT IN`` semantics.

    A NULL reference is an orphan only when the parent table is empty.  Parent ids
    are joined as a distinct key set, so no child row is ever multiplied.
    """
    parts = (
        _orphans(feed["players"], ["team_id"], feed["teams"], "invalid_player_team_references")
        .unionByName(_orphans(feed["matches"], ["home_team_id", "away_team_id"], feed["teams"],
                              "invalid_match_team_references"))
        .unionByName(_orphans(feed["innings"], ["match_id"], feed["matches"], "invalid_inning_match_references"))
        .unionByName(_orphans(feed["balls"], ["inning_id"], feed["innings"], "invalid_ball_inning_references"))
    )
    g = parts.groupBy("check_name").agg(
        F.sum("orphans").alias("o"), F.sum("null_keys").alias("n"), F.max("parents").alias("p")
    )
    return g.select(
        "check_name",
        (F.col("o") + F.when(F.col("p") == 0, F.col("n")).otherwise(0)).cast("long").alias("issue_count"),
    )


SCORE_SCOPES = {
    "teams": ["duplicate_names", "teams.missing_names", "teams.invalid_countries"],
    "players": ["duplicate_players", "players.missing_names", "players.invalid_team_references",
                "players.future_birth_dates"],
    "matches": ["duplicate_matches", "matches.future_completed_matches", "matches.same_team_matches"],
    "innings": ["duplicate_innings", "innings.invalid_scores", "innings.invalid_overs"],
    "balls": ["duplicate_balls", "balls.invalid_runs", "balls.inconsistent_boundary_flags"],
    "stats": ["duplicate_stats", "stats.invalid_statistics"],
}
REFERENTIAL = [
    "invalid_player_team_references", "invalid_match_team_references",
    "invalid_inning_match_references", "invalid_ball_inning_references",
]


def quality_score(feed: dict[str, DataFrame], as_of: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """A 0-100 score per feed table (10 points per failing check type), a referential score
    (15 points per failing type) and their mean as the overall score."""
    checks = duplicate_keys(feed).unionByName(domain_checks(feed, as_of)).unionByName(referential_checks(feed))
    scope_of = [(c, s) for s, cs in SCORE_SCOPES.items() for c in cs] + [(c, "referential") for c in REFERENTIAL]
    scope_col = F.lit(None).cast("string")
    for c, s in scope_of:
        scope_col = F.when(F.col("check_name") == c, F.lit(s)).otherwise(scope_col)
    failing = checks.withColumn("scope", scope_col).groupBy("scope").agg(
        F.count_if(F.col("issue_count") > 0).alias("failing")
    )
    per_point = F.when(F.col("scope") == "referential", 15).otherwise(10)
    scores = failing.select(
        "scope", F.greatest(F.lit(0), F.lit(100) - per_point * F.col("failing")).cast("double").alias("score")
    )
    counts = None
    for table in SCORE_SCOPES:
        c = feed[table].agg(F.count("*").alias("total_rows")).select(F.lit(table).alias("scope"), "total_rows")
        counts = c if counts is None else counts.unionByName(c)
    tables = scores.join(counts, "scope", "left").select("scope", "total_rows", "score")
    overall = scores.agg(F.round(F.avg("score"), 2).alias("score")).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("long").alias("total_rows"), "score"
    )
    return tables.unionByName(overall)


def freshness(
    matches: DataFrame, players: DataFrame, pages: DataFrame, as_of: dt.datetime = dt.datetime(2027, 1, 1)
) -> DataFrame:
    """Stale matches (30 days) and players (90 days) by last update, and pages fetched in the last day."""
    t = F.lit(as_of).cast("timestamp_ntz")
    m = matches.agg(F.count_if(F.col("updated_at") < t - F.expr("INTERVAL 30 DAYS")).alias("value")).select(
        F.lit("stale_matches").alias("metric"), "value")
    p = players.agg(F.count_if(F.col("updated_at") < t - F.expr("INTERVAL 90 DAYS")).alias("value")).select(
        F.lit("stale_players").alias("metric"), "value")
    g = pages.agg(F.count_if(F.col("fetched_at").between(t - F.expr("INTERVAL 1 DAYS"), t)).alias("value")).select(
        F.lit("pages_last_day").alias("metric"), "value")
    return m.unionByName(p).unionByName(g)
