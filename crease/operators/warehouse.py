"""Loading the warehouse: dimensions, key resolution, aliases and upserts.

Parquet tables cannot be updated in place, so every load is a merge: it reads the
stored table, combines it with the incoming rows by natural key, and writes the
result to a new location that later readers pick up.  Merging by key (rather
than appending) is what makes a second load of the same input a no-op, and
ordering versions by fetch time is what stops an older document from overwriting
a newer one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import iso_date
from crease.functions.text import fold, fold_each
from crease.operators.documents import (
    batting_cards,
    bowling_cards,
    deliveries,
    fielding_cards,
    innings,
    repeats_deliveries,
    team_names,
)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def get_or_create_dimension(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Existing keys keep their id; new keys get fresh ids above every existing one.

    Keys compare null-safely.  ``existing`` has ``keys`` and ``id`` (duplicate keys keep
    the smallest id); ``incoming`` has ``keys``.  Fresh ids are the largest stored id
    plus a unique, increasing per-row number, so no id is reused without any global
    sort; callers persist the result so the ids stay fixed.
    """
    dim = existing.groupBy(*keys).agg(F.min("id").alias("id"))
    inc = incoming.select(*keys).distinct()
    new = inc.join(dim, _null_safe_on(inc, dim, keys), "left_anti")
    top = max_id(existing)
    new_ids = new.select(*keys, (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"),
                         F.lit(True).alias("is_new"))
    return dim.select(*keys, "id", F.lit(False).alias("is_new")).unionByName(new_ids)


def max_id(df: DataFrame) -> int:
    """The largest ``id`` of a table (0 when empty): one scalar aggregate."""
    return df.agg(F.max("id")).first()[0] or 0


def team_dimension_from_feed(teams: DataFrame) -> DataFrame:
    """Feed teams keyed by (folded name, folded country)."""
    return teams.select(fold("name").alias("name_key"), fold("country").alias("country_key"), "id")


def get_or_create_teams(feed_teams: DataFrame, docs: DataFrame) -> DataFrame:
    incoming = (
        docs.select(F.explode("teams").alias("t"))
        .select(fold("t.name").alias("name_key"))
        .where(F.col("name_key").isNotNull())
        .select("name_key", F.lit(None).cast("string").alias("country_key"))
    )
    return get_or_create_dimension(team_dimension_from_feed(feed_teams), incoming, ["name_key", "country_key"])


def team_ids_by_name(feed_teams: DataFrame) -> DataFrame:
    """(name_key, team_id): the smallest feed team id per folded name.

    Unique on ``name_key``, so joining facts to it never multiplies them.
    """
    return (
        feed_teams.select(fold("name").alias("name_key"), "id")
        .where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.min("id").alias("team_id"))
    )


def resolve_match_teams(cur: DataFrame, feed_teams: DataFrame) -> DataFrame:
    """Team ids for the first two teams of each current match; unresolved names are dropped."""
    sides = cur.select("match_key", F.posexplode(F.slice("teams", 1, 2)).alias("p", "t")).select(
        "match_key", (F.col("p") + 1).cast("int").alias("position"), fold("t.name").alias("name_key")
    )
    return sides.join(team_ids_by_name(feed_teams), "name_key").select("match_key", "position", "name_key", "team_id")


def register_team_aliases(docs: DataFrame, feed_teams: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct (team_id, alias) for every team spelling in the documents that resolves.

    With ``existing`` aliases given, only the new pairs are returned, so registering
    the same documents again adds nothing.
    """
    observed = (
        docs.select(F.explode("teams").alias("t"))
        .select(F.trim("t.name").alias("alias"))
        .where(F.col("alias").isNotNull() & (F.col("alias") != ""))
        .distinct()
        .withColumn("name_key", fold("alias"))
    )
    pairs = observed.join(team_ids_by_name(feed_teams), "name_key").select("team_id", "alias").distinct()
    if existing is not None:
        pairs = pairs.join(existing.select("team_id", "alias"), ["team_id", "alias"], "left_anti")
    return pairs


# --------------------------------------------------------------------------- upserts


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row per key by ``order`` (a map-side combined ``max_by``, no sort)."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, incoming: DataFrame, keys: list[str], update_cols: list[str],
           order_by: list[str]) -> DataFrame:
    """Merge ``incoming`` into ``target`` by ``keys``.

    Matching target rows get ``update_cols`` overwritten by the incoming values,
    NULLs included (``origin`` 'updated'); other target rows stay ('kept'); incoming
    keys absent from the target are inserted ('inserted').  Repeated incoming keys
    are reduced to their last row by ``order_by`` first.  Keys compare null-safely.
    """
    inc = latest_per_key(incoming.select(*keys, *update_cols, *order_by), keys, order_by).select(
        *keys, *[F.col(c).alias(f"_in_{c}") for c in update_cols], F.lit(True).alias("_hit")
    )
    renamed = inc.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    joined = target.join(renamed, same, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    merged = joined.select(
        *[F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
          for c in target.columns],
        F.when(hit, F.lit("updated")).otherwise(F.lit("kept")).alias("origin"),
    )
    known = target.select(*[F.col(k).alias(f"_key_{k}") for k in keys]).distinct()
    inserted = inc.join(known, same, "left_anti").select(
        *[F.col(c) if c in keys else (F.col(f"_in_{c}") if c in update_cols else F.lit(None)).cast(t).alias(c)
          for c, t in target.dtypes],
        F.lit("inserted").alias("origin"),
    )
    return merged.unionByName(inserted)


def upsert_feed_players(feed_players: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert API players into the feed players table on (trimmed name, team id)."""
    target = feed_players.withColumn("_name_key", F.trim("name"))
    inc = incoming.select(
        F.trim("name").alias("_name_key"), "team_id", "date_of_birth", "nationality", "primary_role",
        "fetched_at", "payload_id", "pos",
    ).where((F.col("_name_key") != "") & F.col("team_id").isNotNull())
    merged = upsert(target, inc, ["_name_key", "team_id"], ["date_of_birth", "nationality", "primary_role"],
                    ["fetched_at", "payload_id", "pos"])
    return merged.withColumn("name", F.coalesce("name", "_name_key")).drop("_name_key")


def upsert_teams(feed_teams: DataFrame, incoming: DataFrame) -> DataFrame:
    """Judge each incoming team against stored teams on name or short name.

    The disjunctive match is a union of two equi-joins; a record hitting two or more
    distinct ids is an error and changes nothing.
    """
    stored = feed_teams.select("id", F.trim("name").alias("n"), F.upper(F.trim("short_name")).alias("s"))
    inc = incoming.select("payload_id", "pos", F.trim("name").alias("n"), F.upper(F.trim("short_name")).alias("s"))
    by_name = inc.join(stored.select("id", "n"), "n").select("payload_id", "pos", "id")
    by_short = inc.join(stored.select("id", "s"), "s").select("payload_id", "pos", "id")
    hits = by_name.unionByName(by_short).groupBy("payload_id", "pos").agg(
        F.count_distinct("id").alias("n_ids"), F.min("id").alias("team_id")
    )
    judged = inc.select("payload_id", "pos").join(hits, ["payload_id", "pos"], "left")
    action = F.when(F.col("n_ids") >= 2, "error").when(F.col("n_ids") == 1, "update").otherwise("insert")
    return judged.select(
        "payload_id", "pos", action.alias("action"),
        F.when(F.col("n_ids") == 1, F.col("team_id")).cast("long").alias("team_id"),
    )


# --------------------------------------------------------------------------- match trees


def load_columns() -> dict[str, Column]:
    """What a load works out once for each document, from it and its number of ``copies``.

    ``players`` leads from every spelling of a player to the folded name: a document names
    the same few players hundreds of times.  ``repeats`` tells whether deliveries may share
    a key; only those need to be compared.
    """
    return {
        "players": F.map_from_arrays("spellings", fold_each(F.col("spellings"))),
        "repeats": (F.col("copies") > 1) | repeats_deliveries(),
    }


def without_deliveries(cur: DataFrame) -> DataFrame:
    """The documents without their deliveries, except for those that ``repeats`` marks."""
    kept = lambda inn: inn.withField("deliveries", F.when(F.col("repeats"), inn["deliveries"]))
    return cur.withColumn("innings", F.transform("innings", kept))


def fact_tables(cur: DataFrame, brief: DataFrame | None = None) -> dict[str, DataFrame]:
    """The fact rows of current documents, by table, keyed by folded natural keys.

    ``cur`` has the :func:`load_columns`; ``brief`` can hold the same documents
    :func:`without_deliveries`, which most tables then read.  Every row carries the ``fetched_at`` and ``doc_id`` of its document.  If a document
    repeats a key, its last element counts.
    """
    docs = (cur if brief is None else brief).select(
        "doc_id", "match_key", "source_match_key", "fetched_at", "format", "start_date", "end_date",
        "series_name", "venue",
        "teams", "toss", "result", "day_night", "dl_method", "follow_on", "innings", "players", "repeats",
    )
    ver = ["fetched_at", "doc_id"]
    season = F.substring("start_date", 1, 4)
    player = lambda name: F.try_element_at("players", F.col(name))
    matches = docs.select(
        "match_key", *ver, F.trim("format").alias("format"), iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"), fold("venue.name").alias("venue"),
        fold("series_name").alias("series"), season.alias("season"),
        F.col("result.result_type").alias("result_type"), fold("result.winner.name").alias("winner"),
        fold("toss.winner.name").alias("toss_winner"), F.col("toss.decision").alias("toss_decision"),
        "day_night", "dl_method", "follow_on",
    )
    match_teams = (
        docs.select("match_key", *ver, F.posexplode(F.slice("teams", 1, 2)).alias("at", "t"))
        .select("match_key", *ver, "at", fold("t.name").alias("team"), F.lit(False).alias("is_home"))
        .where(F.col("team").isNotNull())
    )
    inn = innings(docs, "fetched_at", "players", "repeats")
    innings_rows = inn.select(
        "match_key", *ver, F.col("innings_pos").alias("at"), F.col("inn.innings_no").alias("innings_no"),
        fold("inn.batting_team.name").alias("batting_team"), fold("inn.bowling_team.name").alias("bowling_team"),
        F.col("inn.runs").alias("runs"), F.col("inn.wickets").alias("wickets"), F.col("inn.overs").alias("overs"),
        F.col("inn.declared").alias("declared"), F.col("inn.follow_on_enforced").alias("follow_on_enforced"),
    )
    bat = batting_cards(inn, "fetched_at", "players").select(
        "match_key", *ver, F.struct("innings_pos", "card_pos").alias("at"), "innings_no", player("card.player.name").alias("player"), "card.position", "card.runs",
        "card.balls", "card.minutes", "card.fours", "card.sixes", "card.how_out",
        player("card.bowler.name").alias("bowler"), player("card.fielder.name").alias("fielder"),
    )
    bowl = bowling_cards(inn, "fetched_at", "players").select(
        "match_key", *ver, F.struct("innings_pos", "card_pos").alias("at"), "innings_no", player("card.player.name").alias("player"), "card.overs", "card.econ",
        "card.maidens", "card.runs", "card.wickets", "card.wides", "card.no_balls",
    )
    field = fielding_cards(inn, "fetched_at", "players").select(
        "match_key", *ver, F.struct("innings_pos", "card_pos").alias("at"), "innings_no", player("card.player.name").alias("player"),
        "card.catches", "card.stumpings", "card.runouts",
    )

    def balls(part: DataFrame) -> DataFrame:
        return deliveries(part, "fetched_at", "players").select(
            "match_key", *ver, F.struct("innings_pos", "delivery_pos").alias("at"), "innings_no", "d.over_no", "d.ball_no",
            player("d.striker.name").alias("striker"), player("d.non_striker.name").alias("non_striker"),
            player("d.bowler.name").alias("bowler"), "d.runs_off_bat", "d.extras_bye", "d.extras_legbye",
            "d.extras_wide", "d.extras_noball", "d.extras_penalty", "d.wicket_type",
            player("d.dismissal_player.name").alias("dismissal_player"),
        )

    repeated = {
        "match_teams": match_teams, "innings": innings_rows, "batting_innings": bat, "bowling_innings": bowl,
        "fielding_innings": field, "deliveries": balls(inn.where("repeats")),
    }
    last = {name: latest_per_key(rows, WAREHOUSE_KEYS[name], ["at"]).drop("at") for name, rows in repeated.items()}
    last["deliveries"] = last["deliveries"].unionByName(balls(innings(cur.where("not repeats"), "fetched_at", "players")).drop("at"))
    return {"matches": matches, **last}


def mentions(cur: DataFrame) -> DataFrame:
    """The dimension rows that each match refers to: (match_key, dimension, name, season)."""
    season = F.substring("start_date", 1, 4)
    none = F.lit(None).cast("string")
    named = cur.select("match_key", "doc_id")

    def of_documents(rows: DataFrame, dimension: str) -> DataFrame:
        return rows.join(named, "doc_id").select("match_key", F.lit(dimension).alias("dimension"), fold("name").alias("name"), none.alias("season"))

    parts = [
        cur.select("match_key", F.lit("players").alias("dimension"), F.explode(F.map_values("players")).alias("name"), none.alias("season")),
        of_documents(team_names(cur), "teams"),
        cur.select("match_key", F.lit("venues"), fold("venue.name"), none),
        cur.select("match_key", F.lit("seasons"), season, none),
        cur.select("match_key", F.lit("series"), fold("series_name"), season),
    ]
    return reduce(DataFrame.union, parts).where("name is not null").distinct()


# Natural key of every warehouse table; dimensions first, so they load before facts.
WAREHOUSE_KEYS = {
    "venues": ["name"],
    "teams": ["name"],
    "players": ["name"],
    "seasons": ["name"],
    "series": ["name", "season"],
    "matches": ["match_key"],
    "match_teams": ["match_key", "team"],
    "innings": ["match_key", "innings_no"],
    "batting_innings": ["match_key", "innings_no", "player"],
    "bowling_innings": ["match_key", "innings_no", "player"],
    "fielding_innings": ["match_key", "innings_no", "player"],
    "deliveries": ["match_key", "innings_no", "over_no", "ball_no"],
}

DIMENSIONS = ("venues", "teams", "players", "seasons", "series")


def newer_documents(cur: DataFrame, matches: DataFrame | None) -> DataFrame:
    """(match_key) of the documents that the stored matches don't know yet or know an older version of."""
    if matches is None:
        return cur.select("match_key")
    stored = matches.select("match_key", F.struct("fetched_at", "doc_id").alias("stored"))
    newer = F.col("stored").isNull() | (F.struct("fetched_at", "doc_id") > F.col("stored"))
    return cur.select("match_key", "fetched_at", "doc_id").join(stored, "match_key", "left").where(newer).select("match_key")


def replace_matches(stored: DataFrame | None, incoming: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Stored rows with those of the given matches replaced as a whole, so nothing withdrawn stays."""
    if stored is None:
        return incoming
    return stored.join(match_keys, "match_key", "left_anti").unionByName(incoming)


def replace_names(stored: DataFrame | None, mentioned: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """A dimension in which each of the ``changed`` names stands if a match still mentions it."""
    alive = mentioned.join(changed, _null_safe_on(mentioned, changed, keys), "left_semi").select(*keys).distinct()
    if stored is None:
        return alive
    return stored.join(changed, _null_safe_on(stored, changed, keys), "left_anti").unionByName(alive)
