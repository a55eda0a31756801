"""Loading received records into the feed tables, with an account of every record.

Each record ends in exactly one way: ``refused`` for breaking a rule or lacking part of
its key, ``superseded`` by a later record of the same key, ``error`` where it fits several
stored teams, or else ``updated`` or ``inserted``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.text import fold
from crease.operators import conform as C
from crease.operators.extract import extract_match_pages, extract_player_pages, extract_team_pages
from crease.operators.warehouse import latest_per_key, max_id, team_ids_by_name, upsert_teams
from crease.sources import api

# Of each entity: its check, its natural key and whether the provider's own id is kept.
ENTITIES: dict[str, tuple[Callable[..., DataFrame], list[str], bool]] = {
    "teams": (C.conform_teams, ["name"], False),
    "players": (C.conform_players, ["name", "team_id"], False),
    "matches": (C.conform_matches, ["home_team_id", "away_team_id", "match_date"], False),
    "innings": (C.conform_innings, ["match_id", "inning_number"], False),
    "balls": (C.conform_balls, ["inning_id", "over_number", "ball_number"], True),
    "stats": (C.conform_player_stats, ["player_id", "match_id"], False),
}
# Where a record comes from and when; of equal keys the last in this order counts.
RECORD = ["received_at", "pos", "payload_id"]


def as_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Records with the columns of a stored table, absent ones as nulls, and their origin."""
    have = set(rows.columns)
    columns = [(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in stored.dtypes if c not in RECORD]
    return rows.select(*columns, F.col("received_at").cast("timestamp_ntz").alias("received_at"), "payload_id", F.col("pos").cast("int").alias("pos"))


def payload_records(payloads: DataFrame) -> dict[str, DataFrame]:
    """Teams, players, matches and balls of all API responses."""
    read = {
        "teams": api.ingest_api_teams, "players": api.ingest_api_players, "matches": api.ingest_api_matches, "balls": api.ingest_api_balls,
    }
    found = {entity: ingest(payloads, "fetched_at").withColumnRenamed("fetched_at", "received_at") for entity, ingest in read.items()}
    return {**found, "balls": found["balls"].withColumnRenamed("cricket_api_id", "id")}


def receipt_records(rows: DataFrame) -> DataFrame:
    """Innings or player figures as received; each receipt is one record."""
    return rows.withColumns({"payload_id": F.col("receipt_id"), "pos": F.lit(0)})


def page_records(pages: DataFrame, feed_teams: DataFrame) -> dict[str, DataFrame]:
    """Teams, players and matches of scraped pages; team names become the smallest team id of that name."""
    fetched = pages.select("fetch_id", F.col("fetched_at").alias("received_at"))
    # A page is one record; positions of API records start at 0, so the two never share a place.
    placed = lambda rows: rows.join(fetched, "fetch_id").withColumns({"payload_id": F.col("fetch_id"), "pos": F.lit(-1)})
    ids = team_ids_by_name(feed_teams)
    side = lambda which: ids.select(F.col("name_key").alias(f"{which}_key"), F.col("team_id").alias(f"{which}_team_id"))
    matches = placed(extract_match_pages(pages)).withColumns({"home_key": fold("home_team"), "away_key": fold("away_team")})
    players = placed(extract_player_pages(pages)).withColumnsRenamed({"born_date": "date_of_birth", "birth_place": "place_of_birth", "role": "primary_role"})
    return {
        "teams": placed(extract_team_pages(pages)),
        "players": players,
        "matches": matches.join(side("home"), "home_key", "left").join(side("away"), "away_key", "left").withColumnRenamed("series", "series_name"),
    }


def within_window(records: dict[str, DataFrame], stored: dict[str, DataFrame], first: str, last: str) -> dict[str, DataFrame]:
    """Matches of the given dates, and innings, balls and figures of stored matches so dated."""
    dated = F.col("match_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    matches = stored["matches"].where(dated).select(F.col("id").alias("match_id"))
    innings = stored["innings"].join(matches, "match_id", "left_semi").select(F.col("id").alias("inning_id"))
    return {
        **records,
        "matches": records["matches"].where(dated),
        "innings": records["innings"].join(matches, "match_id", "left_semi"),
        "balls": records["balls"].join(innings, "inning_id", "left_semi"),
        "stats": records["stats"].join(matches, "match_id", "left_semi"),
    }


def key_columns(table: DataFrame, keys: list[str]) -> list[Column]:
    """The natural key, text without spaces around it but in its own case."""
    types = dict(table.dtypes)
    return [(F.trim(k) if types[k] == "string" else F.col(k)).alias(k) for k in keys]


def judge_records(entity: str, records: DataFrame, stored: DataFrame) -> DataFrame:
    """Every record, cleaned, with its ``violations``, ``outcome`` and, for teams, ``team_id`` to update."""
    conform, keys, _ = ENTITIES[entity]
    records = as_stored(records, stored)
    checked = conform(records, F.struct(*records.columns).alias("record"))
    cleaned = set(checked.columns) - {"id"}
    rows = checked.select(*[c if c in cleaned else f"record.{c}" for c in records.columns], "violations")
    missing = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda absent: absent)
    rows = rows.withColumn("violations", F.when(missing & (F.size("violations") == 0), F.array(F.lit("key_missing"))).otherwise(F.col("violations")))
    refused = F.size("violations") > 0
    latest = Window.partitionBy(refused, *keys).orderBy(*[F.desc(c) for c in RECORD])
    rows = rows.withColumn("outcome", F.when(refused, "refused").when(F.row_number().over(latest) > 1, "superseded"))
    if entity == "teams":
        place = ["payload_id", "pos"]
        judged = upsert_teams(stored, rows.where("outcome is null")).withColumn(
            "judgement", F.when(F.col("action") == "error", "error").otherwise(F.concat(F.rtrim("action", F.lit("e")), F.lit("ed")))
        )
        rows = rows.join(judged.select(*place, "judgement", "team_id"), place, "left")
        return rows.withColumn("outcome", F.coalesce("outcome", "judgement")).drop("judgement")
    known = stored.select(*key_columns(stored, keys)).distinct().withColumn("known", F.lit(True))
    rows = rows.join(known, keys, "left")
    return rows.withColumn("outcome", F.coalesce("outcome", F.when(F.col("known"), "updated").otherwise("inserted"))).drop("known")


def apply_records(entity: str, judged: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table with all updates and inserts.

    A null never replaces a value, nor does a record that was received before the stored
    one where the table knows when that was.  Teams keep their name and short name, by
    which they are found, and new ones only get a short name of their own, so that another
    load of the same records judges them alike.
    """
    _, keys, keeps_id = ENTITIES[entity]
    updates = judged.where("outcome = 'updated'")
    fixed = {"id", *keys, "created_at"}
    if entity == "teams":
        fixed.add("short_name")
        updates = latest_per_key(updates.drop("id").withColumnRenamed("team_id", "id"), ["id"], RECORD)
        match = {"id": F.col("id")}
    else:
        match = dict(zip(keys, key_columns(stored, keys)))
    new = updates.select(*[F.col(k).alias(f"key_{k}") for k in match], F.struct(*[c for c in updates.columns if c not in match]).alias("new"))
    keyed = stored.withColumns({f"key_{k}": column for k, column in match.items()})
    joined = keyed.join(new, [f"key_{k}" for k in match], "left")
    newer = F.col("new.received_at") >= F.col("received_at") if "received_at" in stored.columns else F.lit(True)
    value = lambda c: F.col("new.received_at") if c == "updated_at" else F.col(f"new.{c}")
    kept = joined.select(*[c if c in fixed else F.when(newer, F.coalesce(value(c), F.col(c))).otherwise(F.col(c)).alias(c) for c in stored.columns])

    fresh_id = F.lit(max_id(stored) + 1) + F.monotonically_increasing_id()
    types = dict(stored.dtypes)

    def first_value(c: str) -> Column:
        if c == "id" and not keeps_id:
            return fresh_id
        if c in ("created_at", "updated_at"):
            return F.col("received_at")
        return F.coalesce(c, F.lit(False)) if types[c] == "boolean" else F.col(c)

    new_rows = judged.where("outcome = 'inserted'")
    if entity == "teams":
        # A short name that several received teams use would make the next load ambiguous.
        shared = judged.groupBy("short_name").agg(F.count_distinct("name").alias("teams")).where("teams > 1").select("short_name", F.lit(True).alias("shared"))
        new_rows = new_rows.join(shared, "short_name", "left").withColumn("short_name", F.when(F.col("shared").isNull(), F.col("short_name")))
    inserts = new_rows.select(*[first_value(c).cast(t).alias(c) for c, t in stored.dtypes])
    return kept.unionByName(inserts)


def load_account(judged: DataFrame) -> DataFrame:
    """Per ``entity``: records taken, those without fault, and how these ended."""
    ended = lambda outcome: F.count_if(F.col("outcome") == outcome)
    return judged.groupBy("entity").agg(
        F.count("outcome").alias("extracted"),
        F.count_if(F.col("outcome") != "refused").alias("transformed"),
        ended("superseded").alias("superseded"),
        ended("inserted").alias("inserted"),
        ended("updated").alias("updated"),
        ended("error").alias("errors"),
    )
