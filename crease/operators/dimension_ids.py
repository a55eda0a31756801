"""Dimensions whose members keep their ids for good, and fact rows that point to them.

A member is a (dimension, name, parent): a venue belongs to its country and a series to
its season, so that equal names under different parents stay apart.  New members get the
ids after the largest one in use, without gaps: they are dealt to parts by a hash, the
parts are counted, and each numbers its own members from where the ones before it end.
No step sorts or gathers a whole dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.text import fold
from crease.operators.documents import player_names, team_names
from crease.operators.warehouse import fact_tables

# The table of each dimension.
DIMENSION_TABLES = {
    "country": "countries",
    "venue": "venues",
    "season": "seasons",
    "series": "series",
    "team": "teams",
    "player": "players",
}
MEMBER = ("dimension", "name", "parent")

# Name columns of the fact tables, and the dimension that each refers to.
REFERENCES = {
    "matches": {"winner": "team", "toss_winner": "team"},
    "match_teams": {"team": "team"},
    "innings": {"batting_team": "team", "bowling_team": "team"},
    "batting_innings": {"player": "player", "bowler": "player", "fielder": "player"},
    "bowling_innings": {"player": "player"},
    "fielding_innings": {"player": "player"},
    "deliveries": {"striker": "player", "non_striker": "player", "bowler": "player", "dismissal_player": "player"},
}


def mentioned_members(cur: DataFrame) -> DataFrame:
    """(match_key, dimension, name, parent) for every member that a current document names."""
    none = F.lit(None).cast("string")
    season = F.substring("start_date", 1, 4)

    def of_match(dimension: str, name, parent) -> DataFrame:
        return cur.select("match_key", F.lit(dimension).alias("dimension"), name.alias("name"), parent.alias("parent"))

    def of_mentions(dimension: str, mentions: DataFrame) -> DataFrame:
        # Players are named once for each ball; only distinct spellings are folded.
        keyed = mentions.distinct().join(cur.select("doc_id", "match_key"), "doc_id")
        return keyed.select("match_key", F.lit(dimension).alias("dimension"), fold("name").alias("name"), none.alias("parent"))

    parts = [
        of_match("country", fold("venue.country"), none),
        of_match("venue", fold("venue.name"), fold("venue.country")),
        of_match("season", season, none),
        of_match("series", fold("series_name"), season),
        of_mentions("team", team_names(cur)),
        of_mentions("player", player_names(cur)),
    ]
    return reduce(DataFrame.union, parts).where("name is not null").distinct()


def same_member(left: DataFrame, right: DataFrame):
    """Join condition on members; a missing parent is a value."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in MEMBER])


def number_members(new: DataFrame, known: DataFrame) -> DataFrame:
    """Give each of the ``new`` members an ``id``; those of a dimension go on from the ``known`` ones.

    ``new`` must hold no known member and none twice.  The ids depend on the members
    alone, so a task that runs again gives the same ones.
    """
    parts = int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = new.withColumn("part", F.pmod(F.xxhash64("name", "parent"), F.lit(parts)))
    # One row for each dimension and part.
    earlier = Window.partitionBy("dimension").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("dimension", "part").agg(F.count("*").alias("n"))
    starts = counts.select("dimension", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    used = known.groupBy("dimension").agg(F.max("id").alias("used"))
    within = F.row_number().over(Window.partitionBy("dimension", "part").orderBy("name", "parent"))
    numbered = dealt.withColumn("within", within).join(starts, ["dimension", "part"]).join(used, "dimension", "left")
    return numbered.select(*MEMBER, (F.coalesce("used", F.lit(0)) + F.col("before") + F.col("within")).cast("long").alias("id"))


def facts_with_ids(cur: DataFrame, members: DataFrame) -> dict[str, DataFrame]:
    """The fact rows of current documents with ``<column>_id`` in place of each name."""
    facts = fact_tables(cur)
    for table, columns in REFERENCES.items():
        for column, dimension in columns.items():
            ids = members.where(F.col("dimension") == dimension).select(F.col("name").alias(column), F.col("id").alias(f"{column}_id"))
            facts[table] = facts[table].join(ids, column, "left").drop(column)
    return facts | {"matches": place_matches(facts["matches"], cur, members)}


def place_matches(matches: DataFrame, cur: DataFrame, members: DataFrame) -> DataFrame:
    """Match rows with the ids of their country, venue, season and series."""
    places = matches.join(cur.select("match_key", fold("venue.country").alias("country")), "match_key")
    for column, parent in {"country": None, "venue": "country", "season": None, "series": "season"}.items():
        ids = members.where(F.col("dimension") == column).select(
            F.col("name").alias("_name"), F.col("parent").alias("_parent"), F.col("id").alias(f"{column}_id")
        )
        same = F.col(column) == F.col("_name")
        if parent:
            same &= F.col(parent).eqNullSafe(F.col("_parent"))
        places = places.join(ids, same, "left").drop("_name", "_parent")
    return places.drop("country", "venue", "season", "series")
