"""Registry of source keys: which names each source uses for a team, player, venue or official.

A source key is the evidence that two spellings mean one entity, and a name is the only
evidence for references without a key.  The registry keeps both directions and never
merges keys; where the names under one key disagree it only says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import blank_to_null, fold
from crease.operators.documents import batting_cards, bowling_cards, deliveries, fielding_cards, innings, with_match_key

ENTITY = ["entity_type", "source_key"]
# Where documents name each kind of entity: the level of the document, and its references.
DELIVERY_PLAYERS = ("striker", "non_striker", "bowler", "dismissal_player")


def entity_references(docs: DataFrame) -> DataFrame:
    """How often each document uses a (name, source key) pair, by type of entity.

    Names and keys are trimmed; empty ones are null.  Pairs without either are left out.
    Every array is exploded on its own and counted before the shuffle, so the many
    deliveries of a match send one row for each of its players.
    """
    docs = with_match_key(docs)
    inn = innings(docs.select("doc_id", "match_key", "fetched_at", "innings"), "fetched_at")

    def of(rows: DataFrame, kind: str, *references: str) -> DataFrame:
        pairs = [F.struct(F.col(f"{r}.name").alias("name"), F.col(f"{r}.source_key").alias("source_key")) for r in references]
        return rows.select("doc_id", "fetched_at", F.lit(kind).alias("entity_type"), F.explode(F.array(*pairs)).alias("r"))

    parts = [
        of(docs.select("doc_id", "fetched_at", F.explode("teams").alias("t")), "team", "t"),
        of(docs, "team", "toss.winner", "result.winner"),
        of(inn, "team", "inn.batting_team", "inn.bowling_team"),
        of(batting_cards(inn, "fetched_at"), "player", "card.player", "card.bowler", "card.fielder"),
        of(bowling_cards(inn, "fetched_at"), "player", "card.player"),
        of(fielding_cards(inn, "fetched_at"), "player", "card.player"),
        of(deliveries(inn, "fetched_at"), "player", *(f"d.{role}" for role in DELIVERY_PLAYERS)),
        of(docs, "venue", "venue"),
        of(docs.select("doc_id", "fetched_at", F.explode("officials.umpires").alias("u")), "official", "u"),
        of(docs, "official", "officials.third_umpire", "officials.match_referee"),
    ]
    counted = [
        part.select(
            "entity_type", blank_to_null("r.name").alias("name"), blank_to_null("r.source_key").alias("source_key"), "doc_id", "fetched_at"
        )
        .where("name is not null or source_key is not null")
        .groupBy("entity_type", "name", "source_key", "doc_id", "fetched_at")
        .agg(F.count("*").alias("n"))
        for part in parts
    ]
    everything = counted[0]
    for part in counted[1:]:
        everything = everything.unionByName(part)
    return everything


def summarise_entities(references: DataFrame) -> DataFrame:
    """One row per source key: its spellings, documents and dates, whether its names
    disagree, and how many references without a key can only mean it.

    Case, accents and spacing alone are no disagreement.  A reference without a key counts
    for a key if no other key of the type has its name.
    """
    keyed = references.where("source_key is not null").withColumn("folded", fold("name"))
    entities = keyed.groupBy(*ENTITY).agg(
        F.sort_array(F.collect_set("name")).alias("spellings"),
        F.count_distinct("doc_id").alias("documents"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        (F.count_distinct("folded") > 1).alias("conflicting"),
    )
    owners = (
        keyed.where("folded is not null")
        .groupBy("entity_type", "folded")
        .agg(F.min("source_key").alias("source_key"), F.max("source_key").alias("last_key"))
        .where("source_key = last_key")
    )
    loose = references.where("source_key is null").groupBy("entity_type", fold("name").alias("folded")).agg(F.sum("n").alias("n"))
    unkeyed = loose.join(owners, ["entity_type", "folded"]).groupBy(*ENTITY).agg(F.sum("n").alias("unkeyed"))
    return entities.join(unkeyed, ENTITY, "left").withColumn("unkeyed", F.coalesce("unkeyed", F.lit(0).cast("long")))


def match_references(docs: DataFrame) -> DataFrame:
    """The keys under which a source files whole matches, in the form of other references."""
    keys = docs.select(
        F.lit("match").alias("entity_type"), F.lit(None).cast("string").alias("name"),
        blank_to_null("source_match_key").alias("source_key"), "doc_id", "fetched_at", F.lit(1).cast("long").alias("n"),
    )
    return keys.where("source_key is not null")


def register_entities(store: BucketStore, references: DataFrame, source: str) -> None:
    """Add the keys and spellings of a source to the ``source_keys`` and ``aliases`` tables.

    Both hold one row for each distinct value; registering known ones again writes nothing.
    A spelling that came without a key stands there without one.
    """
    rows = references.select("entity_type", F.lit(source).alias("source"), "source_key", F.col("name").alias("alias"))
