"""Warehouse jobs: flattening documents, dimensions, resolution, upserts and whole loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.text import fold
from crease.operators import documents as Doc
from crease.operators import warehouse as W
from crease.operators.documents import current_documents, with_match_key
from crease.operators.feed_load import apply_records, judge_records
from crease.operators.registry import entity_references, match_references, register_entities, summarise_entities
from crease.operators.scores import compare_scores
from crease.session import ensure_checkpoint_dir, new_work_dir
from crease.sources import api
from crease.sources.buckets import BUCKETS, BucketStore, add_rows
from crease.sources.delivery_csv import delivery_documents, innings_totals, read_delivery_lines
from crease.sources.sinks import read_back, write_outputs, write_table
from crease.sources.tables import read_table


def flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write match rows, match teams and source keys of every document; return the match rows."""
    docs = read_table(spark, root, "match_docs")
    tables = {"matches": Doc.flatten_matches(docs), "match_teams": Doc.match_teams(docs), "source_keys": Doc.source_keys(docs)}
    return write_outputs(spark, "flatten_matches", tables)["matches"]


def flatten_innings(spark: SparkSession, root: str) -> DataFrame:
    """Write innings and their batting, bowling and fielding cards; return the innings."""
    docs = read_table(spark, root, "match_docs")
    return write_outputs(spark, "flatten_innings", {"innings": Doc.flatten_innings(docs), **Doc.flatten_cards(docs)})["innings"]


def flatten_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return Doc.flatten_deliveries(read_table(spark, root, "match_docs"))


def derive_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return Doc.derive_dimensions(read_table(spark, root, "match_docs"))


def get_or_create_teams(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension rows; persisted so that the fresh ids stay fixed for later readers."""
    dim = W.get_or_create_teams(read_table(spark, root, "feed_teams"), read_table(spark, root, "match_docs"))
    path = new_work_dir(spark, "team_dimension")
    write_table(dim, path)
    return read_back(spark, path)


def resolve_match_teams(spark: SparkSession, root: str) -> DataFrame:
    return W.resolve_match_teams(
        current_documents(read_table(spark, root, "match_docs")), read_table(spark, root, "feed_teams")
    )


def register_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    return W.register_team_aliases(read_table(spark, root, "match_docs"), read_table(spark, root, "feed_teams"))


def upsert_feed_players(spark: SparkSession, root: str) -> DataFrame:
    """Merge API players into the feed players table, written to a new location."""
    payloads = read_table(spark, root, "api_payloads")
    incoming = api.ingest_api_players(payloads, "fetched_at")
    merged = W.upsert_feed_players(read_table(spark, root, "feed_players"), incoming)
    path = new_work_dir(spark, "feed_players_merged")
    write_table(merged, path)
    return read_back(spark, path).select("name", "team_id", "date_of_birth", "nationality", "primary_role", "origin")


def upsert_teams(spark: SparkSession, root: str) -> DataFrame:
    """Judge incoming API teams, apply updates and inserts to a new team table, report actions."""
    teams = read_table(spark, root, "feed_teams")
    incoming = api.ingest_api_teams(read_table(spark, root, "api_payloads"), "fetched_at").withColumnRenamed("fetched_at", "received_at")
    judged = W.upsert_teams(teams, incoming)
    work = new_work_dir(spark, "feed_teams_merged")
    write_table(apply_records("teams", judge_records("teams", incoming, teams), teams), f"{work}/teams")
    write_table(judged.where("action = 'error'"), f"{work}/errors")
    return judged


def gathered_documents(spark: SparkSession, docs: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The current documents, extracted and chosen once, and spread evenly over the cluster.

    A document is small as a file but holds hundreds of deliveries, so the few files that
    documents come in would leave the work of a whole load to a few tasks.  With
    innings come the columns that a load needs.  ``latest`` can name fewer documents than
    :func:`latest_documents` does.
    """
    ensure_checkpoint_dir(spark)
    latest = Doc.latest_documents(docs) if latest is None else latest
    chosen = latest.select("match_key", F.col("doc_id").alias("latest_id"), "copies")
    cur = with_match_key(docs).join(chosen, "match_key").where("doc_id = latest_id").repartition("match_key")
    if "innings" in docs.columns:
        cur = cur.withColumn("spellings", Doc.player_spellings()).withColumns(W.load_columns())
    return cur.drop("latest_id", "copies", "spellings").checkpoint()


def load_match_trees_into(
    spark: SparkSession,
    docs: DataFrame,
    warehouse: str | None,
    dry_run: bool = False,
    buckets: int = BUCKETS,
    retired: DataFrame | None = None,
) -> DataFrame:
    """Load the current documents into the warehouse at ``warehouse``; return rows per table.

    Only matches that are new, or come with a newer document than the stored one, are
    loaded; each replaces its rows as a whole.  Of the fact tables only the buckets of these
    matches are written, of the dimensions only those of names that came or went.  All
    tables change in one step, so a load that breaks off is simply run again, and loading
    the same or older documents writes nothing.  A dry run counts the merged tables
    without writing them.  Stored matches under the ``match_key`` of a ``retired`` row are
    removed; ``docs`` must hold none of them.
    """
    ensure_checkpoint_dir(spark)
    latest = Doc.latest_documents(docs).checkpoint()
    store = BucketStore(spark, warehouse, buckets) if warehouse else None
    read = store.read if store else lambda *_: None
    keys = W.newer_documents(latest, read("matches"))
    if retired is not None and read("matches") is not None:
        keys = keys.union(read("matches").join(retired, "match_key", "left_semi").select("match_key"))
    keys = keys.checkpoint()
    touched = store.touched(keys, "match_key") if store and not dry_run else None
    if touched == [] and store.versions():
        return table_rows({name: read(name) for name in W.WAREHOUSE_KEYS})

    fresh = gathered_documents(spark, docs, latest.join(keys, "match_key", "left_semi"))
    # Deliveries are most of a document, and only one table needs them.
    brief = write_outputs(spark, "brief_documents", {"documents": W.without_deliveries(fresh)})["documents"]
    mentioned, before = W.mentions(brief).checkpoint(), read("mentions", touched)
    changed = mentioned.drop("match_key").distinct()
    if before is not None:
        # Names that these matches mentioned before may have lost their last mention.
        known = before.join(keys, "match_key", "left_semi").drop("match_key")
        changed = known.union(changed).distinct().checkpoint()
    everywhere = W.replace_matches(read("mentions"), mentioned, keys)
    tables = {}
    for name in W.DIMENSIONS:
        key = W.WAREHOUSE_KEYS[name]
        own = changed.where(F.col("dimension") == name).select(*key)
        places = store.touched(own, "name") if touched is not None else None
        rows = everywhere.where(F.col("dimension") == name).select(*key)
        tables[name] = W.replace_names(read(name, places), rows, own, key), ("name",), places
    facts = {**W.fact_tables(fresh, brief), "mentions": mentioned}
    for name, rows in facts.items():
        tables[name] = W.replace_matches(read(name, touched), rows, keys), ("match_key",), touched
    if store and not dry_run:
        store.replace(tables)
        return table_rows({name: read(name) for name in W.WAREHOUSE_KEYS})
    return table_rows({name: tables[name][0] for name in W.WAREHOUSE_KEYS})


def table_rows(tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, rows) of each table; one that was never written has none."""
    spark = SparkSession.active()
    empty = spark.range(0)
    counts = [
        (empty if table is None else table).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_match_trees(spark: SparkSession, root: str) -> DataFrame:
    warehouse = new_work_dir(spark, "warehouse")
    return load_match_trees_into(spark, read_table(spark, root, "match_docs"), warehouse)


# The columns of each table that show its key and its scores.
SNAPSHOT_COLUMNS = {
    "venues": {"name": "name"}, "teams": {"name": "name"}, "players": {"name": "name"}, "seasons": {"season": "name"},
    "series": {"name": "name", "season": "season"}, "matches": {}, "match_teams": {"name": "team"},
    "innings": {"runs": "runs", "wickets": "wickets"},
    "batting_innings": {"name": "player", "runs": "runs"},
    "bowling_innings": {"name": "player", "runs": "runs", "wickets": "wickets"},
    "fielding_innings": {"name": "player"}, "deliveries": {"runs": "runs_off_bat"},
}
SNAPSHOT_SCHEMA = (
    "match_key string, innings_no int, over_no int, ball_no int, name string, season string, doc_id long, runs int, wickets int"
)


def snapshot_rows(store: BucketStore) -> DataFrame:
    """Every row of the twelve warehouse tables by its key, with its document and scores."""
    parts = []
    for table, renamed in SNAPSHOT_COLUMNS.items():
        rows = store.read(table)
        kept = {c: c for c in ("match_key", "innings_no", "over_no", "ball_no", "doc_id") if c in rows.columns} | renamed
        columns = [field.split() for field in SNAPSHOT_SCHEMA.split(", ")]
        parts.append(
            rows.select(F.lit(table).alias("table_name"), *[(F.col(kept[c]) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in columns])
        )
    return reduce(DataFrame.unionByName, parts)


def warehouse_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the match documents and then the late corrections; return all rows of the warehouse."""
    warehouse = new_work_dir(spark, "warehouse")
    for table in ("match_docs", "late_match_docs"):
        load_match_trees_into(spark, read_table(spark, root, table), warehouse)
    return snapshot_rows(BucketStore(spark, warehouse))


def import_deliveries(spark: SparkSession, path: str, warehouse: str, source: str) -> DataFrame:
    """Load ball-by-ball CSV files into a warehouse; return the totals of each innings.

    Unusable lines go to the table ``rejected_lines`` with the reason.  Source keys and
    spellings are registered under the name of the source.  Importing the same files
    again changes nothing.
    """
    work = new_work_dir(spark, "delivery_lines")
    write_table(read_delivery_lines(spark, path), f"{work}/lines")
    lines = read_back(spark, f"{work}/lines")
    write_table(delivery_documents(lines.where("problem is null")), f"{work}/documents")
    documents = read_back(spark, f"{work}/documents")
    load_match_trees_into(spark, documents, warehouse)
    store = BucketStore(spark, warehouse)
    rejected = lines.where("problem is not null").withColumn("source", F.lit(source))
    add_rows(store, "rejected_lines", rejected, ("match_key", "broken_line"))
    register_entities(store, entity_references(documents).unionByName(match_references(documents)), source)
    return innings_totals(documents)


def source_entity_registry(spark: SparkSession, root: str) -> DataFrame:
    """Register the entities of all match documents by source key; return one row for each key."""
    work = new_work_dir(spark, "entities")
    write_table(entity_references(read_table(spark, root, "match_docs")), f"{work}/references")
    references = read_back(spark, f"{work}/references")
    register_entities(BucketStore(spark, f"{work}/warehouse"), references, "match_docs")
    return summarise_entities(references)


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Runs and wickets of the feed and of the match documents, innings by innings."""
    feed = (read_table(spark, root, name) for name in ("feed_matches", "feed_innings", "feed_teams"))
    return compare_scores(*feed, current_documents(read_table(spark, root, "match_docs")))


def migrate_legacy_players_frame(players: DataFrame) -> DataFrame:
    """Legacy players applied in id order into an empty table keyed by (folded name, birth date)."""
    p = players.select(
        "legacy_player_id", fold("full_name").alias("name_key"), "born_date",
        F.trim("full_name").alias("full_name"), fold("country_name").alias("country"),
        F.trim("known_as").alias("known_as"),
    ).where(F.col("name_key").isNotNull())
    alias = F.when((F.col("known_as") != "") & (F.col("known_as") != F.col("full_name")), F.col("known_as"))
    return p.groupBy("name_key", "born_date").agg(
        F.min_by("full_name", "legacy_player_id").alias("full_name"),
        F.max_by("country", "legacy_player_id").alias("country"),
        F.array_sort(F.collect_set(alias)).alias("aliases"),
    )


def migrate_legacy_players(spark: SparkSession, root: str) -> DataFrame:
    return migrate_legacy_players_frame(read_table(spark, root, "legacy_players"))
