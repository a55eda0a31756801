"""Structured Streaming jobs: live innings scores and restartable incremental loads.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint under the shared checkpoint root, and writes each micro-batch with
``foreachBatch`` as a *merge by key*.  A merge is idempotent, so a micro-batch
that is replayed after a failure (Spark re-runs the last uncommitted batch on
restart) leaves the table exactly as one clean run would.  ``availableNow``
triggers process everything that has landed and stop, which is how a scheduler
runs an incremental refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import iso_date
from crease.functions.text import collapse_spaces
from crease.operators.conform import ball_rules, violations
from crease.operators.documents import match_key_col
from crease.operators.warehouse import latest_per_key
from crease.sources.buckets import BucketStore, merge_rows
from crease.sources.tables import table_path

BALL_KEY = ["inning_id", "over_number", "ball_number"]
BALL_VERSION = ["received_at", "id", "runs_scored"]


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder of files, or one file) with its schema fixed."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isFile():
        # The file source lists folders; a glob that matches exactly this file reads one file.
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress lives in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------- live score


def ball_versions(balls: DataFrame) -> DataFrame:
    """Streaming aggregate: the current version of every ball key, plus the key's latest receipt.

    The state store holds one row per ball key; a re-sent, corrected or late ball
    replaces its key's version only if it is newer (received_at, then id, then runs).
    """
    return balls.groupBy(*BALL_KEY).agg(
        F.max_by(
            F.struct("runs_scored", "is_wide", "is_no_ball", "is_wicket"),
            F.struct(*BALL_VERSION),
        ).alias("v"),
        F.max(F.struct(*BALL_VERSION)).alias("version"),
        F.max("received_at").alias("last_received"),
    )


def innings_scores(ball_table: DataFrame) -> DataFrame:
    """Per innings: ball keys, legal balls, runs (one extra run per wide or no-ball), wickets."""
    wide = F.coalesce(F.col("v.is_wide"), F.lit(False))
    nb = F.coalesce(F.col("v.is_no_ball"), F.lit(False))
    return ball_table.groupBy("inning_id").agg(
        F.count("*").alias("balls"),
        F.count_if(~wide & ~nb).alias("legal_balls"),
        F.sum(F.coalesce(F.col("v.runs_scored"), F.lit(0)) + wide.cast("int") + nb.cast("int")).cast("long").alias("runs"),
        F.count_if(F.coalesce(F.col("v.is_wicket"), F.lit(False))).alias("wickets"),
        F.max("last_received").alias("last_received"),
    )


def live_innings_score_stream(spark: SparkSession, balls_path: str, work: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep running innings scores from a stream of ball records; returns the current scores.

    The per-ball state is a streaming aggregate in update mode; each micro-batch's
    changed keys are merged into a ball table, from which the innings scores are read.
    """
    store = BucketStore(spark, f"{work}/tables")
    source = stream_source(spark, balls_path, max_files_per_trigger).select(
        *BALL_KEY, "id", "runs_scored", "is_wide", "is_no_ball", "is_wicket", "received_at"
    )

    def newest(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
        both = changed if stored is None else stored.unionByName(changed)
        return latest_per_key(both, BALL_KEY, ["version", "last_received"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(store, "ball_versions", batch, ("inning_id",), newest)

    writer = ball_versions(source).writeStream.outputMode("update").foreachBatch(merge)
    run_available(writer, f"{work}/checkpoint")
    table = store.read("ball_versions")
    if table is None:
        return innings_scores(spark.createDataFrame([], ball_versions(spark.read.parquet(balls_path)).schema))
    return innings_scores(table)


# --------------------------------------------------------------------------- ball loads


def validate_balls(balls: DataFrame) -> DataFrame:
    """Every received ball with the names of the rules it breaks (empty when valid)."""
    return balls.withColumn("violations", violations(ball_rules()))


def merge_ball_rows(stored: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Ball table merged with valid rows: per key the latest received version wins, whatever the order."""
    rows = valid.select(
        *BALL_KEY, "id", "runs_scored", "is_wicket",
        F.nullif(F.lower(F.trim("wicket_type")), F.lit("")).alias("wicket_type"), "received_at",
    ).withColumn("ball_number", F.coalesce("ball_number", F.lit(1)))
    both = rows if stored is None else stored.unionByName(rows)
    return latest_per_key(both, BALL_KEY, BALL_VERSION).select(
        *BALL_KEY, "id", "runs_scored", "is_wicket", "wicket_type", "received_at"
    )


def load_balls_batch(store: BucketStore, batch: DataFrame, batch_id: int | None = None) -> None:
    """Validate one batch, quarantine its rejects and merge its valid rows into the ball table."""
    checked = validate_balls(batch).cache()
    rejects = checked.where(F.size("violations") > 0)
    quarantine = f"{store.root}/quarantine/batch={batch_id if batch_id is not None else 'all'}"
    rejects.write.mode("overwrite").parquet(quarantine)
    valid = checked.where(F.size("violations") == 0)
    merge_rows(store, "ball_by_ball", valid, ("inning_id",), merge_ball_rows)
    checked.unpersist()


def feed_ball_load(spark: SparkSession, balls: DataFrame, work: str) -> DataFrame:
    """Batch load of received balls: validate, quarantine, upsert; a rerun changes nothing."""
    store = BucketStore(spark, f"{work}/tables")
    load_balls_batch(store, balls)
    table = store.read("ball_by_ball")
    return merge_ball_rows(None, balls.limit(0)) if table is None else table


def feed_ball_stream_load(spark: SparkSession, balls_path: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The same load fed by a file stream; restarts and replays give the batch result."""
    store = BucketStore(spark, f"{work}/tables")
    writer = stream_source(spark, balls_path, max_files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: load_balls_batch(store, df, bid)
    )
    run_available(writer, f"{work}/checkpoint")
    out = store.read("ball_by_ball")
    return out if out is not None else merge_ball_rows(None, spark.read.parquet(balls_path).limit(0))


# --------------------------------------------------------------------------- documents


def match_rows(docs: DataFrame) -> DataFrame:
    """The matches-table projection of match documents, with the version columns."""
    return docs.select(
        match_key_col().alias("match_key"),
        "doc_id",
        "fetched_at",
        F.coalesce(F.nullif(F.lower(F.trim("format")), F.lit("")), F.lit("unknown")).alias("format"),
        iso_date("start_date").alias("start_date"),
        collapse_spaces(F.col("venue.name")).alias("venue"),
        F.size("innings").cast("int").alias("n_innings"),
        F.aggregate("innings", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["runs"], F.lit(0)))
        .alias("total_runs"),
    )


def match_doc_stream_load(spark: SparkSession, docs_path: str, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed match documents into the matches table; the newest document per key wins."""
    store = BucketStore(spark, f"{work}/tables")

    def newest(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if stored is None else stored.unionByName(rows)
        return latest_per_key(both, ["match_key"], ["fetched_at", "doc_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_rows(store, "matches", match_rows(batch), ("match_key",), newest)

    writer = stream_source(spark, docs_path, max_files_per_trigger).writeStream.foreachBatch(merge)
    run_available(writer, f"{work}/checkpoint")
    out = store.read("matches")
    if out is None:
        out = match_rows(spark.read.parquet(docs_path).limit(0))
    return out.select("match_key", "doc_id", "format", "start_date", "venue", "n_innings", "total_runs")


def table_stream_path(root: str, name: str) -> str:
    return table_path(root, name)
