"""End-to-end refresh, streaming and audit jobs.

* ``scorecard_refresh``: land fetched pages without content duplicates, extract one
  match document per scorecard page, load the match trees into the warehouse.
* ``incremental_page_refresh``: the same as a restartable stream over landed pages.
* ``feed_update`` / ``load_feed``: ingest provider payloads and scraped team pages,
  validate six entities, keep the recent match window, upsert, audit.
* ``qa_audit`` / ``feed_quality_audit``: all checks with severities and totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import duplicates as D
from crease.operators import extract as X
from crease.operators import feed_load as L
from crease.operators import quality as Q
from crease.operators import warehouse as W
from crease.operators.documents import current_documents, source_keys
from crease.plans.quality import AS_OF, feed_tables
from crease.plans.warehouse import load_match_trees_into, table_rows
from crease.session import new_work_dir
from crease.sources import pages
from crease.sources.buckets import BucketStore
from crease.sources.sinks import write_outputs
from crease.sources.store import TableStore
from crease.sources.tables import read_table, table_path
from crease.streaming import loads as S


def extract_scorecards(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_scorecards(read_table(spark, root, "fetched_pages"))


def summarize_extraction(spark: SparkSession, root: str) -> DataFrame:
    return X.summarize_extraction(X.extract_scorecards(read_table(spark, root, "fetched_pages")))


def scorecard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land, extract and load scorecards; returns rows per warehouse table after the load."""
    work = new_work_dir(spark, "scorecard_refresh")
    fetched = read_table(spark, root, "fetched_pages")
    pages.append_unseen(spark, pages.land_raw_pages(fetched).drop("copies"), f"{work}/raw_pages")
    docs = X.extract_scorecards(fetched).drop("url", "warnings")
    return load_match_trees_into(spark, docs, f"{work}/warehouse")


def refresh_batch(spark: SparkSession, batch: DataFrame, raw_store: str, warehouse: str) -> None:
    """One micro-batch of the page refresh: dedupe by content, extract, load, then land.

    The page store is appended last, so a batch that fails after loading is retried
    in full rather than skipping pages that were landed but never loaded.
    """
    hashed = batch.where(F.col("body").isNotNull()).withColumn("sha256", F.sha2("body", 256))
    first = hashed.groupBy("sha256").agg(F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    fresh = hashed.join(first, ["sha256", "fetch_id"], "left_semi")
    fresh = pages.unseen(spark, fresh, raw_store).cache()
    docs = X.extract_scorecards(fresh.drop("sha256")).drop("url", "warnings")
    load_match_trees_into(spark, docs, warehouse)
    fresh.select(*pages.RAW_COLUMNS).write.mode("append").parquet(raw_store)
    fresh.unpersist()


def incremental_page_refresh_into(spark: SparkSession, pages_path: str, work: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    raw_store, warehouse = f"{work}/raw_pages", f"{work}/warehouse"
    writer = S.stream_source(spark, pages_path, max_files_per_trigger).writeStream.foreachBatch(
        lambda df, bid: refresh_batch(spark, df, raw_store, warehouse)
    )
    S.run_available(writer, f"{work}/checkpoint")
    store = BucketStore(spark, warehouse)
    return table_rows({name: store.read(name) for name in W.WAREHOUSE_KEYS})


def incremental_page_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the page refresh stream over the landed pages; returns rows per warehouse table."""
    work = new_work_dir(spark, "page_refresh")
    return incremental_page_refresh_into(spark, table_path(root, "fetched_pages"), work)


def live_innings_score_stream(spark: SparkSession, root: str) -> DataFrame:
    return S.live_innings_score_stream(spark, table_path(root, "feed_balls"), new_work_dir(spark, "live_scores"))


def feed_ball_stream_load(spark: SparkSession, root: str) -> DataFrame:
    return S.feed_ball_stream_load(spark, table_path(root, "feed_balls"), new_work_dir(spark, "ball_stream"))


def match_doc_stream_load(spark: SparkSession, root: str) -> DataFrame:
    return S.match_doc_stream_load(spark, table_path(root, "match_docs"), new_work_dir(spark, "doc_stream"))


def feed_ball_load(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "ball_load")
    balls = read_table(spark, root, "feed_balls")
    S.feed_ball_load(spark, balls, work)
    return S.feed_ball_load(spark, balls, work)


# --------------------------------------------------------------------------- audits

def severity(count: str = "issue_count"):
    """Critical when the check name says missing, duplicate or mismatch; else a warning if it fired."""
    critical = F.col("check_name").rlike("missing|duplicate|mismatch")
    return F.when(critical, "critical").when(F.col(count) > 0, "warning").otherwise("ok")


def _description():
    desc = F.lit(None).cast("string")
    for name, text in Q.CHECK_DESCRIPTIONS.items():
        desc = F.when(F.col("check_name") == name, F.lit(text)).otherwise(desc)
    return desc


def audit_checks(spark: SparkSession, root: str) -> DataFrame:
    """All 23 canonical checks with severity; critical when the name says missing, duplicate or mismatch."""
    docs = read_table(spark, root, "match_docs")
    # Most checks read the current documents, so these are chosen once.
    cur = write_outputs(spark, "audited_documents", {"current": current_documents(docs)})["current"]
    legacy_players = read_table(spark, root, "legacy_players")
    teams = read_table(spark, root, "feed_teams")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").cast("long").alias("issue_count")).select(F.lit(name).alias("check_name"), "issue_count")

    aliases = write_outputs(spark, "audited_aliases", {"aliases": Q.multiple_aliases(docs, teams)})["aliases"]
    parts = [
        Q.completeness_checks(cur, legacy_players, read_table(spark, root, "legacy_teams")),
        Q.date_checks(cur, legacy_players, AS_OF),
        counted("innings_total_mismatch", Q.innings_total_mismatch(cur)),
        counted("bowling_overs_mismatch", Q.bowling_overs_mismatch(cur)),
        counted("duplicate_source_keys", Q.duplicate_source_keys(source_keys(docs))),
        counted("players_multiple_aliases", aliases.where(F.col("check_name") == "players_multiple_aliases")),
        counted("teams_multiple_aliases", aliases.where(F.col("check_name") == "teams_multiple_aliases")),
        counted("duplicate_matches", D.duplicate_matches(cur)),
        counted("duplicate_player_names", D.duplicate_player_names(legacy_players)),
        counted("similar_team_names", D.similar_team_names(teams)),
        counted("similar_venue_names", D.similar_venue_names(docs)),
    ]
    # Each check is a plan of its own: the driver keeps the text of a plan for each of its stages.
    counts = write_outputs(spark, "audited_checks", {f"part{k}": part for k, part in enumerate(parts)})
    checks = reduce(DataFrame.unionByName, counts.values())
    return checks.select("check_name", "issue_count", severity().alias("severity"), _description().alias("description"))


def qa_totals(audit: DataFrame) -> DataFrame:
    """Total issues and critical issues of an audit, as two more rows of it."""
    critical = F.when(F.col("severity") == "critical", F.col("issue_count")).otherwise(0)
    totals = audit.agg(F.sum("issue_count").alias("all"), F.sum(critical).alias("critical"))
    row = lambda name, count, text: F.struct(
        F.lit(name).alias("check_name"), F.col(count).alias("issue_count"), F.lit("total").alias("severity"), F.lit(text).alias("description")
    )
    rows = F.array(row("total_issues", "all", "issues of all checks"), row("critical_issues", "critical", "issues of critical checks"))
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def qa_audit(spark: SparkSession, root: str) -> DataFrame:
    """All checks and their totals, also written as lines ``name: count - description``."""
    checks = write_outputs(spark, "qa_checks", {"checks": audit_checks(spark, root)})["checks"]
    report = checks.unionByName(qa_totals(checks))
    line = F.format_string("%s: %d - %s", "check_name", "issue_count", "description").alias("value")
    report.select(line).coalesce(1).write.text(f"{new_work_dir(spark, 'qa_report')}/lines")
    return report


def feed_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """The 22 feed checks and the per-table scores, as (kind, name, value) rows."""
    feed = feed_tables(spark, root)
    checks = Q.duplicate_keys(feed).unionByName(Q.domain_checks(feed, AS_OF)).unionByName(Q.referential_checks(feed))
    scores = Q.quality_score(feed, AS_OF)
    return checks.select(
        F.lit("check").alias("kind"), F.col("check_name").alias("name"), F.col("issue_count").cast("double").alias("value")
    ).unionByName(scores.select(F.lit("score").alias("kind"), F.col("scope").alias("name"), F.col("score").alias("value")))


# --------------------------------------------------------------------------- feed load

WINDOW = ("2026-12-24", "2026-12-31")


def load_records(spark: SparkSession, records: dict[str, DataFrame], stored: dict[str, DataFrame], work: str) -> DataFrame:
    """Judge all records, write the merged feed tables and the refused records; return the account.

    Tables are written to ``<work>/feed``, refused records with the rules they break to
    ``<work>/rejected``.  Counts come from the written judgements.
    """
    store = TableStore(spark, f"{work}/feed")
    accounts = [spark.createDataFrame([(entity,) for entity in L.ENTITIES], "entity string").withColumn("outcome", F.lit(None).cast("string"))]
    for entity in L.ENTITIES:
        path = f"{work}/judged/{entity}"
        L.judge_records(entity, records[entity], stored[entity]).write.parquet(path)
        judged = spark.read.parquet(path)
        judged.where("outcome = 'refused'").write.parquet(f"{work}/rejected/{entity}")
        store.write(entity, L.apply_records(entity, judged, stored[entity]))
        accounts.append(judged.select(F.lit(entity).alias("entity"), "outcome"))
    return L.load_account(reduce(DataFrame.unionByName, accounts))


def feed_records(spark: SparkSession, root: str, stored: dict[str, DataFrame], recent: bool) -> dict[str, DataFrame]:
    """What the provider and, for a recent update, the scraped pages have brought."""
    records = {
        **L.payload_records(read_table(spark, root, "api_payloads")),
        "innings": L.receipt_records(read_table(spark, root, "received_innings")),
        "stats": L.receipt_records(read_table(spark, root, "received_player_stats")),
    }
    if recent:
        for entity, rows in L.page_records(read_table(spark, root, "fetched_pages"), stored["teams"]).items():
            records[entity] = records[entity].unionByName(rows, allowMissingColumns=True)
        records = L.within_window(records, stored, *WINDOW)
    return records


def load_feed_into(spark: SparkSession, root: str, work: str, recent: bool = False) -> DataFrame:
    stored = feed_tables(spark, root)
    return load_records(spark, feed_records(spark, root, stored, recent), stored, work)


def load_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load all records of the six feed entities; return how they ended, by entity."""
    return load_feed_into(spark, root, new_work_dir(spark, "load_feed"))


def written_feed(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    store = TableStore(spark, f"{work}/feed")
    return {entity: store.read(entity) for entity in L.ENTITIES}


def feed_update(spark: SparkSession, root: str) -> DataFrame:
    """Load the last week's records, those of scraped pages included, then score the written tables."""
    work = new_work_dir(spark, "feed_update")
    load_feed_into(spark, root, work, recent=True).write.parquet(f"{work}/load_report")
    return Q.quality_score(written_feed(spark, work), AS_OF)


def feed_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the full load and the recent update against the feed tables; return both accounts.

    The written tables of each are audited, with the scores beside them.
    """
    reports = []
    for job in ("load_feed", "feed_update"):
        work = new_work_dir(spark, job)
        account = load_feed_into(spark, root, work, recent=job == "feed_update")
        Q.quality_score(written_feed(spark, work), AS_OF).write.parquet(f"{work}/quality_score")
        reports.append(account.select(F.lit(job).alias("job"), "*"))
    return reports[0].unionByName(reports[1])
