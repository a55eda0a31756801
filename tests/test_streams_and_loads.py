"""Streams equal their batch results across restarts; loads are idempotent; pages extract."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crease.operators import extract as X
from crease.plans.refresh import incremental_page_refresh_into
from crease.plans import warehouse
from crease.plans.warehouse import gathered_documents, load_match_trees_into
from crease.streaming import loads as S


def _split(src: str, dest: str, parts: int, order=None, reverse=False) -> list[str]:
    t = pq.read_table(src)
    if order:
        t = t.sort_by([(order, "descending" if reverse else "ascending")])
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ball_stream_restart_equals_batch(spark, sf001, work):
    import os

    landing = f"{work}/landing"
    os.makedirs(landing)
    staged = f"{work}/staged"
    os.makedirs(staged)
    files = _split(f"{sf001}/feed_balls.parquet", staged, 3, order="received_at", reverse=True)
    for p in files[:2]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    S.feed_ball_stream_load(spark, landing, f"{work}/stream", max_files_per_trigger=1)
    os.link(files[2], f"{landing}/{os.path.basename(files[2])}")
    streamed = S.feed_ball_stream_load(spark, landing, f"{work}/stream", max_files_per_trigger=1)
    batch = S.feed_ball_load(spark, spark.read.parquet(f"{sf001}/feed_balls.parquet"), f"{work}/batch")
    assert _rows(streamed) == _rows(batch)
    again = S.feed_ball_stream_load(spark, landing, f"{work}/stream", max_files_per_trigger=1)
    assert _rows(again) == _rows(batch)


def test_live_scores_restart_equals_one_run(spark, sf001, work):
    import os

    landing = f"{work}/landing"
    os.makedirs(landing)
    files = _split(f"{sf001}/feed_balls.parquet", f"{work}", 2)
    os.link(files[0], f"{landing}/a.parquet")
    S.live_innings_score_stream(spark, landing, f"{work}/restarted", max_files_per_trigger=1)
    os.link(files[1], f"{landing}/b.parquet")
    restarted = S.live_innings_score_stream(spark, landing, f"{work}/restarted", max_files_per_trigger=1)
    once = S.live_innings_score_stream(spark, landing, f"{work}/once")
    assert _rows(restarted) == _rows(once)
    # Brute force over the whole table: last version per ball key.
    b = spark.read.parquet(f"{sf001}/feed_balls.parquet")
    exp = S.innings_scores(S.ball_versions(b))
    assert _rows(once) == _rows(exp)


def test_older_document_arriving_later_changes_nothing(spark, sf001, work):
    import os

    landing = f"{work}/docs"
    os.makedirs(landing)
    _split(f"{sf001}/match_docs.parquet", landing, 3, order="fetched_at", reverse=True)
    streamed = S.match_doc_stream_load(spark, landing, f"{work}/s", max_files_per_trigger=1)
    docs = spark.read.parquet(f"{sf001}/match_docs.parquet")
    rows = S.match_rows(docs)
    from crease.operators.warehouse import latest_per_key

    batch = latest_per_key(rows, ["match_key"], ["fetched_at", "doc_id"]).select(
        "match_key", "doc_id", "format", "start_date", "venue", "n_innings", "total_runs")
    assert _rows(streamed) == _rows(batch)


def test_match_tree_load_is_idempotent(spark, sf001, work):
    docs = spark.read.parquet(f"{sf001}/match_docs.parquet")
    first = _rows(load_match_trees_into(spark, docs, f"{work}/wh"))
    second = _rows(load_match_trees_into(spark, docs, f"{work}/wh"))
    assert first == second
    dry = _rows(load_match_trees_into(spark, docs, None, dry_run=True))
    assert dry == first


# A made-up scorecard page in the layout the extractor reads.
SCORECARD = """<html><head><title>Northland v Southland</title></head><body>
<span class="venue">Harbour   Oval</span>
<h2 class="team">Northland</h2><h2 class="team">Southland</h2>
<p class="match-info">Day/Night. Toss: Southland, bowl. DLS applied</p>
<div class="innings"><h3>Northland innings</h3>
  <span class="score">57/3</span><span class="overs">4.3</span>
  <table class="batting">
    <tr><td>José Arden</td><td>not out</td><td>52</td><td>27</td><td>4</td><td>3</td></tr>
    <tr><td>Extras</td><td>5</td></tr><tr><td>Total</td><td>57</td></tr></table>
  <table class="bowling">
    <tr><td>Kit Vale</td><td>4.3</td><td>0</td><td>57</td><td>0</td></tr></table>
</div></body></html>"""


def test_scorecard_extraction(spark):
    pages = spark.createDataFrame(
        [(1, 1, "https://example.com/Scorecards/12345.html", dt.datetime(2024, 1, 1), 200, SCORECARD),
         (2, 1, "https://example.com/Scorecards/99999.html", dt.datetime(2024, 1, 2), 200, "<html><div class="),
         (3, 1, "https://example.com/Scorecards/12345.html", dt.datetime(2024, 1, 3), 404, None)],
        "fetch_id long, source_id long, url string, fetched_at timestamp_ntz, http_status int, body string",
    )
    docs = {r.doc_id: r for r in X.extract_scorecards(pages).collect()}
    assert set(docs) == {1, 2}
    d = docs[1]
    assert d.source_match_key == "12345" and d.venue.name == "Harbour Oval"
    assert d.day_night and d.dl_method and d.toss.winner.name == "Southland" and d.toss.decision == "bowl"
    inn = d.innings[0]
    assert (inn.runs, inn.wickets, inn.bowling_team.name) == (57, 3, "Southland")
    assert [(c.player.name, c.runs) for c in inn.batting] == [("Jose Arden", 52)]
    assert str(inn.bowling[0].overs) == "4.3"
    assert docs[2].warnings  # the truncated page yields warnings, not a failure


def test_page_refresh_stream_matches_batch_extraction(spark, sf001, work):
    import os

    landing = f"{work}/pages"
    os.makedirs(landing)
    _split(f"{sf001}/fetched_pages.parquet", landing, 2, order="fetched_at")
    streamed = _rows(incremental_page_refresh_into(spark, landing, f"{work}/r", max_files_per_trigger=1))
    replay = _rows(incremental_page_refresh_into(spark, landing, f"{work}/r", max_files_per_trigger=1))
    assert streamed == replay
    pages = spark.read.parquet(f"{sf001}/fetched_pages.parquet")
    batch = _rows(load_match_trees_into(spark, X.extract_scorecards(pages).drop("url", "warnings"), None, True))
    assert streamed == batch


def test_known_documents_are_not_gathered_again(spark, sf001, work, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/match_docs.parquet").where("source_match_key is not null")
    late = docs.orderBy("doc_id").limit(1).withColumn("fetched_at", F.expr("fetched_at + interval 9000 days"))
    gathered = []
    monkeypatch.setattr(warehouse, "gathered_documents", lambda *a: gathered.append(gathered_documents(*a)) or gathered[-1])
    load_match_trees_into(spark, docs, f"{work}/wh")
    load_match_trees_into(spark, docs.unionByName(late), f"{work}/wh")
    load_match_trees_into(spark, docs, f"{work}/wh")
    assert [frame.select("match_key").distinct().count() for frame in gathered] == [docs.select("source_match_key").distinct().count(), 1]


def test_documents_of_one_file_are_loaded_by_many_tasks(spark):
    # Random text stands for the deliveries of 400 made-up documents.
    bulk = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda k: F.uuid()), "")
    docs = spark.range(0, 400, 1, 1).select(
        F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source_match_key"), F.lit("2026-01-01").alias("fetched_at"), bulk.alias("bulk")
    )
    gathered = gathered_documents(spark, docs)
    assert gathered.rdd.getNumPartitions() >= 4
    assert gathered.count() == 400
