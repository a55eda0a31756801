"""Searches, fixtures, corrections and name folding, on small inputs made up for the tests."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from crease.functions.text import decompose
from crease.operators.corrections import match_corrections
from crease.operators.fixtures import upcoming_matches
from crease.plans import analytics


def test_folding_covers_all_characters(spark):
    points = [p for p in range(0x80, 0x110000) if not 0xD800 <= p < 0xE000]
    rows = spark.createDataFrame([(p, chr(p)) for p in points if unicodedata.category(chr(p)) != "Cn" and p < 0xE0000], "p int, c string")
    for row in rows.select("p", "c", decompose(F.col("c")).alias("d")).collect():
        base = "".join(c for c in unicodedata.normalize("NFKD", row.c) if not unicodedata.combining(c))
        assert row.d == base, hex(row.p)


def test_upcoming_matches_count_past_results_only(spark):
    def day(n):
        return dt.date(2024, 1, n)

    matches = spark.createDataFrame(
        [
            (1, 10, 20, day(1), 10), (2, 20, 10, day(2), 10), (3, 20, 10, day(2), 20), (4, 10, 30, day(3), 30),
            (5, 10, 20, day(9), 10), (6, 10, 10, day(9), None), (7, 10, 20, None, 10), (8, 99, 30, day(8), None),
        ],
        "id long, home_team_id long, away_team_id long, match_date date, match_winner_id long",
    )
    teams = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C")], "id long, name string")
    rows = {tuple(r) for r in upcoming_matches(matches, teams, day(8)).collect()}
    assert rows == {(5, day(9), "A", "B", 2, 0, 2, 2, 0), (8, day(8), None, "C", 0, 1, 0, 0, 0)}


def test_corrections_compare_with_the_version_before(spark):
    schema = (
        "doc_id long, fetched_at timestamp_ntz, source_match_key string, series_name string, "
        "innings array<struct<innings_no int, runs int, deliveries array<struct<over_no int, ball_no int, runs_off_bat int>>>>"
    )
    first = [(1, 5, [(1, 1, 4), (1, 2, 1), (1, 3, 0)])]
    later = [(1, 7, [(1, 1, 6), (1, 3, 0), (1, 4, 1), (1, 4, 1)])]
    when = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    docs = spark.createDataFrame(
        [(3, when[2], "m", "S", None), (1, when[0], "m", None, first), (2, when[1], "m", "S", later), (4, when[3], "m", "S", None), (5, when[0], None, None, first)],
        schema,
    )
    rows = {r.doc_id: tuple(r)[2:] for r in match_corrections(docs).collect()}
    assert rows == {
        2: (1, ["innings", "series_name"], 2, 1, 1, 1),
        3: (2, ["innings"], -7, 0, 3, 0),
        4: (3, [], 0, 0, 0, 0),
    }


def test_searches_by_player_agree_with_the_whole_result(spark, data_dir):
    from crease.operators.analytics import performance_search

    cur = analytics.current_docs(spark, f"{data_dir}/sf0.001")
    every = performance_search(cur).cache()
    chosen = every.groupBy("player").count().orderBy(F.desc("count"), "player").first()
    assert performance_search(cur, player=chosen.player.upper()).count() == chosen["count"]
    assert every.agg(F.sum("runs")).first()[0] == cur.selectExpr("explode(innings.batting) b").selectExpr(
        "explode(b) c").where("trim(c.player.name) != ''").agg(F.sum("c.runs")).first()[0]


def test_card_reports_do_not_read_deliveries(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (
        analytics.series_leaders, analytics.player_splits, analytics.player_impact, analytics.approx_innings_score_quantiles,
        analytics.venue_profile, analytics.close_matches, analytics.scoring_extremes, analytics.performance_search,
    ):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "runs_off_bat" not in plan, job.__name__
