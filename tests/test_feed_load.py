"""Accounted loads of the feed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import feed_load as L
from crease.plans.quality import feed_tables
from crease.plans.refresh import feed_records, load_records, written_feed


@pytest.mark.parametrize("recent", [True])
def test_every_record_ends_once_and_a_second_run_inserts_nothing(spark, data_dir, work, recent):
    root = f"{data_dir}/sf0.001"
    stored = feed_tables(spark, root)
    records = feed_records(spark, root, stored, recent)
    first = {r.entity: r for r in load_records(spark, records, stored, f"{work}/a").collect()}
    assert set(first) == set(L.ENTITIES)
    for r in first.values():
        assert r.transformed == r.superseded + r.inserted + r.updated + r.errors
        assert spark.read.parquet(f"{work}/a/rejected/{r.entity}").count() == r.extracted - r.transformed
    tables = written_feed(spark, f"{work}/a")
    for entity, table in tables.items():
        assert table.columns == stored[entity].columns
        assert table.count() == stored[entity].count() + first[entity].inserted
    second = {r.entity: r for r in load_records(spark, records, tables, f"{work}/b").collect()}
    for entity, r in second.items():
        assert r.inserted == 0 and r.errors == first[entity].errors
        assert r.updated == first[entity].updated + first[entity].inserted


def test_outcomes_of_teams_and_balls(spark):
    # Teams and balls are made up for the test.
    now = dt.datetime(2024, 5, 1)
    teams = spark.createDataFrame(
        [(1, "Northland", "NOR", "N", True, now), (2, "Southland", "SOU", "S", True, now)],
        "id long, name string, short_name string, country string, is_active boolean, created_at timestamp_ntz",
    ).withColumns({c: F.lit(None).cast("string") for c in ("logo_url", "website_url", "description")}).withColumns(
        {c: F.lit(False) for c in ("is_test_playing", "is_odi_playing", "is_t20_playing")}
    )
    rows = [("Northland", "XXX", "Z"), ("Northland", "SOU", "Z"), ("New ", "new", "Y"), ("New", "NEW", "X"), ("Other", "", "X")]
    incoming = spark.createDataFrame(
        [(k, 0, now + dt.timedelta(k), *row) for k, row in enumerate(rows)],
        "payload_id long, pos int, received_at timestamp_ntz, name string, short_name string, country string",
    )
    judged = L.judge_records("teams", incoming, teams).cache()
    assert {r.payload_id: r.outcome for r in judged.collect()} == {0: "superseded", 1: "error", 2: "superseded", 3: "inserted", 4: "refused"}
    table = {r["name"]: (r.id, r.short_name, r.country) for r in L.apply_records("teams", judged, teams).collect()}
    assert table == {"Northland": (1, "NOR", "N"), "Southland": (2, "SOU", "S"), "New": (table["New"][0], "NEW", "X")}

    schema = "id long, inning_id long, over_number int, ball_number int, batsman_id long, bowler_id long, runs_scored int, received_at timestamp_ntz"
    absent = {c: F.lit(None).cast("string") for c in ("wicket_type", "ball_type", "shot_type")} | {c: F.lit(False) for c in ("is_six", "is_four")}
    ball = lambda number, runs, day: (number, 7, 1, number, 1, 2, runs, now + dt.timedelta(day))
    balls = spark.createDataFrame([ball(1, 1, 5), ball(2, 1, 0)], schema).withColumns(absent)
    late = spark.createDataFrame([ball(1, 4, 1), ball(2, 4, 1), ball(3, 4, 1), ball(4, 9, 1)], schema).withColumns({"payload_id": F.col("id"), "pos": F.lit(0)})
    judged = L.judge_records("balls", late, balls).cache()
    assert [r.outcome for r in judged.orderBy("payload_id").collect()] == ["updated", "updated", "inserted", "refused"]
    runs = {r.ball_number: r.runs_scored for r in L.apply_records("balls", judged, balls).collect()}
    assert runs == {1: 1, 2: 4, 3: 4}
