"""Jobs that write more than they return, and player profiles.  Names and pages are made up."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from crease.operators.profiles import merge_profiles
from crease.plans import refresh, warehouse
from crease.session import checkpoint_root
from crease.sources.tables import read_table


def written(spark, purpose):
    """Rows of each table that the latest job of this kind wrote."""
    folders = glob.glob(f"{checkpoint_root(spark)}/{purpose}-*")
    newest = max(folders, key=os.path.getmtime)
    return {path.rsplit("/", 1)[1]: spark.read.parquet(path) for path in glob.glob(f"{newest}/*")}


def test_documents_leave_teams_keys_and_cards(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = read_table(spark, root, "match_docs")
    warehouse.flatten_matches(spark, root)
    outputs = written(spark, "flatten_matches")
    assert outputs["source_keys"].count() == docs.where("source_match_key is not null").count()
    assert outputs["match_teams"].count() == docs.select(F.explode(F.slice("teams", 1, 2))).count()
    warehouse.flatten_innings(spark, root)
    cards = docs.select(F.explode("innings").alias("i"))
    for name, field in (("batting_innings", "batting"), ("bowling_innings", "bowling"), ("fielding_innings", "fielding")):
        assert written(spark, "flatten_innings")[name].count() == cards.select(F.explode(f"i.{field}")).count()


def test_profiles_keep_the_latest_known_values(spark):
    day = lambda d: dt.datetime(2024, 5, d)
    players = spark.createDataFrame(
        [(1, " Ann Arden ", dt.date(1990, 1, 1), None, None, None), (2, "Bob Vale", None, None, None, "Medium"), (3, "Cy", None, None, None, None), (4, "CY ", None, None, None, "")],
        "id long, name string, date_of_birth date, debut_date date, retirement_date date, bowling_style string",
    )
    body = lambda *records: '{"data": [' + ",".join(records) + "]}"
    payloads = spark.createDataFrame(
        [
            (1, "players", None, day(2), 200, body('{"id": 1, "name": "", "debut_date": "2010-1-5"}', '{"id": "2", "bowling_style": "Fast"}', '{"id": "x"}')),
            (2, "teams/9/players", "9", day(1), 200, body('{"id": 1, "name": "A. Arden", "debut_date": "2011-02-05"}', '{"id": 7, "retirement_date": "2020-3-1"}')),
            (3, "players", None, day(3), 500, body('{"id": 1, "name": "Nobody"}')),
        ],
        "payload_id long, endpoint string, request_key string, fetched_at timestamp_ntz, http_status int, body string",
    )
    page = lambda name, style: f'<html><h1 class="player-name">{name}</h1><div>Bowling: {style}</div></html>'
    pages = spark.createDataFrame(
        [(k, 1, f"https://x.example/cricket/player/{k}", day(k), 200, page(*p)) for k, p in enumerate([("a.  arden", "Slow"), ("A. Arden", "Spin"), ("Cy", "Spin"), ("Bob Vale", "Slow")], 1)],
        "fetch_id long, source_id long, url string, fetched_at timestamp_ntz, http_status int, body string",
    )
    found = {r.id: tuple(r)[1:] for r in merge_profiles(players, payloads, pages).collect()}
    assert found == {
        1: ("A. Arden", dt.date(1990, 1, 1), dt.date(2010, 1, 5), None, "Bowling: Spin"), 2: ("Bob Vale", None, None, None, "Fast"),
        3: ("Cy", None, None, None, None), 4: ("CY", None, None, None, None), 7: (None, None, None, dt.date(2020, 3, 1), None),
    }


def test_audit_plan_stays_small(spark, data_dir):
    checks = refresh.audit_checks(spark, f"{data_dir}/odd")
    # The driver keeps the text of a plan again for each of its stages, so each check has its own.
    assert len(checks._jdf.queryExecution().toString()) < 100_000
