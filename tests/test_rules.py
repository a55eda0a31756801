"""Hand-computed cases of validation, measures, checks and duplicate detection."""

import datetime as dt

from pyspark.sql import functions as F

from crease.operators import conform as C
from crease.operators import metrics as M
from crease.operators import quality as Q
from crease.operators.documents import player_names
from crease.operators.warehouse import upsert

PLAYERS_DDL = (
    "id long, name string, full_name string, team_id long, date_of_birth date, place_of_birth string, "
    "nationality string, height_cm int, weight_kg int, batting_style string, bowling_style string, "
    "primary_role string, secondary_role string, is_active boolean, debut_date date, retirement_date date"
)


def test_player_heights(spark):
    rows = [(1, "A", None, 5, None, None, "X", 0, None, None, None, "Batsman", None, True, None, None),
            (2, "B", None, 5, None, None, "X", 99, None, None, None, "Batsman", None, True, None, None),
            (3, "C", None, 5, None, None, "X", 100, None, None, None, "Batsman", None, True, None, None),
            (4, " ", None, None, None, None, "", 300, 20, "left", None, "batsman", "", True,
             dt.date(2010, 1, 1), dt.date(2009, 1, 1))]
    out = {r.id: r for r in C.conform_players(spark.createDataFrame(rows, PLAYERS_DDL)).collect()}
    assert out[1].valid and out[1].height_cm is None
    assert not out[2].valid and out[2].violations == ["height_out_of_range"]
    assert out[3].valid
    assert out[4].violations == ["name_missing", "nationality_missing", "team_missing", "height_out_of_range",
                                 "weight_out_of_range", "primary_role_invalid", "batting_style_invalid",
                                 "retirement_before_debut"]
    valid, rejected = C.split_valid(C.conform_players(spark.createDataFrame(rows, PLAYERS_DDL)))
    assert valid.count() + rejected.count() == len(rows)


BALLS_DDL = (
    "id long, inning_id long, over_number int, ball_number int, batsman_id long, bowler_id long, "
    "runs_scored int, wicket_type string, ball_type string, shot_type string, is_six boolean, is_four boolean"
)


def test_boundary_flags(spark):
    rows = [(1, 1, 1, 1, 1, 2, 4, None, None, None, True, False),
            (2, 1, 1, 2, 1, 2, 6, None, None, None, False, False),
            (3, 1, 0, None, None, 2, 7, " Caught ", "", "SWEEP", False, False)]
    out = {r.id: r for r in C.conform_balls(spark.createDataFrame(rows, BALLS_DDL)).collect()}
    assert out[1].violations == ["six_flag_mismatch"]
    assert out[2].valid
    assert out[3].ball_number == 1 and out[3].wicket_type == "caught" and out[3].ball_type is None
    assert out[3].violations == ["over_invalid", "runs_invalid", "player_missing"]


def test_innings_run_rate(spark):
    ddl = ("id long, runs_scored int, overs_bowled int, balls_bowled int, byes int, leg_byes int, wides int, "
           "no_balls int, penalty_runs int")
    df = spark.createDataFrame([(1, 250, 45, 3, 1, 2, 3, 4, 5), (2, 10, 0, 0, None, None, None, None, None)], ddl)
    out = {r.id: r for r in M.innings_metrics(df).collect()}
    assert out[1].decimal_overs == 45.5 and out[1].run_rate == 5.49 and out[1].extras == 15
    assert out[2].run_rate == 0.0


def test_round_half_even_exact(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (5, 8), (-5, 8)], "n long, d long")
    got = [r[0] for r in df.select(M.round_half_even_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.12, 0.38, 0.62, -0.62]


DOC_DDL = (
    "doc_id long, match_key string, innings array<struct<innings_no:int, runs:int, overs:decimal(5,1), "
    "batting:array<struct<runs:int>>, bowling:array<struct<player:struct<name:string>, overs:decimal(5,1)>>, "
    "deliveries:array<struct<bowler:struct<name:string>, extras_bye:int, extras_legbye:int, extras_wide:int, "
    "extras_noball:int, extras_penalty:int>>>>"
)


def test_innings_total_each_child_summed_alone(spark):
    d = [{"bowler": {"name": "K"}, "extras_bye": 1, "extras_legbye": 0, "extras_wide": 1, "extras_noball": 0,
          "extras_penalty": 0}, {"bowler": {"name": "K"}, "extras_bye": 0, "extras_legbye": 0, "extras_wide": 0,
          "extras_noball": 0, "extras_penalty": 0}, {"bowler": {"name": "K"}, "extras_bye": None,
          "extras_legbye": None, "extras_wide": None, "extras_noball": None, "extras_penalty": None}]
    inn = {"innings_no": 1, "runs": 32, "overs": None, "batting": [{"runs": 10}, {"runs": 20}], "bowling": [],
           "deliveries": d}
    df = spark.createDataFrame([(1, "m1", [inn])], DOC_DDL)
    assert Q.innings_total_mismatch(df).count() == 0
    inn2 = dict(inn, runs=33)
    assert Q.innings_total_mismatch(spark.createDataFrame([(1, "m1", [inn2])], DOC_DDL)).count() == 1


def _bowling_doc(legal: int):
    d = [{"bowler": {"name": "Kit Vále"}, "extras_bye": 0, "extras_legbye": 0, "extras_wide": 0, "extras_noball": 0,
          "extras_penalty": 0}] * legal + [{"bowler": {"name": "kit vale"}, "extras_bye": 0, "extras_legbye": 0,
                                            "extras_wide": 1, "extras_noball": 0, "extras_penalty": 0}]
    return {"innings_no": 1, "runs": 0, "overs": None, "batting": [],
            "bowling": [{"player": {"name": "Kit Vale"}, "overs": "3.4"}], "deliveries": d}


def test_bowling_overs_band(spark):
    from decimal import Decimal

    for legal, issues in ((21, 0), (20, 1)):
        inn = _bowling_doc(legal)
        inn["bowling"] = [{"player": {"name": "Kit Vale"}, "overs": Decimal("3.4")}]
        df = spark.createDataFrame([(1, "m1", [inn])], DOC_DDL)
        assert Q.bowling_overs_mismatch(df).count() == issues


def test_not_in_semantics(spark):
    feed = {
        "teams": spark.createDataFrame([(1,)], "id long"),
        "players": spark.createDataFrame([(None,), (1,), (9,)], "team_id long"),
        "matches": spark.createDataFrame([(1, 9), (None, 1)], "home_team_id long, away_team_id long").withColumn(
            "id", F.lit(1).cast("long")),
        "innings": spark.createDataFrame([(1, 1)], "id long, match_id long"),
        "balls": spark.createDataFrame([(1,), (1,), (2,)], "inning_id long"),
    }
    got = {r.check_name: r.issue_count for r in Q.referential_checks(feed).collect()}
    assert got == {"invalid_player_team_references": 1, "invalid_match_team_references": 1,
                   "invalid_inning_match_references": 0, "invalid_ball_inning_references": 1}
    empty = dict(feed, teams=spark.createDataFrame([], "id long"))
    got = {r.check_name: r.issue_count for r in Q.referential_checks(empty).collect()}
    assert got["invalid_player_team_references"] == 3


def test_upsert_overwrites_with_null(spark):
    target = spark.createDataFrame([("a", 10, "x"), ("b", 5, "y")], "k string, runs int, note string")
    inc = spark.createDataFrame([("a", None, 1), ("c", 3, 1), ("c", 4, 2)], "k string, runs int, seq int")
    got = {r.k: (r.runs, r.note, r.origin) for r in upsert(target, inc, ["k"], ["runs"], ["seq"]).collect()}
    assert got == {"a": (None, "x", "updated"), "b": (5, "y", "kept"), "c": (4, None, "inserted")}


def test_quality_score_example(spark):
    feed = {
        "teams": spark.createDataFrame([(1, "", "", None), (2, "B", "X", None)],
                                       "id long, name string, country string, short_name string"),
        "players": spark.createDataFrame([(1, "P", 1, None)], "id long, name string, team_id long, date_of_birth date"),
        "matches": spark.createDataFrame([(1, 1, 3, dt.date(2020, 1, 1), "completed")],
                                         "id long, home_team_id long, away_team_id long, match_date date, status string"),
        "innings": spark.createDataFrame([(1, 1, 1, 10, 2, 3, 1)], "id long, match_id long, inning_number int, "
                                         "runs_scored int, wickets_lost int, overs_bowled int, balls_bowled int"),
        "balls": spark.createDataFrame([(1, 1, 1, 4, True, False)], "inning_id long, over_number int, "
                                       "ball_number int, runs_scored int, is_four boolean, is_six boolean")
        .withColumn("is_four", F.lit(False)),
        "stats": spark.createDataFrame([(1, 1, 1, 1, 1, 1)], "player_id long, match_id long, runs_scored int, "
                                       "balls_faced int, wickets_taken int, runs_conceded int"),
    }
    # Team 1 has an empty name and country (two failing team checks); ball inning 1 exists;
    # player team 1 exists; match team 3 is not a team (one failing referential check).
    got = {r.scope: r.score for r in Q.quality_score(feed, dt.date(2027, 1, 1)).collect()}
    assert got["teams"] == 80.0 and got["referential"] == 85.0
    assert got["overall"] == round((80 + 85 + 500) / 7, 2)


def test_each_innings_names_a_player_once(spark):
    # A made-up innings of 200 balls between two players; one list is missing.
    who = "struct<name:string>"
    ddl = (
        f"doc_id long, innings array<struct<batting:array<struct<player:{who},bowler:{who},fielder:{who}>>,"
        f"bowling:array<struct<player:{who}>>,fielding:array<struct<player:{who}>>,"
        f"deliveries:array<struct<striker:{who},non_striker:{who},bowler:{who},dismissal_player:{who}>>>>"
    )
    ball = ((("Ada Orr",)), None, ("Bo Lind",), ("Ada Orr",))
    docs = spark.createDataFrame([(1, [([(("Ada Orr",), ("Bo Lind",), ("Cy Dunn",))], None, [], [ball] * 200)])], ddl)
    assert sorted(r.name or "" for r in player_names(docs).collect()) == ["", "Ada Orr", "Bo Lind", "Cy Dunn"]
