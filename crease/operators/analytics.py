"""Batting, bowling, team and match analytics over current match documents.

Every function takes the *current* documents (see
:func:`crease.operators.documents.current_documents`) and returns a DataFrame.
Players, teams, venues and series are identified by their folded names, so
spellings that differ only in case, accents or spacing count as one.

Design notes for large inputs:

* Aggregations group on small keys after a narrow projection, so the map side
  pre-aggregates and a player or team holding a large share of the rows still
  sends one partial row per task.
* Top-k reports use ``orderBy(...).limit(k)`` (a distributed take-ordered) or a
  ranking window filtered to ``rank <= k``, which Spark turns into a per-partition
  group limit below the shuffle.
* Per-match values are computed with higher-order array functions where possible,
  so a document is not exploded only to be grouped back together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import (
    FORMAT_FAMILIES,
    PHASES,
    bowler_credited,
    format_or_unknown,
    iso_date,
    is_not_out,
    nz,
    overs_to_balls,
    safe_div,
)
from crease.functions.text import fold, fold_text
from crease.operators.documents import (
    batting_cards,
    bowling_cards,
    deliveries,
    delivery_runs,
    fielding_cards,
    innings,
    is_legal,
    prune_innings,
)


def _with_doc_cols(
    cur: DataFrame, doc_cols: tuple[str | Column, ...], fields: list[str] | None = None
) -> tuple[DataFrame, list[str]]:
    base = cur.select("doc_id", "match_key", "innings", *doc_cols)
    if fields:
        base = prune_innings(base, fields)
    return base, [c for c in base.columns if c not in ("doc_id", "match_key", "innings")]


def _inn(cur: DataFrame, *doc_cols: str | Column, fields: list[str] | None = None) -> DataFrame:
    """Innings rows of the current documents, carrying the given document columns."""
    base, names = _with_doc_cols(cur, doc_cols, fields)
    return innings(base, *names)


def performance_search(
    cur: DataFrame, player: str | None = None, format: str | None = None, since: dt.date | None = None,
    until: dt.date | None = None, team: str | None = None, opponent: str | None = None, venue: str | None = None,
    match_key: str | None = None, limit: int | None = None,
) -> DataFrame:
    """Figures of every player in every match that passes the filters; None means any.

    Text compares folded, and a missing value passes no filter that is set.  Filters on
    the match apply before its cards are read.  With a ``limit``, the latest matches come
    first.
    """
    def wanted(rows: DataFrame, filters: dict[str, str | None]) -> DataFrame:
        for column, value in filters.items():
            if value is not None:
                rows = rows.where(F.col(column) == F.lit(fold_text(value)))
        return rows

    docs = cur.withColumns({
        "start_date": iso_date("start_date"), "venue": fold("venue.name"),
        "_format": fold("format"), "_match": fold("match_key"),
    })
    docs = wanted(docs, {"_format": format, "venue": venue, "_match": match_key})
    if since is not None:
        docs = docs.where(F.col("start_date") >= F.lit(since))
    if until is not None:
        docs = docs.where(F.col("start_date") <= F.lit(until))
    inn = _inn(docs, "start_date", "venue", fields=["innings_no", "batting_team", "bowling_team", "batting", "bowling", "fielding"])

    batting_side, bowling_side = fold("inn.batting_team.name"), fold("inn.bowling_team.name")
    at_bat = ("start_date", "venue", batting_side.alias("team"), bowling_side.alias("opponent"))
    in_field = ("start_date", "venue", bowling_side.alias("team"), batting_side.alias("opponent"))
    measures = ("runs", "balls", "wickets", "runs_conceded", "catches", "stumpings", "run_outs")

    def figures(cards: DataFrame, **found: str) -> DataFrame:
        values = [(F.col(f"card.{found[m]}") if m in found else F.lit(None)).cast("long").alias(m) for m in measures]
        return cards.select("match_key", "start_date", "team", "opponent", "venue", fold("card.player.name").alias("player"), *values)

    rows = (
        figures(batting_cards(inn, *at_bat), runs="runs", balls="balls")
        .unionByName(figures(bowling_cards(inn, *in_field), wickets="wickets", runs_conceded="runs"))
        .unionByName(figures(fielding_cards(inn, *in_field), catches="catches", stumpings="stumpings", run_outs="runouts"))
        .where(F.col("player").isNotNull())
    )
    rows = wanted(rows, {"player": player, "team": team, "opponent": opponent})
    per_match = rows.groupBy("match_key", "start_date", "team", "opponent", "venue", "player").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )
    if limit is None:
        return per_match
    return per_match.orderBy(F.desc("start_date"), "match_key", "team", "player").limit(limit)


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows by ``order`` with a 1-based ``rank``; a distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- batting


def _batting(cur: DataFrame, *doc_cols: str) -> DataFrame:
    """Batting cards with the folded ``player``."""
    inn = _inn(cur, *doc_cols, fields=["innings_no", "batting"])
    return batting_cards(inn, *doc_cols).withColumn("player", fold("card.player.name"))


def _bowling(cur: DataFrame, *doc_cols: str) -> DataFrame:
    """Bowling cards with the folded ``player``."""
    inn = _inn(cur, *doc_cols, fields=["innings_no", "bowling"])
    return bowling_cards(inn, *doc_cols).withColumn("player", fold("card.player.name"))


def top_batters(cur: DataFrame, n: int = 10) -> DataFrame:
    """The n players with the most runs over all batting cards."""
    totals = _batting(cur).groupBy("player").agg(F.sum(nz("card.runs")).cast("long").alias("runs"))
    top = _ranked_top(totals, [F.desc("runs"), F.asc("player")], n)
    return top.select("rank", "player", "runs")


def top_bowlers(cur: DataFrame, n: int = 10) -> DataFrame:
    """The n players with the most wickets over all bowling cards."""
    totals = _bowling(cur).groupBy("player").agg(F.sum(nz("card.wickets")).cast("long").alias("wickets"))
    top = _ranked_top(totals, [F.desc("wickets"), F.asc("player")], n)
    return top.select("rank", "player", "wickets")


def recent_matches(cur: DataFrame, n: int = 10) -> DataFrame:
    """The n latest matches by start date, with the first two teams as written."""
    m = cur.select(
        "match_key",
        iso_date("start_date").alias("start_date"),
        F.try_element_at("teams", F.lit(1)).getField("name").alias("team_1"),
        F.try_element_at("teams", F.lit(2)).getField("name").alias("team_2"),
    ).where(F.col("start_date").isNotNull())
    top = _ranked_top(m, [F.desc("start_date"), F.asc("match_key")], n)
    return top.select("rank", "match_key", "start_date", "team_1", "team_2")


def career_stats(cur: DataFrame) -> DataFrame:
    """Career batting, bowling and fielding figures of every player with a card.

    The three card kinds are unioned into one long table and aggregated in a single
    shuffle keyed by player, instead of three aggregates joined back together.
    """
    inn = _inn(cur, fields=["innings_no", "batting", "bowling", "fielding"])
    zero = F.lit(None).cast("int")
    bat = batting_cards(inn).select(
        "match_key",
        fold("card.player.name").alias("player"),
        F.lit("bat").alias("kind"),
        nz("card.runs").alias("runs"),
        nz("card.balls").alias("balls"),
        nz("card.fours").alias("fours"),
        nz("card.sixes").alias("sixes"),
        is_not_out("card.how_out").cast("int").alias("not_out"),
        zero.alias("bballs"), zero.alias("conceded"), zero.alias("wickets"), zero.alias("maidens"),
        zero.alias("catches"), zero.alias("stumpings"), zero.alias("runouts"),
    )
    bowl = bowling_cards(inn).select(
        "match_key",
        fold("card.player.name").alias("player"),
        F.lit("bowl").alias("kind"),
        zero.alias("runs"), zero.alias("balls"), zero.alias("fours"), zero.alias("sixes"), zero.alias("not_out"),
        nz(overs_to_balls("card.overs")).alias("bballs"),
        nz("card.runs").alias("conceded"),
        nz("card.wickets").alias("wickets"),
        nz("card.maidens").alias("maidens"),
        zero.alias("catches"), zero.alias("stumpings"), zero.alias("runouts"),
    )
    field = fielding_cards(inn).select(
        "match_key",
        fold("card.player.name").alias("player"),
        F.lit("field").alias("kind"),
        zero.alias("runs"), zero.alias("balls"), zero.alias("fours"), zero.alias("sixes"), zero.alias("not_out"),
        zero.alias("bballs"), zero.alias("conceded"), zero.alias("wickets"), zero.alias("maidens"),
        nz("card.catches").alias("catches"),
        nz("card.stumpings").alias("stumpings"),
        nz("card.runouts").alias("runouts"),
    )
    rows = bat.unionByName(bowl).unionByName(field)
    is_bat = F.col("kind") == "bat"
    is_bowl = F.col("kind") == "bowl"

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    agg = rows.groupBy("player").agg(
        F.count_distinct("match_key").alias("matches"),
        F.count_if(is_bat).alias("innings_batted"),
        total("runs").alias("runs"),
        total("balls").alias("balls"),
        total("fours").alias("fours"),
        total("sixes").alias("sixes"),
        total("not_out").alias("not_outs"),
        F.coalesce(F.max("runs"), F.lit(0)).cast("int").alias("high_score"),
        F.count_if(is_bat & (F.col("runs") >= 100)).alias("hundreds"),
        F.count_if(is_bat & F.col("runs").between(50, 99)).alias("fifties"),
        F.count_if(is_bowl).alias("innings_bowled"),
        total("bballs").alias("balls_bowled"),
        total("conceded").alias("runs_conceded"),
        total("wickets").alias("wickets"),
        total("maidens").alias("maidens"),
        F.max_by(
            F.when(is_bowl, F.concat_ws("/", F.col("wickets").cast("string"), F.col("conceded").cast("string"))),
            F.when(is_bowl, F.struct(F.col("wickets"), (-F.col("conceded")).alias("neg_runs"))),
        ).alias("best_figures"),
        total("catches").alias("catches"),
        total("stumpings").alias("stumpings"),
        total("runouts").alias("run_outs"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.coalesce(safe_div(num, den), F.lit(0.0))

    return agg.select(
        "player", "matches", "innings_batted", "runs", "balls", "fours", "sixes", "not_outs",
        "high_score", "hundreds", "fifties", "innings_bowled", "balls_bowled", "runs_conceded",
        "wickets", "maidens", "best_figures", "catches", "stumpings", "run_outs",
        ratio(F.col("runs"), F.col("innings_batted") - F.col("not_outs")).alias("batting_average"),
        ratio(F.col("runs") * 100, F.col("balls")).alias("strike_rate"),
        ratio(F.col("runs_conceded"), F.col("wickets")).alias("bowling_average"),
        ratio(F.col("runs_conceded") * 6, F.col("balls_bowled")).alias("economy"),
    )


def season_summary(cur: DataFrame) -> DataFrame:
    """Batting and bowling totals per (season, player) and per (season, series, player).

    Both levels come from one grouping-sets aggregate; ``series_level`` tells them
    apart, so a NULL series at the series level stays distinct from the season total.
    """
    doc_cols = [F.substring("start_date", 1, 4).alias("season"), fold("series_name").alias("series")]
    inn = _inn(cur, *doc_cols, fields=["innings_no", "batting", "bowling"])
    none = F.lit(None).cast("int")
    bat = batting_cards(inn, "season", "series").select(
        "season", "series", fold("card.player.name").alias("player"),
        F.lit(1).alias("bat"), nz("card.runs").alias("runs"),
        F.lit(0).alias("bowl"), none.alias("wickets"), none.alias("conceded"),
    )
    bowl = bowling_cards(inn, "season", "series").select(
        "season", "series", fold("card.player.name").alias("player"),
        F.lit(0).alias("bat"), none.alias("runs"),
        F.lit(1).alias("bowl"), nz("card.wickets").alias("wickets"), nz("card.runs").alias("conceded"),
    )
    rows = bat.unionByName(bowl)
    grouped = rows.groupingSets(
        [["season", "player"], ["season", "series", "player"]], "season", "series", "player"
    ).agg(
        F.grouping_id().alias("gid"),
        F.sum("bat").cast("long").alias("innings_batted"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.sum("bowl").cast("long").alias("innings_bowled"),
        F.coalesce(F.sum("wickets"), F.lit(0)).cast("long").alias("wickets"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("long").alias("runs_conceded"),
    )
    return grouped.select(
        "season",
        (F.col("gid") == 0).alias("series_level"),
        "series",
        "player",
        "innings_batted",
        "runs",
        "innings_bowled",
        "wickets",
        "runs_conceded",
    )


def series_leaders(cur: DataFrame, n: int = 3) -> DataFrame:
    """Top run scorers and wicket takers per series, dense-ranked (ties share a rank)."""
    s = cur.withColumn("series", fold("series_name")).where(F.col("series").isNotNull())
    inn = _inn(s, "series", fields=["innings_no", "batting", "bowling"])
    bat = batting_cards(inn, "series").select(
        "series", fold("card.player.name").alias("player"),
        nz("card.runs").alias("runs"), F.lit(0).alias("wickets"),
    )
    bowl = bowling_cards(inn, "series").select(
        "series", fold("card.player.name").alias("player"),
        F.lit(0).alias("runs"), nz("card.wickets").alias("wickets"),
    )
    per = bat.unionByName(bowl).groupBy("series", "player").agg(
        F.sum("runs").cast("long").alias("runs"), F.sum("wickets").cast("long").alias("wickets")
    )
    long = per.select(
        "series", "player",
        F.explode(F.array(
            F.struct(F.lit("runs").alias("category"), F.col("runs").alias("value")),
            F.struct(F.lit("wickets").alias("category"), F.col("wickets").alias("value")),
        )).alias("cv"),
    ).select("series", "player", "cv.category", "cv.value").where(F.col("value") > 0)
    w = Window.partitionBy("series", "category").orderBy(F.desc("value"))
    ranked = long.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("series", "category", "rank", "player", "value")


def _batting_totals(cards: DataFrame, *keys: str) -> DataFrame:
    dismissed = ~is_not_out("card.how_out")
    return cards.groupBy(*keys).agg(
        F.count("*").alias("innings"),
        F.sum(nz("card.runs")).cast("long").alias("runs"),
        F.count_if(dismissed).alias("dismissals"),
        F.sum(nz("card.balls")).cast("long").alias("balls"),
    )


def batting_leaderboard(cur: DataFrame, metric: str = "average", min_innings: int = 10, n: int = 10) -> DataFrame:
    """Players ranked by batting average (or strike rate) with at least ``min_innings`` innings."""
    t = _batting_totals(_batting(cur), "player").select(
        "player", "innings", "runs", "dismissals",
        safe_div(F.col("runs"), F.col("dismissals")).alias("average"),
        safe_div(F.col("runs") * 100, F.col("balls")).alias("strike_rate"),
    )
    if metric not in ("average", "strike_rate"):
        raise ValueError(f"unknown batting metric {metric!r}")
    eligible = t.where((F.col("innings") >= min_innings) & F.col(metric).isNotNull())
    top = _ranked_top(eligible, [F.desc(metric), F.asc("player")], n)
    return top.select("rank", "player", "innings", "runs", "dismissals", "average", "strike_rate")


def batting_milestones(cur: DataFrame) -> DataFrame:
    """Hundreds, fifties and the share of fifty-plus innings converted to hundreds."""
    runs = nz("card.runs")
    t = _batting(cur).groupBy("player").agg(
        F.count_if(runs >= 100).alias("hundreds"),
        F.count_if(runs.between(50, 99)).alias("fifties"),
    )
    return t.select(
        "player", "hundreds", "fifties",
        safe_div(F.col("hundreds"), F.col("hundreds") + F.col("fifties")).alias("conversion_rate"),
    )


def _deliveries(cur: DataFrame, *doc_cols: str | Column) -> DataFrame:
    """Deliveries of the current documents, carrying the given document columns."""
    base, names = _with_doc_cols(cur, doc_cols, ["innings_no", "deliveries"])
    return deliveries(innings(base, *names), *names)


def boundary_patterns(cur: DataFrame) -> DataFrame:
    """Per batter: fours, sixes, boundary share of runs and balls per boundary."""
    d = _deliveries(cur).select(
        fold("d.striker.name").alias("batter"),
        nz("d.runs_off_bat").alias("rob"),
        (nz("d.extras_wide") == 0).alias("faced"),
    )
    t = d.groupBy("batter").agg(
        F.sum("rob").cast("long").alias("runs"),
        F.count_if("faced").alias("balls"),
        F.count_if(F.col("rob") == 4).alias("fours"),
        F.count_if(F.col("rob") == 6).alias("sixes"),
    )
    return t.select(
        "batter", "runs", "balls", "fours", "sixes",
        safe_div(F.col("fours") * 4 + F.col("sixes") * 6, F.col("runs")).alias("boundary_share"),
        safe_div(F.col("balls"), F.col("fours") + F.col("sixes")).alias("balls_per_boundary"),
    )


def player_splits(cur: DataFrame) -> DataFrame:
    """Batting figures per player split by venue and by opposition (bowling side)."""
    inn = _inn(cur, fold("venue.name").alias("venue"), fields=["innings_no", "bowling_team", "batting"])
    cards = batting_cards(inn, "venue", fold("inn.bowling_team.name").alias("opposition"))
    both = cards.select(
        fold("card.player.name").alias("player"),
        "card",
        F.explode(F.array(
            F.struct(F.lit("venue").alias("split"), F.col("venue").alias("value")),
            F.struct(F.lit("opposition").alias("split"), F.col("opposition").alias("value")),
        )).alias("sv"),
    ).select("player", "card", "sv.split", "sv.value")
    t = _batting_totals(both, "split", "player", "value")
    return t.select(
        "split", "player", "value", "innings", "runs", "dismissals",
        safe_div(F.col("runs"), F.col("dismissals")).alias("average"),
    )


def batting_form(cur: DataFrame, last_n: int = 5) -> DataFrame:
    """Rolling mean and sample spread of each player's last ``last_n`` scores, in match order."""
    cards = _batting(cur, "start_date").select(
        "player", "match_key", "innings_no", F.col("card_pos").cast("int").alias("card_pos"),
        nz("card.runs").cast("int").alias("runs"), iso_date("start_date").alias("sd"),
    )
    w = (
        Window.partitionBy("player")
        .orderBy(F.asc_nulls_last("sd"), "match_key", "innings_no", "card_pos")
        .rowsBetween(1 - last_n, 0)
    )
    return cards.select(
        "player", "match_key", "innings_no", "card_pos", "runs",
        F.avg("runs").over(w).alias("rolling_mean"),
        F.stddev_samp("runs").over(w).alias("rolling_std"),
    )


def _bowler_deliveries(cur: DataFrame) -> DataFrame:
    return _deliveries(cur).select(
        fold("d.bowler.name").alias("bowler"),
        is_legal().alias("legal"),
        (nz("d.runs_off_bat") + nz("d.extras_wide") + nz("d.extras_noball")).alias("conceded"),
        bowler_credited("d.wicket_type").alias("credited"),
    )


def bowling_leaderboard(cur: DataFrame, metric: str = "economy", min_balls: int = 120, n: int = 10) -> DataFrame:
    """Bowlers ranked by economy (lowest first), or by wickets or average, over deliveries."""
    t = _bowler_deliveries(cur).groupBy("bowler").agg(
        F.count_if("legal").alias("legal_balls"),
        F.sum("conceded").cast("long").alias("conceded"),
        F.count_if("credited").alias("wickets"),
    ).select(
        "bowler", "legal_balls", "conceded", "wickets",
        safe_div(F.col("conceded") * 6, F.col("legal_balls")).alias("economy"),
        safe_div(F.col("conceded"), F.col("wickets")).alias("average"),
    )
    order = {
        "economy": [F.asc("economy"), F.asc("bowler")],
        "average": [F.asc("average"), F.asc("bowler")],
        "wickets": [F.desc("wickets"), F.asc("bowler")],
    }
    if metric not in order:
        raise ValueError(f"unknown bowling metric {metric!r}")
    eligible = t.where((F.col("legal_balls") >= min_balls) & F.col(metric).isNotNull())
    top = _ranked_top(eligible, order[metric], n)
    return top.select("rank", "bowler", "legal_balls", "conceded", "wickets", "economy", "average")


def best_bowling(cur: DataFrame) -> DataFrame:
    """Five-wicket innings and best figures (most wickets, then fewest runs) per bowler."""
    c = _bowling(cur).select("player", nz("card.wickets").alias("w"), nz("card.runs").alias("r"))
    t = c.groupBy("player").agg(
        F.count_if(F.col("w") >= 5).alias("five_fors"),
        F.max_by(F.struct("w", "r"), F.struct(F.col("w"), (-F.col("r")).alias("nr"))).alias("best"),
    )
    return t.select(
        "player", "five_fors",
        F.col("best.w").cast("int").alias("best_wickets"),
        F.col("best.r").cast("int").alias("best_runs"),
    )


def bowling_consistency(cur: DataFrame) -> DataFrame:
    """Spread of card economies and share of the innings' wickets taken, per bowler."""
    c = _bowling(cur).select(
        "doc_id", "innings_pos", "player",
        nz("card.wickets").alias("w"), nz("card.runs").alias("r"),
        nz(overs_to_balls("card.overs")).alias("balls"),
    )
    inn_total = F.sum("w").over(Window.partitionBy("doc_id", "innings_pos"))
    c = c.withColumn("inn_wickets", inn_total)
    per_card = c.groupBy("player").agg(
        F.count("*").alias("cards"),
        F.stddev_samp(F.when(F.col("balls") > 0, (F.col("r") * 6).cast("double") / F.col("balls"))).alias("economy_std"),
        F.sum("w").cast("long").alias("w"),
    )
    # An innings counts once in the denominator even if the player has two cards in it.
    per_innings = (
        c.groupBy("player", "doc_id", "innings_pos")
        .agg(F.first("inn_wickets").alias("inn_wickets"))
        .groupBy("player")
        .agg(F.sum("inn_wickets").cast("long").alias("inn_wickets"))
    )
    return per_card.join(per_innings, "player", "left").select(
        "player", "cards", "economy_std", safe_div(F.col("w"), F.col("inn_wickets")).alias("wicket_share")
    )


def _family(fmt: Column) -> Column:
    f = F.lower(F.trim(fmt))
    expr = F.lit(None).cast("string")
    for fam, members in FORMAT_FAMILIES.items():
        expr = F.when(f.isin(*members), F.lit(fam)).otherwise(expr)
    return expr


def _phase(family: Column, over: Column) -> Column:
    expr = F.lit(None).cast("string")
    for fam, phases in PHASES.items():
        for name, lo, hi in phases:
            expr = F.when((family == fam) & over.between(lo, hi), F.lit(name)).otherwise(expr)
    return expr


def phase_analysis(cur: DataFrame) -> DataFrame:
    """Runs, wickets and run rate per powerplay, middle and death phase, per batting team.

    The phase table is a handful of fixed over ranges, so it is applied as a CASE
    expression inside the scan stage rather than as a join.
    """
    fam = cur.withColumn("family", _family(F.col("format"))).where(F.col("family").isNotNull())
    inn = innings(fam.select("doc_id", "match_key", "innings", "family"), "family")
    d = deliveries(inn, "family", fold("inn.batting_team.name").alias("team"))
    d = d.withColumn("phase", _phase(F.col("family"), F.col("d.over_no"))).where(F.col("phase").isNotNull())
    t = d.groupBy("family", "phase", "team").agg(
        F.sum(delivery_runs()).cast("long").alias("runs"),
        F.count_if(F.col("d.wicket_type").isNotNull()).alias("wickets"),
        F.count_if(is_legal()).alias("legal_balls"),
    )
    return t.select(
        "family", "phase", "team", "runs", "wickets", "legal_balls",
        safe_div(F.col("runs") * 6, F.col("legal_balls")).alias("run_rate"),
    )


# --------------------------------------------------------------------------- teams


def _team_sides(cur: DataFrame, *doc_cols: str | Column) -> DataFrame:
    """One row per (document, first or second team) with the folded team and result."""
    return cur.select(
        "match_key",
        *doc_cols,
        F.col("result.result_type").alias("result_type"),
        fold("result.winner.name").alias("winner"),
        F.posexplode(F.slice("teams", 1, 2)).alias("side_pos", "t"),
    ).withColumn("team", fold("t.name"))


def _outcomes(df: DataFrame) -> dict[str, Column]:
    win = F.col("result_type") == "win"
    won = win & (F.col("winner") == F.col("team"))
    lost = win & F.col("winner").isNotNull() & ~F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    return {"won": F.coalesce(won, F.lit(False)), "lost": F.coalesce(lost, F.lit(False))}


def team_records(cur: DataFrame) -> DataFrame:
    """Per team and format: results, win rate and rank by win rate within the format."""
    s = _team_sides(cur, format_or_unknown("format").alias("format"))
    o = _outcomes(s)
    rt = F.col("result_type")
    t = s.groupBy("team", "format").agg(
        F.count("*").alias("played"),
        F.count_if(o["won"]).alias("won"),
        F.count_if(o["lost"]).alias("lost"),
        F.count_if(F.coalesce(rt == "tie", F.lit(False))).alias("tied"),
        F.count_if(F.coalesce(rt == "draw", F.lit(False))).alias("drawn"),
    )
    t = t.withColumn("no_result", F.col("played") - F.col("won") - F.col("lost") - F.col("tied") - F.col("drawn"))
    t = t.withColumn("win_rate", F.col("won") / F.col("played"))
    w = Window.partitionBy("format").orderBy(F.desc("win_rate"))
    return t.select(
        "team", "format", "played", "won", "lost", "tied", "drawn", "no_result", "win_rate",
        F.rank().over(w).cast("int").alias("rank"),
    )


def home_away(cur: DataFrame) -> DataFrame:
    """Results split by home (first team listed) and away (second) side."""
    s = _team_sides(cur).withColumn("side", F.when(F.col("side_pos") == 0, "home").otherwise("away"))
    o = _outcomes(s)
    t = s.groupBy("team", "side").agg(
        F.count("*").alias("played"), F.count_if(o["won"]).alias("won"), F.count_if(o["lost"]).alias("lost")
    )
    return t.select(
        "team", "side", "played", "won", "lost",
        (F.col("played") - F.col("won") - F.col("lost")).alias("other"),
        (F.col("won") / F.col("played")).alias("win_rate"),
    )


def series_standings(cur: DataFrame) -> DataFrame:
    """Results and table position of each team in each series (won desc, lost asc)."""
    s = _team_sides(cur, fold("series_name").alias("series")).where(F.col("series").isNotNull())
    o = _outcomes(s)
    t = s.groupBy("series", "team").agg(
        F.count("*").alias("played"), F.count_if(o["won"]).alias("won"), F.count_if(o["lost"]).alias("lost")
    ).withColumn("other", F.col("played") - F.col("won") - F.col("lost"))
    w = Window.partitionBy("series").orderBy(F.desc("won"), F.asc("lost"))
    return t.select("series", "team", "played", "won", "lost", "other", F.rank().over(w).cast("int").alias("position"))


def head_to_head(cur: DataFrame) -> DataFrame:
    """Results between each unordered pair of teams."""
    m = cur.select(
        fold(F.try_element_at("teams", F.lit(1)).getField("name")).alias("t1"),
        fold(F.try_element_at("teams", F.lit(2)).getField("name")).alias("t2"),
        F.col("result.result_type").alias("rt"),
        fold("result.winner.name").alias("winner"),
    ).where(F.col("t1").isNotNull() & F.col("t2").isNotNull() & (F.col("t1") != F.col("t2")))
    m = m.select(
        F.least("t1", "t2").alias("team_a"), F.greatest("t1", "t2").alias("team_b"), "rt", "winner"
    )
    win = F.col("rt") == "win"
    t = m.groupBy("team_a", "team_b").agg(
        F.count("*").alias("played"),
        F.count_if(F.coalesce(win & (F.col("winner") == F.col("team_a")), F.lit(False))).alias("a_won"),
        F.count_if(F.coalesce(win & (F.col("winner") == F.col("team_b")), F.lit(False))).alias("b_won"),
        F.count_if(F.coalesce(F.col("rt") == "tie", F.lit(False))).alias("tied"),
        F.count_if(F.coalesce(F.col("rt") == "draw", F.lit(False))).alias("drawn"),
    )
    return t.withColumn(
        "other", F.col("played") - F.col("a_won") - F.col("b_won") - F.col("tied") - F.col("drawn")
    )


def toss_impact(cur: DataFrame) -> DataFrame:
    """How often the toss winner also wins, by toss decision and format."""
    m = cur.where(
        F.col("toss.winner.name").isNotNull()
        & F.col("toss.decision").isNotNull()
        & (F.col("result.result_type") == "win")
        & F.col("result.winner.name").isNotNull()
    ).select(
        format_or_unknown("format").alias("format"),
        F.lower(F.trim("toss.decision")).alias("decision"),
        F.coalesce(fold("result.winner.name") == fold("toss.winner.name"), F.lit(False)).alias("same"),
    )
    t = m.groupBy("format", "decision").agg(F.count("*").alias("matches"), F.count_if("same").alias("toss_winner_won"))
    return t.withColumn("win_rate", F.col("toss_winner_won") / F.col("matches"))


def _sum_runs(arr: str = "innings") -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["runs"], F.lit(0)))


def scoring_extremes(cur: DataFrame, n: int = 3) -> DataFrame:
    """The n highest and n lowest match totals per format.

    The ranking windows are filtered to ``rank <= n``; Spark pushes that limit below
    the shuffle, so each task sends at most n rows per format.
    """
    m = prune_innings(cur, ["runs"]).where(F.size("innings") > 0).select(
        format_or_unknown("format").alias("format"), "match_key", _sum_runs().alias("total")
    )
    hi = m.withColumn(
        "rank", F.row_number().over(Window.partitionBy("format").orderBy(F.desc("total"), "match_key"))
    ).where(F.col("rank") <= n).withColumn("side", F.lit("highest"))
    lo = m.withColumn(
        "rank", F.row_number().over(Window.partitionBy("format").orderBy(F.asc("total"), "match_key"))
    ).where(F.col("rank") <= n).withColumn("side", F.lit("lowest"))
    return hi.unionByName(lo).select("format", "side", F.col("rank").cast("int"), "match_key", "total")


def _innings_no(arr: str, k: int) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: x["innings_no"] == k), F.lit(1))


def _two_innings(cur: DataFrame) -> DataFrame:
    nos = F.array_sort(F.transform("innings", lambda x: x["innings_no"]))
    return cur.where((F.size("innings") == 2) & (nos == F.array(F.lit(1), F.lit(2))))


def close_matches(cur: DataFrame, runs: int = 10, wickets: int = 2) -> DataFrame:
    """Two-innings matches that were tied, or won within ``runs`` runs or ``wickets`` wickets."""
    m = _two_innings(prune_innings(cur, ["innings_no", "batting_team", "runs", "wickets"])).select(
        "match_key",
        F.col("result.result_type").alias("rt"),
        fold("result.winner.name").alias("winner"),
        _innings_no("innings", 1).alias("i1"),
        _innings_no("innings", 2).alias("i2"),
    )
    by_runs = F.col("i1.runs") - F.col("i2.runs")
    by_wkts = F.lit(10) - F.col("i2.wickets")
    win1 = (F.col("rt") == "win") & (F.col("winner") == fold("i1.batting_team.name"))
    win2 = (F.col("rt") == "win") & (F.col("winner") == fold("i2.batting_team.name"))
    kind = (
        F.when(F.col("rt") == "tie", F.lit("tie"))
        .when(win1 & (by_runs <= runs), F.lit("runs"))
        .when(win2 & (by_wkts <= wickets), F.lit("wickets"))
    )
    margin = (
        F.when(F.col("rt") == "tie", F.lit(0))
        .when(win1 & (by_runs <= runs), by_runs)
        .when(win2 & (by_wkts <= wickets), by_wkts)
    )
    return m.select("match_key", kind.alias("kind"), margin.cast("int").alias("margin")).where(
        F.col("kind").isNotNull()
    )


def venue_profile(cur: DataFrame) -> DataFrame:
    """Per venue: matches, mean first-innings score, run rate and chasing win rate."""
    cur = prune_innings(cur, ["innings_no", "batting_team", "runs", "overs"])
    firsts = F.filter("innings", lambda x: (x["innings_no"] == 1) & x["runs"].isNotNull())
    balls = F.aggregate(
        "innings", F.lit(0).cast("long"),
        lambda acc, x: acc + F.coalesce(overs_to_balls(x["overs"]), F.lit(0)),
    )
    runs_with_balls = F.aggregate(
        "innings", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["runs"], F.lit(0))
    )
    two = (F.size("innings") == 2) & (
        F.array_sort(F.transform("innings", lambda x: x["innings_no"])) == F.array(F.lit(1), F.lit(2))
    )
    chase_decided = two & (F.col("result.result_type") == "win")
    chased = chase_decided & (
        fold("result.winner.name") == fold(_innings_no("innings", 2).getField("batting_team").getField("name"))
    )
    m = cur.select(
        fold("venue.name").alias("venue"),
        F.size(firsts).alias("n_first"),
        F.aggregate(firsts, F.lit(0).cast("long"), lambda acc, x: acc + x["runs"]).alias("sum_first"),
        runs_with_balls.alias("runs"),
        balls.alias("balls"),
        F.coalesce(chase_decided, F.lit(False)).alias("decided"),
        F.coalesce(chased, F.lit(False)).alias("chased"),
    ).where(F.col("venue").isNotNull())
    t = m.groupBy("venue").agg(
        F.count("*").alias("matches"),
        F.sum("n_first").alias("n_first"),
        F.sum("sum_first").alias("sum_first"),
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.count_if("decided").alias("decided"),
        F.count_if("chased").alias("chased"),
    )
    return t.select(
        "venue", "matches",
        safe_div(F.col("sum_first"), F.col("n_first")).alias("avg_first_innings"),
        safe_div(F.col("runs") * 6, F.col("balls")).alias("run_rate"),
        safe_div(F.col("chased"), F.col("decided")).alias("chasing_win_rate"),
    )


def match_momentum(cur: DataFrame) -> DataFrame:
    """Runs and wickets per over with running totals and the change from the previous over."""
    d = _deliveries(cur)
    per_over = d.groupBy("match_key", "innings_no", F.col("d.over_no").alias("over_no")).agg(
        F.sum(delivery_runs()).cast("long").alias("over_runs"),
        F.count_if(F.col("d.wicket_type").isNotNull()).alias("over_wickets"),
    )
    w = Window.partitionBy("match_key", "innings_no").orderBy("over_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_over.select(
        "match_key", "innings_no", "over_no", "over_runs", "over_wickets",
        F.sum("over_runs").over(running).cast("long").alias("cum_runs"),
        F.sum("over_wickets").over(running).cast("long").alias("cum_wickets"),
        (F.col("over_runs") - F.lag("over_runs").over(w)).alias("run_change"),
    )


def run_rate_by_over(cur: DataFrame) -> DataFrame:
    """Runs per six legal balls for each format and over number."""
    d = _deliveries(cur, format_or_unknown("format").alias("format"))
    t = d.groupBy("format", F.col("d.over_no").alias("over_no")).agg(
        F.sum(delivery_runs()).cast("long").alias("runs"), F.count_if(is_legal()).alias("legal_balls")
    )
    return t.withColumn("run_rate", safe_div(F.col("runs") * 6, F.col("legal_balls")))


def dismissal_analysis(cur: DataFrame) -> DataFrame:
    """Count and share of each mode of dismissal per format."""
    d = _deliveries(cur, format_or_unknown("format").alias("format")).where(F.col("d.wicket_type").isNotNull())
    mode = F.replace(F.lower(F.trim("d.wicket_type")), F.lit(" "), F.lit("_"))
    t = d.groupBy("format", mode.alias("wicket_type")).agg(F.count("*").alias("dismissals"))
    return t.withColumn(
        "share", F.col("dismissals") / F.sum("dismissals").over(Window.partitionBy("format"))
    )


def player_impact(cur: DataFrame) -> DataFrame:
    """A player's mean runs and wickets per card in matches their side won versus lost."""
    won = cur.where((F.col("result.result_type") == "win") & F.col("result.winner.name").isNotNull())
    sides = ["innings_no", "batting_team", "bowling_team", "batting", "bowling"]
    inn = _inn(won, fold("result.winner.name").alias("winner"), fields=sides)
    bat = batting_cards(inn, "winner", fold("inn.batting_team.name").alias("side")).select(
        fold("card.player.name").alias("player"),
        F.coalesce(F.col("side") == F.col("winner"), F.lit(False)).alias("in_win"),
        nz("card.runs").alias("runs"), F.lit(None).cast("int").alias("wickets"),
    )
    bowl = bowling_cards(inn, "winner", fold("inn.bowling_team.name").alias("side")).select(
        fold("card.player.name").alias("player"),
        F.coalesce(F.col("side") == F.col("winner"), F.lit(False)).alias("in_win"),
        F.lit(None).cast("int").alias("runs"), nz("card.wickets").alias("wickets"),
    )
    rows = bat.unionByName(bowl)
    return rows.groupBy("player").agg(
        F.avg(F.when(F.col("in_win"), F.col("runs"))).alias("runs_in_wins"),
        F.avg(F.when(~F.col("in_win"), F.col("runs"))).alias("runs_in_losses"),
        F.avg(F.when(F.col("in_win"), F.col("wickets"))).alias("wickets_in_wins"),
        F.avg(F.when(~F.col("in_win"), F.col("wickets"))).alias("wickets_in_losses"),
    )


def batter_vs_bowler(cur: DataFrame) -> DataFrame:
    """Balls, runs and dismissals for every batter and bowler pair that met."""
    d = _deliveries(cur).select(
        fold("d.striker.name").alias("batter"),
        fold("d.bowler.name").alias("bowler"),
        (nz("d.extras_wide") == 0).alias("faced"),
        nz("d.runs_off_bat").alias("rob"),
        (
            F.coalesce(fold("d.dismissal_player.name") == fold("d.striker.name"), F.lit(False))
            & bowler_credited("d.wicket_type")
        ).alias("out"),
    )
    return d.groupBy("batter", "bowler").agg(
        F.count_if("faced").alias("balls"), F.sum("rob").cast("long").alias("runs"), F.count_if("out").alias("dismissals")
    )


def partnerships(cur: DataFrame) -> DataFrame:
    """Runs and balls of every stand, numbered by the wickets that fell before it.

    A running count of earlier wickets over the innings' deliveries (in array order)
    gives each delivery its partnership number; the stand is then a plain group.
    """
    d = _deliveries(cur)
    w = Window.partitionBy("doc_id", "innings_pos").orderBy("delivery_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    d = d.withColumn(
        "wicket_no",
        (F.coalesce(F.sum(F.col("d.wicket_type").isNotNull().cast("int")).over(w), F.lit(0)) + 1).cast("int"),
    )
    t = d.groupBy("match_key", "innings_no", "wicket_no").agg(
        F.sum(delivery_runs()).cast("long").alias("runs"),
        F.count_if(is_legal()).alias("balls"),
        F.array_sort(
            F.array_distinct(
                F.array_compact(
                    F.flatten(F.collect_list(F.array(fold("d.striker.name"), fold("d.non_striker.name"))))
                )
            )
        ).alias("batters"),
    )
    return t


# --------------------------------------------------------------------------- sketches


def approx_distinct_players_by_season(cur: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct batters and bowlers per season from mergeable HLL sketches.

    With ``lg_k = 14`` the relative standard error is under 1%, and small counts are
    exact.  The per-season sketches could be stored and merged incrementally.
    """
    d = _deliveries(cur, F.substring("start_date", 1, 4).alias("season"))
    t = d.groupBy("season").agg(
        F.hll_sketch_agg(fold("d.striker.name"), lg_k).alias("b"),
        F.hll_sketch_agg(fold("d.bowler.name"), lg_k).alias("w"),
    )
    return t.select(
        "season",
        F.hll_sketch_estimate("b").cast("long").alias("batters"),
        F.hll_sketch_estimate("w").cast("long").alias("bowlers"),
    )


def approx_innings_score_quantiles(cur: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile innings totals per format (rank error <= 1/accuracy)."""
    inn = _inn(cur, format_or_unknown("format").alias("format"), fields=["runs"])
    r = inn.select("format", F.col("inn.runs").alias("runs")).where(F.col("runs").isNotNull())
    t = r.groupBy("format").agg(
        F.count("*").alias("innings"),
        F.percentile_approx("runs", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return t.select(
        "format", "innings",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
