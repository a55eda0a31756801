"""Match documents: choosing the current version and flattening the nested tree.

A match document is one nested row per parsed page (``match_docs``): match fields,
``teams``, ``toss``, ``result`` and ``innings``, each innings holding batting,
bowling and fielding cards and ball-by-ball ``deliveries``.  A match may arrive
several times; the *current* document of a match key is the latest fetch.

Every analytic reads the current documents and explodes only the arrays it needs.
The projections are kept narrow on purpose: Catalyst's nested schema pruning then
reads just those leaf fields from Parquet, and the shuffle that picks the current
document moves three scalar columns rather than whole documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import iso_date, overs_to_balls
from crease.functions.text import fold


def match_key_col() -> Column:
    """Natural key of a match: the source key, else ``raw`` followed by the document id."""
    return F.coalesce(
        F.col("source_match_key"), F.concat(F.lit("raw"), F.col("doc_id").cast("string"))
    )


def with_match_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("match_key", match_key_col())


def latest_document_ids(docs: DataFrame) -> DataFrame:
    """(match_key, doc_id) of the newest document per key: latest fetch, then larger id.

    Only three scalar columns are shuffled; ``max_by`` is partially aggregated on the
    map side, so a key that was fetched many times still sends one row per task.
    """
    return (
        docs.select(match_key_col().alias("match_key"), "fetched_at", "doc_id")
        .groupBy("match_key")
        .agg(F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("doc_id"))
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """What :func:`latest_document_ids` gives, with ``fetched_at`` and how many ``copies`` of the document there are."""
    copies = docs.select(match_key_col().alias("match_key"), "fetched_at", "doc_id").groupBy("match_key", "doc_id")
    versions = copies.agg(F.max("fetched_at").alias("fetched_at"), F.count("*").alias("copies"))
    newest = versions.groupBy("match_key").agg(
        F.max_by(F.struct("doc_id", "fetched_at", "copies"), F.struct("fetched_at", "doc_id")).alias("latest")
    )
    return newest.select("match_key", "latest.*").where("match_key is not null and doc_id is not null")


def current_documents(docs: DataFrame) -> DataFrame:
    """The current document of every match key, with a ``match_key`` column.

    The winner set is one small row per match; adaptive execution broadcasts it when
    its measured size allows and falls back to a sort-merge semi join otherwise.
    """
    return with_match_key(docs).join(latest_document_ids(docs), ["match_key", "doc_id"], "left_semi")


def prune_innings(docs: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only ``fields`` of every innings element.

    Extracting each field from the array (``innings.batting``) before any explode
    lets Parquet nested schema pruning skip the rest of the innings, deliveries
    above all, which is most of a document's bytes.
    """
    named = docs.withColumns({f"_inn_{f}": F.col(f"innings.{f}") for f in fields})
    zipped = F.arrays_zip(*[F.col(f"_inn_{f}") for f in fields])
    rename = f"array<struct<{','.join(f'{f}:' + named.schema[f'_inn_{f}'].dataType.elementType.simpleString() for f in fields)}>>"
    return named.withColumn("innings", zipped.cast(rename)).drop(*[f"_inn_{f}" for f in fields])


def innings(docs: DataFrame, *doc_cols: str | Column) -> DataFrame:
    """One row per innings element: ``innings_pos`` (1-based) and the struct ``inn``."""
    return docs.select(
        "doc_id",
        "match_key",
        *doc_cols,
        F.posexplode("innings").alias("innings_pos", "inn"),
    ).withColumn("innings_pos", F.col("innings_pos") + 1)


def _cards(innings_df: DataFrame, field: str, keep: list[str | Column]) -> DataFrame:
    return innings_df.select(
        *keep,
        F.col("inn.innings_no").alias("innings_no"),
        F.posexplode(f"inn.{field}").alias("card_pos", "card"),
    ).withColumn("card_pos", F.col("card_pos") + 1)


def batting_cards(innings_df: DataFrame, *extra: str | Column) -> DataFrame:
    """One row per batting card, with ``card`` (struct) and 1-based ``card_pos``."""
    return _cards(innings_df, "batting", ["doc_id", "match_key", "innings_pos", *extra])


def bowling_cards(innings_df: DataFrame, *extra: str | Column) -> DataFrame:
    return _cards(innings_df, "bowling", ["doc_id", "match_key", "innings_pos", *extra])


def fielding_cards(innings_df: DataFrame, *extra: str | Column) -> DataFrame:
    return _cards(innings_df, "fielding", ["doc_id", "match_key", "innings_pos", *extra])


def deliveries(innings_df: DataFrame, *extra: str | Column) -> DataFrame:
    """One row per delivery, with ``d`` (struct) and 1-based ``delivery_pos``."""
    return innings_df.select(
        "doc_id",
        "match_key",
        "innings_pos",
        *extra,
        F.col("inn.innings_no").alias("innings_no"),
        F.posexplode("inn.deliveries").alias("delivery_pos", "d"),
    ).withColumn("delivery_pos", F.col("delivery_pos") + 1)


def delivery_runs(d: str = "d") -> Column:
    """Runs off the bat plus all five extras, nulls as 0."""
    parts = ["runs_off_bat", "extras_bye", "extras_legbye", "extras_wide", "extras_noball", "extras_penalty"]
    return sum((F.coalesce(F.col(f"{d}.{p}"), F.lit(0)) for p in parts), F.lit(0))


def is_legal(d: str = "d") -> Column:
    """Neither a wide nor a no-ball (null extras count as 0)."""
    return (F.coalesce(F.col(f"{d}.extras_wide"), F.lit(0)) == 0) & (
        F.coalesce(F.col(f"{d}.extras_noball"), F.lit(0)) == 0
    )


# --------------------------------------------------------------------------- flatten


def flatten_matches(docs: DataFrame) -> DataFrame:
    """One match row per document (current or not), keyed by ``doc_id``."""
    return docs.select(
        "doc_id",
        match_key_col().alias("match_key"),
        F.coalesce(F.nullif(F.trim("format"), F.lit("")), F.lit("Unknown")).alias("format"),
        iso_date("start_date").alias("start_date"),
        iso_date("end_date").alias("end_date"),
        F.trim("venue.name").alias("venue_name"),
        "series_name",
        F.col("result.result_type").alias("result_type"),
        F.col("result.winner.name").alias("winner"),
        F.col("toss.winner.name").alias("toss_winner"),
        F.col("toss.decision").alias("toss_decision"),
        "day_night",
        "dl_method",
        "follow_on",
        F.try_element_at("teams", F.lit(1)).getField("name").alias("team_1"),
        F.try_element_at("teams", F.lit(2)).getField("name").alias("team_2"),
    )


def match_teams(docs: DataFrame) -> DataFrame:
    """The first two teams of each document as match-team rows (documents carry no home flag)."""
    return (
        docs.select(
            "doc_id",
            match_key_col().alias("match_key"),
            F.posexplode(F.slice("teams", 1, 2)).alias("position", "team"),
        )
        .select(
            "doc_id",
            "match_key",
            (F.col("position") + 1).alias("position"),
            F.col("team.name").alias("team_name"),
            F.lit(False).alias("is_home"),
        )
    )


def source_keys(docs: DataFrame) -> DataFrame:
    """One source-key registration per document that carries a source match key."""
    return docs.where(F.col("source_match_key").isNotNull()).select(
        F.lit("match").alias("entity_type"),
        F.lit("doc").alias("source"),
        F.col("source_match_key").alias("source_key"),
        F.col("doc_id").alias("id"),
    )


def flatten_innings(docs: DataFrame) -> DataFrame:
    inn = innings(docs.select("doc_id", match_key_col().alias("match_key"), "innings"))
    return inn.select(
        "doc_id",
        F.col("innings_pos").cast("int").alias("innings_pos"),
        F.col("inn.innings_no").alias("innings_no"),
        F.col("inn.batting_team.name").alias("batting_team"),
        F.col("inn.bowling_team.name").alias("bowling_team"),
        F.col("inn.runs").alias("runs"),
        F.col("inn.wickets").alias("wickets"),
        F.col("inn.overs").alias("overs"),
        overs_to_balls(F.col("inn.overs")).alias("legal_balls"),
        F.col("inn.declared").alias("declared"),
        F.coalesce(F.size("inn.batting"), F.lit(0)).alias("n_batting"),
        F.coalesce(F.size("inn.bowling"), F.lit(0)).alias("n_bowling"),
    ).withColumn("n_batting", F.greatest("n_batting", F.lit(0))).withColumn(
        "n_bowling", F.greatest("n_bowling", F.lit(0))
    )


def flatten_cards(docs: DataFrame) -> dict[str, DataFrame]:
    """Batting, bowling and fielding card rows of every innings, keyed by document and innings."""
    inn = innings(docs.select("doc_id", match_key_col().alias("match_key"), "innings"))
    bat = batting_cards(inn).select(
        "doc_id", "innings_pos", "innings_no", "card_pos",
        F.col("card.player.name").alias("player"), "card.position", "card.runs", "card.balls",
        "card.minutes", "card.fours", "card.sixes", "card.how_out",
        F.col("card.bowler.name").alias("bowler"), F.col("card.fielder.name").alias("fielder"),
    )
    bowl = bowling_cards(inn).select(
        "doc_id", "innings_pos", "innings_no", "card_pos",
        F.col("card.player.name").alias("player"), "card.overs", "card.econ", "card.maidens",
        "card.runs", "card.wickets", "card.wides", "card.no_balls",
    )
    field = fielding_cards(inn).select(
        "doc_id", "innings_pos", "innings_no", "card_pos",
        F.col("card.player.name").alias("player"), "card.catches", "card.stumpings", "card.runouts",
    )
    return {"batting_innings": bat, "bowling_innings": bowl, "fielding_innings": field}


def flatten_deliveries(docs: DataFrame) -> DataFrame:
    inn = innings(docs.select("doc_id", match_key_col().alias("match_key"), "innings"))
    return deliveries(inn).select(
        "doc_id",
        F.col("innings_pos").cast("int").alias("innings_pos"),
        F.col("delivery_pos").cast("int").alias("delivery_pos"),
        "innings_no",
        F.col("d.over_no").alias("over_no"),
        F.col("d.ball_no").alias("ball_no"),
        F.col("d.striker.name").alias("striker"),
        F.col("d.non_striker.name").alias("non_striker"),
        F.col("d.bowler.name").alias("bowler"),
        F.col("d.dismissal_player.name").alias("dismissal_player"),
        F.col("d.runs_off_bat").alias("runs_off_bat"),
        F.col("d.extras_bye").alias("extras_bye"),
        F.col("d.extras_legbye").alias("extras_legbye"),
        F.col("d.extras_wide").alias("extras_wide"),
        F.col("d.extras_noball").alias("extras_noball"),
        F.col("d.extras_penalty").alias("extras_penalty"),
        F.col("d.wicket_type").alias("wicket_type"),
    )


# --------------------------------------------------------------------------- dimensions


# Where the cards and deliveries of an innings name players.
PLAYER_REFERENCES = (
    "batting.player", "batting.bowler", "batting.fielder", "bowling.player", "fielding.player",
    "deliveries.striker", "deliveries.non_striker", "deliveries.bowler", "deliveries.dismissal_player",
)


def player_names(docs: DataFrame) -> DataFrame:
    """The spellings of players in every innings, as (doc_id, name) rows.

    Every ball names its players again, so the names of an innings are gathered from its
    arrays and made distinct there, before they become rows.  The outer explode keeps Spark
    from gathering them again to filter empty innings beforehand.
    """
    inn = docs.select("doc_id", F.explode("innings").alias("inn"))
    lists = F.array_compact(F.array(*[F.col(f"inn.{place}.name") for place in PLAYER_REFERENCES]))
    named = inn.select("doc_id", F.posexplode_outer(F.array_distinct(F.flatten(lists))).alias("at", "name"))
    return named.where("at is not null").select("doc_id", "name")


def player_spellings() -> Column:
    """The distinct spellings of players in a whole document, as an array."""

    def named(inn: Column) -> Column:
        lists = [reduce(lambda c, field: c[field], [*place.split("."), "name"], inn) for place in PLAYER_REFERENCES]
        return F.flatten(F.array_compact(F.array(*lists)))

    return F.array_compact(F.array_distinct(F.flatten(F.array_compact(F.transform("innings", named)))))


def repeats_deliveries() -> Column:
    """Whether two deliveries of a document may have the same innings, over and ball number."""

    def keys(inn: Column) -> Column:
        return F.transform(inn["deliveries"], lambda d: F.xxhash64(inn["innings_no"], d["over_no"], d["ball_no"]))

    found = F.flatten(F.array_compact(F.transform("innings", keys)))
    return F.coalesce(F.size(found) > F.size(F.array_distinct(found)), F.lit(False))


def team_names(docs: DataFrame) -> DataFrame:
    """Every team reference: teams, innings batting and bowling teams, toss and result winners."""
    listed = docs.select("doc_id", F.explode("teams").alias("t")).select("doc_id", F.col("t.name").alias("name"))
    inn = docs.select("doc_id", F.explode("innings").alias("inn")).select(
        "doc_id", F.explode(F.array("inn.batting_team.name", "inn.bowling_team.name")).alias("name")
    )
    winners = docs.select(
        "doc_id", F.explode(F.array("toss.winner.name", "result.winner.name")).alias("name")
    )
    return listed.unionByName(inn).unionByName(winners)


def derive_dimensions(docs: DataFrame) -> DataFrame:
    """Distinct venues, teams, series, seasons and players mentioned by any document.

    Names are folded, so case, accents and spacing never split one entity.  Seasons
    are the first four characters of the start date, with the span of dates seen.
    """
    null_date = F.lit(None).cast("date")
    venues = docs.select(F.lit("venue").alias("kind"), fold("venue.name").alias("name_key"))
    series = docs.select(F.lit("series").alias("kind"), fold("series_name").alias("name_key"))
    # Only distinct spellings are folded.
    teams = team_names(docs).select("name").distinct().select(F.lit("team").alias("kind"), fold("name").alias("name_key"))
    players = player_names(docs).select("name").distinct().select(F.lit("player").alias("kind"), fold("name").alias("name_key"))
    named = (
        venues.unionByName(series)
        .unionByName(teams)
        .unionByName(players)
        .where(F.col("name_key").isNotNull())
        .distinct()
        .select("kind", "name_key", null_date.alias("first_date"), null_date.alias("last_date"))
    )
    seasons = (
        docs.select(
            F.substring("start_date", 1, 4).alias("name_key"),
            iso_date("start_date").alias("sd"),
            iso_date("end_date").alias("ed"),
        )
        .where(F.col("name_key").isNotNull())
        .groupBy("name_key")
        .agg(F.min("sd").alias("first_date"), F.max("ed").alias("max_end"), F.max("sd").alias("max_start"))
        .select(
            F.lit("season").alias("kind"),
            "name_key",
            "first_date",
            F.coalesce("max_end", "max_start").alias("last_date"),
        )
    )
    return named.unionByName(seasons)
