"""One profile for each player, merged from the feed, provider responses and player pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.text import blank_to_null, fold
from crease.operators.extract import extract_player_pages
from crease.sources.api import json_text, player_elements, ymd_date

FIELDS = ("name", "date_of_birth", "debut_date", "retirement_date", "bowling_style")


def response_profiles(payloads: DataFrame) -> DataFrame:
    """Per player id the latest value of each field that any response gives.

    Each field goes by its own latest response, so one that leaves it out takes nothing
    away.  Elements without a whole number as id are left out.
    """
    e = F.col("e")
    text = lambda field: F.nullif(F.trim(json_text(e, field)), F.lit(""))
    values = {c: text(c) if c in ("name", "bowling_style") else ymd_date(json_text(e, c)) for c in FIELDS}
    version = F.struct("fetched_at", "payload_id", "pos")
    rows = player_elements(payloads, "fetched_at").select(
        json_text(e, "id").try_cast("bigint").alias("id"), version.alias("version"), *[v.alias(c) for c, v in values.items()]
    )
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("version"))).alias(c) for c in FIELDS]
    return rows.where("id is not null").groupBy("id").agg(*latest)


def merge_profiles(feed_players: DataFrame, payloads: DataFrame, pages: DataFrame) -> DataFrame:
    """``id``, name, birth, debut and retirement dates and bowling style of every player.

    Values of responses go before stored ones, and a null never replaces a value.  A
    bowling style that both lack comes from the latest player page that names one, if only
    one player has the name of the page.
    """
    stored = feed_players.select("id", *[(blank_to_null(c) if c in ("name", "bowling_style") else F.col(c)).alias(f"stored_{c}") for c in FIELDS])
    both = response_profiles(payloads).join(stored, "id", "full")
    merged = both.select("id", *[F.coalesce(c, f"stored_{c}").alias(c) for c in FIELDS]).withColumn("name_key", fold("name"))

    sole = merged.where("name_key is not null").groupBy("name_key").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
    styles = (
        extract_player_pages(pages)
        .where("bowling_style is not null")
        .join(pages.select("fetch_id", "fetched_at"), "fetch_id")
        .groupBy(fold("name").alias("name_key"))
        .agg(F.max_by("bowling_style", F.struct("fetched_at", "fetch_id")).alias("page_style"))
    )
    styles = sole.join(styles, "name_key").select("id", "page_style")
    return merged.join(styles, "id", "left").select("id", *FIELDS[:-1], F.coalesce("bowling_style", "page_style").alias("bowling_style"))
