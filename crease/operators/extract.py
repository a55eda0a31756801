"""Extraction jobs over landed web pages.

Each job selects the pages it needs with plain column filters (status, URL shape)
before any Python runs, so only id, URL and body of matching pages cross into the
Arrow-batched UDFs of :mod:`crease.functions.html`.  The UDFs return arrays of
structs (empty for a page without the wanted element), which are exploded back
into rows; a malformed page yields no rows and never stops the batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from crease.functions import html as H

# Nations with Test status, as the team pages mark them.
TEST_NATIONS = (
    "Australia", "England", "India", "Pakistan", "South Africa", "West Indies",
    "New Zealand", "Sri Lanka", "Bangladesh", "Zimbabwe", "Afghanistan", "Ireland",
)


def content_winners(pages: DataFrame, order_cols: tuple[str, str] = ("fetched_at", "fetch_id")) -> DataFrame:
    """(sha256, fetch_id) of the first copy of each distinct body: earliest fetch, then smaller id.

    Only the hash and two scalar columns are shuffled, and ``min_by`` combines on the
    map side, so a body copied many times still costs one row per task.
    """
    hashed = pages.where(F.col("body").isNotNull()).select(
        F.sha2("body", 256).alias("sha256"), *order_cols
    )
    return hashed.groupBy("sha256").agg(F.min_by("fetch_id", F.struct(*order_cols)).alias("fetch_id"))


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body, one per distinct body (its first copy)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    winners = content_winners(ok).select("fetch_id")
    return ok.join(winners, "fetch_id", "left_semi")


LINK = T.StructType([T.StructField("kind", T.StringType()), T.StructField("href", T.StringType()),
                     T.StructField("text", T.StringType())])


@pandas_udf(T.ArrayType(LINK))
def _links_udf(body: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "href": h, "text": t} for k, h, t in H.links(b)] for b in body])


def extract_links(pages: DataFrame) -> DataFrame:
    """Team, player and match links on landed pages, one per (page, kind, href)."""
    p = ok_pages(pages).select("fetch_id", "body")
    return p.select("fetch_id", F.explode(_links_udf("body")).alias("l")).select(
        "fetch_id", "l.kind", "l.href", "l.text"
    )


@pandas_udf(T.ArrayType(T.StringType()))
def _hrefs_udf(body: pd.Series) -> pd.Series:
    return pd.Series([H.hrefs(b) for b in body])


def page_hrefs(pages: DataFrame) -> DataFrame:
    """Every distinct href per landed page, as (fetch_id, href)."""
    p = ok_pages(pages).select("fetch_id", "body")
    return p.select("fetch_id", F.explode(_hrefs_udf("body")).alias("href"))


TEAM = T.StructType([T.StructField("name", T.StringType()), T.StructField("country", T.StringType())])


@pandas_udf(T.ArrayType(TEAM))
def _team_udf(body: pd.Series) -> pd.Series:
    out = []
    for b in body:
        r = H.team_page(b)
        out.append([r] if r is not None else [])
    return pd.Series(out)


def _segment_after(marker: str):
    return F.regexp_extract("url", f"{marker}([^/?#]+)", 1)


def extract_team_pages(pages: DataFrame) -> DataFrame:
    """Team records from landed team pages: name, short name from the URL slug, country, Test status."""
    p = ok_pages(pages).where(F.col("url").contains("/cricket/team/")).select("fetch_id", "url", "body")
    rows = p.select("fetch_id", "url", F.explode(_team_udf("body")).alias("t"))
    key = _segment_after("/team/")
    return rows.select(
        "fetch_id",
        key.alias("team_key"),
        F.col("t.name").alias("name"),
        F.upper(key).alias("short_name"),
        F.col("t.country").alias("country"),
        F.col("t.name").isin(*TEST_NATIONS).alias("is_test_playing"),
    )


PLAYER = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("full_name", T.StringType()),
    T.StructField("born_date", T.DateType()), T.StructField("birth_place", T.StringType()),
    T.StructField("nationality", T.StringType()), T.StructField("batting_style", T.StringType()),
    T.StructField("role", T.StringType()), T.StructField("bowling_style", T.StringType()),
])


@pandas_udf(T.ArrayType(PLAYER))
def _player_udf(body: pd.Series) -> pd.Series:
    out = []
    for b in body:
        r = H.player_page(b)
        out.append([r] if r is not None else [])
    return pd.Series(out)


def extract_player_pages(pages: DataFrame) -> DataFrame:
    """Player records from landed player pages."""
    p = ok_pages(pages).where(F.col("url").contains("/cricket/player/")).select("fetch_id", "url", "body")
    rows = p.select("fetch_id", "url", F.explode(_player_udf("body")).alias("p"))
    return rows.select(
        "fetch_id", _segment_after("/player/").alias("player_key"),
        "p.name", "p.full_name", "p.born_date", "p.birth_place", "p.nationality", "p.batting_style", "p.role", "p.bowling_style",
    )


MATCH = T.StructType([
    T.StructField("match_type", T.StringType()), T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()), T.StructField("match_date", T.DateType()),
    T.StructField("venue_name", T.StringType()), T.StructField("venue_city", T.StringType()),
    T.StructField("series", T.StringType()),
])


@pandas_udf(T.ArrayType(MATCH))
def _match_udf(body: pd.Series) -> pd.Series:
    out = []
    for b in body:
        r = H.match_page(b)
        out.append([r] if r is not None else [])
    return pd.Series(out)


def extract_match_pages(pages: DataFrame) -> DataFrame:
    """Match records from landed match pages; the status of a listed match is always completed."""
    p = ok_pages(pages).where(F.col("url").contains("/match/")).select("fetch_id", "url", "body")
    rows = p.select("fetch_id", "url", F.explode(_match_udf("body")).alias("m"))
    return rows.select(
        "fetch_id", _segment_after("/match/").alias("match_key"),
        "m.match_type", "m.home_team", "m.away_team", "m.match_date", "m.venue_name", "m.venue_city",
        F.col("m.series").alias("series"), F.lit("completed").alias("status"),
    )


BALL = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("over_number", T.IntegerType()),
    T.StructField("ball_number", T.IntegerType()), T.StructField("runs_scored", T.IntegerType()),
    T.StructField("is_wicket", T.BooleanType()), T.StructField("wicket_type", T.StringType()),
    T.StructField("is_wide", T.BooleanType()), T.StructField("is_no_ball", T.BooleanType()),
    T.StructField("commentary", T.StringType()),
])


@pandas_udf(T.ArrayType(BALL))
def _balls_udf(body: pd.Series) -> pd.Series:
    return pd.Series([H.ball_commentary(b) for b in body])


def extract_ball_commentary(pages: DataFrame) -> DataFrame:
    """One record per ball element of landed match pages with a usable over and ball number."""
    p = ok_pages(pages).where(F.col("url").contains("/match/")).select("fetch_id", "body")
    return p.select("fetch_id", F.explode(_balls_udf("body")).alias("b")).select("fetch_id", "b.*")


@pandas_udf(T.StringType())
def _scorecard_udf(body: pd.Series, url: pd.Series) -> pd.Series:
    import json

    out = []
    for b, u in zip(body, url):
        try:
            out.append(json.dumps(H.scorecard(b, u)))
        except Exception as exc:  # a page that breaks the parser becomes a warning, not a failure
            out.append(json.dumps({"innings": [], "teams": [], "aliases": [], "warnings": [f"parse error: {exc}"]}))
    return pd.Series(out)


def scorecard_pages(pages: DataFrame) -> DataFrame:
    """Landed status-200 pages whose URL is a scorecard (any case)."""
    return ok_pages(pages).where(F.lower("url").contains("/scorecards/"))


def extract_scorecards(pages: DataFrame) -> DataFrame:
    """One match document per scorecard page, in the document schema, plus ``warnings``.

    Fields a scorecard does not carry (format, dates, series, result, officials,
    deliveries) are NULL or empty; they arrive only through JSON documents.
    """
    from crease.sources.schemas import SCORECARD_DDL

    p = scorecard_pages(pages).select("fetch_id", "url", "fetched_at", "body")
    parsed = p.select("fetch_id", "url", "fetched_at", F.from_json(_scorecard_udf("body", "url"), SCORECARD_DDL).alias("s"))
    none = F.lit(None)
    return parsed.select(
        F.col("fetch_id").alias("doc_id"),
        "fetched_at",
        F.col("s.source_match_key").alias("source_match_key"),
        none.cast("string").alias("format"),
        none.cast("string").alias("series_name"),
        none.cast("string").alias("series_key"),
        none.cast("string").alias("start_date"),
        none.cast("string").alias("end_date"),
        F.coalesce("s.day_night", F.lit(False)).alias("day_night"),
        F.lit(False).alias("follow_on"),
        F.coalesce("s.dl_method", F.lit(False)).alias("dl_method"),
        F.lit(False).alias("reserve_day"),
        F.col("s.venue").alias("venue"),
        F.coalesce("s.teams", F.array()).alias("teams"),
        F.col("s.toss").alias("toss"),
        none.cast("struct<result_type:string,winner:struct<name:string,source_key:string>>").alias("result"),
        none.cast(
            "struct<umpires:array<struct<name:string,source_key:string>>,third_umpire:struct<name:string,"
            "source_key:string>,match_referee:struct<name:string,source_key:string>>"
        ).alias("officials"),
        F.coalesce("s.aliases", F.array().cast("array<string>")).alias("aliases"),
        F.col("s.innings").alias("innings"),
        "url",
        F.coalesce("s.warnings", F.array().cast("array<string>")).alias("warnings"),
    )


def summarize_extraction(docs: DataFrame) -> DataFrame:
    """Per extracted page: id, URL, match key, team names, innings count, flags and warnings."""
    return docs.select(
        F.col("doc_id").alias("fetch_id"),
        "url",
        F.col("source_match_key").alias("match_key"),
        F.transform("teams", lambda t: t["name"]).alias("teams"),
        F.coalesce(F.size("innings"), F.lit(0)).alias("n_innings"),
        "day_night",
        "dl_method",
        "warnings",
    )
