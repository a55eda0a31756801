"""Reconciliation of legacy records with the warehouse and the provider feed.

Candidates are reported, never merged.  Name matching uses the blocked similarity
join of :mod:`crease.functions.similarity`: names are equi-joined by the characters that
similar ones have in common, long names by pieces of them, and only the surviving pairs
are scored.  Names are compared once, however many records bear them.  Identity clusters are connected components found by iterative
min-label propagation, each iteration a join and an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.similarity import block_ratio_udf, common_texts, max_edits_between, meet_in_common, name_pieces, piece_places
from crease.operators.graph import connected_components
from crease.functions.text import fold, lower_spaces
from crease.functions.cricket import iso_date


def spread_names(rows: DataFrame, name: str) -> DataFrame:
    """The distinct names, dealt to as many tasks as a shuffle has.

    Names are short, so by their size Spark would leave them to one task, which would then
    have to take all of them apart.  Dealing them by the name itself would be merged with
    the shuffle that makes them distinct, whose tasks Spark may join.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select(name).distinct().repartition(parts, F.xxhash64(name))


def similarity_candidates(old: DataFrame, new: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of (old, new) rows whose names score at least ``threshold``, with ``ratio``.

    ``old`` has ``old_key`` and ``old_name``; ``new`` has ``new_key`` and ``new_name``;
    names are already normalised and non-empty.  Every qualifying pair shares its common
    characters or, if many edits are allowed, at least one piece of the old name, so the
    joins lose none of them; the edit distance, which Spark computes, and the exact score
    remove the rest.
    """
    old_names, new_names = spread_names(old, "old_name"), spread_names(new, "new_name")
    # The names are few, but what they are taken apart into is too much to broadcast.  They
    # meet by a hash, which is quicker to sort; the edit distance removes chance meetings.
    met = F.xxhash64("old_length", "new_length", "common").alias("met")
    left = common_texts(old_names, "old_name", "old_length", "new_length", threshold).select("old_name", met).hint("merge")
    right = common_texts(new_names, "new_name", "new_length", "old_length", threshold).select("new_name", met)
    close = left.join(right, "met").select("old_name", "new_name")
    pieces = name_pieces(old_names, "old_name", threshold).hint("merge")
    places = piece_places(new_names, "new_name", threshold).where(~meet_in_common(F.col("old_length"), F.length("new_name"), threshold))
    pairs = close.union(pieces.join(places, ["old_length", "part", "piece"]).select("old_name", "new_name"))
    # Matching blocks leave at least as many insertions and deletions as there are edits.
    allowed = max_edits_between(F.length("old_name"), F.length("new_name"), threshold)
    pairs = pairs.where(F.levenshtein("old_name", "new_name") <= allowed).distinct()
    scored = pairs.withColumn("ratio", block_ratio_udf("old_name", "new_name")).where(F.col("ratio") >= threshold)
    return scored.join(old.select("old_key", "old_name"), "old_name").join(new.select("new_key", "new_name"), "new_name").select(
        "old_key", "old_name", "new_key", "new_name", "ratio"
    )


def best_candidates(cands: DataFrame, tie_cols: list[str]) -> DataFrame:
    """Per old key, the candidate with the highest ratio, ties by ``tie_cols`` ascending."""
    order = F.struct((-F.col("ratio")).alias("neg_ratio"), *[F.col(c) for c in tie_cols])
    keep = [c for c in cands.columns if c != "old_key"]
    best = cands.groupBy("old_key").agg(F.min_by(F.struct(*keep), order).alias("b"))
    return best.select("old_key", *[F.col(f"b.{c}").alias(c) for c in keep])


def best_names(old: DataFrame, new: DataFrame, threshold: float) -> DataFrame:
    """For each distinct ``old_name`` the most similar ``new_name``, with its ``ratio`` and smallest ``new_key``.

    An equal name has the highest score there is, so only names without one are compared.
    """
    names = old.select("old_name").distinct()
    known = new.groupBy("new_name").agg(F.min(F.struct("new_key"))["new_key"].alias("new_key"))
    equal = names.join(known, F.col("old_name") == F.col("new_name")).select("old_name", "new_key", "new_name", F.lit(1.0).alias("ratio"))
    others = names.join(known, F.col("old_name") == F.col("new_name"), "left_anti").withColumn("old_key", F.col("old_name"))
    similar = best_candidates(similarity_candidates(others, known, threshold), ["new_name", "new_key"])
    return equal.unionByName(similar.drop("old_key"))


def player_mapping_candidates(legacy_players: DataFrame, feed_players: DataFrame, threshold: float = 0.9) -> DataFrame:
    """For each legacy player, the most similar feed player name, kept at ``threshold`` or above."""
    old = legacy_players.select(
        F.col("legacy_player_id").alias("old_key"), lower_spaces("full_name").alias("old_name"), "born_date"
    ).where(F.col("old_name").isNotNull())
    new = feed_players.select(F.col("id").alias("new_key"), lower_spaces("name").alias("new_name")).where(
        F.col("new_name").isNotNull()
    )
    cands = old.select("old_key", "old_name").join(best_names(old, new, threshold), "old_name")
    best = best_candidates(cands, ["new_name", "new_key"])
    return best.join(old.select("old_key", "born_date"), "old_key").select(
        F.col("old_key").alias("legacy_player_id"),
        "old_name",
        F.col("new_key").alias("feed_player_id"),
        "new_name",
        F.round("ratio", 3).alias("score"),
        "born_date",
    )


def team_mapping_candidates(legacy_teams: DataFrame, feed_teams: DataFrame, threshold: float = 0.9) -> DataFrame:
    """For each distinct legacy team name, the most similar distinct feed team name."""
    old = legacy_teams.select(lower_spaces("name").alias("old_name")).where(F.col("old_name").isNotNull()).distinct()
    new = feed_teams.select(lower_spaces("name").alias("new_name")).where(F.col("new_name").isNotNull()).distinct()
    best = best_names(old, new.withColumn("new_key", F.col("new_name")), threshold)
    return best.select("old_name", "new_name", F.round("ratio", 3).alias("score"))


def unmatched_venues(legacy_matches: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct legacy venue names (as written) whose folded form names no known venue."""
    known = docs.select(fold("venue.name").alias("k")).where(F.col("k").isNotNull()).distinct()
    staged = legacy_matches.select("venue_name").distinct().withColumn("k", fold("venue_name"))
    return staged.join(known, "k", "left_anti").select("venue_name")


def missing_matches(legacy_matches: DataFrame, docs: DataFrame) -> DataFrame:
    """Legacy matches with no warehouse match on the same date and unordered team pair."""
    t1 = fold(F.try_element_at("teams", F.lit(1)).getField("name"))
    t2 = fold(F.try_element_at("teams", F.lit(2)).getField("name"))
    wh = docs.select(
        iso_date("start_date").alias("d"), F.least(t1, t2).alias("lo"), F.greatest(t1, t2).alias("hi")
    ).where(F.col("d").isNotNull() & F.col("lo").isNotNull() & F.col("hi").isNotNull()).distinct()
    h, a = fold("home_team"), fold("away_team")
    lm = legacy_matches.select(
        "legacy_match_id", "start_date", "home_team", "away_team",
        F.col("start_date").alias("d"), F.least(h, a).alias("lo"), F.greatest(h, a).alias("hi"),
    )
    return lm.join(wh, ["d", "lo", "hi"], "left_anti").select("legacy_match_id", "start_date", "home_team", "away_team")


# --------------------------------------------------------------------------- clusters


def player_identity_clusters(
    spark: SparkSession, legacy_players: DataFrame, feed_players: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Group legacy and feed player records that reconciliation links into identity clusters.

    Links: legacy rows sharing folded name and birth date (joined through a shared
    group vertex, so a large group adds one edge per row rather than all pairs), and
    each legacy row's best feed candidate.  A record is (source rank, id), feed
    ranking before legacy, so the smallest record of a cluster names it.
    """
    def rec(rank: int, id_col: str):
        return F.struct(F.lit(rank).alias("r"), F.col(id_col).cast("long").alias("i"))

    legacy_v = legacy_players.select(rec(1, "legacy_player_id").alias("v"))
    feed_v = feed_players.select(rec(0, "id").alias("v"))
    groups = legacy_players.select(
        rec(1, "legacy_player_id").alias("src"), fold("full_name").alias("k"), "born_date"
    ).where(F.col("k").isNotNull() & F.col("born_date").isNotNull())
    # The group vertex ranks after every record, so it never names a cluster that has records.
    hub = F.struct(F.lit(2).alias("r"), F.xxhash64("k", "born_date").alias("i"))
    group_edges = groups.select("src", hub.alias("dst"))
    best = player_mapping_candidates(legacy_players, feed_players, threshold)
    match_edges = best.select(rec(1, "legacy_player_id").alias("src"), rec(0, "feed_player_id").alias("dst"))
    vertices = legacy_v.unionByName(feed_v).distinct()
    edges = group_edges.unionByName(match_edges).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    linked = connected_components(edges).select(F.col("node").alias("v"), F.col("component").alias("label"))
    labels = vertices.join(linked, "v", "left").select("v", F.coalesce("label", "v").alias("label"))
    return labels.select(
        F.when(F.col("v.r") == 0, "feed").otherwise("legacy").alias("source"),
        F.col("v.i").alias("record_id"),
        F.concat(
            F.when(F.col("label.r") == 0, "feed").otherwise("legacy"), F.lit(":"), F.col("label.i").cast("string")
        ).alias("cluster_id"),
    )
