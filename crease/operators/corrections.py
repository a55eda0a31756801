"""What each later document of a match changed against the one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ("doc_id", "fetched_at")


def _innings_runs(innings: str) -> Column:
    total = F.aggregate(f"{innings}.runs", F.lit(0).cast("long"), lambda acc, runs: acc + F.coalesce(runs, F.lit(0)))
    return F.coalesce(total, F.lit(0).cast("long"))


def _balls(innings: str, is_new: bool) -> Column:
    """All deliveries of a document in one array, each with its innings number and side."""
    per_innings = F.transform(
        innings,
        lambda i: F.transform(
            i["deliveries"], lambda d: F.struct(F.lit(is_new).alias("is_new"), i["innings_no"].alias("innings_no"), d.alias("d"))
        ),
    )
    return F.flatten(F.array_compact(per_innings))


def match_corrections(docs: DataFrame) -> DataFrame:
    """One row per document of a match but the first, compared with the document before it.

    ``docs`` holds all documents; those without a source key belong to no other.  Values
    compare exactly, nulls being equal.  Deliveries are told apart by innings, over and
    ball; one that occurs repeatedly counts once.  They are compared as rows, so no task
    holds more than one document pair at a time.
    """
    compared = sorted(set(docs.columns) - {*VERSION_COLUMNS, "source_match_key"})
    by_time = Window.partitionBy("source_match_key").orderBy("fetched_at", "doc_id")
    versions = docs.where(F.col("source_match_key").isNotNull()).select(
        "source_match_key", "doc_id", *compared,
        F.row_number().over(by_time).alias("version"),
        F.lag(F.struct("doc_id", *compared)).over(by_time).alias("old"),
    ).where(F.col("version") > 1)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared]))
    pairs = versions.select(
        "source_match_key", "version", "doc_id", F.col("old.doc_id").alias("previous_doc_id"),
        changed.alias("changed_fields"), (_innings_runs("innings") - _innings_runs("old.innings")).alias("runs_change"),
        _balls("innings", True).alias("new_balls"), _balls("old.innings", False).alias("old_balls"),
    )
    both = F.when(F.col("new_balls").isNull(), F.col("old_balls")).when(
        F.col("old_balls").isNull(), F.col("new_balls")
    ).otherwise(F.concat("new_balls", "old_balls"))
    keys = ["source_match_key", "version", "doc_id", "previous_doc_id", "changed_fields", "runs_change"]
    balls = pairs.select(*keys, F.explode_outer(both).alias("ball"))

    def side(is_new: bool) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("ball.is_new") == is_new, F.struct("ball.d"))))

    per_ball = balls.groupBy(*keys, "ball.innings_no", "ball.d.over_no", "ball.d.ball_no").agg(
        side(True).alias("new"), side(False).alias("old")
    )
    is_new, is_old = F.size("new") > 0, F.size("old") > 0
    return per_ball.groupBy(*keys).agg(
        F.count_if(is_new & ~is_old).alias("added"),
        F.count_if(is_old & ~is_new).alias("removed"),
        F.count_if(is_new & is_old & (F.col("new") != F.col("old"))).alias("changed"),
    ).drop("version")
