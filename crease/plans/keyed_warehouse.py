"""A warehouse whose facts refer to dimensions by ids that never change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.dimension_ids import (
    DIMENSION_TABLES,
    MEMBER,
    facts_with_ids,
    mentioned_members,
    number_members,
    same_member,
)
from crease.operators.warehouse import newer_documents, replace_matches
from crease.plans.warehouse import gathered_documents
from crease.session import new_work_dir
from crease.sources.buckets import BUCKETS, BucketStore
from crease.sources.sinks import read_back, write_table
from crease.sources.tables import read_table

MEMBER_SCHEMA = "dimension string, name string, parent string, id long"


def dimension_members(store: BucketStore) -> DataFrame:
    """All members of the six dimensions: ``dimension``, ``name``, ``parent`` and ``id``."""
    tables = {dimension: store.read(table) for dimension, table in DIMENSION_TABLES.items()}
    known = [t.select(F.lit(d).alias("dimension"), "name", "parent", "id") for d, t in tables.items() if t is not None]
    return reduce(DataFrame.union, known, store.spark.createDataFrame([], MEMBER_SCHEMA))


def load_keyed_matches(spark: SparkSession, docs: DataFrame, warehouse: str, buckets: int = BUCKETS) -> None:
    """Load match documents: new members get ids, facts hold ids in place of names.

    Only matches with a newer document than the stored one are loaded, and only the
    buckets that they and new members belong to are written, all tables in one step.
    Loading the same or older documents again therefore changes nothing.  Members stay
    when no match names them any more, so that an id once given out keeps its meaning.
    ``match_members`` lists which matches name which member.
    """
    store = BucketStore(spark, warehouse, buckets)
    cur = gathered_documents(spark, docs)
    keys = newer_documents(cur, store.read("matches")).checkpoint()
    touched = store.touched(keys, "match_key")
    if not touched and store.versions():
        return
    fresh = cur.join(keys, "match_key", "left_semi")
    mentioned = mentioned_members(fresh).checkpoint()
    known = dimension_members(store)
    named = mentioned.select(*MEMBER).distinct()
    new = number_members(named.join(known, same_member(named, known), "left_anti").checkpoint(), known).checkpoint()
    members = known.unionByName(new)

    tables = {}
    for dimension, table in DIMENSION_TABLES.items():
        added = new.where(F.col("dimension") == dimension).select("name", "parent", "id")
        places = store.touched(added, "name")
        before = store.read(table, places)
        tables[table] = added if before is None else before.unionByName(added), ("name",), places
    links = mentioned.join(members, same_member(mentioned, members)).select("match_key", mentioned["dimension"], "id")
    for table, rows in {**facts_with_ids(fresh, members), "match_members": links}.items():
        tables[table] = replace_matches(store.read(table, touched), rows, keys), ("match_key",), touched
    store.replace(tables)


def warehouse_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Load the match documents and then the late corrections; return every dimension member.

    ``first_id`` is the member's id after the first load, ``id`` the one after both, and
    ``matches`` counts the matches that name it in the end.
    """
    work = new_work_dir(spark, "keyed_warehouse")
    load_keyed_matches(spark, read_table(spark, root, "match_docs"), f"{work}/warehouse")
    write_table(dimension_members(BucketStore(spark, f"{work}/warehouse")), f"{work}/first_members")
    load_keyed_matches(spark, read_table(spark, root, "late_match_docs"), f"{work}/warehouse")

    store = BucketStore(spark, f"{work}/warehouse")
    members = dimension_members(store)
    first = read_back(spark, f"{work}/first_members").withColumnRenamed("id", "first_id")
    counts = store.read("match_members").groupBy("dimension", "id").agg(F.count("*").alias("matches"))
    return (
        members.join(first, same_member(members, first), "left")
        .select(*(members[c] for c in MEMBER), "first_id", "id")
        .join(counts, ["dimension", "id"], "left")
        .select(*MEMBER, "first_id", "id", F.coalesce("matches", F.lit(0)).alias("matches"))
    )
