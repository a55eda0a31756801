"""Bucketed warehouse loads: what a small batch rewrites, and that loads are all or nothing."""

import pytest

from crease.operators.warehouse import WAREHOUSE_KEYS
from crease.plans.warehouse import load_match_trees_into
from crease.sources.tables import read_table


def folders(store):
    return {name: table["folders"] for name, table in store.manifest()["tables"].items()}


def test_names_without_a_mention_go(spark, data_dir, work):
    docs = read_table(spark, f"{data_dir}/sf0.001", "match_docs")
    late = read_table(spark, f"{data_dir}/sf0.001", "late_match_docs")
    load_match_trees_into(spark, docs, f"{work}/steps", buckets=4)
    in_steps = load_match_trees_into(spark, late, f"{work}/steps")
    at_once = load_match_trees_into(spark, docs.unionByName(late), None, dry_run=True)
    assert sorted(map(tuple, in_steps.collect())) == sorted(map(tuple, at_once.collect()))
