"""Connected components and merges of whole matches, on small inputs made up for the tests."""

import datetime as dt

from crease.operators.graph import connected_components
from crease.operators.warehouse import replace_matches, upsert
from crease.sources.tables import read_table


def test_long_chains_and_hubs_end_in_one_component(spark):
    chain = [(k, k + 1) for k in range(300)]
    star = [(1000, k) for k in range(1001, 1200)]
    edges = spark.createDataFrame([*chain, *star, (5000, 5000), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(301)} | {k: 1000 for k in range(1000, 1200)}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_upsert_compares_null_keys(spark):
    stored = spark.createDataFrame([(None, 1, 10)], "k int, m int, v int")
    incoming = spark.createDataFrame([(None, 1, 20, 0), (2, None, 30, 0)], "k int, m int, v int, n int")
    rows = {tuple(r) for r in upsert(stored, incoming, ["k", "m"], ["v"], ["n"]).collect()}
    assert rows == {(None, 1, 20, "updated"), (2, None, 30, "inserted")}


def test_rows_that_a_correction_withdraws_go(spark):
    schema = "match_key string, fetched_at timestamp_ntz, doc_id long, ball int"
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    stored = spark.createDataFrame([("m", old, 1, 1), ("m", old, 1, 2)], schema)
    incoming = spark.createDataFrame([("m", new, 2, 1)], schema)
    merged = replace_matches(stored, incoming, incoming.select("match_key"))
    assert [tuple(r) for r in merged.select("match_key", "fetched_at", "doc_id", "ball").collect()] == [("m", new, 2, 1)]


def test_every_audit_check_is_described(spark, data_dir):
    from crease.plans.refresh import qa_audit

    rows = qa_audit(spark, f"{data_dir}/sf0.001").collect()
    checks = [r for r in rows if r.severity != "total"]
    assert len(checks) == 23 and all(r.description for r in rows)
    totals = {r.check_name: r.issue_count for r in rows if r.severity == "total"}
    critical = sum(r.issue_count for r in checks if r.severity == "critical")
    assert totals == {"total_issues": sum(r.issue_count for r in checks), "critical_issues": critical}
