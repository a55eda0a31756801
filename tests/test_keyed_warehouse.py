"""Dimensions with lasting ids, and merged matches.  All matches are made up."""

import datetime as dt

import pytest

from crease.plans import keyed_warehouse as K
from crease.plans import merged_matches as M
from crease.sources.tables import read_table


@pytest.fixture(scope="module")
def match(spark, data_dir):
    """Builds documents of made-up matches in the schema of the stored ones."""
    schema = read_table(spark, f"{data_dir}/sf0.001", "match_docs").schema

    def build(*matches):
        rows = []
        for doc_id, fields in enumerate(matches, matches[0].get("doc_id", 1)):
            row = dict.fromkeys(schema.names) | {name: False for name in ("day_night", "dl_method", "follow_on", "reserve_day")}
            row |= {"doc_id": doc_id, "aliases": [], "teams": [], "innings": [], "fetched_at": dt.datetime(2024, 1, 1)}
            row |= fields
            row["teams"] = [{"name": name, "source_key": None} for name in row["teams"]]
            if isinstance(row["venue"], tuple):
                row["venue"] = {"name": row["venue"][0], "country": row["venue"][1], "city": None, "source_key": None}
            innings_type = schema["innings"].dataType.elementType
            row["innings"] = [
                dict.fromkeys(innings_type.names) | {"batting": [], "bowling": [], "fielding": [], "deliveries": []} | {"innings_no": k, "runs": runs, "wickets": wickets}
                for k, (runs, wickets) in enumerate(row["innings"], 1)
            ]
            rows.append(row)
        return spark.createDataFrame(rows, schema)

    return build


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ids_are_gapless_and_facts_complete(spark, data_dir, scale):
    rows = K.warehouse_dimension_keys(spark, f"{data_dir}/{scale}").collect()
    for dimension in K.DIMENSION_TABLES:
        for column in ("id", "first_id"):
            ids = sorted(r[column] for r in rows if r.dimension == dimension and r[column] is not None)
            assert ids == list(range(1, len(ids) + 1))
    assert len({tuple(r)[:3] for r in rows}) == len(rows) and all(r.first_id in (None, r.id) for r in rows)


def test_kept_matches_show_their_newest_document(spark, data_dir):
    for scale in ("odd", "sf0.01"):
        root = f"{data_dir}/{scale}"
        found = M.merge_duplicate_matches(spark, root).collect()
        docs = [read_table(spark, root, name) for name in ("match_docs", "late_match_docs")]
        keyed = M.with_match_key(docs[0].unionByName(docs[1])).select("match_key", "fetched_at", "doc_id").collect()
        groups = {r.match_key: r.kept_key for r in found}
        for r in found:
            assert r.doc_id == max((d.fetched_at, d.doc_id) for d in keyed if groups.get(d.match_key) == r.kept_key)[1]
