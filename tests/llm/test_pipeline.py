"""Stages of the corpus pipeline on documents with odd ids, made up for the tests."""

import random

import pytest

import corpus_pipeline as P


@pytest.fixture(scope="module")
def schema(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").schema


@pytest.fixture(scope="module")
def documents(spark, schema):
    """Builds documents of (doc_id, text, language) rows."""

    def build(rows):
        full = [dict.fromkeys(schema.names) | {"doc_id": i, "text": text, "lang": lang} for i, text, lang in rows]
        return spark.createDataFrame(full, schema)

    return build


def kept(frame, schema):
    assert frame.columns == schema.names
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_copies_go_whatever_their_ids(spark, documents, schema):
    rows = [(1, "Same text", "en"), (1, "same text", "en"), (None, "SAME TEXT", "en"), (1, "another", "en"), (None, None, None), (None, "", None), (2, "x y", "en"), (2, "x y", "en")]
    found = kept(P.drop_exact_copies(spark, documents(rows), ""), schema)
    assert len(found) == 4 and [i for i, text in found if (text or "").lower() == "same text"] == [1]
    assert {(text or "").lower() for _, text in found} == {"same text", "another", "", "x y"}


def test_one_similar_document_stays(spark, documents, schema, vocabulary):
    words = random.Random(2).sample(sorted(set(vocabulary)), 120)
    near = [" ".join([*words[:60], last]) for last in words[60:64]]
    rows = [(None, near[0], "en"), (7, near[1], "en"), (3, near[2], "en"), (3, near[3], "en"), (3, " ".join(words[64:]), "en"), (None, None, None), (None, " ", None)]
    found = kept(P.drop_similar(spark, documents(rows), ""), schema)
    assert len(found) == 4 and [i for i, text in found if text in near] == [3]


def test_leaks_and_foreign_texts_go_alone(spark, documents, schema, data_dir):
    root = f"{data_dir}/sf0.01"
    item = spark.read.parquet(f"{root}/benchmark.parquet").orderBy("item_id").first().text
    # The clean row shares its id with the leaking one, and a null id can leak as well.
    rows = [(5, f"before it {item} after it", "en"), (5, "a clean text of its own", "en"), (None, item, "en"), (None, None, None)]
    assert kept(P.drop_leaks(spark, documents(rows), root), schema) == [(5, "a clean text of its own"), (None, None)]

    docs = spark.read.parquet(f"{root}/documents.parquet").limit(400)
    foreign = documents([(None, "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία " * 3, None), (None, None, "en")])
    found = P.keep_known_languages(spark, docs.union(foreign), root)
    assert found.count() == 401 and found.filter("text like 'Ξ%'").isEmpty()
    assert P.keep_known_languages(spark, foreign.filter("text is not null"), root).count() == 1


def test_empty_tables_pass_all_stages(spark, documents, data_dir):
    docs = documents([(1, "x", "en")]).limit(0)
    for name, stage in P.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.01").count() == 0, name
