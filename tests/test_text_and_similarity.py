"""Name folding, the phonetic key and blocked similarity matching."""

import random

from pyspark.sql import functions as F

from crease.functions.similarity import block_ratio, common_texts, name_pieces, piece_places
from crease.functions.text import fold, fold_text, sound_key
from crease.operators.reconcile import player_mapping_candidates, similarity_candidates, spread_names


def test_fold_matches_python_reference(spark):
    # Made-up names with accents, ligatures, odd spaces and empty values.
    names = ["José  Arden ", "jose arden", "ÁLVARO\tÑúñez", "ﬁfi Ĳssel", "Zoë Ölund", "  ", "", None,
             "Café Rös", "L'Ensa Dárvor", "Ǆemal"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(fold("name")).collect()]
    assert got == [fold_text(n) for n in names]
    assert got[0] == got[1] == "jose arden"


def test_folded_names_keep_plans_small(spark):
    names = spark.range(1).select(*[F.lit(f"Zoë {k}").alias(f"n{k}") for k in range(10)])
    folded = names.select(*[fold(c).alias(c) for c in names.columns]).where("n0 is not null")
    # The driver keeps the text of every plan, several times for each query.
    assert len(folded._jdf.queryExecution().toString()) < 50_000
    assert folded.first()["n3"] == "zoe 3"


def test_sound_key_is_not_truncated(spark):
    df = spark.createDataFrame([("australia",), ("austria",), ("northland",), ("north coast",), ("tymczak",)], "n string")
    keys = [r[0] for r in df.select(sound_key("n")).collect()]
    assert keys[0] != keys[1]
    assert keys[0].startswith("A236")
    assert all(len(k) >= 4 for k in keys)


def test_block_ratio_hand_cases():
    assert round(block_ratio("arun mehta", "arun mehtaa"), 3) == 0.952
    assert round(block_ratio("arun mehta", "arun mehra"), 3) == 0.9
    assert round(block_ratio("arun mehta", "a mehta"), 3) == 0.824
    # The ratio is asymmetric.
    assert block_ratio("tide", "diet") == 0.25 and block_ratio("diet", "tide") == 0.5


def _edits(rng, s):
    s = list(s)
    for _ in range(rng.randint(0, 3)):
        op = rng.choice("ids")
        i = rng.randrange(len(s) + 1)
        if op == "i":
            s.insert(i, rng.choice("abcde "))
        elif s and i < len(s):
            if op == "d":
                del s[i]
            else:
                s[i] = rng.choice("abcde")
    return "".join(s) or "x"


def test_blocked_join_equals_all_pairs(spark):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(3, 22))).strip() or "a" for _ in range(60)]
    old = [(i, b) for i, b in enumerate(base)]
    new = [(100 + i, _edits(rng, rng.choice(base))) for i in range(120)]
    t = 0.9
    brute = {(a, b) for a, x in old for b, y in new if block_ratio(x, y) >= t}
    o = spark.createDataFrame(old, "old_key long, old_name string")
    n = spark.createDataFrame(new, "new_key long, new_name string")
    got = {(r.old_key, r.new_key) for r in similarity_candidates(o, n, t).collect()}
    assert got == brute and brute


def test_names_of_many_records_are_compared_once(spark):
    # Made-up players: 2,000 records on each side bear one of two names.
    old = spark.range(2000).selectExpr("id as legacy_player_id", "if(id % 2 = 0, 'Arun Mehta', 'Bela Ordan') as full_name", "date'1990-01-01' as born_date")
    new = spark.range(2000).selectExpr("id + 7 as id", "if(id % 2 = 0, 'Arun Mehtaa', 'Bela Ordan') as name")
    found = player_mapping_candidates(old, new)
    assert {tuple(r) for r in found.groupBy("new_name", "feed_player_id", "score").count().collect()} == {
        ("arun mehtaa", 7, 0.952, 1000), ("bela ordan", 8, 1.0, 1000)
    }
    pairs = spark.createDataFrame([("arun mehta",)], "name string")
    # A piece matches only where it can have moved to.
    far = spark.createDataFrame([("mehta arun",)], "name string")
    keys = ["old_length", "part", "piece"]
    assert name_pieces(pairs, "name", 0.9).join(piece_places(far, "name", 0.9), keys).isEmpty()
    assert not name_pieces(pairs, "name", 0.9).join(piece_places(pairs, "name", 0.9), keys).isEmpty()


def test_names_that_share_a_part_do_not_meet(spark):
    # Made-up players: all have one given name, two have almost the same surname.
    surnames = ["gaquaten", "gaquatan", "halrodar", "lomarvis", "nisvorel"]
    names = spark.createDataFrame([(f"jowyn {s}",) for s in surnames], "name string")
    left = common_texts(names.withColumnRenamed("name", "one"), "one", "n", "m", 0.9)
    right = common_texts(names.withColumnRenamed("name", "two"), "two", "m", "n", 0.9)
    met = left.join(right, ["n", "m", "common"]).where("one < two").select("one", "two").distinct()
    assert [tuple(r) for r in met.collect()] == [("jowyn gaquatan", "jowyn gaquaten")]


def test_names_are_taken_apart_by_many_tasks(spark):
    names = spark.range(0, 4000, 1, 1).select(F.concat(F.lit("name "), F.col("id") % 2000).alias("name"))
    spread = spread_names(names.groupBy("name").count(), "name")
    assert spread.count() == 2000
    assert spread.select(F.spark_partition_id()).distinct().count() >= 4
