"""Importance resampling against a version that works on plain Python strings.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from crease.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank int, weight string"


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def expected(rows, target):
    have = Counter(b for _, text in rows for b in features(text)[1])
    want = Counter(b for text in target for b in features(text)[1])
    s, t = have.total() + 10000, want.total() + 10000
    out = []
    for doc_id, text in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score, len(words) >= 20))
    order = sorted((r for r in out if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = Counter((*r[:4], k + 1) for k, r in enumerate(order[: 25 * len(order) // 100]))
    undrawn = Counter((*r[:4], None) for r in out) - Counter((*r[:4], None) for r in order[: 25 * len(order) // 100])
    return drawn + undrawn


def corpus(vocabulary):
    pick = random.Random(2)
    lines = [" ".join(pick.choices(vocabulary, k=pick.randrange(9))) for _ in range(60)]
    texts = [pick.choice(["\n", "\n\n", " \n-"]).join(pick.choices(lines, k=pick.randrange(1, 12))) for _ in range(300)]
    odd = [None, "", "\n", "A\nb", "É\nÉ é_É 中文 x", "w" * 5000 + " tail\n" + "w" * 5000, "one line " * 9000]
    return [*enumerate([*texts, *odd]), (None, texts[0]), (None, None), (5, texts[5]), (5, texts[9])]


def test_draws_match_plain_strings(spark, vocabulary):
    rows, target = corpus(vocabulary), [*vocabulary[:50], " ".join(vocabulary[:400]), None, ""]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(5)
    found = resample(documents, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(map(tuple, found)) == expected(rows, target)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a " * 30, 1, "x")] * 4, SCHEMA)
    assert resample(nothing, some).count() == 0
    assert sorted((r.rank or 0, r.n_features) for r in resample(some, nothing).collect()) == [(0, 59), (0, 59), (0, 59), (1, 59)]
