"""Periodic runs against a version that tries every period.  All texts are made up."""

import hashlib
import random
import re

import numpy as np

from crease.llm.periodic_runs import collapse_runs, find_runs, summarise_runs


def every_period(words, least=6, repeats=4):
    """(start, end) -> smallest period of each maximal run."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, repeats * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def repetitive(pick, size, symbols):
    words = [pick.choice(symbols) for _ in range(pick.randrange(size))]
    for _ in range(pick.randrange(3)):
        at = pick.randrange(len(words) + 1)
        words[at:at] = words[at : at + pick.randrange(1, 7)] * pick.randrange(1, 9)
    return words


def test_runs_match_every_period():
    pick = random.Random(1)
    for k in range(1500):
        words = repetitive(pick, 50, range(1 + k % 4))
        runs = find_runs(np.array(words, np.int64))
        assert list(zip(runs.start, runs.end - runs.start, runs.period)) == every_period(words)


def test_long_runs_take_one_pass():
    runs = find_runs(np.array([1] * 200_000 + [2, 3] * 100_000))
    assert [tuple(map(int, run)) for run in zip(*runs)] == [(0, 200_000, 1), (200_000, 400_000, 2)]


def test_texts_with_nulls_repeated_ids_and_other_columns(spark):
    pick = random.Random(5)
    texts = [pick.choice([" ", "\n", " \t "]).join(repetitive(pick, 60, ["ha", "Ha", "é", "to", "x" * 60])) for _ in range(300)]
    texts += [None, "", " \n ", "ha ha ha ha ha", "\tha ha ha ha ha ha\n", "la di " * 40_000]
    rows = [(None if k % 50 == 7 else k // 2, text, k, "x") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(4)
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_period(words[:400]) if len(words) > 10_000 else every_period(words)
        if len(words) > 10_000:
            runs = [(0, len(words), 2)]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(documents).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_summary(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    documents = spark.createDataFrame([(1, "a a a a a a b " + "c d " * 4), (2, None)], "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in summarise_runs(documents).collect()}
    assert found == {
        1: (2, 7, 8, 2, 4000, digest("0,6,1\n7,8,2\n"), digest("a b c d")),
        2: (0, None, None, None, None, digest(""), digest("")),
    }
    assert summarise_runs(documents.limit(0)).count() == 0
