"""Repeated strings against a version that counts all strings.  All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from crease.llm import repeated_strings


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        yield len(d), [tuple(e) for e in edges.reshape(-1, 2).tolist()], bytes(np.frombuffer(d, np.uint8)[~gone])


def family(pick, count):
    """Copies, edited copies and texts that share parts."""
    base = ["".join(pick.choices("abcdé ", k=pick.randrange(300))) for _ in range(12)]
    for _ in range(count):
        text = "".join(pick.choice(base)[pick.randrange(40) :] for _ in range(pick.randrange(1, 4)))
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(text) + 1)
            text = text[:at] + pick.choice(["", "x", "yz", "a" * 70, "ab" * 30]) + text[at + pick.randrange(3) :]
        yield text


@pytest.mark.parametrize("length, group", [(40, 256), (40, 2), (13, 5), (64, 256)])
def test_matches_counting_all_strings(spark, monkeypatch, length, group):
    monkeypatch.setattr(repeated_strings, "GROUP_PIECES", group)
    texts = [*family(random.Random(length), 150), None, "", "short", "a" * 3000, "same text " * 9, "same text " * 9]
    rows = [(None if k % 40 == 3 else k // 2, text, k, "x") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int, name string").repartition(4)
    found = repeated_strings.remove_repeated_strings(documents, length).collect()
    found = Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in found)
    assert found == Counter((row[0], n, tuple(spans), kept) for row, (n, spans, kept) in zip(rows, expected(texts, length)))


def test_long_texts_in_portions(spark, monkeypatch):
    pick = random.Random(1)
    shared = "".join(pick.choices("abcdefgh ", k=5000))
    texts = [shared + "".join(pick.choices("abcdefgh ", k=9000)), "".join(pick.choices("abcdefgh ", k=7000)) + shared[100:]]
    whole = expected(texts, 400)
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = sorted(repeated_strings.remove_repeated_strings(rows).collect())
    assert [(r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found] == list(whole)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    monkeypatch.setattr(repeated_strings, "PORTION", 1000)
    parts = list(repeated_strings.portions(data, np.array([0, len(data)]), 400))
    assert sum(len(body) - 399 for _, _, body, _ in parts) == len(data) - 399
    assert all((body == data[first : first + len(body)]).all() for _, first, body, _ in parts)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_strings.summarise_removals(nothing).count() == 0
