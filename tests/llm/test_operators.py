"""Corpus operators against brute-force versions, round trips and planted cases.

All texts here are made up for the tests, deliberately damaged and odd ones included.
"""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crease.llm import (
    decontamination,
    exact_copies,
    grammar_files,
    language_id,
    ngram_join,
    personal_data,
    sentencepiece_bpe,
    sharding,
    token_counts,
)
from crease.llm.pretokens import SPLIT_PATTERN, read_ranks

ODD = [None, "", " \n\t ", "a", "it's 'S 'tis  \n\n x", "<|endoftext|>a<|endoftext|>", "naïve ¼ ² Ⅷ   　中文😀́", "x" * 70000]


def table(spark, texts, parts=3):
    """Documents with clashing extra columns, a null id and a repeated row."""
    rows = [(k, text, "de", "h", k) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, shard string, source string, n_tokens long"
    return spark.createDataFrame(rows, schema).repartition(parts, "doc_id")


@pytest.fixture(scope="module")
def mixed(vocabulary):
    pick = random.Random(3)
    base = [[pick.choice(vocabulary[:40]) for _ in range(pick.randrange(1, 60))] for _ in range(12)]
    texts = list(ODD)
    for _ in range(200):
        words = list(pick.choice(base))
        for _ in range(pick.randrange(3)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append(" ".join(words))
    return texts


def word_sets(text):
    lower = (text or "").translate(str.maketrans(exact_copies.UPPER, exact_copies.LOWER))
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_sets_match_all_pairs(spark, mixed, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 200)
    sets = [word_sets(t) for t in mixed]
    links = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)

    def smallest(start):
        seen, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    for row in ngram_join.link_similar(table(spark, mixed)).collect():
        k = row.doc_id
        assert (row.n_shingles, row.n_links, row.component_id) == (len(sets[k]), len(links[k]), smallest(k))


def test_index_rows_do_not_grow_with_the_sets(spark, vocabulary):
    words = vocabulary[:60]
    texts = [" ".join([*words, *vocabulary[60 + k : 70 + k]]) for k in range(100)]
    packed = ngram_join.shared_ngrams(table(spark, texts), 4).collect()
    assert len(packed) <= 4 * 4
    assert sum(len(row.owners) for row in packed) >= 8 * 100 * 56


@pytest.mark.parametrize("fields", [exact_copies.FIELDS, ((5, 3), (7, 3))])
def test_exact_copies_even_when_fingerprints_clash(spark, mixed, fields):
    groups = defaultdict(list)
    for k, text in enumerate(mixed):
        groups[(text or "").encode().lower()].append(k)
    for row in exact_copies.mark_copies(table(spark, mixed), fields=fields, chunk=64).collect():
        own = groups[(mixed[row.doc_id] or "").encode().lower()]
        assert (row.keep_id, row.group_size, row.kept) == (max(own), len(own), row.doc_id == max(own))


def test_token_counts_and_files_match_the_library(spark, mixed, tokenizer_dir, work):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json")) as file:
        content = file.read()
    library = Tokenizer.from_str(content)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in mixed]
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, mixed), content).collect()}
    assert counts == {k: (len((t or "").encode()), len(ids[k])) for k, t in enumerate(mixed)}

    grammar_files.write_token_files(table(spark, mixed), content, f"{work}/ids")
    start = 0
    rows = grammar_files.read_token_files(spark, f"{work}/ids").orderBy("doc_id").collect()
    for row, found in zip(rows, ids, strict=True):
        whole = np.array([*found, 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(found) + 1, zlib.crc32(whole))
        start += row.n_tokens


def test_grammar_gives_back_any_range():
    ids = np.random.default_rng(1).integers(0, 5, 3000).astype(np.uint32)
    grammar = grammar_files.compress(ids, least=2)
    assert len(grammar.symbols) < len(ids) / 2
    for a, b in np.sort(np.random.default_rng(2).integers(0, 3001, (40, 2)), axis=1):
        assert (grammar_files.decode(grammar, a, b) == ids[a:b]).all()


def test_repeated_symbols_are_spelled_out_once(monkeypatch):
    spelled, spell_out = [], grammar_files.spell_out
    monkeypatch.setattr(grammar_files, "spell_out", lambda symbols, *rest: spelled.extend(symbols.tolist()) or spell_out(symbols, *rest))
    ids = np.tile(np.arange(50, dtype=np.uint32), 400)
    grammar = grammar_files.compress(ids)
    assert (grammar_files.decode(grammar) == ids).all()
    assert 0 < len(spelled) == len(set(spelled)) < len(grammar.symbols)


def test_no_frequent_pair_is_left():
    ids = np.tile(np.random.default_rng(3).integers(0, 50_000, 700), 90).astype(np.uint32)
    grammar = grammar_files.compress(ids)
    pairs = Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist()))
    # Of a pair of equal symbols, every other one counts.
    assert all(n < grammar_files.LEAST_COUNT for (a, b), n in pairs.items() if a != b)
    assert grammar.expansions.max() >= 512 and (grammar_files.decode(grammar) == ids).all()


def test_sentencepiece_ids_match_rank_merges(spark, mixed, tokenizer_dir):
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        content = file.read()
    tokens = read_ranks(content)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = sentencepiece_bpe.encode_documents(table(spark, mixed), tokens)
    for row in sentencepiece_bpe.decode_documents(encoded, tokens).collect():
        text = mixed[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()


def test_shards_hold_every_row_once(spark, mixed):
    rows = sharding.shuffle_into_shards(table(spark, mixed), shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(mixed)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_matrix_has_exact_margins():
    matrix = sharding.draw_matrix([5, 0, 17, 2_000_000_000], [1, 11, 2_000_000_010], 4)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 2_000_000_000]
    assert matrix.sum(axis=0).tolist() == [1, 11, 2_000_000_010]
    assert (matrix >= 0).all()


@pytest.mark.parametrize("good, bad, taken", [(5, 9, 7), (40, 3, 20), (300, 700, 100), (2, 5000, 900)])
def test_large_populations_follow_the_same_law(monkeypatch, good, bad, taken):
    monkeypatch.setattr(sharding, "NUMPY_POPULATION", 0)
    rng, draws = np.random.default_rng(3), 20_000
    found = Counter(sharding.draw_one(rng, good, bad, taken) for _ in range(draws))
    for k in range(max(0, taken - bad), min(good, taken) + 1):
        share = math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken)
        assert abs(found[k] - draws * share) <= 5 * (draws * share * (1 - share)) ** 0.5 + 1
    monkeypatch.undo()
    assert abs(sharding.draw_one(rng, 10**12, 15 * 10**12, 16 * 10**6) - 10**6) < 6000


def test_personal_data_by_form_and_by_context(spark):
    texts = ["mail a.b@c-d.ef, ip 1.2.3.4 999.1.1.1", "+1 (234) 555-1234 or 4539 5787 6362 1486", None, "x@y.zz " * 3000]
    texts += [f"my member number {name}" for name in ("a1@b.cc", "a2@b.cc", "a3@b.cc", "a4@b.cc", "a5@b.cc", "q7@b,cc")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [tuple(s) for s in found[0].email] == [(5, 15)] and [tuple(s) for s in found[0].ip] == [(20, 27)]
    assert [tuple(s) for s in found[1].phone] == [(0, 17)]
    assert len(found[2].email) == 0 and len(found[3].email) == 3000
    assert all(not r.context for k, r in found.items() if k < 9)


def test_identifiers_of_new_forms_are_learned(spark):
    # Names and numbers are made up for this test.
    texts = [f"{who} has member number a{k}@b.cc" for k, who in enumerate(("she", "he", "it", "who", "one", "Ann", "Bob", "Cy"))]
    texts += [f"ticket {k} of 9 c{k}@b.cc" for k in range(8)]
    texts += ["our member number AB-123456 is new", "your number 77/x", "ticket 3 of 9 Z:55", "there were 40 of them"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    learned = {k: [texts[k][s.start : s.end] for s in r.context] for k, r in found.items() if r.context}
    assert learned == {16: ["AB-123456"], 17: ["77/x"], 18: ["Z:55"]}


def test_leaks_exact_and_edited(spark, vocabulary):
    pick = random.Random(5)
    items = [[pick.choice(vocabulary) for _ in range(40)] for _ in range(20)]
    around = lambda: [pick.choice(vocabulary) for _ in range(60)]
    texts = [" ".join([*around(), *item, *around()]) for item in items]
    edited = [[w for w in item if pick.random() > 0.04] for item in items]
    edited = [[w if pick.random() > 0.08 else "changed" for w in item] for item in edited]
    texts += [" ".join([*around(), *item, *around()]) for item in edited]
    texts += [" ".join(around() + around()) for _ in range(40)] + [None, ""]
    bench = spark.createDataFrame([*((k, " ".join(i)) for k, i in enumerate(items)), (90, None), (91, "of")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), bench).collect()}
    assert found == {(k, k % 20) for k in range(40)}


def test_leaks_of_one_edited_copy_in_many_documents(spark, vocabulary):
    pick = random.Random(9)
    item = pick.sample(sorted(set(vocabulary)), 40)
    edited = ["changed" if k % 5 == 2 else word for k, word in enumerate(item)]
    around = lambda: [pick.choice(vocabulary) for _ in range(60)]
    texts = [" ".join([*around(), *passage, *around()]) for passage in [item, *[edited] * 30]]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [*texts, " ".join(around())]), bench)
    assert {r.doc_id for r in found.collect()} == set(range(31))


def test_languages_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    silent = {c: F.lit(None).cast("string") for c in ("declared", "suffix", "host")}
    labelled = docs.filter(half == 1).select("text", F.col("lang").alias("language"))
    found = language_id.identify_languages(docs.filter(half == 0).select("doc_id", "text", "lang").withColumns(silent), labelled)
    rows = found.collect()
    assert sum(r.language == r.lang for r in rows) >= 0.97 * len(rows)
    greek = spark.createDataFrame([(1, "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία")], "doc_id long, text string").withColumns(silent)
    assert not language_id.identify_languages(greek, labelled).first().accepted


def test_text_digest_is_of_the_lowered_text(spark):
    row = spark.createDataFrame([("ÀB",)], "text string").select(exact_copies.lowered_sha256("text").alias("d")).first()
    assert row.d == hashlib.sha256("Àb".encode()).hexdigest()
