"""Ranked search, near copies and phrases against brute force on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripflow.llm import jaccard_join, near_copies, phrases, ranked_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Texts over few words, edited copies around the threshold, and odd rows."""
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(60)] + ["Éa", "the", "The", "x\x1fy", "naïve"])
    texts = []
    for _ in range(120):
        base = random.choice(words, random.integers(20, 200))
        texts.append(" ".join(base))
        for _ in range(random.integers(0, 5)):
            edited = base.copy()
            # One word in 60 to 20 changes, which leaves 80 to 95 % of the shingles in common.
            edited[random.choice(len(base), max(1, len(base) // random.integers(20, 60)), replace=False)] = "edit"
            texts.append(" ".join(edited))
    texts += [None, "", " \t", "one", "One", "one two", ". , ;", "w1, w2. w3\rw4", " ".join(["again"] * 5000), "w1 w2 w3 " * 4000]
    return [(i, text, ("en", "de", None)[i % 3]) for i, text in enumerate(texts + texts[:40])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns of the operators' own names must not clash.
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, lang string, n int, key string").repartition(5)


def linked(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        size = min(width, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_all_pairs(docs, rows):
    expected = linked(rows, 3, 85)
    found = near_copies.near_copies(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected and len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_crowded_regions_are_looked_at_more_deeply(docs, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "CROWD", 1)
    found = near_copies.near_copies(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows, 3, 85)


@pytest.mark.parametrize("family", [20_000, 30])
def test_similar_groups_equal_all_pairs(docs, rows, family):
    found = jaccard_join.similar_groups(docs, 4, 85, family).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked(rows, 4, 85)


@pytest.mark.parametrize("sample, query_bytes", [(20_000, 256_000), (60, 40)])
def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch, sample, query_bytes):
    monkeypatch.setattr(ranked_search, "SAMPLE", sample)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    queries = [(1, "The w1, W2 w3!"), (2, "edit ÉA éa"), (3, None), (4, ""), (5, "absent"), (6, "one again w7"), (6, "one again w7"), (None, "w9")]
    found = ranked_search.search(docs, spark.createDataFrame(queries, "item_id int, text string"), top=7).collect()
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: c for i, text, _ in rows if (c := Counter(words.findall((text or "").translate(LOWER))))}
    total, holding = sum(map(Counter.total, counts.values())), Counter(term for c in counts.values() for term in c)
    expected = []
    for item, text in {query for query in queries if query[1]}:
        scores = []
        for i, c in counts.items():
            middling = 50 + 50 * c.total() * len(counts) // total
            weigh = lambda term: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[term] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * middling)) for t in set(words.findall(text.translate(LOWER))) if t in c)
            scores += [(-score, i)] if score else []
        expected += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7])]
    assert {tuple(r) for r in found} == set(expected) and len(found) == len(expected)


@pytest.mark.parametrize("shard_words", [500_000, 100])
def test_phrases_equal_counting_all(docs, rows, monkeypatch, shard_words):
    monkeypatch.setattr(phrases.word_shards, "__defaults__", (shard_words,))
    counts: dict[str, Counter] = {}
    sizes = Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    expected = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if a >= 3 and " " in p}
        scored = []
        for phrase, a in found.items():
            if any(100 * b >= 80 * a and f" {phrase} " in f" {longer} " for longer, b in found.items() if longer != phrase):
                continue
            words = phrase.split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), *cuts[k]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:50])]
    rows_found = phrases.collocations(docs, least=3, top=50).collect()
    assert sorted(tuple(r)[:8] for r in rows_found) == sorted(expected) and len(expected) > 50


def test_each_place_leaves_a_shard_once_in_few_bytes(spark):
    random = np.random.default_rng(3)
    texts = [" ".join(f"word{n}" for n in random.integers(0, 60, 200)) for _ in range(300)]  # made up for the test
    shards = phrases.word_shards(spark.createDataFrame([("en", text) for text in texts], "lang string, text string").coalesce(1))
    words = spark.createDataFrame([(f"word{n}",) for n in range(60)], "word string")
    frequent = phrases._filter(words.select(F.xxhash64("word").alias("key")))
    found = phrases._frequent_pairs(shards, frequent, 20)
    expected = Counter(pair for text in texts for pair in pairwise(text.split(" ")))
    assert found.count() == sum(times >= 20 for times in expected.values()) > 100

    pairs = phrases._filter(phrases._frequent_pairs(shards, frequent, 1))
    dealt = phrases._dealt_phrases(shards.withColumn("n", F.lit(60_000)), frequent, pairs, 4).collect()
    counts = [phrases._unpacked(pa.scalar(bytes(row.phrases)), 5, row["size"])[-1].sum() for row in dealt]
    assert sum(counts) == 300 * 199
    assert sum(len(row.phrases) + len(row.words) for row in dealt) < 6 * 300 * 199


def test_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert near_copies.near_copies(none).count() == 0
    assert phrases.collocations(none).count() == 0
    assert ranked_search.search(none, items).count() == 0 and ranked_search.search(docs, items.where("false")).count() == 0
