"""Corpus operators against brute force on small made-up tables."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import exact_dedup, fingerprints, jaccard_join, line_quality, packing, personal_data, pieces, sharding, toxicity, url_rules

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:60])
# Made-up texts: copies, near copies, nulls, empty ones, repeated rows and an odd script.
TEXTS = [
    (1, LONG), (2, LONG), (2, LONG), (3, LONG + " more"), (4, " ".join(WORDS[100:160])), (5, None), (6, ""), (7, "one two"), (8, "One\ttwo"),
    (9, "naïve ▁ 語  <s> \x00 tail "), (None, "no id"), (10, " ".join(WORDS * 20)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id bigint, text string, digest string, kept int")


def test_exact_groups_keep_the_largest_id_once(docs):
    rows = exact_dedup.exact_groups(docs, files_per_batch=1).collect()
    assert len(rows) == len(TEXTS)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows if r.doc_id in (1, 2, 5, 6)) == [(1, 2, 3), (2, 2, 3), (2, 2, 3), (5, 6, 2), (6, 6, 2)]
    assert sum(r.kept for r in rows) == len({t or "" for _, t in TEXTS})
    assert exact_dedup.drop_exact_copies(docs).count() == len({t or "" for _, t in TEXTS})


def test_texts_that_share_a_digest_stay_apart(docs):
    weak = lambda text: F.length(text).cast("string")
    rows = exact_dedup.exact_groups(docs, digest=weak).collect()
    assert len(rows) == len(TEXTS) and sum(r.kept for r in rows) == len({t or "" for _, t in TEXTS})


def test_similar_groups(docs):
    rows = {(r.doc_id): r for r in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert [rows[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 7]
    assert (rows[5].n_shingles, rows[7].n_shingles, rows[1].n_shingles) == (0, 1, 57)
    in_blocks = jaccard_join.similar_groups(docs, 4, 85, family=1).collect()
    assert {r.doc_id: r.component_id for r in in_blocks} == {i: r.component_id for i, r in rows.items()}


def test_link_family_equals_all_pairs():
    random = np.random.default_rng(3)
    base = np.arange(100)
    sets = [np.unique(np.concatenate([random.choice(base, 100 - k % 25, replace=False), 1000 + random.choice(400, k % 12, replace=False)])) for k in range(60)]
    found = jaccard_join.link_family(sets, 85)
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    assert len({(a, b) for a, b in zip(group, found)}) == len(set(group)) == len(set(found))


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.shard_by_bytes(docs, shards=3).collect()
    assert len(rows) == len(TEXTS) and len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_url_rules_take_the_longest(spark):
    pages = spark.createDataFrame([(1, "http://A.example.org/es/1?x"), (2, "https://example.org/en/19"), (3, "http://b.org/"), (4, None), (5, "x.org/"), (6, "http://org")], "page_id int, url string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert rows == {1: ("a.example.org", "example.org/es/", "block"), 2: ("example.org", "example.org/en/1", "block"), 3: ("b.org", "org/", "allow"), 4: ("", None, "allow"), 5: ("", None, "allow"), 6: ("org", None, "allow")}


def test_personal_data_places(spark):
    # Made-up addresses and numbers; the card number is a public test value.
    text = "é a.b@c.de x 10.0.0.255 300.1.1.1 x 4111 1111 1111 1111 +1 (017) 555-7713"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")
    found = personal_data.find(docs, personal_data.SpanModel([], {})).orderBy("doc_id").select(personal_data.listed(F.col("spans"))).collect()
    assert found[0][0] == "email:2:10,ip:13:23,card:36:55,phone:56:73" and found[1][0] == ""
    clean = personal_data.redact(docs, personal_data.SpanModel([], {})).orderBy("doc_id").collect()
    assert clean[0].text == "é <EMAIL> x <IP> 300.1.1.1 x <CARD> <PHONE>" and clean[1].text is None


def test_personal_data_in_looser_formats(spark):
    # Made-up people, numbers and orders; training texts hold strict formats only.
    known = [f"Please call +{1 + n % 40} ({200 + n % 700}) 555-{1000 + 7 * n} or write to user{n}@mail{n % 9}.example.org soon." for n in range(600)]
    plain = [f"The order no {3_000_000_000 + 7_919 * n} left and {2_000_000_000_000 + 104_729 * n} parts remain." for n in range(600)]
    model = personal_data.fit(spark.createDataFrame(list(enumerate(known + plain)), "doc_id int, text string"))
    held_out = ["Please call 31 (917) 555-8123 soon.", "Please call 31-917-555-8123 soon.", "Or write to jo.doe (at) post.example.org soon.", "The order no 3999999998 left."]
    rows = personal_data.redact(spark.createDataFrame(list(enumerate(held_out)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["Please call <PHONE> soon.", "Please call <PHONE> soon.", "Or write to <EMAIL> soon.", "The order no 3999999998 left."]


def test_personal_data_learns_from_all_documents(spark):
    # Made-up people and orders among many texts without any number.
    known = [f"Please call +{1 + n % 40} ({200 + n % 700}) 555-{1000 + 7 * n} soon." if n % 2 else f"The order no {3_000_000_000 + 7_919 * n} left." for n in range(600)]
    docs = spark.createDataFrame([(text,) for text in known], "text string").select(F.lit(1).alias("doc_id"), "text")
    plain = spark.range(60_000).select(F.lit(2).alias("doc_id"), F.lit("no numbers").alias("text"))
    rounded = lambda tree: round(tree, 6) if isinstance(tree, float) else (*tree[:2], *map(rounded, tree[2:]))
    alone, among = personal_data.fit(docs), personal_data.fit(docs.union(plain))
    assert alone.thresholds and alone.thresholds == among.thresholds
    assert [rounded(tree) for _, tree in alone.trees] == [rounded(tree) for _, tree in among.trees]


def test_fingerprint_of_an_edited_text(docs):
    rows = fingerprints.fingerprint_edits(docs).collect()
    assert len(rows) == len(TEXTS)
    edited = {r.doc_id: r.edited for r in rows}
    assert edited[4] == TEXTS[4][1][: len(TEXTS[4][1]) - len(TEXTS[4][1]) // 2] + LONG[: len(TEXTS[4][1]) // 2]


def test_pieces_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        library = pieces.Encoder(file.read()).library
    for r in pieces.encode_and_decode(docs, path).collect():
        texts_of = [t or "" for i, t in TEXTS if i == r.doc_id]
        expected = library.encode(texts_of[0], add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == expected and r.decoded == library.decode(expected)


def test_packing_is_gapless_and_whole(docs):
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024 and sum(r.piece == 0 for r in rows) == len(TEXTS)


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    # Made-up texts with the added token written out in them.
    written = ["<|endoftext|>", "one  <|endoftext|>\n two<|endoftext|><|endoftext|>'s", "<|endoftext| > <|ENDOFTEXT|>", "naïve 語 \x00  tail  ", ""]
    rows = packing.pack(spark.createDataFrame(list(enumerate(written)), "doc_id bigint, text string"), path).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: [*library.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(written)}


@pytest.mark.parametrize("lengths, fewest", [
    ({n: 100 for n in range(200, 211)}, 223),
    ({n: 200 for n in range(335, 351)}, 1145),
    ({n: 50 for n in range(300, 346)}, 767),
    ({n: 1000 for n in range(90, 111)}, 2051),
])
def test_plans_of_nearly_equal_lengths_are_the_shortest(lengths, fewest):
    plan = packing.plan_sequences(lengths)
    placed = Counter()
    for sizes, times in plan:
        assert sum(sizes) <= 1024
        placed.update({size: count * times for size, count in Counter(sizes).items()})
    assert placed == lengths and sum(times for _, times in plan) == fewest


def test_fillings_have_any_number_of_pieces():
    counts = np.zeros(1025, np.int64)
    counts[[200, 203, 205]] = 2, 3, 2
    assert [sorted(f) for f in packing.fillings(counts, 816, 1)] == [[203, 203, 205, 205]]
    assert packing.fillings(counts, 199, 3) == [[]]


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.exact_groups(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    train, test = labels.where("doc_id % 3 != 0"), labels.where("doc_id % 3 = 0")
    quality = line_quality.score(docs, line_quality.fit(docs, train)).join(test, "doc_id")
    assert quality.where("(score >= 0.5) = (quality = 1)").count() >= 0.95 * test.count()
    toxic = toxicity.grade(docs, toxicity.fit(docs, train)).withColumnRenamed("toxic", "found").join(test, "doc_id")
    assert toxic.where("found = (toxic = 1)").count() >= 0.9 * test.count()


def test_every_label_shapes_the_quality_model(spark):
    # Made-up texts: sentences are good, lists of marks are bad.
    made = lambda i: f"This is sentence {i} of a calm text.\nIt goes on for a while." if i % 2 else f"BUY | {i} | NOW!!!\n>>> {i} <<<"
    docs = spark.createDataFrame([(i, made(i)) for i in range(200)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = line_quality.fit(docs, labels, 100)
    scores = line_quality.score(docs, model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)
    for half in (0, 1):
        flipped = F.when(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half, 1 - F.col("quality")).otherwise(F.col("quality"))
        assert not np.allclose(line_quality.fit(docs, labels.withColumn("quality", flipped), 100).weights, model.weights)
