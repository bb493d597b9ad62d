"""The corpus jobs over the tables of a data folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import exact_dedup, fingerprints, jaccard_join, line_quality, near_copies, packing, personal_data, phrases, pieces, ranked_search, sharding, toxicity, url_rules
from tripflow.sources.tables import read_table

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    groups = exact_dedup.exact_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts and a digest of the strict rules' spans, and all spans."""
    documents = read_table(spark, folder, "documents")
    found = personal_data.find(documents, personal_data.fit(documents))
    counts = [personal_data.count_of(kind, F.col("base")).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell a half-edited text and an unrelated one from the original."""
    found = fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.encoded(F.col("own")).alias("fingerprint"),
        fingerprints.encoded(F.col("edited_own")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("edited_own")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    rows = sharding.shard_by_bytes(read_table(spark, folder, "documents"), shards=16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out() -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    documents = read_table(spark, folder, "documents")
    model = line_quality.fit(documents, read_table(spark, folder, "labels").where(~held_out()))
    return line_quality.score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    documents = read_table(spark, folder, "documents")
    return toxicity.grade(documents, toxicity.fit(documents, read_table(spark, folder, "labels")))


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as possible."""
    packed = packing.pack(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every text and the text they decode to, as digests."""
    coded = pieces.encode_and_decode(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % common shingles of four words."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies, 85 % of their shingles of three words in common, and which document stays of each group."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), width=3, percent=85)
