"""Find near copies with a forest of sorted MinHash signatures.

Every document has several signatures of its word shingles, each a series of
minimum hashes.  Sorted by one signature, similar documents stand next to each
other, and the longer their common prefix, the more alike they are.  Documents
whose prefixes agree to a certain depth are a region; neighbours in a region
are candidates.

The depth adapts to the region.  Where few documents meet, a shallow prefix
does.  Where many do, often around a shared passage, its members are signed
anew with deeper prefixes over more orders, so unrelated ones part while similar
ones still meet.  At either depth a pair over a similarity of 0.85 fails to meet
with a chance of less than one in a million, at 0.8 of one in 15,000.

Candidates are confirmed on their full sets of shingles, family by family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.corpus import pinned, shared_folder, texts
from tripflow.llm.jaccard_join import WordHashes, join_families, shingle_set, with_groups, whole_sets

SHINGLE_WORDS = 5
PERCENT = 80
SHALLOW = 24, 5  # sorted orders, and hashes in a prefix
DEEP = 64, 8
CROWD = 50  # sets from which on a region is looked at more deeply
_ODD = np.uint64(0x9E3779B97F4A7C15)


def prefixes(values: np.ndarray, starts: np.ndarray, orders: int, depth: int) -> np.ndarray:
    """Hashes of the first ``depth`` minimum hashes of each set in each order, sets by orders.

    ``values`` holds the sets' hashes one set after another, none empty.
    """
    found = np.empty((len(starts), orders), np.uint64)
    multipliers = np.random.default_rng(depth).integers(0, 2**63, (orders, depth), np.uint64) * np.uint64(2) + np.uint64(1)
    for order in range(orders):
        prefix = np.full(len(starts), order + 1, np.uint64)
        for multiplier in multipliers[order]:
            prefix = (prefix ^ np.minimum.reduceat(values * multiplier, starts)) * _ODD
            prefix ^= prefix >> np.uint64(29)
        found[:, order] = prefix
    return found.view(np.int64)


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    """A list per entry of ``filled``: the next row where true, else empty."""
    offsets = np.concatenate([[0], np.cumsum(filled * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, key (hash of the set), n and the set's shallow prefixes, none for no words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for part in (batch.slice(at, 250) for at in range(0, batch.num_rows, 250)):
                sets = [shingle_set(text.as_py(), width, words) for text in part.column("text")]
                sizes = np.array([len(s) for s in sets])
                starts = np.cumsum(sizes) - sizes
                filled = sizes > 0
                values = np.concatenate(sets).view(np.uint64)
                found = prefixes(values, starts[filled], *SHALLOW) if filled.any() else np.empty((0, SHALLOW[0]), np.int64)
                keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("text_hash"), pa.array(keys, pa.int64()), pa.array(sizes), _lists(found, filled)],
                    names=["doc_id", "text_hash", "key", "n", "regions"],
                )

    return texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(signed, "doc_id bigint, text_hash bigint, key bigint, n bigint, regions array<bigint>")


def deeper(sets: DataFrame) -> DataFrame:
    """(key, region) of the deep prefixes; ``sets`` has key and shingles."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 250) for at in range(0, batch.num_rows, 250)):
                shingles = part.column("shingles")
                offsets = shingles.offsets.to_numpy()
                values = shingles.flatten().to_numpy().view(np.uint64)
                found = prefixes(values, offsets[:-1] - offsets[0], *DEEP)
                keys = np.repeat(part.column("key").to_numpy(), DEEP[0])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found.ravel())], names=["key", "region"])

    return sets.select("key", "shingles").mapInArrow(signed, "key bigint, region bigint")


def neighbours(placed: DataFrame) -> DataFrame:
    """(key, low, members) for sets that are not alone in a region; low is the region's smallest key."""
    shared = placed.groupBy("region").agg(F.min("key").alias("low"), F.count("*").alias("members")).where("members > 1")
    return placed.join(shared, "region").groupBy("key", "low").agg(F.max("members").alias("members"))


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of shingles of ``width`` words have an
    intersection of at least ``percent`` of their union, which should be 80 or
    more; component_id is the smallest doc_id reachable over links, and that
    document is kept.  Texts without words, null ones among them, are linked
    with nothing and kept.  Rows with equal sets, repeated rows among them,
    are linked.  A null id names no component that has other ids.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "near-copies")
    signatures(docs, width).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    distinct = signed.where("n > 0").groupBy("key").agg(F.first("regions").alias("regions"))
    shallow = pinned(neighbours(distinct.select("key", F.explode("regions").alias("region"))))
    whole_sets(docs, signed, shallow.select("key").distinct(), width, percent).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")

    crowded = shallow.where(F.col("members") > CROWD).select("key").distinct()
    deep = neighbours(deeper(whole.join(crowded, "key", "left_semi")))
    candidates = shallow.where(F.col("members") <= CROWD).unionByName(deep)
    families = components(candidates.select(F.col("key").alias("a"), F.col("low").alias("b")).distinct())
    roots = pinned(join_families(whole.select("key", "shingles"), families, percent))
    grouped = with_groups(signed, roots)
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
