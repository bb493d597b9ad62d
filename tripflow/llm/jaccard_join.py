"""Join documents whose sets of word shingles have a high Jaccard similarity.

Jaccard distance is a metric, and the join works with pivots and the triangle
inequality.  Unrelated documents are all at distance 1, so whole documents
make no useful pivots for a corpus.  The first pivots are therefore single
shingles: a document lies nearest to those it contains, ties go to the rarest,
and the window that copies it into the regions of its next-rarest shingles is
just wide enough that two similar documents always share a region.  This
runs twice: over a fifth or so of all shingles, then over every shingle of the
few documents that still share a region.

Documents that share regions form families.  Inside a family the pivots are
documents: distances to a pivot link its neighbours, and a document whose
distances rule out any link beyond its own component is never compared.
Families over a fixed size are joined block against block.  Every step keeps
all pairs over the threshold.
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

SHINGLE_WORDS = 5
PERCENT = 80
FAMILY = 20_000  # sets joined in one task
BOUNDS = 16  # pivots whose distances are kept as bounds
BROADCAST_ROWS = 1_000_000
REMEMBERED = 500_000  # words per Python worker
_MIX = np.uint64(0x9E3779B97F4A7C15)
SETS = "doc_id bigint, text_hash bigint, key bigint, n bigint, shingles array<bigint>"


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, width: int, words: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles.

    Words stand between ASCII white space, with A-Z in lower case.  Fewer
    words than ``width`` make one shingle; no words make none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(width, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def prefix_length(n: int, percent: int) -> int:
    """Shingles to look at, in any fixed order, so that similar sets share one."""
    return n - -(-percent * n // 100) + 1 if n else 0


def shingle_sets(docs: DataFrame, width: int, percent: int, share: float) -> DataFrame:
    """doc_id, text_hash, key (hash of the set), n, and the set's shingles with the lowest hashes.

    ``share`` of the range of hashes is kept, and always a full prefix.
    """
    limit = np.int64(min(2**63 - 1, int(-(2**63) + share * 2**64)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                sets = [shingle_set(text.as_py(), width, words) for text in part.column("text")]
                keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets]
                low = [s if share >= 1 else s[: max(int(np.searchsorted(s, limit)), prefix_length(len(s), percent))] for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in low])]).astype(np.int32)
                values = np.concatenate(low) if low else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("text_hash"), pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(offsets, values)],
                    names=["doc_id", "text_hash", "key", "n", "shingles"],
                )

    return texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(hashed, SETS)


def shared_regions(sets: DataFrame, percent: int) -> DataFrame:
    """(region, key, low): the shingles that place a set near others.

    Shingles run from the rarest to the most frequent.  Those found once
    come first and lead nowhere; a set with a full prefix of them has no
    partner and drops out.  ``low`` is the smallest key of a region.
    """
    # ``spare`` of the listed shingles are more than a prefix needs.
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rows = sets.where("n > 0").select("key", (F.size("shingles") - prefix).alias("spare"), F.explode("shingles").alias("region"))
    times = rows.groupBy("region").agg(F.count("*").alias("times")).where("times > 1")
    met = rows.join(times, "region").distinct()
    # A set has at most as many rows here as shingles.
    ranked = met.groupBy("key", "spare").agg(F.sort_array(F.collect_list(F.struct("times", "region"))).alias("met"))
    room = F.greatest(F.size("met") - F.col("spare"), F.lit(0)).cast("int")
    near = ranked.select("key", F.explode(F.slice("met", F.lit(1), room)).alias("met")).select("key", "met.region")
    near = pinned(near)
    several = near.groupBy("region").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    return near.join(several.select("region", "low"), "region")


def link_family(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set, as the position of one of its members."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    component = np.arange(n)
    pivots: list[np.ndarray] = []
    radius = 1 - percent / 100 + 1e-9
    for x in np.argsort(-sizes, kind="stable"):
        outside = component != component[x]
        for distance in pivots:
            outside &= np.abs(distance - distance[x]) <= radius
        if not outside.any():
            continue
        low, high = np.searchsorted(shingles, sets[x]), np.searchsorted(shingles, sets[x], side="right")
        counts = high - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(owner[places], minlength=n)
        union = sizes + sizes[x] - common
        linked = 100 * common >= percent * union
        component[np.isin(component, component[linked])] = component[x]
        if len(pivots) < BOUNDS:
            pivots.append(1 - common / union)
        if (component == component[0]).all():
            break
    return component


def join_families(sets: DataFrame, families: DataFrame, percent: int, family: int = FAMILY) -> DataFrame:
    """(node, root): components of similar sets; ``families`` has node and root."""
    half = max(1, family // 2)
    sized = families.groupBy("root").agg(F.count("*").alias("members"))
    blocks = F.when(F.col("members") <= family, F.lit(1)).otherwise(F.ceil(F.col("members") / half)).cast("int")
    placed = families.join(sized.select("root", blocks.alias("blocks")), "root").select(F.col("node").alias("key"), F.col("root").alias("family"), "blocks")
    placed = pinned(placed)
    split = not placed.where("blocks > 1").isEmpty()
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # Of a family in blocks, each pair of blocks meets in one task.
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    rows = sets.join(placed, "key").select("key", "shingles", "family", F.explode(pairs).alias("pair"))
    rows = rows.select("key", "shingles", "family", "pair.low", "pair.high")

    def linked(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy()
        members = [s.values.to_numpy(zero_copy_only=False) for s in group.column("shingles")]
        component = link_family(members, percent)
        return pa.table({"a": keys, "b": keys[component]})

    links = rows.groupBy("family", "low", "high").applyInArrow(linked, "a bigint, b bigint")
    # Members name any set of their component, not always its smallest.
    return components(links) if split else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def whole_sets(docs: DataFrame, listed: DataFrame, near: DataFrame, width: int, percent: int) -> DataFrame:
    """Full sets of the keys in ``near``; ``listed`` has the key of every document.

    One document stands for each key, so a key comes twice only where that
    document's row is repeated, which the join tolerates.
    """
    one = F.max(F.struct("doc_id", "text_hash")).alias("one")
    chosen = listed.join(near, "key", "left_semi").groupBy("key").agg(one).select(F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_text_hash"))
    chosen = pinned(chosen)
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    rows = texts(docs)
    same = rows["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(rows["text"]) == F.col("_text_hash"))
    return shingle_sets(rows.join(chosen, same, "left_semi"), width, percent, 1.0)


def with_groups(listed: DataFrame, roots: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and text_hash of every document; ``roots`` has node and root."""
    rows = listed.select("doc_id", "text_hash", "key", "n").join(roots.withColumnRenamed("node", "key"), "key", "left")
    # An empty set stands for its document alone.
    rows = rows.select("doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("root"))
    lowest = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("low"))
    return rows.join(lowest, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id"), "text_hash")


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, family: int = FAMILY) -> DataFrame:
    """One row per row: doc_id, n_shingles, component_id, text_hash.

    Two documents are linked when their sets' intersection is at least
    ``percent`` of their union; component_id is the smallest doc_id reachable
    over links, itself included.  Texts without words (and null ones) have
    no shingles and no links.  Rows with equal sets, repeated rows among
    them, are linked.  A null id never names a component that has other ids.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "jaccard")
    share = min(1.0, 1.35 * (1 - percent / 100))
    shingle_sets(docs, width, percent, share).write.parquet(f"{folder}/sampled")
    sampled = spark.read.parquet(f"{folder}/sampled")

    near = shared_regions(sampled, percent).select("key").distinct()
    whole_sets(docs, sampled, near, width, percent).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")

    regions = shared_regions(whole, percent)
    families = components(regions.select(F.col("key").alias("a"), F.col("low").alias("b")).distinct())
    roots = pinned(join_families(whole.select("key", "shingles"), families, percent, family))
    return with_groups(sampled, roots)


def drop_similar(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns kept.

    The document with the smallest doc_id stays.  Texts without words all
    stay, but of equal texts one.
    """
    groups = similar_groups(docs, width, percent)
    texts_of = pinned(groups.groupBy("component_id", "text_hash").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"), F.max("n_shingles").alias("n")))
    chosen = texts_of.where("n > 0").groupBy("component_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    stays = F.col("kept.text_hash") == F.col("text_hash")
    judged = texts_of.where("n > 0").join(chosen, "component_id").select("text_hash", stays.alias("stays"), "rows")
    judged = pinned(judged.unionByName(texts_of.where("n = 0").select("text_hash", F.lit(True).alias("stays"), "rows")))

    hashed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))

    def listed(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("text_hash").alias("_text_hash")).distinct()
        return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows

    repeated = judged.where("stays").groupBy("text_hash").agg(F.sum("rows").alias("rows")).where("rows > 1")
    single = hashed.join(listed(judged.where("not stays").select("text_hash").unionByName(repeated.select("text_hash"))), "_text_hash", "left_anti")
    once = hashed.join(listed(repeated), "_text_hash", "left_semi").dropDuplicates(["_text_hash"])
    return single.unionByName(once).drop("_text_hash")
