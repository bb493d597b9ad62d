"""Split a corpus into shards of near-equal bytes that keep equal texts together.

The multiway differencing method of Karmarkar and Karp: every indivisible
group starts as a partial partition with its bytes in one shard; the two
partial partitions with the largest spread are combined again and again,
the fullest shards of one with the emptiest of the other, until one is left.

Differencing needs all groups in one place, so its input is bounded by
design, whatever the corpus: a group heavier than one part in 1024 of an
even shard stands alone (there can be at most ``1024 * shards`` such
groups), and the lighter groups are bundled by hash into ``1024 * shards``
bundles.  Only those items' sizes reach the driver.
"""

from __future__ import annotations

import heapq
import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, texts

ITEMS_PER_SHARD = 1024
NUMBERING_BLOCKS = 8192


def difference(sizes: dict, shards: int) -> dict:
    """Shard of each item, by repeated differencing of the widest partial partitions."""
    tie = count()
    heap = []
    for item, size in sizes.items():
        heap.append((-size, next(tie), [(size, [item])] + [(0, []) for _ in range(shards - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, wide = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = []
        for (a, items), (b, more) in zip(wide, reversed(other)):
            if len(items) < len(more):
                items, more = more, items
            items.extend(more)
            merged.append((a + b, items))
        merged.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(tie), merged))
    return {item: shard for _, _, parts in heap for shard, (_, items) in enumerate(parts) for item in items}


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 length plus 1 (a null or empty text: 1) and
    ``slot`` numbers a shard's documents from 0 without gaps.  Equal texts
    share a shard; a group larger than an even share makes its shard as
    large as the group.  Repeated rows and null ids are documents like any
    other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = pinned(
        texts(docs).select(
            "doc_id",
            (F.octet_length("text") + 1).cast("bigint").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.xxhash64("text").alias("group"),
            F.monotonically_increasing_id().alias("position"),
        )
    )
    items = ITEMS_PER_SHARD * shards
    total_bytes, total_rows = rows.agg(F.sum("size"), F.count("*")).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    alone = F.col("size") > (total_bytes or 0) / items
    sized = (
        groups.select(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(items))).alias("item"), "size", "rows")
        .groupBy("alone", "item")
        .agg(F.sum("size").alias("size"), F.sum("rows").alias("rows"))
        .orderBy("alone", "item")
        .collect()  # at most 2 * items rows
    )
    placed = difference({(r.alone, r.item): r["size"] for r in sized}, shards)
    block_rows = max(100, math.ceil((total_rows or 0) / NUMBERING_BLOCKS))
    plan = [(r.alone, r.item, placed[r.alone, r.item], math.ceil(r["rows"] / block_rows)) for r in sized]
    plan = F.broadcast(spark.createDataFrame(plan, "alone boolean, item bigint, shard int, blocks int"))

    heavy = plan.where("alone").select(F.col("item").alias("group"), F.col("item").alias("own"), F.col("shard").alias("own_shard"), F.col("blocks").alias("own_blocks"))
    light = plan.where("not alone").select(F.col("item").alias("bundle"), "shard", "blocks")
    spread = (
        rows.withColumn("bundle", F.pmod("group", F.lit(items)))
        .join(heavy, "group", "left")
        .join(light, "bundle", "left")
        .select(
            "doc_id", "size", "text_crc32", "position",
            F.coalesce("own_shard", "shard").alias("shard"),
            F.struct(F.col("own").isNotNull().alias("alone"), F.coalesce("own", "bundle").alias("item"), F.pmod(F.xxhash64("position"), F.coalesce("own_blocks", "blocks")).alias("part")).alias("block"),
        )
    )
    # Numbers run through small blocks of rows; a block starts where the
    # blocks before it in the same shard end.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = spread.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    starts = blocks.select("block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("block").orderBy("doc_id", "position")
    return spread.join(F.broadcast(starts), "block").select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("start") + F.row_number().over(inside) - 1).cast("bigint").alias("slot"),
    )
