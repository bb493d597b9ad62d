"""Scans over one global order, computed without a single-partition window.

A window with no partition key would move every row to one task.  Instead
the rows are range-partitioned on the order into blocks of bounded size
(Spark samples the keys, so blocks come out balanced even when one file or
one instant holds a large share of the rows), sorted, and given their
position inside their block.  The blocks are kept in the checkpoint folder,
so a task recomputed after an executor loss cannot move rows between blocks.
Totals of one row per block carry a scan from each block to the next.

Range partitioning reads its input twice, once for the sample: pass rows
that are cheap to read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import pinned

BLOCK_ROWS = 1_000_000
BLOCK, POSITION = "_block", "_position"
BEFORE = Window.unboundedPreceding, -1


def sorted_blocks(df: DataFrame, order_cols, blocks: int | None) -> DataFrame:
    """Rows with the number of their block and their position in it, from 0."""
    blocks = blocks or max(1, -(-df.count() // BLOCK_ROWS))
    ranged = df.repartitionByRange(blocks, *order_cols).sortWithinPartitions(*order_cols)
    # The id holds the partition above bit 33 and the row's position below.
    placed = pinned(ranged.withColumn("_id", F.monotonically_increasing_id()))
    return placed.select(*df.columns, F.shiftright("_id", 33).alias(BLOCK), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias(POSITION))


def global_sequence(df: DataFrame, order_cols, seq_col: str = "seq", blocks: int | None = None) -> DataFrame:
    """Number rows 1..n along ``order_cols`` (which must be a total order)."""
    ranged = sorted_blocks(df, order_cols, blocks)
    sizes = ranged.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: bounded by the block count, safe to broadcast.
    bases = sizes.select(BLOCK, F.coalesce(F.sum("_n").over(Window.orderBy(BLOCK).rowsBetween(*BEFORE)), F.lit(0)).alias("_base"))
    numbered = ranged.join(F.broadcast(bases), BLOCK)
    return numbered.select(*df.columns, (F.col("_base") + F.col(POSITION) + 1).alias(seq_col))


def max_before(
    df: DataFrame, order_cols, value_col: str, out_col: str, blocks: int | None = None
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows strictly earlier
    in the order (null for the first row)."""
    ranged = sorted_blocks(df, order_cols, blocks)
    tops = ranged.groupBy(BLOCK).agg(F.max(value_col).alias("_top"))
    carries = tops.select(BLOCK, F.max("_top").over(Window.orderBy(BLOCK).rowsBetween(*BEFORE)).alias("_carry"))
    inside = Window.partitionBy(BLOCK).orderBy(POSITION).rowsBetween(*BEFORE)
    scanned = ranged.join(F.broadcast(carries), BLOCK)
    return scanned.select(*df.columns, F.greatest(F.max(value_col).over(inside), F.col("_carry")).alias(out_col))
