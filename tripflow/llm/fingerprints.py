"""Bottom-k fingerprints of documents.

A fingerprint holds the k smallest distinct hashes of a text's word
shingles.  Fingerprints of parts merge into that of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles.
All of it is array expressions inside one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, texts, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
MAX_CELLS = 50_000
ROWS_PER_CELL = 100


def _given(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, although used often."""
    return F.element_at(F.transform(F.array(value), then), 1)


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, k: int = SKETCH_SIZE) -> Column:
    """The k smallest distinct shingle hashes, ascending.

    A text with fewer words than a shingle is one shingle as a whole; a text
    without words has the empty sketch.
    """

    def hashes(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (shingle_words - 1), F.lit(0)))
        return (
            F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .when(F.size(w) < shingle_words, F.array(F.xxhash64(w)))
            .otherwise(F.transform(starts, lambda _, i: F.xxhash64(F.slice(w, i + 1, F.lit(shingle_words)))))
        )

    return F.slice(F.sort_array(F.array_distinct(_given(words(text), hashes))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty ones."""
    both = F.array_intersect(a, b)
    return _given(merge(a, b, k), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(both, u)) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, k).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's shingles that b has, from 0 to 1; 1 for an empty a."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def encoded(a: Column) -> Column:
    """A sketch as text: its hashes as big-endian 64-bit integers in base64."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))


def with_next(docs: DataFrame, order: str, carried: list[str]) -> DataFrame:
    """Add ``next``: ``carried`` of the next row in descending ``order``, of the first row for the last.

    Rows are dealt into cells of equal width in ``order``, and each cell is
    scanned on its own.  The row that opens a cell is also lent to the cell
    before it, so every row meets its successor in one shuffle.  Equal
    values of ``order`` follow each other by their text's hash; nulls come
    last.
    """
    low, high, rows = docs.agg(F.min(order), F.max(order), F.count("*")).first()
    cells = max(1, min(MAX_CELLS, rows // ROWS_PER_CELL))
    low, high = (0, 0) if low is None else (low, high)
    width = max(1, -(-(high - low + 1) // cells))
    cell = F.coalesce(F.floor((F.col(order) - F.lit(low)) / F.lit(width)).cast("bigint"), F.lit(-1))
    # One row per cell, so at most MAX_CELLS + 1 of them.
    tops = pinned(docs.groupBy(cell.alias("cell")).agg(F.max(order).alias("top")))
    along = Window.orderBy(F.desc("cell"))
    last = tops.agg(F.min("cell")).first()[0]
    lenders = tops.select("cell", "top", F.coalesce(F.lag("cell").over(along), F.lit(last)).alias("lent_to"))
    placed = docs.withColumn("cell", cell).join(F.broadcast(lenders), "cell")
    own = F.struct("cell", F.lit(False).alias("guest"))
    guest = F.struct(F.col("lent_to").alias("cell"), F.lit(True).alias("guest"))
    opens = F.col("top").eqNullSafe(F.col(order))
    dealt = placed.withColumn("place", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))))
    scan = Window.partitionBy("place.cell").orderBy("place.guest", F.desc_nulls_last(order), F.xxhash64("text"))
    following = F.lead(F.struct(*carried)).over(scan)
    return dealt.withColumn("next", following).where("not place.guest").drop("cell", "top", "lent_to", "place")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy of it.

    The edited text has its last half, rounded down, replaced by as many
    characters from the start of the next document's text (all of it if it
    is shorter), in descending doc_id and from the last to the first.  One
    row per row: doc_id, n_chars, edited, and the sketches ``own``,
    ``edited_own`` and ``next_own``.  A null text is empty; the only
    document of a table is its own successor; an empty table gives no rows.
    """
    own = texts(docs).withColumn("own", sketch(F.col("text")))
    paired = with_next(own, "doc_id", ["text", "own"])
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), chars - half), F.substr("next.text", F.lit(1), half))
    return paired.select("doc_id", chars.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", F.col("next.own").alias("next_own")).withColumn(
        "edited_own", sketch(F.col("edited"))
    )
