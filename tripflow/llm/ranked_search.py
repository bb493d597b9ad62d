"""Find the documents that match each of many queries best, by their words.

Documents are indexed in segments.  Within a segment, the documents that hold a
term form its posting list; each list is clustered by document similarity into
blocks, and a block keeps a summary: the greatest share that any of its
documents has in each term.  The summary bounds the score of every document in
the block, so a block is skipped only when no document in it can reach a query's
first ranks.  A list is skipped for a query when its terms, together with all
the weaker ones, can't lift a document that high.  Both tests are exact.

What a document must reach is known before the search: the score of the last
rank among a bounded sample of the documents themselves.

The index covers every document and the terms that are asked for.  Queries are
taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.corpus import shared_folder, texts

TOP = 50
QUERY_BYTES = 256_000  # query text searched for at once
SAMPLE = 20_000  # documents that set the first thresholds
BLOCK = 32  # documents per block of a posting list
SEGMENT = 4096  # documents per segment, fewer with many terms
CELLS = 8_000_000
SALTS = 64
# A-Z in lower case; what is neither a letter, a digit nor beyond ASCII parts terms.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
VECTORS = "doc_id bigint, n bigint, terms array<int>, times array<int>"


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms) and how often each term of ``vocabulary`` occurs, for documents with terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # from QUERY_BYTES of text

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                sizes, rows = [], []
                for text in part.column("text"):
                    words = terms_of(text.as_py())
                    sizes.append(len(words))
                    rows.append(np.unique([i for i in map(number, words) if i is not None], return_counts=True))
                offsets = np.cumsum([0, *(len(found) for found, _ in rows)]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, np.concatenate([row[side] for row in rows]).astype(np.int32)) for side in (0, 1)]
                found = pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])
                yield found.filter(pa.compute.greater(found.column("n"), 0))

    return texts(docs).mapInArrow(counted, VECTORS)


@dataclass(frozen=True)
class Queries:
    """Terms and weights of a block of queries, and the corpus counts that scores need."""

    terms: list[np.ndarray]
    weights: np.ndarray  # by term
    documents: int
    words: int
    least: np.ndarray  # score to reach, by query

    def holders(self) -> list[list[int]]:
        """The queries that hold each term."""
        holding: list[list[int]] = [[] for _ in self.weights]
        for query, terms in enumerate(self.terms):
            for term in terms.tolist():
                holding[term].append(query)
        return holding


class Segment:
    """Posting lists of some documents, in blocks with summaries."""

    def __init__(self, vectors: pa.Table, queries: Queries):
        self.queries = queries
        self.doc_ids = vectors.column("doc_id").to_numpy()
        middling = [50 + 50 * n * queries.documents // queries.words for n in vectors.column("n").to_pylist()]
        terms = vectors.column("terms").combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        times = vectors.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        shares = 1_000_000_000 * times // (1000 * times + 20 * np.array(middling, np.int64)[rows])
        # Shares are at most a million, which 32-bit floats hold exactly.
        self.shares = np.zeros((len(sizes), len(queries.weights)), np.float32)
        numbers = terms.flatten().to_numpy()
        self.shares[rows, numbers] = shares
        self.postings = rows[np.argsort(numbers, kind="stable")]
        self.ends = np.cumsum(np.bincount(numbers, minlength=len(queries.weights)))
        directions = np.random.default_rng(1).standard_normal((len(queries.weights), 16), np.float32)
        sketch = self.shares @ directions
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The term's posting list ordered by cluster, and where each block starts."""
        held = self.postings[self.ends[term - 1] if term else 0 : self.ends[term]]
        if len(held) <= BLOCK:
            return held, np.zeros(min(1, len(held)), np.int64)
        centres = held[::BLOCK]
        cluster = (self.sketch[held] @ self.sketch[centres].T).argmax(axis=1)
        order = np.argsort(cluster, kind="stable")
        return held[order], np.flatnonzero(np.diff(cluster[order], prepend=-1))

    def needed_terms(self) -> np.ndarray:
        """Whether a query has to look at a term's list: queries by terms.

        A document with none of these terms stays below the least score.
        """
        most = self.shares.max(axis=0).astype(np.float64) * self.queries.weights
        needed = np.zeros((len(self.queries.terms), len(most)), bool)
        for query, terms in enumerate(self.queries.terms):
            by_strength = terms[np.argsort(most[terms], kind="stable")]
            needed[query, by_strength] = np.cumsum(most[by_strength]) >= self.queries.least[query]
        return needed

    def search(self, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, doc_ids, scores) of up to ``top`` documents that reach the least score."""
        queries, needed = self.queries, self.needed_terms()
        candidates = np.zeros((len(queries.terms), len(self.doc_ids)), bool)
        for term, holding in enumerate(queries.holders()):
            asking = [query for query in holding if needed[query, term]]
            if not asking:
                continue
            held, starts = self.blocks(term)
            if not len(held):
                continue
            columns = np.unique(np.concatenate([queries.terms[query] for query in asking]))
            summaries = np.maximum.reduceat(self.shares[np.ix_(held, columns)], starts, axis=0).astype(np.float64)
            weights = np.zeros((len(columns), len(asking)))
            for i, query in enumerate(asking):
                own = queries.terms[query]
                weights[np.searchsorted(columns, own), i] = queries.weights[own]
            # Sums of whole numbers under 2**53: exact.
            open_blocks = (summaries @ weights).T >= queries.least[asking][:, None]
            lengths = np.diff(np.append(starts, len(held)))
            for query, blocks in zip(asking, open_blocks):
                candidates[query, held[np.repeat(blocks, lengths)]] = True
        for query, terms in enumerate(queries.terms):
            rows = np.flatnonzero(candidates[query])
            scores = (self.shares[np.ix_(rows, terms)].astype(np.float64) @ queries.weights[terms]).astype(np.int64)
            reached = (scores > 0) & (scores >= queries.least[query])
            rows, scores = rows[reached], scores[reached]
            best = np.lexsort((self.doc_ids[rows], -scores))[:top]
            yield query, self.doc_ids[rows[best]], scores[best]


def _found(vectors: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(query, doc_id, score): each segment's best documents."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)
    size = max(BLOCK, min(SEGMENT, CELLS // max(1, len(queries.weights))))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                for query, doc_ids, scores in Segment(pa.Table.from_batches([batch.slice(at, size)]), shared.value).search(top):
                    if len(doc_ids):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_ids), query, np.int32)), pa.array(doc_ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return vectors.mapInArrow(searched, "query int, doc_id bigint, score bigint")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each query, ranked in parts first."""
    order = F.desc("score"), F.asc("doc_id")
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= top)
    return parts.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= top).drop("part")


def _search_block(docs: DataFrame, items: list, top: int, folder: str) -> DataFrame:
    """(query, doc_id, score, rank) for the items, numbered as listed."""
    spark = docs.sparkSession
    words = [sorted(set(terms_of(" ".join(item["texts"])))) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted({term for terms in words for term in terms}))}
    term_vectors(docs, vocabulary).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    counts = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    held = {r["term"]: r["documents"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents")).collect()}
    weight = lambda term: math.floor(1000 * math.log((2 * counts.documents + 2) / (2 * held.get(term, 0) + 1)))
    weights = np.array([weight(i) for i in range(len(vocabulary))], np.float64)
    terms = [np.array([vocabulary[term] for term in own], np.int64) for own in words]
    queries = Queries(terms, weights, counts.documents, counts.words, np.zeros(len(items)))

    share = max(1, counts.documents // SAMPLE)
    sample = vectors.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(share)) == 0)
    last = {r["query"]: r["score"] for r in _ranked(_found(sample, queries, top), top).where(F.col("rank") == top).collect()}
    least = np.array([last.get(query, 0) for query in range(len(items))], np.float64)
    return _ranked(_found(vectors, Queries(terms, weights, counts.documents, counts.words, least), top), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    in lower case.  A term weighs 1000 ln((2N + 2) / (2 df + 1)), rounded down,
    with N documents that have terms and df that hold this one.  A document's
    share in it grows with its occurrences and shrinks with the document's
    length against the mean.  Only scores above 0 count, and equal ones rank
    by doc_id.  Null and empty texts match nothing; rows of one item_id are one
    item; repeated documents are ranked each; empty tables give no rows.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "search")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // QUERY_BYTES))
    grouped = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    for block in range(blocks):
        own = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        kind = items.select("item_id").schema["item_id"].dataType.simpleString()
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(own)], f"query int, item_id {kind}")
        found = _search_block(docs, own, top, f"{folder}/vectors-{block}")
        found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/found/{block}")
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/found")
