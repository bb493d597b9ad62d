"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut into full sequences and one shorter
first piece, so what is left to pack is one piece per document.  How the
pieces pack depends only on how many there are of each length: a table with
one row per token count, whatever the corpus.

Bin completion works on that table.  It takes the largest piece left, lists
fillings of any number of pieces for the room beside it that no other filling
dominates, fullest first, and uses the best for as many sequences as the counts
allow.  The first packing to beat is that of best fit, and branches whose waste
already rules out beating the best so far are cut.

Lengths close to each other may not add up to full sequences, and then the
largest piece is a poor guide.  If bin completion stays above the lower bound on
a table of few lengths, the whole sequences of the best plan in fractions are
taken first, and bin completion packs what they leave.

Every sequence of the plan then draws its pieces by their number within their
length.
"""

from __future__ import annotations

import base64
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.corpus import shared_folder, texts

SEQUENCE = 1024
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000
BRANCHES = 3
STEPS = 2_500  # fillings the search may try
PIVOTS = 3_000  # sequences the plan in fractions may try
FEW_LENGTHS = 256  # up to which a plan in fractions is sought; its time grows with their cube
BROADCAST_ROWS = 2_000_000
PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, task int, number bigint"


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """Byte-level BPE from the JSON text of a tokenizer file.

    Added tokens keep their ids and split the text wherever they are written.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    described = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    # Ids follow the order of the merges, so they serve as ranks.
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def steady_tokenizer(vocabulary: str) -> Tokenizer:
    """The same ids at a third of the speed, for white space of any length."""
    return Tokenizer.from_str(vocabulary)


def encode(vocabulary: str, text: str) -> np.ndarray:
    """Token ids of ``text``."""
    # Matching a run of white space takes memory with its length.
    if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.array(steady_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
    return tokenizer(vocabulary).encode_to_numpy(text, allowed_special="all")


def fillings(counts: np.ndarray, room: int, most: int) -> list[list[int]]:
    """Up to ``most`` undominated fillings of ``room``, of any number of pieces, least waste first.

    One filling dominates another if it has a larger piece in place of one, or
    a piece more.
    """
    fits = np.flatnonzero(counts[: room + 1])
    if not len(fits):
        return [[]]
    if fits[-1] == room:
        return [[room]]
    larger = fits[2 * fits >= room][::-1]
    paired = larger[(counts[room - larger] > 0) & ((2 * larger != room) | (counts[larger] > 1))]
    if len(paired) >= most:
        return [[int(a), int(room - a)] for a in paired[:most]]

    # Subset sums: the fewest pieces for every sum, and which parcels of equal pieces lower them.
    parcels = []
    for size in fits.tolist():
        left, times = min(int(counts[size]), room // size), 1
        while left:
            times = min(times, left)
            parcels.append((size, times))
            left -= times
            times *= 2
    fewest = np.full(room + 1, room + 1)
    fewest[0] = 0
    lowers = np.zeros((len(parcels), room + 1), bool)
    for lower, (size, times) in zip(lowers, parcels):
        with_parcel = fewest[: room + 1 - size * times] + times
        np.less(with_parcel, fewest[size * times :], out=lower[size * times :])
        np.minimum(with_parcel, fewest[size * times :], out=fewest[size * times :])

    found: list[list[int]] = []
    for total in np.flatnonzero(fewest <= room)[:0:-1].tolist():
        waste = room - total
        filling: list[int] = []
        last = len(parcels)
        while total:
            last = int(np.flatnonzero(lowers[:last, total])[-1])
            size, times = parcels[last]
            filling += [size] * times
            total -= size * times
        used = Counter(filling)
        spare = lambda low, high: any(counts[size] > used[size] for size in fits[np.searchsorted(fits, low) : np.searchsorted(fits, high, "right")].tolist())
        if waste and (spare(1, waste) or any(spare(size + 1, size + waste) for size in used)):
            continue
        found.append(filling)
        if len(found) == most:
            break
    return found


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Largest pieces first, each into the fullest sequence with room for it."""
    by_room: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for size in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[size]), size
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            if room == capacity:
                full, rest = divmod(left, capacity // size)
                if full:
                    by_room[capacity % size].append(([size] * (capacity // size), full))
                if rest:
                    by_room[capacity - rest * size].append(([size] * rest, 1))
                break
            sequence, times = by_room[room].pop()
            used = min(left, times)
            if used < times:
                by_room[room].append((sequence, times - used))
            by_room[room - size].append(([*sequence, size], used))
            left -= used
            if room - size >= size:
                room -= size
    return [group for groups in by_room for group in groups]


def complete_bins(start: np.ndarray, capacity: int, bound: int) -> list[tuple[list[int], int]]:
    """Bin completion: (lengths in one sequence, number of such sequences)."""
    total = int((start * np.arange(capacity + 1)).sum())
    incumbent = best_fit(start, capacity)
    fewest, best = sum(times for _, times in incumbent), None
    if fewest <= bound:
        return incumbent
    open_branches = [(start, [], 0, 0)]  # counts left, plan as a chain, sequences, waste
    steps = 0
    while open_branches:
        counts, chain, used, waste = open_branches.pop()
        while counts.any():
            steps += 1
            if waste + total > (fewest - 1) * capacity or steps > STEPS:
                break
            largest = int(np.flatnonzero(counts)[-1])
            counts[largest] -= 1
            options = fillings(counts, capacity - largest, BRANCHES)
            counts[largest] += 1
            following = []
            for filling in options:
                sequence = [largest, *filling]
                times = min(int(counts[size]) // need for size, need in Counter(sequence).items())
                left = counts.copy()
                for size in sequence:
                    left[size] -= times
                following.append((left, [chain, (sequence, times)], used + times, waste + times * (capacity - sum(sequence))))
            open_branches.extend(reversed(following[1:]))
            counts, chain, used, waste = following[0]
        else:
            if used < fewest:
                fewest, best = used, chain
        if fewest <= bound or steps > STEPS:
            break
    if best is None:
        return incumbent
    plan = []
    while best:
        best, step = best
        plan.append(step)
    return plan[::-1]


def relaxed_plan(counts: np.ndarray, capacity: int) -> tuple[list[tuple[list[int], float]], int]:
    """The best plan in fractions of sequences, and the least number of whole ones.

    Each pivot of the simplex method prices the lengths and brings in the
    sequence worth most.  After PIVOTS of them the plan still holds every piece, but
    the bound is the one that its prices prove.
    """
    sizes = np.flatnonzero(counts)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    alike = capacity // sizes
    columns = np.diag(alike)  # one column per sequence in the plan
    inverse = np.diag(1 / alike)
    amounts = counts[sizes] / alike
    bound = 0.0
    for _ in range(PIVOTS):
        prices = inverse.sum(axis=0)
        worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes[0]), capacity + 1):
            values = worth[room - sizes[: fitting[room]]] + prices[: fitting[room]]
            at = int(values.argmax())
            worth[room], last[room] = (values[at], at) if values[at] > worth[room - 1] else (worth[room - 1], -1)
        bound = max(bound, float(prices @ counts[sizes]) / max(1.0, worth[capacity]))
        if worth[capacity] <= 1 + 1e-9 or amounts.sum() <= np.ceil(bound - 1e-6):
            break
        column, room = np.zeros(len(sizes), np.int64), capacity
        while room >= sizes[0]:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= int(sizes[last[room]])
        change = inverse @ column
        ratios = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaves = int(ratios.argmin())
        step = max(0.0, ratios[leaves])
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        columns[:, leaves] = column
    return [(np.repeat(sizes, columns[:, i])[::-1].tolist(), amount) for i, amount in enumerate(amounts.tolist())], int(np.ceil(bound - 1e-6))


def plan_sequences(lengths: dict[int, int], capacity: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences), few sequences in all."""
    start = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        start[length] = count
    total = int((start * np.arange(capacity + 1)).sum())
    # No sequence holds more than k pieces longer than 1 / (k + 1) of it.
    bound = max(-(-total // capacity), *(-(-int(start[capacity // (k + 1) + 1 :].sum()) // k) for k in range(1, capacity + 1)))
    plan = complete_bins(start, capacity, bound)
    fewest = sum(times for _, times in plan)
    if fewest <= bound or len(lengths) > FEW_LENGTHS:
        return plan
    relaxed, least = relaxed_plan(start, capacity)
    if fewest <= least:
        return plan
    whole = [(sequence, int(amount + 1e-6)) for sequence, amount in relaxed if amount + 1e-6 >= 1]
    left = start.copy()
    for sequence, times in whole:
        for size in sequence:
            left[size] -= times
    whole += complete_bins(left, capacity, max(bound, least) - sum(times for _, times in whole))
    return min(plan, whole, key=lambda p: sum(times for _, times in p))


def _pieces(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int) -> DataFrame:
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # under 2 MB

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, numbers = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(vocabulary.value, text.as_py()), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + capacity] if piece else ids[:first]
                    rows.append((doc_id, piece, start, len(part), part.tobytes(), task, numbers[len(part)]))
                    numbers[len(part)] += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                names = [field.split()[0] for field in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    return texts(docs).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, vocabulary_path: str, end_id: int = 2, capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit integers; every document ends
    with ``end_id``.  ``offset`` is the piece's place in its sequence.  A null
    text counts as empty and is the end id alone; repeated rows are packed
    like any others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "packing")
    # Written once: a piece's number within its length must never change.
    _pieces(docs, vocabulary_path, end_id, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    lengths = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    ranges, taken, sequence = [], Counter(), 0
    for sizes, times in plan_sequences(lengths, capacity):
        offset = 0
        for size in sizes:
            ranges.append((size, taken[size], taken[size] + times, sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    # At most a few fillings per length, so a few thousand ranges.
    drawn = spark.createDataFrame(ranges, "length int, low bigint, high bigint, sequence bigint, offset bigint")
    drawn = F.broadcast(drawn.groupBy("length").agg(F.collect_list(F.struct("low", "high", "sequence", "offset")).alias("ranges")))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    if by_task.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.col("number") + F.col("base"))
    place = F.filter("ranges", lambda r: (r["low"] <= F.col("number")) & (F.col("number") < r["high"]))
    placed = numbered.join(drawn, "length").withColumn("range", F.element_at(place, 1))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids",
        (F.col("range.sequence") + F.col("number") - F.col("range.low")).alias("sequence_id"), F.col("range.offset").alias("offset"),
    )
