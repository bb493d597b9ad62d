"""Mine phrases whose words occur together far more often than apart.

The corpus is cut into shards of word ids.  A phrase can't be more frequent than
its parts.  Words are therefore counted over the whole corpus first, then pairs
of frequent words by their hashes.  What is frequent reaches the shards as a
filter of fixed size; a false hit costs a little work and changes no count.
Shards are cut wherever a rare word or pair stands.

Each shard gets an FM-index: its word sequence in Burrows-Wheeler order, in which
all places of a phrase are one interval of rows.  Mapping an interval's preceding
words back into the order extends it to the left, so phrases come out level by
level with their counts.  Only the longest ones leave the shard.  Those that end
in the same two words meet in one group, where shorter phrases are counted as
endings of longer ones.  So each place in the corpus is shuffled at most once,
however many phrases are frequent.

Counts of one-word extensions, to the left and to the right, tell which phrases
are mere pieces of longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, shared_folder

LEAST = 30
LONGEST = 4
TOP = 2000
COVERED_PERCENT = 80
SHARD_WORDS = 1_000_000
BATCH_SHARDS = 2  # shards that a task holds at a time
GROUP_WORDS = 4_000_000  # places in the corpus whose phrases are counted together
HELD_PAIRS = 4_000_000  # pairs that a task gathers before it hands them on
BLOCK_BITS, REST_BITS = 10, 26  # of a pair's hash: what deals pairs to groups, and what tells them apart there
FILTER_BITS = 27  # the filter takes 2**27 bits, 16 MB
SALTS = 64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, every end of a piece as a newline, tabs as spaces.
_PLAIN = bytes(10 if b in _ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
SHARDS = "lang string, words array<string>, counts array<bigint>, sequence binary"


class _Numbers(dict):
    """Words numbered from 1 as they come; 0 ends a piece and -1 is no word."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": -1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) - 1
        return number


def word_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Texts as shards of one language each: words, their counts, and their numbers in sequence.

    Zeros in the sequence part the pieces.  A text is never cut, so a shard
    holds ``shard_words`` or a little more, or one longer text.
    """

    def shard(lang: str, numbers: _Numbers, parts: list[np.ndarray]) -> pa.RecordBatch:
        sequence = np.concatenate([*parts, np.zeros(1, np.int32)])
        words = [word.decode("utf-8", "replace") for word in numbers if numbers[word] > 0]
        counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
        columns = [[lang], [words], [counts], [sequence.tobytes()]]
        kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "words", "counts", "sequence"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                numbers, parts = open_shards.setdefault(lang, (_Numbers(), []))
                plain = text.as_py().encode("utf-8", "replace").translate(_PLAIN)
                found = plain.replace(b"\n", b" \n ").split(b" ")
                sequence = np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))
                parts += [sequence[sequence >= 0], np.zeros(1, np.int32)]
                held += len(parts[-2])
                if held >= shard_words:
                    yield from (shard(lang, *held_shard) for lang, held_shard in open_shards.items())
                    open_shards, held = {}, 0
        yield from (shard(lang, *held_shard) for lang, held_shard in open_shards.items())

    columns = F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    return docs.select(*columns).mapInArrow(cut, SHARDS)


class PhraseIndex:
    """FM-index of a word sequence for phrases of up to ``longest`` words."""

    def __init__(self, sequence: np.ndarray, longest: int):
        rank, known = sequence.astype(np.int64), 1
        while known < longest:
            pair = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -known)
            known *= 2
            if known < longest:
                rank = np.unique(pair, return_inverse=True)[1]
            else:
                rank = pair
        order = np.argsort(rank, kind="stable")
        self.first = sequence[order]
        preceding = sequence[order - 1]
        # Row j continues in row following[j]: its first word is the one before that row.
        self.following = np.argsort(preceding, kind="stable")
        self.inside = np.full(len(sequence), -1)  # the interval a row lies in

    def _intervals(self, parent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of rows with one first word and one parent: start, count, and the run of each row."""
        valid = (self.first > 0) & (parent >= 0)
        fresh = np.ones(len(parent), bool)
        fresh[1:] = (self.first[1:] != self.first[:-1]) | (parent[1:] != parent[:-1])
        run = np.cumsum(fresh) - 1
        starts = np.flatnonzero(fresh)
        kept = valid[starts]
        number = np.where(kept, np.cumsum(kept) - 1, -1)
        counts = np.diff(np.append(starts, len(parent)))
        return starts[kept], counts[kept], number[run]

    def words(self) -> np.ndarray:
        """The distinct words, one per row of the result."""
        starts, self.counts, self.inside = self._intervals(np.zeros(len(self.first), np.int64))
        self.phrases = self.first[starts][:, None]
        return self.phrases

    def extend_left(self) -> np.ndarray:
        """Go on to the phrases one word longer; returns which phrase each of them extends."""
        parent = self.inside[self.following]
        starts, self.counts, self.inside = self._intervals(parent)
        self.phrases = np.column_stack([self.first[starts], self.phrases[parent[starts]]])
        return parent[starts]

    def endings(self, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Each place's phrase of ``longest`` words, or of all before it in its piece, and counts.

        Phrases are written from their last word back, with zeros after the
        first.  Single words are left out.
        """
        found = []
        self.words()
        for size in range(2, longest + 1):
            phrases, counts = self.phrases, self.counts
            extended = np.bincount(self.extend_left(), self.counts, len(phrases)).astype(np.int64)
            if size > 2:
                found.append((phrases[counts > extended], (counts - extended)[counts > extended]))
        found.append((self.phrases, self.counts))
        padded = [np.pad(phrases[:, ::-1], ((0, 0), (0, longest - phrases.shape[1]))) for phrases, _ in found]
        return np.concatenate(padded), np.concatenate([counts for _, counts in found])


def _word_hashes(words: list[str]) -> np.ndarray:
    """Hashes by word number, as Spark's xxhash64 gives them; 0 for the end of a piece."""
    hashes = [0, *(xxhash.xxh64_intdigest(word.encode("utf-8"), seed=42) for word in words)]
    return np.array(hashes, np.uint64)


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from their words' hashes, one phrase a row."""
    mixed = words[:, 0]
    for column in words.T[1:]:
        mixed = ((mixed * _MIX) ^ column) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _pair_hashes(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Hashes of each word of a sequence with the next."""
    return _phrase_hashes(np.column_stack([hashes[numbers[:-1]], hashes[numbers[1:]]]))


def _filter(keys: DataFrame):
    """A broadcast bit per possible ending of ``key``, set for those present."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bits = keys.groupBy(F.shiftright(place, 6).cast("int").alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
    table = bits.toArrow()  # at most 2**21 rows
    filled = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    filled[table.column("slot").to_numpy()] = table.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(filled.view(np.uint64))


def _marked(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (filled[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _frequent_sequence(words: pa.Scalar, sequence: pa.Scalar, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard's word hashes and its sequence, rare words as ends of pieces."""
    hashes = _word_hashes(words.as_py())
    known = _marked(frequent, hashes)
    known[0] = False
    numbers = np.frombuffer(sequence.as_buffer(), np.int32)
    numbers = np.where(known[numbers], numbers, 0)
    doubled = (numbers[1:] == 0) & (numbers[:-1] == 0)
    return hashes, numbers[np.append(True, ~doubled)]


def _packed(columns: np.ndarray) -> bytes:
    """Small numbers, compressed: all lowest bytes of a column first, then the next ones."""
    parts = columns.astype(np.int32).view(np.uint8).reshape(*columns.shape, 4)
    return pa.compress(parts.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, columns: int, size: int) -> np.ndarray:
    parts = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * columns * size, "zstd"), np.uint8)
    return np.ascontiguousarray(parts.reshape(columns, 4, size).transpose(0, 2, 1)).view(np.int32)[..., 0]


def _summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order, one a column, and their counts."""
    order = np.lexsort(phrases[::-1])
    phrases, counts = phrases[:, order], counts[order]
    starts = np.flatnonzero(np.append(True, (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)))
    return phrases[:, starts], np.add.reduceat(counts, starts)


def _frequent_pairs(shards: DataFrame, frequent, least: int) -> DataFrame:
    """(key): ends of the hashes of word pairs found ``least`` times.

    Pairs that share these bits count as one, which can only let more pass.
    Sorted hashes lie close together, so their distances take few bytes.
    """

    def blocks(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        block = keys >> REST_BITS
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        gaps = np.diff(keys, prepend=0)
        gaps[starts] = keys[starts] & ((1 << REST_BITS) - 1)
        ends = np.append(starts[1:], len(keys))
        packed = [_packed(np.stack([gaps[start:end], counts[start:end]])) for start, end in zip(starts, ends)]
        return pa.RecordBatch.from_arrays([pa.array(block[starts]), pa.array(ends - starts), pa.array(packed, pa.binary())], names=["block", "size", "pairs"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs = [], 0
        for batch in batches:
            for words, sequence in zip(batch.column("words"), batch.column("sequence")):
                hashes, numbers = _frequent_sequence(words, sequence, frequent.value)
                found = _pair_hashes(hashes, numbers)[(numbers[:-1] > 0) & (numbers[1:] > 0)]
                held.append((found & np.uint64((1 << BLOCK_BITS + REST_BITS) - 1)).astype(np.int64))
                pairs += len(found)
                if pairs >= HELD_PAIRS:
                    yield blocks(held)
                    held, pairs = [], 0
        if pairs:
            yield blocks(held)

    def counted(group: pa.Table) -> pa.Table:
        sizes = group.column("size").to_pylist()
        gaps, counts = np.concatenate([_unpacked(packed, 2, size) for packed, size in zip(group.column("pairs"), sizes)], axis=1)
        rests = np.concatenate([np.cumsum(part) for part in np.split(gaps.astype(np.int64), np.cumsum(sizes)[:-1])])
        (rests,), times = _summed(rests[None], counts.astype(np.int64))
        return pa.table({"key": (group.column("block")[0].as_py() << REST_BITS) + rests[times >= least]})

    lists = shards.select("words", "sequence").mapInArrow(dealt, "block bigint, size bigint, pairs binary")
    return lists.groupBy("block").applyInArrow(counted, "key bigint")


def _linked_sequence(hashes: np.ndarray, numbers: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The sequence with an end of a piece between words that are no frequent pair, and without lone words."""
    linked = (numbers[:-1] > 0) & (numbers[1:] > 0)
    linked[linked] = _marked(pairs, _pair_hashes(hashes, numbers)[linked])
    after, before = np.append(linked, False), np.append(False, linked)
    kept = after | before
    numbers, last = numbers[kept], np.flatnonzero(~after[kept])
    return np.append(np.insert(numbers, last + 1, 0), 0).astype(np.int32)


def _dealt_phrases(shards: DataFrame, frequent, pairs, longest: int) -> DataFrame:
    """(lang, part, words, size, phrases): a shard's longest phrases, dealt by their last two words.

    ``phrases`` holds ``size`` phrases and their counts column by column, as
    numbers of the row's own ``words``.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, n, words, sequence in zip(batch.column("lang").to_pylist(), batch.column("n").to_pylist(), batch.column("words"), batch.column("sequence")):
                hashes, numbers = _frequent_sequence(words, sequence, frequent.value)
                numbers = _linked_sequence(hashes, numbers, pairs.value)
                phrases, counts = PhraseIndex(numbers, longest).endings(longest)
                part = (_phrase_hashes(hashes[phrases[:, :2]]) % np.uint64(n // GROUP_WORDS + 1)).astype(np.int64)
                order = np.lexsort((phrases[:, 1], phrases[:, 0], part))
                phrases, counts, part = phrases[order], counts[order], part[order]
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                rows = []
                for start, end in zip(starts, np.append(starts[1:], len(part))):
                    used, own = np.unique(np.append(0, phrases[start:end].T), return_inverse=True)
                    columns = np.append(own[1:], counts[start:end]).reshape(longest + 1, -1)
                    written = " ".join(words.values.take(pa.array(used[1:] - 1)).to_pylist())
                    rows.append((lang, int(part[start]), written, int(end - start), _packed(columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["lang", "part", "words", "size", "phrases"])

    return shards.select("lang", "n", "words", "sequence").mapInArrow(dealt, "lang string, part bigint, words string, size bigint, phrases binary")


def _frequent_phrases(dealt: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, times) of all phrases of two words and more found ``least`` times."""

    def counted(group: pa.Table) -> pa.Table:
        numbers: dict[str, int] = {}
        held, places, most = [], 0, 2 * GROUP_WORDS
        for words, size, packed in zip(*(group.column(name) for name in ("words", "size", "phrases"))):
            known = np.array([0, *(numbers.setdefault(word, len(numbers) + 1) for word in words.as_py().split(" "))], np.int32)
            columns = _unpacked(packed, longest + 1, size.as_py())
            held.append((known[columns[:-1]], columns[-1].astype(np.int64)))
            places += len(columns[-1])
            if places > most:
                held = [_summed(*(np.concatenate(column, axis=-1) for column in zip(*held)))]
                places = len(held[0][1])
                most = max(most, 2 * places)
        phrases, counts = _summed(*(np.concatenate(column, axis=-1) for column in zip(*held)))
        written = np.array(["", *numbers], object)
        found, times = [], []
        for size in range(longest, 1, -1):
            phrases, counts = _summed(phrases[:size], counts) if size < longest else (phrases, counts)
            often = (counts >= least) & (phrases[-1] > 0)
            found += map(" ".join, written[phrases[::-1, often].T])
            times.append(counts[often])
        return pa.table({"lang": pa.repeat(group.column("lang")[0], len(found)), "phrase": pa.array(found, pa.string()), "times": np.concatenate(times)})

    return dealt.groupBy("lang", "part").applyInArrow(counted, "lang string, phrase string, times bigint")


@contextmanager
def small_batches(spark: SparkSession):
    """Hand tasks BATCH_SHARDS rows at a time, since a row is a whole shard."""
    keys = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {key: spark.conf.get(key) for key in keys}
    for key in keys:
        spark.conf.set(key, str(BATCH_SHARDS))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """How often words and phrases occur by language, and all words of each language.

    The first table has lang, phrase, size (its words) and times, for single
    words and phrases of up to ``longest`` words found ``least`` times or more;
    the second has lang and n.  Phrases never run over the end of a piece.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "phrases")
    word_shards(docs).write.option("compression", "zstd").parquet(folder)
    shards = spark.read.parquet(folder)
    sizes = pinned(shards.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n")))
    each = shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = pinned(each.groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("times")).where(F.col("times") >= least))
    frequent = _filter(words.select(F.xxhash64("phrase").alias("key")))
    with small_batches(spark):
        pairs = pinned(_frequent_pairs(shards, frequent, least))
    pairs = _filter(pairs)
    with small_batches(spark):
        dealt = _dealt_phrases(shards.join(F.broadcast(sizes), "lang"), frequent, pairs, longest)
        phrases = pinned(_frequent_phrases(dealt, least, longest))
    return words.unionByName(phrases).select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "times"), sizes


def _part(first: Column | int, count: Column | int) -> Column:
    """``count`` words of a phrase from its word number ``first``."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score, extended.

    ``a`` is how often the phrase occurs and ``l`` and ``r`` how often the two
    parts of its weakest cut do; score is 2,000,000 a / (l + r), rounded down.
    ``extended`` is the count of the phrase's most frequent extension by one
    word on either side.  A phrase drops out when that reaches
    ``covered_percent`` of its own.  Null texts are empty and null languages
    are ``und``; repeated rows count like any others; an empty table gives no
    rows.
    """
    counted, sizes = phrase_counts(docs, least, longest)
    candidates = counted.where("size > 1")
    shorter = F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1)))
    # The most frequent longer phrase around another is at most one word longer.
    extended = candidates.where("size > 2").select("lang", "times", shorter.alias("phrase")).groupBy("lang", "phrase").agg(F.max("times").alias("extended"))
    whole = lambda c: F.col(c).cast("decimal(20,0)")
    open_ones = candidates.join(extended, ["lang", "phrase"], "left").withColumn("extended", F.coalesce("extended", F.lit(0)))
    open_ones = open_ones.where(whole("extended") * 100 < whole("times") * covered_percent)

    cuts = open_ones.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = _part(1, F.col("first")), _part(F.col("first") + 1, F.col("size") - F.col("first"))
    part = counted.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l"))
    cuts = cuts.withColumn("left", left).withColumn("right", right).join(part, ["lang", "left"])
    cuts = cuts.join(part.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(cast(times as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)"))
    weakest = cuts.groupBy("lang", "phrase", F.col("times").alias("a"), "extended").agg(F.min(F.struct("score", "first", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "extended")

    best = F.desc("score"), F.desc("a"), F.col("phrase")
    # One language may hold nearly all phrases: rank them in parts first.
    parts = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes) if sizes.count() <= 100_000 else sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "extended")
