"""Grade how toxic documents are by cumulative-link ordinal regression.

One weight per word is shared by all ordered thresholds: the chance that a
document's grade is at most k is ``sigmoid(threshold[k] - words . weights)``.
The result is the expected grade, from 0 (clean) to 3.

Labels only flag a document as toxic, so the grades of flagged documents are
set from the text: its share of words that mark flagged documents, split at
the terciles.  The model is fitted on a bounded sample of labelled documents
and applied to whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned, texts

SAMPLE_DOCUMENTS = 20_000
VOCABULARY = 2_000
MIN_DOCUMENTS = 5
GRADES = 4
WORD = re.compile(r"[^\W\d_]+")
SCHEMA = "doc_id bigint, expected_severity double, toxic_probability double, severity int, toxic boolean"


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, text: str) -> np.ndarray:
        """Chances that the grade is over 0, over 1, ..."""
        found = WORD.findall(text.lower())
        hits = Counter(filter(self.weights.__contains__, found))
        total = sum(self.weights[word] * strength(n, len(found)) for word, n in hits.items())
        return 1 - sigmoid(self.thresholds - total)


def strength(times: int, of_words: int) -> float:
    """Value of a word's feature: that it occurs, and how densely."""
    return 1.0 + np.log1p(100.0 * times / max(1, of_words))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, steps: int = 400, decay: float = 1e-4):
    """Weights and ascending thresholds that maximise the likelihood of ``grades``.

    ``rows``, ``columns`` and ``values`` hold the non-zero features.
    """
    n, cuts = len(grades), GRADES - 1
    shares = np.clip([np.mean(grades <= k) for k in range(cuts)], 1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(shares / (1 - np.array(shares))) + 0.01 * np.arange(cuts))
    gaps = np.log(np.maximum(np.diff(start), 0.05))
    params = np.concatenate([np.zeros(width), start[:1], gaps])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:width], np.cumsum(np.concatenate([params[width : width + 1], np.exp(params[width + 1 :])]))
        score = np.bincount(rows, values * weights[columns], n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below, upto = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(upto - below, 1e-9)
        slope_upto, slope_below = upto * (1 - upto) / chance, below * (1 - below) / chance
        by_score = (slope_upto - slope_below) / n
        by_edge = np.bincount(grades, slope_below, GRADES)[1:] / n - np.bincount(grades, slope_upto, GRADES)[:-1] / n
        tail = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, values * by_score[rows], width) + decay * weights, tail[:1], tail[1:] * np.exp(params[width + 1 :])])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        params = params - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return params[:width], np.cumsum(np.concatenate([params[width : width + 1], np.exp(params[width + 1 :])]))


def fit(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> SeverityModel:
    """Fit on about ``documents`` labelled documents, chosen by hash.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are left
    out.  Without flagged or without clean examples every text gets grade 0.
    """
    flags = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = max(1, flags.count() // documents)
    flags = flags.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    found = F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "")
    sample = pinned(texts(docs).join(F.broadcast(flags), "doc_id").select("toxic", found.alias("words")))
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not (sizes.get(0) and sizes.get(1)):
        return SeverityModel({}, np.full(GRADES - 1, 40.0))

    occurs = sample.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.sum("toxic").alias("flagged"), F.count("*").alias("all"))
    rate = F.lit(sizes[1] / (sizes[0] + sizes[1]))
    surprise = (F.col("flagged") - F.col("all") * rate) / F.sqrt(F.col("all") * rate * (1 - rate))
    ranked = occurs.where(F.col("all") >= MIN_DOCUMENTS).withColumn("surprise", surprise).orderBy(F.desc(F.abs("surprise")), "word").limit(VOCABULARY).collect()
    vocabulary = {r["word"]: i for i, r in enumerate(ranked)}
    marking = {r["word"] for r in ranked if r["surprise"] > 5 and r["flagged"] > 0.5 * r["all"]}
    known = F.array(*[F.lit(w) for w in vocabulary])
    hits = sample.select("toxic", F.size("words").alias("n"), F.array_intersect("words", known).alias("some"), "words")
    hits = hits.select("toxic", "n", F.when(F.size("some") > 0, F.filter("words", lambda w: F.array_contains("some", w))).alias("found")).collect()

    counted = [Counter(r.found or []) for r in hits]
    flagged = np.array([r.toxic for r in hits])
    density = np.array([sum(c for w, c in words.items() if w in marking) / max(1, r.n) for words, r in zip(counted, hits)])
    cuts = np.quantile(density[flagged == 1], [1 / 3, 2 / 3])
    grades = np.where(flagged == 1, 1 + np.searchsorted(cuts, density, side="left"), 0)
    rows = np.array([i for i, words in enumerate(counted) for _ in words], dtype=np.int64)
    columns = np.array([vocabulary[w] for words in counted for w in words], dtype=np.int64)
    values = np.array([strength(c, r.n) for words, r in zip(counted, hits) for c in words.values()])
    weights, thresholds = fit_ordinal(rows, columns, values, grades, len(vocabulary))
    return SeverityModel({w: float(weights[i]) for w, i in vocabulary.items() if abs(weights[i]) > 0.05}, thresholds)


def grade(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per row: doc_id, expected_severity, toxic_probability, severity, toxic.

    ``severity`` is the likeliest grade and ``toxic`` says whether a grade
    over 0 is likelier than 0.  A null text counts as empty, and an empty
    one has the score of a text without known words.
    """

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(text.as_py()) for text in batch.column("text")]).reshape(-1, GRADES - 1)
            chances = -np.diff(np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(chances.argmax(axis=1).astype("int32")), pa.array(above[:, 0] >= 0.5)],
                names=["doc_id", "expected_severity", "toxic_probability", "severity", "toxic"],
            )

    return texts(docs).mapInArrow(graded, SCHEMA)
