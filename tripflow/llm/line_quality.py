"""Judge document quality line by line with a linear-chain random field.

Every line of a text is good or bad.  The field sees the form of a line and
of its neighbours (letter case, punctuation, digits, repetition, length) and
how labels follow each other.  Forward-backward gives each line's chance to
be good, and the mean of these, weighted by line length, is the document's
quality before calibration.

Labels exist for documents only.  Training starts with the document's label
on all its lines; then the good-looking lines of bad documents are relabelled
and the field is fitted again.  All labelled documents train, in blocks of
bounded size side by side; the mean of the blocks' parameters is the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import texts

BLOCK_DOCUMENTS = 6_000  # labelled documents that a task fits at once, up to twice as many
BROADCAST_LABELS = 1_000_000
TRAINING_LINES = 64  # longer documents train as several sequences
TRAINING_SEQUENCES = 1_000  # judged at once
CHUNK = 2_000_000  # characters judged at once
SCHEMA = "doc_id bigint, score double"

_UPPER, _LOWER, _DIGIT, _SPACE, _MARK, _BAR = range(6)
_CLASS = np.full(256, _LOWER, np.uint8)
for _code in range(128):
    _char = chr(_code)
    _CLASS[_code] = (
        _UPPER if _char.isupper() else _LOWER if _char.islower() else _DIGIT if _char.isdigit() else _SPACE if _char.isspace() else _BAR if _char in "|\t" else _MARK
    )


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line alone, and its length in bytes plus 1."""
    encoded = [line.encode("utf-8", "replace") + b"\n" for line in lines]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    classes = _CLASS[np.frombuffer(b"".join(encoded), np.uint8)]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    share = np.stack([np.add.reduceat((classes == c).astype(np.int32), starts) for c in (_UPPER, _DIGIT, _SPACE, _MARK, _BAR)], axis=1) / sizes[:, None]
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    repeated = 1 - distinct / np.maximum(n_words, 1)
    out = np.column_stack([
        np.ones(len(lines)), share, np.minimum(share * 8, 1.0), repeated, repeated > 0.7, np.log1p(sizes) / 8, np.log1p(n_words) / 6, n_words == 0,
    ])
    return out.astype(np.float64), sizes


def with_neighbours(features: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the lines before and after it (zeros at the ends)."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([features, before, after])


def marginals(potential: np.ndarray, present: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded sequences.

    ``potential`` (n, t) scores the good label of each line, ``step`` (2, 2)
    the label changes.  Returns each line's chance to be good and the
    expected number of each label change.
    """
    n, length = potential.shape
    local = np.exp(np.stack([np.zeros_like(potential), np.clip(potential, -30, 30)], axis=2))
    local /= local.sum(axis=2, keepdims=True)
    change = np.exp(step)
    forward, backward = np.empty((n, length, 2)), np.ones((n, length, 2))
    state = local[:, 0]
    forward[:, 0] = state / state.sum(axis=1, keepdims=True)
    for t in range(1, length):
        state = (forward[:, t - 1] @ change) * local[:, t]
        state /= state.sum(axis=1, keepdims=True)
        forward[:, t] = np.where(present[:, t, None], state, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        state = (backward[:, t + 1] * local[:, t + 1]) @ change.T
        state /= state.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(present[:, t + 1, None], state, 1.0)
    both = forward * backward
    good = both[:, :, 1] / both.sum(axis=2)
    pairs = forward[:, :-1, :, None] * change[None, None] * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return good, (pairs * present[:, 1:, None, None]).sum(axis=(0, 1))


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    step: np.ndarray
    slope: float
    offset: float

    def qualities(self, documents: list[str]) -> np.ndarray:
        """Length-weighted mean chance of good lines, per document."""
        split = [text.split("\n") for text in documents]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        features, sizes = line_features([line for lines in split for line in lines])
        ends = np.cumsum(counts)
        starts = ends - counts
        potential = with_neighbours(features, starts, ends - 1) @ self.weights
        out = np.empty(len(documents))
        # Documents of like length run together, so little is padded.
        order = np.argsort(counts, kind="stable")
        width = np.ceil(np.log2(counts[order] + 1)).astype(int)
        for w in np.unique(width):
            group = order[width == w]
            at = starts[group, None] + np.arange(counts[group].max())
            present = at < ends[group, None]
            at = np.minimum(at, len(potential) - 1)
            good, _ = marginals(potential[at], present, self.step)
            weight = sizes[at] * present
            out[group] = (good * weight).sum(axis=1) / weight.sum(axis=1)
        return out

    def scores(self, documents: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.qualities(documents) + self.offset, -40, 40)))


def fit_field(documents: list[str], good: np.ndarray, rounds: int = 3, steps: int = 120) -> LineModel:
    """Fit the field and its calibration to documents labelled good (1) or bad (0)."""
    split = [text.split("\n") for text in documents]
    features, owner, first, last = [], [], [], []
    for i, lines in enumerate(split):
        for at in range(0, len(lines), TRAINING_LINES):
            part = lines[at : at + TRAINING_LINES]
            first.append(len(owner))
            owner.extend([i] * len(part))
            last.append(len(owner) - 1)
    several = range(0, len(documents), 200)
    features = np.vstack([line_features([line for lines in split[i : i + 200] for line in lines])[0] for i in several])
    owner, first, last = np.array(owner), np.array(first), np.array(last)
    inputs = with_neighbours(features, first, last)
    # Sequences of like length run together, a bounded number at once.
    widths = np.ceil(np.log2(last - first + 2)).astype(int)
    groups = []
    for width in np.unique(widths):
        alike = np.flatnonzero(widths == width)
        for part in np.array_split(alike, -(-len(alike) // TRAINING_SEQUENCES)):
            at = first[part, None] + np.arange((last - first)[part].max() + 1)
            groups.append((np.minimum(at, last[part, None]), at <= last[part, None]))

    def judged() -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be good, and the expected label changes."""
        potential, chance, expected = inputs @ weights, np.zeros(len(owner)), np.zeros((2, 2))
        for at, present in groups:
            good_lines, changes_of = marginals(potential[at], present, step)
            chance[at[present]] = good_lines[present]
            expected += changes_of
        return chance, expected

    balance = np.where(good[owner] == 1, 0.5 / max(good.mean(), 1e-6), 0.5 / max(1 - good.mean(), 1e-6))
    label = good[owner].astype(float)
    weights, step = np.zeros(inputs.shape[1]), np.zeros((2, 2))
    for turn in range(rounds):
        changes = np.zeros((2, 2))
        for at, present in groups:
            seen = np.stack([1 - label[at], label[at]], axis=2)
            changes += np.einsum("nta,ntb,nt->ab", seen[:, :-1], seen[:, 1:], present[:, 1:].astype(float))
        moments = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
        for k in range(1, steps + 1):
            chance, expected = judged()
            gradient = np.concatenate([inputs.T @ ((label - chance) * balance) / len(owner) - 1e-4 * weights, ((changes - expected) / len(owner) - 1e-3 * step).ravel()])
            moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
            move = 0.1 * (moments[0] / (1 - 0.9**k)) / (np.sqrt(moments[1] / (1 - 0.99**k)) + 1e-8)
            weights, step = weights + move[:-4], step + move[-4:].reshape(2, 2)
        chance, _ = judged()
        worst = np.full(len(documents), np.inf)
        np.minimum.at(worst, owner, chance)
        label = np.where(good[owner] == 1, 1.0, (chance > 0.5) & (chance > worst[owner]))
    field = LineModel(weights, step, 1.0, 0.0)
    quality = np.concatenate([field.qualities(documents[i : i + 200]) for i in several])
    design, calibration = np.column_stack([quality, np.ones(len(quality))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ calibration, -40, 40)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        calibration = calibration + np.linalg.solve(curve, design.T @ (good - p) - 1e-2 * calibration)
    return LineModel(weights, step, *map(float, calibration))


def fit(docs: DataFrame, labels: DataFrame, block: int = BLOCK_DOCUMENTS) -> LineModel:
    """Fit on all labelled documents, in blocks of about ``block`` chosen by hash.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without either
    are left out.  Each task fits one block, so the texts stay on executors and
    only parameters come back.  Without examples of both, every document
    scores 0.5 or more and counts as good.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    count = known.count()
    blocks = max(1, count // block)
    examples = texts(docs).join(F.broadcast(known) if count <= BROADCAST_LABELS else known, "doc_id")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    examples = examples.repartitionById(blocks, place).sortWithinPartitions("doc_id", "text")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents_of, good = [], []
        for batch in batches:
            documents_of += batch.column("text").to_pylist()
            good += batch.column("quality").to_pylist()
        if len(set(good)) == 2:
            model = fit_field(documents_of, np.array(good))
            numbers = [*model.weights, *model.step.ravel(), model.slope, model.offset]
            yield pa.RecordBatch.from_arrays([pa.array([numbers], pa.list_(pa.float64()))], names=["model"])

    found = [row.model for row in examples.mapInArrow(fitted, "model array<double>").collect()]
    if not found:
        return LineModel(np.zeros(3 * line_features([""])[0].shape[1]), np.zeros((2, 2)), 0.0, 0.0)
    *weights, a, b, c, d, slope, offset = np.mean(found, axis=0).tolist()
    return LineModel(np.array(weights), np.array([[a, b], [c, d]]), slope, offset)


def _scores(texts_of: pa.Array, model: LineModel) -> np.ndarray:
    """Scores of one batch, judged in chunks of bounded size; a null text counts as empty."""
    found, chunk, size = [np.empty(0)], [], 0
    for text in texts_of:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size > CHUNK:
            found.append(model.scores(chunk))
            chunk, size = [], 0
    if chunk:
        found.append(model.scores(chunk))
    return np.concatenate(found)


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per row: doc_id and score, the chance that the document is good.

    A null text counts as empty, which is one empty line.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(_scores(batch.column("text"), model), pa.float64())], names=["doc_id", "score"])

    return texts(docs).mapInArrow(scored, SCHEMA)


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``least``, unchanged."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), model) >= least))

    return docs.mapInArrow(kept, docs.schema)
