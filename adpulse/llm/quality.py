"""Quality rules for training text: fixed limits on length and repetition, then
a calibrated classifier learned from labelled documents.

The classifier is a logistic regression over hashed word n-grams and character
n-grams (taken on UTF-8 bytes). It is fitted in one task on a bounded sample of
labelled documents; documents are scored in Arrow batches where they lie, so
the corpus is neither shuffled nor collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.labelled import labelled_texts
from adpulse.llm.text_arrays import SPACED_WORD, Texts, byte_class, covered, find_words, mix, slices, window_hashes
from adpulse.sources.tables import table_path

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5
MAX_TRAINING_ROWS = 6_000
SLOTS = 1 << 18
_EPOCHS, _RATE, _BATCH = 12, 0.5, 64

_SYMBOLS = byte_class("##**$$%%&&||<<>>")
_WHITE = " \t\n\v\f\r"
_RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


class QualityModel(NamedTuple):
    """Weights by hash slot, and the two numbers that calibrate a margin."""

    weights: np.ndarray
    scale: float
    shift: float


def _features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: the hash slot of each occurrence, and where each text's begin."""
    words = find_words(texts, SPACED_WORD, lower=False)
    found = []
    for size in (1, 2):
        hashes, first = window_hashes(words, size)
        found.append((hashes + np.uint64(size), np.searchsorted(words.text[first], np.arange(len(texts) + 1))))
    data = texts.data.astype(np.uint64)
    for size in (3, 4):
        n = max(0, len(data) - size + 1)
        grams = np.full(n, size, np.uint64)
        for k in range(size):
            grams = (grams << np.uint64(8)) | data[k:n + k]
        whole = np.ones(n, bool)  # not those that run on into the next text
        for k in range(1, size):
            at = texts.offsets[1:-1] - k
            whole[at[(at >= 0) & (at < n)]] = False
        found.append((grams[whole], np.searchsorted(np.flatnonzero(whole), texts.offsets)))
    return [(mix(h) >> np.uint64(64 - 18), bounds) for h, bounds in found]


def _margins(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of features of the mean weight of a text's occurrences."""
    margin = np.zeros(len(texts))
    for slots, bounds in _features(texts):
        n = np.diff(bounds)
        if len(slots):  # each text is summed by itself, so its neighbours don't matter
            margin[n > 0] += np.add.reduceat(weights[slots], bounds[:-1][n > 0]) / n[n > 0]
    return margin


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(slots, values, label) of each training text."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in slices(batch["text"]):
            kinds = _features(texts)
            for i in range(len(texts)):
                slots = [s[b[i]:b[i + 1]] for s, b in kinds]
                values = np.concatenate([np.full(len(s), 1 / max(1, len(s))) for s in slots])
                at, where = np.unique(np.concatenate(slots), return_inverse=True)
                yield at.astype(np.int32), np.bincount(where, values).astype(np.float32), labels[texts.first + i]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adaptive gradient descent on four fifths of the rows; the rest calibrate."""
    rows = list(_rows(batches))
    held, used = rows[::5], [r for i, r in enumerate(rows) if i % 5]
    weights, seen = np.zeros(SLOTS), np.full(SLOTS, 1e-8)
    for _ in range(_EPOCHS):
        for at in range(0, len(used), _BATCH):
            part = used[at:at + _BATCH]
            gradient = np.zeros(SLOTS)
            for slots, values, label in part:
                gradient[slots] += (_sigmoid(weights[slots] @ values) - label) * values / len(part)
            seen += gradient ** 2
            weights -= _RATE * gradient / np.sqrt(seen)
    scale, shift = 1.0, 0.0
    if len({y for *_, y in held}) == 2:
        x = np.array([weights[s] @ v for s, v, _ in held])
        y = np.array([y for *_, y in held], dtype=float)
        # Platt's targets: a little short of 0 and 1, so that a clean split stays finite.
        target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        inputs = np.stack([x, np.ones(len(x))], axis=1)
        beta = np.zeros(2)
        for _ in range(50):
            p = _sigmoid(inputs @ beta)
            hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
            beta += np.clip(np.linalg.solve(hessian, inputs.T @ (target - p)), -2, 2)
        scale, shift = beta
    yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()],
                                      "scale": [float(scale)], "shift": [float(shift)]})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from about `max_rows` documents with a `quality` label (1 good, 0 bad).

    Without any labelled document every text gets probability 0.5, which keeps it.
    """
    fitted = labelled_texts(docs, labels, "quality", max_rows).mapInArrow(
        _fit, "weights binary, scale double, shift double").first()
    if fitted is None:  # no row at all
        return QualityModel(np.zeros(SLOTS, np.float32), 1.0, 0.0)
    return QualityModel(np.frombuffer(fitted.weights, np.float32), fitted.scale, fitted.shift)


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def _measured(column: pa.Array, model: QualityModel) -> pa.StructArray:
    parts = []
    for texts in slices(column):
        words = find_words(texts, SPACED_WORD)
        keys, first = window_hashes(words, REPEAT_WINDOW)
        keys ^= mix(words.text[first].astype(np.uint64))
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        hit = covered(len(words.hashes), first[np.isin(keys, twice)], REPEAT_WINDOW)
        begins_character = (texts.data & 0xC0) != 0x80
        parts.append([np.bincount(words.text, minlength=len(texts)),
                      texts.count(SPACED_WORD[texts.data] & begins_character),
                      texts.count(_SYMBOLS[texts.data]),
                      np.bincount(words.text[hit], minlength=len(texts)),
                      _sigmoid(model.scale * _margins(texts, model.weights) + model.shift)])
    n_words, chars, symbols, repeated, probability = (np.concatenate(p) for p in zip(*parts, strict=True))
    lines = [_repeated_lines(t) for t in column.to_pylist()]
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(chars, pa.int64()), pa.array(symbols, pa.int64()),
         pa.array(lines, pa.int64()), pa.array(repeated, pa.int64()), pa.array(probability, pa.float64())],
        [f.split()[0] for f in _RESULT.split(", ")])


def quality_measures(spark: SparkSession, model: QualityModel) -> Callable[[str], Column]:
    """A column function: the measures of a text and its probability of being good."""
    shared = spark.sparkContext.broadcast(model)  # one megabyte, whatever the corpus

    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _measured(column, shared.value) if len(column) else pc.cast(pa.nulls(0), _arrow_result())

    return F.arrow_udf(measure, _RESULT)


def _arrow_result() -> pa.DataType:
    return pa.struct([(f.split()[0], pa.int64() if f.endswith("long") else pa.float64())
                      for f in _RESULT.split(", ")])


def judge_quality(docs: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """`docs` with a struct column `name` (replaced if there): the measures,
    `base_failed` (under 20 words, or over 30 % of the words in 8-word runs that
    occur twice) and `kept` (base rules passed and probability of at least 0.5).

    A null text has no words and so fails; repeated rows get equal verdicts.
    """
    found = docs.withColumn(name, quality_measures(docs.sparkSession, model)("text"))
    failed = (F.col(f"{name}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{name}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{name}.n_words"))
    found = found.withColumn(name, F.col(name).withField("base_failed", failed))
    return found.withColumn(name, F.col(name).withField(
        "kept", ~F.col(f"{name}.base_failed") & (F.col(f"{name}.probability") >= MIN_PROBABILITY)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    found = judge_quality(docs.select("doc_id", "text"), fit_quality(docs, labels), "q")
    return found.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines",
                        "q.n_repeat_words", "q.base_failed", "q.kept", "q.probability")
