"""Toxicity scores: logistic regression trained online by FTRL-proximal.

Features are hashed words, neighbouring word pairs and pairs with one word
between them, each counted once per text. A word also counts by its stem (its
first bytes), so that new forms of an insult are recognised. Per-coordinate rates suit rare words,
and the L1 penalty leaves few weights that aren't zero, so the model is a short
list that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.labelled import labelled_texts
from adpulse.llm.text_arrays import LETTER_WORD, Texts, find_words, mix, slices
from adpulse.sources.tables import table_path

MAX_TRAINING_ROWS = 12_000
SLOT_BITS = 20
STEMS = (4, 6)  # bytes
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1.0, 0.0
_PASSES = 3


class ToxicityModel(NamedTuple):
    """The slots whose weights aren't zero, in order, with their weights."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each occurrence of a feature, and the number of its text."""
    words = find_words(texts, LETTER_WORD, lower=True, stems=STEMS)
    hashes = [words.hashes, *(stem + np.uint64(n) for n, stem in enumerate(words.stems, 1))]
    owners = [words.text] * len(hashes)
    for gap in (1, 2):
        same = np.flatnonzero(words.text[:-gap] == words.text[gap:])
        hashes.append(words.hashes[same] * np.uint64(2 * gap + 1) + words.hashes[same + gap])
        owners.append(words.text[same])
    return (mix(np.concatenate(hashes)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.concatenate(owners)


def _once(slots: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same pairs, each once, ordered by text."""
    pairs = np.unique((owners << SLOT_BITS) | slots)
    return pairs & ((1 << SLOT_BITS) - 1), pairs >> SLOT_BITS


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the rows in the order in which they come."""
    rows = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in slices(batch["text"]):
            slots, owners = _once(*_features(texts))
            bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
            rows += [(slots[bounds[i]:bounds[i + 1]].astype(np.int32), labels[texts.first + i])
                     for i in range(len(texts))]
    bias_slot = 1 << SLOT_BITS
    push, squares = np.zeros(bias_slot + 1), np.zeros(bias_slot + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = push[at]
        shrunk = np.sign(z) * np.maximum(0, np.abs(z) - L1)
        return -shrunk / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    for _ in range(_PASSES):
        for slots, label in rows:
            at = np.append(slots, bias_slot)
            now = weights(at)
            gradient = _sigmoid(now.sum()) - label
            before = squares[at]
            push[at] += gradient - (np.sqrt(before + gradient ** 2) - np.sqrt(before)) / RATE * now
            squares[at] = before + gradient ** 2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:-1])
    yield pa.RecordBatch.from_pydict({"slots": [kept.astype(np.int64).tobytes()],
                                      "weights": [final[kept].tobytes()], "bias": [float(final[-1])]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from about `max_rows` documents with a `toxic` label (1 toxic, 0 not).
    Without any, every text scores 0.5."""
    fitted = labelled_texts(docs, labels, "toxic", max_rows).mapInArrow(
        _fit, "slots binary, weights binary, bias double").first()
    if fitted is None:  # no row at all
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(np.frombuffer(fitted.slots, np.int64), np.frombuffer(fitted.weights), fitted.bias)


def _scores(column: pa.Array, model: ToxicityModel, table: np.ndarray) -> pa.Array:
    found = [np.zeros(0)]
    for texts in slices(column):
        slots, owners = _features(texts)
        hit = table[slots]
        slots, owners = _once(slots[hit], owners[hit])
        total = np.bincount(owners, model.weights[np.searchsorted(model.slots, slots)], minlength=len(texts))
        found.append(_sigmoid(total + model.bias))
    return pa.array(np.concatenate(found), pa.float64())


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: how likely a text is toxic, from 0 to 1. A null or
    empty text has no features and gets the model's base rate."""
    shared = spark.sparkContext.broadcast(model)  # at most one weight a slot, however large the corpus

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << SLOT_BITS, dtype=bool)
        table[shared.value.slots] = True
        for column in columns:
            yield _scores(column, shared.value, table)

    return F.arrow_udf(score, "double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. Every fifth document by checksum of its id is
    held out: its label is never learned, so accuracy can be measured on it."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(root, "labels")).filter(~held_out)
    score = toxicity_score(spark, fit_toxicity(docs, labels))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
