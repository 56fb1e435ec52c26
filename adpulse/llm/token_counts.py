"""Token counts of whole texts under a SentencePiece BPE vocabulary.

No piece of such a vocabulary runs from a word into the space before the next
one, so a text can be cut before each run of spaces and the lengths of the cut
pieces (pre-tokens) add up to the length of the whole. Most pre-tokens are
looked up: first in a small table of the corpus's frequent ones, which all
workers share, then in a cache of the worker's own, which is filled by encoding
what it lacks. Pre-tokens never leave the task that reads them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.tables import table_path

MAX_TOKENS = 4096
TABLE_SIZE = 32_768
MODEL_FILE = "piece_bpe_32k.model"
_LEAST_SHARE = 20_000  # a frequent pre-token is at least one in so many of a task's
_CACHE_SIZE = 500_000
_LONGEST_KEPT = 64
_SPACE = "▁"  # how the vocabulary writes a space
_PIECE = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def _pre_tokens(text: str) -> list[str]:
    """The text, with the space that the library puts before it, cut before each
    run of spaces; single leading spaces are left off."""
    text = text.replace(_SPACE, " ")
    if "  " not in text and not text.startswith(" ") and not text.endswith(" "):
        return text.split(" ")
    return [p[1:] for p in _PIECE.findall(_SPACE + text.replace(" ", _SPACE))]


class _Lengths(dict):
    """Tokens of each pre-token, encoded when first asked for. Forgets all once
    full, and never keeps long ones, so that its size has a bound."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, piece: str) -> int:
        # Encoding puts a space in front, which stands for the one left off.
        n = len(self.encoder.encode(piece)) if piece else 1
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= _CACHE_SIZE:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def of_text(self, text: str | None) -> int:
        return sum(map(self.__getitem__, _pre_tokens(text))) if text else 0


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's frequent pre-tokens, at most _LEAST_SHARE of them."""
    counts: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for text in batch[0]:
            if text.is_valid and text.as_py():
                pieces = _pre_tokens(text.as_py())
                total += len(pieces)
                counts.update(pieces)
                if len(counts) > 2 * _CACHE_SIZE:
                    least = total // _LEAST_SHARE // 2 + 1
                    counts = Counter({p: n for p, n in counts.items() if n > least})
    found = [(p, n) for p, n in counts.items() if n * _LEAST_SHARE >= total and n > 1 and len(p) <= _LONGEST_KEPT]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found]), pa.array([n for _, n in found], pa.int64())],
                                         ["piece", "n"])


def frequent_pre_tokens(texts: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The pre-tokens most frequent in the first column of `texts`. Each task
    sends on only those common in what it read."""
    common = texts.mapInArrow(_common, "piece string, n long")
    top = common.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in top.collect()]


def token_count(spark: SparkSession, model_file: str, frequent: list[str]) -> Callable[[str], Column]:
    """A column function: tokens of a text as the library's `encode` gives them,
    without begin or end tokens; control strings inside are ordinary text. Null
    and empty texts have none.

    `model_file` is read here, once; workers get its content. The vocabulary
    must leave texts as they are (no normalisation, no white space removed).
    """
    with open(model_file, "rb") as file:
        model = file.read()
    table = _Lengths(model, {})
    shared = spark.sparkContext.broadcast((model, {p: table[p] for p in frequent}))  # TABLE_SIZE short strings

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _Lengths(*shared.value)
        for column in columns:
            yield pa.array([lengths.of_text(text.as_py()) for text in column], pa.int64())

    return F.arrow_udf(count, "long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.
    The vocabulary lies in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(table_path(root, "documents"))
    count = token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE),
                        frequent_pre_tokens(docs.select("text")))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))
