"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams in order. A text
is ranked the same way, and belongs to the profile from which its n-grams are
least out of place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import mix
from adpulse.sources.tables import table_path

PROFILE_SIZE = 400
MAX_TRAINING_ROWS = 2_000
UNKNOWN = "und"
_SIZES = (1, 2, 3)


class LanguageProfiles(NamedTuple):
    """Languages by name; `grams` in order of hash, with their rank in each
    language (PROFILE_SIZE where a language's profile lacks them)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _grams(text: str) -> np.ndarray:
    """Hashes of all n-grams of the text's letters, lower-cased; a run of other
    characters is one gap. N-grams of gaps alone are left out."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters(codes)
    if not letter.any():
        return np.zeros(0, np.uint64)
    gap = ~letter
    keep = letter.copy()
    keep[1:] |= gap[1:] & letter[:-1]
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    found = []
    for size in _SIZES:
        grams = np.zeros(max(0, len(codes) - size + 1), np.uint64)
        for k in range(size):
            grams = (grams << np.uint64(21)) | codes[k:len(grams) + k]
        found.append(grams[grams != 32])
    return np.concatenate(found)


_letter_table = np.zeros(0, bool)


def _letters(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters."""
    global _letter_table
    if not len(_letter_table):
        _letter_table = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _letter_table[codes]


def _ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties in order of a hash."""
    distinct, counts = np.unique(grams, return_counts=True)
    if len(distinct) > size:
        least = np.partition(counts, -size)[-size]
        distinct, counts = distinct[counts >= least], counts[counts >= least]
    return distinct[np.lexsort((mix(distinct), -counts))[:size]]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Profiles of the languages in one partition, which holds each of its languages whole."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            grams, n = np.unique(_grams(text), return_counts=True)
            old = counts.get(lang, (grams[:0], n[:0]))
            distinct, where = np.unique(np.concatenate((old[0], grams)), return_inverse=True)
            counts[lang] = distinct, np.bincount(where, np.concatenate((old[1], n)), len(distinct)).astype(np.int64)
    for lang, (grams, n) in counts.items():
        top = np.lexsort((mix(grams), -n))[:PROFILE_SIZE]
        yield pa.RecordBatch.from_pydict({"lang": [lang], "grams": [grams[top].tobytes()]})


def learn_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageProfiles:
    """Profiles of the values of `lang`, each from about `max_rows` of its
    documents, chosen by a hash of their id; rows without text or `lang` are left out."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000) * max_rows / F.col("n")
    chosen = known.join(F.broadcast(sizes), "lang").filter(share)  # sizes has one row per language
    chosen = chosen.select("lang", "text")
    found = chosen.repartition("lang").mapInArrow(_profile, "lang string, grams binary").collect()
    profiles = {r.lang: np.frombuffer(r.grams, np.uint64) for r in sorted(found)}
    grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(profiles), len(grams)), PROFILE_SIZE, np.int32)
    for row, own in zip(ranks, profiles.values(), strict=True):
        row[np.searchsorted(grams, own)] = np.arange(len(own))
    return LanguageProfiles(list(profiles), grams, ranks)


def _identify(text: str | None, profiles: LanguageProfiles) -> tuple[str, float]:
    own = _ranked(_grams(text)) if text else ()
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    moved = np.abs(profiles.ranks[:, at] - np.arange(len(own)))
    absent = ~known | (profiles.ranks[:, at] == PROFILE_SIZE)
    distance = np.where(absent, PROFILE_SIZE, moved).sum(axis=1)
    best = int(np.argmin(distance))
    return profiles.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(own))


def language_of(spark: SparkSession, profiles: LanguageProfiles) -> Callable[[str], Column]:
    """A column function: struct of `lang` and `score`, the share of the greatest
    possible distance that the nearest profile stays below. A text that is null
    or has no letter gets `und` and 0; of equally near languages the first by name wins."""
    shared = spark.sparkContext.broadcast(profiles)  # PROFILE_SIZE n-grams a language

    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [_identify(text.as_py(), shared.value) for text in column]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(identify, "lang string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. Every third document by checksum of its id is
    held out: nothing is learned from it, so accuracy can be measured on it."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    identify = language_of(spark, learn_languages(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
