"""Groups of nearly equal documents, by weighted MinHash with darts.

A document is the bag of its runs of five words. Each run owns a region as wide
as its number of occurrences; hashed darts fall on the regions at a steady rate,
each for one coordinate of the signature, and a coordinate keeps its earliest
dart. Only darts early enough to matter are thrown, so long texts cost little
more than reading them. Documents that agree in a band of coordinates are
candidates, and candidates are compared exactly: first with a few of their band,
then with all that are still in another group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.text_arrays import LETTER_WORD, Texts, find_words, mix, slices, window_hashes
from adpulse.session import work_dir
from adpulse.sources.tables import table_path

SHINGLE = 5  # words
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # two documents 0.8 alike share no band once in 14,000 times
CENTRES = 4
_MAP_WORDS = 32  # of 64 bits, in a document's bitmap of runs
_COORDINATES = BANDS * ROWS
_SKETCH = pa.struct([("content", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])


def _regions(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each unit of region: the n-th occurrence of a run of five
    words in its text. A text with fewer words is one run."""
    words = find_words(texts, LETTER_WORD, lower=True)
    hashes, first = window_hashes(words, SHINGLE)
    hashes, owners = [hashes], [words.text[first]]
    total = np.bincount(words.text, minlength=len(texts))
    for size in range(1, SHINGLE):
        short, first = window_hashes(words, size)
        whole = total[words.text[first]] == size
        hashes.append(short[whole] + np.uint64(size))
        owners.append(words.text[first[whole]])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(mix(hashes) ^ mix(owners.astype(np.uint64)), kind="stable")
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    begins = np.flatnonzero(new)
    occurrence = np.arange(len(hashes)) - begins[np.cumsum(new) - 1] if len(hashes) else begins
    return mix(hashes + occurrence.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), owners


def _earliest_darts(regions: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Signatures of n texts: for each coordinate the id of its earliest dart, 0 without words."""
    signature = np.zeros((n, _COORDINATES), np.uint64)
    size = np.bincount(owners, minlength=n)
    # By this time all coordinates of seven texts in eight have a dart.
    until = (np.log(_COORDINATES) + 2) / np.maximum(1, size)
    while len(regions):
        target, times, darts = [], [], []
        region, owner, time = regions, owners, np.zeros(len(regions))
        throw = 0
        while len(region):
            throw += 1
            dart = mix(region ^ mix(np.array([throw], np.uint64)))
            time = time - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / _COORDINATES
            early = time < until[owner]
            region, owner, time, dart = region[early], owner[early], time[early], mix(dart[early]) | np.uint64(1)
            target.append(owner * _COORDINATES + (dart >> np.uint64(32)).astype(np.int64) % _COORDINATES)
            times.append(time)
            darts.append(dart)
        order = np.argsort(-np.concatenate(times), kind="stable")
        signature.ravel()[np.concatenate(target)[order]] = np.concatenate(darts)[order]  # the earliest is written last
        missing = (signature == 0).any(axis=1)
        again = missing[owners]
        regions, owners = regions[again], owners[again]
        until = until * 2
    return signature


def _sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per text: a 128-bit hash of its bag of runs, and a key for each band."""
    for column in columns:
        rows = []
        for texts in slices(column):
            regions, owners = _regions(texts)
            signature = _earliest_darts(regions, owners, len(texts)).reshape(-1, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
            for row in range(ROWS):
                keys = mix(keys ^ signature[:, :, row])
            content = np.zeros((len(texts), 2), np.uint64)
            np.add.at(content, owners, np.stack([regions, mix(regions)], axis=1))
            empty = np.bincount(owners, minlength=len(texts)) == 0
            rows += [None if none else {"content": c, "bands": b} for none, c, b in
                     zip(empty.tolist(), content.view(np.int64).tolist(), keys.view(np.int64).tolist(), strict=True)]
        yield pa.array(rows, _SKETCH)


def _similarity(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Weighted Jaccard similarity of two texts' bags of runs."""
    for left, right in columns:
        both = pa.array([t for pair in zip(left.to_pylist(), right.to_pylist(), strict=True) for t in pair], pa.string())
        shared, total = np.zeros(len(left)), np.zeros(len(left))
        for texts in slices(both):
            regions, owners = _regions(texts)
            pair = (owners + texts.first) // 2
            total += np.bincount(pair, minlength=len(left))
            keys = mix(regions) ^ mix(pair.astype(np.uint64))
            order = np.argsort(keys, kind="stable")
            keys, pair = keys[order], pair[order]
            shared += np.bincount(pair[1:][keys[1:] == keys[:-1]], minlength=len(left))
        yield pa.array(shared / np.maximum(1, total - shared), pa.float64())


def pairs_with_centres(shared: DataFrame) -> DataFrame:
    """First pairs (a, b) to compare among `shared`, rows (doc_id, band, n) of
    bands that n > 1 documents have.

    The documents of a band are compared with a few centres: those that share
    most with others, one from each of CENTRES random parts of the band. The
    original of many altered copies is found as their centre, so these linearly
    many pairs put nearly all similar documents together.
    """
    weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    part = F.pmod(F.xxhash64("doc_id", "band"), F.lit(CENTRES))
    centres = (shared.join(weight, "doc_id").groupBy("band", part.alias("part"))
               .agg(F.max(F.struct("weight", "doc_id")).alias("centre")).select("band", "centre.doc_id")
               .withColumnRenamed("doc_id", "centre"))
    return (shared.join(centres, "band").filter(F.col("doc_id") != F.col("centre"))
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())


def _list_regions(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        rows = []
        for texts in slices(column):
            regions, owners = _regions(texts)
            order = np.argsort(owners, kind="stable")
            rows += np.split(regions[order].view(np.int64), np.searchsorted(owners[order], np.arange(1, len(texts))))
        yield pa.array(rows, pa.list_(pa.int64()))


def _mark_regions(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per text a bitmap in which each unit of region sets one bit."""
    for column in columns:
        rows = []
        for texts in slices(column):
            regions, owners = _regions(texts)
            marks = np.zeros((len(texts), 64 * _MAP_WORDS), bool)
            marks[owners, regions % np.uint64(64 * _MAP_WORDS)] = True
            rows += np.packbits(marks, axis=1).view(np.int64).tolist()
        yield pa.array(rows, pa.list_(pa.int64()))


def _only_in(one: str, other: str) -> Column:
    """Bits set in the first bitmap alone: so many runs, at least, only it has."""
    return reduce(add, (F.bit_count(F.get(one, F.lit(n)).bitwiseAND(F.bitwise_not(F.get(other, F.lit(n)))))
                        for n in range(_MAP_WORDS)))


def shareable_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, size, common): the size of each document's bag of runs, and how
    much of it occurs in any other document of `texts` (doc_id, text)."""
    runs = texts.select("doc_id", F.explode(F.arrow_udf(_list_regions, "array<long>")("text")).alias("run"))
    own = (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
           .groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")))
    return (runs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("size")).join(own, "doc_id", "left")
            .select("doc_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")))


def pairs_across_groups(shared: DataFrame, groups: DataFrame, compared: DataFrame, texts: DataFrame,
                        similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b, root_a, root_b) of `shared` that have a band in common, but
    neither a group in `groups` (node, root) nor a row in `compared` (a, b).

    A pair inside a group could link nothing new. Pairs that can't be `similarity`
    alike are left out too: two texts share at most what each has in common with
    any other, so an altered copy with many runs of its own needs no comparison,
    and bitmaps of their runs tell how many of them, at least, the other lacks.
    """
    rows = (shared.select("doc_id", "band").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    sizes = rows.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.count(F.lit(1)).alias("groups"))
               .filter("groups > 1").select("band", F.col("most.root").alias("largest")))
    rows = rows.join(largest, "band").checkpoint()
    runs = shareable_runs(texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
    runs = runs.filter(F.col("common") >= similarity * F.col("size") - 1e-6).checkpoint()
    marked = texts.join(runs, "doc_id").select(
        "doc_id", "size", "common", F.arrow_udf(_mark_regions, "array<long>")("text").alias("map"))
    rows = rows.join(marked, "doc_id").checkpoint()
    outside = rows.filter("root != largest").select(
        "band", *(F.col(name).alias(f"{name}_x") for name in ("doc_id", "root", "size", "common", "map")))
    turned = F.col("doc_id_x") > F.col("doc_id")

    def alike(most: Column) -> Column:
        """Whether texts that share `most` runs are similar enough."""
        return most >= similarity * (F.col("size") + F.col("size_x") - most) - 1e-6

    possible = alike(F.least("common", "common_x")) & alike(
        F.least(F.col("size") - _only_in("map", "map_x"), F.col("size_x") - _only_in("map_x", "map")))
    return (outside.join(rows, "band")
            .filter((F.col("root_x") != F.col("root")) & ((F.col("root") == F.col("largest")) | ~turned) & possible)
            .select(F.least("doc_id_x", "doc_id").alias("a"), F.greatest("doc_id_x", "doc_id").alias("b"),
                    F.when(turned, F.col("root")).otherwise(F.col("root_x")).alias("root_a"),
                    F.when(turned, F.col("root_x")).otherwise(F.col("root")).alias("root_b"))
            .distinct().join(compared, ["a", "b"], "left_anti"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, class_id) per document of `docs` (doc_id, text). Documents
    at least `similarity` alike, directly or through others, have one class,
    named by its smallest doc_id.

    A text without words is alike to none. Rows with one doc_id are one document.
    Of rows without a doc_id, each different text is a document; it links others
    like any other, and its class_id is null only if no document of the class has
    a doc_id.
    """
    work_dir(docs.sparkSession)  # sketches and links are kept in the shared folder
    # Texts are compared under a key of their own, as a doc_id can be null.
    key = F.xxhash64("text").alias("key")
    sketches = (docs.select("doc_id", key, F.arrow_udf(_sketch, "content array<long>, bands array<long>")("text").alias("s"))
                .select("doc_id", "key", "s.content", "s.bands").checkpoint())
    worded = sketches.filter(F.col("content").isNotNull())
    # Equal bags of runs need no comparison: one text stands for them all.
    firsts = worded.groupBy("content").agg(F.min(F.struct("key", "bands")).alias("first"))
    copies = worded.select("key", "content").distinct().join(
        firsts.select("content", F.col("first.key").alias("b")), "content").select(F.col("key").alias("a"), "b")
    has_words = F.when(F.col("content").isNotNull(), F.col("key"))
    documents = (sketches.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("key")).alias("own"))
                 .agg(F.min(has_words).alias("key"), F.max(has_words).alias("last")).checkpoint())
    several = documents.filter("key != last").select("doc_id", F.col("key").alias("b"))
    same_id = worded.select("doc_id", F.col("key").alias("a")).join(several, "doc_id").select("a", "b")
    bands = firsts.select(F.col("first.key").alias("doc_id"), F.explode("first.bands").alias("band"))
    shared = bands.join(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "band").checkpoint()
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text").dropDuplicates(["doc_id"])

    def similar(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                .filter(F.arrow_udf(_similarity, "double")("text_a", "text_b") >= similarity))

    first_pairs = pairs_with_centres(shared).checkpoint()
    groups = connected_components(similar(first_pairs).select("a", "b").unionByName(copies).unionByName(same_id))
    joined = connected_components(similar(pairs_across_groups(shared, groups, first_pairs, texts, similarity))
                                  .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    members = (documents.join(groups, F.col("key") == F.col("node"), "left")
               .select("doc_id", F.coalesce("root", "key").alias("group"))
               .join(joined, F.col("group") == F.col("node"), "left")
               .select("doc_id", F.coalesce("root", "group").alias("group")).checkpoint())
    names = members.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return members.join(names, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of nearly equal documents to which each document belongs."""
    return near_duplicate_classes(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
