"""Verbatim matches between training documents and benchmark items.

Each task sorts the suffixes of the documents it reads (the words from each
position on) into suffix arrays. Every suffix of every benchmark item is then
found in them by binary search: first by its opening words, which gives all
places where it occurs, then whole among the suffixes of each document that has
it, where its neighbours are the longest matches. The work grows with words and
matches, not with their product, also where words repeat. Benchmarks are sent to
the tasks in blocks of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import LETTER_WORD, Texts, Words, covered, find_words, mix, slices
from adpulse.sources.tables import table_path

WINDOW = 10  # words
BLOCK_CHARS = 8_000_000  # in the texts of a block of items
_FILTER_BITS = 22
_MATCHES = "array<struct<item_id:string,item_word:int,word:int,length:int>>"
_SPANS = "array<struct<start:int,end:int>>"
_FOUND = f"n_words long, n_hit long, items array<string>, spans {_SPANS}, matches {_MATCHES}"


class Benchmark(NamedTuple):
    """A block of items: item and hash of each word, and the number of the first
    word after its item. `at` has the words at which a window begins, ordered by
    window; those of window w are at[first[w]:first[w + 1]]. `suffixes` has each
    different window once (0 beyond an item that is shorter), `need` its length."""

    ids: np.ndarray
    words: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    first: np.ndarray
    need: np.ndarray
    suffixes: np.ndarray
    openings: np.ndarray


def _openings(words: Words) -> np.ndarray:
    """Hash of each word and the next one of its text."""
    pairs = mix(words.hashes)
    same = np.flatnonzero(words.text[:-1] == words.text[1:])
    pairs[same] += words.hashes[same + 1]
    return mix(pairs) >> np.uint64(64 - _FILTER_BITS)


def _heads(hashes: np.ndarray, ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The WINDOW words from each position on, 0 beyond the text's end."""
    places = at[:, None] + np.arange(WINDOW)
    return np.where(places < ends[at][:, None], hashes[np.minimum(places, len(hashes) - 1)], np.uint64(0))


def _text_ends(words: Words) -> np.ndarray:
    """For each word, the number of the first word after its text."""
    return np.searchsorted(words.text, words.text, side="right")


def prepare_benchmark(ids: list, texts: list[str | None]) -> Benchmark:
    """Items ready for searching. One with fewer than WINDOW words must match
    whole; one without words matches nothing."""
    column = pa.array(texts, pa.string())
    words = find_words(next(slices(column, 1 << 40)), LETTER_WORD, lower=True)
    ends = _text_ends(words)
    first = np.searchsorted(words.text, words.text)
    need = np.minimum(WINDOW, ends - first)
    at = np.flatnonzero(np.arange(len(ends)) + need <= ends)
    openings = np.zeros(1 << _FILTER_BITS, dtype=bool)
    openings[_openings(words)[at[need[at] > 1]]] = True
    suffixes = _heads(words.hashes, ends, at)
    order = np.lexsort(suffixes.T)
    at, suffixes = at[order], suffixes[order]
    new = np.ones(len(at), bool)
    new[1:] = (suffixes[1:] != suffixes[:-1]).any(axis=1) | (need[at[1:]] != need[at[:-1]])
    first = np.append(np.flatnonzero(new), len(at))
    return Benchmark(np.array([str(i) for i in ids], object)[words.text], words.hashes, ends, at, first,
                     need[at[new]], suffixes[new], openings)


def _compare(heads: np.ndarray, wanted: np.ndarray, need: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 for each pair: the order of their first `need` words."""
    differ = (heads != wanted) & (np.arange(WINDOW) < need[:, None])
    place = differ.argmax(axis=1)
    rows = np.arange(len(heads))
    order = np.where(heads[rows, place] < wanted[rows, place], -1, 1)
    return np.where(differ.any(axis=1), order, 0)


def _bounds(array: np.ndarray, wanted: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: the range of the suffix array that begins with each wanted suffix."""
    found = []
    for passed in (0, 1):
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(array))
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            right = _compare(array[middle], wanted[busy], need[busy]) < passed
            low[busy[right]], high[busy[~right]] = middle[right] + 1, middle[~right]
        found.append(low)
    return found[0], found[1]


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each start to before its end, with the number of their range."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


def _search(words: Words, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a window of the benchmark occurs: the word at which it
    begins and the window's number. At most WINDOW windows, one of each length,
    begin at a word."""
    none = np.zeros(0, np.int64)
    if not len(words.hashes) or not len(benchmark.at):
        return none, none
    # Suffixes that open like no window can't match and stay out of the array.
    possible = benchmark.openings[_openings(words)]
    single = benchmark.suffixes[benchmark.need == 1, 0]
    if len(single):
        possible |= np.isin(words.hashes, single)
    at = np.flatnonzero(possible)
    heads = _heads(words.hashes, _text_ends(words), at)
    order = np.lexsort(heads.T[::-1])
    at, heads = at[order], heads[order]
    window, place = _spread(*_bounds(heads, benchmark.suffixes, benchmark.need))
    return at[place], window


def _suffix_ranks(hashes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks (from 1) of the first 1, 2, 4, ... words from each position on, until
    they order whole suffixes; `ends` has the number of the first word after each text."""
    place = np.arange(len(hashes))
    ranks = [np.unique(hashes, return_inverse=True)[1] + 1]
    longest = int((ends - place).max(initial=0))
    while (size := 1 << (len(ranks) - 1)) < longest and ranks[-1].max() < len(hashes):
        after = np.where(place + size < ends, ranks[-1][np.minimum(place + size, len(hashes) - 1)], 0)
        ranks.append(np.unique(ranks[-1] * (len(hashes) + 1) + after, return_inverse=True)[1] + 1)
    return ranks


def _longest(words: Words, benchmark: Benchmark, text: np.ndarray, item_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a text and an item's word, the longest stretch of the text
    that equals the item from that word on: its first word and its length."""
    # The texts and items concerned, one after the other, ranked together.
    mine = np.flatnonzero(np.isin(words.text, text))
    last = np.unique(benchmark.ends[item_word])
    _, theirs = _spread(np.searchsorted(benchmark.ends, last), last)
    hashes = np.concatenate((words.hashes[mine], benchmark.words[theirs]))
    ends = np.concatenate((np.searchsorted(words.text[mine], words.text[mine], side="right"),
                           len(mine) + np.searchsorted(benchmark.ends[theirs], benchmark.ends[theirs], side="right")))
    ranks = _suffix_ranks(hashes, ends)
    item = len(mine) + np.searchsorted(theirs, item_word)
    key = words.text[mine] * (len(hashes) + 1) + ranks[-1][:len(mine)]
    array = np.argsort(key, kind="stable")
    near = np.searchsorted(key[array], text * (len(hashes) + 1) + ranks[-1][item])
    best, length = np.zeros(len(text), np.int64), np.full(len(text), -1)
    for neighbour in (near - 1, near):
        place = array[np.clip(neighbour, 0, len(array) - 1)]
        agree = np.zeros(len(text), np.int64)
        most = np.where(words.text[mine[place]] == text, np.minimum(ends[place] - place, ends[item] - item), 0)
        for power in range(len(ranks) - 1, -1, -1):  # as many words agree as the powers of two that still fit add up to
            here, there = np.minimum(place + agree, len(hashes) - 1), np.minimum(item + agree, len(hashes) - 1)
            agree += np.where((agree + (1 << power) <= most) & (ranks[power][here] == ranks[power][there]), 1 << power, 0)
        best, length = np.where(agree > length, mine[place], best), np.maximum(agree, length)
    return best, length


def _matches(texts: Texts, benchmark: Benchmark) -> list[dict]:
    words = find_words(texts, LETTER_WORD, lower=True)
    total = np.bincount(words.text, minlength=len(texts))
    rows = [{"n_words": n, "n_hit": 0, "items": [], "spans": [], "matches": []} for n in total.tolist()]
    place, window = _search(words, benchmark)
    if not len(place):
        return rows
    first = np.searchsorted(words.text, np.arange(len(texts)))
    hit = covered(len(words.hashes), place, benchmark.need[window])
    edge = np.append(True, words.text[1:] != words.text[:-1])
    begins = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit & np.append(edge[1:] | ~hit[1:], True)) + 1
    for text, start, end in zip(words.text[begins].tolist(), (begins - first[words.text[begins]]).tolist(),
                                (ends - first[words.text[begins]]).tolist(), strict=True):
        rows[text]["spans"].append({"start": start, "end": end})
        rows[text]["n_hit"] += end - start
    # Each window of a text once, then each place of the benchmark where it stands.
    text, window = np.divmod(np.unique(words.text[place] * len(benchmark.need) + window), len(benchmark.need))
    pair, at = _spread(benchmark.first[window], benchmark.first[window + 1])
    text, item_word = text[pair], benchmark.at[at]
    order = np.lexsort((item_word, text))
    text, item_word = text[order], item_word[order]
    start, length = _longest(words, benchmark, text, item_word)
    # A match that only continues the one a word before is part of it.
    inner = np.zeros(len(text), bool)
    inner[1:] = ((text[1:] == text[:-1]) & (item_word[1:] == item_word[:-1] + 1) & (length[1:] == length[:-1] - 1)
                 & (benchmark.ends[item_word[1:]] == benchmark.ends[item_word[:-1]]))
    text, item_word, start, length = text[~inner], item_word[~inner], start[~inner], length[~inner]
    item_start = np.searchsorted(benchmark.ends, benchmark.ends[item_word])
    for t, i, w, p, n in zip(text.tolist(), benchmark.ids[item_word], (item_word - item_start).tolist(),
                             (start - first[text]).tolist(), length.tolist(), strict=True):
        rows[t]["matches"].append({"item_id": i, "item_word": w, "word": p, "length": n})
    for t in np.unique(text).tolist():
        rows[t]["items"] = sorted({m["item_id"] for m in rows[t]["matches"]})
    return rows


def benchmark_blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[Benchmark]:
    """The items (item_id, text) in blocks, each closed once its texts have `chars`
    characters (an item counts at least one). Items without text are left out; a null id reads as `null`."""
    rows = benchmark.filter(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").toLocalIterator()
    block: list = []
    size = 0
    for row in rows:
        block.append(row)
        size += max(1, len(row.text))
        if size >= chars:
            yield prepare_benchmark(*zip(*block, strict=True))
            block, size = [], 0
    yield prepare_benchmark(*(zip(*block, strict=True) if block else ([""], [""])))


def _searcher(spark: SparkSession, block: Benchmark) -> Callable[[str], Column]:
    shared = spark.sparkContext.broadcast(block)  # its texts have about BLOCK_CHARS characters

    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([row for texts in slices(column) for row in _matches(texts, shared.value)], _ARROW)

    return F.arrow_udf(search, _FOUND)


def find_matches(docs: DataFrame, benchmark: DataFrame, name: str = "found") -> DataFrame:
    """`docs` with a struct column `name` (replaced if there): n_words; n_hit, the
    words inside any occurrence of WINDOW consecutive words of an item (of a
    shorter item: all of it); items, the ids of these items; spans, the stretches of
    such words; and matches: for the places of an item from which a window occurs,
    the longest stretch in common and one place where the document has it.

    Words are runs of letters and digits without regard to A-Z's case. A null
    text has no words.
    """
    spark = docs.sparkSession
    docs = docs.drop(name)
    # The given columns are numbered on the way, so none can clash with a block's.
    searched = docs.toDF(*(f"given{n}" for n in range(len(docs.columns))))
    text = f"given{docs.columns.index('text')}"
    blocks = []
    for number, block in enumerate(benchmark_blocks(benchmark)):
        blocks.append(F.col(f"block{number}"))
        searched = searched.withColumn(f"block{number}", _searcher(spark, block)(text))
    return searched.select(*(F.col(f"given{n}").alias(c) for n, c in enumerate(docs.columns)),
                           (blocks[0] if len(blocks) == 1 else _merged(blocks)).alias(name))


def _merged(blocks: list[Column]) -> Column:
    """Findings of several blocks of items. Spans are joined and their words
    counted again, as two blocks may hit the same ones."""
    spans = F.aggregate(
        F.array_sort(F.concat(*(b["spans"] for b in blocks))), F.array().cast(_SPANS),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(s))))
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return F.struct(blocks[0]["n_words"].alias("n_words"), hit.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.concat(*(b["items"] for b in blocks)))).alias("items"),
                    spans.alias("spans"), F.concat(*(b["matches"] for b in blocks)).alias("matches"))


_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()),
                                                    ("word", pa.int32()), ("length", pa.int32())])))])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_matches(docs, spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
