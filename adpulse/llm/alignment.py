"""Alignment of two tokenizers' tokens, and how often their tokens go together.

Both tokenizers cut the same bytes. Where a token of each ends, the text falls
into groups, and all tokens of a group are linked. Ends are merged for many texts
at once: NumPy arrays hold, for each part of a text, how far it has come in either
list of ends; one step moves all of them on, notes the common ends and drops the
parts that are done.

Links are counted over the whole corpus. Each document's linked pairs are stored
once; the counts of frequent pairs are then looked up where the documents lie,
and only rare pairs are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.session import work_dir
from adpulse.sources.tables import table_path

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
FREQUENT_PAIRS = 1 << 18  # looked up without a join: 4 MB
_PART_BYTES = 1024  # of a text, merged as a part of its own
_SLICE_BYTES = 1 << 20
_LONG_TEXT = 100_000  # characters; the faster library can't read very long runs of white space
_B_BITS = 32
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Tokens(NamedTuple):
    """Tokens of several texts in a row: ids, the byte at which each ends (from the
    first text's begin on), and where each text's tokens begin."""

    ids: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 byte values:
    printable Latin-1 characters stand for themselves, others for those from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class _ByteLevel:
    """A byte-level BPE. Control strings in texts are ordinary text."""

    def __init__(self, content: str):
        self.content = content
        letters = _byte_letters()
        parsed = json.loads(content)
        special = {token["content"] for token in parsed["added_tokens"]}
        vocabulary = {word: number for word, number in parsed["model"]["vocab"].items() if word not in special}
        ranks = {bytes(letters[c] for c in word): number for word, number in vocabulary.items()}
        self.fast = tiktoken.Encoding("byte-level", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.entries = {number: word for word, number in ranks.items()}

    @cached_property
    def exact(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.exact.encode(f" {t}", add_special_tokens=False).ids if len(t) > _LONG_TEXT
                else self.fast.encode_ordinary(f" {t}") for t in texts]


class _Pieces:
    """A SentencePiece BPE, which puts a space before each text itself."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.entries = {}
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.entries[number] = bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class _Reader:
    """One tokenizer with its entries' bytes in a row, to spell out many tokens at once."""

    def __init__(self, tokenizer: _ByteLevel | _Pieces):
        self.tokenizer = tokenizer
        words = [tokenizer.entries.get(n, b"") for n in range(max(tokenizer.entries) + 1)]
        self.lengths = np.array([len(w) for w in words])
        self.at = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(words), np.uint8)

    def read(self, texts: list[str]) -> Tokens:
        found = self.tokenizer.encode(texts)
        ids = np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))
        return Tokens(ids, np.cumsum(self.lengths[ids]), np.cumsum([0, *map(len, found)]))

    def spell(self, tokens: Tokens) -> np.ndarray:
        n = self.lengths[tokens.ids]
        return self.data[np.repeat(self.at[tokens.ids] - tokens.ends + n, n) + np.arange(n.sum())]


def _same_text(reader: _Reader, tokens: Tokens, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which texts the tokens spell out byte for byte; `data` has the texts, which end at `ends`."""
    spelled = reader.spell(tokens)
    token_ends = np.concatenate([[0], tokens.ends])[tokens.begins]
    lengths, wanted = np.diff(token_ends), np.diff(ends, prepend=0)
    same = lengths == wanted
    # Compare texts of equal length in one go.
    n = wanted[same]
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    equal = spelled[np.repeat(token_ends[:-1][same], n) + inside] == data[np.repeat((ends - wanted)[same], n) + inside]
    wrong = np.unique(np.repeat(np.flatnonzero(same), n)[~equal])
    same[wrong] = False
    return same


def common_ends(a: np.ndarray, b: np.ndarray, part: int = _PART_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of two lists end together: their numbers in both lists.

    `a` and `b` are rising byte positions. They are cut into parts of `part`
    bytes, and all parts are merged in lockstep: in each step a part's earlier
    end is passed, or both if they are equal.
    """
    edges = np.arange(0, max(a[-1:].tolist() + b[-1:].tolist() + [0]) + part, part)
    at_a, at_b = np.searchsorted(a, edges, side="right"), np.searchsorted(b, edges, side="right")
    at_a, stop_a, at_b, stop_b = at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]
    found_a, found_b = [at_a[:0]], [at_b[:0]]
    while True:
        on = (at_a < stop_a) & (at_b < stop_b)
        if not on.all():
            at_a, stop_a, at_b, stop_b = at_a[on], stop_a[on], at_b[on], stop_b[on]
        if not len(at_a):
            break
        end_a, end_b = a[at_a], b[at_b]
        cut = end_a == end_b
        found_a.append(at_a[cut])
        found_b.append(at_b[cut])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


class Alignment(NamedTuple):
    """Groups of several texts: text, and how many tokens of A and B each has; links
    are the ids of both tokens in one number, with the text."""

    a: Tokens
    b: Tokens
    text: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    links: np.ndarray
    link_text: np.ndarray


def _only(tokens: Tokens, kept: np.ndarray) -> Tokens:
    """The tokens of the texts that are kept; others have none."""
    n = np.where(kept, np.diff(tokens.begins), 0)
    chosen = np.repeat(kept, np.diff(tokens.begins))
    widths = np.diff(tokens.ends, prepend=0)[chosen]
    return Tokens(tokens.ids[chosen], np.cumsum(widths), np.concatenate([[0], np.cumsum(n)]))


def align(reader_a: _Reader, reader_b: _Reader, texts: list[str]) -> Alignment:
    """Align the tokens of whole texts. A text that either tokenizer doesn't keep byte for byte has none."""
    a, b = reader_a.read(texts), reader_b.read(texts)
    encoded = [f" {t}".encode() for t in texts]
    data, ends = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(t) for t in encoded])
    kept = _same_text(reader_a, a, data, ends) & _same_text(reader_b, b, data, ends) & np.array([bool(t) for t in texts])
    a, b = _only(a, kept), _only(b, kept)
    last_a, last_b = common_ends(a.ends, b.ends)
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text = np.searchsorted(a.begins, last_a, side="right") - 1
    # All pairs of a group: each A token with every B token.
    group = np.repeat(np.arange(len(n_a)), n_a * n_b)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(n_a * n_b) - n_a * n_b, n_a * n_b)
    id_a = a.ids[(last_a - n_a + 1)[group] + nth // n_b[group]]
    id_b = b.ids[(last_b - n_b + 1)[group] + nth % n_b[group]]
    return Alignment(a, b, text, n_a, n_b, (id_a << _B_BITS) | id_b, text[group])


@cache
def _decimals(n: int) -> list[str]:
    """Every id below n followed by each of the three separators."""
    return [f"{number}{mark}" for number in range(n) for mark in ",|;"]


def written_groups(found: Alignment, n_texts: int) -> list[str]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
    token = []
    for tokens, sizes, last in ((found.a, found.n_a, 1), (found.b, found.n_b, 2)):
        mark = np.zeros(len(tokens.ids), np.int64)
        mark[np.cumsum(sizes) - 1] = last
        token.append((tokens.ids * 3 + mark, np.repeat(np.arange(len(sizes)), sizes)))
    (of_a, group_a), (of_b, group_b) = token
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    codes = np.concatenate([of_a, of_b])[order]
    ends = (found.a.begins + found.b.begins).tolist()
    words = _decimals(int(codes.max(initial=0)) // 3 + 1 + 100_000 >> 16 << 16)
    return ["".join(map(words.__getitem__, codes[ends[i]:ends[i + 1]].tolist()))[:-1] for i in range(n_texts)]


_STORED = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


@cache
def _readers(byte_level: str, pieces: bytes) -> tuple[_Reader, _Reader]:
    """A worker's own tokenizers, which its later tasks use too."""
    return _Reader(_ByteLevel(byte_level)), _Reader(_Pieces(pieces))


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Whole texts, some megabytes at a time."""
    begin = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > _SLICE_BYTES:
            yield texts[begin:at]
            begin, size = at, 0
        size += len(text)
    yield texts[begin:]


def _by_text(owners: np.ndarray, n: int) -> pa.Array:
    return pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32())


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """`docs` (doc_id, text) with the numbers of tokens, groups and links, a hash of
    the groups, and each linked pair of ids once (`pairs`, with `times`)."""
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((byte_level, file.read()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = _readers(*shared.value)
        for batch in batches:
            at = 0
            for texts in _slices([t or "" for t in batch["text"].to_pylist()]):
                found, n = align(*readers, texts), len(texts)
                order = np.lexsort((found.links, found.link_text))
                links, owners = found.links[order], found.link_text[order]
                new = np.ones(len(links), bool)
                new[1:] = (links[1:] != links[:-1]) | (owners[1:] != owners[:-1])
                times = np.diff(np.append(np.flatnonzero(new), len(links)))
                offsets = _by_text(owners[new], n)
                digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written_groups(found, n)]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(at, n), batch["row"].slice(at, n), pa.array(np.diff(found.a.begins)),
                    pa.array(np.diff(found.b.begins)), pa.array(np.bincount(found.text, minlength=n)),
                    pa.array(np.bincount(found.link_text, minlength=n)), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(links[new])),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))],
                    ["doc_id", *(field.split()[0] for field in _STORED.split(", "))])
                at += n

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .mapInArrow(work, f"doc_id {doc_type}, {_STORED}"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, n = np.unique(batch["pairs"].flatten().to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])


def token_alignment(docs: DataFrame, byte_level_file: str, piece_file: str, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_a, n_b, n_groups, n_links, n_best, count_sum
    and groups_sha256.

    A pair's count is the number of rows that hold it linked. `count_sum` adds up
    the counts of a row's links; `n_best` is how many links have the highest count
    of their A token. Null and empty texts, and those that a tokenizer doesn't
    keep byte for byte, have zeros and an empty hash. Repeated rows count each.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/aligned-{uuid.uuid4().hex}"
    aligned_documents(docs, byte_level_file, piece_file).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = (stored.select("pairs").mapInArrow(_count_pairs, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).checkpoint())
    best = counts.groupBy(F.shiftright("pair", _B_BITS).alias("a")).agg(F.max("n").alias("most"))  # one row per A token
    counts = counts.join(F.broadcast(best), F.shiftright("pair", _B_BITS) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([top[name].to_numpy() for name in ("pair", "n", "is_best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, is_best = known.value
        for batch in batches:
            offsets = batch["pairs"].offsets.to_numpy()
            owners = np.repeat(np.arange(len(batch)), np.diff(offsets))
            wanted = batch["pairs"].flatten().to_numpy(zero_copy_only=False)
            times = batch["times"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.minimum(np.searchsorted(pair, wanted), max(0, len(pair) - 1))
            hit = pair[at] == wanted if len(pair) else np.zeros(len(wanted), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], owners[hit], times[hit] * count[at[hit]])
            np.add.at(sums[1], owners[hit], times[hit] * is_best[at[hit]])
            rare = _by_text(owners[~hit], len(batch))
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(rare, pa.array(wanted[~hit], pa.int64())),
                pa.ListArray.from_arrays(rare, pa.array(times[~hit], pa.int32()))], ["row", "count_sum", "n_best", "pairs", "times"])

    looked_up = stored.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, count_sum long, n_best long, pairs array<long>, times array<int>")
    rare = (looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(counts, "pair")
            .select("row", (F.col("times") * F.col("n")).alias("count_sum"), (F.col("times") * F.col("is_best").cast("int")).alias("n_best")))
    sums = (looked_up.select("row", "count_sum", "n_best").unionByName(rare)
            .groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return stored.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of every document go together under two vocabularies, which
    lie in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(table_path(root, "documents")),
                           os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
