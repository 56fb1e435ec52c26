"""Packing of tokenised documents into training sequences of a fixed length.

Only lengths decide where a document goes, and there are no more different
lengths than tokens in a sequence. So the packing is planned once on a table of
counts by length, as ranges of equal documents, and every task then places its
own rows by that plan. The result is that of one best-fit packing of the whole
corpus, while no row leaves its task.

Documents above a third of a sequence fit there at most twice: they are matched
in pairs, the longest one left with the longest that fits beside it, which
leaves the fewest sequences. Shorter ones then go, longest first, where the
least room remains.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from adpulse.session import work_dir
from adpulse.sources.tables import table_path

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
_CACHE_SIZE = 500_000
_LONGEST_KEPT = 64  # characters
_ID_BYTES = 4
# The rules of a vocabulary that ignores case and cuts words into runs of letters, single digits and runs of signs.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# The same cut for lower-case words of printable ASCII and Western European letters, which NFC leaves as they are.
_PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_OTHER_SIGN = "[^!-~À-ÖØ-öø-ÿ]"
_PIECE = "piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Ids of parts of words as little-endian 32-bit integers, found when first
    asked for. Forgets all once full, and never keeps long parts.

    Letters, digits and signs of a word are parts of their own, in lower case, so
    a word is not encoded anew for each way to write it. Where the vocabulary may
    not cut a word like that, the whole word is one part.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.encoder = Tokenizer.from_str(tokenizer)
        self.model = self.encoder.model
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        rules = json.loads(tokenizer)
        added = rules["added_tokens"]
        cuts = ((rules["normalizer"], rules["pre_tokenizer"]) == (_NORMALIZER, _PRE_TOKENIZER)
                and not any(token["normalized"] for token in added))
        whole = "|".join([_OTHER_SIGN, *(re.escape(token["content"]) for token in added)])
        self.is_whole = re.compile(whole if cuts else "").search  # an empty pattern is in any word

    def __missing__(self, part: str) -> bytes:
        if self.is_whole(part):
            ids = self.encoder.encode(part, add_special_tokens=False).ids
        else:
            letters = part if part.isascii() else self.byte_letters(part)[0][0]
            ids = [token.id for token in self.model.tokenize(letters)]
        data = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= _LONGEST_KEPT:
            if len(self) >= _CACHE_SIZE:
                self.clear()
            self[part] = data
        return data

    def of_word(self, word: str) -> bytes:
        return self[word] if self.is_whole(word) else b"".join(map(self.__getitem__, _PART.findall(word.lower())))

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. Every different word is looked up once."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.of_word, different), pa.large_binary()).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))


@cache
def _word_ids(tokenizer: str) -> _WordIds:
    """A worker's own table, which its later tasks use too."""
    return _WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Every document of `docs` (doc_id, text) as tokens, followed by `end_id`,
    in pieces of `capacity` tokens; only the last piece can be shorter.

    One row (doc_id, piece, start, length, ids_crc32) per piece; `with_ids` adds
    `ids`, the tokens as little-endian 32-bit integers. Null and empty texts are
    `end_id` alone. The vocabulary must drop white space, so that a text's tokens
    are those of its words. `tokenizer_file` is read here; workers get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    step = capacity * _ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _word_ids(shared.value)
        for batch in batches:
            rows, owners = [], []
            for row, tokens in enumerate(ids.of_texts(batch["text"])):
                data = tokens.as_py() + end
                for piece, at in enumerate(range(0, len(data), step)):
                    part = data[at:at + step]
                    rows.append((piece, at // _ID_BYTES, len(part) // _ID_BYTES, zlib.crc32(part), part if with_ids else b""))
                    owners.append(row)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            arrays = [batch["doc_id"].take(pa.array(owners, pa.int64())), *arrays]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(arrays[:5 + with_ids], names[:5 + with_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_type}, {_PIECE}" + ", ids binary" * with_ids)


class Run(NamedTuple):
    """Equal rows from position `first` on: `each` of them go into every sequence
    from `sequence` on, the first of them at `offset`."""

    first: int
    each: int
    sequence: int
    offset: int
    length: int


class _Plan:
    """Runs of rows placed so far. Rows are numbered by falling length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next = {}
        first = 0
        for length in sorted(counts, reverse=True):
            self.next[length] = first
            first += counts[length]
        self.runs: list[Run] = []
        self.sequences = 0
        self.rooms: list[int] = []  # free tokens that some sequences have, sorted
        self.with_room: dict[int, list[tuple[int, int]]] = {}  # those sequences: the first and how many

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, sequence: int, n: int, each: int, room: int) -> int:
        """Put `each` rows into each of `n` sequences with `room` free tokens; returns what is left free."""
        self.runs.append(Run(self.next[length], each, sequence, self.capacity - room, length))
        self.next[length] += n * each
        self.left[length] -= n * each
        return room - each * length

    def keep(self, room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in self.with_room:
                insort(self.rooms, room)
                self.with_room[room] = []
            self.with_room[room].append((sequence, n))

    def take(self, length: int) -> tuple[int, int, int]:
        """Sequences with the least room for `length`, or as many new ones as its rows need: (room, first, how many)."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            n = -(-self.left[length] // (self.capacity // length))
            return self.capacity, self.open(n), n
        room = self.rooms[at]
        found = self.with_room[room].pop()
        if not self.with_room[room]:
            del self.with_room[room], self.rooms[at]
        return room, *found


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where rows go, given how many there are of each length (1 to `capacity`).

    The plan grows with the number of different lengths, not with the rows."""
    plan = _Plan(counts, capacity)
    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        n = plan.left[longest]
        at = bisect_right(large, capacity - longest) - 1
        partner = large[at] if at >= 0 else 0
        if partner == longest and n > 1:
            n //= 2
            sequence = plan.open(n)
            plan.keep(plan.place(longest, sequence, n, 2, capacity), sequence, n)
        elif partner and partner != longest:
            n = min(n, plan.left[partner])
            sequence = plan.open(n)
            plan.keep(plan.place(partner, sequence, n, 1, plan.place(longest, sequence, n, 1, capacity)), sequence, n)
            if not plan.left[partner]:
                large.remove(partner)
        elif partner and len(large) > 1:  # a single row of a length that fits twice takes the next shorter one
            partner, sequence = large[-2], plan.open(1)
            plan.keep(plan.place(partner, sequence, 1, 1, plan.place(longest, sequence, 1, 1, capacity)), sequence, 1)
            if not plan.left[partner]:
                large.remove(partner)
        else:
            sequence = plan.open(n)
            plan.keep(plan.place(longest, sequence, n, 1, capacity), sequence, n)
        if not plan.left[longest]:
            large.remove(longest)
    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while plan.left[length]:
            room, sequence, n = plan.take(length)
            each = room // length
            full = min(n, plan.left[length] // each)
            if full:
                plan.keep(plan.place(length, sequence, full, each, room), sequence, full)
            if full < n and plan.left[length]:  # too few are left to fill one more
                plan.keep(plan.place(length, sequence + full, 1, plan.left[length], room), sequence + full, 1)
                full += 1
            plan.keep(room, sequence + full, n - full)
    return sorted(plan.runs)


def _placing(runs: list[Run]) -> Column:
    """Column function of a row's position: its sequence and its offset there."""
    first, each, sequence, offset, length = np.array(runs, np.int64).reshape(-1, 5).T

    def place(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            position = column.to_numpy(zero_copy_only=False)
            run = np.searchsorted(first, position, side="right") - 1
            nth = position - first[run]
            yield pa.StructArray.from_arrays([pa.array(sequence[run] + nth // each[run]),
                                              pa.array(offset[run] + nth % each[run] * length[run])], ["sequence_id", "offset"])

    return F.arrow_udf(place, "sequence_id long, offset long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: rows of `length` 1 to `capacity`
    in as few sequences as best fit finds, without gaps from offset 0.

    Other columns stay as they are, but for columns of these two names, which are
    replaced. Rows are numbered by falling length in the shared folder, so a lost
    executor finds the numbers again. Equal rows are placed like any others.
    """
    work_dir(pieces.sparkSession)
    row = F.monotonically_increasing_id()  # the partition's number above 33 bits of the row's
    pieces = pieces.drop("sequence_id", "offset").checkpoint()  # read twice, as ranges are found on a sample
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").alias("length"))
    # Among rows of one length the order is free; a hash spreads a frequent length over partitions.
    order = [F.desc("length"), F.xxhash64("row")]
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(F.desc("length"))
            .select("row", "length", F.shiftright(row, 33).alias("part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("nth"))
            .checkpoint())
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most `capacity` rows
    sizes = sorted((r["part"], r["count"]) for r in rows.groupBy("part").count().collect())  # one row per partition
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    before = np.cumsum([0] + [n for _, n in sizes])[:-1].tolist()
    starts = rows.sparkSession.createDataFrame([(part, n) for (part, _), n in zip(sizes, before, strict=True)], "part long, before long")
    place = _placing(plan_packing(counts, capacity))
    return (rows.join(F.broadcast(starts), "part").select("row", place(F.col("before") + F.col("nth")).alias("place"))
            .select("row.*", "place.*"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the tokens of each sequence, from packed pieces with `ids`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every piece of every document. The vocabulary
    lies in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
