"""Packing, token alignment and spelling variants against plain versions, on rows made up here."""

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adpulse.llm import alignment, packing, spelling

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_FILE, PIECE_FILE, WORD_FILE = (os.path.join(FOLDER, name) for name in (
    alignment.BYTE_FILE, alignment.PIECE_FILE, packing.TOKENIZER_FILE))
TEXTS = [None, "", " ", "a", "a", "a▁b", "x  y\n\n z ", "<s> </s> <|endoftext|> 日本語 🙂é", "é \x00\x01", "  lead | pipe",
         "word " * 3000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if n == 3 else n, text, "kept") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, sequence_id string")


# --- packing

def contents(counts, capacity):
    """The lengths in each planned sequence; checks that rows follow each other without gaps."""
    runs, found = packing.plan_packing(counts, capacity), defaultdict(list)
    for run, end in zip(runs, [r.first for r in runs[1:]] + [sum(counts.values())], strict=True):
        for nth in range(end - run.first):
            found[run.sequence + nth // run.each].append((run.offset + nth % run.each * run.length, run.length))
    for rows in found.values():
        at = 0
        for offset, length in sorted(rows):
            assert offset == at
            at += length
        assert at <= capacity
    assert Counter(length for rows in found.values() for _, length in rows) == Counter(counts)
    return found


def best_fit(counts, capacity):
    """Number of sequences of a plain best fit, longest first."""
    rooms = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


def test_plan_is_as_good_as_best_fit():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([6, 10, 30, 100])
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 12)))}
        assert len(contents(counts, capacity)) <= best_fit(counts, capacity)


def test_documents_come_back_from_their_sequences(spark, docs):
    pieces = packing.token_pieces(docs, WORD_FILE, capacity=64, with_ids=True)
    packed = packing.pack(pieces, capacity=64)
    sequences = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in packing.packed_sequences(packed).collect()}
    encoder = Tokenizer.from_file(WORD_FILE)
    want = Counter()
    for doc_id, text, _ in docs.collect():
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        want.update((doc_id, n, at, tuple(ids[at:at + 64])) for n, at in enumerate(range(0, len(ids), 64)))
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(sequences[r.sequence_id][r.offset:r.offset + r.length].tolist())) for r in rows) == want
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in rows)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)


def test_packing_of_an_empty_table(spark, docs):
    assert packing.pack(packing.token_pieces(docs.limit(0), WORD_FILE)).columns[-2:] == ["sequence_id", "offset"]


def test_a_word_is_encoded_once_for_all_its_spellings():
    ids = packing._word_ids(Path(WORD_FILE).read_text(encoding="utf-8"))
    ids.clear()
    ids.of_texts(pa.array(["Straße, STRAßE. straße", None, "(Straße) 2straße"]))
    assert sorted(ids) == sorted(["straße", ",", ".", "(", ")", "2"])


@pytest.mark.parametrize("lower_case", [True, False])
def test_ids_of_texts_are_those_of_the_library(lower_case):
    rules = json.loads(Path(WORD_FILE).read_text(encoding="utf-8"))
    if not lower_case:
        rules["normalizer"]["normalizers"].pop()
    vocabulary, rng = json.dumps(rules), random.Random(1)
    signs = [*map(chr, range(1, 0x180)), *"aAsStTlL''!!09  \n" * 20, "'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "\u0301", "’", "Σ", "日", "🙂"]
    texts = [None, "", " ", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000))]
    encoder = Tokenizer.from_str(vocabulary)
    want = [np.array(encoder.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    ids = packing._word_ids(vocabulary)
    assert ids.of_texts(pa.array(texts)).to_pylist() == want
    assert ids.of_texts(pa.array(texts)[1000:]).to_pylist() == want[1000:]


# --- alignment

def plain_groups(text, encoder, model):
    """Groups of token ids, or None if a tokenizer changes the text."""
    letters = alignment._byte_letters()
    a = [(i, bytes(letters[c] for c in encoder.id_to_token(i))) for i in encoder.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    if not text or not b"".join(x for _, x in a) == f" {text}".encode() == b"".join(x for _, x in b):
        return None
    ends = [np.cumsum([len(x) for _, x in tokens]).tolist() for tokens in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side, tokens in enumerate((a, b)):
        for (number, _), end in zip(tokens, ends[side], strict=True):
            groups[np.searchsorted(cuts, end)][side].append(number)
    return groups


@pytest.mark.parametrize("frequent", [3, alignment.FREQUENT_PAIRS])
def test_alignment_equals_a_plain_one(docs, frequent):
    encoder = Tokenizer.from_file(BYTE_FILE)
    encoder.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    found = [(r.doc_id, plain_groups(r.text or "", encoder, model)) for r in docs.collect()]
    links = [[(x, y) for a, b in groups or [] for x in a for y in b] for _, groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    want = Counter()
    for (doc_id, groups), own in zip(found, links, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups or [])
        want[doc_id, sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), len(own),
             sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
             hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1
    assert Counter(map(tuple, alignment.token_alignment(docs, BYTE_FILE, PIECE_FILE, frequent).collect())) == want


def test_common_ends_across_parts():
    rng = np.random.default_rng(2)
    a, b = (np.unique(rng.integers(1, 5000, 900)) for _ in range(2))
    at_a, at_b = alignment.common_ends(a, b, part=64)
    assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_of_an_empty_table(docs):
    assert alignment.token_alignment(docs.limit(0), BYTE_FILE, PIECE_FILE).count() == 0


# --- spelling

def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words(n=300):
    rng = random.Random(3)
    return sorted({"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(n)})


def test_composition_accepts_exactly_the_near_pairs():
    words = made_up_words()
    acceptor = spelling.build_acceptor(np.zeros(len(words), int), pa.array(words))
    a, b = spelling.one_edit_pairs(acceptor)
    assert {tuple(sorted((words[i], words[j]))) for i, j in zip(a, b, strict=True)} == {
        (x, y) for x in words for y in words if x < y and one_edit(x, y)}
    assert len(acceptor.final) < len({w[:n] for w in words for n in range(len(w) + 1)})  # fewer states than beginnings


def test_near_words_over_all_parts(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w,) for w in [*words, words[0], None]], "word string")
    assert {tuple(r) for r in spelling.near_words(table).collect()} == {(x, y) for x in words for y in words if one_edit(x, y)}


def test_forms_lead_to_roots(spark):
    counts = spark.createDataFrame([("letter", 1000), ("leter", 60), ("leterr", 2), ("lettes", 1000), ("other", 5)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.spelling_variants(counts).collect()}
    assert got == {"letter": (None, "letter", 2, None), "lettes": (None, "lettes", 1, None), "leter": ("letter", "letter", 2, 1000),
                   "leterr": ("leter", "letter", 1, 60), "other": (None, "other", 0, None)}
    assert spelling.spelling_variants(counts.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen STRASSEN straßen, é-zwölfte"), (None, None), (2, "")], "doc_id long, text string")
    assert [r.word for r in spelling.latin_words(docs).collect()] == ["straßen", "strassen", "straßen", "zwölfte"]
    assert [tuple(r) for r in spelling.vocabulary(spelling.latin_words(docs)).collect()] == [("straßen", 2)]
