"""Spelling variants: words of a corpus that differ by one character.

The vocabulary is seen as a finite-state acceptor. Composed with a transducer
that makes one edit, and with the acceptor again, it accepts exactly the pairs of
words one edit apart. The composition is split by initial state: two such words
share their first half or their last half, so the words with one beginning (or,
read backwards, one ending) are a part of their own, which starts in the state
that the shared half leads to. Spark spreads these parts over tasks; a task
builds the minimised acceptor of a few thousand parts at a time and follows all
state pairs of the composition together, letter by letter, in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import mix
from adpulse.session import work_dir

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10  # a word's usual form is at least so many times as frequent
_ROWS_AT_ONCE = 100_000
_LETTER_BITS = np.uint64(21)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Acceptor(NamedTuple):
    """A minimised acceptor that numbers its words: a word's number is that of its
    first state plus the `skip` of every arc on its path."""

    final: np.ndarray  # by state
    begins: np.ndarray  # by state: its first arc; one more entry at the end
    letters: np.ndarray  # by arc, as are the next two
    targets: np.ndarray
    skips: np.ndarray
    keys: np.ndarray  # state and letter of each arc, sorted
    nodes: list[tuple[np.ndarray, np.ndarray]]  # by depth: the state and first word's number of each beginning of words


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word's begin."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return letters.astype(np.uint64), np.concatenate([[0], np.cumsum(lengths)])


def build_acceptor(parts: np.ndarray, words: pa.Array) -> Acceptor:
    """The acceptor of sorted distinct `words`, with one initial state for each
    value of `parts`, which must ascend.

    First every beginning of a word is a node. From the longest on, nodes get a
    hash of all that can follow them; nodes of equal hash are one state.
    """
    letters, begins = _flat(words)
    lengths = np.diff(begins)
    rows = np.arange(len(words))
    new = np.ones(len(words), bool)
    new[1:] = parts[1:] != parts[:-1]
    first, node, levels = rows[new], np.cumsum(new) - 1, []
    arrived, parent = np.zeros(len(first), np.uint64), np.zeros(len(first), np.int64)
    while True:
        final = np.zeros(len(first), bool)
        final[node[lengths[rows] == len(levels)]] = True
        levels.append((first, final, arrived, parent))
        longer = lengths[rows] > len(levels) - 1
        rows, node = rows[longer], node[longer]
        if not len(rows):
            break
        letter = letters[begins[rows] + len(levels) - 1]
        new = np.ones(len(rows), bool)
        new[1:] = (node[1:] != node[:-1]) | (letter[1:] != letter[:-1])
        first, arrived, parent, node = rows[new], letter[new], node[new], np.cumsum(new) - 1
    follows, below = [], np.zeros(0, np.uint64)
    for depth in range(len(levels) - 1, -1, -1):
        total = levels[depth][1].astype(np.uint64)
        if depth + 1 < len(levels):
            np.add.at(total, levels[depth + 1][3], mix(below ^ mix(levels[depth + 1][2])))
        below = mix(total)
        follows.append(below)
    sizes = [len(level[0]) for level in levels]
    at = np.concatenate([[0], np.cumsum(sizes)])
    _, chosen, state = np.unique(np.concatenate(follows[::-1]), return_index=True, return_inverse=True)
    final = np.concatenate([level[1] for level in levels])[chosen]
    # Arcs of each state are those of one of its nodes.
    is_chosen = np.zeros(at[-1], bool)
    is_chosen[chosen] = True
    arcs = []
    for depth in range(1, len(levels)):
        child_first, _, arrived, parent = levels[depth]
        kept = is_chosen[at[depth - 1] + parent]
        arcs.append((state[at[depth - 1] + parent[kept]], arrived[kept], state[at[depth]:at[depth + 1]][kept],
                     child_first[kept] - levels[depth - 1][0][parent[kept]]))
    source, letter, target, skip = (np.concatenate(c) for c in zip(*arcs, strict=True)) if arcs else [np.zeros(0, np.int64)] * 4
    keys = (source.astype(np.uint64) << _LETTER_BITS) | letter.astype(np.uint64)
    order = np.argsort(keys)
    arc_begins = np.searchsorted(source[order], np.arange(len(final) + 1))
    nodes = [(state[at[d]:at[d + 1]], levels[d][0]) for d in range(len(levels))]
    return Acceptor(final, arc_begins, letter[order].astype(np.uint64), target[order], skip[order], keys[order], nodes)


def _arcs_of(acceptor: Acceptor, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All arcs of the given states, and to which of them each belongs."""
    n = acceptor.begins[states + 1] - acceptor.begins[states]
    owner = np.repeat(np.arange(len(states)), n)
    return acceptor.begins[states][owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner], owner


def one_edit_pairs(acceptor: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of words from one initial state that differ by one
    edit. Accepted pairs of the acceptor, the one-edit transducer and the acceptor.

    Up to the edit both words are at the same node. There they part: each takes
    another letter, or one of them takes a letter that the other lacks. From then
    on both must read the same.
    """
    found = []
    state_a = state_b = word_a = word_b = np.zeros(0, np.int64)
    depth = 0
    while depth < len(acceptor.nodes) or len(state_a):
        arc, owner = _arcs_of(acceptor, state_a)
        keys = (state_b[owner].astype(np.uint64) << _LETTER_BITS) | acceptor.letters[arc]
        other = np.minimum(np.searchsorted(acceptor.keys, keys), len(acceptor.keys) - 1)
        same = acceptor.keys[other] == keys if len(keys) else np.zeros(0, bool)
        arc, owner, other = arc[same], owner[same], other[same]
        step = [(acceptor.targets[arc], acceptor.targets[other],
                 word_a[owner] + acceptor.skips[arc], word_b[owner] + acceptor.skips[other])]
        if depth < len(acceptor.nodes):
            states, words = acceptor.nodes[depth]
            arc, owner = _arcs_of(acceptor, states)
            target, word = acceptor.targets[arc], words[owner] + acceptor.skips[arc]
            step.append((states[owner], target, words[owner], word))
            # Each arc with the later ones of its node.
            later = np.searchsorted(owner, owner, side="right") - np.arange(len(owner)) - 1
            left = np.repeat(np.arange(len(owner)), later)
            right = left + 1 + np.arange(len(left)) - (np.cumsum(later) - later)[left]
            step.append((target[left], target[right], word[left], word[right]))
        state_a, state_b, word_a, word_b = (np.concatenate(c) for c in zip(*step, strict=True))
        both = acceptor.final[state_a] & acceptor.final[state_b]
        found.append((word_a[both], word_b[both]))
        depth += 1
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (state_a, state_b)


def _accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of words from rows (backwards, half, rest, word) sorted by the first three."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        half = pc.binary_join_element_wise(rows["backwards"].cast(pa.string()), rows["half"], ":").combine_chunks()
        parts = np.concatenate([[0], np.cumsum(pc.not_equal(half[1:], half[:-1]).to_numpy(zero_copy_only=False))])
        a, b = one_edit_pairs(build_acceptor(parts, rows["rest"].combine_chunks()))
        word = rows["word"].combine_chunks()
        return pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b))], ["a", "b"])

    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        if waiting.num_rows >= _ROWS_AT_ONCE:  # all but the last part are complete
            last = waiting.slice(waiting.num_rows - 1)
            of_last = pc.and_(pc.equal(waiting["half"], last["half"][0]), pc.equal(waiting["backwards"], last["backwards"][0]))
            complete = pc.index(of_last, True).as_py()
            if complete:
                yield pairs(waiting.slice(0, complete))
                waiting = waiting.slice(complete)
    if waiting is not None:
        yield pairs(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of `words` (word), both ways round, that differ by exactly
    one inserted, deleted or replaced code point. Nulls are left out, repeated
    words count once."""
    length = F.length("word")
    # The half that two words share is one of the shorter word, which may be the other one.
    halves = [F.struct(F.lit(backwards).alias("backwards"), F.left(text, n).alias("half"), F.substr(text, n + 1).alias("rest"))
              for backwards, text, rounded in ((False, F.col("word"), 0), (True, F.reverse("word"), 1))
              for shorter in (0, 1) for n in [((length - shorter + rounded) / 2).cast("int")]]
    parts = (words.select("word").filter(F.col("word").isNotNull()).distinct()
             .select("word", F.explode(F.array_distinct(F.array(*halves))).alias("part")).select("part.*", "word"))
    found = (parts.repartition("backwards", "half").sortWithinPartitions("backwards", "half", "rest")
             .mapInArrow(_accepted, "a string, b string"))
    turned = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return found.select(turned).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): where following forms ends. Each round
    doubles the steps taken; a form is many times as frequent as its word, so few are needed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per word of `counts` (word, n),
    which has each word once.

    `n_near` words differ from a word by one code point. Its `form` is the most
    frequent of them (of equals the first by code point), if at least `ratio`
    times as frequent as the word. `root` is the form's form and so on; the word
    itself without a form.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its word")
    work_dir(counts.sparkSession)  # the vocabulary is kept in the shared folder
    counts = counts.select("word", "n").checkpoint()
    near = near_words(counts).join(counts.select(F.col("word").alias("b"), F.col("n").alias("form_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), F.col("b").alias("form"))).alias("best"))
    chosen = F.col("best.order") <= -ratio * F.col("n")
    words = (counts.join(best, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, -F.col("best.order")).alias("form_n"))
             .checkpoint())
    return (words.join(_roots(words.filter(F.col("form").isNotNull())), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, _UPPER, _LOWER)


def latin_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of at least `min_length` Latin letters in `docs`
    (doc_id, text), A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each of `words` (word) occurs, if long and frequent enough."""
    return (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_count))
