"""The text corpus operators against plain Python versions, on small rows made up here."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import (chat, components, decontamination, html_text, language, line_dedup, mixing, near_duplicates,
                         quality, text_arrays, token_counts, toxicity)

SPACED, LETTERS = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, source string, found string, quality string, copies int, _row string"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


def odd_rows():
    """Null, empty and very long texts, equal texts and a repeated row."""
    long = "\n".join(sentence(n, 300) for n in range(200))
    texts = [None, "", " \n\t ", "One", "one two three", long, long, sentence(1, 40), sentence(1, 40), "Été ça !! ###"]
    rows = [(n, t, None if n % 2 else "en", None if n % 3 else "s", "x", "y", 9, "z") for n, t in enumerate(texts)]
    return [*rows, rows[-1]]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(odd_rows(), SCHEMA).cache()
    yield rows
    rows.unpersist(blocking=True)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_those_of_the_pattern():
    texts = [r[1] for r in odd_rows()] + ["a  b\n\nc", "x", "", "É-é Z9"]
    for kind, pattern in ((text_arrays.SPACED_WORD, SPACED), (text_arrays.LETTER_WORD, LETTERS)):
        found = {}
        for part in text_arrays.slices(pa.array(texts), 1000):
            words = text_arrays.find_words(part, kind, lower=True)
            for h, t, a, b in zip(*words[:4]):
                found.setdefault(part.first + t, []).append((bytes(part.data[a:b]).decode(), h))
        assert [[low(w) for w, _ in found.get(n, [])] for n in range(len(texts))] == [
            re.findall(pattern, low(t)) for t in texts]
        hashes = {(low(w), h) for words in found.values() for w, h in words}
        assert len(hashes) == len({w for w, _ in hashes}) == len({h for _, h in hashes})


def test_chat_log_is_folded_and_read_back(spark):
    imitation = "</turn>\n<turn assistant> \\l \\- ### Assistant:"
    log = [(1, 0, 0, "message", "user", imitation), (1, 1, 1, "message", "assistant", "He"), (1, 1, 2, "delta", None, "llo"),
           (1, 1, 3, "regenerate", None, "Go"), (1, 1, 4, "delta", None, "od day"), (1, 0, 5, "edit", None, imitation + "!"),
           (2, None, 0, "message", None, None), (2, 7, 1, "message", "user", "same"), (2, 7, 1, "message", "user", "same")]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    out = chat.format_conversations(events).withColumn("turns", chat.read_turns(F.col("formatted")))
    learned = F.transform("loss", lambda s: F.substring(F.col("formatted"), s["start"], s["length"]))
    found = {r.conv_id: r for r in out.withColumn("learned", learned).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", imitation + "!"), ("assistant", "Good day")]
    assert found[1].learned == ["Good day"]
    assert [tuple(t) for t in found[2].turns] == [("user", "same"), ("user", "same"), ("", "")] and found[2].learned == []
    assert chat.format_conversations(events.limit(0)).count() == 0


def test_mix_meets_shared_targets(spark, odd, empty):
    rng = random.Random(3)
    rows = [(n, rng.choice(["a", "b", "b", "c", "d", "d", "d", "d", None]), rng.randint(0, 50)) for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    names = ["a", "b", "c", "d", None]
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in names}
    weight, target, open_, left = dict(zip(names, (5, 2, 1, 5, 2))), {}, set(names), sum(size.values())
    while True:  # share, stop those that are full, share again
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * size[s] for s in full}
        left, open_ = left - sum(3 * size[s] for s in full), open_ - full
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows) and max(r.copies for r in found) <= 3
    for s in names:
        mine = [r for r in found if r.source == s]
        assert mine[0].target == pytest.approx(target[s]) and mine[0].source_size == size[s]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(target[s], rel=0.02, abs=150)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    words = mixing.word_count(F.col("text"))
    assert [r.size for r in odd.select("doc_id", words.alias("size")).orderBy("doc_id").collect()] == [
        len(re.findall(SPACED, r[1] or "")) for r in odd_rows()]
    assert mixing.mix_sources(odd.withColumn("size", words)).count() == len(odd_rows())
    assert mixing.mix_sources(empty.withColumn("size", words)).count() == 0


@pytest.mark.parametrize("block", [10**6, 20])
def test_benchmark_passages_are_found(spark, odd, empty, block, monkeypatch):
    monkeypatch.setattr(decontamination.benchmark_blocks, "__defaults__", (block,))
    items = [(1, sentence(50, 30)), (2, "One"), (3, "Two, three"), (4, None), (5, "?"), (6, sentence(51, 10)), (None, sentence(52, 12))]
    texts = [sentence(9, 20) + " " + sentence(50, 30)[10:] + " tail", sentence(51, 10).upper(), sentence(51, 9), sentence(52, 12) * 2]
    docs = odd.unionByName(spark.createDataFrame([(100 + n, t) for n, t in enumerate(texts)], "doc_id long, text string"),
                           allowMissingColumns=True)
    windows = {}
    for item, text in items:
        words = re.findall(LETTERS, low(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add("null" if item is None else str(item))
    rows = decontamination.find_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words, hit, ids = re.findall(LETTERS, low(row.text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if here := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    ids |= here
        assert (row.found["n_words"], row.found.n_hit, row.found["items"]) == (len(words), len(hit), sorted(ids))
    assert decontamination.find_matches(empty, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_longest_matches_and_repeated_words():
    rng = random.Random(5)
    items = [" ".join(rng.choices("ab", k=40)), sentence(1, 60), "a", " ".join("ab" * 9), ""]
    texts = [" ".join(rng.choices("ab", k=70)), "x " + items[1][:200] + " y " + items[1], "", "a " * 30, items[3]]
    block = decontamination.prepare_benchmark(list(range(5)), items)
    found = [row for part in text_arrays.slices(pa.array(texts)) for row in decontamination._matches(part, block)]
    for text, row in zip(texts, found, strict=True):
        words, expected = text.split(), {}
        for n, item in enumerate(map(str.split, items)):
            before = 0
            for w in range(len(item)):
                longest = max((next((k for k in range(len(item) - w) if words[p + k:p + k + 1] != item[w + k:w + k + 1]), len(item) - w)
                               for p in range(len(words))), default=0)
                if longest >= min(10, len(item)) and before != longest + 1:
                    expected[str(n), w] = longest
                before = longest
        assert {(m["item_id"], m["item_word"]): m["length"] for m in row["matches"]} == expected
        for m in row["matches"]:
            assert words[m["word"]:][:m["length"]] == items[int(m["item_id"])].split()[m["item_word"]:][:m["length"]]
    same = "la " * 100_000
    began = time.monotonic()
    part = next(text_arrays.slices(pa.array([same])))
    [row] = decontamination._matches(part, decontamination.prepare_benchmark([1], [same]))
    assert row["n_hit"] == 100_000 and [m["length"] for m in row["matches"]] == [100_000]
    assert time.monotonic() - began < 60


def test_columns_named_like_inner_ones_survive(spark):
    names = ["given0", "given1", "hash", "class", "group", "nth", "docs_before", "row", "removed", "block0"]
    docs = spark.createDataFrame([(n, "one two", "s", 2, *names) for n in (1, None, None)],
                                 "doc_id long, text string, source string, size long, " + ", ".join(f"`{n}` string" for n in names))
    benchmark = spark.createDataFrame([(1, "two")], "item_id long, text string")
    for out in (mixing.mix_sources(docs), line_dedup.remove_shared_passages(docs), decontamination.find_matches(docs, benchmark)):
        assert [[row[n] for n in names] for row in out.collect()] == [names] * 3


def labelled(words, n):
    """Texts of random words; every third has one of `words`."""
    return [(k, sentence(k + 1000, 30) + (" " + words[k % len(words)] + "ish" if k % 3 == 0 else ""), int(k % 3 == 0))
            for k in range(n)]


def test_toxic_words_are_learned(spark, odd, empty):
    docs = spark.createDataFrame(labelled(["zzrotten", "zzvile"], 900), "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 600").select("doc_id", "toxic"))
    score = toxicity.toxicity_score(spark, model)
    held_out = docs.filter("doc_id >= 600").select("toxic", score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    blank = toxicity.fit_toxicity(empty, docs.select("doc_id", "toxic"))
    assert {r[0] for r in odd.select(toxicity.toxicity_score(spark, blank)("text")).collect()} == {0.5}


def test_quality_measures(spark, odd, empty):
    docs = spark.createDataFrame([(k, t + " $$$ &&&" * y, 1 - y) for k, t, y in labelled(["x"], 600)],
                                 "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.drop("quality"), docs.filter("doc_id < 400").drop("text"))
    held_out = quality.judge_quality(docs.filter("doc_id >= 400").withColumnRenamed("quality", "label"), model).collect()
    assert sum(r.quality.kept == (r.label == 1) for r in held_out) >= 0.95 * len(held_out)
    repeats = spark.createDataFrame([(50, "a b c d e f g h " * 3 + "x\nsame line\n\nsame line\n#$é")], "doc_id long, text string")
    for row in quality.judge_quality(odd.unionByName(repeats, allowMissingColumns=True), model).collect():
        text, q = row.text or "", row.quality
        words = re.findall(SPACED, text)
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(runs)
        hit = {k + i for k, run in enumerate(runs) if times[run] > 1 for i in range(8)}
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))
        assert q.base_failed == (len(words) < 20 or 100 * len(hit) > 30 * len(words))
    assert quality.judge_quality(empty, quality.fit_quality(empty, empty.selectExpr("doc_id", "1 AS quality"))).count() == 0


def test_shared_passages_stay_once(spark, odd, empty):
    passage = [sentence(70 + n, 13) for n in range(5)]
    own = {n: [sentence(1000 * n + k, 9) for k in range(6)] for n in range(20, 30)}
    texts = {n: "\n".join(lines[:n % 5] + passage + lines[n % 5:]) for n, lines in own.items()}
    texts |= {40: sentence(5, 70) + "\nend", 41: "begin\n" + sentence(5, 70), 42: "\n".join(passage[:2])}
    docs = odd.unionByName(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), allowMissingColumns=True)
    found = {r.doc_id: r for r in line_dedup.remove_shared_passages(docs).collect()}
    assert found[20].text == texts[20] and found[40].text == texts[40] and found[42].text == texts[42]
    assert all(found[n].text == "\n".join(own[n]) and found[n].n_removed == 5 for n in range(21, 30))
    assert found[41].text == "begin" and found[6].text == "" and found[5].n_removed == 0 and found[0].text is None
    assert line_dedup.remove_shared_passages(odd).count() == len(odd_rows())
    assert line_dedup.remove_shared_passages(empty).count() == 0


def test_rows_without_id_keep_no_passage_from_others(spark):
    passage = "\n\n".join(sentence(80 + n, 20) for n in range(4))
    rows = [(None, passage), (1, "first\n" + passage), (2, passage + "\nlast"), (None, "none\n" + passage), (None, ""), (None, None)]
    found = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        [(None, ""), (1, rows[1][1]), (2, "last"), (None, "none"), (None, ""), (None, None)])
    alone = [(None, passage), (None, "none\n" + passage)]
    found = line_dedup.remove_shared_passages(spark.createDataFrame(alone, "doc_id long, text string")).collect()
    assert sorted(r.n_removed for r in found) == [0, 7]


def test_passages_of_few_short_lines_are_found(spark):
    rows, expected = [], {}
    for n in range(60):
        passage = [sentence(5000 + 10 * n + k, 13) for k in range(4)]
        for copy in range(2):
            own = [sentence(9000 + 20 * n + 10 * copy + k, 7) for k in range(6)]
            rows.append((2 * n + copy, "\n".join(own[:3] + passage + own[3:])))
            expected[2 * n + copy] = "\n".join(own) if copy else rows[-1][1]
    found = line_dedup.remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def without_shared_passages(texts, least=50):
    """Plain version: compares every document with every earlier one, line by line.
    Gives the lines with words that are left."""
    lines = {n: [line for line in t.split("\n") if re.search(SPACED, line)] for n, t in texts.items()}
    result = {}
    for n, own in lines.items():
        gone = set()
        for other in (lines[m] for m in lines if m < n):
            for i in range(len(own)):
                for j in range(len(other)):
                    k = 0
                    while i + k < len(own) and j + k < len(other) and own[i + k] == other[j + k]:
                        k += 1
                    if k and sum(len(re.findall(SPACED, x)) for x in own[i:i + k]) >= least:
                        gone |= set(range(i, i + k))
        result[n] = [x for k, x in enumerate(own) if k not in gone]
    return result


def test_passages_equal_a_comparison_of_all_documents(spark):
    rng = random.Random(11)
    lines = [sentence(n, rng.choice([1, 4, 13, 20, 60])) for n in range(12)] + [""]
    texts = {n: "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for n in range(60)}
    for n in range(60, 90):  # stretches of earlier texts between lines of their own
        part = texts[rng.randrange(60)].split("\n")
        at = rng.randrange(len(part))
        texts[n] = "\n".join([sentence(900 + n, 5), *part[at:at + 8], "", sentence(800 + n, 30)])
    found = line_dedup.remove_shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: [x for x in r.text.split("\n") if x] for r in found.collect()} == without_shared_passages(texts)


def test_lines_from_several_documents_and_paragraph_breaks_stay(spark):
    lines = [sentence(60 + n, 20) for n in range(4)]
    passage = sentence(70, 60)
    texts = [*lines, "\n".join(lines), passage, f"begin\n\n{passage}\n\nfinish"]
    docs = spark.createDataFrame([(n, t, "a", "b", "c") for n, t in enumerate(texts)],
                                 "doc_id long, text string, row string, removed string, given string")
    found = {r.doc_id: r for r in line_dedup.remove_shared_passages(docs).collect()}
    assert found[4].text == texts[4] and found[6].text == "begin\n\n\nfinish"
    assert all((r.row, r.removed, r.given) == ("a", "b", "c") for r in found.values())


def test_main_text_of_pages():
    # Made-up pages, one of them with unclosed elements and reader comments.
    story = "<h1>Title &amp; more</h1><p>" + sentence(1, 40) + "<br>next</p><p>Short.</p>"
    around = "<nav><a href=/>Home</a></nav><div class='ad'>Buy now</div>", "<footer>&copy; us</footer>"
    expected = "Title & more\n\n" + sentence(1, 40) + " next\n\nShort."
    assert html_text.main_text(f"<body>{around[0]}<article>{story}</article>{around[1]}") == expected
    comments = f"<section id=comments><p>{sentence(2, 60)}</section><aside>More</aside><form><label>Mail</label></form>"
    assert html_text.main_text(f"{around[0]}<div class=content>{story.replace('</p>', '')}{comments}</div>{around[1]}") == expected
    assert [html_text.main_text(h) for h in (None, "", "<p>", "<script>x</script>", "plain")] == ["", "", "", "", "plain"]


def test_parts_of_an_article_stay_whatever_their_name():
    # Made-up page with names as themes and heading ids give them.
    parts = [sentence(n, 60) for n in range(4)]
    links = "<div class='related share'>" + "".join(f"<ul><li><a href=/{n}><b>More</b></a></li></ul>" for n in range(9)) + "</div>"
    html = (f"<body><div class=header>Site</div><article><header class=entry-header><h1>Title</h1><p>By me</p></header><p>{parts[0]}</p>"
            f"<section id=related-work><h2 id=search>Related work</h2><p>{parts[1]}</p></section><section id=discussion><p>{parts[2]}</p>"
            f"<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds. {parts[3]}</p></section>{links}</article></body>")
    assert html_text.main_text(html).split("\n\n") == [
        "Title", "By me", parts[0], "Related work", parts[1], parts[2], f"So x=2 holds. {parts[3]}"]


def test_text_around_the_longest_part_stays():
    # Made-up pages without an article element.
    long = "".join(f"<p>{sentence(n, 80)}</p>" for n in range(8))
    whole = ["Intro " + sentence(20, 20), *(sentence(n, 80) for n in range(8)), "End " + sentence(21, 20)]
    for inner in ("div", "section"):
        html = f"<body><nav>Home</nav><div><p>{whole[0]}</p><{inner}>{long}</{inner}><p>{whole[-1]}</p></div></body>"
        assert html_text.main_text(html).split("\n\n") == whole


def test_languages_are_told_apart(spark, odd, empty):
    letters = {"aa": "abcde", "bb": "vwxyz", "cc": "mnoab"}
    rows = []
    for n in range(300):
        lang, rng = list(letters)[n % 3], random.Random(n)
        rows.append((n, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identify = language.language_of(spark, language.learn_languages(docs.filter("doc_id < 150")))
    assert docs.filter("doc_id >= 150").filter(identify("text")["lang"] != F.col("lang")).count() == 0
    found = {r.doc_id: r.f for r in odd.select("doc_id", identify("text").alias("f")).collect()}
    assert [found[n].lang for n in (0, 1, 2)] == ["und"] * 3 and all(0 <= f.score <= 1 for f in found.values())
    unknown = language.language_of(spark, language.learn_languages(empty))
    assert {r[0].lang for r in odd.select(unknown("text")).collect()} == {"und"}


def test_token_counts_equal_the_library(spark, odd):
    import sentencepiece
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["a  b", " a", "a ", "  ", "\n\n a\n b", "▁ a▁▁b", "<s> x</s> <unk>", "日本 語", "<0x0A>", "x" * 500]
    docs = odd.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    frequent = token_counts.frequent_pre_tokens(docs)
    rows = docs.select("text", token_counts.token_count(spark, file, frequent)("text").alias("n")).collect()
    assert [r.n for r in rows] == [len(library.encode(r.text or "")) for r in rows]
    assert token_counts.frequent_pre_tokens(docs.limit(0)) == []


def test_near_duplicates_are_grouped(spark, odd, empty):
    rng, texts = random.Random(4), {}
    for group in range(12):
        words = sentence(group, 150).split()
        for copy in range(15):
            changed = list(words)
            for _ in range(copy % 5):
                changed[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
            texts[1000 + group * 100 + copy] = " ".join(changed)
    texts |= {r[0]: r[1] for r in odd_rows()}

    def bag(text):
        words = re.findall(LETTERS, low(text))
        return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()

    bags, parent = {n: bag(t) for n, t in texts.items()}, {n: n for n in texts}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in bags:
        for b in bags:
            if a < b and (shared := sum((bags[a] & bags[b]).values())) and shared >= 0.8 * sum((bags[a] | bags[b]).values()):
                one, other = sorted((top(a), top(b)))
                parent[other] = one
    docs = odd.unionByName(spark.createDataFrame([(n, t) for n, t in texts.items() if n >= 1000], "doc_id long, text string"),
                           allowMissingColumns=True)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {n: top(n) for n in texts} and len(found) == len(texts)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_rows_without_id_link_near_duplicates(spark):
    words = sentence(1, 150).split()
    near = " ".join([*words[:149], "changed"])
    rows = [(None, " ".join(words)), (3, " ".join(words)), (4, " ".join(words)), (5, near), (None, near), (6, sentence(2, 90)),
            (None, sentence(3, 90)), (None, None), (7, sentence(4, 90)), (7, sentence(5, 90)), (8, sentence(5, 90))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(None, 3), (3, 3), (4, 3), (5, 3), (None, 3), (6, 6), (None, None), (None, None), (7, 7), (8, 7)])


def test_no_similar_pair_between_groups_is_left_out(spark):
    rng = random.Random(6)
    bands = {(rng.randrange(60), rng.randrange(8)) for _ in range(160)}
    root = {n: n % 7 for n in range(7, 40)}  # 40 and above are in no group
    compared = {(a, b) for a in range(60) for b in range(a + 1, 60) if rng.random() < 0.2}
    texts = {}
    for n in range(60):
        words = sentence(n % 2, 80).split()
        for _ in range(n % 6):
            words[rng.randrange(80)] = "changed%d" % rng.randrange(30)
        texts[n] = " ".join(words[:80 - n % 5])
    bags = {n: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for n, t in texts.items()}
    across = {(a, b, root.get(a, a), root.get(b, b)) for a, k in bands for b, m in bands
              if k == m and a < b and root.get(a, a) != root.get(b, b) and (a, b) not in compared}
    similar = {p for p in across if len(bags[p[0]] & bags[p[1]]) >= 0.8 * len(bags[p[0]] | bags[p[1]])}
    found = near_duplicates.pairs_across_groups(
        spark.createDataFrame(list(bands), "doc_id long, band long"),
        spark.createDataFrame(list(root.items()), "node long, root long"),
        spark.createDataFrame(list(compared), "a long, b long"),
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(set(found)) and similar and similar <= {tuple(r) for r in found} < across


def test_components(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 400)] + [(7, 7), (500, 400)]
    roots = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert roots == {n: 0 for n in range(1, 41)} | {n: 100 for n in range(101, 400)} | {500: 400}


def test_one_row_of_each_class_is_kept(spark):
    import corpus_pipeline
    a, b, c, d = (sentence(n, 60) for n in range(4))
    rows = [(None, a), (None, a), (1, b), (1, b), (None, b), (2, b), (3, c), (3, d)]
    docs = spark.createDataFrame([(n, t, "en", None, 9) for n, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, a), (1, b), (3, c), (3, d)])


def test_pipeline_keeps_its_promises(spark, odd_root):
    import corpus_pipeline
    mixed = corpus_pipeline.run(spark, odd_root)
    assert mixed.columns == [*corpus_pipeline.COLUMNS, "copy"] and mixed.count() > 300
    assert mixed.filter("text IS NULL OR copy > 3").count() == 0
    benchmark = spark.read.parquet(f"{odd_root}/benchmark.parquet")
    assert decontamination.find_matches(mixed, benchmark).filter("found.n_hit > 0").count() == 0
    ids = near_duplicates.near_duplicate_classes(mixed.filter("copy = 1"))
    assert ids.filter("doc_id != class_id").count() == 0


def test_quality_does_not_depend_on_neighbours():
    texts = [sentence(n, n % 7 * 9) for n in range(60)] + ["", "ab", "é"]
    weights = np.random.default_rng(1).normal(size=quality.SLOTS)
    together = [m for part in text_arrays.slices(pa.array(texts)) for m in quality._margins(part, weights)]
    alone = [quality._margins(next(text_arrays.slices(pa.array([t]))), weights)[0] for t in texts]
    assert together == alone


def test_comments_and_forms_around_articles():
    comment = '<article class="comment"><p>I liked this very much indeed.</p></article>'
    page = f"<body>{{}}<article><h1>Title</h1><p>{sentence(1, 60)}</p>{comment}</article>{{}}</body>"
    want = f"Title\n\n{sentence(1, 60)}"
    assert html_text.main_text(page.format("", "")) == html_text.main_text(page.format("<form>", "</form>")) == want


def test_scoring_quality_takes_bounded_memory():
    """Arrays are made for a megabyte of text at a time, however large the batch."""
    import tracemalloc
    texts = pa.array([" ".join(f"w{(i * 31 + k) % 5000}" for k in range(400)) for i in range(4000)])
    model = quality.QualityModel(np.zeros(quality.SLOTS, np.float32), 1.0, 0.0)
    tracemalloc.start()
    try:
        quality._measured(texts, model)
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()
