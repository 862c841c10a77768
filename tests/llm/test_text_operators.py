"""Corpus operators against plain Python versions on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import decontamination, language, licenses, lines, near_duplicates, packing, quality, quotes, substrings
from eventlens.llm.tables import stored

WORDS = [f"w{i}" for i in range(400)]
TEXT = "doc_id long, text string, found string, key string"  # with columns whose names the operators use too


def _texts(seed: int) -> list[tuple]:
    """Made up for the test: random texts, exact and edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    say = lambda n: [rng.choice(WORDS) for _ in range(n)]
    passage, base, out = say(60), say(120), []
    for _ in range(25):
        out.append(" ".join(say(rng.randint(1, 150))))
    for _ in range(6):
        out.append(" ".join(say(rng.randint(0, 30)) + passage[rng.randint(0, 20) :] + say(20)))
        edited = list(base)
        for at in rng.sample(range(len(base)), rng.randint(0, 4)):
            edited[at] = "Édité"
        out.append("\n".join([" ".join(edited[:50]), " ".join(edited[50:])]))
    out += [None, "", " \n\t ", "one", "ONE", "a b a b " * 60, "a b a b " * 60, " ".join(say(6000)), out[0], "x y ünï 数据"]
    return [(i, t, "x", None) for i, t in enumerate(out)] + [(3, out[3], "x", None), (None, "no id here", None, "k")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(1), TEXT).repartition(3)


def _spaced(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_repeated_passages_match_brute_force(docs):
    rows = docs.collect()
    seen = Counter(tuple(w[a : a + 35]) for w in (_spaced(r.text) for r in rows) for a in range(len(w) - 34))
    want = Counter()
    for r in rows:
        words = _spaced(r.text)
        gone = {i for a in range(len(words) - 34) if seen[tuple(words[a : a + 35])] > 1 for i in range(a, a + 35)}
        want[r.doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(tuple(r) for r in substrings.remove_repeated_passages(docs).collect()) == want


def _similar_groups(rows: list, percent: int) -> set[tuple]:
    """All pairs compared: doc_id, set size, smallest linked doc_id, and whether that is its own."""
    sets = {}
    for r in rows:
        words = _spaced(_lower(r.text))
        sets[r.doc_id] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    group = {i: i for i in sets}
    before = None
    while before != group:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == _similar_groups(docs.where("doc_id is not null").collect(), 80)


def test_near_duplicates_in_a_large_group_at_the_threshold_match_brute_force(spark):
    """Made up for the test: 400 versions of one text, many of which are similar to a few others only."""
    rng = random.Random(5)
    versions = [[rng.choice(WORDS) for _ in range(150)]]
    while len(versions) < 400:
        edited = list(rng.choice(versions[-40:]))
        for at in rng.sample(range(150), rng.randint(1, 6)):
            edited[at] = rng.choice(WORDS)
        versions.append(edited)
    rows = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(versions)], "doc_id long, text string")
    want = _similar_groups(rows.collect(), 85)
    assert 1 < sum(kept for *_, kept in want) < 400
    assert {tuple(r) for r in near_duplicates.near_duplicates(rows, 85).collect()} == want


def test_benchmark_hits_match_brute_force(spark, docs):
    shared = [r.text for r in docs.where("length(text) > 300").orderBy("doc_id").limit(3).collect()]
    items = [(i, " ".join(_spaced(t)[5:40])) for i, t in enumerate(shared)] + [(7, "One"), (8, None), (9, ""), (9, "!"), (7, "One")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(t))
    windows = {}
    for i, text in items:
        words = split(text)
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[a : a + size]), set()).add(i)
    want = Counter()
    for r in docs.collect():
        words, hit, found = split(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found |= windows[tuple(words[a : a + size])]
        want[r.doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert any(r.n_hit > 13 for r in got)


def test_packed_pieces_restore_every_document(spark, docs):
    from tokenizers import Tokenizer

    # Made up: texts that spell out a special token.
    special = [(-1, "one<|endoftext|>two <|endoftext|>"), (-2, "<|endoftext|>"), (-3, "<|endoftext"), (-4, " <|endoftext|> \n a")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(special, "doc_id long, text string"))

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.where("doc_id is not null").distinct(), length=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.where("doc_id is not null").collect():
        pieces = sorted(by_doc[r.doc_id], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == exact.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert all(p.length == 256 for p in pieces[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_best_fit_closes_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(6), bins.place(7), bins.place(3)] == [(0, 0), (1, 0), (1, 7)]
    bins.place(9)
    assert bins.place(8) == (3, 0)  # the sequence with one place left had to close
    assert bins.place(1) == (3, 8)
    assert bins.place(4) == (0, 6)


def test_language_is_learned_and_ties_are_named(spark):
    rng = random.Random(5)
    tongues = {"aa": ["kala", "meri", "tuuli", "vesi"], "bb": ["stern", "wald", "fluss", "berg"]}
    rows = [(i, " ".join(rng.choices(tongues[lang], k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(90, None, "aa"), (91, "", None), (92, "123 !?", "bb"), (93, "vesi " * 9000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 2 = doc_id % 4"))
    got = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[93].lang_pred == "aa"
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (90, 91, 92))
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = language.identify_languages(docs, language.learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_quality_is_learned_on_unseen_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices(WORDS, k=40)).capitalize() + "."
    bad = lambda: "###".join(rng.choices(WORDS[:3], k=40))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)] + [(900, None, 0), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(docs, docs.where("doc_id < 150"))
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(label) for i, _, label in rows[150:300])
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    untaught = quality.learn_quality(docs, docs.limit(0))
    assert {r.score for r in quality.score_quality(docs, untaught).collect()} == {0.5}


def test_lines_keep_one_of_each_group(spark):
    long = "it was the best of times and it was the worst of times "
    rows = [
        (2, "The quick brown fox jumps over it!\nshort\nThe quick brown fox jumps over it"),
        (1, "the QUICK brown fox jumps over it\nshort"),
        (3, long * 12 + "here it ends"),
        (4, "An opening line of its own\n" + long * 12 + "here it end"),
        (5, None), (6, ""), (7, "\n\n"),
    ]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_lines", "2 as gone"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in out.collect()}
    assert got[1] == (rows[1][1], 2, 0) and got[2] == ("short", 3, 2)
    assert got[3][2] == 0 and got[4] == ("An opening line of its own", 2, 1)
    assert (got[5], got[6], got[7]) == ((None, 0, 0), ("", 1, 0), ("\n\n", 3, 0))


def test_lines_with_changed_words_are_found(spark):
    # Random words made up for the test; up to a fifth of a line's letters is replaced.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    rows = []
    for size, changed in ((5, 1), (12, 1), (12, 2), (20, 2), (20, 4), (60, 10)):
        for _ in range(25):
            line = [word() for _ in range(size)]
            copy = list(line)
            for i in rng.sample(range(size), changed):
                copy[i] = word()
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out if r.n_removed} == set(range(1, len(rows), 2))


def test_lines_ruled_by_one_word_are_compared_with_each_other(spark):
    # Made up for the test: one word fills over half of every line, and only pairs of lines share the rest.
    rng = random.Random(4)
    rows = []
    for _ in range(10):
        rest = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3)] * 12
        for last in ("first", "second"):
            rows.append((len(rows), "data " * 60 + " ".join([*rest, last])))
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out if r.n_removed} == set(range(1, 20, 2))


def test_pairs_of_unlike_lines_that_share_two_words_are_not_stored(spark, monkeypatch):
    # Random words made up for the test: all lines share one pair of long words, and every tenth has an edited copy.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    texts = [["extraordinary", "circumstances", *(word() for _ in range(10))] for _ in range(200)]
    texts += [[*text[:-1], word()] for text in texts[::10]]
    kept = []

    def counted(df, name):
        out = stored(df, name)
        if name == "met-lines":
            kept.append(out.count())
        return out

    monkeypatch.setattr(lines, "stored", counted)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out if r.n_removed} == set(range(200, 220))
    assert sum(kept) < 3 * len(rows)


def test_copies_of_lines_with_few_letters_are_found(spark):
    # Phone numbers and figures made up for the test.
    texts = ["Tel. +1 (555) 123-4567 | Fax +1 (555) 123-4568", "10.5 | 11.25 | 12.75 | 13.5", "版权所有未经许可不得转载"]
    rows = [(i, text) for i, text in enumerate([*texts, *texts, texts[0].replace("4567", "4569"), "1 | 2 | 3", "1 | 2 | 3"])]
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out if r.n_removed} == {3, 4, 5}


def test_licences_by_phrase_and_notice(spark):
    notice = "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and the associated documentation files"
    rows = [(1, "Released under the MIT License. Also CC-BY-NC 4.0; under the mit license"), (2, notice), (3, None), (4, "mit license"), (5, "")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 11, ["cc-by-nc", "mit"])
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (0, [], ["mit"]) and 0.6 <= got[2].score <= 1
    assert all((got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, [], 0) for i in (3, 4, 5))


def test_notices_of_similar_licences_are_told_apart(spark):
    texts = [
        "Licensed under the Creative Commons Attribution-ShareAlike 4.0 License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
        "licensed under the GNU Lesser General Public License version 3",
        "licensed under the Creative Commons Attribution-NonCommercial 4.0 License",
        "licensed under the Creative Commons Attribution-Non-Commercial 2.0 License",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
        "licensed under the GNU General Public License version 3",
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == [[], [], [], ["cc-by-nc"], ["cc-by-nc"], ["apache-2"], ["gpl"]]


def test_quotes_of_a_part_name_the_answered_message(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "user", "Hello,\n\nhow do I bake\nbread?\n\nAnd how long does it keep?"),
        (1, 1, "assistant", "Hello,\nit depends."),
        (1, 2, "assistant", "> how do I bake bread?\nMix flour and water."),
        (1, 3, "assistant", "> Hello,\n>\n> And how long does it keep?\nThree days."),
        (1, 4, "user", "> it depends.\nOn what?"),
    ]
    out = quotes.link_quotes(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [(r.reply_to, r.quotes, r.linked) for r in out.collect()] == [(None, 0, 0)] * 2 + [(0, 1, 1), (0, 1, 1), (1, 1, 1)]


def test_quotes_name_the_answered_message(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "user", "How do I bake bread?"),
        (1, 1, "assistant", "> how do I\n>  bake BREAD\nMix flour and water."),
        (1, 2, "user", "> > How do I bake bread?\n> Mix flour and water.\nFor how long?"),
        (1, 3, "user", "> never said\nHello"),
        (1, 4, None, None), (None, 5, "user", "> x"), (2, 0, "user", "> How do I bake bread?"),
    ]
    out = quotes.link_quotes(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.turn): (r.text, r.reply_to, r.quotes, r.linked) for r in out.collect()}
    assert got[1, 1] == ("Mix flour and water.", 0, 1, 1)
    assert got[1, 2] == ("For how long?", 1, 2, 2)
    assert got[1, 3] == ("Hello", None, 1, 0) and got[1, 4] == (None, None, 0, 0) and got[2, 0] == ("", None, 1, 0)


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: sum("shuffle_" in disk.getAllFiles().apply(i).getName() for i in range(disk.getAllFiles().size()))
    before = shuffles()
    kept = stored(spark.range(1000).repartition(8, "id"), "numbers")
    deadline = time.monotonic() + 20  # Spark frees them in the background
    while shuffles() > before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert shuffles() <= before and kept.count() == 1000



@pytest.mark.parametrize("run", [
    substrings.remove_repeated_passages, near_duplicates.near_duplicates, lines.remove_repeated_lines,
    licenses.find_licenses, packing.pack_documents,
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parts_by_checksum_are_those_of_zlib(spark):
    row = spark.range(77, 78).selectExpr("crc32(cast(id as string)) as c").first()
    assert row.c == zlib.crc32(b"77")
