"""Spelling variants, token counts and fill-in-the-middle samples against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import infilling, jobs, spelling, tokens

DOCS = "doc_id long, text string, n long, form string"  # with columns whose names the operators use too


def _docs(spark, texts: list) -> object:
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS).repartition(3)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts: dict[str, int]) -> set[tuple]:
    """All pairs compared: word, form, root, n, n_near, form_n."""
    form, near = {}, {}
    for w, n in counts.items():
        close = [(-counts[x], x) for x in counts if _near(w, x)]
        near[w] = len(close)
        form[w] = min(close)[1] if close and -min(close)[0] >= 5 * n else None
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, near[w], counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def misspelt() -> list:
    """Made up for the test: random words of few letters, typos of typos, ties and odd words."""
    rng = random.Random(2)
    words = {"".join(rng.choices("abenrtÀé", k=rng.choice([6, 6, 7, 8, 12]))) for _ in range(150)}
    out = []
    for i, word in enumerate(sorted(words)):
        typo = word[:3] + rng.choice("xyz") + word[3 + i % 2 :]
        out += [word] * rng.choice([5, 150, 150]) + [typo] * rng.choice([5, 25]) + [typo + "q"] * 5 + [word[1:]] * 4
    return [*out, *["z" * 300] * 5, *["z" * 299] * 30, *["short"] * 50, None, ""]


@pytest.mark.parametrize("share", [spelling.SHARE_LETTERS, 400])
def test_spelling_variants_match_brute_force(spark, monkeypatch, misspelt, share):
    monkeypatch.setattr(spelling, "SHARE_LETTERS", share)  # 400: many trees and blocks of each length
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in misspelt], "word string, n int")).collect()
    counts = {w: n for w, n in Counter(w for w in misspelt if w and len(w) >= 6).items() if n >= 5}
    want = _variants(counts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ängste in STRASSE, l'été naïve-Wort2x Über", None, "", "łódź ÀÉ " + "Ab" * 50_000]
    got = Counter(tuple(r) for r in spelling.words_in(_docs(spark, texts), 2).collect())
    runs = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]{2,}", t or "")]
    assert got == Counter(runs) and (3, "ab" * 50_000) in got


ODD = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "\x85", " ", "a", "the", "don't", "'s", "12", "é", "数", "<|endoftext|>", "!", "Σ", "̈", "​", "▁"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_whole_texts(spark, name):
    rng = random.Random(7)
    texts = ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "word and " * 60_000, "x" * 30_000, texts[5]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        exact = Tokenizer.from_file(path)
        size = lambda t: len(exact.encode(t, add_special_tokens=False))
    else:
        sentencepiece = pytest.importorskip("sentencepiece")
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = lambda t: len(model.encode(t))
    got = {tuple(r) for r in tokens.count_tokens(_docs(spark, texts), path).collect()}
    assert got == {(i, len((t or "").encode()), size(t or "")) for i, t in enumerate(texts)}


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    for steps in ([1] * 5000, rng.integers(1, 5, 20_000), np.repeat(rng.integers(1, 5, 60), 500), [], [4]):
        values = np.cumsum(np.array(steps, np.int64))
        index = infilling.RankIndex(values)
        assert (index[np.arange(len(values))] == values).all()
    assert len(infilling.RankIndex(np.arange(100_000)).first) == 1


def test_samples_are_cut_at_characters_and_restore_the_text(spark):
    texts = ["".join(random.Random(i).choices("aé数😀 \n", k=i % 40)) for i in range(400)]
    texts += [None, "a <M> b", "ends with <", "<P", "数" * 200_000 + "x" * 100_000]
    docs = _docs(spark, texts)
    samples = infilling.fill_in_middle(docs)
    back = samples.select("*", infilling.original_text(samples.form, samples.text).alias("restored")).collect()
    assert {r.doc_id: r.restored for r in back} == {i: t or "" for i, t in enumerate(texts)}
    forms = Counter(r.form for r in back)
    assert forms["psm"] > forms["spm"] > forms["plain"] > 10
    for r in back:
        text = texts[r.doc_id] or ""
        assert r.n == len(text)
        if r.form == "plain":
            assert r.text == text and r.prefix_chars is None and r.middle_chars is None
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
            assert r.text == parts[r.form]
    by_id = {r.doc_id: r.form for r in back}
    assert by_id[401] == "plain" and by_id[400] == "plain"


def test_jobs_keep_every_document(spark, data_dir_of):
    odd = data_dir_of("odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    samples = jobs.infilling_samples(spark, odd)
    whole = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as restored_sha256")
    assert samples.select("doc_id", "restored_sha256").exceptAll(whole).isEmpty() and samples.count() == docs.count()
    counts = jobs.document_token_counts(spark, odd)
    assert counts.count() == docs.count() and counts.where("over_limit <> (n_tokens > 512) or n_tokens > n_bytes").isEmpty()


@pytest.mark.parametrize("run", [infilling.fill_in_middle, tokens.count_tokens, lambda d: spelling.spelling_variants(spelling.words_in(d))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
