"""Grouping the spelling variants of the words of a corpus.

A word becomes a vector that counts its letters. One inserted or deleted letter moves it by
one, a replaced one by two at most, so the words one edit away lie close by. A K-d tree
over the words of one length finds them: branches whose box is too far from a word are
left out. What is left is compared letter by letter.

Words of a length are dealt over as many trees as their letters need, and the words to be
looked up over as many blocks, so no task holds more than a fixed number of letters. Each
tells for its words only how many near ones it met and the most frequent of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

LETTERS = 32  # that are told apart in counts, by code point modulo this: a to z are
LEAF = 8  # words that are not divided further
REACH = 2  # of one edit, in the sum of differences between two vectors
SHARE_LETTERS = 2_000_000  # in a tree, and in the words looked up there at once
COMPARED = 1 << 18  # pairs of words handled in one step


def words_in(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Every run of at least ``least_length`` Latin letters, with A-Z in lower case: doc_id, word.

    Letters are A to Z and all characters from À to ÿ. A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    found = docs.select("doc_id", F.explode(runs).alias("run"))
    plain = F.octet_length("run") == F.char_length("run")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.when(plain, F.lower("run")).otherwise(F.translate("run", upper, upper.lower()))
    return found.select("doc_id", word.alias("word"))


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words.to_pylist(), f"<U{length}").view(np.uint32).reshape(-1, length)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word, up to twice, in one 64-bit number a word.

    One bit says that a letter stands there, another that it does so again. The bits that
    differ between two words then number as many as the differences of their counts.
    """
    seen = np.zeros((2, len(letters)), np.uint64)
    for column in letters.T:
        bit = np.uint64(1) << (column % LETTERS).astype(np.uint64)
        seen[1] |= seen[0] & bit
        seen[0] |= bit
    return seen[0] | seen[1] << np.uint64(LETTERS)


class LetterTree:
    """A K-d tree over letter counts, split as evenly as a single count allows.

    Each branch has the tightest box around its words: the least and the highest count of
    every letter, which are the bits that all of them have and those that any has.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.root = self._branch(np.arange(len(counts)))

    def _branch(self, words: np.ndarray) -> tuple:
        found = self.counts[words]
        low, high = np.bitwise_and.reduce(found), np.bitwise_or.reduce(found)
        if len(words) <= LEAF or low == high:
            return low, high, words, None
        bits = np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        middle = np.abs(2 * bits.sum(axis=0, dtype=np.int64) - len(words)).argmin()
        more = bits[:, middle] > 0
        return low, high, None, (self._branch(words[more]), self._branch(words[~more]))

    def near(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word of ``counts`` and one of the tree that may be one edit apart."""
        open_branches = [(self.root, np.arange(len(counts)))]
        met: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        while open_branches:
            (low, high, words, halves), asked = open_branches.pop()
            mine = counts[asked]
            asked = asked[np.bitwise_count(low & ~mine | mine & ~high) <= REACH]
            if not len(asked):
                continue
            if halves:
                open_branches += [(half, asked) for half in halves]
                continue
            step = max(1, COMPARED // len(words))  # a leaf of equal vectors may be large
            for a in range(0, len(asked), step):
                some = asked[a : a + step]
                i, j = np.nonzero(np.bitwise_count(counts[some][:, None] ^ self.counts[words]) <= REACH)
                met.append((some[i], words[j]))
                size += len(i)
                if size >= COMPARED:
                    yield tuple(map(np.concatenate, zip(*met, strict=True)))
                    met, size = [], 0
        if size:
            yield tuple(map(np.concatenate, zip(*met, strict=True)))


def _one_edit_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row, if exactly one letter is replaced, or one inserted in the shorter word."""
    if x.shape[1] == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    if x.shape[1] > y.shape[1]:
        x, y = y, x
    same = np.logical_and.accumulate(x == y[:, :-1], axis=1)
    same_later = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1)
    return same.sum(axis=1) + same_later.sum(axis=1) >= x.shape[1]


def _look_up(group: pa.Table) -> pa.Table:
    """Near words among those of one tree, for each word of a block."""
    kept = group["in_tree"].combine_chunks()
    tree_words, asked = group.filter(kept), group.filter(pa.compute.invert(kept))
    length = group["length"][0].as_py()
    out = []
    if tree_words.num_rows and asked.num_rows:
        names, often = tree_words["word"].combine_chunks(), tree_words["n"].to_numpy()
        letters = _letters(names, length)
        order = np.lexsort((np.array(names.to_pylist()), -often))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        tree = LetterTree(_counts(letters))
        sizes = asked["size"].to_numpy()
        for size in np.unique(sizes):  # one length pair after another
            some = asked.filter(pa.array(sizes == size))
            own = _letters(some["word"].combine_chunks(), int(size))
            near, best = np.zeros(len(own), np.int64), np.full(len(own), len(order))
            step = max(1, 16 * COMPARED // length)
            for i, j in tree.near(_counts(own)):
                for a in range(0, len(i), step):
                    i_part, j_part = i[a : a + step], j[a : a + step]
                    ok = _one_edit_apart(own[i_part], letters[j_part])
                    np.add.at(near, i_part[ok], 1)
                    np.minimum.at(best, i_part[ok], rank[j_part[ok]])
            met = np.flatnonzero(near)
            form = pa.array(order[best[met]])
            out.append(pa.table([some["word"].take(pa.array(met)), pa.array(near[met]), names.take(form), pa.array(often).take(form)], _FOUND))
    return pa.concat_tables(out) if out else _FOUND.empty_table()


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_words(words: DataFrame) -> DataFrame:
    """For words that have any one edit away: word, n_near, near (the most frequent) and near_n."""
    sized = words.withColumn("size", F.char_length("word"))
    lengths = F.explode(F.array(*(F.col("size") + i for i in (-1, 0, 1)))).alias("length")
    asked = sized.select("word", "n", "size", lengths)

    def shares(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("length").agg(F.ceil(F.sum("size") / SHARE_LETTERS).alias(name))

    in_trees = sized.withColumn("length", F.col("size"))
    dealt = shares(in_trees, "trees").join(shares(asked, "blocks"), "length")

    def groups(rows: DataFrame, own: str, shares_: str, every: str, others: str, in_tree: bool) -> DataFrame:
        """Rows by the share that they are in, once for every share of the other side."""
        own_share: Column = F.pmod(F.xxhash64("word"), F.col(shares_)).alias(own)
        return rows.join(dealt, "length").select(
            "length", "word", "n", "size", F.lit(in_tree).alias("in_tree"),
            own_share, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(every),
        )

    both = groups(in_trees, "tree", "trees", "block", "blocks", True).unionByName(
        groups(asked, "block", "blocks", "tree", "trees", False)
    )
    found = both.groupBy("length", "tree", "block").applyInArrow(_look_up, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where forms lead to from each word, given as word and form: word, root.

    A form is more frequent than its word, so there are no circles. Each round doubles the way behind.
    """
    roots = stored(forms.toDF("word", "root"), "roots")
    while True:
        further = roots.toDF("root", "further")
        steps = stored(roots.join(further, "root", "left"), "roots")
        if steps.where("further is not null").isEmpty():
            return steps.select("word", "root")
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 6, least_often: int = 5, times: int = 5) -> DataFrame:
    """Lead rare spellings of words to frequent ones.

    ``words`` has a row for each occurrence, with a column word. Only words of at least
    ``least_length`` characters and ``least_often`` occurrences take part. Words are near if exactly one
    inserted, deleted or replaced character lies between them. A word's form is its most frequent near word (of
    equals the first in code-point order), if that occurs at least ``times`` as often, which must be over 1.

    Returns a row for each different word: word, form, root (where forms lead to in the end, or the word
    itself), n, n_near (near words) and form_n (the form's n); form and form_n are null without a form.
    Null and empty words are left out; an empty table gives none. Other columns play no part.
    """
    counted = words.where(F.char_length("word") >= max(1, least_length)).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_often), "words")
    near = counted.join(_near_words(counted), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = stored(
        near.select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
