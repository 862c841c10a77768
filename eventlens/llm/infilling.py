"""Turning texts into fill-in-the-middle samples for training.

A text is cut at two characters, but lies in memory as UTF-8 bytes. A learned index
leads from one to the other: straight lines, none more than a fixed error away from any
character's place, predict the byte where a character begins, and a stored residual of
one byte corrects the prediction exactly. A batch of plain English needs a single line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import text_slices
from eventlens.llm.words import text_buffer

SENTINELS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
MOST_ERROR = 126  # of a prediction; with rounding, residuals fit one byte


class RankIndex:
    """Ascending whole numbers, found again by their rank through a few straight lines."""

    def __init__(self, values: np.ndarray):
        first, slopes, begin = [], [], 0
        while begin < len(values):
            end, slope = self._line(values, begin)
            first.append(begin)
            slopes.append(slope)
            begin = end
        self.first = np.array(first, np.int64)
        self.slopes = np.array(slopes, np.float64)
        self.bases = values[self.first] if first else values[:0]
        self.residuals = np.zeros(len(values), np.int8)
        ranks = np.arange(len(values))
        self.residuals = (values - self._predicted(ranks)).astype(np.int8)

    @staticmethod
    def _line(values: np.ndarray, begin: int) -> tuple[int, float]:
        """The longest line from one value on that passes all others closely: its end and slope."""
        least, most, at, step = -np.inf, np.inf, begin + 1, 64
        while at < len(values):
            rise = values[at : at + step] - values[begin]
            run = np.arange(at - begin, at - begin + len(rise))
            low = np.maximum(np.maximum.accumulate((rise - MOST_ERROR) / run), least)
            high = np.minimum(np.minimum.accumulate((rise + MOST_ERROR) / run), most)
            fits = int(np.searchsorted(low > high, True))  # once no slope fits, none ever does
            if fits:
                least, most = low[fits - 1], high[fits - 1]
            at += fits
            if fits < len(rise):
                break
            step *= 2
        return at, (least + most) / 2 if at > begin + 1 else 0.0

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.first[line])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.residuals[ranks]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in three parts, cut before the characters of the ranks ``a`` and ``b``."""
    for batch in text_slices(batches, "text"):
        data, at = text_buffer(batch["text"])
        begins = np.flatnonzero((data & 0xC0) != 0x80)  # all bytes that don't go on with a character
        index = RankIndex(np.append(begins, len(data)))
        first = np.searchsorted(begins, at[:-1])
        cuts = [at[:-1], *(index[first + batch[c].to_numpy(zero_copy_only=False)] for c in "ab"), at[1:]]
        text = data.tobytes()
        parts = [
            pa.array([text[x:y] for x, y in zip(a, b, strict=True)], pa.binary()).cast(pa.string())
            for a, b in zip(cuts, cuts[1:])
        ]
        rest = ["doc_id", "n", "form", "a", "b"]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), *parts], names=[*rest, "prefix", "middle", "suffix"])


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Cut each text in prefix, middle and suffix, and put the middle last.

    Both cuts are drawn evenly from all places between characters, by a hash of
    ``seed`` and doc_id, so that a rerun gives the same samples. A share of ``plain``
    hundredths of the texts stays as it is (form plain), as do empty texts and those that hold a
    sentinel. Of the others, ``suffix_first`` hundredths put the suffix before the prefix (spm),
    the rest after it (psm). Returns doc_id, n (characters), form, prefix_chars, middle_chars (both null
    if plain) and text, the sample.

    A null text counts as empty, a missing doc_id as an empty one. Long texts are cut as
    a whole. Rows that repeat a doc_id draw the same numbers; other columns are not returned.
    """
    before_prefix, before_suffix, before_middle = map(F.lit, sentinels)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("key", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    places = [F.pmod(h, F.col("n") + 1) for h in drawn[:2]]
    stays = (F.col("n") == 0) | (F.pmod(drawn[2], F.lit(100)) >= 100 - plain)
    for sentinel in sentinels:
        stays |= F.contains("text", F.lit(sentinel))
    form = F.when(stays, "plain").when(F.pmod(drawn[3], F.lit(100)) < suffix_first, "spm").otherwise("psm")
    drawn_cuts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
        .withColumn("n", F.char_length("text").cast("long"))
        .select("doc_id", "text", "n", form.alias("form"), F.least(*places).alias("a"), F.greatest(*places).alias("b"))
    )
    schema = "doc_id long, n long, form string, a long, b long, prefix string, middle string, suffix string"
    prefix, suffix = F.concat(before_prefix, "prefix"), F.concat(before_suffix, "suffix")
    middle = F.concat(before_middle, "middle")
    sample = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat("prefix", "middle", "suffix"))
    )
    cut = F.col("form") != "plain"
    return drawn_cuts.mapInArrow(_cut, schema).select(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.col("a")).alias("prefix_chars"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle_chars"),
        sample.alias("text"),
    )


def original_text(form: Column, text: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """The text that a fill-in-the-middle sample was made from."""
    parts = F.split(text, "|".join(rf"\Q{sentinel}\E" for sentinel in sentinels))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, middle, second))
        .when(form == "spm", F.concat(second, middle, first))
        .otherwise(text)
    )
