"""Language identification by cross-parsing.

A suffix automaton of sample text is built for every language. A text is then cut
greedily into the longest phrases that the sample contains. The language whose
sample needs the fewest phrases, after allowing for the sample's size, wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import text_slices
from eventlens.llm.words import text_buffer

PASSAGE = 160  # characters of each sampled passage
BLOCK = 256  # bytes after which parsing starts afresh, so that blocks are parsed side by side

#: Lower-case letters and non-ASCII bytes as they are, all else as a space.
FOLDED = np.full(256, 0x20, np.uint8)
FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLDED[0x80:] = np.arange(0x80, 0x100)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by byte of each state; state 0 is the start. Every path spells a substring."""
    next_, link, length = [{}], [-1], [0]
    last = 0
    for byte in text:
        new = len(next_)
        next_.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and byte not in next_[p]:
            next_[p][byte] = new
            p = link[p]
        if p >= 0:
            q = next_[p][byte]
            if length[q] != length[p] + 1:
                copy = len(next_)
                next_.append(dict(next_[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and next_[p].get(byte) == q:
                    next_[p][byte] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return next_


class LanguageModel:
    """A table of automaton transitions for each language."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [b"\0".join(FOLDED[np.frombuffer(s.lower().encode(), np.uint8)].tobytes() for s in samples[x]) for x in self.languages]
        used = sorted(set(b"".join(texts)) - {0})
        #: Column of each byte; 0 stands for bytes that no sample has.
        self.column = np.zeros(256, np.uint8)
        self.column[used] = np.arange(1, len(used) + 1)
        self.column = self.column[FOLDED]
        self.width = len(used) + 1
        self.bits = np.log2([len(t) + 2 for t in texts])
        self.tables = []
        for text in texts:
            states = suffix_automaton(text)
            table = np.zeros((len(states), self.width), np.uint16 if len(states) < 1 << 16 else np.int32)
            for state, moves in enumerate(states):
                for byte, to in moves.items():
                    if byte:
                        table[state, self.column[byte]] = to
            self.tables.append(table.ravel())

    @classmethod
    def restored(cls, fields: dict) -> LanguageModel:
        """A model from another one's fields, which travel as plain arrays."""
        model = cls.__new__(cls)
        vars(model).update(fields)
        return model

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text (row) needs in each language (column), and its bytes."""
        data, at = text_buffer(pc.utf8_lower(texts))
        size = np.diff(at)
        blocks = -(-size // BLOCK)
        first = np.concatenate([[0], np.cumsum(blocks)])
        padded = np.zeros(first[-1] * BLOCK, np.uint8)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - at[:-1], size)] = self.column[data]
        steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T).astype(np.int32)
        out = np.zeros((len(size), len(self.tables)))
        for i, table in enumerate(self.tables):
            start = table[: self.width]
            state = np.zeros(steps.shape[1], np.int32)
            count = np.ones(steps.shape[1], np.int32)
            for step in steps:
                to = table[state * self.width + step]
                ended = to == 0
                count += ended
                state = np.where(ended, start[step], to).astype(np.int32)
            total = np.concatenate([[0], np.cumsum(count)])
            out[:, i] = total[first[1:]] - total[first[:-1]] - (blocks * BLOCK - size)
        return out, size


def learn_languages(labelled: DataFrame, passages: int = 120) -> LanguageModel:
    """Learn from columns text and lang, with at most ``passages`` short passages of each language.

    Passages are picked evenly over all labelled texts, from any place in a text, and
    equal ones are taken once. A language's table takes about 3 MB. Rows without a
    language or a letter are left out.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    mark = F.xxhash64("text")
    start = F.pmod(mark, F.greatest(F.lit(1), F.length("text") - PASSAGE)) + 1
    picked = (
        labelled.join(F.broadcast(counts), "lang")  # one row per language
        .where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < F.lit(8 * passages << 30) / F.col("n"))
        .select("lang", F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("passage"))
        .groupBy("lang", "passage").agg(F.xxhash64("passage").alias("mark"))
        .groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct("mark", "passage"))), 1, passages).alias("x"))
    )
    return LanguageModel({r.lang: [x.passage for x in r.x] for r in picked.collect()})


def _identify(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel.restored(shared.value)
        names = np.array([*model.languages, "und"], object)
        for batch in text_slices(batches, "text"):
            phrases, size = model.phrases(batch["text"])
            cost = phrases * model.bits / np.maximum(size, 1)[:, None]
            best = cost.argmin(axis=1) if len(model.languages) else np.full(len(size), -1)
            ranked = np.sort(np.column_stack([cost, np.full(len(size), np.inf)]), axis=1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12) if len(model.languages) else np.zeros(len(size))
            known = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(names[np.where(known, best, -1)], pa.string()),
                    pa.array(np.where(known, np.clip(score, 0, 1), 0.0)),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score.

    The score is the share of phrases that the winner saves against the runner-up, 0
    for a tie (which goes to the first name in order). Texts that are null or have no
    letter get ``und`` and 0, as do all texts if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    return docs.select(
        "doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    ).mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double")
