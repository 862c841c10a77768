"""Packing tokenised documents into training sequences of a fixed length.

Every task packs its own documents: pieces go to the open sequence that they fill
best. The open sequences are a bitset keyed by free space, so the best fit is one
shift and one lowest set bit. Their number is fixed; when all are open and a new
one is needed, the fullest closes first.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventlens.llm.tables import text_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SORTED_BYTES = 16 << 20  # text whose pieces are placed in order of size


class OpenSequences:
    """A bounded set of unfinished sequences, found by their free space."""

    def __init__(self, length: int, most_open: int, first_id: int = 0):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free_spaces = 0  # bit n is set if some open sequence has n places left
        self.with_free: dict[int, list[int]] = {}
        self.open = 0

    def _take(self, free: int) -> int:
        ids = self.with_free[free]
        taken = ids.pop()
        if not ids:
            self.free_spaces ^= 1 << free
        self.open -= 1
        return taken

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        fitting = self.free_spaces >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            if self.open == self.most_open:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            self.with_free.setdefault(left, []).append(sequence)
            self.free_spaces |= 1 << left
            self.open += 1
        return sequence, self.length - free


def special_tokens_of(tokenizer_path: str) -> dict[str, int]:
    """The added tokens of a .json tokenizer and their ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def load_encoding(ranks: bytes, special_tokens: Mapping[str, int]):
    """A tokenizer from a rank file: base64 token bytes and id on every line."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    mergeable = {base64.b64decode(t): int(i) for t, i in pairs}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=mergeable, special_tokens=dict(special_tokens)
    )


def _pack(shared, length: int, most_open: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # one object per worker process, so the tokenizer is built once
        if "encoding" not in state:
            state["encoding"] = load_encoding(state["ranks"], state["special_tokens"])
        encode = state["encoding"].encode_to_numpy
        bins = OpenSequences(length, most_open, TaskContext.get().partitionId() << 40)
        for batch in text_slices(batches, "text", SORTED_BYTES):
            pieces = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                pieces += [(row, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            places = [(0, 0)] * len(pieces)
            for i in sorted(range(len(pieces)), key=lambda i: -len(pieces[i][3])):
                places[i] = bins.place(len(pieces[i][3]))
            rows, numbers, starts, ids = zip(*pieces, strict=True)
            sequences, offsets = zip(*places, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(rows)),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.tobytes() for x in ids], pa.binary()),
                    pa.array(sequences, pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    length: int = 2048,
    most_open: int = 1024,
    end_id: int = 0,
    special_tokens: Mapping[str, int] | None = None,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` ids.

    A document is its text's ids and ``end_id``. ``special_tokens`` spelled out in a text get
    their own ids; by default these are the added tokens of byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names. Only documents longer than a sequence are cut, all pieces but
    the first being full. Returns a row per piece: doc_id, piece, start (ids of the
    document before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset (its place in the sequence, without gaps). Null and empty texts are the end
    id alone. ``ranks_path`` is a byte-pair rank file that the driver reads; it
    defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    if special_tokens is None:
        special_tokens = special_tokens_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        content = {"ranks": file.read(), "special_tokens": special_tokens}
    shared = docs.sparkSession.sparkContext.broadcast(content)
    return docs.select("doc_id", "text").mapInArrow(
        _pack(shared, length, most_open, end_id),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long",
    )
