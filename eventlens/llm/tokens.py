"""Counting the tokens of every text of a corpus.

A tokenizer never joins what stands before white space with the white space and word
after it, so texts can be cut there. Each Arrow batch is cut into parts of about equal
bytes; of the words in a part, different ones are encoded once, in one call, and only
the lengths of their encodings are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import text_slices

# A word with the white space before it. It goes on over white space other than space, tab and
# line ends, as tokenizers don't agree on which characters count.
PARTS = re.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S*)*|\s+")
# The same for tokenizers that put a space before every text: each part but the first loses one.
SPACED_PARTS = re.compile(r" *[^ ]+(?: +\Z)?| +")


def _json_lengths(content: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(parts: list[str]) -> list[int]:
        return [len(found) for found in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def lengths(texts: list[str]) -> list[int]:
        return _sums([PARTS.findall(text) for text in texts], encode)

    return lengths


def _model_lengths(content: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    joined = re.compile("[^▁]▁")  # a space after something else, in one token
    whole = any(joined.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))
    whole |= model.encode("a a", out_type=str) != model.encode("a", out_type=str) * 2

    def parts(text: str) -> list[str]:
        first, *more = [text] if whole or not text or "▁" in text else SPACED_PARTS.findall(text)
        return [first, *(part[1:] for part in more)]

    def lengths(texts: list[str]) -> list[int]:
        return _sums([parts(text) for text in texts], lambda found: [len(ids) for ids in model.encode(found, num_threads=1)])

    return lengths


def _sums(texts: list[list[str]], encode: Callable[[list[str]], list[int]]) -> list[int]:
    """The tokens of each text, given as parts of which many occur again and again."""
    different = list(set().union(*texts))
    length = dict(zip(different, encode(different), strict=True))
    return [sum(map(length.__getitem__, parts)) for parts in texts]


def _count(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # one object per worker process, so the tokenizer is built once
        if "lengths" not in state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            state["lengths"] = (_model_lengths if state["path"].endswith(".model") else _json_lengths)(state["content"])
        for batch in text_slices(batches, "text"):
            counts = state["lengths"](batch["text"].fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The length of every text in UTF-8 bytes and in tokens: doc_id, n_bytes, n_tokens.

    ``tokenizer_path`` is a .json file for the tokenizers library or a .model file for
    sentencepiece, which the driver reads; it defaults to byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names. Texts are neither cut short nor padded, and get no tokens
    for their begin and end; special tokens spelled out in a text count as the library
    takes them. A .json tokenizer must not hold tokens with white space after a word.

    Null and empty texts have no tokens. A very long text is one row of a batch of its
    own, and costs no more for each byte than others. Rows that repeat a doc_id are
    counted each by itself; other columns are not returned.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"path": path, "content": file.read()})
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(_count(shared), "doc_id long, n_bytes long, n_tokens long")
