"""Jobs over the text tables below a data folder: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    decontamination, infilling, language, licenses, lines, near_duplicates, packing, quality, substrings, tokens, vectors,
)
from eventlens.sources.tables import read_table

CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"
CONTEXT_TOKENS = 512  # that a small model reads at once
GOOD = 0.7  # quality score from which a text is taken as good


def _part(of: int) -> Column:
    """A fixed part of the documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by exact integer inner product."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    rows = read_table(spark, data_dir, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), 20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere, and how many lines each lost."""
    out = lines.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_removed", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_part(5) != 0))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document and the places of exact licence phrases."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and whether that spoils it."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return decontamination.benchmark_hits(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels").where(_part(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document without passages of 35 words found elsewhere."""
    left = substrings.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, at a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a small context."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the sample and of the text restored from it."""
    samples = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = infilling.original_text(F.col("form"), F.col("text"))
    return samples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
