"""Queries that apply the corpus operators to whole tables.

Each takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopweave.llm import (
    bpe,
    decontaminate,
    html_text,
    line_dedup,
    lm_score,
    neighbours,
    ngram_join,
    quality,
    sequence_packing,
    sharding,
    token_alignment,
    vocabularies,
)
from stopweave.session import run_dir
from stopweave.sources.tables import table_path

SHARDS = 40


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; ``slot`` is the place in the shard."""
    text = F.col("text").cast("binary")
    records = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + sharding.RECORD_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        sharding.slot_of(F.col("doc_id")).alias("slot"),
    )
    return sharding.shard_records(records, SHARDS, run_dir(spark, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten documents or more hold."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.mark_contamination(docs, read(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents with ``token_ids`` and ``decoded``; the vocabulary's folder is ``TOKENIZER_DIR`` by default."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.round_trip(docs, bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a byte-level BPE vocabulary and decoded again, as digests."""
    return encode_documents(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of documents that similar texts connect it to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return ngram_join.similar_documents(docs).select("doc_id", "n_shingles", "component_id", "n_links")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities of junk and abuse, and whether to keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.classify(docs, read(spark, tables_dir, "labels")).drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, judged by all others."""
    return lm_score.score_documents(read(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    return neighbours.nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary line up in every document."""
    a_file, b_file = (vocabularies.read_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    pair = token_alignment.TokenizerPair.of(a_file, b_file)
    docs, path = read(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text"), run_dir(spark, "token-alignment")
    token_alignment.align_tokens(docs, pair).select(
        "doc_id",
        "n_a",
        "n_b",
        F.size("links").cast("long").alias("n_groups"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        "links",
    ).write.parquet(path)
    return token_alignment.score_links(spark.read.parquet(path), pair, len(vocabularies.piece_tokens(b_file).labels))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into training sequences of 2,048 tokens."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return sequence_packing.pack_documents(docs, vocabularies.read_file("byte_bpe_50k.json", tokenizer_dir), run_dir(spark, "sequence-packing"))
