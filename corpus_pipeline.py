"""Prepares a text corpus for training: classify, deduplicate, decontaminate, tokenize.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopweave.llm import decontaminate, line_dedup, ngram_join, quality
from stopweave.llm.queries import encode_documents, read
from stopweave.session import run_dir


def _aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns put into ``row``, so that no operator's results clash with them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _back(columns: list[str]) -> list[Column]:
    """The columns of documents that :func:`_aside` was given, in their order."""
    return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk or abuse."""
    return quality.classify(_aside(docs), read(spark, tables_dir, "labels")).where("keep").select(_back(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten documents or more hold in the first of them only.

    Documents that have nothing left go, since others hold all their lines. Texts
    that were null or blank before stay as they are.
    """
    own = _aside(docs)
    kept = line_dedup.apply_bitmaps(own, line_dedup.keep_bitmaps(own.select("doc_id", "text"), keep_first=True))
    kept = kept.where((F.col("n_dropped") == 0) | (F.btrim("kept_text", F.lit(line_dedup.WHITE_SPACE)) != ""))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    lengths = {"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {}
    return kept.withColumn("text", text).select(_back(docs.columns)).withColumns(lengths)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    found = ngram_join.similar_documents(docs.select("doc_id", "text"))
    copies = found.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    marked = decontaminate.mark_contamination(_aside(docs), read(spark, tables_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(_back(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    others = [c for c in docs.columns if c not in ("token_ids", "round_trip")]
    return encode_documents(_aside(docs)).select(
        *_back(others), "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")
    )


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs, folder = read(spark, tables_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
