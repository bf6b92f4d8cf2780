"""The operators with production settings, each over a whole table of a folder.

Every function takes a session and a folder of ``<table>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (alignment, decontamination, exact_search, licenses, line_dedup, mixing, nearest, packing,
                      repeated_spans, sharding, simhash, toxicity)
from kiln.runtime import materialize

SHARDS = 16
WINDOW = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file, by default the usual rank file, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the license notices that all documents carry."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards, in an order in which all are equally likely."""
    text = F.col("text")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products, in whole numbers, of every hundredth vector."""
    return exact_search.exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove what 50-byte strings of earlier documents cover from all documents."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"), length=50)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (cut.withColumn("n_removed", gone)
            .select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of 4-word shingles differ in at most 4 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens beside similar ones."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to fixed source weights; tell how much of each is taken."""
    documents = materialize(_table(spark, folder, "documents").select(
        F.col("doc_id").alias("doc"), "source", mixing.word_count(F.col("text")).alias("size")),
        "document-sizes")
    targets = mixing.source_targets(documents, SOURCE_WEIGHTS, MOST_REPEATS)
    taken = (mixing.mix_sources(documents, targets).groupBy("doc")
             .agg(F.sum("n_words").alias("taken")).withColumnRenamed("doc", "_doc"))
    shares = targets.withColumnRenamed("source", "_source")
    return (documents.join(shares, F.col("source").eqNullSafe(F.col("_source")))
            .join(taken, F.col("doc") == F.col("_doc"), "left")
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def frequent_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines found in at least 10 documents from all of them."""
    documents = _table(spark, folder, "documents")
    bitmaps = line_dedup.frequent_line_bitmaps(documents, min_documents=10)
    sized = documents.select("doc_id", "text", F.size(line_dedup.lines(F.col("text")))
                             .cast("long").alias("n_lines"))
    kept = line_dedup.drop_lines(sized, bitmaps)
    return kept.select("doc_id", "n_lines", F.col("_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(toxicity.examples(documents, _table(spark, folder, "labels")))
    scored = documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                              toxicity.score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find what all documents share with the items of a benchmark, ten words at a time."""
    indexes = materialize(decontamination.index_documents(_table(spark, folder, "documents"), window=10), "phrase-indexes")
    found = decontamination.shared_passages(indexes, _table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary over all documents."""
    return alignment.align_documents(_table(spark, folder, "documents"), tokenizer_file(),
                                     tokenizer_file("piece_bpe_32k.model"))
