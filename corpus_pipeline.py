"""Turn raw documents into packed training sequences, stage by stage.

``run`` applies ``STAGES`` in order.  Each stage takes the documents that the
one before kept and returns a table with the columns of ``documents``; the last
returns the packed pieces.  Between stages the documents are written to the
shared folder, so a later failure does not undo an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import line_dedup, mixing, packing, queries, simhash, toxicity
from kiln.runtime import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
MIN_DOCUMENTS = 10
#: Repeats of a document lie at least 1 / MOST_REPEATS of the mix apart, so of so many files none holds two.
MIX_FILES = queries.MOST_REPEATS + 1


def remove_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic.

    Documents with null or empty text, or without an id, are scored like any other.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = toxicity.train(toxicity.examples(documents, labels))
    return documents.where(toxicity.score(documents, model) < queries.TOXIC_FROM)


def remove_frequent_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the lines that stand in many documents; no document is dropped."""
    bitmaps = line_dedup.frequent_line_bitmaps(documents, MIN_DOCUMENTS)
    kept = line_dedup.drop_lines(documents, bitmaps).drop("_dropped")
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that repeat an id are one document.  Rows without an id cannot be
    told apart from their copies and all stay.
    """
    groups = simhash.near_duplicates(documents, SHINGLE_WORDS, MAX_BITS)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = documents.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(documents.where(F.col("doc_id").isNull()))


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights.

    A document is repeated or left out as its source needs; at the end of a
    source's share one document may be cut.  Documents without words have no
    weight and are left out.  The rows are written in the order of the mix, in
    which every source has its share early and late alike and the repeats of a
    document lie far apart.
    """
    rows = materialize(documents.select(
        F.struct("doc_id", F.xxhash64("text").alias("body")).alias("doc"), "source",
        mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    targets = mixing.source_targets(rows, queries.SOURCE_WEIGHTS, queries.MOST_REPEATS)
    taken = (mixing.mix_sources(rows, targets).groupBy("doc", "size", "pass")
             .agg(F.sum("n_words").alias("_words"), F.min("slot").alias("_slot"))
             .select(F.col("doc.doc_id").alias("_id"), F.col("doc.body").alias("_body"),
                     F.when(F.col("_words") < F.col("size"), F.col("_words")).alias("_words"), "_slot"))
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))
                            & (F.xxhash64("text") == F.col("_body")))
    # A fixed number of files, for packing tells early from late rows by them.
    files = max(MIX_FILES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = joined.repartitionByRange(files, "_slot").sortWithinPartitions("_slot")
    kind = documents.schema["n_chars"].dataType
    return (ordered.withColumn("text", mixing.first_words(F.col("text"), F.col("_words")))
            .select(documents.columns).withColumn("n_chars", F.length("text").cast(kind)))


def mix_part() -> Column:
    """The place of a row's file in the mix, which the number in its name tells; rows of no file are one part."""
    return F.coalesce(F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("int"), F.lit(0))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces of training sequences, with their token ids.

    Similar documents share a sequence within each file of the mix, so the
    order of the mix holds and a document does not meet its own repeats.
    """
    return packing.pack_documents(documents, queries.tokenizer_file(), queries.WINDOW,
                                  part=mix_part())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_frequent_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    documents = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = materialize(stage(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
