"""Running word counts over a stream of appended text lines.

Lines arrive as files in a folder (any file format Spark streams).  The
counts are a streaming aggregation whose state lives in the checkpoint, so
a stopped query resumes where it stopped without losing or double-counting
rows.  After each micro-batch the words whose counts changed are written to
a changelog table, one partition per batch id; a replayed batch overwrites
its own partition, so the table stays exact.  The current counts are, per
word, the row of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kiln.operators.words import count_words, tokenize
from kiln.runtime import scratch_dir


def start_word_counts(spark: SparkSession, source: str, schema: StructType | str, out: str,
                      checkpoint: str, fmt: str = "parquet", files_per_batch: int | None = None,
                      text: str = "text", glob: str | None = None) -> StreamingQuery:
    """Start the stream over the folder ``source`` (only files matching
    ``glob`` when given); it processes what is available and stops
    (``availableNow``).  Run it again to pick up new files."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = count_words(tokenize(reader.load(source), text))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    return (counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start())


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """``(word, n)``: the latest count of every word in the changelog."""
    log = spark.read.parquet(out)
    return log.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def word_frequencies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the book lines of ``folder`` through the running counts and
    return the counts once every row has arrived."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/book_lines.parquet").schema
    run = scratch_dir(spark, "word-counts")
    # A stream takes a single file only from a pattern; this one matches the
    # table's own name, be it a file or a folder of files.
    query = start_word_counts(spark, f"{folder.rstrip('/')}/book_lines.parque[t]", schema,
                              f"{run}/counts", f"{run}/checkpoint")
    query.awaitTermination()
    return current_counts(spark, f"{run}/counts")
