"""Mix sources to target weights by a low-discrepancy schedule.

The multiples of the golden ratio, taken modulo 1, spread evenly over the unit
interval at every length.  Mapped through the cumulative target shares they
give an order of slots in which each source has its share early and late
alike.  The slots of a source are numbered and filled with blocks of equally
many words from the source's shuffled documents, which start anew when a
source is used up.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.running import running_start
from kiln.runtime import materialize

_GOLDEN = (5 ** 0.5 - 1) / 2
_PARTS = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its ``count``-th word; all of it where ``count`` is null."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, counts: pd.Series) -> pd.Series:
        def end(t: str, n: int) -> int:
            return next(islice(_WORD.finditer(t), n - 1, None)).end() if n else 0
        return pd.Series([t[:end(t, n)] for t, n in zip(texts, counts, strict=True)], dtype="object")

    cut_text = cut(F.when(count.isNull(), "").otherwise(text), F.coalesce(count, F.lit(0)))
    return F.when(count.isNull(), text).otherwise(cut_text)


def target_sizes(sizes: dict[str | None, int], weights: Sequence[float],
                 most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: all words of the corpus, shared by weight.

    The sources, in code point order with null last, have the given weights in
    turn.  No source gives over ``most_repeats`` times its size; what is over
    goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_sources := [s for s in order if s not in out]:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most_repeats * sizes[s]]
        out |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        if not full:
            out |= {s: share * weight[s] for s in open_sources}
    return out


def source_targets(documents: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``."""
    sizes = {r["source"]: r["n"] for r in
             documents.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = target_sizes(sizes, weights, most_repeats)
    return documents.sparkSession.createDataFrame(
        [(s, n, targets[s]) for s, n in sizes.items()], "source string, source_size long, target double")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The order of the mix: ``source``, ``rank`` (its slots from 0), ``slot``.

    A source with a target but without a point of its own has one last slot.
    """
    rows = [r for r in targets.orderBy(F.col("source").asc_nulls_last()).collect() if r["target"] >= 0.5]
    spark = targets.sparkSession
    if not rows:
        return spark.createDataFrame([], "source string, rank long, slot long")
    slots = round(sum(r["target"] for r in rows) / block_words) + 1
    ends = np.cumsum([r["target"] for r in rows])
    ends = F.array(*[F.lit(float(e)) for e in ends[:-1] / ends[-1]])
    names = F.array(*[F.lit(r["source"]).cast("string") for r in rows])
    point = F.col("slot") * F.lit(_GOLDEN) - F.floor(F.col("slot") * F.lit(_GOLDEN))
    drawn = (spark.range(slots).toDF("slot").withColumn("ends", ends).withColumn("point", point)
             .select("slot", F.get(names, F.expr("size(filter(ends, e -> e <= point))")).alias("source")))
    last = spark.createDataFrame([(slots + i, r["source"]) for i, r in enumerate(rows)],
                                 "slot long, source string")
    return running_start(drawn.union(last), ["source"],
                         F.floor(F.col("slot") * _PARTS / (slots + len(rows))).cast("long"),
                         ["slot"], F.lit(1), "rank")


def mix_sources(documents: DataFrame, targets: DataFrame, seed: int = 0,
                block_words: int = 1024) -> DataFrame:
    """Fill the schedule with documents.

    ``documents`` has ``doc`` (an identifier of any type), ``source`` and
    ``size`` in words; ``targets`` comes from ``source_targets``.  Returns the
    pieces of the mix: ``slot``, ``doc``, ``source``, ``size``, ``pass`` (0 for the
    first use of the document), ``first_word`` and ``n_words``.  Each source gives its target to
    the word; its last slot is longer or shorter for that.  Documents without
    words give no piece.  The same rows and seed give the same mix.
    """
    rows = materialize(documents.where("size > 0").select(
        "doc", "source", "size", F.xxhash64("doc", F.lit(seed)).alias("_order")), "sizes")
    placed = running_start(rows, ["source"], F.expr(f"shiftright(_order, {64 - 12})"),
                           ["_order", "doc"], F.col("size"), "start")
    slots = materialize(schedule(targets, block_words), "schedule")
    last = slots.groupBy("source").agg(F.max("rank").alias("last"))
    plan = (targets.join(last, targets["source"].eqNullSafe(last["source"]))
            .select(targets["source"].alias("_source"), "source_size",
                    F.round("target").cast("long").alias("end"), "last"))
    passes = (placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("pass", F.explode(F.expr(
                  "sequence(0L, greatest(0L, (end - 1) div source_size))")))
              .withColumn("from", F.expr("pass * source_size + start"))
              .withColumn("to", F.expr("least(from + size, end)")).where("from < to"))
    pieces = (passes.withColumn("rank", F.explode(F.expr(
        f"sequence(least(last, from div {block_words}), least(last, (to - 1) div {block_words}))")))
        .withColumn("low", F.expr(f"greatest(from, rank * {block_words})"))
        .withColumn("high", F.expr(
            f"if(rank = last, to, least(to, (rank + 1) * {block_words}))")))
    named = slots.toDF(*["_slot_source" if c == "source" else c for c in slots.columns])
    return (pieces.join(named, (pieces["rank"] == named["rank"])
                        & F.col("source").eqNullSafe(F.col("_slot_source")))
            .select("slot", "doc", "source", "size", "pass", F.expr("low - from").alias("first_word"),
                    F.expr("high - low").alias("n_words")))
