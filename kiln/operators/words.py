"""Word counting over text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import ascii_form, count_line, word_tokens
from kiln.operators.positions import positions
from kiln.runtime import materialize


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] = (),
             with_token_no: bool = False) -> DataFrame:
    """One row per word occurrence: columns ``keep`` plus ``word`` (and
    ``token_no``, 1-based within its text, when asked)."""
    tokens = word_tokens(F.col(text))
    if with_token_no:
        return df.select(*keep, F.posexplode(tokens).alias("token_no", "word")) \
            .withColumn("token_no", (F.col("token_no") + 1).cast("int"))
    return df.select(*keep, F.explode(tokens).alias("word"))


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, n)``: occurrences of each word, per group ``by``.

    Partial counts are combined on the map side before the shuffle.
    """
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def ascii_words(counts: DataFrame) -> DataFrame:
    """Add ``ascii_word`` and drop words with nothing ASCII left.

    Folding happens after counting and words are not regrouped, so ``café``
    and ``caf`` stay two rows that both read ``caf``.
    """
    return counts.withColumn("ascii_word", ascii_form(F.col("word"))) \
        .filter(F.col("ascii_word") != "")


def sort_by_count(counts: DataFrame) -> DataFrame:
    """Add ``position``: rarest word first, ties broken by the word."""
    return positions(counts, ["n", "word"])


def format_counts(counts: DataFrame) -> DataFrame:
    """``(position, line)`` with the printed line ``<ascii word>:\\t\\t<n>``."""
    return counts.select("position", count_line(F.col("ascii_word"), F.col("n")).alias("line"))


def word_frequencies(df: DataFrame, text: str = "text") -> DataFrame:
    """Text -> ``(word, ascii_word, n, position)``, rarest first."""
    counted = ascii_words(count_words(tokenize(df, text)))
    return sort_by_count(counted).select("word", "ascii_word", "n", "position")


def top_words(counts: DataFrame, by: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` commonest words of each group, ``rank`` 1..k (ties by word).

    A plain rank filter plans as a per-partition group limit before the
    shuffle, so no task ever holds more than ``k`` rows per group and
    partition.
    """
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w)) \
        .filter(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def vocabulary_estimate(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: exact ``tokens`` and HyperLogLog++ ``distinct_words``."""
    return tokens.agg(F.count(F.lit(1)).alias("tokens"),
                      F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def frequent_words(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Words with at least ``share`` of all tokens, with their counts.

    The text is split once: the total is the sum of the word counts.
    """
    counts = count_words(tokens)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= total * F.lit(share))
            .select("word", F.col("n").cast("double").alias("n_est")))


def word_pairs(df: DataFrame, by: str, order: str, text: str = "text") -> DataFrame:
    """``(first_word, second_word, n)``: how often a word follows another.

    The texts of a group ``by``, in the order ``order``, form one sequence of
    words; texts without words do not interrupt it.  Pairs within a text are
    counted in place.  For those across texts only the outer words of each text
    are numbered and joined, so a group may hold most of the rows.
    """
    words = word_tokens(F.col(text))
    rows = df.select(by, order, words.alias("words")).filter(F.size("words") > 0)
    # The second array is shorter by one: its missing last entry ends no pair.
    inside = rows.select(F.inline(F.arrays_zip("words", F.expr("slice(words, 2, size(words))")))) \
        .toDF("first_word", "second_word").filter(F.col("second_word").isNotNull())
    ends = positions(rows.select(by, order, F.get("words", F.lit(0)).alias("head"),
                                 F.element_at("words", -1).alias("tail")), [order], [by])
    heads = ends.select(F.col(by).alias("__by"), (F.col("position") - 1).alias("__before"),
                        F.col("head").alias("second_word"))
    across = (ends.join(heads, F.col(by).eqNullSafe(F.col("__by")) & (F.col("position") == F.col("__before")))
              .select(F.col("tail").alias("first_word"), "second_word"))
    return inside.unionAll(across).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def collocations(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    """Pairs found ``min_count`` times or more, with ``lift``: how many times
    as often they meet as they would if words followed each other by chance."""
    pairs = materialize(pairs, "word-pairs")
    total = pairs.agg(F.sum("n").cast("double")).scalar()
    firsts = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("__a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("__b"))
    return (pairs.filter(F.col("n") >= min_count).join(firsts, "first_word").join(seconds, "second_word")
            .select("first_word", "second_word", "n",
                    (F.col("n") * total / (F.col("__a") * F.col("__b"))).alias("lift")))


def keywords(counts: DataFrame, by: str, k: int = 20) -> DataFrame:
    """The ``k`` words that set each text apart from the others: ``(by, position, word, n, n_elsewhere, keyness)``.

    ``counts`` are word counts per text.  Words qualify that are more frequent in the text than
    elsewhere; ``keyness`` is the log-likelihood ratio of the two frequencies.
    """
    counts = materialize(counts, "text-words")
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("__all"))
    sizes = counts.groupBy(by).agg(F.sum("n").alias("__size"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    rows = counts.join(everywhere, "word").join(sizes, by).withColumn("n_elsewhere", F.col("__all") - F.col("n"))
    n, other = F.col("n"), F.col("n_elsewhere")
    here, there = F.col("__size"), total - F.col("__size")
    whole = lambda c: c.cast("decimal(19,0)")
    rows = rows.where((there > 0) & (whole(n) * whole(there) > whole(other) * whole(here)))
    expected = F.col("__all").cast("double") / total
    keyness = 2 * (n * F.ln(n / (here * expected))
                   + F.when(other == 0, 0.0).otherwise(other * F.ln(F.nullif(other, F.lit(0)) / (there * expected))))
    first = Window.partitionBy(by).orderBy(F.desc("keyness"), "word")
    return (rows.withColumn("keyness", keyness).withColumn("position", F.row_number().over(first))
            .where(F.col("position") <= k).select(by, "position", "word", "n", "n_elsewhere", "keyness"))


def _one_slip(a: Column, b: Column) -> Column:
    """Whether one character is added, missing or replaced, or two neighbours are swapped."""
    distance = F.levenshtein(a, b)
    at = lambda text, i: F.substring(text, i, F.lit(1))
    differ = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: at(a, i) != at(b, i))
    i, j = F.get(differ, F.lit(0)), F.get(differ, F.lit(1))
    swapped = (F.size(differ) == 2) & (j == i + 1) & (at(a, i) == at(b, j)) & (at(a, j) == at(b, i))
    return F.when(distance == 1, True).when((distance == 2) & (F.length(a) == F.length(b)), swapped).otherwise(False)


def misspellings(counts: DataFrame, letters: int = 5, times: int = 10) -> DataFrame:
    """Words that look like a slip for one at least ``times`` as frequent: ``(word, n, suggestion, suggestion_n)``.

    Words of at least ``letters`` letters are compared.  Two words one slip apart
    are equal after leaving out at most one character of each, so each word is
    sent to all its shorter forms, and only words that meet there are compared.
    """
    words = materialize(counts.where(F.col("word").rlike(rf"^\p{{L}}{{{letters},}}$")).select("word", "n"), "letter-words")
    word = F.col("word")
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    forms = words.select("word", "n", F.explode(F.array_distinct(F.concat(F.array(word), shorter))).alias("form"))
    common = forms.select("form", F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    near = forms.join(common, "form").where((F.col("suggestion_n") >= times * F.col("n")) & _one_slip(word, F.col("suggestion")))
    best = near.groupBy("word", "n").agg(F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best"))
    return best.select("word", "n", "best.suggestion", (-F.col("best.less")).alias("suggestion_n"))
