"""Word-frequency jobs over book lines and document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import words as W
from kiln.sources.tables import read_table

# Reference SQL (DuckDB) for the word jobs; tables are views named as tables.
_TOKENS_SQL = """
    SELECT {keep} unnest(list_filter(string_split_regex({lower}, '[^\\p{{L}}\\p{{N}}_]+'),
                              lambda w: w <> '')) AS word
    FROM {table}
"""

# DuckDB lower-cases with simple case mapping; Unicode full case mapping
# (as Spark applies) also turns a capital dotted I into "i" plus a combining
# dot, and a word-final capital sigma into a final small sigma.
_LOWER_SQL = ("lower(regexp_replace(replace(text, chr(304), 'i' || chr(775)), "
              "'(\\p{L})\u03a3([^\\p{L}]|$)', '\\1\u03c2\\2', 'g'))")

WORD_FREQUENCIES_SQL = """
WITH t AS ({tokens}),
c AS (SELECT word, count(*) AS n FROM t GROUP BY word),
a AS (SELECT word, regexp_replace(word, '[^\\x00-\\x7F]', '', 'g') AS ascii_word, n FROM c)
SELECT word, ascii_word, n,
       row_number() OVER (ORDER BY n, word) AS position
FROM a WHERE ascii_word <> ''
""".format(tokens=_TOKENS_SQL.format(keep="", table="book_lines", lower=_LOWER_SQL))

DOCUMENT_WORD_FREQUENCIES_SQL = WORD_FREQUENCIES_SQL.replace("FROM book_lines", "FROM documents")

WORD_COUNT_LISTING_SQL = """
WITH f AS ({freq})
SELECT position, ascii_word || ':' || chr(9) || chr(9) || CAST(n AS VARCHAR) AS line FROM f
""".format(freq=WORD_FREQUENCIES_SQL)

LINE_TOKENS_SQL = """
SELECT book_id, line_no, CAST(token_no AS INTEGER) AS token_no, word
FROM (SELECT book_id, line_no,
             list_filter(string_split_regex({lower}, '[^\\p{{L}}\\p{{N}}_]+'), lambda w: w <> '') AS ws
      FROM book_lines) s,
     LATERAL (SELECT unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS token_no)
""".format(lower=_LOWER_SQL)

WORD_FREQUENCIES_BY_BOOK_SQL = """
WITH t AS ({tokens})
SELECT book_id, word, count(*) AS n FROM t GROUP BY book_id, word
""".format(tokens=_TOKENS_SQL.format(keep="book_id,", table="book_lines", lower=_LOWER_SQL))

WORD_FREQUENCIES_STREAM_SQL = """
WITH t AS ({tokens})
SELECT word, count(*) AS n FROM t GROUP BY word
""".format(tokens=_TOKENS_SQL.format(keep="", table="book_lines", lower=_LOWER_SQL))

TOP_WORDS_PER_BOOK_SQL = """
WITH c AS ({by_book}),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank FROM c)
SELECT book_id, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
""".format(by_book=WORD_FREQUENCIES_BY_BOOK_SQL)

WORD_COLLOCATIONS_SQL = """
WITH t AS ({tokens}),
p AS (SELECT word AS first_word,
             lead(word) OVER (PARTITION BY book_id ORDER BY line_no, token_no) AS second_word FROM t),
c AS (SELECT first_word, second_word, count(*) AS n FROM p WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT first_word, second_word, n,
       n::DOUBLE * (SELECT sum(n) FROM c) / (a.n_first::DOUBLE * b.n_second) AS lift
FROM c JOIN (SELECT first_word, sum(n) AS n_first FROM c GROUP BY ALL) a USING (first_word)
JOIN (SELECT second_word, sum(n) AS n_second FROM c GROUP BY ALL) b USING (second_word)
WHERE n >= 5
""".format(tokens=LINE_TOKENS_SQL)

BOOK_KEYWORDS_SQL = """
WITH c AS ({by_book}),
b AS (SELECT *, sum(n) OVER (PARTITION BY word) - n AS o, sum(n) OVER (PARTITION BY book_id) AS c,
             sum(n) OVER () - sum(n) OVER (PARTITION BY book_id) AS d FROM c),
k AS (SELECT book_id, word, n, CAST(o AS BIGINT) AS n_elsewhere,
             2 * (n * ln(n / (c * ((n + o)::DOUBLE / (c + d))))
                  + CASE WHEN o = 0 THEN 0 ELSE o * ln(o / (d * ((n + o)::DOUBLE / (c + d)))) END) AS keyness
      FROM b WHERE d > 0 AND n::HUGEINT * d > o * c),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY keyness DESC, word) AS position FROM k)
SELECT book_id, CAST(position AS INTEGER) AS position, word, n, n_elsewhere, keyness FROM r WHERE position <= 20
""".format(by_book=WORD_FREQUENCIES_BY_BOOK_SQL)


def _book_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_lines")


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every lower-cased word of the book text, rarest first, with its ASCII
    spelling: ``(word, ascii_word, n, position)``."""
    return W.word_frequencies(_book_lines(spark, folder), "text")


def document_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The same frequency table over the document collection's texts."""
    return W.word_frequencies(read_table(spark, folder, "documents"), "text")


def word_count_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The printed listing ``<word>:\\t\\t<n>``, one line per word, rarest
    first: ``(position, line)``.  ``write_listing`` writes it as one file."""
    counted = W.ascii_words(W.count_words(W.tokenize(_book_lines(spark, folder))))
    return W.format_counts(W.sort_by_count(counted))


def write_listing(listing: DataFrame, path: str) -> None:
    """Write the listing lines in position order as one UTF-8 text file.

    The lines are sorted by many tasks; a single output file then needs a
    single writer, which reads the sorted partitions in order.
    """
    (listing.orderBy("position").select("line").coalesce(1)
     .write.mode("overwrite").text(path))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: ``(book_id, line_no, token_no, word)``."""
    return W.tokenize(_book_lines(spark, folder), keep=["book_id", "line_no"],
                      with_token_no=True).select("book_id", "line_no", "token_no", "word")


def word_frequencies_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """``(book_id, word, n)``: word counts per book."""
    tokens = W.tokenize(_book_lines(spark, folder), keep=["book_id"])
    return W.count_words(tokens, ["book_id"])


def top_words_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """The ten commonest words of each book: ``(book_id, rank, word, n)``."""
    by_book = word_frequencies_by_book(spark, folder)
    return W.top_words(by_book, ["book_id"], 10).select("book_id", "rank", "word", "n")


def distinct_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the exact token total and an estimate (within about 1%) of the
    number of distinct words."""
    return W.vocabulary_estimate(W.tokenize(_book_lines(spark, folder)))


def frequent_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least a thousandth of all tokens: ``(word, n_est)``."""
    return W.frequent_words(W.tokenize(_book_lines(spark, folder)), 0.001)


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the book text: neighbouring words that occur together at
    least five times, and how much more often than chance they do."""
    return W.collocations(W.word_pairs(_book_lines(spark, folder), "book_id", "line_no"))


def book_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words that set each book apart from the others."""
    return W.keywords(word_frequencies_by_book(spark, folder), "book_id")


def misspelling_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Rare words of the books that look like slips for much more frequent ones."""
    return W.misspellings(W.count_words(W.tokenize(_book_lines(spark, folder))))
