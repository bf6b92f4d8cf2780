"""Word tokenising and ASCII folding of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of Unicode letters, Unicode number characters or underscore;
# every other character separates words.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"
# Characters outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def word_tokens(text: Column) -> Column:
    """Array of the lower-cased words of ``text``, empty pieces removed.

    A null text gives null, which ``explode`` turns into no rows.
    """
    pieces = F.split(F.lower(text), WORD_SEPARATOR)
    return F.filter(pieces, lambda w: w != F.lit(""))


def ascii_form(word: Column) -> Column:
    """``word`` with every non-ASCII character deleted."""
    return F.regexp_replace(word, NON_ASCII, "")


def count_line(word: Column, n: Column) -> Column:
    """The printed listing line ``<word>:<TAB><TAB><count>``."""
    return F.format_string("%s:\t\t%d", word, n)
