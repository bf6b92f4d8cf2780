"""Align the tokens of two tokenizers over the same texts.

Both cut a text into tokens, so each has a matrix of tokens and the bytes they
hold.  The product of one with the transpose of the other links tokens that
overlap.  Byte offsets where both end a token cut the tokens into groups, and
the product of the group matrices links the tokens of a group.  The matrices
are kept as rows of column numbers (CSR) and multiplied row by row.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.packing import load_tokenizer
from kiln.runtime import materialize

#: Texts of about so many bytes are aligned at a time.
BATCH_BYTES = 1 << 22
#: White space that would take the splitting pattern beyond its stack.
_LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}+")


class Vocabulary(NamedTuple):
    """A tokenizer: the bytes of each token, and how to encode a text that starts with a space."""
    tokens: list[bytes]
    encode: Callable[[str], np.ndarray]


def load_vocabulary(path: str) -> Vocabulary:
    """Byte-level BPE from a ``.tiktoken`` rank file, or a ``.model`` of SentencePiece.

    Special tokens are plain text.  SentencePiece adds the leading space itself.
    """
    if os.path.splitext(path)[1] == ".tiktoken":
        bpe = load_tokenizer(path)

        def encode(text: str) -> np.ndarray:
            out, at = [], 0
            for space in _LONG_SPACE.finditer(text):
                until = space.end() - (space.end() < len(text))
                out.append(bpe.encode_to_numpy(text[at:space.start()], disallowed_special=()))
                out.append(np.array(bpe._encode_single_piece(text[space.start():until]), np.uint32))
                at = until
            return np.concatenate([*out, bpe.encode_to_numpy(text[at:], disallowed_special=())])

        return Vocabulary([bpe.decode_single_token_bytes(i) for i in range(bpe.n_vocab)], encode)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
              for p in spelled]
    return Vocabulary(tokens, lambda text: np.array(pieces.encode(text[1:], num_threads=1), np.int64))


class Csr(NamedTuple):
    """A 0/1 matrix: row i has ones in the columns ``columns[starts[i]:ends[i]]``."""
    starts: np.ndarray
    ends: np.ndarray
    columns: np.ndarray


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of all that is not 0 in ``left`` times ``right``.

    Each row of ``left`` adds up the rows of ``right`` that it names; equal
    columns must follow each other there, as they do for tokens in order.
    """
    width = right.ends[left.columns] - right.starts[left.columns]
    first = np.cumsum(width) - width
    columns = right.columns[np.arange(int(width.sum())) + np.repeat(right.starts[left.columns] - first, width)]
    rows = np.repeat(np.repeat(np.arange(len(left.starts)), left.ends - left.starts), width)
    new = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])])[:len(rows)])
    return rows[new], columns[new], np.diff(new, append=len(rows))


class Alignment:
    """Two ways to cut the same bytes, given by the lengths of their tokens."""

    def __init__(self, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a_ends, self.b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        self.size = int(self.a_ends[-1]) if len(self.a_ends) else 0
        ends = np.zeros(self.size + 1, bool)
        ends[self.a_ends] = True
        self.cuts = self.b_ends[ends[self.b_ends]]
        #: For each group, the number of its last token + 1.
        self.a_last = np.searchsorted(self.a_ends, self.cuts) + 1
        self.b_last = np.searchsorted(self.b_ends, self.cuts) + 1

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links between tokens that share bytes: the two tokens and how many bytes."""
        place = np.arange(self.size)
        tokens_a = Csr(np.concatenate([[0], self.a_ends[:-1]])[:len(self.a_ends)], self.a_ends, place)
        owner = np.repeat(np.arange(len(self.b_ends)), np.diff(self.b_ends, prepend=0))
        return product(tokens_a, Csr(place, place + 1, owner))

    def group_links(self) -> Csr:
        """For each A token, the B tokens of its group.

        A token is in one group, so its row of the product is that group's row
        of B tokens; rows share their columns and need no room of their own.
        """
        group = np.searchsorted(self.a_last, np.arange(len(self.a_ends)), side="right")
        starts = np.concatenate([[0], self.b_last[:-1]])[:len(self.b_last)]
        return Csr(starts[group], self.b_last[group], np.arange(len(self.b_ends)))

    def spelled(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, ``a1,a2|b1;a3|b2;``, and where the text of each group ends."""
        a_sizes, b_sizes = np.diff(self.a_last, prepend=0), np.diff(self.b_last, prepend=0)
        ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(self.b_last - b_sizes, a_sizes)] = a
        ids[np.arange(len(b)) + np.repeat(self.a_last, b_sizes)] = b
        marks[self.a_last + self.b_last - b_sizes - 1] = ord("|")
        marks[self.a_last + self.b_last - 1] = ord(";")
        digits = len(str(int(ids.max(initial=0))))
        powers = 10 ** np.arange(digits - 1, -1, -1)
        letters = np.concatenate([ids[:, None] // powers % 10 + ord("0"), marks[:, None]], axis=1).astype(np.uint8)
        shown = np.concatenate([ids[:, None] >= np.where(powers > 1, powers, 0), np.ones((len(ids), 1), bool)], axis=1)
        ends = np.cumsum(shown.sum(axis=1))
        return letters[shown], ends[self.a_last + self.b_last - 1]


def _encoded(text: str | None, vocabulary: Vocabulary) -> np.ndarray | None:
    """The tokens of a text after a space, if they spell it."""
    if not text:
        return None
    ids = vocabulary.encode(" " + text)
    same = b"".join(map(vocabulary.tokens.__getitem__, ids.tolist())) == (" " + text).encode()
    return ids.astype(np.int64) if same else None


def _sparse(rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int) -> list[bytes]:
    """For each row, its distinct columns and how often each occurs, as 32-bit numbers."""
    keys, times = np.unique(rows * n_columns + columns, return_counts=True)
    row, column = np.divmod(keys, max(n_columns, 1))
    both = np.stack([column, times], axis=1).astype("<u4")
    ends = np.searchsorted(row, np.arange(n_rows + 1))
    return [both[s:e].tobytes() for s, e in zip(ends[:-1], ends[1:], strict=True)]


def align_batch(texts: list[str | None], a: Vocabulary, b: Vocabulary) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Align texts: their counts, groups hash and links; all pairs of linked ids; how often each is linked."""
    coded = [(_encoded(t, a), _encoded(t, b)) for t in texts]
    good = [i for i, (x, y) in enumerate(coded) if x is not None and y is not None]
    rows: list[tuple] = [(0, 0, 0, 0, "", b"")] * len(texts)
    if not good:
        return rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids = [np.concatenate([coded[i][side] for i in good]) for side in (0, 1)]
    lengths = [np.fromiter(map(len, v.tokens), np.int64, len(v.tokens))[x] for v, x in zip((a, b), ids, strict=True)]
    both = Alignment(*lengths)
    one, other, _ = both.overlaps()
    counts = np.array([[len(x) for x in coded[i]] for i in good])
    a_stop = np.cumsum(counts[:, 0])
    text_of = np.searchsorted(a_stop, one, side="right")
    group_stop = np.searchsorted(both.a_last, a_stop) + 1
    pairs, link = np.unique(ids[0][one] * len(b.tokens) + ids[1][other], return_inverse=True)
    spelled, ends = both.spelled(*ids)
    stops = ends[group_stop - 1]
    links = _sparse(text_of, link, len(good), len(pairs))
    n_links = np.bincount(text_of, minlength=len(good))
    groups = np.diff(group_stop, prepend=0)
    for k, i in enumerate(good):
        groups_text = spelled[stops[k - 1] if k else 0:stops[k] - 1]
        rows[i] = (*counts[k].tolist(), int(groups[k]), int(n_links[k]), hashlib.sha256(groups_text.tobytes()).hexdigest(), links[k])
    return rows, pairs, np.bincount(link, minlength=len(pairs))


def align_documents(documents: DataFrame, file_a: str, file_b: str, batch_bytes: int = BATCH_BYTES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two vocabulary files over all documents.

    Returns a row per document: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` between overlapping tokens, ``groups_sha256`` (of the groups as
    ``a1,a2|b1;a3|b2,b3``), ``count_sum`` (how often the linked ids are linked in all
    documents, summed over its links) and ``n_best`` (its links that are the
    most frequent of their B id).  Null and empty texts, and those that a
    vocabulary cannot spell, have no tokens.  Repeated rows stay apart.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    rows_schema = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
                   "pairs array<long>, times array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = load_vocabulary(file_a), load_vocabulary(file_b)
        batch_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes = np.cumsum([len(t.as_py() or "") for t in batch.column(1)])
            cuts = np.flatnonzero(np.diff((sizes - 1) // batch_bytes, prepend=-2, append=1 << 62)) if len(sizes) else [0]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                mine = batch.slice(first, last - first)
                rows, pairs, times = align_batch(mine.column(1).to_pylist(), a, b)
                # The pairs of a batch stand in its first row.
                rest = [None] * (len(rows) - 1)
                columns = [pa.array(c, t) for c, t in zip(
                    [*zip(*rows, strict=True), [pairs, *rest], [times, *rest]],
                    [pa.int64()] * 4 + [pa.string(), pa.binary()] + [pa.list_(pa.int64())] * 2, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch_id] * len(rows)), mine.column(0), *columns],
                    names=["batch", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs", "times"])
                batch_id += 1

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        at = totals.column("at").to_numpy()
        total, best = np.zeros((2, len(at)), np.int64)
        total[at], best[at] = totals.column("total").to_numpy(), totals.column("best").to_numpy()
        sums = []
        for links in texts.column("links"):
            pair, times = np.frombuffer(links.as_py(), "<u4").reshape(-1, 2).T
            sums.append((int(best[pair] @ times), int(total[pair] @ times)))
        n_best, count_sum = (pa.array(c, pa.int64()) for c in (zip(*sums, strict=True) if sums else ([], [])))
        return (texts.drop_columns(["batch", "links"]).append_column("n_best", n_best)
                .append_column("count_sum", count_sum))

    aligned = materialize(documents.select(id_col, text_col).mapInArrow(
        align, f"batch long, id {kind}, {rows_schema}"), "token-links")
    n_b = len(load_vocabulary(file_b).tokens)
    linked = (aligned.where("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "p"))
              .select("batch", "at", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times")))
    totals = linked.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % n_b))
    totals = totals.withColumn("best", (F.col("total") == most).cast("long"))
    found = linked.join(totals, "pair").select(F.col("batch").alias("_batch"), "at", "total", "best")
    texts = aligned.drop("pairs", "times")
    out = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return (texts.groupBy("batch").cogroup(found.groupBy("_batch")).applyInArrow(add_up, out)
            .withColumnRenamed("id", id_col))
