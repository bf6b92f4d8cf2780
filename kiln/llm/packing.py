"""Pack documents into token sequences next to lexically similar ones.

Documents are tokenized once and dealt into shards by a min-hash of their rare
terms, so that similar ones meet in a shard wherever they stood in the input.
Each shard is indexed by BM25.  The longest unused document starts a sequence,
the best-scoring unused neighbours fill it, and the first that is too long is
cut to close it; its rest stays in the index.  A shard has a fixed number of
tokens, so memory is bounded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.runtime import materialize

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
SHARD_TOKENS = 1 << 21
#: White space that would take the splitting pattern beyond its stack.
_LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}+")
_K1, _B = 1.2, 0.75
_MIN_HASHES = 3
_SCHEMA = ("sequence_id long, offset long, start long, length long, doc_tokens long, ids binary")


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file of ``base64 rank`` lines."""
    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL)


def _token_array(tokenizer: tiktoken.Encoding, text: str | None) -> np.ndarray:
    text = text or ""
    out, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        ends = space.end() == len(text) or text.startswith(tuple(SPECIAL), space.end())
        until = space.end() if ends else space.end() - 1
        out.append(tokenizer.encode_to_numpy(text[at:space.start()], allowed_special="all"))
        out.append(np.array(tokenizer._encode_single_piece(text[space.start():until]), dtype=np.uint32))
        at = until
    out.append(tokenizer.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(out)


def token_ids(tokenizer: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a text of any length; null has none.

    The vocabulary makes one piece of white space but for its last character,
    which belongs to what follows.  Very long white space is cut out as such.
    """
    return _token_array(tokenizer, text).tolist()


class _MinHash:
    """Weighted min-hashes of token ids; similar documents tend to have the same.

    A vocabulary numbers its terms from the most common on, so a term's weight
    grows with its id, and with its count in the document.
    """

    def __init__(self, n_terms: int, seed: int = 0):
        weight = np.arange(1, n_terms + 1, dtype=np.float64) ** 2
        self.draws = np.random.default_rng(seed).exponential(size=(_MIN_HASHES, n_terms)) / weight

    def __call__(self, ids: np.ndarray) -> bytes:
        terms, counts = np.unique(ids, return_counts=True)
        return terms[np.argmin(self.draws[:, terms] / counts, axis=1)].astype(">u4").tobytes()


class _Index:
    """BM25 postings over the token ids of a shard's items."""

    def __init__(self, items: list[np.ndarray]):
        lengths = np.array([len(x) for x in items])
        owner = np.repeat(np.arange(len(items)), lengths)
        keys, counts = np.unique(np.concatenate(items).astype(np.int64) * len(items) + owner,
                                 return_counts=True)
        term, self.item = np.divmod(keys, len(items))
        self.starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]])
        self.ends = np.r_[self.starts[1:], len(term)]
        found_in = self.ends - self.starts
        idf = np.log1p((len(items) - found_in + 0.5) / (found_in + 0.5))
        norm = _K1 * (1 - _B + _B * lengths / lengths.mean())
        which = np.repeat(np.arange(len(self.starts)), found_in)
        self.weight = idf[which] * counts * (_K1 + 1) / (counts + norm[self.item])
        by_item = np.lexsort((-self.weight, self.item))
        self.terms = which[by_item]
        self.first = np.searchsorted(self.item[by_item], np.arange(len(items) + 1))
        self.shared = found_in > 1

    def scores(self, item: int, query_terms: int, left: np.ndarray, window: int) -> np.ndarray:
        """Scores of all items for the terms that ``item`` shares with others.

        The heaviest ``query_terms`` count first; as many more are added until the items that
        score fill the window with what is ``left`` of them, or all terms are used.
        """
        terms = self.terms[self.first[item]:self.first[item + 1]]
        terms = terms[self.shared[terms]]
        out = np.zeros(len(self.first) - 1)
        enough = min(window, int(left.sum()))
        for k in range(0, len(terms), query_terms):
            for t in terms[k:k + query_terms]:
                at = slice(self.starts[t], self.ends[t])
                out[self.item[at]] += self.weight[at]
            if left[out > 0].sum() >= enough:
                break
        return out


def pack_shard(documents: list[np.ndarray], window: int,
               query_terms: int = 24) -> Iterator[list[tuple[int, int, int]]]:
    """Yield sequences as lists of (document, start, length); all are full but
    the last.  Whole windows of a long document are sequences of their own."""
    items, at = [], []
    for d, ids in enumerate(documents):
        whole = len(ids) // window * window
        for start in range(0, whole, window):
            yield [(d, start, window)]
        if whole < len(ids):
            items.append(ids[whole:])
            at.append((d, whole))
    if not items:
        return
    index = _Index(items)
    left = np.array([len(x) for x in items])
    unused = len(items)
    by_length = iter(np.argsort(-left, kind="stable"))
    while unused:
        seed = next(i for i in by_length if left[i])
        room, sequence = window, []
        scores = index.scores(seed, query_terms, left, window)
        scores[seed] = np.inf
        near = np.flatnonzero(left)
        near = near[np.argsort(-scores[near], kind="stable")]
        fits = int(np.searchsorted(np.cumsum(left[near]), window, side="right"))
        for i in near[:fits + 1]:
            take = min(room, int(left[i]))
            if take:
                document, start = at[i]
                sequence.append((document, start + len(items[i]) - int(left[i]), take))
                left[i] -= take
                room -= take
                unused -= not left[i]
        if left[seed]:
            raise AssertionError("a seed always fits its own sequence")
        yield sequence


def _stored(n_terms: int) -> str:
    """The smallest number type for the ids of a vocabulary."""
    return "<u2" if n_terms <= 1 << 16 else "<u4"


def pack_documents(documents: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1,
                   shard_tokens: int = SHARD_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text",
                   part: Column | None = None) -> DataFrame:
    """Tokenize all documents and cut them into pieces of sequences.

    Returns a row per piece: the document's id, ``sequence_id``, ``offset``
    (the piece's place in the sequence), ``start`` (its place in the
    document), ``length``, ``doc_tokens`` and ``ids`` (its token ids as
    little-endian 32-bit numbers).  Every document ends with ``end_id``, so a
    null or empty text still has one token.  Rows are packed one by one, so
    repeated rows or ids stay apart.  Only documents with the same number ``part``
    share sequences, and lower parts have lower sequence ids.  ``rank_file`` must be readable by that path on the
    driver and all executors.
    """
    stored = _stored(max(load_tokenizer(rank_file).n_vocab, end_id + 1))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        min_hash = _MinHash(max(tokenizer.n_vocab, end_id + 1))
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            ids = [np.append(_token_array(tokenizer, text.as_py()), np.uint32(end_id)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([min_hash(x) for x in ids], type=pa.binary()),
                 pa.array(rng.integers(1 << 62, size=len(ids))),
                 pa.array([x.astype(stored).tobytes() for x in ids], type=pa.binary())],
                names=[id_col, "_part", "_near", "_turn", "_ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Task attempts of one partition give the same ids; partitions never share one.
        sequence_id = TaskContext.get().partitionId() << 40

        def shards() -> Iterator[tuple[list, list[np.ndarray]]]:
            names, ids, size, last = [], [], 0, None
            for batch in batches:
                for name, tokens, here in zip(*batch.columns, strict=True):
                    if ids and here != last:
                        yield names, ids
                        names, ids, size = [], [], 0
                    last = here
                    names.append(name)
                    ids.append(np.frombuffer(tokens.as_py(), dtype=stored).astype("<u4"))
                    size += len(ids[-1])
                    if size >= shard_tokens:
                        yield names, ids
                        names, ids, size = [], [], 0
            if ids:
                yield names, ids

        for names, ids in shards():
            rows: list[tuple] = []
            owners: list[int] = []
            for sequence in pack_shard(ids, window):
                offset = 0
                for d, start, length in sequence:
                    owners.append(d)
                    rows.append((sequence_id, offset, start, length, len(ids[d]),
                                 ids[d][start:start + length].tobytes()))
                    offset += length
                sequence_id += 1
            columns = [pa.array(c, type=t) for c, t in
                       zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()], strict=True)]
            name_type = names[0].type
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[d].as_py() for d in owners], type=name_type), *columns],
                names=[id_col, "sequence_id", "offset", "start", "length", "doc_tokens", "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    tokens = materialize(documents.select(
        id_col, text_col, (F.lit(0) if part is None else part).cast("int").alias("_part")).mapInArrow(
        tokenize, f"`{id_col}` {kind}, _part int, _near binary, _turn long, _ids binary"), "tokens")
    # The random turn lets many equal documents spread over several tasks.
    order = ["_part", "_near", "_turn"]
    return (tokens.repartitionByRange(*order).sortWithinPartitions(*order).select(id_col, "_ids", "_part")
            .mapInArrow(pack, f"`{id_col}` {kind}, {_SCHEMA}"))
