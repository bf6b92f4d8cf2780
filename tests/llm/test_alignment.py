"""Token alignment against a plain version.  All texts are made up for these tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from kiln.llm import alignment
from kiln.llm.alignment import Alignment, Csr

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_product_equals_that_of_full_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, 30), rng.integers(0, 12), replace=False)), 30]) for _ in "ab"]
        both = Alignment(*cuts)
        full = [np.repeat(np.eye(len(c), dtype=int), c, axis=1) for c in cuts]
        dense = np.zeros((len(cuts[0]), len(cuts[1])), int)
        row, column, value = both.overlaps()
        dense[row, column] = value
        assert (dense == full[0] @ full[1].T).all()
        shared = both.group_links()
        groups = [np.searchsorted(both.cuts, np.cumsum(c)) for c in cuts]
        for i, (start, end) in enumerate(zip(shared.starts, shared.ends)):
            assert shared.columns[start:end].tolist() == np.flatnonzero(groups[1] == groups[0][i]).tolist()
    row, column, value = alignment.product(Csr(np.array([0, 2]), np.array([2, 2]), np.array([1, 0])),
                                           Csr(np.array([0, 1]), np.array([1, 3]), np.array([2, 0, 2])))
    assert list(zip(row, column, value)) == [(0, 0, 1), (0, 2, 2)]


def plain(texts):
    """All columns but the id, with the published tokenizer file and token by token."""
    bpe = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokens = [alignment.load_vocabulary(f).tokens for f in FILES]
    rows, counts = [], Counter()
    for text in texts:
        ids = [bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
        if any(b"".join(t[i] for i in x) != (" " + (text or "")).encode() for t, x in zip(tokens, ids)):
            ids = [[], []]
        ends = [np.cumsum([len(t[i]) for i in x]).tolist() for t, x in zip(tokens, ids)]
        links = [(i, j) for i, e, s in zip(ids[0], ends[0], [0, *ends[0]]) for j, f, r in zip(ids[1], ends[1], [0, *ends[1]])
                 if s < f and r < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[",".join(str(i) for i, e in zip(x, end) if s < e <= c) for x, end in zip(ids, ends)]
                  for s, c in zip([0, *cuts], cuts)]
        counts.update(links)
        rows.append((ids, links, groups))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(len(ids[0]), len(ids[1]), len(groups), len(links),
             hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "",
             sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for ids, links, groups in rows]


def test_documents_match_plain_version(spark):
    rng = random.Random(4)
    words = ["kiln", "Glaze", "río", "日本語", "🙂", "\n\n", "  ", "<|endoftext|>", "<s>", "0x41", "aaaaaaa", "don't", "\t"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a", "▁odd", "a" * 3000, " " * 2000 + "x", texts[0], texts[0]]
    schema = "doc_id long, text string, id string, batch int"
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], schema).repartition(3)
    expected = plain(texts)
    assert expected[64][0] == 0 and expected[0][0] > 0
    for size in (alignment.BATCH_BYTES, 300):
        found = sorted(tuple(r) for r in alignment.align_documents(table, *FILES, batch_bytes=size).collect())
        assert [r[1:] for r in found] == expected
    assert alignment.align_documents(table.limit(0), *FILES).count() == 0


def test_repeated_and_missing_ids_stay_apart(spark):
    rows = spark.createDataFrame([(1, "same"), (1, "same"), (None, "other"), (None, None)], "doc_id long, text string")
    found = alignment.align_documents(rows, *FILES).collect()
    assert sorted((r["doc_id"] is None, r["n_a"] > 0) for r in found) == [(False, True)] * 2 + [(True, False), (True, True)]
