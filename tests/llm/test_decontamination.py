"""Benchmark passages in documents against a plain search.  All texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq

from kiln.llm import decontamination, queries
from kiln.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items, window):
    """(id, words, covered words, items found) per document, by looking up every run of words."""
    sought = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - window + 1, 1) if w else 0):
            sought.setdefault(tuple(w[i:i + window]), set()).add("" if item is None else str(item))
    sizes = sorted({len(s) for s in sought})
    for doc, text in documents:
        w, hit, met = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in sought:
                    hit.update(range(i, i + size))
                    met |= sought[tuple(w[i:i + size])]
        yield doc, len(w), len(hit), sorted(met)


def test_index_finds_all_places():
    rng = np.random.default_rng(1)
    for _ in range(10):
        documents = [rng.integers(0, 5, size=rng.integers(0, 40)) for _ in range(8)]
        documents += documents[:3]
        index = PhraseIndex(documents, 5)
        phrases = [rng.integers(0, 5, size=rng.integers(1, 5)) for _ in range(20)]
        lengths = np.array([len(p) for p in phrases])
        low, high = index.find(np.array([[-1] * (4 - len(p)) + list(p) for p in phrases]), lengths)
        for p, a, b in zip(phrases, low, high):
            found = zip(*(x.tolist() for x in index.locate(np.arange(a, b))))
            assert sorted(found) == [(d, o) for d, x in enumerate(documents) for o in range(len(x) - len(p) + 1)
                                     if (x[o:o + len(p)] == p).all()]


def test_passages_match_plain_search(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["Kiln", "río", "ash", "7", "clay", "日本"]) for _ in range(n))
    items = [(i, prose(rng.randrange(6, 14))) for i in range(6)] + [(6, "ash ash"), (7, None), (None, "Glaze!"), (8, "--"), (6, "ash ash")]
    documents = [(i, prose(rng.randrange(60)) + (items[i % 6][1] if i % 3 else "")) for i in range(60)]
    documents += [(60, None), (61, ""), (62, prose(3000)), (62, "glaze-glaze"), (None, "ASH, ash."), (63, "?!")]
    schema = "doc_id long, text string, row string, pieces int"
    table = spark.createDataFrame([(*d, "x", 1) for d in documents], schema).repartition(3)
    wanted = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, id string")
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    for shard_words, block in ((1 << 20, 1000), (40, 3)):
        indexes = decontamination.index_documents(table, window=8, shard_words=shard_words)
        path = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + f"/indexes-{shard_words}"
        indexes.write.mode("overwrite").parquet(path)
        found = decontamination.shared_passages(spark.read.parquet(path), wanted, 8, block)
        got = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in found.collect()]
        assert sorted(got, key=order) == sorted(expected(documents, items, 8), key=order)
    assert decontamination.shared_passages(spark.read.parquet(path), wanted.limit(0)).where("size(spans) > 0").count() == 0


def test_query_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = lambda name, *columns: [tuple(r[c] for c in columns) for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]
    plain = [(d, n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
             for d, n, h, i in expected(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"), 10)]
    assert sorted(tuple(r) for r in queries.benchmark_passages(spark, folder).collect()) == sorted(plain)
