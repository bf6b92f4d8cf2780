"""Corpus operators against plain-Python versions, on small rows built here.

All texts are made up for these tests.
"""

import hashlib
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import (licenses, line_dedup, mixing, packing, queries, repeated_spans, sharding,
                      simhash, toxicity)

WORDS = ["sun", "Moon", "tide", "río", "stone", "Kiln", "clay", "ash", "fire", "glaze", "wheel", "日本"]
SCHEMA = "doc_id long, text string, doc string, source string, shard string, _bucket int"


def corpus(seed: int = 1, n: int = 60) -> list[tuple[int, str | None]]:
    """Prose with shared passages, copies, odd texts and one very long text."""
    rng = random.Random(seed)
    prose = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(k))
    passage, line = prose(25), "  Shared Line of text\t"
    rows: list[tuple[int, str | None]] = []
    for i in range(n):
        text = prose(rng.randrange(1, 80))
        if i % 4 == 0:
            text += passage[rng.randrange(20):] + prose(5)
        if i % 3 == 0:
            text += "\n" + (line if i % 2 else line.lower().strip()) + "\n" + prose(3)
        rows.append((i, text))
    rows += [(n, rows[3][1]), (n + 1, rows[3][1]), (n + 2, None), (n + 3, ""), (n + 4, " \n\t"),
             (n + 5, "a" * 500), (n + 6, "b" + "a" * 300), (n + 7, prose(20_000)), (n + 8, "é" * 60)]
    return rows


def frame(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in rows], SCHEMA).repartition(5)


def test_repeated_spans_match_brute_force(spark):
    rows, length = corpus(), 50
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            first.setdefault(data[p:p + length], i)
    expected = {}
    for i, text in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < i:
                covered[p:p + length] = b"\1" * length
        expected[i] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    for part_bytes in (repeated_spans.PART_BYTES, 20_000):
        out = repeated_spans.remove_repeated_spans(frame(spark, rows), length, part_bytes).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in out} == expected
        for r in out:
            size = len((dict(rows)[r["doc_id"]] or "").encode())
            assert size == len(r["kept"]) + sum(s["end"] - s["start"] for s in r["removed"])


def test_repeated_spans_ids(spark):
    text = "0123456789" * 8
    out = repeated_spans.remove_repeated_spans(frame(spark, [(None, text), (5, text), (5, text)])).collect()
    assert sorted((r["doc_id"] is None, len(r["kept"])) for r in out) == [(False, 80), (False, 80), (True, 0)]


def test_frequent_lines_match_brute_force(spark):
    rows = corpus()
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(lower)
    found = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")} if k)
    for least in (2, 10, 25):
        documents = frame(spark, rows)
        bitmaps = line_dedup.frequent_line_bitmaps(documents, least)
        out = line_dedup.drop_lines(documents, bitmaps)
        assert out.columns == [*documents.columns, "_dropped"]
        expected = {i: [x for x in (t or "").split("\n") if not key(x) or found[key(x)] < least]
                    for i, t in rows}
        assert {r["doc_id"]: (r["text"] or "").split("\n") if r["_dropped"] < len((dict(rows)[r["doc_id"]] or "").split("\n"))
                else [] for r in out.collect()} == expected


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice(WORDS) for _ in range(200)) for _ in range(8)]
    rows = corpus()
    for i in range(100, 200):  # many near copies of few texts
        words = base[i % 8].split()
        words[rng.randrange(200)] = "other"
        rows.append((i, " ".join(words)))
    prints = {i: simhash.fingerprint(t, 4) & (2 ** 64 - 1) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            if low < group[i]:
                group[i], changed = low, True
    out = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == group
    assert {r["doc_id"]: r["fingerprint"] & (2 ** 64 - 1) for r in out} == prints


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "One two THREE four  five\tsix"
    words = text.lower().split()
    shingles = [(" ".join(words[i:i + 4]),) for i in range(3)]
    hashes = [r[0] & (2 ** 64 - 1) for r in
              spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text, 4) & (2 ** 64 - 1) == bits


def test_spanning_links_connect_large_runs():
    prints = np.array([i for i in range(1 << 10)], dtype=np.uint64)
    links = simhash._spanning_links(prints, 1)
    assert len(links) == len(prints) - 1


@pytest.mark.parametrize("rows", [corpus(), [], [(1, "one")]])
def test_shards_are_even_and_gapless(spark, rows):
    out = sharding.shuffle_into_shards(frame(spark, rows), 7).toPandas()
    assert sorted(out.doc_id) == sorted(i for i, _ in rows)
    sizes = [len(out[out["shard"] == s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    for _, part in out.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_communication_matrix_is_exact_and_fair():
    total = np.zeros((3, 4))
    for seed in range(400):
        matrix = sharding.communication_matrix([10, 50, 41], 4, seed)
        assert matrix.sum(axis=1).tolist() == [10, 50, 41]
        assert sorted(matrix.sum(axis=0).tolist()) == [25, 25, 25, 26]
        total += matrix
    assert np.abs(total / 400 - np.outer([10, 50, 41], [26, 25, 25, 25]) / 101).max() < 0.5
    large = sharding.hypergeometric(np.random.default_rng(0), 10 ** 12, 3 * 10 ** 12, 10 ** 6)
    assert abs(large - 250_000) < 3000


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    docs = [(i, rng.choice(["a", "a", "a", "b", None, "tiny"] if i else ["a"]), rng.randrange(0, 300)) for i in range(300)]
    rows = spark.createDataFrame(docs, "doc long, source string, size long")
    targets = mixing.source_targets(rows, (5, 2, 1), 3)
    mix = mixing.mix_sources(rows, targets, block_words=64).toPandas()
    again = mixing.mix_sources(rows.repartition(3), targets, block_words=64).toPandas()
    key = ["slot", "doc", "pass", "first_word"]
    assert mix.sort_values(key).values.tolist() == again.sort_values(key).values.tolist()
    taken, sizes = defaultdict(int), {d: n for d, _, n in docs}
    for doc, n in mix.groupby("doc").n_words.sum().items():
        assert n <= 3 * sizes[doc]
    for source, n in mix.groupby("source", dropna=False).n_words.sum().items():
        taken[source if isinstance(source, str) else None] = n
    for r in targets.collect():
        assert abs(taken[r["source"]] - r["target"]) <= 1


def test_targets_share_what_small_sources_cannot_take():
    out = mixing.target_sizes({"a": 10, "b": 500, None: 490}, (5, 2, 1), 3)
    assert out["a"] == 30 and sum(out.values()) == pytest.approx(1000)
    assert out["b"] == pytest.approx(2 * out[None])
    assert mixing.target_sizes({}, (1,), 3) == {} and mixing.target_sizes({"a": 0}, (1,), 3) == {"a": 0}


def test_packing_is_a_round_trip(spark):
    rows = corpus() + [(500, "a <|endoftext|> b")]
    path = queries.tokenizer_file()
    tokenizer = packing.load_tokenizer(path)
    pieces = packing.pack_documents(frame(spark, rows), path, window=128, shard_tokens=5000).toPandas()
    for i, text in rows:
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", allowed_special="all"), 1]
        assert mine.start.tolist() == [0, *np.cumsum(mine.length)[:-1]]
        assert set(mine.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 128


def test_packing_finds_neighbours_all_over_the_input(spark):
    rng = random.Random(4)
    themes = [[f"{rng.choice(WORDS)}{rng.choice(WORDS)}{t}" for _ in range(12)] for t in range(20)]
    rows = [(i, " ".join(rng.choices(themes[i % 20], k=60))) for i in range(1200)]
    documents = frame(spark, rows).repartitionByRange(8, "doc_id")
    pieces = packing.pack_documents(documents, queries.tokenizer_file(), window=1024, shard_tokens=20_000).toPandas()
    near = pieces.assign(theme=pieces.doc_id % 20, half=pieces.doc_id // 600).groupby("sequence_id")
    assert near.theme.agg(lambda t: t.value_counts(normalize=True).iloc[0]).mean() > 0.8
    assert (near.half.nunique() == 2).mean() > 0.8


def test_packing_uses_further_terms_of_a_long_seed():
    seed = np.arange(100)
    close = [np.r_[np.arange(40), np.full(3, 1000 + i)] for i in range(2)]
    strangers = [np.arange(2000 + 50 * i, 2040 + 50 * i) for i in range(20)]
    late = np.r_[np.arange(60, 100), 5000]
    first = next(packing.pack_shard([seed, *close, *strangers, late], window=227))
    assert {d for d, _, _ in first} == {0, 1, 2, 23}


def test_tokens_equal_the_published_tokenizer():
    from tokenizers import Tokenizer

    published = Tokenizer.from_file(queries.tokenizer_file().replace(".tiktoken", ".json"))
    own = packing.load_tokenizer(queries.tokenizer_file())
    space = " " * 1_000_001
    odd = ["it's <|endoftext|>　x  \n\n y  1²½ 'll 👩‍🚀",
           f"a{space}b{space}", f"\n{space}<|endoftext|>{space}\n!"]
    for text in [t for _, t in corpus()] + odd:
        assert packing.token_ids(own, text) == \
            published.encode(text or "", add_special_tokens=False).ids


def test_license_notices_with_small_changes(spark):
    mit = licenses.NOTICES["MIT permission"]
    changed = mit.replace("free of charge", "without any charge").replace("copy", "duplicate")
    rows = [(1, "Intro é. " + changed + " End."), (2, "released UNDER the mit license!"), (3, None), (4, ""),
            (5, "a license for the software of this work under the public"), (6, mit + "\n" + mit)]
    out = licenses.license_notices(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in out) == [
        (1, "MIT permission"), (2, "MIT"), (6, "MIT permission"), (6, "MIT permission")]
    first = next(r for r in out if r["doc_id"] == 1)
    assert 0.8 <= first["coverage"] < 1 and len(first["spans"]) > 1
    assert rows[0][1][first["start"]:first["end"]].startswith("Permission")


def test_full_licenses_and_headers_are_told_apart(spark):
    names = [n for n in licenses.NOTICES if n.endswith((" text", " header", " grant")) or n.startswith("CC-")]
    rows = [(i, f"Made up for the test.\n{licenses.NOTICES[n]}\nint main") for i, n in enumerate(names)]
    out = licenses.license_notices(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in out) == list(enumerate(names))
    for r in out:
        text = rows[r["doc_id"]][1]
        assert r["coverage"] == 1 and r["end"] - r["start"] > 0.9 * (len(text) - 31)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(1200):  # made-up insults in a made-up language beside a known one
        text = [rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(30)]
        toxic = i % 8 == 0
        if toxic:
            text[rng.randrange(30)] = rng.choice(["grumlaf", "grumlos", "Idiot"])
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic) if i % 50 else None))
    docs += [(5000, None), (5001, "")]
    documents = frame(spark, docs)
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(toxicity.examples(documents, marked))
    out = documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held"),
                           toxicity.score(documents, model).alias("score")).collect()
    held = [r for r in out if r["held"] and r["doc_id"] < 5000]
    assert len(held) > 200
    right = sum((r["score"] >= 0.3) == (r["doc_id"] % 8 == 0) for r in held)
    assert right / len(held) > 0.97
    assert all(0 <= r["score"] < 0.3 for r in out if r["doc_id"] >= 5000)


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert line_dedup.drop_lines(none, line_dedup.frequent_line_bitmaps(none)).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert packing.pack_documents(none, queries.tokenizer_file()).count() == 0
    model = toxicity.train(none.select(F.col("doc_id").alias("id"), "text", F.lit(0).alias("toxic")))
    assert model.score("anything") < 0.3
    rows = none.select(F.col("doc_id").alias("doc"), "source", F.lit(1).cast("long").alias("size"))
    assert mixing.mix_sources(rows, mixing.source_targets(rows, (1,), 3)).count() == 0


def test_kept_digest_of_a_query(spark, tmp_folder):
    rows = [(i, f"same line\nown {i}") for i in range(12)]
    frame(spark, rows).write.parquet(f"{tmp_folder}/documents.parquet")
    out = {r["doc_id"]: r for r in queries.frequent_lines_removed(spark, tmp_folder).collect()}
    assert out[3]["kept_sha256"] == hashlib.sha256(b"own 3").hexdigest()
    assert (out[3]["n_lines"], out[3]["n_dropped"]) == (2, 1)
