"""Unpruned traffic and number histories against plain versions over results that have tests of their own."""

from collections import defaultdict
from statistics import median

import pytest

from kiln.plans import feeds, traffic
from tests.conftest import data_root


def raw_entries(spark, folder):
    winners = {r["path"]: r for r in feeds.latest_feed_files(spark, folder).collect()}
    values = {}
    for r in feeds.key_value_ranks(spark, folder).collect():
        if r["path"] in winners:
            key = r["path"], r["key"]
            values[key] = min(r["value"], values.get(key, r["value"]))
    return [(winners[p], key, value) for (p, key), value in values.items()]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_yearly_entries_and_sections(spark, name):
    folder = f"{data_root()}/{name}"
    years, sections = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for w, key, value in raw_entries(spark, folder):
        years[w["advertiser"], w["end_date"][:4], w["audience"], w["report"]][key].append(value)
        if w["report"] == "pages":
            page = key.strip().split("?")[0].split("#")[0]
            section = page.split("/")[1] if page.startswith("/") else ""
            sections[w["advertiser"], w["end_date"], w["audience"]][section][page] += value
    found = defaultdict(list)
    for r in sorted(traffic.yearly_top_entries(spark, folder).collect()):
        found[tuple(r[:4])].append(tuple(r[4:]))
    assert found.keys() == years.keys()
    for group, entries in years.items():
        whole = sum(map(sum, entries.values()))
        top = sorted(((-sum(v), k.encode(), k, len(v)) for k, v in entries.items()))[:1000]
        assert [(i, k, t, n) for i, k, t, n, _ in found[group]] == [(i, k, -t, n) for i, (t, _, k, n) in enumerate(top, 1)]
        assert found[group][0][4] == pytest.approx(-top[0][0] / whole)
    expected = {(*g, s): (len(pages), sum(pages.values())) for g, named in sections.items() for s, pages in named.items()}
    rows = traffic.site_section_traffic(spark, folder).collect()
    assert {tuple(r[:4]): tuple(r[4:6]) for r in rows} == expected
    shares = defaultdict(float)
    for r in rows:
        shares[tuple(r[:3])] += r["share"]
    assert all(s == pytest.approx(1) for s in shares.values())


def test_unusual_numbers(spark):
    """Made-up report entries: months may be missing, and a constant history has no spread."""
    values = {"page": [3, 5, 4, None, 20, 6], "flat": [2, 2, 2, 9], "short": [1, 2, 3]}
    rows = [("a", "all", "pages", f"2024{m:02}28", entry, str(v)) for entry, vs in values.items()
            for m, v in enumerate(vs, 1) if v is not None]
    rows += [("a", "all", "pages", "20240228", "text", '"7"'), ("a", "all", "pages", "20240201", "page", "99")]
    entries = spark.createDataFrame(rows, "advertiser string, audience string, report string, end_date string, entry string, value_json string")
    found = {(r["entry"], r["month"]): tuple(r[5:]) for r in traffic.unusual_numbers(entries).collect()}
    expected = {}
    for entry, vs in values.items():
        known = [(m, v) for m, v in enumerate(vs, 1) if v is not None]
        for i, (m, v) in enumerate(known):
            if i >= 3:
                before = [x for _, x in known[:i]]
                middle = median(before)
                spread = median(abs(x - middle) for x in before)
                expected[entry, f"2024{m:02}"] = (v, i, middle, spread, (v - middle) / spread if spread else None)
    assert found == expected and len(found) == 3
