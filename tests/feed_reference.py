"""A plain-Python statement of the feed report rules, used to check the
Spark jobs on small tables."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import duckdb

NAME = re.compile(r"([^-/]+)-analytics-([^-]+)-([^-]+)-mom-([^-]+)-(\d{8})-(\d{8})\.csv")
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INTEGER = re.compile(r"[+-]?\d+")


def load(folder: str):
    con = duckdb.connect()
    q = lambda s: con.execute(s).fetchall()
    settings = dict(q(f"SELECT name, value FROM '{folder}/job_settings.parquet'"))
    listing = q(f"SELECT path, size_bytes, modified_ts FROM '{folder}/feed_files.parquet'")
    lines = defaultdict(dict)
    for path, no, line in q(f"SELECT path, line_no, line FROM '{folder}/feed_lines.parquet'"):
        lines[path][no] = line
    ledger = {r[0] for r in q(f"SELECT path FROM '{folder}/processed_files.parquet'")}
    return settings, listing, lines, ledger


def manifest(settings, listing):
    prefix = settings["staging_prefix"]
    out = {}
    for path, size, ts in listing:
        name = path[len(prefix):] if path.startswith(prefix) else path
        m = NAME.fullmatch(name)
        if not m or not ("counts" in name or "key_value" in name) or m.group(1) == "default":
            continue
        out[path] = dict(zip(["advertiser", "audience", "report", "format", "start_date", "end_date"],
                             m.groups()), file_name=name, modified_ts=ts)
    return out


def rows_of(lines_of_file: dict[int, str]) -> list[list[str]]:
    rows = []
    for i, no in enumerate(sorted(lines_of_file)):
        line = lines_of_file[no]
        if line.endswith("\r"):
            line = line[:-1]
        if i == 0 and line.startswith("﻿"):
            line = line[1:]
        if line:
            rows.append(next(csv.reader([line])))
    return rows


def status(fmt, rows):
    if not rows:
        return "empty"
    if len(rows) == 1:
        return "header_only"
    if fmt == "key_value" and (len(rows[0]) != 2 or max(len(r) for r in rows[1:]) > 2):
        return "bad_width"
    if fmt == "key_value":
        return "key_value"
    if fmt == "counts":
        return "counts"
    return "unknown_format"


def names(header):
    seen = defaultdict(int)
    out = []
    for h in header:
        out.append(h if seen[h] == 0 else f"{h}.{seen[h]}")
        seen[h] += 1
    return out


def number(text):
    t = text.strip()
    return float(t) if DECIMAL.fullmatch(t) else None


def kv_entries(rows, min_value):
    data = []
    for r in rows[1:]:
        key = r[0]
        value = number(r[1]) if len(r) > 1 else None
        if key in MISSING or value is None or not value > 0:
            continue
        data.append((key, value))
    data.sort(key=lambda kv: (-kv[1], kv[0]))
    over = sum(1 for _, v in data if v > 100)
    ranked = [(k, v, i + 1) for i, (k, v) in enumerate(data)]
    kept = [x for x in ranked if x[1] >= min_value] if over > 1000 else ranked[:1000]
    out = {}
    for k, v, p in kept:
        if k in out:
            out[k] = (min(out[k][0], v), min(out[k][1], p))
        else:
            out[k] = (v, p)
    return out


def leaf(text):
    if text is None or text in MISSING:
        return None
    t = text.strip()
    if INTEGER.fullmatch(t):
        return int(t)
    if DECIMAL.fullmatch(t):
        return float(t)
    return text


def report_content(fmt, rows, min_value):
    st = status(fmt, rows)
    if st == "header_only":
        return {n: "" for n in names(rows[0])}
    if st == "key_value":
        return {k: v for k, (v, _) in kv_entries(rows, min_value).items()}
    if st == "counts":
        first = rows[1]
        return {n: leaf(first[i] if i < len(first) else None) for i, n in enumerate(names(rows[0]))}
    return {}


def documents(files: dict, lines, min_value, group=lambda f: (f["advertiser"], f["end_date"])):
    groups = defaultdict(list)
    for path, f in files.items():
        groups[group(f)].append((path, f))
    docs = {}
    for key, members in groups.items():
        members.sort(key=lambda pf: pf[1]["file_name"])
        last = members[-1][1]
        data = {}
        winners = {}
        for path, f in members:
            winners[(f["audience"], f["report"])] = (path, f)
        for (aud, rep), (path, f) in winners.items():
            data.setdefault(aud, {})[rep] = report_content(f["format"], rows_of(lines.get(path, {})),
                                                           min_value)
        docs[key] = {"advertiser": last["advertiser"], "period": "mom", "start_date": last["start_date"],
                     "end_date": last["end_date"], "data": data}
    return docs
