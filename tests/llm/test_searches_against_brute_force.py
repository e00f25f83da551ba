"""URL rules, retrieval of test items and joins on frequent keys, against plain loops over all pairs.

All URLs, rules, items and texts in this file are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from langpulse.llm import decontamination, frequent_keys
from langpulse.llm.decontamination import build_index, find_leaks, retrieve
from langpulse.llm.url_rules import judge_urls


@pytest.mark.parametrize("range_rows", [1_000_000, 9])
def test_url_rules_match_brute_force(spark, range_rows):
    rng = random.Random(3)
    labels, paths = ["a", "b", "ab", "a-b", "é", "net"], ["", "/", "/x", "/x/", "/x/y", "/é"]
    host = lambda most: ".".join(rng.choice(labels) for _ in range(rng.randint(1, most)))
    rules = sorted({(host(3), rng.choice(paths)): rng.choice(("allow", "block")) for _ in range(40)}.items())
    rules = [(verdict, h, p) for (h, p), verdict in rules]
    pages = [(i, host(5), rng.choice(paths) + rng.choice(("", "z", "/y/z"))) for i in range(600)]
    pages = [(i, h, "/" + p.lstrip("/") if p else "") for i, h, p in pages] + [(i, "hot.net", "/x") for i in range(600, 900)]

    def brute_force(h: str, p: str) -> tuple[str | None, str]:
        fits = [(len(rh) + len(rp), len(rh), verdict == "block", rh + rp, verdict) for verdict, rh, rp in rules
                if (h == rh or h.endswith("." + rh)) and p.startswith(rp)]
        return max(fits)[3:] if fits else (None, "allow")

    urls = spark.createDataFrame([(i, f"http://{h}{p}?q#f") for i, h, p in pages], "page_id long, url string")
    judged = judge_urls(urls, spark.createDataFrame(rules, "verdict string, host string, path string"), ranges=4, range_rows=range_rows)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == {
        i: (h, p, *brute_force(h, p)) for i, h, p in pages}


def test_retrieval_finds_every_item_above_the_threshold():
    rng = np.random.default_rng(4)
    texts = [rng.zipf(1.4, rng.integers(5, 60)) % 300 for _ in range(400)]
    parts = pd.DataFrame({"item_id": range(400), "question": texts, "answer": [np.zeros(0, np.int64)] * 400})
    held_by = Counter(int(t) for text in texts for t in np.unique(text))
    index = build_index(parts, pd.DataFrame({"term": list(held_by), "count": list(held_by.values())}), len(texts))
    for _ in range(100):
        query = np.unique(index.terms(rng.zipf(1.4, 128) % 320))
        query = query[query >= 0]
        scores = np.zeros(len(texts))
        for term in query:
            own = slice(index.starts[term], index.ends[term])
            scores[index.parts[own]] += index.weights[own]
        clear = np.abs(scores - 0.5) > 1e-9
        found = retrieve(index, query, 0.5)
        assert {part for part, _ in found if clear[part]} == set(np.flatnonzero((scores >= 0.5) & clear))
        assert all(abs(score - scores[part]) < 1e-9 for part, score in found)


def test_items_in_several_shards_give_the_same_leaks(spark, monkeypatch):
    items = [(i, " ".join(f"w{i * 7 % 50 + j}" for j in range(15)), None) for i in range(30)]
    docs = spark.createDataFrame([(i, f"before {q} after") for i, q, _ in items[::2]], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    leaks = lambda: sorted((r.doc_id, r.item_id, round(r.bm25, 6)) for r in find_leaks(docs, items).collect())
    in_one = leaks()
    monkeypatch.setattr(decontamination, "SHARD_ITEMS", 11)
    assert leaks() == in_one and {(d, i) for d, i, _ in in_one} >= {(i, i) for i in range(0, 30, 2)}


def test_join_on_split_keys_equals_a_plain_join(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "FREQUENT", 2)
    rows = spark.createDataFrame([(i, None if i % 11 == 0 else 0 if i % 3 else i % 7) for i in range(500)], "id long, k long")
    index = rows.where("k is not null and k != 5").groupBy("k").count().selectExpr("k", "`count` as n", "k * 10 as v")
    joined = frequent_keys.join_split(rows, index, "k", "id")
    assert sorted(joined.columns) == ["id", "k", "v"]
    assert sorted(map(tuple, joined.select("id", "k", "v").collect())) == sorted(
        map(tuple, rows.join(index, "k").select("id", "k", "v").collect()))
