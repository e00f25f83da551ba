"""Resampling and search, held against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from langpulse.llm import ranked_search
from langpulse.llm.importance_sampling import resample
from langpulse.llm.ranked_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n.,", "One", "x" * 200 + " " + "Ab" * 70 + " z", "é😀 Ünd x", "A-b_c d's"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "Lo", "mi", "né", "pu", "R2") for b in ("ra", "ti", "so", "vé", "n", "lu", "X")]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randint(1, 80))) for _ in range(n)]
    return ODD + texts + texts[:n // 5] + ["word " * 3000 + texts[0]]


def table(spark, texts, name="doc_id"):
    return spark.createDataFrame([(i, t, None, 3) for i, t in enumerate(texts)], f"{name} long, text string, score string, `a.b` int")


def features(text):
    words = WORD.findall(lower(text))
    return len(words), Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                               for n in (1, 2, 3) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_resampling_matches_brute_force(spark, percent):
    texts, target = made_up_texts(150, 1), made_up_texts(20, 2)
    source, aim = (sum((features(t)[1] for t in side), Counter()) for side in (texts, target))
    n_source, n_aim = source.total() + 10_000, aim.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * n_source / ((source[b] + 1) * n_aim)))
    want, scores = {}, []
    for i, text in enumerate(texts):
        n_words, own = features(text)
        weight = sum(gain(b) * n for b, n in own.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = (own.total(), weight, score)
        scores += [(-score, i)] if n_words >= 20 else []
    rank = {i: at for at, (_, i) in enumerate(sorted(scores)[:percent * len(scores) // 100], 1)}
    got = resample(table(spark, texts), table(spark, target, "item_id"), percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == want
    assert {r.doc_id: r.rank for r in got if r.rank is not None} == rank and len(rank) > 3


def test_resampling_of_nothing_and_of_rows_without_an_id(spark):
    docs = table(spark, made_up_texts(30, 3))
    assert resample(docs.limit(0), docs.limit(0)).count() == 0
    assert resample(docs, docs.limit(0), 100).where("rank is not null").count() > 10
    none = resample(docs.selectExpr("cast(null as long) as doc_id", "text"), docs, 100)
    assert none.where("rank is null and score is null").count() == docs.count()


@pytest.mark.parametrize(("best", "block", "docs_in_range"), [(50, 2_000_000, 1024), (5, 300, 16)])
def test_search_matches_brute_force(spark, monkeypatch, best, block, docs_in_range):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(ranked_search, "RANGE", docs_in_range)
    texts, items = made_up_texts(200, 4), made_up_texts(10, 5)
    terms = {i: Counter(WORD.findall(lower(t))) for i, t in enumerate(texts)}
    n_docs, n_words = sum(1 for t in terms.values() if t), sum(t.total() for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    want = []
    for item, text in enumerate(items):
        scores = []
        for i, own in terms.items():
            m = 50 + 50 * own.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 20 * m))
                        for w in set(WORD.findall(lower(text))) if w in own)
            scores += [(-score, i)] if score > 0 else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    got = search(table(spark, texts).repartition(3), table(spark, items, "item_id"), best)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 40


def test_search_without_documents_or_queries(spark):
    docs, items = table(spark, made_up_texts(9, 6)), table(spark, ["ka", None], "item_id")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert search(docs, items.where("text is null")).count() == 0
    both = spark.createDataFrame([(1, "kara"), (1, "loti"), (None, "kara")], "item_id long, text string")
    once = spark.createDataFrame([(1, "kara Loti kara")], "item_id long, text string")
    assert search(docs, both).collect() == search(docs, once).collect()
