"""Benchmark decontamination: find test items inside training texts.

The items are the index and the training passages the queries. An inverted index
holds, for each word, the items that contain it with their BM25 weights, in blocks
with the greatest weight of each. Weights are shares of an item's own score, so one
threshold serves short and long items, and every item above it is retrieved, not
only the best few.

Each text is cut into overlapping passages long enough to hold any part of an item.
An item's heaviest words make up most of its score, so a passage without enough of
them cannot reach the threshold. That bound, computed for all passages of a chunk at
once, leaves few to search; block-max WAND then walks their posting lists. A retrieved item counts as leaked if the passage really holds at
least ``percent`` per cent of the five-word shingles of its question and answer.

Items reach the tasks in shards of at most ``SHARD_ITEMS`` item parts, each searched
in a pass of its own. Where there are several, the leaks of one are stored before the
next is indexed, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.llm.storage import saved
from langpulse.llm.words import (
    LETTER_OR_DIGIT, LOWER_VALUES, HashTable, as_signed, chunks, find_words, ragged, sequence_hashes)

SHINGLE = 5
PERCENT = 80
PART_WORDS = 64
"""Longer items are indexed in parts of this many words; a leaked part is a leaked item.

The last part ends with the item and overlaps the one before, so that it is no shorter."""
PASSAGE_WORDS = 2 * PART_WORDS
SHARD_ITEMS = 20_000
THRESHOLD = 0.5
"""Share of an item's own BM25 score that a passage must reach."""
K1, B = 1.2, 0.75
BLOCK = 64


class Index(NamedTuple):
    """Posting lists of one shard: ``starts`` and ``ends`` by term, then parts and weights in one array each.

    ``heavy`` has lists of the same form for each part's heaviest terms, and ``light``
    what the other terms of a part weigh, which is at most half the threshold.
    """

    terms: HashTable
    starts: np.ndarray
    ends: np.ndarray
    parts: np.ndarray
    weights: np.ndarray
    greatest: np.ndarray
    block_greatest: np.ndarray
    heavy: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    light: np.ndarray
    shingles: list[tuple[np.ndarray, np.ndarray]]
    item: np.ndarray


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row for each document and item that it leaks: ``doc_id``, ``item_id``, ``bm25``, and the overlaps.

    ``items`` has ``item_id``, ``question`` and ``answer``. ``bm25`` is the best passage's
    share of the item's own score; ``question_overlap`` and ``answer_overlap`` are the
    shares of their shingles found in it, null where there is no such text. Words are
    letters and digits, in any case. Questions or answers shorter than five words are one
    shingle, but an item of fewer than five words in all is too common to tell a leak, and
    is not searched for. Null or wordless items and texts match nothing; rows without an id are left out;
    repeated rows give one result. Different texts with the same id are all searched for,
    and the one found best gives the row.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double"
    words = (items.where("item_id is not null")
             .select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("question", F.lit("")).alias("question"),
                     F.coalesce("answer", F.lit("")).alias("answer")).distinct()
             .mapInArrow(_item_parts, "item_id long, part int, question array<long>, answer array<long>").persist())
    try:
        n_parts = words.count()
        terms = words.select(F.explode(F.array_distinct(F.concat("question", "answer"))).alias("term"))
        n_shards = max(1, math.ceil(n_parts / SHARD_ITEMS))
        found = []
        for shard in range(n_shards):
            own = words.where(F.pmod(F.xxhash64("item_id", "part", "question", "answer"), F.lit(n_shards)) == shard)
            held = own.select(F.explode(F.concat("question", "answer")).alias("term")).distinct()
            in_parts = terms.join(held, "term").groupBy("term").count().toPandas()
            index = build_index(own.toPandas(), in_parts, n_parts)
            leaks = texts.mapInArrow(lambda batches, index=index: _search(batches, index, percent), schema)
            found.append(saved(leaks, "leaks") if n_shards > 1 else leaks)
    finally:
        words.unpersist()
    best = F.max(F.struct("bm25", "question_overlap", "answer_overlap")).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that leak no item; rows without an id are kept."""
    leaking = find_leaks(docs, items, percent).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col("leaking_id"), "left_anti")


def _item_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of questions and answers, in parts."""
    for batch in batches:
        rows = []
        sides = [[w for chunk in chunks(batch.column(name)) for w in _word_lists(chunk)] for name in ("question", "answer")]
        for item, question, answer in zip(batch.column("item_id").to_pylist(), *sides, strict=True):
            size = len(question) + len(answer)
            for part, begin in enumerate(range(0, size if size >= SHINGLE else 0, PART_WORDS)):
                at = max(0, min(begin, size - PART_WORDS))
                cut = slice(max(0, at - len(question)), max(0, at + PART_WORDS - len(question)))
                rows.append((item, part, question[at:at + PART_WORDS], answer[cut]))
        yield pa.RecordBatch.from_pydict(
            {name: [row[i] for row in rows] for i, name in enumerate(("item_id", "part", "question", "answer"))},
            pa.schema([("item_id", pa.int64()), ("part", pa.int32()), ("question", pa.list_(pa.int64())),
                       ("answer", pa.list_(pa.int64()))]))


def _word_lists(chunk) -> list[np.ndarray]:
    words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
    return np.split(as_signed(words.hashes), words.bounds[1:-1])


def _shingle_set(words: np.ndarray) -> np.ndarray:
    return np.unique(sequence_hashes(words.view(np.uint64), min(SHINGLE, len(words)))) if len(words) else np.zeros(0, np.uint64)


def build_index(parts, in_parts, n_parts: int) -> Index:
    """Index item parts (``item_id``, ``question``, ``answer``); ``in_parts`` counts the parts of all shards by ``term``."""
    term_ids, counts = in_parts["term"].to_numpy(np.int64), in_parts["count"].to_numpy(float)
    terms = HashTable(term_ids, np.arange(len(term_ids)))
    idf = np.log(1 + (n_parts - counts + 0.5) / (counts + 0.5))
    sides = [[np.asarray(words, np.int64) for words in parts[name]] for name in ("question", "answer")]
    texts = [np.concatenate(both) for both in zip(*sides, strict=True)]
    mean = np.mean([len(t) for t in texts]) if texts else 1
    postings = []
    for i, text in enumerate(texts):
        own, n = np.unique(terms(text), return_counts=True)
        weight = idf[own] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / mean))
        postings.append(np.stack([own, np.full(len(own), i), weight / weight.sum()]))
    term, part, weight = np.concatenate(postings, 1) if postings else np.zeros((3, 0))
    order = np.lexsort([part, term])
    term, part, weight = term[order].astype(np.int64), part[order].astype(np.int64), weight[order]
    starts, ends = (np.searchsorted(term, np.arange(len(term_ids)), side) for side in ("left", "right"))
    edge = np.arange(0, len(weight), BLOCK)
    by_weight = np.lexsort([weight, part])
    running = np.cumsum(weight[by_weight])
    first = np.searchsorted(part[by_weight], np.arange(len(texts)))
    before = np.concatenate([[0], running])[first]
    is_light = np.zeros(len(weight), bool)
    is_light[by_weight] = running - before[part[by_weight]] <= THRESHOLD / 2
    heavy = np.flatnonzero(~is_light)
    heavy_ends = [np.searchsorted(term[heavy], np.arange(len(term_ids)), side) for side in ("left", "right")]
    return Index(terms, starts, ends, part, weight,
                 np.append(np.maximum.reduceat(weight, starts), 0) if len(weight) else np.zeros(1),
                 np.maximum.reduceat(weight, edge) if len(weight) else weight,
                 (*heavy_ends, part[heavy], weight[heavy]), np.bincount(part[is_light], weight[is_light], len(texts)),
                 [(_shingle_set(q), _shingle_set(a)) for q, a in zip(*sides, strict=True)],
                 parts["item_id"].to_numpy(np.int64))


def retrieve(index: Index, query: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, float]]:
    """Block-max WAND: all parts whose weights for the query's distinct terms add up to the threshold.

    Lists are kept in order of their current part. The pivot is the first list at
    which the greatest weights could reach the threshold; parts before it cannot.
    The blocks that hold the pivot then give a closer bound before it is scored.
    """
    lists = [[int(index.parts[index.starts[t]]), int(index.starts[t]), int(index.ends[t]), float(index.greatest[t])]
             for t in query]
    found = []
    while lists:
        lists.sort()
        bound, pivot = 0.0, None
        for here in lists:
            bound += here[3]
            if bound >= threshold:
                pivot = here[0]
                break
        if pivot is None:
            break
        for here in lists:
            if here[0] < pivot:
                here[1] += int(np.searchsorted(index.parts[here[1]:here[2]], pivot))
                here[0] = int(index.parts[here[1]]) if here[1] < here[2] else -1
        lists = [here for here in lists if here[0] >= 0]
        at_pivot = [here for here in lists if here[0] == pivot]
        if sum(index.block_greatest[here[1] // BLOCK] for here in at_pivot) >= threshold:
            score = sum(index.weights[here[1]] for here in at_pivot)
            if score >= threshold:
                found.append((pivot, float(score)))
        for here in at_pivot:
            here[1] += 1
            here[0] = int(index.parts[here[1]]) if here[1] < here[2] else -1
        lists = [here for here in lists if here[0] >= 0]
    return found


def _search(batches: Iterator[pa.RecordBatch], index: Index, percent: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "bm25", "question_overlap", "answer_overlap"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    for batch in batches:
        ids, rows = batch.column("doc_id").to_numpy(zero_copy_only=False), []
        for chunk in chunks(batch.column("text")):
            words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
            term = index.terms(as_signed(words.hashes))
            sizes = np.diff(words.bounds)
            n_passages = np.maximum(1, -(-sizes // PART_WORDS) - 1)
            text = np.repeat(np.arange(len(sizes)), n_passages)
            begin = words.bounds[text] + ragged(np.zeros(len(sizes), np.int64), n_passages) * PART_WORDS
            end = np.minimum(begin + PASSAGE_WORDS, words.bounds[text + 1])
            for i in _promising(index, term, words.bounds, n_passages):
                own = np.unique(term[begin[i]:end[i]])
                for part, score in retrieve(index, own[own >= 0]):
                    overlap = _overlap(index.shingles[part], words.hashes[begin[i]:end[i]])
                    (q, n_q), (a, n_a) = overlap
                    if 100 * (q + a) >= percent * (n_q + n_a):
                        rows.append((ids[chunk.first + text[i]], index.item[part], score,
                                     q / n_q if n_q else None, a / n_a if n_a else None))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _promising(index: Index, term: np.ndarray, bounds: np.ndarray, n_passages: np.ndarray) -> np.ndarray:
    """The passages whose heavy terms, with all light ones added, could reach the threshold for some part."""
    starts, ends, parts, weights = index.heavy
    at = np.flatnonzero(term >= 0)
    at = at[ends[term[at]] > starts[term[at]]]
    text = np.searchsorted(bounds, at, "right") - 1
    last = (at - bounds[text]) // PART_WORDS
    first_passage = np.cumsum(n_passages) - n_passages
    pairs = []
    for step in (0, 1):
        inside = (last - step >= 0) & (last - step < n_passages[text])
        pairs.append(((first_passage[text] + last - step)[inside] << 32) | term[at][inside])
    pairs = np.unique(np.concatenate(pairs))
    passage, own = pairs >> 32, pairs & 0xFFFFFFFF
    n = ends[own] - starts[own]
    posting = ragged(starts[own], n)
    match, which = np.unique((np.repeat(passage, n) << 32) | parts[posting], return_inverse=True)
    bound = np.bincount(which, weights[posting], len(match)) + index.light[match & 0xFFFFFFFF]
    return np.unique(match[bound >= THRESHOLD - 1e-9] >> 32)


def _overlap(sides: tuple[np.ndarray, np.ndarray], passage: np.ndarray) -> list[tuple[int, int]]:
    """For question and answer: how many of their shingles the passage has, and how many there are."""
    out = []
    for shingles in sides:
        held = sequence_hashes(passage, SHINGLE)
        if len(shingles) == 1:
            held = np.concatenate([sequence_hashes(passage, n) for n in range(1, SHINGLE + 1)])
        out.append((int(np.isin(shingles, held).sum()), len(shingles)))
    return out
