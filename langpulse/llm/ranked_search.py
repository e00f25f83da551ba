"""Ranked lexical search: the best documents for each of many queries, by BM25 in whole numbers.

Each task turns its documents into posting lists of the queries' terms, a block of
documents at a time, and searches every block for all queries. Most terms of a query are
rare. Their short lists are summed up first, term by term, into one list of documents and
partial scores (accumulators). This list then takes part in the search of the long lists
as if it were one more of them, with a known greatest value. The search goes through the
documents in order. It skips a range of documents if the greatest values that all lists
have in it can't reach the lowest score among the best so far; else it scores the range.

A term's weight needs counts over all documents, which a first pass over the texts takes.
Queries reach the tasks in shards of bounded size, each searched in a pass of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.llm.words import LETTER_OR_DIGIT, LOWER_VALUES, HashTable, as_signed, chunks, find_words, ragged

BEST = 50
SHARD_TERMS = 500_000
"""Terms of the queries that are searched for in one pass."""
BLOCK_POSTINGS = 2_000_000
RANGE = 1024
"""Documents that are skipped or scored together."""
LONG = 64
"""A list is long if it has at least one in so many of a block's documents."""


class Queries(NamedTuple):
    """Terms of a shard of queries: each query's are ``terms[bounds[i]:bounds[i + 1]]``, as places in ``lookup``."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    lookup: HashTable
    n_terms: int


class Weights(NamedTuple):
    """Each term's weight, and how many documents and words there are."""

    terms: np.ndarray
    n_docs: int
    n_words: int


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters and digits, with A-Z
    taken as a-z; each counts once in a query. Only documents with a score above 0 are
    returned, the smaller ``doc_id`` first among equal scores. Rows that share an
    ``item_id`` are one query of all their terms.

    Null, empty and wordless texts are found by nothing and don't count as documents.
    Rows without an id are left out. Repeated rows of a document count and are found one by one.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = (queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
             .mapInArrow(_query_terms, "item_id long, term long").distinct())
    n_shards = max(1, math.ceil(terms.count() / SHARD_TERMS))
    found = []
    for shard in range(n_shards):
        own = _queries(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_shards)) == shard).toPandas())
        weights = _weights(texts, own)
        found.append(texts.mapInArrow(lambda batches, own=own, weights=weights: _search(batches, own, weights, best),
                                      "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
            row = np.repeat(np.arange(chunk.first, chunk.last), np.diff(words.bounds))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row)), pa.array(as_signed(words.hashes))],
                                             ["item_id", "term"])


def _queries(rows) -> Queries:
    rows = rows.sort_values(["item_id", "term"])
    ids, starts = np.unique(rows["item_id"].to_numpy(np.int64), return_index=True)
    terms, which = np.unique(rows["term"].to_numpy(np.int64), return_inverse=True)
    return Queries(ids, np.append(starts, len(rows)), which, HashTable(terms, np.arange(len(terms))), len(terms))


def _weights(texts: DataFrame, queries: Queries) -> Weights:
    """Weigh the queries' terms by how many documents hold them; each task sends one row a term."""
    n = queries.n_terms
    counts = np.zeros(n + 2, np.int64)
    found = texts.mapInArrow(lambda batches: _count_terms(batches, queries), "term int, n long")
    for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    n_docs = int(counts[n])
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in counts[:n].tolist()]
    return Weights(np.array(weights, np.int64), n_docs, int(counts[n + 1]))


def _postings(chunk, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; then text, term and frequency of each query term in it."""
    words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
    n_words = np.diff(words.bounds)
    term = queries.lookup(as_signed(words.hashes))
    held = np.flatnonzero(term >= 0)
    text = np.searchsorted(words.bounds, held, "right") - 1
    pair, times = np.unique(text * queries.n_terms + term[held], return_counts=True)
    text, term = np.divmod(pair, max(1, queries.n_terms))
    return n_words, text, term, times


def _count_terms(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(queries.n_terms + 2, np.int64)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            n_words, _, term, _ = _postings(chunk, queries)
            counts[:-2] += np.bincount(term, minlength=queries.n_terms)
            counts[-2:] += [np.count_nonzero(n_words), n_words.sum()]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)], ["term", "n"])


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: Weights, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task's texts for each query."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.ids)
    block, held, n_texts = [], 0, 0
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            n_words, text, term, times = _postings(chunk, queries)
            norm = 50 + (50 * n_words * weights.n_docs) // max(1, weights.n_words)
            value = weights.terms[term] * ((1_000_000_000 * times) // (1000 * times + 20 * norm[text]))
            block.append((ids[chunk.first:chunk.last], term, text + n_texts, value))
            held, n_texts = held + len(term), n_texts + len(n_words)
            if held >= BLOCK_POSTINGS:
                _search_block(block, queries, best, found)
                block, held, n_texts = [], 0, 0
    if block:
        _search_block(block, queries, best, found)
    columns = [np.repeat(queries.ids, [len(scores) for scores, _ in found]), *(np.concatenate([x[i] for x in found] or [queries.ids]) for i in (1, 0))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])


def _search_block(block: list, queries: Queries, best: int, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Search a block of documents for all queries and put what is better into ``found``: scores and ids, best first."""
    ids, term, doc, value = (np.concatenate(column) for column in zip(*block, strict=True))
    order = np.argsort(term, kind="stable")
    term, doc, value = term[order], doc[order], value[order]
    lists = np.searchsorted(term, np.arange(queries.n_terms + 1))
    n_ranges = -(-len(ids) // RANGE)
    is_long = np.diff(lists) * LONG >= max(LONG, len(ids))
    # For each long list, where its part in every range of documents begins, and that part's greatest value.
    place = np.cumsum(is_long) - 1
    own = np.flatnonzero(is_long[term])
    part = place[term[own]] * n_ranges + doc[own] // RANGE
    edges = np.append(own, len(term))[np.searchsorted(part, np.arange(is_long.sum() * n_ranges))].reshape(-1, n_ranges)
    end = lists[1:][is_long][:, None]
    edges = np.column_stack([np.minimum(edges, end), end])
    greatest = np.zeros(edges.shape[0] * n_ranges, np.int64)
    if len(own):
        first = np.flatnonzero(np.diff(part, prepend=-1))
        greatest[part[first]] = np.maximum.reduceat(value[own], first)
    greatest = greatest.reshape(-1, n_ranges)

    for i, terms in enumerate(np.split(queries.terms, queries.bounds[1:-1]) if len(queries.ids) else []):
        short = terms[~is_long[terms]]
        at = ragged(lists[short], lists[short + 1] - lists[short])
        sums = np.zeros(n_ranges * RANGE)
        np.add.at(sums, doc[at], value[at])
        long = place[terms[is_long[terms]]]
        bound = sums.reshape(-1, RANGE).max(1) + greatest[long].sum(0)
        scores, own_ids = found[i]
        for r in np.flatnonzero(bound > 0):
            lowest = scores[-1] if len(scores) == best else 1
            if bound[r] < lowest:
                continue
            begin = r * RANGE
            total = sums[begin:begin + RANGE]
            for one in long:
                here = slice(edges[one, r], edges[one, r + 1])
                total[doc[here] - begin] += value[here]
            good = np.flatnonzero(total >= lowest)
            if len(good):
                scores, own_ids = np.concatenate([scores, total[good].astype(np.int64)]), np.concatenate([own_ids, ids[begin + good]])
                top = np.lexsort([own_ids, -scores])[:best]
                scores, own_ids = scores[top], own_ids[top]
        found[i] = scores, own_ids
