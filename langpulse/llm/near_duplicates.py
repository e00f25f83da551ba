"""Near-duplicate documents: MinHash with tensored banding, then exact checks.

A document is the set of its shingles (runs of ``shingle`` words). Documents are
candidates if they share a key, and a key is a pair of two half-keys, one from
each of two small collections. With ``halves`` half-keys of ``rows`` minhashes in
each collection there are ``halves ** 2`` keys for only ``2 * halves * rows``
minhashes: 144 keys of six minhashes cost 72, not 864. At a similarity of 0.85,
two documents share none of the keys in about one of 40,000 cases, at 0.8 in one
of 3,000.

Half-keys that only one document has cannot lead to a candidate, so keys are
formed from shared ones alone. Documents with equal sets count as one. Comparing
all documents of a key would take the square of a large group's size, so each is
first compared with one, the hub, drawn at random for each key from those that
share the most half-keys with others. A large group thus has many hubs, all near
its middle. Every link is checked on the full sets.

That leaves keys whose documents are not all linked, such as those of pages with a
common template, or of many edited copies of one text. They are settled in one
further step, whatever their number: each document is described by how it differs
from the most typical one of its key, and only documents with a rare difference in
common are compared. No pair that is alike is given up, and no group is compared
in all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.llm.storage import passing_tables, saved
from langpulse.llm.words import LOWER_VALUES, as_signed, chunks, find_words, mix, sequence_hashes
from langpulse.operators.components import connected_components

SHINGLE = 5
PERCENT = 80
ROWS = 3
HALVES = 12


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, rows: int = ROWS,
                    halves: int = HALVES) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words end at white space; A-Z count as a-z. Documents are linked if their
    shingle sets have ``percent`` of their union in common; ``component_id`` is the
    least ``doc_id`` that links lead to, and ``kept`` marks the documents that have
    it. A text of fewer than ``shingle`` words has all of them as its one shingle.
    A text without words (null, empty or blank) has none and is linked with nothing.

    Rows without a ``doc_id`` are their own group, with a null ``component_id``, and
    are kept. Repeated rows of a document give one row each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(texts.mapInArrow(lambda batches: _signatures(batches, shingle, rows, halves),
                                    "doc_id long, n_shingles long, content long, half_keys array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies"))
    single = filled.select("doc_id", "half_keys").join(first.select(F.col("owner").alias("doc_id")), "doc_id")

    # Sorted joins, whatever the size: the ids of compared documents grow with the corpus.
    sets_of = lambda ids: (texts.join(ids.distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"])
                           .mapInArrow(lambda batches: _sets(batches, shingle), "doc_id long, shingles array<long>"))
    with passing_tables(docs.sparkSession) as save:
        groups = saved(_groups(single, sets_of, percent, halves, save), "groups")

    moved = (first.join(groups.withColumnRenamed("node", "owner"), "owner", "left")
             .select("content", "n_shingles", F.coalesce("component", "owner").alias("component_id"), "copies", "owner")
             .where("copies > 1 or component_id != owner").drop("copies", "owner"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(moved, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _groups(single: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, halves: int,
            save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The component of every linked document (``node``, ``component``), from the ``half_keys`` of different texts."""
    half_keys = single.select("doc_id", F.posexplode("half_keys").alias("at", "half_key"))
    shared = half_keys.groupBy("half_key").agg(F.count("*").alias("n")).where("n > 1")
    half = lambda test: F.transform(F.filter("own", lambda x: test(x["at"])), lambda x: x["half_key"])
    of_doc = save(half_keys.join(shared, "half_key").groupBy("doc_id")
                  .agg(F.sum("n").alias("shares"), F.collect_set(F.struct("at", "half_key")).alias("own"))
                  .select("doc_id", "shares", half(lambda at: at < halves).alias("left"),
                          half(lambda at: at >= halves).alias("right")), "half_keys")
    keys = _keys(of_doc, "doc_id", "shares")
    order = F.floor(F.log2("shares") * 8) * 2**20 + F.pmod(F.xxhash64("key", "doc_id"), F.lit(2**20))
    hubs = keys.groupBy("key").agg(F.max_by("doc_id", order).alias("hub"))
    pairs = save(keys.join(hubs, "key").where("doc_id != hub")
                 .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct(), "pairs")
    sets = sets_of(pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))))
    links = _with_sets(pairs, sets).where(_alike(percent)).select("a", "b")
    groups = connected_components(links)

    placed = (of_doc.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    more = save(_unsettled_links(_keys(placed, "doc_id", "shares", "component"), sets_of, percent, save), "links")
    return connected_components(more.union(groups.where("node != component"))) if more.count() else groups


def _common() -> Column:
    return F.size(F.array_intersect("a_set", "b_set"))


def _alike(percent: int) -> Column:
    return 100 * _common() >= percent * (F.size("a_set") + F.size("b_set") - _common())


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of documents ``a`` and ``b`` with their shingles, ``a_set`` and ``b_set``."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _keys(of_doc: DataFrame, *others: str) -> DataFrame:
    """A row for each document and ``key``, a pair of a left and a right half-key."""
    return (of_doc.select(*others, "right", F.explode("left").alias("l")).select(*others, "l", F.explode("right").alias("r"))
            .select(*others, F.xxhash64("l", "r").alias("key")))


def _unsettled_links(keys: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                     save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (``a``, ``b``) between documents that share a key but are not in one ``component`` yet.

    Each text is taken as its differences from the key's most typical one: the shingles
    that only one of the two has. Texts of s and t shingles are alike if at most
    (100 - percent) / (100 + percent) * (s + t) shingles are in only one of them. Two texts
    for which the sum of all their differences is below that are both alike to the typical
    one. All others must have some differences in common. If each lists its differences
    from rare to frequent, the first common one must stand early enough in both lists to
    leave room for the rest, so only pairs that meet there are compared on their full sets.
    """
    unsettled = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.max(F.struct("shares", "doc_id")).alias("typical"))
                 .where("low < high and n > 2").select("key", F.col("typical.doc_id").alias("typical")))
    members = save(keys.join(unsettled, "key").select("doc_id", "component", "typical").distinct(), "members")
    sets = save(sets_of(members.select("doc_id")), "sets")
    differs = F.array_union(F.array_except("a_set", "b_set"), F.array_except("b_set", "a_set"))
    members = save(_with_sets(members.withColumnsRenamed({"doc_id": "a", "typical": "b"}), sets).select(
        F.col("a").alias("doc_id"), F.col("b").alias("typical"), "component", F.size("a_set").alias("size"),
        _alike(percent).alias("alike"), differs.alias("differs")), "differences")

    about = ["typical", "doc_id", "component", "size", "n"]
    single = members.withColumn("n", F.size("differs")).select(*about, F.explode("differs").alias("difference"))
    common = single.groupBy("typical", "difference").agg(F.count("*").alias("held_by")).where("held_by > 1")
    # Differences that no other text has would come first: they lead to no text, but take up places.
    early = (single.join(common, ["typical", "difference"]).groupBy(*about)
             .agg(F.sort_array(F.collect_list(F.struct("held_by", "difference"))).alias("held"))
             .select(*about, (F.col("n") - F.size("held")).alias("alone"), F.posexplode("held").alias("at", "one"))
             .select(*about, "one.difference", (F.col("alone") + F.col("at")).alias("place"))
             .where(F.col("place") * percent <= (100 - percent) * F.col("size")))
    side = lambda name: early.select("typical", "difference", F.struct("n", "doc_id", "component", "size", "place").alias(name))
    room = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    both = (100 + percent) * (F.col("a.n") + F.col("b.n")) - (100 - percent) * (F.col("a.size") + F.col("b.size"))
    pairs = save(side("a").join(side("b"), ["typical", "difference"])
                 .where("a.component != b.component and a < b").where(2 * (100 + percent) * room >= both)
                 .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), "close")
    return (_with_sets(pairs, sets).where(_alike(percent)).select("a", "b")
            .union(members.where("alike and doc_id != typical").select("doc_id", "typical")))


def _shingles(column: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each chunk of a text column its first row, and the sorted distinct shingles of each row."""
    for chunk in chunks(column):
        words = find_words(chunk, values=LOWER_VALUES)
        runs = sequence_hashes(words.hashes, n)
        out = []
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            short = b - a < n
            out.append(sequence_hashes(words.hashes[a:b], int(b - a))[:1] if short and b > a else
                       np.unique(runs[a:b - n + 1]) if not short else runs[:0])
        yield chunk.first, out


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, rows: int, halves: int) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, 2 * halves * rows + 1, dtype=np.uint64)) | np.uint64(1)
    names = ["doc_id", "n_shingles", "content", "half_keys"]
    for batch in batches:
        for first, sets in _shingles(batch.column("text"), shingle):
            sizes = np.array([len(s) for s in sets])
            flat, filled = np.concatenate(sets), np.flatnonzero(sizes)
            half_keys, content = np.zeros((len(sets), 2 * halves), np.uint64), np.zeros(len(sets), np.uint64)
            if len(filled):
                starts = (np.cumsum(sizes) - sizes)[filled]
                content[filled] = mix(np.add.reduceat(mix(flat), starts))
                for i in range(2 * halves):
                    key = np.full(len(filled), i, np.uint64)
                    for seed in seeds[i * rows:(i + 1) * rows]:
                        key = mix(key + np.minimum.reduceat((flat ^ (seed >> np.uint64(7))) * seed, starts))
                    half_keys[filled, i] = key
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * (2 * halves),
                                             as_signed(half_keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sets)), pa.array(sizes),
                                              pa.array(as_signed(content)), lists], names)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in _shingles(batch.column("text"), shingle):
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sets)),
                                              pa.ListArray.from_arrays(offsets, as_signed(np.concatenate(sets)))],
                                             ["doc_id", "shingles"])
