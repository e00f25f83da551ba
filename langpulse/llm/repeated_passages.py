"""Substring deduplication: cut passages that an earlier document, or an earlier part of the same one, holds.

Documents are parsed in the manner of relative Lempel-Ziv: a text is factored
greedily into the longest pieces that one reference document also holds. The
reference is an index of every phrase of ``window`` words that occurs more than
once, hashed into blocks, with the first document that holds it. A factor grows
while the next phrase has the same reference; where it ends, the phrases across
the border are looked up as well, so that nothing repeated is left between two
factors. Each factor has at least ``window`` words and is cut.

Only a part of all phrases is ever shuffled. Of any phrase, the least hash of its
five-word pieces depends on its words alone, so a repeated phrase has a repeated
least piece. The pieces that are least somewhere (about one word in nine) are
counted first; phrases are then looked up only around repeated ones. Whole copies of
an earlier text are set aside before and cut as one factor, and do not count.

Phrases are compared by 64-bit hashes, whole texts by MD5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.llm.frequent_keys import join_split
from langpulse.llm.storage import saved
from langpulse.llm.words import as_signed, chunks, find_words, mix, ragged, sequence_hashes, sliding_extreme

WINDOW = 20
PIECE = 5
ADDED = ("n_words", "n_removed", "factors")
ADDED_SCHEMA = "n_words long, n_removed long, factors array<struct<start:int,n_words:int,source:bigint>>"


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all other columns are kept.

    A word is cut if it lies in ``window`` consecutive words of its document that
    also start earlier: in a document with a smaller ``doc_id``, or further up in
    the same one. Repeats are judged on the texts as given, not on what is left.
    Adds ``n_words`` (before the cut), ``n_removed`` and ``factors``: the cut
    pieces by first word and length, with the document they repeat. Columns of
    these names in the input are replaced.

    A null text stays null, with no words. Rows without a ``doc_id`` are returned
    as they are, and rows that share one count as one document. Texts in which
    nothing is cut are unchanged; elsewhere white space before a cut piece stays.
    """
    if window < PIECE:
        raise ValueError(f"window must be at least {PIECE} words")
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    digests = known.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    originals = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("n")).where("n > 1"),
                      "originals")
    copies = saved(join_split(digests, originals, "digest", "doc_id").where("copy_of < doc_id").select("doc_id", "copy_of"), "copies")

    pieces = known.select("doc_id", "text", F.hash("text").alias("tag")).mapInArrow(
        lambda batches: _least_pieces(batches, window), "piece long, doc_id long, tag int, again boolean")
    repeated = saved(pieces.groupBy("piece")
                     .agg(F.min("tag").alias("a"), F.max("tag").alias("b"), F.max("again").alias("again"), F.count("*").alias("n"))
                     .where("a < b or again").select("piece", "n"), "pieces")
    around = (join_split(pieces.select("piece", "doc_id"), repeated, "piece", "doc_id")
              .groupBy("doc_id").agg(F.collect_set("piece").alias("pieces"))
              .join(copies, "doc_id", "left_anti"))

    phrases = saved(
        known.join(around, "doc_id").mapInArrow(
            lambda batches: _phrases(batches, window), "phrase long, doc_id long, again boolean"),
        "phrases")
    index = saved(phrases.groupBy("phrase")
                  .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.max("again").alias("within"),
                       F.count("*").alias("n"))
                  .where("source < last or within").select("phrase", "source", "n"), "index")
    found = (join_split(phrases, index, "phrase", "doc_id").where("source < doc_id or again")
             .groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "source")).alias("found")))
    found = found.select(F.col("doc_id").alias("found_in"), "found", F.lit(None).cast("long").alias("copy_of")).union(
        copies.select("doc_id", F.array().cast(found.schema["found"].dataType), "copy_of"))

    others = [c for c in docs.columns if c not in ("doc_id", "text", *ADDED)]
    rows = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("rest"))
    joined = rows.join(found, rows.doc_id == found.found_in, "left").select("doc_id", "text", "rest", "found", "copy_of")
    schema = StructType(joined.schema.fields[:3] + StructType.fromDDL(ADDED_SCHEMA).fields)
    cut = joined.mapInArrow(lambda batches: _cut(batches, window), schema)
    return cut.select(*(F.col("rest").getField(c).alias(c) if c in others else c for c in docs.columns if c not in ADDED),
                      *ADDED)


def _least_of_phrases(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every piece, and for every phrase its least piece, or 0 if the phrase would leave its text."""
    pieces = sequence_hashes(hashes, PIECE)
    least = sliding_extreme(pieces, window - PIECE + 1)
    text_end = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    return pieces, np.where(np.arange(len(least)) + window <= text_end, least, np.uint64(0))


def _least_pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A text's pieces that are least in some phrase, once each; ``again`` if the text repeats one."""
    span = window - PIECE + 1
    for batch in batches:
        ids, tags = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "tag"))
        for chunk in chunks(batch.column("text")):
            words = find_words(chunk)
            pieces, least = _least_of_phrases(words.hashes, words.bounds, window)
            if not len(least):
                continue
            pad = np.zeros(span - 1, np.uint64)
            chosen = np.flatnonzero(pieces == sliding_extreme(np.concatenate([pad, least, pad]), span, np.maximum))
            row = np.searchsorted(words.bounds, chosen, "right") - 1 + chunk.first
            _, once, n = np.unique(mix(pieces[chosen] + row.astype(np.uint64)), return_index=True, return_counts=True)
            row = row[once]
            yield pa.RecordBatch.from_arrays([pa.array(as_signed(pieces[chosen[once]])), pa.array(ids[row]),
                                              pa.array(tags[row]), pa.array(n > 1)], ["piece", "doc_id", "tag", "again"])


def _lists(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    return column.offsets.to_numpy(), column.values


def _phrases(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The phrases around a text's repeated pieces, once each; ``again`` if the text itself repeats one."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        offsets, values = _lists(batch.column("pieces"))
        values = values.to_numpy(zero_copy_only=False).view(np.uint64)
        for chunk in chunks(batch.column("text")):
            words = find_words(chunk)
            _, least = _least_of_phrases(words.hashes, words.bounds, window)
            phrases = sequence_hashes(words.hashes, window)
            out = []
            for row in range(chunk.first, chunk.last):
                a, b = words.bounds[row - chunk.first:row - chunk.first + 2]
                near = np.isin(least[a:max(a, b - window + 1)], values[offsets[row]:offsets[row + 1]])
                own, counts = np.unique(phrases[a:a + len(near)][near], return_counts=True)
                out.append((own, np.full(len(own), ids[row]), counts > 1))
            phrase, doc, again = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(as_signed(phrase)), pa.array(doc), pa.array(again)],
                                             ["phrase", "doc_id", "again"])


def _factors(phrases: np.ndarray, found: np.ndarray, sources: np.ndarray, doc_id: int,
             window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths in words and sources of one text's factors."""
    order = np.argsort(found)
    found, sources = found[order], sources[order]
    at = np.minimum(np.searchsorted(found, phrases), len(found) - 1)
    source = sources[at]
    repeats = found[at] == phrases
    own = np.flatnonzero(repeats & (source == doc_id))
    repeats[own[np.unique(phrases[own], return_index=True)[1]]] = False
    starts = np.flatnonzero(repeats)
    if not len(starts):
        return starts, starts, starts
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (source[starts[1:]] != source[starts[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last] - starts[first] + window, source[starts[first]]


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        text, copy_of = batch.column("text"), batch.column("copy_of").to_pylist()
        offsets, values = _lists(batch.column("found"))
        hashes, sources = (values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        n_words, n_removed = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        changed, new_texts, factors = np.zeros(len(text), bool), [], [[] for _ in range(len(text))]
        for chunk in chunks(text):
            words = find_words(chunk)
            n_words[chunk.first:chunk.last] = np.diff(words.bounds)
            phrases = sequence_hashes(words.hashes, window)
            for row in range(chunk.first, chunk.last):
                a, b = words.bounds[row - chunk.first:row - chunk.first + 2]
                own = slice(offsets[row], offsets[row + 1])
                if copy_of[row] is not None and b - a >= window:
                    starts, lengths, source = np.array([0]), np.array([b - a]), [copy_of[row]]
                elif own.start < own.stop:
                    starts, lengths, source = _factors(phrases[a:max(a, b - window + 1)], hashes[own].view(np.uint64),
                                                       sources[own], ids[row], window)
                else:
                    continue
                if not len(starts):
                    continue
                gone = np.zeros(b - a, bool)
                gone[ragged(starts, lengths)] = True
                begin, end = chunk.offsets[row - chunk.first:row - chunk.first + 2]
                edges = np.concatenate([[begin], words.starts[a:b], [end]])
                keep = np.repeat(np.concatenate([[True], ~gone]), np.diff(edges))
                changed[row] = True
                new_texts.append(chunk.data[begin:end][keep].tobytes().decode())
                n_removed[row] = gone.sum()
                factors[row] = [{"start": int(s), "n_words": int(n), "source": int(d)}
                                for s, n, d in zip(starts, lengths, source, strict=True)]
        if new_texts:
            text = pc.replace_with_mask(text, pa.array(changed), pa.array(new_texts, text.type))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("n_words", pa.int32()), ("source", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), text, batch.column("rest"), pa.array(n_words), pa.array(n_removed),
             pa.array(factors, kind)], ["doc_id", "text", "rest", *ADDED])
