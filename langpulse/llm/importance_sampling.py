"""Importance resampling: draw the documents that look most like a target collection.

A text is the bag of its runs of one to three words, hashed into buckets. A bucket's
gain is the logarithm of how much more frequent it is in the target than in the
documents, and a document's weight is the sum of its features' gains. The gains are one
array, which each task holds. Gumbel noise, derived from the document's id, turns
"highest score" into "drawn in proportion to its weight, without replacement".

Exact ranks come from parallel sorting by regular sampling. Every partition is a sorted
run and gives every n-th of its rows; the sorted samples yield splitters that cut all
rows into segments of about equal size. Rows go to the task of their segment, which
sorts them. The numbers of rows in earlier segments give each segment its first rank.
Only segments with drawn rows are moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse.llm.storage import saved
from langpulse.llm.words import LETTER_OR_DIGIT, LOWER_VALUES, Chunk, chunks, find_words

BUCKETS = 10_000
LONGEST = 3
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
SAMPLES = 20_000
"""Rows that all runs together give as samples: what the driver holds, whatever the input."""


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.

    ``percent`` per cent of the documents with at least ``least_words`` words are drawn.
    They have ranks from 1, highest score first and the smaller ``doc_id`` first among equal
    scores; all others have none. ``target`` needs only a ``text``.

    Words are letters and digits, with A-Z taken as a-z. Null, empty and wordless texts have
    no features and weight 0. Rows without a ``doc_id`` count in the statistics, but have no
    score and are not drawn. Repeated rows count and are ranked one by one. With an empty
    target, the rarest features weigh most.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(_bucket_counts(texts), _bucket_counts(target))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
              .cast("long") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    weighed = texts.mapInArrow(lambda batches: _weigh(batches, gains), "doc_id long, n_words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scored")

    takes_part = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    n = scored.where(takes_part).count()
    n_drawn = n * percent // 100
    splitters = _splitters(scored.where(takes_part), n)
    schema = "doc_id long, n_words long, n_features long, weight long, score long, segment int, before long"
    placed = lambda before: scored.mapInArrow(lambda batches: _place(batches, splitters, before), schema)
    sizes = np.zeros(len(splitters[0]) + 1, np.int64)
    for row in placed(np.zeros_like(sizes)).where(takes_part).groupBy("segment").count().collect():
        sizes[row["segment"]] = row["count"]
    placed = placed(np.cumsum(sizes) - sizes)

    reached = takes_part & (F.col("before") < n_drawn)
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (placed.where(reached).withColumn("rank", rank).select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).alias("rank"))
            .union(placed.where(~reached).select(*columns, F.lit(None).cast("long"))))


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a text's weight, in thousandths, from the counts in both collections."""
    in_source, in_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features fall into each bucket; each task sends one row a bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def _splitters(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling scores, and ids, that cut ``rows`` into as many even segments as the session has shuffle partitions."""
    every = max(1, n // SAMPLES)
    place = F.monotonically_increasing_id() % 2**33
    samples = (rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id").withColumn("place", place)
               .where(F.col("place") % every == every // 2).select("score", "doc_id").toPandas().to_numpy(np.int64).reshape(-1, 2))
    samples = samples[np.lexsort([samples[:, 1], -samples[:, 0]])]
    segments = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = samples[np.unique(np.arange(1, segments) * len(samples) // segments)] if len(samples) else samples
    return chosen[:, 0], chosen[:, 1]


def _place(batches: Iterator[pa.RecordBatch], splitters: tuple[np.ndarray, np.ndarray], before: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each row's segment, and how many rows the segments before it hold."""
    scores, ids = splitters
    for batch in batches:
        own_scores, own_ids = (batch.column(name).fill_null(0).to_numpy(zero_copy_only=False) for name in ("score", "doc_id"))
        is_row = np.repeat([0, 1], [len(scores), len(own_scores)])
        order = np.lexsort([is_row, np.concatenate([ids, own_ids]), -np.concatenate([scores, own_scores])])
        segment = np.empty(len(order), np.int32)
        segment[order] = np.cumsum(1 - is_row[order])
        segment = segment[len(scores):]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment), pa.array(before[segment])],
                                         [*batch.schema.names, "segment", "before"])


def _checksum_step() -> np.ndarray:
    """What one more byte does to CRC-32's remainder, by its lowest byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    return step


def _shifted(remainders: np.ndarray, tables: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """Remainders after zero bytes, read from a table for each of their four bytes."""
    return (tables[which, 0, remainders & 255] ^ tables[which, 1, (remainders >> 8) & 255]
            ^ tables[which, 2, (remainders >> 16) & 255] ^ tables[which, 3, remainders >> 24])


def _zero_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Tables for 0 to 63 zero bytes, and for 64 times the powers of two."""
    short = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        short.append(STEP[short[-1] & 255] ^ (short[-1] >> 8))
    long = [short.pop()]
    for _ in range(30):
        long.append(_shifted(long[-1], long[-1][None]))
    return np.array(short), np.array(long)


STEP = _checksum_step()
SHORT, LONG = _zero_byte_tables()
ONES = np.uint32(0xFFFFFFFF)


def _after_zeros(remainders: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Remainders after ``n`` zero bytes each; two checksums joined are the first, moved by the second's length, and the second."""
    out = _shifted(remainders, SHORT, n & 63)
    rest = n >> 6
    for table in LONG:
        if not rest.any():
            break
        at = np.flatnonzero(rest & 1)
        out[at] = _shifted(out[at], table[None])
        rest = rest >> 1
    return out


def _word_remainders(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 remainders of words, from a start of zero: one byte of all words at a time, longest words first.

    Beyond 64 bytes, words go on in pieces of 64, which are then joined.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    out = np.zeros(len(starts), np.uint32)
    for at in range(min(64, int(lengths[0])) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -at, "left"))
        out[:n] = STEP[(out[:n] ^ data[starts[:n] + at]) & 255] ^ (out[:n] >> 8)
    for i in range(int(np.searchsorted(-lengths, -64, "left"))):
        pieces = np.arange(0, lengths[i], 64)
        sizes = np.minimum(64, lengths[i] - pieces)
        rest = lengths[i] - pieces - sizes
        own = out[i:i + 1] if len(pieces) == 1 else _word_remainders(data, starts[i] + pieces, sizes)
        out[i] = np.bitwise_xor.reduce(_after_zeros(own, rest))
    back = np.empty_like(out)
    back[order] = out
    return back


LOWER = np.arange(256, dtype=np.uint8)
"""Bytes with A-Z as a-z."""
LOWER[65:91] += 32


def feature_buckets(chunk: Chunk) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of each text, and for runs of one, two and three words their buckets and first words."""
    words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
    lengths = words.ends - words.starts
    own = _word_remainders(LOWER[chunk.data], words.starts, lengths)
    after_space = own ^ _after_zeros(np.full(len(own), STEP[0x20]), lengths)
    n_words, place = np.diff(words.bounds), np.arange(len(own))
    end = np.repeat(words.bounds[1:], n_words)
    runs, size, out = own, lengths, []
    for n in range(1, LONGEST + 1):
        if n > 1:
            keep = place + n <= end[place]
            place = place[keep]
            last = place + n - 1
            runs = _after_zeros(runs[keep], lengths[last] + 1) ^ after_space[last]
            size = size[keep] + lengths[last] + 1
        widths, which = np.unique(size, return_inverse=True)
        start = _after_zeros(np.full(len(widths), ONES), widths)
        out.append(((runs ^ start[which] ^ ONES) % np.uint32(BUCKETS), place))
    return n_words, out


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            for buckets, _ in feature_buckets(chunk)[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts)], ["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            n_words, features = feature_buckets(chunk)
            bounds = np.concatenate([[0], np.cumsum(n_words)])
            weight = np.zeros(len(n_words), np.int64)
            for buckets, place in features:
                sums = np.concatenate([[0], np.cumsum(gains[buckets])])
                edges = sums[np.searchsorted(place, bounds)]
                weight += np.diff(edges)
            n_features = sum(np.maximum(0, n_words - n) for n in range(LONGEST))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, len(n_words)), pa.array(n_words),
                                              pa.array(n_features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])
