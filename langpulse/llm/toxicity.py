"""Toxicity by weak supervision.

1. *Voters.* Each voter looks for one pattern in a text: a word of a small lexicon,
   or a word or word beginning that labelled toxic texts hold far more often than
   clean ones. It votes "toxic" or abstains.
2. *Label model.* A generative model takes the true class as hidden. It estimates
   how often each voter fires in either class and how far voters fire together
   beyond what the class explains; voters that do so share their weight. A given
   label is one more vote, which can be wrong. The result is a posterior per text.
3. *Classifier.* A logistic regression on the presence of patterns learns the
   posteriors, then scores whole texts.

Steps 1 and 2 and the fit use at most about ``max_labelled`` labelled texts, drawn by a
hash of their id; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.llm.words import LETTER_OR_DIGIT, LOWER_VALUES, Chunk, HashTable, chunks, find_words, mix, span_hashes

LEXICON = ("idiot", "moron", "stupid", "scum", "loser", "trash", "garbage", "worthless", "disgusting", "pathetic",
           "clown", "imbecile", "vermin", "filth")
"""Insults whose presence is a vote, whatever the labels say."""

MAX_LABELLED = 16_000
PATTERNS = 1024
VOTERS = 256
CANDIDATES = 50_000
PREFIXES = range(4, 11)
"""Lengths in bytes of the word beginnings that are patterns; the word itself must be longer."""


class ToxicityModel(NamedTuple):
    """Pattern hashes with their weights, and the score of a text without any, as log-odds."""

    patterns: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (1 or 0) of ``labels``, joined by ``doc_id``.

    Rows with a null id, text or label teach nothing. With no toxic or no clean
    example, only the lexicon counts.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    share = max_labelled / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(drawn.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "doc_id")).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        lexicon = _lexicon_hashes()
        if not sizes.get(1) or not sizes.get(0):
            return ToxicityModel(lexicon, np.full(len(lexicon), 4.0), -3.0)
        least = max(3, sizes[1] // 500)
        toxic = (rows.where("toxic = 1").mapInArrow(lambda b: _count_patterns(b, None), "pattern long, n long")
                 .groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                 .orderBy(F.desc("n"), "pattern").limit(CANDIDATES).toPandas())
        found = np.union1d(toxic["pattern"].to_numpy(np.int64), lexicon.view(np.int64))
        clean = (rows.where("toxic = 0").mapInArrow(lambda b: _count_patterns(b, found), "pattern long, n long")
                 .groupBy("pattern").agg(F.sum("n").alias("n")).toPandas())
        in_toxic, in_clean = (np.zeros(len(found)) for _ in range(2))
        in_toxic[np.searchsorted(found, toxic["pattern"])] = toxic["n"]
        in_clean[np.searchsorted(found, clean["pattern"])] = clean["n"]
        gain = in_toxic * np.log((in_toxic + 0.5) / sizes[1] / ((in_clean + 0.5) / sizes[0]))
        gain[np.isin(found, lexicon.view(np.int64))] += 1e9
        patterns = found[np.argsort(-gain, kind="stable")[:PATTERNS]]
        seen = rows.mapInArrow(lambda b: _present(b, patterns), "toxic int, present array<int>").toPandas()
    finally:
        rows.unpersist()
    fires = np.zeros((len(seen), len(patterns)), np.float32)
    for i, present in enumerate(seen["present"]):
        fires[i, present] = 1
    posterior = label_model(fires[:, :VOTERS], seen["toxic"].to_numpy(float))
    weights, bias = fit_logistic(fires, posterior)
    return ToxicityModel(patterns.view(np.uint64), weights, bias)


def label_model(fires: np.ndarray, given: np.ndarray, rounds: int = 12) -> np.ndarray:
    """The probability that each text is toxic, from the voters that fire on it and its given label."""
    posterior = np.where(given > 0, 0.95, 0.02)
    for _ in range(rounds):
        prior = posterior.mean()
        in_toxic = (posterior @ fires + 0.05) / (posterior.sum() + 1)
        in_clean = ((1 - posterior) @ fires + 0.01) / ((1 - posterior).sum() + 1)
        expected = np.outer(posterior, in_toxic) + np.outer(1 - posterior, in_clean)
        rest = (fires - expected).astype(np.float32)
        together = rest.T @ rest
        spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
        correlation = np.clip(together / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(correlation.sum(1), 1)
        right, wrong = ((p @ given + 1) / (p.sum() + 2) for p in (posterior, 1 - posterior))
        odds = np.log(prior / (1 - prior)) + np.where(
            given > 0, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        odds = odds + fires @ (share * np.log(in_toxic / in_clean))
        odds += (1 - fires) @ (share * np.log((1 - in_toxic) / (1 - in_clean)))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_logistic(x: np.ndarray, target: np.ndarray, penalty: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft targets, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    vector = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        vector = x.T @ (x @ vector)
        vector /= np.linalg.norm(vector)
    step = 4 * len(x) / float(np.linalg.norm(x.T @ (x @ vector)))
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead))) - target
        slope = (x.T @ error.astype(np.float32)) / len(x) + penalty * np.append(ahead[:-1], 0).astype(np.float32)
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - weights)
        weights = new
    return weights[:-1].astype(float), float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that the whole text is toxic.

    A column of that name in the input is replaced. Null and empty texts have no
    pattern and get the score of a text without any.
    """
    others = [c for c in docs.columns if c != "score"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), "text")
    schema = StructType(rows.schema.fields[:1] + StructType.fromDDL("score double").fields)
    return (rows.mapInArrow(lambda batches: _score(batches, model), schema)
            .select(*(F.col("row").getField(c).alias(c) for c in others), "score"))


def _lexicon_hashes() -> np.ndarray:
    chunk = next(chunks(pa.array([" ".join(LEXICON)])))
    return find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES).hashes


def _patterns(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of a chunk's words and word beginnings, each with the text it is in."""
    words = find_words(chunk, LETTER_OR_DIGIT, LOWER_VALUES)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    yield words.hashes, text
    values = LOWER_VALUES[chunk.data]
    for n in PREFIXES:
        longer = np.flatnonzero(words.ends - words.starts > n)
        starts = words.starts[longer]
        yield mix(span_hashes(values, starts, starts + n) + np.uint64(n)), text[longer]


def _found(chunk: Chunk, table: HashTable) -> np.ndarray:
    """Pairs of text and pattern, once each, for the patterns in ``table``."""
    pairs = []
    for hashes, text in _patterns(chunk):
        pattern = table(hashes.view(np.int64))
        hit = np.flatnonzero(pattern >= 0)
        pairs.append((text[hit] << 32) | pattern[hit])
    return np.unique(np.concatenate(pairs))


def _count_patterns(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """In how many texts each pattern is: all patterns, or the wanted ones."""
    table = None if wanted is None else HashTable(wanted, np.arange(len(wanted)))
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            if table:
                pattern, n = np.unique(_found(chunk, table) & 0xFFFFFFFF, return_counts=True)
                pattern = wanted[pattern]
            else:
                hashes, text = (np.concatenate(x) for x in zip(*_patterns(chunk), strict=True))
                _, once = np.unique(mix(hashes + text.astype(np.uint64)), return_index=True)
                pattern, n = np.unique(hashes[once].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])


def _present(batches: Iterator[pa.RecordBatch], patterns: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = HashTable(patterns, np.arange(len(patterns)))
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            pairs = _found(chunk, table)
            n = chunk.last - chunk.first
            offsets = np.searchsorted(pairs >> 32, np.arange(n + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, (pairs & 0xFFFFFFFF).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(chunk.first, n), lists], ["toxic", "present"])


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    table = HashTable(model.patterns.view(np.int64), np.arange(len(model.patterns)))
    for batch in batches:
        odds = np.full(batch.num_rows, model.bias)
        for chunk in chunks(batch.column("text")):
            pairs = _found(chunk, table)
            odds[chunk.first:chunk.last] += np.bincount(pairs >> 32, model.weights[pairs & 0xFFFFFFFF], chunk.last - chunk.first)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))],
                                         ["row", "score"])
