"""Language identification with unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum, over all ways to cut it into pieces, of the product
of their probabilities; a forward pass over the word's bytes gives it without
listing them. A text's is the product over its words. Single bytes are pieces too,
so every word can be cut.

A long word's probability would leave a double's range, so beyond ``SHORT`` bytes the
pass goes on with logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.llm.piece_tokenizer import SPACE, PieceModel
from langpulse.llm.words import BYTE_VALUES, LETTER_OR_DIGIT, HashTable, chunks, find_words, ragged, span_hasher, span_hashes

SHORT = 20
UNDETERMINED = "und"

LETTER = LETTER_OR_DIGIT.copy()
LETTER[48:58] = False


class LanguageModel(NamedTuple):
    """Languages, the vocabulary as bytes, and each piece's probability by language (pieces x languages)."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray


def letter_pieces(model: PieceModel) -> list[bytes]:
    """The lower-case letter strings among a tokenizer's pieces, and every single byte."""
    longer = {piece.replace(SPACE, "").lower().encode() for piece in model.letters}
    return [bytes([b]) for b in range(256)] + sorted(piece for piece in longer if len(piece) > 1)


def train_language_model(docs: DataFrame, vocabulary: list[bytes]) -> LanguageModel:
    """Count the pieces of ``text`` by ``lang`` over all rows that have both.

    A piece counts wherever it occurs in a word, also where pieces overlap. The
    counts that reach the driver are bounded by the vocabulary and the languages.
    """
    counts = (docs.where("text is not null and lang is not null").select("lang", F.lower("text").alias("text"))
              .mapInArrow(lambda batches: _count_pieces(batches, vocabulary), "lang string, piece int, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(vocabulary), len(languages)), 0.5)
    table[counts["piece"], [languages.index(lang) for lang in counts["lang"]]] += counts["n"]
    return LanguageModel(languages, vocabulary, table / table.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, and ``score``, its posterior probability.

    Columns of these names in the input are replaced. A text that is null or has no
    letter is ``und`` with score 0, as is every text if nothing was learned. Equally
    likely languages: the first by name.
    """
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
                       F.when(has_letter, F.lower("text")).alias("text"))
    schema = StructType(rows.schema.fields[:1] + StructType.fromDDL("lang_pred string, score double").fields)
    scored = rows.mapInArrow(lambda batches: _identify(batches, model), schema)
    return scored.select(*(F.col("row").getField(c).alias(c) for c in others), "lang_pred", "score")


class PieceFinder:
    """Finds the pieces that end at each byte of a chunk's distinct words."""

    def __init__(self, pieces: list[bytes]):
        flat = BYTE_VALUES[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        self.longest = int(lengths.max())
        self.table = HashTable(span_hashes(flat, ends - lengths, ends).view(np.int64), np.arange(len(pieces)))

    def __call__(self, data: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Row ``n - 1``: the piece of ``n`` bytes that ends with each byte, or -1; ``place`` is the byte's place in its word."""
        hashes, at = span_hasher(BYTE_VALUES[data]), np.arange(len(data))
        out = np.full((min(self.longest, int(place.max()) + 1), len(data)), -1, np.int64)
        for n in range(1, len(out) + 1):
            inside = at[place >= n - 1]
            out[n - 1, inside] = self.table(hashes(inside - n + 1, inside + 1).view(np.int64))
        return out


def _distinct_words(chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and lengths of the distinct words, longest first, the bytes' places, and each occurrence's word and text."""
    words = find_words(chunk, LETTER)
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, lengths = words.starts[first], (words.ends - words.starts)[first]
    order = np.argsort(-lengths, kind="stable")
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    starts, lengths = starts[order], lengths[order]
    return chunk.data[ragged(starts, lengths)], lengths, ragged(np.zeros(len(starts), np.int64), lengths), back[which], text


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: list[bytes]) -> Iterator[pa.RecordBatch]:
    lookup, totals = PieceFinder(vocabulary), {}
    for batch in batches:
        names = batch.column("lang").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            data, lengths, place, which, text = _distinct_words(chunk)
            if not len(data):
                continue
            found = lookup(data, place)
            hit = found >= 0
            piece, word = found[hit], np.broadcast_to(np.repeat(np.arange(len(lengths)), lengths), found.shape)[hit]
            known, own = np.unique(names[chunk.first:chunk.last], return_inverse=True)
            own = own[text]
            for i in np.unique(own):
                times = np.bincount(which[own == i], minlength=len(lengths))
                total = totals.setdefault(known[i], np.zeros(len(vocabulary)))
                total += np.bincount(piece, times[word], len(vocabulary))
    for name, total in totals.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                          pa.array(total[seen].astype(np.int64))], ["lang", "piece", "n"])


def word_log_probabilities(found: np.ndarray, lengths: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """The forward pass: the logarithm of each word's probability, summed over all segmentations (words x languages).

    ``found`` has the pieces that end at each byte, by length; words come longest first.
    All words take a step together. The values of the last steps, as far back as the
    longest piece reaches, are all that is kept.
    """
    begin, depth = np.cumsum(lengths) - lengths, len(found) + 1
    out = np.zeros((len(lengths), probabilities.shape[1]))
    ahead = np.zeros((depth, *out.shape))
    ahead[0] = 1
    for end in range(1, lengths[0] + 1 if len(lengths) else 0):
        n_words = np.searchsorted(-lengths, -end, "right")
        if end == SHORT + 1:
            with np.errstate(divide="ignore"):
                ahead = np.log(ahead[:, :n_words])
        at = begin[:n_words] + end - 1
        pieces = found[:min(end, depth - 1), at]
        now = np.zeros((n_words, out.shape[1]))
        if end <= SHORT:
            for n, piece in enumerate(pieces, 1):
                has = np.flatnonzero(piece >= 0)
                now[has] += ahead[(end - n) % depth, has] * probabilities[piece[has]]
        else:
            before = ahead[(end - np.arange(1, len(pieces) + 1)) % depth, :n_words]
            before = np.where(pieces[:, :, None] >= 0, before, -np.inf)
            most = before.max(0)
            now = np.log((np.exp(before - most) * probabilities[pieces]).sum(0)) + most
        ahead[end % depth, :n_words] = now
        last = slice(np.searchsorted(-lengths, -end, "left"), n_words)
        out[last] = np.log(now[last]) if end <= SHORT else now[last]
    return out


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    lookup = PieceFinder(model.pieces)
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        known = batch.column("text").is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
        best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
        for chunk in chunks(batch.column("text")):
            data, lengths, place, which, text = _distinct_words(chunk)
            n = chunk.last - chunk.first
            total = np.zeros((n, len(model.languages)))
            if len(data) and model.languages:
                logs = word_log_probabilities(lookup(data, place), lengths, model.probabilities)
                for i in range(total.shape[1]):
                    total[:, i] = np.bincount(text, logs[which, i], n)
            own = np.flatnonzero(known[chunk.first:chunk.last])
            if len(own):
                best[own + chunk.first] = total[own].argmax(1)
                score[own + chunk.first] = 1 / np.exp(total[own] - total[own].max(1, keepdims=True)).sum(1)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names[best], pa.string()), pa.array(score)],
                                         ["row", "lang_pred", "score"])
