"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words of a chunk of texts are encoded together. All their symbols lie in one
flat array; in each round every word finds its best pair, merges it, and the array
is compacted, until no word has a pair left. Words that were encoded before are
looked up, so a word costs one search however often it occurs.

A round merges a pair wherever it stands in the word, from the left, which is what
merging one pair at a time gives as long as each piece ranks below the pieces it is
made of. Pieces for which that fails are merged at one place a round. Texts are cut
into words where no piece of the vocabulary can cross: before a space that follows
another character, and between characters that no piece holds side by side.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse.llm.words import BYTE_VALUES, Chunk, HashTable, chunks, ragged, span_hashes

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
KEPT_WORDS = 300_000
"""Encoded words that a task remembers; it starts anew beyond that."""


class PieceModel:
    """A BPE vocabulary with byte fallback, from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if (proto.trainer_spec.model_type != 2 or spec.precompiled_charsmap or spec.remove_extra_whitespaces
                or not (spec.add_dummy_prefix and spec.escape_whitespaces and proto.trainer_spec.byte_fallback)):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        self.begin, self.end = (next(i for i, p in enumerate(pieces) if p[0] == mark) for mark in ("<s>", "</s>"))
        self.bytes = np.zeros(256, np.int64)
        decoded = []
        for i, (piece, _, kind) in enumerate(pieces):
            if kind == BYTE:
                self.bytes[int(piece[3:5], 16)] = i
            decoded.append(bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL else
                           " ⁇ ".encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode())
        self.lengths = np.array([len(d) for d in decoded])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(decoded), np.uint8)
        self.opens_with_space = np.array([d[:1] == b" " and p[2] == NORMAL for d, p in zip(decoded, pieces, strict=True)])

        normal = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
        single = {ord(piece): i for piece, i in normal.items() if len(piece) == 1}
        self.chars = HashTable(np.array([*single]), np.array([*single.values()]))
        self.letters = [piece for piece in normal if piece.replace(SPACE, "").isalpha()]
        scores = np.array([p[1] for p in pieces])
        self.rank = np.searchsorted(np.unique(-scores), -scores)
        pairs = [(normal[p[:k]], normal[p[k:]], i) for p, i in normal.items() for k in range(1, len(p))
                 if p[:k] in normal and p[k:] in normal]
        left, right, merged = np.array(pairs).T
        self.one_at_a_time = np.bincount(self.rank[merged], minlength=len(pieces) + 1) < 0
        for part in (left, right):
            early = self.rank[merged] <= self.rank[part]
            self.one_at_a_time[self.rank[part[early]]] = True
        ties = np.bincount(self.rank[list(normal.values())], minlength=len(pieces) + 1) > 1
        self.one_at_a_time |= ties
        self.pairs = HashTable((left << 32) | right, merged)
        beside = {(ord(a), ord(b)) for p in normal for a, b in zip(p, p[1:])}
        self.beside = HashTable(np.array([(a << 32) | b for a, b in beside]), np.ones(len(beside), np.int64))


def merge_words(model: PieceModel, text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words of ``text`` that begin at ``starts``: all ids, and each word's number of ids."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.zeros(len(codes), np.int64)
    word[starts] = 1
    word = np.cumsum(word) - 1
    cut = np.ones(len(codes), bool)
    cut[1:] = (word[1:] != word[:-1]) | (model.beside((codes[:-1] << 32) | codes[1:]) < 0)
    part = np.cumsum(cut) - 1
    symbols = model.chars(codes)
    symbols[symbols < 0] = -1 - codes[symbols < 0]
    place = np.arange(len(codes))
    done_at, done_symbols = [], []
    while len(symbols):
        merged = np.full(len(symbols), -1, np.int64)
        near = np.flatnonzero((part[1:] == part[:-1]) & (symbols[1:] >= 0) & (symbols[:-1] >= 0))
        merged[near] = model.pairs((symbols[near] << 32) | symbols[near + 1])
        rank = np.where(merged >= 0, model.rank[merged], len(model.rank))
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sizes = np.diff(np.append(first, len(part)))
        best = np.repeat(np.minimum.reduceat(rank, first), sizes)
        active = best < len(model.rank)
        done_at.append(place[~active])
        done_symbols.append(symbols[~active])
        hit = np.flatnonzero(active & (rank == best))
        if not len(hit):
            break
        single = model.one_at_a_time[best[hit]]
        later = np.concatenate([[False], part[hit[1:]] == part[hit[:-1]]])
        hit = hit[~(single & later)]
        new_run = np.concatenate([[True], np.diff(hit) > 1])
        run_start = np.flatnonzero(new_run)
        hit = hit[(np.arange(len(hit)) - np.repeat(run_start, np.diff(np.append(run_start, len(hit))))) % 2 == 0]
        symbols[hit] = merged[hit]
        active[hit + 1] = False
        symbols, part, place = symbols[active], part[active], place[active]
    at, symbols = np.concatenate(done_at), np.concatenate(done_symbols)
    order = np.argsort(at)
    at, symbols = at[order], symbols[order]
    unknown = np.flatnonzero(symbols < 0)
    lengths = np.ones(len(symbols), np.int64)
    spelled = [chr(-1 - s).encode() for s in symbols[unknown]]
    lengths[unknown] = [len(s) for s in spelled]
    ids = np.repeat(symbols, lengths)
    ids[np.repeat(symbols < 0, lengths)] = model.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, np.bincount(word[at], lengths, len(starts)).astype(np.int64)


class Encoder:
    """Encodes chunks of texts and remembers the words it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, and where each text's ids begin and end; without begin and end marks."""
        data, offsets = chunk.data, chunk.offsets
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        added = np.zeros(len(offsets), np.int64)
        added[filled + 1] = 1
        offsets = offsets + np.cumsum(added)
        mark = np.frombuffer(SPACE.encode(), np.uint8)
        marks = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))
        if len(marks):
            data[marks] = 32
            keep = np.ones(len(data), bool)
            keep[marks + 1] = keep[marks + 2] = False
            offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
            data = data[keep]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[offsets[:-1][filled]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        words, first, which = np.unique(span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != words[inside]
        if new.any():
            if len(self.known) > KEPT_WORDS:
                self._forget()
                new[:] = True
            self._learn(data, starts[first[new]], ends[first[new]], words[new])
            place = np.searchsorted(self.known, words)
        place = place[which]
        n = self.n[place]
        bounds = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, offsets)]
        return self.ids[ragged(self.at[place], n)], bounds

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> None:
        sizes = ends - starts
        own = data[ragged(starts, sizes)]
        first_char = (np.cumsum((own & 0xC0) != 0x80) - 1)[np.cumsum(sizes) - sizes]
        ids, n = merge_words(self.model, own.tobytes().decode().replace(" ", SPACE), first_char)
        at = np.cumsum(n) - n + len(self.ids)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.known, order = (x := np.concatenate([self.known, words])), np.argsort(x)
        self.known = self.known[order]
        self.at, self.n = np.concatenate([self.at, at])[order], np.concatenate([self.n, n])[order]


def _each_wrong_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_ids(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of ids: pieces joined, marks dropped, without the one space that encoding adds."""
    lengths = model.lengths[ids]
    data = model.flat[ragged(model.starts[ids], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
    out = []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        own = ids[bounds[i]:bounds[i + 1]]
        first = own[:1] if len(own) and model.lengths[own[0]] else own[model.lengths[own] > 0][:1]
        text = data[a + int(len(first) and model.opens_with_space[first[0]]):b].tobytes()
        try:
            text.decode()
        except UnicodeDecodeError:
            codecs.register_error("each_wrong_byte", _each_wrong_byte)
            text = text.decode(errors="each_wrong_byte").encode()
        out.append(text)
    return out


def load_model(path: str) -> PieceModel:
    """Read a model file on the driver; the vocabulary (about 7 MB) travels with the tasks."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``ids`` of each row: its text's piece ids with the begin and end marks. A null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _run(batches, model, _id_lists),
        StructType([docs.schema["doc_id"]] + StructType.fromDDL("ids array<int>").fields))


def token_digests(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each text, decode its ids again, and return ``doc_id``, ``n_tokens`` and SHA-256 digests of both."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _run(batches, model, _digests),
        StructType([docs.schema["doc_id"]]
                   + StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string").fields))


def _run(batches: Iterator[pa.RecordBatch], model: PieceModel, result) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            ids, bounds = encoder.encode(chunk)
            n = len(bounds) - 1
            marked = np.full(len(ids) + 2 * n, encoder.model.begin, np.int32)
            bounds = bounds + 2 * np.arange(n + 1)
            marked[bounds[1:] - 1] = encoder.model.end
            inner = np.ones(len(marked), bool)
            inner[bounds[1:] - 1] = inner[bounds[:-1]] = False
            marked[inner] = ids
            columns = result(encoder.model, marked, bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, n), *columns.values()],
                                             ["doc_id", *columns])


def _id_lists(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    return {"ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)}


def _digests(model: PieceModel, ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    sha = lambda data: hashlib.sha256(data).hexdigest()
    raw = ids.astype("<u4").tobytes()
    return {"n_tokens": pa.array(np.diff(bounds)),
            "ids_sha256": pa.array([sha(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
            "decoded_sha256": pa.array([sha(text) for text in decode_ids(model, ids, bounds)])}


def decode_documents(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``text`` of each row of ``doc_id`` and ``ids``. Null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
            texts = decode_ids(model, ids, bounds - bounds[0])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t.decode() for t in texts])], ["doc_id", "text"])

    return tokens.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        decode, StructType([tokens.schema["doc_id"]] + StructType.fromDDL("text string").fields))
