"""SentencePiece encoding and decoding, with giant documents cut into chunks.

The encoding of a text is its segmentation into pieces with the greatest sum of piece
scores. Where a giant document is cut, a piece may reach across; by how many characters
is the state at the cut. Each chunk yields the matrix of its best scores from every state
at its start to every state at its end. Matrices combine associatively (greatest sum
instead of sum of products), which gives the best state at every cut; then each chunk is
segmented on its own between its two states.

Scores of a unigram model are taken as they are. A model of ranked merges has ranks for
scores; they are turned into log-probabilities by Zipf's law, so its ids are those of the
best segmentation into its pieces, not of its merges. Both decode to the same text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import read

#: Characters in a chunk; longer texts are cut.
CHUNK = 16_384
#: What an unknown character scores below the rarest piece.
UNKNOWN_PENALTY = 10.0
_models: dict[str, PieceModel] = {}


class PieceModel:
    """A model file's pieces with log-probabilities, and the library's processor for them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        normal = [p for p in proto.pieces if p.type == p.NORMAL]
        if proto.trainer_spec.model_type != proto.trainer_spec.UNIGRAM:
            for rank, piece in enumerate(normal):
                piece.score = -math.log((rank + 10) * math.log(len(normal) + 1))
            proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        # A text's leading blank is put there by the caller, as chunks must not get one.
        self.dummy_prefix, proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.add_dummy_prefix, False
        self.scores = {p.piece.replace("▁", " "): p.score for p in normal}
        self.longest = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.processor = SentencePieceProcessor()
        self.processor.load_from_serialized_proto(proto.SerializeToString())

    def prepared(self, text: str) -> str:
        return f" {text}" if text and self.dummy_prefix else text

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def gives(self, ids: list[list[int]], texts: list[str]) -> pa.Array:
        """For each prepared text, or part of one, whether its ids decode to it."""
        return pa.array([a == b for a, b in zip(self.processor.decode(ids, num_threads=1), texts)], pa.bool_())

    def decode(self, ids: list[list[int]]) -> list[str]:
        skip = 1 if self.dummy_prefix else 0
        return [text[skip:] for text in self.processor.decode(ids, num_threads=1)]

    def crossed(self, text: str, at: int) -> bool:
        """Whether any piece could lie across the position."""
        return any(text[a:b] in self.scores for a in range(max(0, at - self.longest + 1), at)
                   for b in range(at + 1, min(len(text), a + self.longest) + 1))

    def best(self, text: str, start: int, end: int, last: int) -> dict[int, float]:
        """Best scores from `start` to each position from `end` on, by pieces that start before `end`, up to `last`."""
        score = [-math.inf] * (last + 1)
        score[start] = 0.0
        for a in range(start, end):
            if score[a] > -math.inf:
                for b in range(a + 1, min(last, a + self.longest) + 1):
                    piece = self.scores.get(text[a:b], self.unknown if b == a + 1 else None)
                    if piece is not None and score[a] + piece > score[b]:
                        score[b] = score[a] + piece
        return {b - end: score[b] for b in range(end, last + 1)}

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Matrix of a chunk of `length` characters, given with those that follow: best score from state to state.

        Where no piece can lie across a position, all segmentations meet, so what lies
        between two such positions adds the same to every entry and is left out.
        """
        states = self.longest
        matrix = np.full((states, states), -np.inf)
        last = min(len(text), length + states - 1)
        free = (p for p in range(states, length) if not self.crossed(text, p))
        first = next(free, None)
        if first is None:
            # A piece may also reach over the whole of a short chunk.
            for i in range(min(states, last + 1)):
                for j, score in self.best(text, i, length, last).items():
                    matrix[i, j] = score
            return matrix
        final = next(p for p in range(length - 1, first - 1, -1) if p == first or not self.crossed(text, p))
        tail = self.best(text, final, length, last)
        for i in range(states):
            head = self.best(text, i, first, first)[0]
            for j, score in tail.items():
                matrix[i, j] = head + score
        return matrix


def model(path: str) -> PieceModel:
    """The worker's model of a file, loaded once."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def combine(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Best scores through two consecutive stretches, for stacks of matrices."""
    return np.max(one[..., :, :, None] + two[..., None, :, :], axis=-2)


def prefixes(matrices: np.ndarray) -> np.ndarray:
    """The combination of the first 1, 2, ... matrices, by pairs (combining is associative)."""
    if len(matrices) < 2:
        return matrices
    pairs = prefixes(combine(matrices[:-1:2], matrices[1::2]))
    out = matrices.copy()
    out[1::2] = pairs[:len(matrices) // 2]
    later = matrices[2::2]
    out[2::2] = combine(pairs[:len(later)], later)
    return out


def states(matrices: np.ndarray) -> list[int]:
    """The state at the start of each chunk, and at the end of the last, on the best way through all."""
    through = prefixes(matrices)
    path = [0]
    for k in range(len(matrices) - 1, 0, -1):
        path.append(int(np.argmax(through[k - 1][0] + matrices[k][:, path[-1]])))
    return [0, *path[::-1]]


def _lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))))


def _runs(texts: list[str], characters: int = 1_000_000) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0


def encode(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, text_hash, ids, exact) for each row of `docs` (doc_id, text) by the model file `path`.

    A null text is an empty one and has no ids. text_hash is Spark's xxhash64 of the text, `exact`
    tells whether the ids decode to the very text; each task decodes what it has just encoded.
    Rows that repeat an id, or lack one, are encoded like others; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some = batch.slice(i, 256)
                texts = [pieces.prepared(t) for t in some.column(3).to_pylist()]
                ids = pieces.encode(texts)
                yield pa.RecordBatch.from_arrays([some.column(1), some.column(2), _lists(ids), pieces.gives(ids, texts)],
                                                 ["doc_id", "text_hash", "ids", "exact"])

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int64()),
                        ("text", pa.string()), ("length", pa.int32()), ("matrix", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            for row, doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = pieces.prepared(text)
                for n, at in enumerate(range(0, len(text), chunk)):
                    part = text[at:at + chunk + pieces.longest]
                    matrix = pieces.transfer(part, min(chunk, len(text) - at))
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "text_hash": text_hash, "n": n, "text": part,
                                                       "length": min(chunk, len(text) - at), "matrix": matrix.tobytes()}], schema)

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        matrices = np.stack([np.frombuffer(m, np.float64) for m in table.column("matrix").to_pylist()])
        size = math.isqrt(matrices.shape[1])
        path_ = states(matrices.reshape(-1, size, size))
        return pa.table({"row": table.column("row"), "n": table.column("n"), "enter": pa.array(path_[:-1], pa.int32()),
                         "leave": pa.array(path_[1:], pa.int32())})

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            rows = batch.to_pylist()
            own = [r["text"][r["enter"]:r["length"] + r["leave"]] for r in rows]
            for run in _runs(own):
                ids = pieces.encode(own[run])
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[run] for c in ("row", "doc_id", "text_hash", "n")), _lists(ids),
                                                  pieces.gives(ids, own[run])], ["row", "doc_id", "text_hash", "n", "ids", "exact"])

    giant = F.length("text") > chunk
    chunks = docs.where(giant).mapInArrow(
        cut, "row long, doc_id long, text_hash long, n long, text string, length int, matrix binary").checkpoint()
    ways = chunks.select("row", "n", "matrix").groupBy("row").applyInArrow(scan, "row long, n long, enter int, leave int")
    parts = chunks.drop("matrix").join(ways, ["row", "n"]).mapInArrow(
        backtrace, "row long, doc_id long, text_hash long, n long, ids array<int>, exact boolean")
    joined = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                                      F.sort_array(F.collect_list(F.struct("n", "ids"))).alias("parts"), F.every("exact").alias("exact"))
    return docs.where(~giant).mapInArrow(whole, "doc_id long, text_hash long, ids array<int>, exact boolean").unionByName(
        joined.select("doc_id", "text_hash", F.flatten("parts.ids").alias("ids"), "exact"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, text_hash, ids, text): the rows of encode() with their texts again.

    The model has one sign for the blank and for U+2581, which decodes as a blank.
    """
    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in (whole.slice(i, 256) for whole in batches for i in range(0, whole.num_rows, 256)):
            texts = pieces.decode(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "text_hash", "ids", "text"])

    return encoded.select("doc_id", "text_hash", "ids").mapInArrow(back, "doc_id long, text_hash long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Piece ids of the stored documents, and whether they decode to the very text."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode(read(spark, tables, "documents"), path).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")
