"""Token ids of documents in compressed files that give any document back on its own.

A store is a folder of three Parquet tables. `blocks` holds runs of documents in
ascending doc_id order: `payload` is one zstandard frame after another, one for
each document, and the index beside it lists the documents' ids, where each frame
starts and how many tokens it holds. All frames share one dictionary, trained on
the ids of short documents, which alone could hardly be compressed; `dictionary`
keeps it with its SHA-256, which each block repeats. `parts` has the number of
tokens before each part of the store.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.tables import read, sample_by_id
from transitlens.plans.storage import new_run_folder, write_table

#: The dictionary is trained on at most this many documents of at most so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1500, 8000
DICTIONARY_BYTES = 65536
#: Compressed bytes after which a block ends.
BLOCK_BYTES = 1 << 20
#: Pieces, and words, whose ids a worker remembers.
REMEMBERED = 800_000
#: A blank that follows white space.
AFTER_SPACE = re.compile(r" (?<=\s )")

BLOCKS = ("part int, block long, dictionary string, bytes_per_id int, doc_ids array<long>, offsets array<long>, "
          "n_tokens array<long>, payload binary")
_encoders: dict[str, Encoder] = {}


#: Byte-level models spell bytes as characters: these as themselves, all others from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPELLING = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_BLANK, _NEWLINE = chr(_SPELLING[32]), chr(_SPELLING[10])


class Remembered(dict):
    """The ids of pieces of text, found when a piece is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.find(piece)
        return ids


class Encoder:
    """Ids of whole texts by a tokenizer file, as little-endian unsigned integers.

    A byte-level tokenizer never joins a blank with what stands before it, so a text
    can be cut before its single blanks and each different piece encoded once. Pieces
    of Latin letters, digits and signs are cut into the tokenizer's words, and its
    model is asked once for each of those; other pieces go through the tokenizer whole.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    PLAIN = re.compile(r"[\n!-~\u00c0-\u024f]+").fullmatch

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(self.tokenizer.to_str())
        split, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
        self.separable = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                          and not split.get("add_prefix_space") and not spec["normalizer"]
                          and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added))
        self.added = [t["content"] for t in added]
        self.known = Remembered(self._piece)
        self.words = Remembered(self._word)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _word(self, word: str) -> bytes:
        if word.isascii():  # the quick way for most
            spelled = word.replace(" ", _BLANK).replace("\n", _NEWLINE)
        else:
            spelled = word.encode().decode("latin-1").translate(_SPELLING)
        return self._ids(spelled)

    def _ids(self, spelled: str) -> bytes:
        return array(self.dtype.char, [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece that follows a blank."""
        if not self.PLAIN(piece):
            return self._encode([f" {piece}"])[0]
        if piece.isalpha():
            return self._ids(_BLANK + piece) if piece.isascii() else self._word(f" {piece}")
        if piece[-1] in ",.;:!?" and piece[:-1].isalpha():  # most others: a word and a sign
            return self.known[piece[:-1]] + self.words[piece[-1]]
        return b"".join([self.known[w[1:]] if w[0] == " " and w[1:].isalpha() else self.words[w]
                         for w in self.WORDS.findall(f" {piece}")])

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = [b""] * len(texts)
        cut, whole = [], []
        for i, text in enumerate(texts):
            # A blank after white space, or at the start, may belong to a longer run.
            if (self.separable and text and not text.startswith(" ") and not AFTER_SPACE.search(text)
                    and not any(t in text for t in self.added)):
                cut.append((i, text.split(" ")))
            elif text:
                whole.append(i)
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        for remembered in (self.known, self.words):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        for (i, pieces), first in zip(cut, self._encode([pieces[0] for _, pieces in cut])):
            out[i] = first + b"".join(map(self.known.__getitem__, islice(pieces, 1, None)))
        return out


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _groups(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the ids of a fixed sample of short documents (empty if they are too few)."""
    short = sample_by_id(docs, "doc_id", SAMPLE_DOCUMENTS).where(F.length("text").between(1, SAMPLE_CHARACTERS))
    # The limit counts only where an id stands in many rows.
    sample = short.orderBy(F.xxhash64("doc_id", "text"), "text").select("text").limit(SAMPLE_DOCUMENTS).collect()
    ids = encoder(tokenizer).encode([row.text for row in sample])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to learn from
        return b""


def _write_blocks(tokenizer: str, dictionary: bytes, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, name = TaskContext.get().partitionId(), 0, hashlib.sha256(dictionary).hexdigest()
        coder = encoder(tokenizer)
        shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(level=3, **shared)
        end = np.array([end_id], coder.dtype).tobytes()
        ids, lengths, frames, size = [], [], [], 0

        def full() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])[:-1]
            row = {"part": part, "block": block, "dictionary": name, "bytes_per_id": coder.dtype.itemsize,
                   "doc_ids": ids, "offsets": offsets.tolist(), "n_tokens": lengths, "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int64()), ("dictionary", pa.string()), ("bytes_per_id", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                ("payload", pa.binary())]))

        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in _groups(batch.column(1).fill_null("").to_pylist()):
                for encoded in coder.encode(texts):
                    frames.append(compressor.compress(encoded + end))
                    ids.append(doc_ids[at])
                    lengths.append(len(encoded) // coder.dtype.itemsize + 1)
                    size, at = size + len(frames[-1]), at + 1
                    if size >= BLOCK_BYTES:
                        yield full()
                        ids, lengths, frames, size, block = [], [], [], 0, block + 1
        if ids:
            yield full()
    return write


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> str:
    """Write the token ids of `docs` (doc_id, text) as a store in a new folder, in ascending doc_id order.

    Each document ends with `end_id`; a null text is an empty one. Rows that repeat a doc_id
    are all kept, ordered by text; rows without an id come first. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_table(ordered.mapInArrow(_write_blocks(tokenizer, dictionary, end_id), BLOCKS), f"{folder}/blocks")
    spark = docs.sparkSession
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    write_table(parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")), f"{folder}/parts")
    row = (hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))
    write_table(spark.createDataFrame([row], "sha256 string, dictionary binary").coalesce(1), f"{folder}/dictionary")
    return folder


def _frames(blocks: Iterator[pa.RecordBatch], dictionary: bytes, wanted: set[int] | None = None) -> Iterator[tuple]:
    """(block row, doc_id, token position in the block, ids) of each document, or of the wanted ones."""
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    name, decompressor = hashlib.sha256(dictionary).hexdigest(), zstandard.ZstdDecompressor(**shared)
    for batch in blocks:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            if row["dictionary"].as_py() != name:
                raise ValueError("the block was written with another dictionary")
            payload, width = memoryview(row["payload"].as_buffer()), row["bytes_per_id"].as_py()
            offsets = [*row["offsets"].as_py(), len(payload)]
            lengths = row["n_tokens"].as_py()
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for j, doc_id in enumerate(row["doc_ids"].as_py()):
                if wanted is None or doc_id in wanted:
                    ids = np.frombuffer(decompressor.decompress(payload[offsets[j]:offsets[j + 1]]), f"<u{width}")
                    yield row, doc_id, int(starts[j]), ids


def _dictionary(spark: SparkSession, folder: str) -> bytes:
    return bytes(spark.read.parquet(f"{folder}/dictionary").first().dictionary)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, ids) of a few documents; only their frames are decompressed."""
    dictionary, wanted = _dictionary(spark, folder), set(doc_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_id, _, ids in _frames(batches, dictionary, wanted):
            yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int64)])], ["doc_id", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks").where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted))))
    return blocks.mapInArrow(decode, "doc_id long, ids array<long>")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each stored document, all from the files.

    start counts the ids of all documents before it; ids_crc32 is the unsigned CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """
    dictionary = _dictionary(spark, folder)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        names = ["part", "block", "doc_id", "position", "n_tokens", "ids_crc32"]
        for row, doc_id, position, ids in _frames(batches, dictionary):
            rows.append((row["part"].as_py(), row["block"].as_py(), doc_id, position, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    blocks = spark.read.parquet(f"{folder}/blocks")
    found = blocks.mapInArrow(check, "part long, block long, doc_id long, position long, n_tokens long, ids_crc32 long")
    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum(tokens).over(before), F.lit(0)).alias("in_part"))
    starts = starts.join(spark.read.parquet(f"{folder}/parts"), "part").select("part", "block", (F.col("start") + F.col("in_part")).alias("block_start"))
    return found.join(F.broadcast(starts) if starts.count() < 1_000_000 else starts, ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("position")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of the stored documents and report them as read back from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = write_store(read(spark, tables, "documents"), new_run_folder(spark, "token-files"), tokenizer)
    return read_index(spark, folder)
