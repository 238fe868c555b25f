"""Tokenised documents in files from which single documents can be read.

A file is a series of independent zstandard frames, one per document, each the
little-endian unsigned 32-bit token ids of one document.  Two skippable frames
follow: the doc_ids in ascending order, and a seek table in the public seekable
format, with the sizes and a checksum of every frame.  Any zstandard reader sees
the token stream; ``TokenFile`` decompresses only the documents asked for.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.llm.encoding import Encoder, runs_of
from lobbylens.llm.storage import saved
from lobbylens.sources.workspace import Workspace

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file; ids must come in ascending order.  The file gets its name only when it is whole."""

    def __init__(self, path: str, attempt: str, level: int = 3):
        self._system, self._path = _file_system(path)
        self._partial = f"{self._path}.{attempt}.partial"
        self._system.create_dir(self._path.rpartition("/")[0], recursive=True)
        self._out = self._system.open_output_stream(self._partial)
        self._packer = zstandard.ZstdCompressor(level=level)
        self._ids, self._entries = [], []

    def add(self, doc_id: int, tokens: bytes) -> None:
        packed = self._packer.compress(tokens)
        self._out.write(packed)
        self._ids.append(doc_id)
        self._entries.append((len(packed), len(tokens), _checksum(tokens)))

    def close(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        table = np.array(self._entries, ENTRY).tobytes()
        self._out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        self._out.write(struct.pack("<II", TABLE_MAGIC, len(table) + FOOTER.size) + table)
        self._out.write(FOOTER.pack(len(self._entries), CHECKSUMS, SEEKABLE_MAGIC))
        self._out.close()
        self._system.move(self._partial, self._path)


class TokenFile:
    """Reads documents of one file by position or by doc_id."""

    def __init__(self, path: str):
        system, path = _file_system(path)
        self._in = system.open_input_file(path)
        end = self._in.size()
        count, flags, magic = FOOTER.unpack(self._in.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} is no token file")
        at = end - FOOTER.size - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._in.read_at(count * ENTRY.itemsize, at), ENTRY)
        self.doc_ids = np.frombuffer(self._in.read_at(count * 8, at - 8 - count * 8), "<i8")
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])

    def tokens(self, position: int) -> bytes:
        """The ids of the document at ``position``, as little-endian 32-bit numbers."""
        entry = self.entries[position]
        packed = self._in.read_at(int(entry["packed"]), int(self.offsets[position]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(entry["size"]))
        if len(data) != entry["size"] or _checksum(data) != entry["check"]:
            raise ValueError(f"frame {position} is damaged")
        return data

    def document(self, doc_id: int) -> np.ndarray:
        position = int(np.searchsorted(self.doc_ids, doc_id))
        if position == len(self.doc_ids) or self.doc_ids[position] != doc_id:
            raise KeyError(doc_id)
        return np.frombuffer(self.tokens(position), "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, space: Workspace, end_id: int, by_word: bool = False) -> DataFrame:
    """Tokenise ``docs`` into files in ascending doc_id order; returns (shard, path, documents, tokens) per file.

    Texts are sorted by ranges of doc_id, and each range becomes one file, written
    by one task.  A task that is repeated replaces its file with the same one.
    ``end_id`` closes every document; a null or empty text has that id alone.  Rows
    without a doc_id are left out; rows that repeat a doc_id follow each other.
    ``tokenizer`` is a file path that every executor can read.  ``by_word`` encodes
    each distinct word once (see :class:`Encoder` for the tokenizers that allow it).
    """
    folder = space.table("tokens")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = Encoder.of(tokenizer, by_word), np.array([end_id], "<u4").tobytes()
        context, out, documents, tokens = TaskContext.get(), None, 0, 0
        shard = context.partitionId()
        path = f"{folder}/{shard:06d}.zst"
        for batch in batches:
            doc_ids, texts = batch["doc_id"].tolist(), [x or "" for x in batch["text"]]
            for run in runs_of(texts):
                for doc_id, ids in zip(doc_ids[run], encode(texts[run])):
                    out = out or TokenFileWriter(path, str(context.taskAttemptId()))
                    out.add(doc_id, ids + end)
                    documents, tokens = documents + 1, tokens + len(ids) // 4 + 1
        if out:
            out.close()
            yield pd.DataFrame({"shard": [shard], "path": [path], "documents": [documents], "tokens": [tokens]})

    ordered = (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return saved(ordered.mapInPandas(write, "shard int, path string, documents long, tokens long"), space, "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files of ``manifest``.

    ``start`` counts the ids of all documents before it.
    """
    # One row per file, so this window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                file = TokenFile(path)
                sizes = file.entries["size"].astype(np.int64) // 4
                starts = start + np.cumsum(sizes) - sizes
                yield pd.DataFrame({"doc_id": file.doc_ids, "start": starts, "n_tokens": sizes,
                                    "ids_crc32": [zlib.crc32(file.tokens(i)) for i in range(len(sizes))]})

    return files.repartition(max(1, manifest.count()), "shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
