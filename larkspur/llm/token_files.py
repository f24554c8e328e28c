"""Token ids in compressed files whose documents can be read one by one.

A file is a row of independent zstandard frames, one per document (several for
a very long one), each with its own checksum. Two skippable frames close it:
an index of document ids and the seek table of the public seekable zstandard
format. Any zstandard tool can thus decompress the whole file, and
``TokenFile`` finds and decompresses only the documents asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.ordering import deal_by_range, with_range
from larkspur.llm.tokens import default_tokenizer, text_encoder
from larkspur.llm.workers import map_batches, shuffle_partitions
from larkspur.session import work_dir
from larkspur.tables import read_table

# Magic numbers of the seekable format: skippable frames and the end of the seek table.
INDEX_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("frames", "<u4")])
FRAME_BYTES = 4 << 20

MANIFEST = "shard int, path string, n_docs long, n_tokens long"
CONTENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes documents' ids to an open output stream."""

    def __init__(self, out):
        self.out, self.seek, self.index = out, [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        pieces = range(0, len(ids), FRAME_BYTES)
        for at in pieces:
            piece = ids[at:at + FRAME_BYTES]
            packed = self.packer.compress(piece)
            self.out.write(packed)
            self.seek.append((len(packed), len(piece), xxhash.xxh64_intdigest(piece) & 0xFFFFFFFF))
        self.index.append((doc_id or 0, doc_id is not None, len(pieces)))

    def finish(self) -> None:
        index = np.array(self.index, INDEX_ENTRY).tobytes()
        seek = np.array(self.seek, SEEK_ENTRY).tobytes()
        end = struct.pack("<IBI", len(self.seek), WITH_CHECKSUMS, SEEK_END)
        self.out.write(struct.pack("<II", INDEX_FRAME, len(index)) + index)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(seek) + len(end)) + seek + end)


class TokenFile:
    """Reads documents' ids from a file; only the frames asked for are decompressed."""

    def __init__(self, path: str):
        self.files, name = fs.FileSystem.from_uri(path)
        self.file = self.files.open_input_file(name)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_END:
            raise ValueError(f"{path} has no seek table")
        at = size - 9 - n * SEEK_ENTRY.itemsize
        self.seek = np.frombuffer(self.file.read_at(n * SEEK_ENTRY.itemsize, at), SEEK_ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.seek["packed"], dtype=np.int64)])
        at = int(self.offsets[-1])
        _, length = struct.unpack("<II", self.file.read_at(8, at))
        self.index = np.frombuffer(self.file.read_at(length, at + 8), INDEX_ENTRY)
        self.first = np.concatenate([[0], np.cumsum(self.index["frames"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def close(self) -> None:
        self.file.close()

    def __len__(self) -> int:
        return len(self.index)

    def doc_id(self, i: int) -> int | None:
        return int(self.index["doc_id"][i]) if self.index["known"][i] else None

    def ids(self, i: int) -> bytes:
        """Ids of the ``i``-th document, checked against the seek table."""
        out = []
        for k in range(int(self.first[i]), int(self.first[i + 1])):
            packed = self.file.read_at(int(self.seek["packed"][k]), int(self.offsets[k]))
            piece = self.unpacker.decompress(packed)
            if xxhash.xxh64_intdigest(piece) & 0xFFFFFFFF != self.seek["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            out.append(piece)
        return b"".join(out)

    def find(self, doc_ids: Iterable[int]) -> dict[int, bytes]:
        """Ids of the documents named, those that this file has."""
        at = np.flatnonzero(np.isin(self.index["doc_id"], list(doc_ids)) & (self.index["known"] == 1))
        return {self.doc_id(i): self.ids(i) for i in at.tolist()}


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str,
                 end_id: int | None) -> Iterator[pa.RecordBatch]:
    """One file per task. It gets its final name when it is complete, so a task
    that is repeated after a failure leaves one whole file."""
    encoder = text_encoder(tokenizer)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    shard = TaskContext.get().partitionId()
    files, root = fs.FileSystem.from_uri(folder)
    name, draft = f"{root}/tokens-{shard:06d}.zst", f"{root}/_draft-{shard:06d}-{uuid.uuid4().hex}"
    writer, out, n_tokens = None, None, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            if writer is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(draft)
                writer = TokenFileWriter(out)
            ids = encoder.encode(text.as_py()) + end
            writer.add(doc_id.as_py(), ids)
            n_tokens += len(ids) // 4
    if writer is not None:
        writer.finish()
        out.close()
        files.move(draft, name)
        row = {"shard": [shard], "path": [f"{folder}/tokens-{shard:06d}.zst"],
               "n_docs": [len(writer.index)], "n_tokens": [n_tokens]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("path", pa.string()),
                                                         ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text", n_files: int | None = None) -> DataFrame:
    """Write every document's ids to files in ``folder``, in ascending id order.

    Returns one row per file: its number (files follow the id order), path,
    documents and tokens. ``end_id`` is added after each document. A null text
    counts as empty; a null id sorts first and stays null; rows with equal ids
    are all written. An empty table writes no file.
    """
    n = n_files or shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    dealt = deal_by_range(with_range(rows, "doc_id", n, "range"), "range", n, "doc_id").select("doc_id", "text")
    # One row per file comes back to the driver.
    manifest = map_batches(dealt, _write_shard, MANIFEST, folder, tokenizer, end_id).collect()
    return docs.sparkSession.createDataFrame(sorted(manifest), MANIFEST)


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            file, start, rows = TokenFile(row["path"]), row["start"], []
            for i in range(len(file)):
                ids = file.ids(i)
                rows.append((file.doc_id(i), start, len(ids) // 4, zlib.crc32(ids)))
                start += len(ids) // 4
            file.close()
            for at in range(0, len(rows), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                                  zip(zip(*rows[at:at + 100_000]), schema)], schema=schema)


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Per document: its id, the ids before it in all files, its own number of ids
    and their CRC-32, all from the files of ``manifest``."""
    files, start = [], 0
    for row in sorted(manifest.collect()):
        files.append((row.path, start))
        start += row.n_tokens
    listed = spark.createDataFrame(files, "path string, start long")
    return map_batches(listed.repartition(max(1, len(files))), _read_shards, CONTENTS)


def document_token_files(spark: SparkSession, data: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` (each closed by id 1) to token files and
    describe what the files hold, document by document."""
    folder = work_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, data, "documents"), folder,
                                 tokenizer or default_tokenizer(), end_id=1)
    return read_token_files(spark, manifest)
