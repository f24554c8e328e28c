"""Byte-pair encoding and decoding from a vocabulary file, without its library.

A word's symbols form a doubly linked list, and a priority queue holds the
ranks of the merges that neighbouring symbols allow. The lowest rank is merged
first, the leftmost where ranks are equal; an entry whose symbols have changed
since it was queued is stale and is skipped. Decoding joins vocabulary strings.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tokens import WordMemory, byte_letters, default_tokenizer, words_of
from larkspur.llm.workers import map_batches
from larkspur.tables import read_table

DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string())])
DIGESTS_TYPE = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
IDS_TYPE = "doc_id long, ids array<long>, decoded string"


class BytePairCodec:
    """Encodes and decodes as a vocabulary file of this family describes it: NFC,
    white space dropped, small letters, words cut by the file's own pattern,
    bytes written as letters, a mark on a word's last symbol, no decoder."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_stream(name) as f:
            file = json.loads(f.read())
        model = file["model"]
        steps = [x["type"] for x in file["normalizer"]["normalizers"]]
        cut, marks = file["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or marks["type"] != "ByteLevel" or file["decoder"]:
            raise ValueError(f"{path} describes a vocabulary of another kind")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.strings = {i: s for s, i in self.vocabulary.items()}
        self.suffix = model["end_of_word_suffix"] or ""
        # By a pair's two ids in one number: the rank of its merge; by rank: the id it gives.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[self.vocabulary[left] << 32 | self.vocabulary[right]] = rank
            self.merged.append(self.vocabulary[left + right])
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        self.special_pattern = regex.compile(
            "(" + "|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True)) + ")")
        # Without added tokens nothing in a text is special.
        self.marker = min((s[0] for s in self.special), default="\0")
        self.word_pattern = regex.compile(cut["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.units = WordMemory(self._unit)

    def merge_word(self, word: str) -> list[int]:
        """Ids of one word, given in the letters that stand for its bytes."""
        ids = [self.vocabulary[c] for c in word[:-1]]
        ids.append(self.vocabulary[word[-1] + self.suffix])
        n, ranks = len(ids), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Queue entries are numbers too: the rank, then the place of the left symbol.
        queue = []
        for i in range(n - 1):
            rank = ranks.get(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                queue.append(rank << 32 | i)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n or ranks.get(ids[i] << 32 | ids[j]) != entry >> 32:
                continue  # stale: one of the two has been merged since
            ids[i], ids[j] = merged, _ = self.merged[entry >> 32], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(merged << 32 | ids[k])
                if rank is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(ids[h] << 32 | merged)
                if rank is not None:
                    heappush(queue, rank << 32 | h)
        return [x for x in ids if x >= 0]

    def _plain(self, text: str) -> list[int]:
        text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # a capital sigma has one small form here
        ids = []
        for word in self.word_pattern.findall(text):
            ids += self.merge_word(word.encode().decode("latin-1").translate(self.letters))
        return ids

    def _ids(self, text: str) -> list[int]:
        if self.marker not in text:
            return self._plain(text)
        out = []
        for part in self.special_pattern.split(text):
            out += [self.special[part]] if part in self.special else self._plain(part)
        return out

    def _unit(self, text: str) -> tuple[bytes, str]:
        ids = self._ids(text)
        return Unit((array("I", ids).tobytes(), "".join([" " + self.strings[i] for i in ids])))

    def encode(self, text: str | None) -> list[int]:
        """Ids of ``text``; none for a null or empty text."""
        return array("I", self.convert(text)[0]).tolist()

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings in a row, one space between them, special tokens too."""
        return " ".join([self.strings[i] for i in ids])

    def convert(self, text: str | None) -> tuple[bytes, str]:
        """The ids of ``text`` as bytes (little-endian, 32 bits each) and their decoded text."""
        if not text:
            return b"", ""
        units = list(map(self.units.__getitem__, words_of(text, self.marker)))
        return b"".join([u[0] for u in units]), "".join([u[1] for u in units])[1:]


class Unit(tuple):
    """A word's ids and decoded text; those of neighbouring words add up."""

    __slots__ = ()

    def __add__(self, other: Unit) -> Unit:
        return Unit((self[0] + other[0], self[1] + other[1]))


@cache
def codec(path: str) -> BytePairCodec:
    """One codec per worker and vocabulary file."""
    return BytePairCodec(path)


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = codec(path)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids, decoded = coder.convert(text.as_py())
            rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DIGESTS)],
                                             schema=DIGESTS)


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = codec(path)
    for batch in batches:
        ids = [coder.encode(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.list_(pa.int64())), pa.array([coder.decode(x) for x in ids])],
            ["doc_id", "ids", "decoded"])


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, the text's ids and the text decoded from them.

    A null text counts as empty and has no ids; null and repeated ids are kept.
    """
    return map_batches(_rows(docs, id_col, text_col), _coded, IDS_TYPE, vocabulary)


def coded_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests for the ids and the decoded text."""
    return map_batches(_rows(docs, id_col, text_col), _digests, DIGESTS_TYPE, vocabulary)


def document_codes(spark: SparkSession, data: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the ids of every text of ``documents`` and of the text decoded from them."""
    return coded_digests(read_table(spark, data, "documents"), vocabulary or default_tokenizer())
