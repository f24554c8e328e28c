"""Fingerprints of documents by the phrases a Lempel-Ziv compressor would learn.

A text is read once from the left and cut into dictionary phrases: each is the
longest phrase met before plus one character. Texts that would help compress
each other share many phrases. A fingerprint keeps the least hash of the phrase
set in each of a fixed number of hash ranges, and the share of equal entries of
two fingerprints estimates the share of phrases that their texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.ordering import deal_by_range, with_range
from larkspur.llm.shingles import span_hashes
from larkspur.llm.workers import map_batches, shuffle_partitions
from larkspur.tables import read_table

# Entries of a fingerprint; each is kept as 16 bits, four hexadecimal digits.
ENTRIES = 128
FINGERPRINTS_TYPE = "doc_id long, n_chars long, fingerprint string"
EDITS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                   ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                   ("near_edited", pa.float64()), ("near_next", pa.float64())])
EDITS_TYPE = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def read_phrases(text: str, phrases: set[str]) -> str:
    """Add the phrases of ``text`` to ``phrases``; returns what follows the last
    complete one, with which a next part goes on."""
    phrase, add = "", phrases.add
    for c in text:
        phrase += c
        if phrase not in phrases:
            add(phrase)
            phrase = ""
    return phrase


def sketch(phrases: set[str], rest: str = "") -> np.ndarray:
    """The fingerprint of a phrase set: 16 bits of the least hash in each range.

    ``rest`` counts as a phrase too. A range without phrases takes the entry of
    the next one that has some, so short texts compare as well. Without any
    phrase all entries are 0.
    """
    listed = [*phrases, rest] if rest and rest not in phrases else list(phrases)
    if not listed:
        return np.zeros(ENTRIES, np.uint16)
    codes = np.frombuffer("".join(listed).encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, listed), np.int64, len(listed)))
    hashes = np.sort(span_hashes(codes, np.concatenate([[0], ends[:-1]]), ends))
    first = np.searchsorted(hashes, np.arange(ENTRIES, dtype=np.uint64) * np.uint64((1 << 64) // ENTRIES))
    return (hashes[first % len(hashes)] >> np.uint64(8)).astype(np.uint16) | np.uint16(1)


def fingerprint(text: str | None) -> np.ndarray:
    """The fingerprint of a whole text; a null text counts as empty."""
    phrases: set[str] = set()
    return sketch(phrases, read_phrases(text or "", phrases))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal entries, 0 to 1. Empty texts are like each other and no other."""
    if not a.any() or not b.any():
        return float(a.any() == b.any())
    return float(np.mean(a == b))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
             pa.array([fingerprint(t).tobytes().hex() for t in texts], pa.string())],
            ["doc_id", "n_chars", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_chars (code points) and the fingerprint in hexadecimal."""
    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                   F.col(text_col).cast("string").alias("text")), _fingerprints, FINGERPRINTS_TYPE)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in id order; each waits for the next one. Rows marked as guests are
    the first of the following range and have a turn of their own there."""
    waiting, rows = None, []
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "guest"))):
            text = text.as_py() or ""
            half = len(text) - len(text) // 2
            phrases: set[str] = set()
            rest = read_phrases(text[:half], phrases)
            shared = set(phrases)
            own = sketch(phrases, read_phrases(rest + text[half:], phrases))
            if waiting is not None:
                rows.append(_edited_row(waiting, text, own))
                if len(rows) == 1000:
                    yield _edit_batch(rows)
                    rows = []
            waiting = None if guest.as_py() else (doc_id.as_py(), text, half, shared, rest, own)
    if rows:
        yield _edit_batch(rows)


def _edited_row(doc: tuple, following: str, next_entries: np.ndarray) -> tuple:
    doc_id, text, half, phrases, rest, own = doc
    tail = following[:len(text) - half]
    edited = sketch(phrases, read_phrases(rest + tail, phrases))
    digest = hashlib.sha256((text[:half] + tail).encode()).hexdigest()
    return (doc_id, len(text), digest, own.tobytes().hex(), edited.tobytes().hex(), likeness(own, edited),
            likeness(own, next_entries))


def _edit_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of a document's fingerprint survives an edit of half its text.

    Per row, in id order: the last half (rounded down) of its text is replaced
    by as much from the start of the next row's text, or all of it; the first
    row follows the last. Returns the edited text's SHA-256, both fingerprints,
    and how like the own one is to the edited text's and to the next row's. A
    null text counts as empty; null ids come first; equal ids follow each other
    in any order. A single row is its own next one.
    """
    n = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranged = with_range(rows, "doc_id", n, "range")
    firsts = ranged.groupBy("range").agg(F.min_by("doc_id", F.struct("doc_id")).alias("first")).collect()
    used = sorted(r["range"] for r in firsts)
    if not used:
        return docs.sparkSession.createDataFrame([], EDITS_TYPE)
    # The first row of each range visits the range before as well, after its last row.
    before = {r: used[i - 1] for i, r in enumerate(used)}
    seats = docs.sparkSession.createDataFrame([(r["range"], r["first"], before[r["range"]]) for r in firsts],
                                              "range int, first long, before int")
    return _with_guests(ranged, seats, n)


def _with_guests(ranged: DataFrame, seats: DataFrame, n: int) -> DataFrame:
    marked = ranged.join(F.broadcast(seats), "range")  # one row per range
    own = F.struct(F.col("range").alias("seat"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("before").alias("seat"), F.lit(True).alias("guest"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first"))
    placed = marked.select("doc_id", "text", F.explode(F.when(is_first, F.array(own, visit)).otherwise(
        F.array(own))).alias("p")).select("doc_id", "text", "p.seat", "p.guest")
    return map_batches(deal_by_range(placed, "seat", n, "seat", "guest", "doc_id")
                       .select("doc_id", "text", "guest"), _edits, EDITS_TYPE)


def document_edit_likeness(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprints of all ``documents`` beside those of their half-edited texts."""
    return edit_likeness(read_table(spark, data, "documents"))
