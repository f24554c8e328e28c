"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, with at least four periods. Each of its words thus occurs four times
or more, so a segment of text is split at its rarer words, and its parts again,
until all words are frequent enough in their part. Most texts are gone by then;
what is left is compared with itself at the lags at which blocks of words come again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.shingles import span_hashes, text_bytes, word_spans
from larkspur.llm.workers import map_batches, slices

MIN_WORDS, MIN_PERIODS = 6, 4

RUN = "struct<start: long, length: long, period: long>"
RUNS_TYPE = f"doc_id long, runs array<{RUN}>, collapsed string"
RUNS = pa.schema([("doc_id", pa.int64()),
                  ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                  ("collapsed", pa.string())])


def frequent_segments(codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that may belong to a run, and whether each starts a segment.

    ``codes`` numbers the words of all texts in a row, from 0; text ``i`` begins at ``begins[i]``.
    """
    at, kinds = np.arange(len(codes)), int(codes.max(initial=0)) + 1
    segment = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    settled = []
    while len(at):
        _, kind, count = np.unique(segment * kinds + codes[at], return_inverse=True, return_counts=True)
        stays = count[kind] >= MIN_PERIODS
        stable = np.bincount(segment, ~stays)[segment] == 0
        first = np.concatenate([[True], segment[1:] != segment[:-1]])
        settled.append((at[stable], first[stable]))
        rest = stays & ~stable
        at, segment = at[rest], segment[rest]
        cut = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(segment) != 0)])[:len(at)]
        segment = np.cumsum(cut) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else cut
        at, segment = at[long], segment[long]
    if not settled:
        return at, np.zeros(0, bool)
    at, first = (np.concatenate(x) for x in zip(*settled))
    order = np.argsort(at)
    return at[order], first[order]


def _block_ranks(x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each power of two, while blocks of so many words come again: a number for
    the block at each position, equal for equal blocks, and where it comes next (-1: nowhere)."""
    ranks, nexts, size = [], [], 1
    key = x
    while True:
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        if not same.any():
            return ranks, nexts
        rank, following = np.empty(len(key), np.int64), np.full(len(key), -1)
        rank[order] = np.concatenate([[0], np.cumsum(~same)])
        following[order[:-1][same]] = order[1:][same]
        ranks.append(rank)
        nexts.append(following)
        if len(rank) <= size:
            return ranks, nexts
        key = rank[:-size] * len(x) + rank[size:]
        size *= 2


def lag_scan(x: np.ndarray) -> np.ndarray:
    """All runs of ``x`` as rows (start, length, period), each once.

    A run with a period above half of 2^k and up to 2^k holds an aligned block of 2^k
    words that comes again one period later or earlier, and not sooner. From
    there the words are compared at that lag to both sides, block by block.
    """
    ranks, nexts = _block_ranks(x)
    pairs = []
    for k, following in enumerate(nexts):
        near = (following >= 0) & (following - np.arange(len(following)) <= 1 << k)
        at = np.flatnonzero(near)
        aligned = (at % (1 << k) == 0) | (following[at] % (1 << k) == 0)
        pairs.append(np.stack([at, following[at]], 1)[aligned])
    if not pairs:
        return np.zeros((0, 3), np.int64)
    start, end = np.concatenate(pairs).T.copy()
    lag = end - start
    for k in reversed(range(len(ranks))):  # end: one past the last word that equals the one a lag before
        rank, size = ranks[k], 1 << k
        fits = np.flatnonzero(end < len(rank))
        equal = fits[rank[end[fits]] == rank[end[fits] - lag[fits]]]
        end[equal] += size
    for k in reversed(range(len(ranks))):
        rank, size = ranks[k], 1 << k
        fits = np.flatnonzero(start >= size)
        equal = fits[rank[start[fits] - size] == rank[start[fits] - size + lag[fits]]]
        start[equal] -= size
    length = end - start
    found = length >= np.maximum(MIN_WORDS, MIN_PERIODS * lag)
    return np.unique(np.stack([start, length, lag], 1)[found], axis=0)


def word_runs(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """All runs in texts whose words ``codes`` numbers: rows (start, length, period)
    by start, then period; starts count from the first text's first word."""
    at, first = frequent_segments(codes, begins)
    # A word of its own kind goes before each segment, so that no run crosses.
    place = np.arange(len(at)) + np.cumsum(first)
    x = np.arange(len(codes), len(codes) + len(at) + int(first.sum()))
    x[place] = codes[at]
    found = lag_scan(x)
    found[:, 0] = at[np.searchsorted(place, found[:, 0])] if len(at) else 0
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               drop: np.ndarray) -> list[str]:
    """Each text's words without the dropped ones, with one space between."""
    data, starts, ends = data.copy(), starts[~drop], ends[~drop]
    after = np.flatnonzero(~np.isin(ends, offsets))
    data[ends[after]] = 32
    ends = ends.copy()
    ends[after] += 1
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    text = data[keep].tobytes()
    return [text[a:b].rstrip(b" ").decode() for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, begins = word_spans(data, offsets)
        codes = np.unique(span_hashes(data, starts, ends), return_inverse=True)[1]
        runs = word_runs(codes, begins)
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        texts = _collapsed(data, offsets, starts, ends, np.cumsum(change[:-1]) > 0)
        cuts = np.searchsorted(runs[:, 0], begins)
        runs[:, 0] -= np.repeat(begins[:-1], np.diff(cuts))
        values = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUNS.field("runs").type.value_type))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values), pa.array(texts)],
            schema=RUNS)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, its runs and the text with each run cut to its first period.

    Words are runs of characters without ASCII white space, numbered from 0. A
    run has the smallest possible ``period``, at least four of them and six words, and
    ends where the next word breaks it; runs come by start, then period. In
    ``collapsed`` words stand with one space between. A null text is empty: no
    runs, an empty ``collapsed``. Repeated rows and null ids are rows like any other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, _scan, RUNS_TYPE)


def _strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first, then the one of the smallest period."""
    none = F.lit(None).cast(RUN)
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its number of runs, the one with the most periods (start,
    length, period and its thousandths of periods; null without runs), and SHA-256
    digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs, id_col, text_col).withColumn("best", _strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
