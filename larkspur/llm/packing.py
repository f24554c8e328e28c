"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length is all that packing depends on, and
that histogram has as many entries as a sequence has tokens, however large the
collection. It is fitted with patterns of a few lengths that fill a sequence:
non-negative least squares finds how often to use each pattern, the counts are
rounded down, and what is left over goes, longest first, wherever it leaves
the least room. The resulting plan is then dealt out to the documents.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tokens import default_tokenizer, text_encoder
from larkspur.llm.workers import map_batches
from larkspur.session import work_dir
from larkspur.tables import read_table

CAPACITY = 4096
# Lengths are grouped into so many classes for fitting, and patterns hold up to so many pieces.
CLASSES, PIECES = 128, 4

PIECES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                           ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()),
                           ("place", pa.int64()), ("ids", pa.binary())])
PIECES_TYPE = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long, "
               "ids binary")
PLACED_TYPE = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, "
               "ids binary")


def full_patterns(classes: int, pieces: int) -> list[tuple[int, ...]]:
    """All ways to fill ``classes`` units with up to ``pieces`` whole numbers, largest first."""
    out = []

    def extend(chosen: tuple[int, ...], left: int, most: int) -> None:
        if not left:
            out.append(chosen)
        elif len(chosen) < pieces:
            least = -(-left // (pieces - len(chosen)))
            for x in range(min(left, most), least - 1, -1):
                extend((*chosen, x), left - x, x)

    extend((), classes, classes)
    return out


def fit_counts(uses: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ||uses @ x - wanted||: columns join the solution one
    by one where they lower the error most and leave it when they turn negative."""
    x, chosen = np.zeros(uses.shape[1]), []
    for _ in range(4 * len(wanted)):
        gain = uses.T @ (wanted - uses @ x)
        gain[chosen] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, float(wanted.max())):
            break
        chosen.append(best)
        while chosen:
            fitted = np.linalg.lstsq(uses[:, chosen], wanted, rcond=None)[0]
            if fitted.min() > 0:
                x[:] = 0
                x[chosen] = fitted
                break
            now = x[chosen]
            falling = fitted <= 0
            step = np.min(now[falling] / np.maximum(now[falling] - fitted[falling], 1e-12))
            now = now + step * (fitted - now)
            x[:] = 0
            x[chosen] = np.maximum(now, 0)
            chosen = [c for c in chosen if x[c] > 1e-9]
    return x


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Fill sequences of ``capacity`` with ``counts[length]`` pieces of each length.

    Returns kinds of sequences, each with its number: a kind is a row of
    (length, how many in a row).
    """
    width = -(-capacity // CLASSES)
    classes = capacity // width
    stock: dict[int, list[list[int]]] = defaultdict(list)  # per class: [length, pieces left], shortest first
    for length in sorted(counts):
        if counts[length]:
            stock[-(-length // width)].append([length, counts[length]])
    have = {c: sum(n for _, n in runs) for c, runs in stock.items()}
    patterns = [p for p in full_patterns(classes, PIECES) if all(have.get(c, 0) >= m for c, m in Counter(p).items())]
    opened: dict[int, list[list]] = defaultdict(list)  # by room left: [kind, number]

    def open_(kind: tuple, number: int, room: int) -> None:
        opened[room].append([kind, number])

    if patterns:
        uses = np.zeros((classes + 1, len(patterns)))
        for i, p in enumerate(patterns):
            for c in p:
                uses[c, i] += 1
        fitted = fit_counts(uses, np.array([have.get(c, 0) for c in range(classes + 1)], float))
        for i in np.argsort(-fitted, kind="stable").tolist():
            need = Counter(patterns[i])
            left = min(int(fitted[i]), *(have[c] // m for c, m in need.items()))
            if left <= 0:
                continue
            for c, m in need.items():
                have[c] -= left * m
            # The smallest piece stays in stock: the right length is known when the others are in place.
            need = Counter(patterns[i][:-1])
            while left and need:
                # As many at once as pieces of the same lengths last.
                same = min(stock[c][-1][1] // m for c, m in need.items())
                number, kind = (min(left, same), []) if same else (1, [])
                for c, m in need.items():
                    for length, k in _take(stock[c], m, number):
                        kind.append((length, k))
                open_(tuple(kind), number, capacity - sum(length * k for length, k in kind))
                left -= number

    # What is left, longest first, each piece where it leaves the least room.
    rest = {length: n for runs in stock.values() for length, n in runs}
    rooms = sum(1 << room for room in opened)
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            fits = rooms >> length
            room = length + (fits & -fits).bit_length() - 1 if fits else capacity
            kind, number = opened[room].pop() if fits else ((), left)
            if fits and not opened[room]:
                rooms &= ~(1 << room)
            each = min(room // length, left)
            used = min(number, left // each)
            if fits and number > used:
                open_(kind, number - used, room)
                rooms |= 1 << room
            open_((*kind, (length, each)), used, room - length * each)
            rooms |= 1 << (room - length * each)
            left -= used * each
    return [(kind, number) for kinds in opened.values() for kind, number in kinds]


def _take(runs: list[list[int]], pieces: int, number: int) -> list[tuple[int, int]]:
    """Take ``pieces`` pieces for each of ``number`` sequences from the longest of ``runs``."""
    out = []
    while pieces:
        length, left = runs[-1]
        k = min(pieces, left // number)
        out.append((length, k))
        runs[-1][1] -= k * number
        if not runs[-1][1]:
            runs.pop()
        pieces -= k
    return out


def slots_of(plan: list[tuple[tuple[tuple[int, int], ...], int]]) -> np.ndarray:
    """The plan as places for pieces, sorted by length and first piece: the pieces
    of ``length`` from number ``first`` on go to sequences from ``sequence`` on, at ``offset``."""
    slots, used, sequence = [], Counter(), 0
    for kind, number in plan:
        offset = 0
        for length, k in kind:
            for _ in range(k):
                slots.append((length, used[length], sequence, offset))
                used[length] += number
                offset += length
        sequence += number
    slots.sort()
    return np.array(slots, np.int64).reshape(-1, 4)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int | None, capacity: int,
         keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py()) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at:at + 4 * capacity]
                length = len(own) // 4
                rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length],
                             own if keep_ids else None))
                seen[length] += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES_SCHEMA)],
                                             schema=PIECES_SCHEMA)


def _place(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look each piece's number among those of its length up in the plan."""
    shift = 1 << 48
    keys = slots[:, 0] * shift + slots[:, 1]
    for batch in batches:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        at = np.searchsorted(keys, length * shift + number, side="right") - 1
        placed = [pa.array(slots[at, 2] + number - slots[at, 1]), pa.array(slots[at, 3])]
        kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        yield pa.RecordBatch.from_arrays(
            [*kept, *placed, batch.column("ids")],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int | None = None,
         id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    One row per piece: a document longer than ``capacity`` is cut into full
    pieces and a last one. Pieces lie in their ``sequence_id`` without gaps
    from ``offset`` on. A null text counts as empty: with ``end_id`` it is a
    piece of one token, without it the document has no piece. Null and
    repeated ids are kept, row for row. With ``keep_ids`` each piece carries
    its ids (little-endian, 32 bits), from which ``sequences`` builds the
    training sequences.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    folder = work_dir(spark, "packing")
    map_batches(rows, _cut, PIECES_TYPE, tokenizer, end_id, capacity, keep_ids).write.parquet(folder)
    pieces = spark.read.schema(PIECES_TYPE).parquet(folder)
    # A piece's number among all of its length: those in earlier parts, and its place in its own.
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("place"))
    placed = map_batches(numbered, _place, PLACED_TYPE, slots_of(plan_sequences(histogram, capacity)))
    return placed if keep_ids else placed.drop("ids")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of ``pack(..., keep_ids=True)``: sequence_id, n_tokens, ids."""
    own = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(own, F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, data: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all ``documents``, each closed by id 1, into sequences of at most 4096 tokens."""
    return pack(read_table(spark, data, "documents"), tokenizer or default_tokenizer(), end_id=1)
