"""Near-duplicate documents by MinHash.

A document is the set of its runs of five words. Equal sets are joined first,
so copies cost one row each from then on. The others are compared by the least
values of many universal hash functions: documents that agree in a whole band
of them meet in a bucket, those whose signatures are alike form loose groups,
and in a loose group links are confirmed on the full sets. Groups are searched
from linked document to linked document, against those not reached yet, so no
list of pairs is made; groups too large for one task are split into blocks, of
which every two meet in some task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, found_links
from larkspur.llm.shingles import shingle_sets
from larkspur.llm.workers import map_batches, numbered_rows, runs, slices
from larkspur.session import work_dir
from larkspur.tables import read_table

SHINGLE_WORDS = 5
# Two documents with a similarity of 0.85 share no band with a chance below one in a million.
BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
# Signatures of documents that similar agree in fewer entries with about the same chance.
SLACK = 0.13
# Documents of one group that a task holds at a time.
BLOCK = 4000
# Shingles that count as one such document.
LONG = 2000

SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
SIGNATURES_TYPE = "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def hash_family(n: int, seed: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """``n`` functions x -> a x + b modulo 2^64, of which the high bits count."""
    a, b = np.random.default_rng(seed).integers(0, 1 << 64, (2, n), np.uint64, endpoint=False)
    return a | np.uint64(1), b


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each hash function over each set (none may be empty)."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    out = np.empty((HASHES, len(sets)), np.uint64)
    for k, (a, b) in enumerate(zip(*hash_family(HASHES))):
        np.minimum.reduceat(values * a + b, starts, out=out[k])
    return (out >> np.uint64(32)).T


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = hash_family(ROWS, seed=21)[0]
    for batch in slices(batches, "text", 1 << 18):
        sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
        some = [i for i, s in enumerate(sets) if len(s)]
        bands, marks = [None] * len(sets), [None] * len(sets)
        if some:
            least = signatures([sets[i] for i in some])
            keys = (least.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64)
            keys += np.arange(BANDS, dtype=np.uint64) * weights[0]
            small = least.astype(np.uint8)
            for i, key, mark in zip(some, keys.view(np.int64), small):
                bands[i], marks[i] = key, mark.tobytes()
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        columns = [batch.column("doc_id"), [len(s) for s in sets], digests, bands, marks]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, SIGNATURES)],
            schema=SIGNATURES)


def spanning_links(n: int, alike) -> list[tuple[int, int]]:
    """Links that connect what ``alike`` connects among ``n`` things.

    ``alike(i, others)`` says which of ``others`` (an array) thing ``i`` is linked
    with. Each thing asks once, and only about those that nothing has reached yet.
    """
    links, left, reached = [], np.arange(n), []
    while len(left) or reached:
        if not reached:
            reached, left = [int(left[0])], left[1:]
        i = reached.pop()
        if len(left):
            found = alike(i, left)
            links += [(i, j) for j in left[found].tolist()]
            reached += left[found].tolist()
            left = left[~found]
    return links


def _link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], schema=LINKS)


def _signature_matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)


def _loose_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between documents of a bucket whose signatures are alike."""
    least = (similarity - SLACK) * HASHES
    found, size = [], 0
    for run in runs(batches, "tile"):
        marks = _signature_matrix(run)
        links = spanning_links(len(marks), lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= least)
        if links:
            found.append(_link_batch(run["doc_id"].to_numpy(), links))
            size += len(links)
        if size > 10_000:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()
            found, size = [], 0
    if found:
        yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def _exact_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links between documents of a loose group, confirmed on their full sets."""
    least, percent = (similarity - SLACK) * HASHES, round(100 * similarity)
    for run in runs(batches, "tile"):
        marks = _signature_matrix(run)
        sets = [np.frombuffer(s, np.uint64) for s in run["shingles"].to_pylist()]

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            close = (marks[others] == marks[i]).sum(axis=1) >= least
            for k in np.flatnonzero(close).tolist():
                a, b = sets[i], sets[others[k]]
                if len(a) > len(b):
                    a, b = b, a
                both = 0
                if 100 * len(a) >= percent * len(b):
                    at = np.searchsorted(b, a)
                    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                close[k] = 100 * both >= percent * (len(a) + len(b) - both)
            return close

        links = spanning_links(len(sets), alike)
        if links:
            yield _link_batch(run["doc_id"].to_numpy(), links)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 18):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "group", "n", "signature")), pa.array(sets, pa.binary())],
            ["doc_id", "group", "n", "signature", "shingles"])


def tiled(members: DataFrame, group: str, n: str) -> DataFrame:
    """Add ``tile``, the key under which a group's members meet, and sort by it.

    A group of up to ``BLOCK`` members is one tile. A larger one is dealt into
    blocks, and each two blocks are a tile, so members appear in several.
    """
    blocks = F.ceil(F.col(n) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.xxhash64(
        F.col(group), F.least(k, own), F.greatest(k, own)))
    keyed = members.withColumn("tile", F.explode(F.when(blocks > 1, pairs).otherwise(
        F.array(F.xxhash64(F.col(group))))))
    return keyed.repartition("tile").sortWithinPartitions("tile")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and whether it is kept.

    Documents whose sets share at least ``similarity`` of their union are
    linked; a component is known by its smallest id, and that document is kept.
    Words are runs without ASCII white space, A to Z made small. A text with
    fewer than five words has one shingle, all of them; one without words, or a
    null text, has none and is linked with nothing. Equal ids share their
    component; a null id is linked with nothing and kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    folder = work_dir(spark, "near-duplicates")
    map_batches(rows, _sign, SIGNATURES_TYPE).write.parquet(f"{folder}/signatures")
    signed = spark.read.schema(SIGNATURES_TYPE).parquet(f"{folder}/signatures")

    # Of equal sets, the smallest id stands for all.
    per_set = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    per_set.write.parquet(f"{folder}/sets")
    per_set = spark.read.parquet(f"{folder}/sets")
    firsts = signed.join(per_set.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared.write.parquet(f"{folder}/buckets")
    # Signatures join the documents of shared buckets only. Merge joins at every size: the
    # other side grows with the collection and is no broadcast.
    members = (banded.join(spark.read.parquet(f"{folder}/buckets").hint("merge"), "band")
               .join(signed.select("doc_id", "signature").hint("merge"), "doc_id"))
    loose = found_links(tiled(members, "band", "n").select("doc_id", "tile", "signature"), _loose_links, similarity)
    groups = connected_components(loose).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    groups.join(signed.select("doc_id", "signature", "n_shingles"), "doc_id").write.parquet(f"{folder}/groups")
    grouped = spark.read.parquet(f"{folder}/groups")
    # Long texts count for several, so that a block's sets fit in memory.
    sizes = grouped.groupBy("group").agg(F.sum(F.greatest(F.lit(1.0), F.col("n_shingles") / LONG)).alias("n"))
    grouped = grouped.drop("n_shingles").join(sizes, "group")
    sets = map_batches(rows.join(grouped.hint("merge"), "doc_id"), _sets,
                       "doc_id long, group long, n double, signature binary, shingles binary")
    links = found_links(tiled(sets, "group", "n").select("doc_id", "tile", "signature", "shingles"), _exact_links, similarity)
    components = connected_components(links).select(F.col("node").alias("first"), "component")

    known = per_set.join(components, "first", "left").select("digest", F.coalesce("component", "first").alias("of"))
    return (signed.select("doc_id", "n_shingles", "digest").join(known, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("of", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each component: that of the smallest
    id, nulls last. Rows are told apart even where they repeat an id, a text or both."""
    rows, row = numbered_rows(docs, "near-duplicate-rows")
    found = near_duplicates(rows, similarity, row, text_col).select(F.col("doc_id").alias(row), "component_id")
    ids = rows.select(row, F.col(id_col).cast("long").alias("of"))
    first = F.min_by(row, F.struct(F.col("of").isNull(), "of", row)).alias(row)
    stays = found.join(ids, row).groupBy("component_id").agg(first).select(row)
    return rows.join(stays, row, "left_semi").select(docs.columns)


def document_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Components of near-duplicate ``documents`` at a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data, "documents"), 0.85)
