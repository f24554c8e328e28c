"""Repeated and nearly repeated lines across documents.

A line is the set of its character shingles: the twelve characters from each
position on, in small letters. The least values of many hash
functions over them are ordinary ``min`` aggregates, so signatures cost one
grouping. Lines that agree in a band of values meet in a bucket and are compared
with one line of it, and then every two that this has not connected. Each bucket draws
a line of its own, so near copies, which share many buckets, are compared with
several lines and soon connected, and few pairs are left to list.
Bits that differ show most pairs to be too unlike; the others are compared on their full sets. Connected lines are one, and its first occurrence is kept.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components
from larkspur.operators.layout import checkpoint
from larkspur.session import work_dir
from larkspur.tables import read_table

SHINGLE_CHARS = 12
# Lines with a similarity of 0.8 share no band with a chance of 0.02 %, of 0.9 with one in ten million.
BANDS, ROWS = 12, 3
# Shingles that a row holds while a line is signed.
STRIDE = 16
HASHES = [f"h{i}" for i in range(STRIDE)]
# Words of 64 bits in the marks by which most pairs are told apart without their sets.
MARKS = 32
# Lines of one bucket that a task compares with as many others at a time.
BLOCK = 1000


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: doc_id, line_no (from 0), line, and its 64-bit hash ``id``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def _wide(line: Column) -> Column:
    """The small letters at four bytes each, so that any shingle is cut out without a search."""
    return F.encode(F.lower(line), "UTF-32")


def _shingled(lines: DataFrame, *columns: str) -> DataFrame:
    """The shingles of ``lines`` as numbers, a few in each row: ``columns`` and h0, h1 and so on.

    A row that is short of some repeats the line's last one. A line shorter than a
    shingle has one, which is all of it.
    """
    last = F.greatest((F.octet_length("wide") / 4).cast("int") - SHINGLE_CHARS, F.lit(0))
    rows = (lines.select(*columns, _wide(F.col("line")).alias("wide")).withColumn("last", last)
            .select("*", F.explode(F.sequence(F.lit(0), "last", F.lit(STRIDE))).alias("start")))
    return rows.select(*columns, *(
        F.hash(F.substring("wide", F.least(F.col("start") + i, "last") * 4 + 1, F.lit(4 * SHINGLE_CHARS))).alias(h)
        for i, h in enumerate(HASHES)))


def _bands(lines: DataFrame) -> DataFrame:
    """Per distinct line: id and the hashes of its bands."""
    masks = random.Random(8)
    # The value closest to a random point, for many points, in the order that exclusive-or gives.
    points = [F.lit(masks.randrange(-2 ** 31, 2 ** 31)).cast("int") for _ in range(BANDS * ROWS)]
    least = [F.min(F.least(*(F.col(h).bitwiseXOR(point) for h in HASHES))).alias(f"m{k}")
             for k, point in enumerate(points)]
    keys = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + k}" for k in range(ROWS))) for b in range(BANDS)]
    return _shingled(lines, "id").groupBy("id").agg(*least).select("id", F.explode(F.array(*keys)).alias("band"))


def _members(banded: DataFrame) -> DataFrame:
    """The lines of buckets that hold several: band, id, and as ``drawn`` the id closest to the bucket's own key."""
    bucket, distance = Window.partitionBy("band"), F.col("id").bitwiseXOR(F.col("band"))
    return (banded.select("band", "id", F.min(distance).over(bucket).alias("low"), F.max(distance).over(bucket).alias("high"))
            .filter("low < high").select("band", "id", F.col("low").bitwiseXOR(F.col("band")).alias("drawn")))


def _texts(lines: DataFrame, met: DataFrame) -> DataFrame:
    """id and line of the distinct lines in ``met``. These are the small side, so the texts need no sort."""
    return lines.select("id", "line").join(met.hint("shuffle_hash"), "id", "left_semi").distinct()


def _sets(texts: DataFrame) -> DataFrame:
    """Per line: id and its full set of shingles."""
    return (_shingled(texts, "id").groupBy("id").agg(F.collect_list(F.array(*HASHES)).alias("rows"))
            .select("id", F.array_distinct(F.flatten("rows")).alias("shingles")))


def _marks(sets: DataFrame) -> DataFrame:
    """Per line: id, the ``size`` of its set and ``MARKS`` words of bits, of which each shingle turns one over."""
    word, bit = F.col("h").bitwiseAND(MARKS - 1), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("h", 8))
    return (sets.select("id", F.explode("shingles").alias("h")).select("id", word.alias("word"), bit.alias("bit"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("size"), *(
                F.bit_xor(F.when(F.col("word") == k, F.col("bit")).otherwise(F.lit(0).cast("long"))).alias(f"w{k}")
                for k in range(MARKS))))


def _side(marks: DataFrame, side: str) -> DataFrame:
    return marks.select(*(F.col(c).alias(side if c == "id" else f"{side}_{c}") for c in marks.columns))


def _may_be_similar(similarity: float) -> Column:
    """Whether lines ``a`` and ``b`` can be similar enough: every bit in which their marks
    differ stands for a shingle that only one of them has. No similar pair fails this."""
    part, sizes = round(1000 * similarity), F.col("a_size") + F.col("b_size")
    unlike = reduce(Column.__add__, (F.bit_count(F.col(f"a_w{k}").bitwiseXOR(F.col(f"b_w{k}"))) for k in range(MARKS)))
    return unlike * (1000 + part) <= sizes * (1000 - part)


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share enough of their union, in whole thousandths."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = checkpoint(_sets(texts.join(ids, "id", "left_semi")))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    part, sizes = round(1000 * similarity), F.size("sa") + F.size("sb")
    return both.filter(F.size(F.array_intersect("sa", "sb")) * (1000 + part) >= sizes * part).select("a", "b")


def _apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """The lines of buckets that hold several parts: band, id, part and the bucket's size ``n``."""
    parts = (members.join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("band", "id", F.coalesce("component", "id").alias("part")))
    several = (parts.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("part").alias("low"),
                                         F.max("part").alias("high")).filter("low < high").select("band", "n"))
    return parts.join(several, "band")


def _pairs_between_parts(apart: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that may be similar, among all pairs of a bucket's lines that are in different parts.

    Buckets are dealt into blocks, and each two blocks meet under a key of their own.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own, each = F.pmod(F.xxhash64("id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    lines = apart.join(marks, "id")
    left = _side(lines.withColumn("i", own).withColumn("j", each), "a")
    right = _side(lines.withColumn("i", each).withColumn("j", own), "b")
    # The condition is part of the join, which thus never returns the list of all pairs.
    met = [F.col(f"a_{c}") == F.col(f"b_{c}") for c in ("band", "i", "j")]
    return left.join(right, [*met, F.col("a_part") < F.col("b_part"), _may_be_similar(similarity)]).select("a", "b").distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per line of ``docs`` that is not blank: doc_id, line_no, component and whether it is kept.

    Equal lines, and lines whose shingle sets share at least ``similarity`` of
    their union, are connected, but for the few pairs that share no band; of a component the line with the smallest
    (doc_id, line_no) is kept. A null or empty text has no lines. Null ids sort
    first. Lines are known by a 64-bit hash.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-lines")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = _lines(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")))
    members = written(_members(_bands(lines)), "members")
    texts = written(_texts(lines, written(members.select("id").distinct(), "met")), "texts")
    marks = written(_marks(_sets(texts)), "marks")

    pairs = (members.filter("id != drawn")
             .select(F.least("id", "drawn").alias("a"), F.greatest("id", "drawn").alias("other")).distinct())
    pairs = pairs.join(_side(marks, "a"), "a").join(
        _side(marks, "b"), [F.col("other") == F.col("b"), _may_be_similar(similarity)])
    links = written(_confirmed(written(pairs.select("a", "b"), "pairs"), texts, similarity), "links")
    apart = written(_apart(members, connected_components(links)), "apart")
    pairs = written(_pairs_between_parts(apart, marks, similarity), "more-pairs")
    more = written(_confirmed(pairs, texts, similarity), "more-links")
    components = connected_components(links.unionByName(more))

    placed = (lines.select("doc_id", "line_no", "id").join(components.withColumnRenamed("node", "id"), "id", "left")
              .select("doc_id", "line_no", F.coalesce("component", "id").alias("component")))
    placed = written(placed, "placed")
    place = F.struct("doc_id", "line_no")
    first = written(placed.groupBy("component").agg(F.min(place).alias("first")), "first")
    return (placed.join(first, "component")
            .select("doc_id", "line_no", "component", place.eqNullSafe(F.col("first")).alias("kept")))


def document_repeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Repeated lines over all ``documents``."""
    return repeated_lines(read_table(spark, data, "documents"))
