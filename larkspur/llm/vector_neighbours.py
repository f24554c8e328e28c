"""Near-duplicate vectors by NN-descent.

Every vector keeps a list of its nearest ones found so far. First lists come from
random trees: vectors that fall on the same side of random planes are compared. Then
neighbours of a common neighbour are compared, again and again, until lists hardly
change. A list that holds nothing but near duplicates is full: it is enlarged to
everything its vector is connected with, compared in blocks. Last, a bounded sample is
compared with all vectors; while too few of its links were found, more trees are added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.components import connected_components, flat_links
from larkspur.llm.near_dedup import spanning_links
from larkspur.llm.workers import map_batches, runs, shuffle_partitions
from larkspur.operators.layout import checkpoint
from larkspur.session import work_dir
from larkspur.tables import read_table

# Neighbours in a list; trees of the first search; vectors compared at a time in a tree or
# around a neighbour, and in a block of a large group.
LIST, TREES, LEAF, BLOCK = 8, 4, 48, 2048
# Planes of a tree, which tell apart up to 2^PLANES leaves.
PLANES = 40
# Another step follows while it changes at least this share of all list entries.
SETTLED = 0.002
# Vectors that are compared with all others to measure recall, and the least recall.
AUDITED, RECALL = 1000, 0.995

FOUND = "node long, other long, likeness double"


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch (all of one length), scaled to length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    x = flat.reshape(len(column), -1).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(batch.column("vector").offsets.to_numpy())
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


def _grow_trees(batches: Iterator[pa.RecordBatch], trees: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Each vector once per tree, with the leaf it falls into as a number: bit by bit, the
    side of each plane."""
    weights = 1 << np.arange(PLANES, dtype=np.int64)[::-1]
    for whole in batches:
        for batch in _by_length(whole):
            x = unit_vectors(batch.column("vector"))
            for tree in range(seed, seed + trees):
                planes = np.random.default_rng(tree).standard_normal((x.shape[1], PLANES))
                leaf = (x @ planes > 0) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), tree)), pa.array(leaf), *batch.columns], ["tree", "leaf", *batch.schema.names])


def _compare(batches: Iterator[pa.RecordBatch], keys: list[str], threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare each run of rows with equal ``keys``, ``LEAF`` rows at a time.

    Gives what is nearer to a vector than the ``worst`` of its list, and links
    that connect all near duplicates of the run with each other.
    """
    for batch in batches:
        ids, worst = batch.column("node").to_numpy(), batch.column("worst").to_numpy()
        marks = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        flat = unit_vectors(batch.column("vector")) if len(lengths) and (lengths == lengths[0]).all() else None
        nodes, others, likeness = [], [], []
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            for a in range(begin, end, LEAF):
                b = min(end, a + LEAF)
                if b - a < 2:
                    continue
                x = unit_vectors(batch.column("vector").slice(a, b - a)) if flat is None else flat[a:b]
                like = x @ x.T
                like[ids[a:b, None] == ids[a:b]] = -2
                least = worst[a:b]
                if b - a > LIST + 1:
                    least = np.maximum(least, np.partition(like, -LIST, axis=1)[:, -LIST] - 1e-12)
                i, j = np.nonzero(like > least[:, None])
                near = like >= threshold
                if near.any():
                    known = np.zeros_like(near)
                    known[i, j] = True
                    if (near & ~(known | known.T)).any():
                        tied = np.array(spanning_links(b - a, lambda k, rest: near[k, rest])).reshape(-1, 2)
                        i, j = np.concatenate([i, tied[:, 0]]), np.concatenate([j, tied[:, 1]])
                nodes.append(ids[a:b][i])
                others.append(ids[a:b][j])
                likeness.append(like[i, j])
        if nodes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (nodes, others, likeness)],
                                             ["node", "other", "likeness"])


def _merged(lists: DataFrame | None, found: DataFrame) -> DataFrame:
    """The ``LIST`` nearest of each vector; ``fresh`` entries are new since the last step."""
    entries = found.withColumn("fresh", F.lit(True))
    if lists is not None:
        entries = entries.unionByName(lists.withColumn("fresh", F.lit(False)))
    once = entries.repartition("node").groupBy("node", "other").agg(
        F.max("likeness").alias("likeness"), F.min("fresh").alias("fresh"))
    nearest = Window.partitionBy("node").orderBy(F.desc("likeness"), "other")
    return once.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= LIST)


def _with_worst(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Add ``worst``: what an entry must exceed to enter the list. A list full of near
    duplicates takes no more."""
    last = F.min("likeness")
    worst = F.when(F.count(F.lit(1)) < LIST, -2.0).when(last >= threshold, 2.0).otherwise(last)
    return nodes.join(lists.groupBy("node").agg(worst.alias("worst")), "node", "left").fillna(-2.0, ["worst"])


def _around(lists: DataFrame, step: int) -> DataFrame:
    """Vectors that are compared because they are neighbours of the same ``pivot``, either way.
    A pivot with very many is split into parts, dealt anew in each step."""
    both = lists.select(F.col("node").alias("pivot"), F.col("other").alias("node"), "fresh").unionByName(
        lists.select(F.col("other").alias("pivot"), "node", "fresh"))
    pivots = both.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("fresh").alias("any")).filter("any")
    part = F.pmod(F.xxhash64("node", F.lit(step)), F.ceil(F.col("n") / LEAF)).cast("long")
    return both.drop("fresh").join(pivots.drop("any"), "pivot").select("pivot", part.alias("part"), "node")


def _links_of_block(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """How many near duplicates the members with a full list have in each tile."""
    for tile in runs(batches, "tile"):
        asks = np.flatnonzero(tile["full"].to_numpy())
        if not len(asks):
            continue
        x, ids, own = unit_vectors(tile["vector"].combine_chunks()), tile["node"].to_numpy(), tile["own"].to_numpy()
        copies, crosses = tile["copies"].to_numpy(), bool((own != own[0]).any())
        counts = []
        for a in range(0, len(asks), 1024):
            rows = asks[a:a + 1024]
            near = (x[rows] @ x.T >= threshold) & (ids[rows, None] != ids)
            if crosses:  # members of one block meet in the block's own tile
                near &= own[rows, None] != own
            counts.append(near @ copies)
        yield pa.RecordBatch.from_arrays([pa.array(ids[asks]), pa.array(np.concatenate(counts))], ["node", "n"])


def _count_links(nodes: DataFrame, lists: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Per linked node: ``n_links``, the near duplicates of its vector, copies counted.

    They stand in its list, unless that is full; then all members of its group are
    compared, blocks of ``BLOCK`` at a time.
    """
    near = lists.filter(F.col("likeness") >= threshold)
    full = near.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LIST).select("node")
    listed = (near.join(full, "node", "left_anti")
              .join(nodes.select(F.col("node").alias("other"), "copies"), "other")
              .groupBy("node").agg(F.sum("copies").alias("n")))
    marked = groups.join(full.withColumn("full", F.lit(True)), "node", "left").fillna(False, ["full"])
    sizes = marked.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.max("full").alias("any")).filter("any")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tile = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64(
        "component", F.least(k, "own"), F.greatest(k, "own")))
    members = (marked.join(sizes.withColumn("blocks", blocks), "component").withColumn("own", own)
               .select("node", "full", "own", F.explode(tile).alias("tile"))
               .join(nodes.select("node", "copies", "vector"), "node"))
    counted = map_batches(members.repartition("tile").sortWithinPartitions("tile"), _links_of_block,
                          "node long, n long", threshold)
    return listed.unionByName(counted).groupBy("node").agg(F.sum("n").alias("n_links"))


def _audit(batches: Iterator[pa.RecordBatch], sample: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """How many near duplicates each vector of ``sample`` has in these batches."""
    ids, kinds = sample["node"].to_numpy(), sample["kind"].to_numpy()
    vectors = unit_vectors(sample["vector"].combine_chunks())
    counts = np.zeros(len(ids), np.int64)
    for whole in batches:
        for batch in _by_length(whole):
            x = unit_vectors(batch.column("vector"))
            if x.shape[1] == vectors.shape[1]:
                near = (vectors @ x.T >= threshold) & (kinds[:, None] == batch.column("kind").to_numpy())
                near &= ids[:, None] != batch.column("node").to_numpy()
                counts += near @ batch.column("copies").to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["node", "truth"])


def recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """The share of the links of ``AUDITED`` vectors that ``links`` counts."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(7))).limit(AUDITED).toArrow()
    lengths = np.diff(sample["vector"].combine_chunks().offsets.to_numpy())
    if not len(lengths):
        return 1.0
    sample = sample.filter(pa.array(lengths == np.bincount(lengths).argmax()))
    truth = map_batches(nodes, _audit, "node long, truth long", sample, threshold).groupBy("node").agg(
        F.sum("truth").alias("truth"))
    found = truth.join(links, "node", "left").agg(F.sum("truth"), F.sum(F.least("truth", "n_links"))).head()
    return (found[1] or 0) / found[0] if found[0] else 1.0


def similar_vectors(vectors: DataFrame, threshold: float, id_col: str = "vec_id", label_col: str = "label",
                    vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id and whether it is kept.

    Two rows are linked when their labels are equal and the cosine of their vectors, of
    equal length, is at least ``threshold``. ``n_links`` counts a row's links,
    ``component_id`` is the smallest id that links lead to, and the row of that id is kept. Rows with
    a null label, or a vector that is null, zero or holds null or non-finite
    components, are linked with nothing. Equal rows are linked like others; a null id
    counts as larger than any. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "similar-vectors")
    fits = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull())
    (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                    F.col(vector_col).alias("vector"))
     .select("vec_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("label", F.size("vector")).alias("kind"),
             F.when(fits, F.col("vector")).alias("vector"))
     .withColumn("digest", F.when(F.col("vector").isNotNull(), F.struct(
         F.xxhash64("kind", "vector").alias("a"), F.xxhash64(F.lit(1), "kind", "vector").alias("b"))))
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")

    # Equal vectors are one node, known by one of its rows.
    (rows.filter("vector is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")
    (rows.select(F.col("row").alias("node"), "kind", "vector").join(classes.drop("digest", "least"), "node")
     .write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    links, groups = _linked_nodes(spark, nodes, folder, threshold)

    known = (classes.join(links, "node", "left").join(groups, "node", "left")
             .select("digest", "copies", "least", "n_links", F.coalesce("component", "node").alias("component")))
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(smallest, "component").select(
        "digest", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), "component_id")
    return (rows.select("vec_id", "digest").join(known, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _linked_nodes(spark: SparkSession, nodes: DataFrame, folder: str, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links of each node (``node``, ``n_links``) and its group (``node``, ``component``)."""
    n, n_nodes, step, trees, seed, lists = shuffle_partitions(spark), nodes.count(), 0, TREES, 0, None
    vector = nodes.schema["vector"].dataType.simpleString()

    def search(members: DataFrame, keys: list[str]) -> DataFrame:
        nonlocal step, lists
        map_batches(members, _compare, FOUND, keys, threshold).write.parquet(f"{folder}/found/step={step}")
        found = spark.read.parquet(f"{folder}/found/step={step}")
        _merged(lists, found).write.parquet(f"{folder}/lists/{step}")
        step += 1
        lists = spark.read.parquet(f"{folder}/lists/{step - 1}").drop("place")
        return lists

    while True:
        placed = map_batches(nodes.select("node", "kind", "vector"), _grow_trees,
                             f"tree long, leaf long, node long, kind long, vector {vector}", trees, seed)
        placed = placed.withColumn("worst", F.lit(-2.0))
        order = "kind", "tree", "leaf", "node"
        search(placed.repartitionByRange(n, *order).sortWithinPartitions(*order), ["kind", "tree"])
        while lists.filter("fresh").count() > SETTLED * LIST * n_nodes:
            around = _around(lists, step).join(_with_worst(nodes.select("node", "vector"), lists.drop("fresh"), threshold), "node")
            lists = lists.drop("fresh")
            search(around.repartition("pivot", "part").sortWithinPartitions("pivot", "part"), ["pivot", "part"])
        links = spark.read.parquet(f"{folder}/found").filter(F.col("likeness") >= threshold)
        groups = checkpoint(connected_components(flat_links(links, "node", "other")))
        counted = checkpoint(_count_links(nodes, lists, groups, threshold))
        if recall(nodes, counted, threshold) >= RECALL:
            return counted, groups
        seed, trees, lists = seed + trees, 2 * trees, lists.drop("fresh")


def document_vectors_alike(spark: SparkSession, data: str) -> DataFrame:
    """Groups of ``embeddings`` with the same label and a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, data, "embeddings"), 0.93)
