"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.workers import map_batches
from larkspur.operators.layout import checkpoint


def _least_neighbours(edges: DataFrame) -> DataFrame:
    # Written out, so that the join that follows can split a node with very many neighbours.
    return checkpoint(edges.groupBy("u").agg(F.min("v").alias("least")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = F.least("u", "least")
    return (both.join(_least_neighbours(both), "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), least.alias("v")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    near = edges.join(_least_neighbours(edges), "u")
    return (near.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(near.select("u", F.col("least").alias("v")))
            .filter(F.col("u") != F.col("v")).distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which itself has none."""
    sides = edges.select("u", "v", F.lit(False).alias("center")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(None).cast("long").alias("v"), F.lit(True).alias("center")))
    nodes = sides.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.max("center").alias("center"))
    return nodes.filter("low < high or low is not null and center").isEmpty()


def _flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a task as stars around the least node, about a million links at a time."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    def stars() -> pa.RecordBatch:
        flat = [(x, find(x)) for x in list(parent)]
        nodes = np.array([e for e in flat if e[0] != e[1]], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > 1_000_000:
            yield stars()
            parent.clear()
    yield stars()


def _found_flat(batches: Iterator[pa.RecordBatch], module: str, name: str, *args) -> Iterator[pa.RecordBatch]:
    yield from _flatten(getattr(importlib.import_module(module), name)(batches, *args))


def flat_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Links ``a``, ``b`` that connect the same nodes as ``links`` (no nulls), already
    contracted by each task. What is left for ``connected_components`` is to join the tasks' stars."""
    return map_batches(links.select(a, b), _flatten, "a long, b long")


def found_links(rows: DataFrame, function: Callable, *args) -> DataFrame:
    """``flat_links`` of the links that ``function(batches, *args)``, a top-level function, finds in
    ``rows``. One Python worker does both, so a task holds no second one."""
    return map_batches(rows, _found_flat, "a long, b long", function.__module__, function.__name__, *args)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per node of ``links``: ``node`` and ``component``, the least node it is connected with.

    Large-star and small-star steps take turns until only stars are left; both keep
    connections as they are and flatten them towards the least node. A node
    linked only with itself, or with null, does not appear.
    """
    forward = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = checkpoint(links.filter(F.col(a) != F.col(b)).select(*forward).distinct())
    while not _all_stars(edges):
        edges = checkpoint(small_star(large_star(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
