"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larder.operators.lookup import lookup_join
from larder.workspace import checkpoint_rows

EDGE_SCHEMA = "node BIGINT, root BIGINT"


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each node to the minimum node in its component, given (``node``, ``root``) edges.

    The minimum node itself has no output row. Each iteration partitions the edges evenly, contracts
    each partition to stars, merges stars that share a node and halves all paths. It stops when only
    disjoint stars remain.
    """
    edges = checkpoint_rows(edges)
    while True:
        n_partitions = edges.count() // edges_per_task + 1
        stars = checkpoint_rows(
            edges.repartition(n_partitions).mapInArrow(_contract, EDGE_SCHEMA)
        )
        if _are_disjoint_stars(stars):
            return stars
        edges = checkpoint_rows(_hook_and_jump(stars))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.array([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    node_roles = stars.selectExpr("stack(2, node, 1, root, 0) AS (id, has_root)")
    overlaps = expr("sum(has_root) + max(1 - has_root) > 1 AS overlaps")
    return node_roles.groupBy("id").agg(overlaps).filter(col("overlaps")).isEmpty()


def _hook_and_jump(stars: DataFrame) -> DataFrame:
    min_roots = checkpoint_rows(stars.groupBy("node").agg(F.min("root").alias("least")))
    hook_edges = (
        stars.join(min_roots, "node").filter("root > least").select("root", "least")
    )
    grandparents = min_roots.selectExpr("node AS least", "least AS beyond")
    with_grandparents = lookup_join(min_roots, grandparents, ["least"], "left")
    return (
        with_grandparents.selectExpr("node", "coalesce(beyond, least) AS root")
        .union(hook_edges)
        .distinct()
    )
