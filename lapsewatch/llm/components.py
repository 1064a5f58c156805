"""Connected components by recursive contraction of evenly sized edge partitions (cells)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod

from lapsewatch.llm.arrays import Groups, mix64
from lapsewatch.llm.blocks import group_round_robin
from lapsewatch.llm.busy_keys import SkewedKeys
from lapsewatch.operators.layout import get_shuffle_partitions
from lapsewatch.sources.workspace import materialize_to_parquet

EDGES_PER_CELL = 250_000


def _contract_components(cell: pa.Table) -> pa.Table:
    """Map each node in a cell to the root of its local component: the node with the lowest hash.

    Unlike ids, hashes do not increase along a chain of document versions, so all parts of a chain
    contract in the same pass.
    """
    endpoints = np.concatenate([cell["a"].to_numpy(), cell["b"].to_numpy()])
    nodes = Groups(mix64(endpoints.view(np.uint64)).view(np.int64))
    root = np.arange(len(nodes.keys))
    a, b = np.split(nodes.spread(root), 2)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    ids = nodes.reduce(np.minimum, endpoints)
    return pa.table({"node": ids, "root": ids[root], "root_hash": nodes.keys[root]})


def connected_components(
    edges: DataFrame, cell_links: int = EDGES_PER_CELL
) -> DataFrame:
    """Return ``node`` and ``root`` for each endpoint of the materialized ``edges`` (``a``, ``b``).

    Nodes share a root, itself a node, if and only if they are connected. Edges are hash-partitioned
    into cells on both endpoints, which avoids skew from high-degree nodes. Each cell is contracted;
    if cells assign a node different roots, those roots are connected for the next pass.
    """
    n_edges = edges.count()
    if not n_edges:
        return edges.select(col("a").alias("node"), col("b").alias("root"))
    n_cells = math.ceil(n_edges / cell_links)
    cell = pmod(F.hash("a", "b", lit(n_edges)), lit(n_cells)).alias("cell")
    by_cell = group_round_robin(
        edges.select("a", "b", cell),
        "cell",
        min(n_cells, get_shuffle_partitions(edges)),
    )
    contracted = by_cell.applyInArrow(
        _contract_components, "node BIGINT, root BIGINT, root_hash BIGINT"
    )
    local_roots = materialize_to_parquet(contracted, "contracted")
    if n_cells == 1:
        return local_roots.drop("root_hash")

    min_hash_root = min_by("root", "root_hash").alias("chosen")
    chosen_roots = materialize_to_parquet(
        local_roots.groupBy("node").agg(min_hash_root), "roots"
    )
    conflicts = local_roots.join(chosen_roots, "node").filter(
        col("root") != col("chosen")
    )
    root_edges = conflicts.select(
        col("root").alias("a"), col("chosen").alias("b")
    ).distinct()
    root_components = connected_components(
        materialize_to_parquet(root_edges, "root-links"), cell_links
    )
    resolved = SkewedKeys.of(chosen_roots, "chosen").join(
        chosen_roots,
        root_components.withColumnRenamed("node", "chosen"),
        spread_by="node",
        how="left",
    )
    return materialize_to_parquet(
        resolved.select("node", coalesce("root", "chosen").alias("root")), "labels"
    )
