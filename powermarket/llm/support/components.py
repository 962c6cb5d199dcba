"""Connected components of a graph with integer nodes.

Each iteration contracts edges locally within each partition, then links every node to the
smallest node two hops away. Both steps spread high-degree nodes across tasks to handle skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode, when

from powermarket.functions.frames import broadcast_if_small
from powermarket.llm.support.batches import coalesce_batches
from powermarket.sources.scratch import Scratch

EDGES = "node long, root long"

_BYTES_PER_CONTRACTION = 16 << 20


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    ``input_edges`` must have two non-null long columns. Order, duplicates and self-loops do not affect the result.
    """
    edges = scratch.keep(_contract_edges(input_edges.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = scratch.keep(_contract_edges(_shortcut_edges(edges, scratch)))
    return edges


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _BYTES_PER_CONTRACTION):
            yield build_star_edges(table["node"].to_numpy(), table["root"].to_numpy())

    return edges.hint("rebalance", "root").mapInArrow(contract_partition, EDGES)


def _shortcut_edges(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each edge's endpoints with their parents. An edge from a node to its own parent keeps that node."""
    # Materialize first: Spark only splits a skewed join when both sides come directly from a shuffle.
    parents = broadcast_if_small(
        scratch.keep(edges.groupBy("node").agg(F.min("root").alias("parent")))
    )
    joined = edges.join(parents, "node").join(
        parents.toDF("root", "parent_of_root"), "root", "left"
    )
    source_node = when(col("root") == col("parent"), col("node")).otherwise(
        col("parent")
    )
    return joined.select(
        source_node.alias("node"), coalesce("parent_of_root", "root").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "node"))
    roles = endpoints.groupBy("node").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("n_roles")
    )
    return roles.filter("n_roles > 1").count() == 0
