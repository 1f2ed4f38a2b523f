"""Distributed connected components over an edge list, without collecting any component.

Alternates the small-star and large-star steps of Kiveris et al. (2014), which converge in a
polylogarithmic number of iterations even for long chains. The first step is extended so that each
task contracts all edges in its partition into stars, rather than only the edges of a single node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.workspace import Materializer


def connected_components(
    input_edges_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``id, component`` for a two-column edge list, labelling by the minimum reachable id.

    The minimum id of each component is omitted from the output.
    """
    # Contract locally first: each node keeps at most one edge to a smaller id per partition, so
    # high-degree nodes do not skew the shuffle.
    edges_df = _contract_to_stars(input_edges_df.toDF("id", "component"))
    while True:
        edges_df = materializer(_contract_to_stars(edges_df.repartition("id")))
        min_parent_df = materializer(
            edges_df.groupBy("id").agg(
                F.min("component").alias("above"), F.count("*").alias("ways")
            )
        )
        two_hop_df = edges_df.join(
            min_parent_df.withColumnRenamed("id", "component"), "component", "left"
        )
        if (
            min_parent_df.filter("ways > 1").isEmpty()
            and two_hop_df.filter("above IS NOT NULL").isEmpty()
        ):
            return edges_df
        edges_df = two_hop_df.select(
            "id", F.coalesce("above", "component").alias("component")
        )


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(_link_to_min_node, "id long, component long")


def _link_to_min_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the minimum node of its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    yield pa.record_batch(
        {"id": nodes[is_non_root], "component": nodes[parent[is_non_root]]}
    )
