"""Connected-component labelling for a bounded set of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def label_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition's edges (a, b) with the smallest node id in its partition-local component."""
    edge_batches = list(batches)
    if not edge_batches:
        return
    edges = pa.concat_batches(edge_batches)
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "label": nodes[parents]})
