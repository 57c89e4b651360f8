"""Distributed union-find for link sets that do not fit on one machine.

Each task runs union-find on a bounded partition of the links and emits a depth-one tree per
connected component. Pointer jumping then moves every node to its root's root, and the links are
repartitioned by node, until convergence. Links are never grouped by root, so even a very large
component is spread across tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from linkcast.llm.joins import lookup
from linkcast.sources.scratch import materialize, release

LINKS_SCHEMA = "node long, root long"


def find_roots(links: DataFrame, links_per_task: int = 1 << 19) -> DataFrame:
    """Map each non-root node to the smallest node in its connected component, as ``node, root``.

    ``links`` is a materialized table whose ``node`` and ``root`` columns are the link endpoints.
    Each iteration releases the previous iteration's tables.
    """
    stale_tables = []
    while True:
        num_tasks = max(1, math.ceil(links.count() / links_per_task))
        partitioned = links.select(
            "node", "root", pmod(xxhash64("node"), lit(num_tasks)).alias("task")
        )
        trees = materialize(
            partitioned.groupBy("task").applyInArrow(_union_find_batch, LINKS_SCHEMA)
        )
        release(*stale_tables)
        if num_tasks == 1:
            return trees
        root_bounds = materialize(
            trees.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("most")
            )
        )
        with_grandparents = lookup(
            trees,
            root_bounds.selectExpr("node AS root", "least"),
            "root",
            "node",
            "left",
        )
        jump_exprs = [
            "node",
            "coalesce(least, root) AS root",
            "least IS NOT NULL AS moved",
        ]
        links = materialize(with_grandparents.selectExpr(*jump_exprs).distinct())
        converged = (
            links.filter("moved").isEmpty()
            and root_bounds.filter("least < most").isEmpty()
        )
        release(trees, root_bounds)
        if converged:
            return links.drop("moved")
        stale_tables = [links]


def run_union_find(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Run in-memory union-find and return ``node, root`` for each non-root node.

    Uses path compression, and the smaller root becomes the parent in each union.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parents != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[parents[has_parent]]})


def _union_find_batch(links: pa.Table) -> pa.Table:
    return run_union_find(links["node"].to_numpy(), links["root"].to_numpy())
