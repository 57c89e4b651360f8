"""Distributed k-core decomposition (Montresor, De Pellegrini, Miorandi, 2013).

Each vertex's estimate starts at its degree and is repeatedly lowered to the h-index of its
neighbours' estimates: the largest h such that h neighbours have an estimate of at least h. Long
paths need many supersteps, but each estimate takes only about one byte to shuffle.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcast.algorithms.blocks import Blocks, packed_array_udf
from linkcast.algorithms.routes import repeat
from linkcast.functions.pairs import (
    ENDPOINT_COLUMNS,
    has_distinct_endpoints,
    has_both_endpoints,
)
from linkcast.operators.frames import union_by_name, total
from linkcast.operators.graph import endpoint_vertices
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize, release

_STEPS_PER_CHECK = 3


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``id, core_number, core_neighbors`` for every endpoint. Self-loops are not counted.

    The k-core is the maximal subgraph in which every vertex has at least k neighbours. A vertex's
    core number is the largest k whose core contains it, and ``core_neighbors`` counts its
    neighbours in that core.
    """
    graph = Neighborhoods(edges.filter(has_distinct_endpoints()))
    # A k-core has more than k^2 / 2 links, which bounds the neighbours needed for any estimate.
    max_core = math.isqrt(2 * graph.link_count)
    with Blocks(graph, most_heard=max_core) as blocks:
        cores = materialize(
            blocks.rows(_iterate_until_converged(blocks, max_core), "bigint")
        )
    core_stats = (
        blocks.vertices.join(cores, "number")
        .join(_count_core_neighbors(blocks, cores), "number")
        .selectExpr("id", "value AS core_number", "count AS core_neighbors")
    )
    self_loop_vertices = endpoint_vertices(
        edges.filter(has_both_endpoints() & ~has_distinct_endpoints())
    )
    return (
        union_by_name(core_stats, self_loop_vertices)
        .groupBy("id")
        .agg(total("core_number"), total("core_neighbors"))
    )


def _iterate_until_converged(blocks: Blocks, max_core: int) -> DataFrame:
    """Return the final estimates. They never increase, so an unchanged sum means convergence."""

    def keep_top_estimates(estimates, counts):
        keep_mask = np.ones(len(estimates), bool)
        end_offsets = np.cumsum(counts)
        for end, count in zip(
            end_offsets[counts > max_core], counts[counts > max_core]
        ):
            estimates[end - count : end].sort()
            keep_mask[end - count : end - max_core] = False
        return estimates[keep_mask]

    def compute_h_index(receivers, estimates, fan_out):
        # Build a histogram of received estimates per vertex, with one bin per possible core number.
        message_counts = np.bincount(receivers, minlength=len(fan_out))
        bin_vertices = np.repeat(np.arange(len(message_counts)), message_counts + 1)
        bin_offsets = np.cumsum(message_counts + 1) - message_counts - 1
        bins = bin_offsets[receivers] + np.minimum(estimates, message_counts[receivers])
        histogram = np.bincount(bins, minlength=len(bin_vertices))
        count_at_least = (
            np.cumsum(message_counts)[bin_vertices] - np.cumsum(histogram) + histogram
        )
        has_enough_neighbors = (
            count_at_least >= np.arange(len(bin_vertices)) - bin_offsets[bin_vertices]
        )
        cores = np.add.reduceat(has_enough_neighbors, bin_offsets, dtype=np.int64) - 1
        return cores.astype(np.min_scalar_type(cores.max()))

    state = blocks.start(lambda fan_out: np.minimum(fan_out, max_core))
    sums = []
    estimate_sum = F.sum(
        packed_array_udf(lambda cores: int(cores.sum()), "bigint")("values")
    )
    while len(sums) < 2 or sums[-1] != sums[-2]:
        previous = state
        state = repeat(
            lambda current: blocks.step(current, keep_top_estimates, compute_h_index),
            state,
            _STEPS_PER_CHECK,
        )
        release(previous)
        sums.append(state.select(estimate_sum).first()[0])
    return state


def _count_core_neighbors(blocks: Blocks, cores: DataFrame) -> DataFrame:
    """Return ``number, count``, counting each vertex's neighbours of equal or higher core number."""
    hot_keys = HotKeys.from_counts(blocks.vertices, "number", "links")
    links = blocks.links
    for endpoint in ENDPOINT_COLUMNS:
        links = hot_keys.lookup(
            links.drop("forward", "backward"),
            cores.toDF(endpoint, f"{endpoint}_core"),
            endpoint,
        )
    counted_endpoints = "array(IF(src_core <= dst_core, src, NULL), IF(dst_core <= src_core, dst, NULL))"
    return (
        links.selectExpr(f"explode({counted_endpoints}) AS number")
        .dropna()
        .groupBy("number")
        .count()
    )
