"""PageRank on the directed graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from linkcast.algorithms.blocks import Blocks, packed_array_udf
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.sources.scratch import materialize, release

_STEPS_PER_CHECK = 6


def pagerank(
    graph: Neighborhoods, damping: float = 0.85, tolerance: float = 7e-4
) -> DataFrame:
    """Return ``id, pagerank``, normalized to a mean of 1. Duplicate edges count once.

    Redistributing the rank of dangling vertices uniformly would only rescale the solution, so that
    rank is dropped and the result is normalized at the end. Iteration stops when no vertex's
    relative change over six steps exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    max_relative_change = packed_array_udf(
        lambda delta, contribs: float(np.abs(delta / contribs).max()), "double"
    )
    with Blocks(graph, directed=True) as blocks:
        # ``shares`` holds each vertex's contribution per outgoing edge; ``values`` holds its delta.
        initial_state = blocks.start(lambda fan_out: 1 / np.maximum(fan_out, 1))
        first_contribs = _run_power_iterations(
            blocks, initial_state, damping, 1 - damping
        ).toDF("block", "shares")
        first_delta = packed_array_udf(np.subtract)("shares", "values")
        state = materialize(
            first_contribs.join(initial_state.hint("merge"), "block").withColumn(
                "values", first_delta
            )
        )
        while (
            residual := state.select(
                F.max(max_relative_change("values", "shares"))
            ).first()[0]
            or 0
        ) > tolerance:
            # The teleport term is the same in every step, so it cancels out of the delta.
            delta = _run_power_iterations(blocks, state, damping, 0)
            previous, joined = state, delta.join(
                state.drop("values").hint("merge"), "block"
            )
            state = materialize(
                joined.withColumn(
                    "shares", packed_array_udf(np.add)("shares", "values")
                )
            )
            release(previous)
    contribs = blocks.rows(
        state.select("block", col("shares").alias("values")), "double"
    )
    rank = expr("value * greatest(fan_out, 1) AS rank")
    ranks = materialize(
        blocks.vertices.join(contribs.hint("merge"), "number").select("id", rank)
    )
    mean = ranks.select(avg("rank")).scalar()
    return ranks.select("id", (col("rank") / mean).alias("pagerank"))


def _run_power_iterations(
    blocks: Blocks, state: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run the steps between two convergence checks, adding ``teleport`` to every rank each step."""

    def sum_contribs(contribs, counts):
        return np.add.reduceat(contribs, np.cumsum(counts) - counts)

    def update_contribs(receivers, contribs, fan_out):
        ranks = damping * np.bincount(receivers, contribs, len(fan_out)) + teleport
        return ranks / np.maximum(fan_out, 1)

    for _ in range(_STEPS_PER_CHECK):
        state = blocks.step(state, sum_contribs, update_contribs)
    return state
