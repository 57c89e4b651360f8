"""Batched graph diffusion from a set of focus (seed) vertices.

Focus vertices are processed in batches (``team``), each with its own column (``lane``) in the
batch's value matrix. Vertices are hash-partitioned into small *stripes*, which are assigned
round-robin to large *blocks*. A task holds one block's values for one batch in memory and streams
the block's outgoing edges stripe by stripe. Each superstep therefore shuffles one packed sum per
block and receiver instead of one row per edge, and nothing for vertices a batch has not reached.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from linkcast.algorithms.routes import repeat
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.frames import union_by_name
from linkcast.operators.neighborhoods import Neighborhoods, to_adjacency
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize, release

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task limits on the packed values received and the edges scanned in one superstep.
_MESSAGE_ENTRIES_PER_TASK = 50_000
_EDGES_PER_TASK = 150_000
_MESSAGE_SCHEMA = "team bigint, stripe int, gaps binary, values binary"
_TILE_SCHEMA = "block int, target int, senders binary, counts binary, receivers binary"


class _BlockLayout(NamedTuple):
    blocks: int
    stripes: int
    stripe_size: int
    lanes: int

    def start(self, stripe: int) -> int:
        """Return the offset of a stripe's first vertex within its block."""
        return stripe // self.blocks * self.stripe_size


def choose_blocks_and_batch_size(
    graph: Neighborhoods, num_focuses: int
) -> tuple[int, int]:
    """Choose a block count and batch size that bound task size and keep all cores busy.

    Each extra block adds messages to every superstep, so smaller batches are preferred.
    """
    num_edges = 2 * graph.link_count
    rows_per_slice = slice_rows(graph.spark)
    parallelism = min(graph.partitions, graph.spark.sparkContext.defaultParallelism)
    num_vertices = graph.vertices.count()
    max_entries = _MESSAGE_ENTRIES_PER_TASK * rows_per_slice
    # Per focus vertex, a block receives about min(vertex count, incoming edge count) values.
    max_edges = (
        _EDGES_PER_TASK * rows_per_slice if num_vertices <= max_entries else max_entries
    )
    num_blocks = max(
        2, math.ceil(parallelism / num_focuses), math.ceil(num_edges / max_edges)
    )
    max_batch_size = max_entries // (min(num_vertices, num_edges // num_blocks) + 1)
    return num_blocks, max(
        1,
        min(
            max_batch_size,
            num_focuses,
            math.ceil(num_focuses * num_blocks / parallelism),
        ),
    )


def diffuse(
    graph: Neighborhoods,
    focuses: DataFrame,
    num_blocks: int,
    weight: Column,
    steps: int,
    inflow: float,
) -> DataFrame:
    """Return ``id, team, lane, score`` for positive scores, excluding a focus and its neighbours.

    ``focuses`` is a materialized table of ``focus, team, lane``. Each focus vertex starts with a
    value of 1. In each superstep, every vertex sends its value times ``weight`` (an expression over
    the graph's vertices) to each neighbour, and ``inflow`` is added to the focus vertex.
    """
    num_batches, batch_size = (
        1 + (max_index or 0)
        for max_index in focuses.selectExpr("max(team)", "max(lane)").first()
    )
    num_stripes = num_blocks * math.ceil(graph.partitions / num_blocks)
    vertices = materialize(
        graph.vertices.select("id", weight.cast("double").alias("weight"))
        .withColumn("stripe", expr(f"int(pmod(xxhash64(id), {num_stripes}))"))
        .repartitionById(num_stripes, "stripe")
        .withColumn(
            "place", row_number().over(Window.partitionBy("stripe").orderBy("id")) - 1
        )
    )
    layout = _BlockLayout(
        num_blocks,
        num_stripes,
        1 + (vertices.agg(F.max("place")).first()[0] or 0),
        batch_size,
    )
    seeds = materialize(
        focuses.withColumnRenamed("focus", "id").join(vertices, "id").drop("id")
    )
    initial_messages, inflow_messages = (
        seeds.mapInArrow(partial(_seed_messages, layout, amount), _MESSAGE_SCHEMA)
        for amount in (1.0, inflow)
    )

    def partition_by_batch_and_block(df: DataFrame, block_expr: str) -> DataFrame:
        df = df.withColumn(
            "part", expr(f"int(team * {num_blocks} + {block_expr})")
        ).drop("team")
        return df.repartitionById(num_batches * num_blocks, "part")

    packed_graph = materialize(_pack_graph(graph, vertices, layout))
    batch_ids = expr(f"explode(sequence(0L, {num_batches - 1}L)) AS team")
    partitioned_graph = partition_by_batch_and_block(
        packed_graph.select("*", batch_ids), "block"
    ).sortWithinPartitions("part", "turn")

    def propagate(messages: DataFrame) -> DataFrame:
        # Join messages only to a partition's header row, so they sort before its cached edges.
        incoming = partition_by_batch_and_block(
            messages, f"stripe % {num_blocks}"
        ).withColumnRenamed("part", "hearer")
        joined = partitioned_graph.join(
            incoming.hint("merge"), expr("part = hearer AND turn = 0"), "left"
        )
        ordered = joined.sortWithinPartitions("part", "turn")
        return ordered.mapInArrow(partial(_propagate_messages, layout), _MESSAGE_SCHEMA)

    try:
        partitioned_graph.persist(StorageLevel.DISK_ONLY).count()
        first_step = materialize(
            union_by_name(propagate(initial_messages), inflow_messages)
        )
        last_step = repeat(
            lambda messages: union_by_name(propagate(messages), inflow_messages),
            first_step,
            steps - 1,
        )
    finally:
        partitioned_graph.unpersist()
        release(packed_graph)
    received = union_by_name(
        last_step,
        union_by_name(initial_messages, first_step).withColumn("is_near", lit(True)),
    )
    vertex_ids = vertices.select(batch_ids, "stripe", "place", "id")
    received, vertex_ids = (
        df.repartition(num_stripes, "team", "stripe").groupBy("team", "stripe")
        for df in (received, vertex_ids)
    )
    schema = vertices.selectExpr("id", "0L AS team", "0 AS lane", "0D AS score").schema
    return received.cogroup(vertex_ids).applyInArrow(
        partial(_scores, layout), schema.toNullable()
    )


def _pack_graph(
    graph: Neighborhoods, vertices: DataFrame, layout: _BlockLayout
) -> DataFrame:
    """Pack each ``block`` as an empty header row, weights and edge tiles, with sort key ``turn``."""
    num_blocks = layout.blocks
    num_stripes = layout.stripes
    links = graph.links
    vertex_indices = vertices.selectExpr(
        "id", f"place * {num_stripes}L + stripe AS number"
    )
    for endpoint in ENDPOINT_COLUMNS:
        links = graph.hot.lookup(
            links, vertex_indices.toDF(endpoint, "_number"), endpoint
        )
        links = links.withColumn(endpoint, col("_number")).drop("_number")
    sender_index = f"id % {num_stripes} DIV {num_blocks} * {layout.stripe_size} + id DIV {num_stripes}"
    encoded_edges = to_adjacency(links).selectExpr(
        f"nbr % {num_stripes} * {num_blocks} + id % {num_blocks} AS tile",
        f"shiftleft(nbr DIV {num_stripes}, 32) + {sender_index} AS arc",
    )
    tiles = encoded_edges.repartition(num_stripes, "tile").groupBy("tile")
    weights = (
        vertices.drop("id").repartitionById(num_stripes, "stripe").groupBy("stripe")
    )
    sections = [
        graph.spark.range(num_blocks, numPartitions=1).selectExpr("int(id) AS block"),
        weights.applyInArrow(
            partial(_pack_weights, layout), "block int, target int, weights binary"
        ),
        tiles.applyInArrow(partial(_pack_tile, layout), _TILE_SCHEMA),
    ]
    return union_by_name(
        *(df.withColumn("turn", lit(sort_key)) for sort_key, df in enumerate(sections))
    )


def _pack_weights(layout, vertices):
    stripe = vertices["stripe"][0].as_py()
    weights = vertices.sort_by("place")["weight"].to_numpy()
    row = {"block": stripe % layout.blocks, "target": stripe}
    return _single_row_table(row, weights=weights.tobytes())


def _pack_tile(layout, arcs):
    """Pack the edges from one block to one stripe, with senders grouped by receiver."""
    target_stripe, block = divmod(arcs["tile"][0].as_py(), layout.blocks)
    encoded_edges = np.sort(arcs["arc"].to_numpy())
    dst_indices, counts = np.unique(encoded_edges >> 32, return_counts=True)
    columns = {
        "senders": encoded_edges & 0xFFFFFFFF,
        "counts": counts,
        "receivers": np.diff(dst_indices, prepend=0),
    }
    packed = {name: _pack(values, np.int32) for name, values in columns.items()}
    return _single_row_table({"block": block, "target": target_stripe}, **packed)


def _single_row_table(keys: dict[str, int], **packed: bytes) -> pa.Table:
    columns = {name: pa.array([key], pa.int32()) for name, key in keys.items()}
    return pa.table(columns | {name: [data] for name, data in packed.items()})


def _seed_messages(layout, amount, batches):
    for seed in _rows(batches):
        values = amount * np.eye(1, layout.lanes, seed["lane"])
        yield _encode_message(
            seed["team"], seed["stripe"], np.array([seed["place"]]), values
        )


def _propagate_messages(layout, batches):
    """Sum each partition's incoming messages, apply vertex weights and send along its edges."""
    for partition_id, rows in groupby(_rows(batches), itemgetter("part")):
        block_values = np.zeros((layout.start(layout.stripes), layout.lanes))
        for row in rows:
            if row["values"]:
                indices, values = _decode_message(row)
                block_values[layout.start(row["stripe"]) + indices] += values
            elif row["weights"]:
                weights = np.frombuffer(row["weights"])
                block_values[layout.start(row["target"]) :][: len(weights)] *= weights[
                    :, None
                ]
            elif row["senders"]:
                senders, counts = (
                    _unpack(row[name], np.int32) for name in ("senders", "counts")
                )
                sums = np.add.reduceat(
                    block_values.take(senders, axis=0), counts.cumsum() - counts
                )
                is_nonzero = sums.any(axis=1)
                if is_nonzero.any():
                    indices = _unpack(row["receivers"], np.int32).cumsum()[is_nonzero]
                    yield _encode_message(
                        partition_id // layout.blocks,
                        row["target"],
                        indices,
                        sums[is_nonzero],
                    )


def _scores(layout, messages, names):
    """Sum the final messages for one batch and stripe, excluding entries flagged ``is_near``."""
    scores = np.zeros((len(names), layout.lanes))
    is_near = np.zeros(scores.shape, bool)
    for row in messages.to_pylist():
        indices, values = _decode_message(row)
        if row["is_near"]:
            is_near[indices] |= values != 0
        else:
            scores[indices] += values
    indices, lanes = np.nonzero((scores > 0) & ~is_near)
    scored_vertices = names.sort_by("place").take(indices)
    columns = {"lane": lanes.astype(np.int32), "score": scores[indices, lanes]}
    return pa.table(
        {"id": scored_vertices["id"], "team": scored_vertices["team"], **columns}
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _encode_message(
    batch_id: int, stripe: int, indices: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Encode a message with one row of ``values`` per vertex in the ascending ``indices``."""
    packed_deltas = _pack(np.diff(indices, prepend=0), np.int32)
    packed_values = _pack(values.T, np.float64)
    stripes = pa.array([stripe], pa.int32())
    return pa.record_batch(
        {
            "team": [batch_id],
            "stripe": stripes,
            "gaps": [packed_deltas],
            "values": [packed_values],
        }
    )


def _decode_message(message: dict) -> tuple[np.ndarray, np.ndarray]:
    indices = _unpack(message["gaps"], np.int32).cumsum()
    return indices, _unpack(message["values"], np.float64).reshape(-1, len(indices)).T


def _pack(values: np.ndarray, kind: type) -> bytes:
    """Serialize ``values`` with byte-stream splitting, so the high-order bytes compress well."""
    return (
        values.astype(kind).ravel().view(np.uint8).reshape(values.size, -1).T.tobytes()
    )


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return byte_planes.T.ravel().view(kind)
