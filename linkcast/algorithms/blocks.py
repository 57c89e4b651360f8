"""Block-partitioned adjacency matrix for iterative algorithms with one value per vertex.

Vertices are hash-partitioned into blocks of bounded size, and the state has one row of packed
``values`` per ``block``. The edges between two blocks never change, so the sending and receiving
sides cache the same edge order. Each superstep then shuffles only packed values in that order,
instead of one keyed row per edge.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    udf,
)

from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.operators.neighborhoods import Neighborhoods, to_adjacency
from linkcast.operators.skew import HotKeys
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTITIONS_PER_BLOCK = 1000
_OUT_EDGES_SCHEMA = "part int, senders binary, counts binary, receivers binary, targets binary, cuts binary"
_MESSAGES_SCHEMA = "array<struct<block: int, message: binary>>"


class Blocks:
    """Context manager that caches the edges of ``graph`` in blocks. Undirected by default.

    ``vertices`` maps each ``id`` to its index (``number``) and out-degree (``fan_out``), and
    ``links`` uses those indices as endpoints. A vertex receives at most ``most_heard`` values from
    each block. Blocks skewed by a hub are split into several partitions, so no single task
    processes all of the hub's edges.
    """

    def __init__(
        self, graph: Neighborhoods, directed: bool = False, most_heard: int = 1
    ):
        spark = graph.spark
        is_out_edge = col("outgoing") > 0 if directed else lit(True)
        min_blocks = graph.link_count // (_PARTITIONS_PER_BLOCK * slice_rows(spark)) + 1
        self._count = max(
            min_blocks, min(graph.partitions, spark.sparkContext.defaultParallelism)
        )
        local_index = (
            row_number().over(Window.partitionBy("block").orderBy("id")).cast("long")
            - 1
        )
        self.vertices = materialize(
            graph.adjacency.groupBy("id")
            .agg(count_if(is_out_edge).alias("fan_out"), count("*").alias("links"))
            .withColumn("block", expr(f"int(pmod(xxhash64(id), {self._count}))"))
            .transform(self._by_block)
            .withColumn("number", local_index * self._count + col("block"))
        )
        hot_keys = HotKeys.from_counts(self.vertices, "id", "links")
        links = graph.links
        for endpoint in ENDPOINT_COLUMNS:
            links = hot_keys.lookup(
                links, self.vertices.selectExpr(f"id AS {endpoint}", "number"), endpoint
            )
            links = links.withColumn(endpoint, col("number")).drop("number")
        self.links = materialize(links)
        self._lay_out(to_adjacency(self.links).filter(is_out_edge), most_heard)

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._incoming.unpersist()
        self._outgoing.unpersist()

    def start(self, values: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Build the initial state by applying ``values`` to each block's ``fan_out`` array."""
        return self._incoming.select(
            "block", packed_array_udf(values)("fan_out").alias("values")
        )

    def step(self, state: DataFrame, combine: Callable, update: Callable) -> DataFrame:
        """Run one superstep, sending each vertex's value along its edges, and return the new state.

        ``combine(values, counts)`` takes a block's outgoing values, grouped by receiver, and
        reduces each group to at most ``most_heard`` values. ``update(receivers, values, fan_out)``
        computes a block's new values from all incoming ones; ``receivers`` are block-local indices.
        """

        def scatter(values, senders, counts, targets, cuts):
            return _build_messages(combine(values[senders], counts), targets, cuts)

        offsets = lit(self._first_parts)
        block = col("block")
        partition_ids = explode(sequence(offsets[block], offsets[block + 1] - 1)).alias(
            "part"
        )
        outgoing = self._outgoing.join(
            self._by_part(state.select(partition_ids, "values")), "part"
        )
        messages = packed_array_udf(scatter, _MESSAGES_SCHEMA)(
            "values", "senders", "counts", "targets", "cuts"
        )
        received = self._incoming.join(
            self._gathered(outgoing, messages), "block", "left"
        )
        values = packed_array_udf(update)("receivers", "heard", "fan_out")
        return received.select("block", values.alias("values"))

    def rows(self, state: DataFrame, value_type: str) -> DataFrame:
        """Unpack ``state`` to one ``number, value`` row per vertex, of SQL type ``value_type``."""
        values = packed_array_udf(
            lambda values: values.tolist(), f"array<{value_type}>"
        )("values")
        exploded = state.select("block", posexplode(values).alias("place", "value"))
        return exploded.selectExpr(f"place * {self._count}L + block AS number", "value")

    def _lay_out(self, arcs: DataFrame, most_heard: int) -> None:
        edge_counts = dict(self.vertices.groupBy("block").sum("fan_out").collect())
        max_edges = 2 * sum(edge_counts.values()) / self._count + 1
        partition_counts = [
            math.ceil(edge_counts.get(block, 0) / max_edges) or 1
            for block in range(self._count)
        ]
        self._first_parts = list(accumulate(partition_counts, initial=0))
        src_block, dst_block = (
            expr(f"int({endpoint} % {self._count})") for endpoint in ("id", "nbr")
        )
        partition_id = (
            lit(self._first_parts)[src_block]
            + dst_block % lit(partition_counts)[src_block]
        )
        self._outgoing = _cache(
            self._by_part(arcs.select(partition_id.alias("part"), "id", "nbr"))
            .groupBy("part")
            .applyInArrow(
                partial(_pack_out_edges, self._count, most_heard), _OUT_EDGES_SCHEMA
            )
            .transform(self._by_part)
        )
        index_messages = packed_array_udf(_build_messages, _MESSAGES_SCHEMA)(
            "receivers", "targets", "cuts"
        )
        receivers = self._gathered(self._outgoing, index_messages).toDF(
            "block", "receivers"
        )
        out_degrees = expr("sort_array(collect_list(struct(number, fan_out))).fan_out")
        pack_udf = udf(lambda counts: _pack(np.array(counts)), "binary")
        blocks = (
            self._by_block(self.vertices)
            .groupBy("block")
            .agg(out_degrees.alias("fan_out"))
        )
        blocks = blocks.join(receivers, "block", "left").withColumn(
            "fan_out", pack_udf("fan_out")
        )
        self._incoming = _cache(self._by_block(blocks))

    def _gathered(self, partitions: DataFrame, messages: Column) -> DataFrame:
        shuffled = self._by_block(partitions.select("part", inline(messages)))
        sorted_messages = expr(
            "sort_array(collect_list(struct(part, message))).message AS heard"
        )
        return shuffled.groupBy("block").agg(sorted_messages)

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._count, "block").hint("merge")

    def _by_part(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._first_parts[-1], "part").hint("merge")


def packed_array_udf(
    func: Callable, return_type: str | None = None
) -> Callable[..., Column]:
    """Wrap a function of NumPy arrays as a UDF over packed binary columns.

    The UDF returns a packed array, or a value of the SQL type ``return_type`` if one is given.
    """

    def wrapper(*packed):
        result = func(*map(_unpack, packed))
        return result if return_type else _pack(result)

    return udf(wrapper, return_type or "binary")


def _cache(df: DataFrame) -> DataFrame:
    df.persist().count()
    return df


def _pack(values: np.ndarray) -> bytes:
    return values.tobytes() + values.dtype.char.encode()


def _unpack(packed: bytes | list[bytes] | None) -> np.ndarray:
    if packed is None:
        return np.empty(0, np.int32)
    if isinstance(packed, list):
        return np.concatenate([_unpack(chunk) for chunk in packed])
    return np.frombuffer(memoryview(packed)[:-1], chr(packed[-1]))


def _build_messages(
    values: np.ndarray, targets: np.ndarray, cuts: np.ndarray
) -> list[tuple]:
    return list(zip(targets.tolist(), map(_pack, np.split(values, cuts[1:]))))


def _pack_out_edges(blocks, most_heard, arcs):
    """Pack a partition's edges into one row, sorted by destination block and local index."""
    dst_indices, dst_blocks = np.divmod(arcs["nbr"].to_numpy(), blocks)
    senders = arcs["id"].to_numpy() // blocks
    dst_keys = dst_blocks << 32 | dst_indices
    order = np.lexsort((senders, dst_keys))
    dst_keys, counts = np.unique(dst_keys[order], return_counts=True)
    dst_keys = np.repeat(dst_keys, np.minimum(counts, most_heard))
    columns = {
        "senders": senders[order],
        "counts": counts,
        "receivers": dst_keys & 0xFFFFFFFF,
    }
    columns["targets"], columns["cuts"] = np.unique(dst_keys >> 32, return_index=True)
    packed = {
        name: [_pack(values.astype(np.int32))] for name, values in columns.items()
    }
    return pa.table({"part": arcs["part"][:1], **packed})
