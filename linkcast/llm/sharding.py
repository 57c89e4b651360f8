"""Balance shards by size using histogram sort (Kale and Krishnan, 1993).

Each pass computes the exact byte count between candidate boundaries. Boundaries still too far from
their targets are refined in the next pass. These passes read only keys and sizes; the full rows
are shuffled once, at the end. Each shard is sorted as several range partitions, so it does not
have to fit in one task. The histogram also provides the row offset of each range.
"""

import json
import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from linkcast.llm.joins import unused_column_name
from linkcast.settings import shuffle_partitions
from linkcast.sources.folders import publish
from linkcast.sources.scratch import materialize, short_lived_scratch

ID_BYTES = 8
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_PROBES_PER_PASS = 8192
_MIN_PROBES = 8
_RANGE_TOLERANCE = 0.1


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the size of an id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[Column] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive 0-based index within its shard.

    Shards are contiguous ranges of the rows sorted by ``order``, a list of integer keys that
    defaults to a deterministic shuffle of the documents. Each boundary deviates from its target by
    at most ``tolerance`` times the mean shard ``size``, or else by half the row that straddles it.

    Null keys sort first and null sizes count as 0. Rows that tie on all keys, such as duplicates,
    get adjacent slots in the same shard. A text larger than the target shard size may leave other
    shards empty. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are
    overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = document_size() if size is None else coalesce(size.cast("long"), lit(0))
    keys = order or [xxhash64("doc_id"), xxhash64("text")]
    position = array(*(coalesce(key.cast("long"), lit(_LOWEST)) for key in keys))
    ranges_per_shard = math.ceil(shuffle_partitions(df.sparkSession) / num_shards)
    with short_lived_scratch(df.sparkSession):
        sizes_df = materialize(
            df.select(position.alias("position"), size.alias("size"))
        )
        splitters = _find_splitters(
            sizes_df, len(keys), num_shards, ranges_per_shard, tolerance
        )

    offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - offsets[i - i % ranges_per_shard] for i, offset in enumerate(offsets)
    ]
    position_col = unused_column_name(df, "position")
    range_col = unused_column_name(df, "range")
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return (
        df.withColumn(position_col, position)
        .withColumn(
            range_col, bisect_bounds(col(position_col), [s.position for s in splitters])
        )
        .repartitionById(num_shards * ranges_per_shard, range_col)
        .withColumn("shard", floor(col(range_col) / ranges_per_shard).cast("int"))
        .withColumn(
            "slot", array_literal(first_slots, "long")[col(range_col)] + index_in_range
        )
        .drop(position_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new table partitioned by shard."""
    publish(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by=["shard"]
    )


def split_into_blocks(
    df: DataFrame, size: Column, order: Sequence[Column], max_size: int
) -> Iterator[DataFrame]:
    """Yield one or more blocks whose total ``size`` exceeds ``max_size`` by at most one row."""
    num_blocks = math.ceil((df.agg(F.sum(size)).first()[0] or 0) / max_size)
    if num_blocks <= 1:
        yield df
        return
    sharded_df = materialize(assign_shards(df, num_blocks, size, order, tolerance=0))
    for block in range(num_blocks):
        yield sharded_df.filter(col("shard") == block).select(*df.columns)


class _Splitter(NamedTuple):
    position: tuple[int, ...]
    rows_below: int
    miss: float


class _Cell(NamedTuple):
    """A histogram bin of rows whose keys start with ``prefix``, then a value in ``[low, high]``."""

    prefix: tuple[int, ...]
    low: int
    high: int
    size: int
    rows: int
    size_below: int = 0
    rows_below: int = 0

    def start(self) -> tuple[int, ...]:
        return (*self.prefix, self.low)

    def end(self, num_keys: int) -> tuple[int, ...]:
        """Return an exclusive upper bound, relying on an array sorting after its own prefixes."""
        return (*self.prefix, self.high, *[_HIGHEST] * (num_keys - len(self.prefix)))

    def divisible(self, num_keys: int) -> bool:
        return self.rows > 1 and (
            self.low < self.high or len(self.prefix) + 1 < num_keys
        )

    def on_deciding_key(self) -> "_Cell":
        """Return the same cell, advanced to the next sort key if all rows tie on this one."""
        if self.low < self.high:
            return self
        return self._replace(prefix=self.start(), low=_LOWEST, high=_HIGHEST)

    def nearer_edge(self, target: float, num_keys: int) -> _Splitter:
        offset = target - self.size_below
        if offset <= self.size / 2:
            return _Splitter(self.start(), self.rows_below, offset)
        return _Splitter(
            self.end(num_keys), self.rows_below + self.rows, self.size - offset
        )


def _find_splitters(
    sizes_df: DataFrame,
    num_keys: int,
    num_shards: int,
    ranges_per_shard: int,
    tolerance: float,
) -> list[_Splitter]:
    """Find all range boundaries. Those within a shard only need to balance task sizes."""
    root_cell = _Cell((), *sizes_df.agg(*_cell_aggregates(col("position")[0])).first())
    if not root_cell.rows:
        return []
    step = root_cell.size / (num_shards * ranges_per_shard)
    targets = [
        (
            i * step,
            step
            * (
                _RANGE_TOLERANCE
                if i % ranges_per_shard
                else tolerance * ranges_per_shard
            ),
        )
        for i in range(1, num_shards * ranges_per_shard)
    ]
    cells = [root_cell]
    while True:
        offsets = [cell.size_below for cell in cells]
        target_cells = [
            cells[bisect_right(offsets, target) - 1] for target, _ in targets
        ]
        splitters = [
            cell.nearer_edge(t[0], num_keys) for cell, t in zip(target_cells, targets)
        ]
        to_refine = Counter(
            cell
            for cell, splitter, (_, max_error) in zip(target_cells, splitters, targets)
            if splitter.miss > max_error and cell.divisible(num_keys)
        )
        if not to_refine:
            return splitters
        probes_per_target = max(_MIN_PROBES, _PROBES_PER_PASS // to_refine.total())
        probes = {
            cell.on_deciding_key(): probes_per_target * n
            for cell, n in to_refine.items()
        }
        cells = [
            *(set(target_cells) - set(to_refine)),
            *_compute_histogram(sizes_df, probes, num_keys),
        ]
        cells.sort(key=lambda cell: cell.rows_below)


def _compute_histogram(
    sizes_df: DataFrame, probes: Mapping[_Cell, int], num_keys: int
) -> Iterator[_Cell]:
    """Split each cell at up to ``probes[cell]`` evenly spaced probes. Cells must be sorted."""
    cells = list(probes)
    cell_specs = [
        {
            "end": cell.end(num_keys),
            "level": len(cell.prefix),
            "shift": ((cell.high - cell.low) // probes[cell]).bit_length(),
        }
        for cell in cells
    ]
    position = col("position")
    spec = get(
        array_literal(cell_specs, "struct<end: array<long>, level: int, shift: int>"),
        "cell",
    )
    key = position[spec["level"]]
    histogram_df = (
        sizes_df.withColumn(
            "cell", bisect_bounds(position, [cell.start() for cell in cells]) - 1
        )
        .filter(position < spec["end"])
        .groupBy("cell", call_function("shiftright", key, spec["shift"]))
        .agg(*_cell_aggregates(key))
    )
    for cell_index, _, low, high, size, num_rows in sorted(histogram_df.collect()):
        remainder = cells[cell_index]
        yield remainder._replace(low=low, high=high, size=size, rows=num_rows)
        cells[cell_index] = remainder._replace(
            size_below=remainder.size_below + size,
            rows_below=remainder.rows_below + num_rows,
        )


def _cell_aggregates(key: Column) -> list[Column]:
    return [F.min(key), F.max(key), F.sum("size"), count("*")]


def bisect_bounds(position: Column, bounds: Sequence[tuple[int, ...]]) -> Column:
    """Count the sorted ``bounds`` that are at or below ``position``, using binary search."""
    bounds_array = array_literal(bounds, "array<long>")
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, acc + stride - 1) <= position, acc + stride
        ).otherwise(acc)

    return aggregate(array_literal(strides, "int"), lit(0), advance)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
