"""Repair the structure of conversations by streaming over their sorted turns.

Turns are shuffled once, by conversation, and sorted latest first. Each task streams over them and
carries the dynamic programming (DP) state of :mod:`turn_edits` across Arrow batches.

An oversized conversation is split into segments that run in different tasks. A segment's entry and
exit states are not known in advance, so it spills the backpointers for every exit state, four bytes
per turn, to a table in the shared folder. A second pass over only the segment costs selects those
states, and each segment then backtracks through the corresponding backpointers.
"""

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby
from math import inf
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sha2,
    size,
    struct,
    substring,
    when,
)

from linkcast.llm import turn_edits as edits
from linkcast.llm.joins import lookup
from linkcast.operators.frames import require_columns, total
from linkcast.operators.ordering import running_totals
from linkcast.sources.scratch import materialize

FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")
_BYTES_PER_TURN = 128
_BYTES_PER_FRAME = 4 << 20
_SEGMENT_KEY = ("conversation", "segment")
_FAULT_COUNTS_SCHEMA = f"conversation string, segment long, {', '.join(f'{name} long' for name in FAULT_TYPES)}"
_REPAIRED_SCHEMA = f"{_FAULT_COUNTS_SCHEMA}, roles array<string>, texts array<string>, cost long, audit string"
_SEGMENT_STATE_SCHEMA = (
    f"{_FAULT_COUNTS_SCHEMA}, roles array<string>, texts array<string>, pointers array<binary>,"
    " costs array<double>, preferences array<int>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: unsegmented ones in ``whole``, segments of large ones in ``split``.

    Each row has ``conv_id, segment``, the repaired ``messages`` (``role, text``), a count for each
    of :data:`FAULT_TYPES`, the edit ``cost``, and the edit script as letter codes (``audit``).
    """

    whole: DataFrame
    split: DataFrame

    def turns(self) -> DataFrame:
        """Return ``conv_id, turn, role, text`` for the repaired turns, renumbered from 0."""
        sizes = self.split.select("conv_id", "segment", size("messages").alias("size"))
        running_size = F.sum("size").over(
            Window.partitionBy("conv_id").orderBy("segment")
        )
        join_key = struct("conv_id", "segment").alias("key")
        offsets = sizes.select(join_key, (running_size - col("size")).alias("shift"))
        with_offsets = (
            self.split.select(join_key, "conv_id", "messages")
            .join(offsets, "key")
            .drop("key")
        )
        return (
            self.whole.selectExpr("conv_id", "messages", "0L AS shift")
            .unionByName(with_offsets)
            .selectExpr("conv_id", "shift", "posexplode(messages) AS (at, message)")
            .selectExpr("conv_id", "shift + at AS turn", "message.*")
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, ``cost``, ``audit`` and ``repaired_sha256``.

        The digest covers the ``role:text`` lines. It cannot be merged from partial digests, so a
        single task streams over all segments of an oversized conversation to compute it.
        """
        lines = expr(
            "transform(messages, own -> concat(own.role, ':', own.text)) AS lines"
        )
        digest = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
        segments = self.split.withColumn("conversation", _conversation_key())
        digests = (
            segments.select(*_SEGMENT_KEY, "audit", lines)
            .repartition("conversation")
            .sortWithinPartitions(*_SEGMENT_KEY)
            .mapInPandas(
                _digest_conversations,
                "conversation string, audit string, repaired_sha256 string",
            )
        )
        totals = segments.groupBy("conv_id", "conversation").agg(
            *map(total, (*FAULT_TYPES, "cost"))
        )
        unsegmented = self.whole.select(
            "conv_id", *FAULT_TYPES, "cost", "audit", digest
        )
        return unsegmented.unionByName(
            totals.join(digests, "conversation").drop("conversation")
        )


def repair_conversations(df: DataFrame, segment_bytes: int = 4 << 20) -> RepairResult:
    """Edit ``conv_id, turn, role, text`` into an optional system turn and user-assistant pairs.

    A turn is *blank* if it has no visible character, a *duplicate* if its role and text appeared
    earlier, and *truncated* unless it ends in ``.``, ``!`` or ``?``; only its first fault counts.
    Keeping a turn is free, changing its role costs 1, deleting it 2, inserting an empty one 5, and
    retaining a truncated one an extra 5. Blank and duplicate turns are always deleted. Ties between
    minimum-cost edit scripts are broken alphabetically. Roles are compared by their first letter.
    ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions.

    A null role or text is treated as empty, null turns sort first, and rows with a null id form one
    conversation. Ties on turn are ordered by role and text, so a repeated row is a duplicate.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    ``segment_bytes`` limits how much of a conversation a task holds and does not affect the repair.
    """
    require_columns(df, "conversations", "conv_id", "turn", "role", "text")
    turns = df.select(
        _conversation_key().alias("conversation"),
        col("turn").cast("long"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn(
        "size", expr(f"{_BYTES_PER_TURN}L + octet_length(role) + octet_length(text)")
    )
    size_flags = turns.groupBy("conversation").agg(
        (F.sum("size") > segment_bytes).alias("giant")
    )
    oversized = materialize(size_flags.where("giant"))

    def format_output(repaired: DataFrame) -> DataFrame:
        conv_id = expr("IF(conversation = '', NULL, substring(conversation, 2))")
        return repaired.select(
            conv_id.cast(df.schema["conv_id"].dataType).alias("conv_id"),
            "segment",
            expr(
                "zip_with(roles, texts, (r, t) -> (r AS role, t AS text)) AS messages"
            ),
            *FAULT_TYPES,
            "cost",
            "audit",
        )

    if oversized.isEmpty():
        unsegmented = format_output(_repair_unsegmented(turns))
        return RepairResult(
            unsegmented,
            df.sparkSession.createDataFrame([], unsegmented.schema).limit(0),
        )
    flagged = lookup(turns, oversized, "conversation", "turn", "left")
    unsegmented = _repair_unsegmented(flagged.where("giant IS NULL"))
    oversized_turns = flagged.where("giant")
    return RepairResult(
        format_output(unsegmented),
        materialize(format_output(_repair_segmented(oversized_turns, segment_bytes))),
    )


def _conversation_key() -> Column:
    """Encode the id as a non-null string so that joins and pandas conversion preserve it."""
    return coalesce(concat(lit("#"), col("conv_id").cast("string")), lit(""))


def _repair_unsegmented(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    extra_columns = {
        "segment": lit(0).cast("long"),
        "seen": row_number().over(dedup_window) > 1,
    }
    partitioned = turns.select("conversation", "turn", "role", "text").repartition(
        "conversation"
    )
    return _flag_faults_latest_first(
        partitioned.withColumns(extra_columns)
    ).mapInPandas(_solve_conversations, _REPAIRED_SCHEMA)


def _repair_segmented(turns: DataFrame, segment_bytes: int) -> DataFrame:
    segmented = running_totals(
        turns, {"size": F.sum}, ["turn", "role", "text"], ["conversation"]
    )
    segmented = materialize(
        segmented.selectExpr(
            "*",
            f"(running_size - size) DIV {segment_bytes} AS segment",
            "(conversation, role, sha2(text, 256) AS digest) AS words",
        )
    )
    first_occurrences = materialize(
        segmented.groupBy("words").agg(F.min("running_size").alias("first"))
    )
    flagged = lookup(segmented, first_occurrences, "words", "running_size").selectExpr(
        *_SEGMENT_KEY, "turn", "role", "text", "running_size > first AS seen"
    )
    solved = _flag_faults_latest_first(flagged.repartition(*_SEGMENT_KEY)).mapInPandas(
        _solve_segments, _SEGMENT_STATE_SCHEMA
    )
    spilled = materialize(solved)
    states = (
        spilled.select(*_SEGMENT_KEY, "costs", "preferences")
        .repartition("conversation")
        .sortWithinPartitions("conversation", desc("segment"))
        .mapInPandas(
            _choose_segment_states,
            "conversation string, segment long, entry int, exit int, last boolean",
        )
    )
    with_states = spilled.join(
        states.join(_find_boundary_faults(segmented), list(_SEGMENT_KEY)),
        list(_SEGMENT_KEY),
    )
    fault_totals = {
        name: col(name) + col(f"seam_{name}") for name in ("gaps", "illegal")
    }
    return with_states.withColumns(fault_totals).mapInPandas(
        _apply_segment_states, _REPAIRED_SCHEMA
    )


def _flag_faults_latest_first(turns: DataFrame) -> DataFrame:
    """Add each turn's ``fault`` and its transition faults from the previous turn, latest first."""
    order = [desc(name) for name in ("turn", "role", "text", "seen")]
    previous = lead(_turn_header()).over(
        Window.partitionBy(*_SEGMENT_KEY).orderBy(*order)
    )
    fault = (
        when(~col("text").rlike(r"[^\x20\x09-\x0D]"), edits.BLANK)
        .when(col("seen"), edits.DUPLICATE)
        .when(~col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), edits.TRUNCATED)
        .otherwise(edits.SOUND)
    )
    return (
        turns.withColumn("before", previous)
        .withColumns(
            {"fault": fault, **_transition_faults(col("before"), _turn_header())}
        )
        .sortWithinPartitions(*_SEGMENT_KEY, *order)
        .select(*_SEGMENT_KEY, "role", "text", "fault", "gaps", "illegal")
    )


def _find_boundary_faults(segmented: DataFrame) -> DataFrame:
    """Return the faults between each segment's first turn and the previous segment's last turn."""
    boundaries = segmented.groupBy(*_SEGMENT_KEY).agg(
        min_by(_turn_header(), "running_size").alias("head"),
        max_by(_turn_header(), "running_size").alias("tail"),
    )
    previous = lag("tail").over(Window.partitionBy("conversation").orderBy("segment"))
    faults = _transition_faults(col("before"), col("head"))
    fault_columns = (fault.alias(f"seam_{name}") for name, fault in faults.items())
    return boundaries.withColumn("before", previous).select(
        *_SEGMENT_KEY, *fault_columns
    )


def _turn_header() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _transition_faults(previous: Column, current: Column) -> dict[str, Column]:
    is_valid_transition = concat(previous["initial"], current["initial"]).isin(
        "su", "ua", "au"
    )
    return {
        "gaps": greatest(current["turn"] - previous["turn"] - 1, lit(0)),
        "illegal": when(~is_valid_transition, 1).otherwise(0),
    }


def _run_edit_dp(
    batches: Iterator[pd.DataFrame], terminal_costs: list[edits.Costs]
) -> Iterator[tuple]:
    """Yield each segment's key and counts, roles, texts, and a DP pass per terminal cost vector."""
    step = cache(edits.step_back)
    for key, turns in groupby(_rows(batches), attrgetter(*_SEGMENT_KEY)):
        dp_passes = [edits.ForwardPass(costs, step) for costs in terminal_costs]
        roles = []
        texts = []
        fault_counts = [0] * 4
        gaps = 0
        illegal = 0
        for turn in turns:
            for dp_pass in dp_passes:
                dp_pass.prepend(turn.role[:1], turn.fault)
            roles.append(turn.role)
            texts.append(turn.text)
            fault_counts[turn.fault] += 1
            gaps = gaps + turn.gaps
            illegal = illegal + turn.illegal
        yield (*key, gaps, *fault_counts[edits.BLANK :], illegal), roles[::-1], texts[
            ::-1
        ], dp_passes


def _solve_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def repair_conversation(
        counts: tuple, roles: list[str], texts: list[str], dp_passes: list
    ) -> tuple:
        script = edits.backtrack_edits(
            dp_passes[0].pointers, roles, edits.START, close=True
        )
        return _build_repaired_row(
            counts,
            roles,
            texts,
            dp_passes[0].cost_from(edits.START),
            script,
            edits.START,
        )

    return _batch_into_frames(
        repair_conversation(*segment)
        for segment in _run_edit_dp(batches, [edits.CLOSING_COSTS])
    )


def _solve_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute ``costs`` and edit script ranks (``preferences``) for every entry and exit state."""

    def build_state_row(
        counts: tuple, roles: list[str], texts: list[str], dp_passes: list
    ) -> tuple:
        candidates = [
            (entry_state, dp_pass)
            for entry_state in edits.STATES
            for dp_pass in dp_passes
        ]
        costs = [
            float(dp_pass.cost_from(entry_state)) for entry_state, dp_pass in candidates
        ]
        scripts = [
            (
                edits.backtrack_edits(dp_pass.pointers, roles, entry_state)
                if cost < inf
                else ""
            )
            for (entry_state, dp_pass), cost in zip(candidates, costs)
        ]
        script_ranks = list(map(sorted(scripts).index, scripts))
        pointers = [bytes(dp_pass.pointers) for dp_pass in dp_passes]
        return *counts, roles, texts, pointers, costs, script_ranks

    terminal_costs = [edits.costs_ending_in(state) for state in edits.STATES]
    return _batch_into_frames(
        build_state_row(*segment) for segment in _run_edit_dp(batches, terminal_costs)
    )


def _choose_segment_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose entry and exit states by running the DP over segments, keeping 12 bytes for each."""

    def find_best_path(
        conversation: str, segments_desc: Iterable[tuple]
    ) -> Iterator[tuple]:
        suffix_costs, segment_ids, exit_states = (
            edits.CLOSING_COSTS,
            array("q"),
            bytearray(),
        )
        for row in segments_desc:
            candidates = [
                (cost + suffix_costs[i % 4], row.preferences[i], i % 4)
                for i, cost in enumerate(row.costs)
            ]
            suffix_costs, _, best_exits = zip(
                *(
                    min(candidates[4 * entry_state :][:4])
                    for entry_state in edits.STATES
                )
            )
            segment_ids.append(row.segment)
            exit_states.extend(best_exits)
        state = edits.START
        for i in reversed(range(len(segment_ids))):
            entry_state, state = state, exit_states[4 * i + state]
            yield conversation, segment_ids[i], entry_state, state, i == 0

    conversations = groupby(_rows(batches), attrgetter("conversation"))
    return _batch_into_frames(
        chain.from_iterable(find_best_path(*group) for group in conversations)
    )


def _apply_segment_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def repair_segment(row: tuple) -> tuple:
        script = edits.backtrack_edits(
            row.pointers[row.exit], row.roles, row.entry, close=row.last
        )
        cost = (
            row.costs[4 * row.entry + row.exit]
            + row.last * edits.CLOSING_COSTS[row.exit]
        )
        counts = attrgetter(*_SEGMENT_KEY, *FAULT_TYPES)(row)
        return _build_repaired_row(
            counts, row.roles, row.texts, cost, script, row.entry
        )

    return _batch_into_frames(map(repair_segment, _rows(batches)))


def _build_repaired_row(
    counts: tuple,
    roles: list[str],
    texts: list[str],
    cost: float,
    script: str,
    entry_state: int,
) -> tuple:
    turns = list(edits.apply(script, roles, texts, entry_state))
    return (
        *counts,
        [role for role, _ in turns],
        [text for _, text in turns],
        int(cost),
        script,
    )


def _digest_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def compute_digest(conversation: str, segments: Iterable[tuple]) -> tuple:
        digest = hashlib.sha256()
        separator = b""
        audits = []
        for segment in segments:
            audits.append(segment.audit)
            for line in segment.lines:
                digest.update(separator + line.encode())
                separator = b"\n"
        return conversation, "".join(audits), digest.hexdigest()

    return _batch_into_frames(
        compute_digest(*group)
        for group in groupby(_rows(batches), attrgetter("conversation"))
    )


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(batch.itertuples(index=False) for batch in batches)


def _batch_into_frames(rows: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    """Batch rows into pandas DataFrames of bounded size."""

    def estimate_bytes(value: object) -> int:
        if isinstance(value, list | tuple):
            return sum(map(estimate_bytes, value))
        return 32 + (len(value) if isinstance(value, str | bytes) else 0)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += estimate_bytes(row)
        if buffer_bytes >= _BYTES_PER_FRAME:
            yield pd.DataFrame(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pd.DataFrame(buffer)
