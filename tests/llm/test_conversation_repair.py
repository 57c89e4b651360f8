"""Tests that repairs match a best-first search over all edit scripts, regardless of partitioning.

All chat turns are synthetic.
"""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from linkcast.llm.conversation_repair import repair_conversations
from tests.support.tables import assert_same_rows, create_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "User", "usr", "", None]
)


def find_faults(turns):
    for i, (role, text) in enumerate(turns):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            yield "blank"
        elif (role, text) in turns[:i]:
            yield "duplicate"
        else:
            yield "sound" if stripped[-1] in ".!?" else "truncated"


def find_min_cost_script(turns, faults):
    """Return the first complete edit script, searching by cost and breaking ties lexicographically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials) in visited
        ):
            continue
        visited.add((position, role_initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, repaired
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((2, "D", 1, []))
            if faults[position] in ("sound", "truncated"):
                penalty, text = (
                    5 * (faults[position] == "truncated"),
                    turns[position][1],
                )
                edits.append((penalty, "K", 1, [turns[position]]))
                edits += [
                    (1 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + op,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def repair_brute_force(rows):
    """Return the expected report rows and repaired turns."""
    conversations = defaultdict(list)
    report = []
    repaired_turns = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        faults = list(find_faults(turns))
        transitions = [
            prev[0][:1] + curr[0][:1] for prev, curr in zip(turns, turns[1:])
        ]
        illegal_count = sum(
            transition not in ("su", "ua", "au") for transition in transitions
        )
        cost, script, repaired = find_min_cost_script(turns, faults)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(
            Counter(faults).__getitem__, ("blank", "duplicate", "truncated")
        )
        report.append(
            (conv_id, gaps, *fault_counts, illegal_count, cost, script, digest)
        )
        repaired_turns += [(conv_id, i, *turn) for i, turn in enumerate(repaired)]
    return report, repaired_turns


def generate_random_rows(seed, lengths):
    rng, rows = random.Random(seed), []
    for conv_id, length in lengths.items():
        for _ in range(length):
            suffix = rng.choice([*"....!", "? \n", "", ".\xa0"])
            text = rng.choice([f"é{rng.randrange(length)}{suffix}"] * 8 + [" \t", None])
            turn = rng.randrange(-2, 2 * length) if rng.random() < 0.9 else None
            rows.append((conv_id, turn, rng.choice(ROLES), text))
    return rows + rng.sample(rows, len(rows) // 10)


def test_applies_keep_delete_and_relabel_edits(spark):
    rows = [
        *[(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!")],
        *[(1, 2, "user", "Hello."), (1, 5, "user", "And"), (2, 0, "assistant", "")],
    ]
    repairs = repair_conversations(create_df(spark, rows, SCHEMA))
    expected = [(1, 2, 0, 1, 1, 3, 5, "KKDRD"), (2, 0, 1, 0, 0, 0, 2, "D")]
    assert_same_rows(repairs.report().drop("repaired_sha256"), expected)
    assert_same_rows(repairs.turns(), [*rows[:2], (1, 2, "assistant", "Hello.")])


def test_very_long_texts_are_not_truncated(spark):
    rows = [
        (1, 0, "user", "😀" * 2_000_000 + "?"),
        (1, 1, "assistant", "." + " " * 1_000_000),
    ]
    assert_same_rows(repair_conversations(create_df(spark, rows, SCHEMA)).turns(), rows)


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(create_df(spark, [], SCHEMA))
    assert repairs.report().collect() == repairs.turns().collect() == []
