"""Find word pairs at edit distance 1 by breadth-first traversal of tries stored as an edge table.

A state ``(word, position, node, edits)`` records that a prefix of the word reaches a node with the
given number of edits. At each level, the frontier of states is joined to that level's edges. A
state that reaches a terminal node with exactly one edit is a match.

With a single large trie, every word could branch into every letter near the root, and the depth
would equal the longest word's length in code points. However, a single edit leaves one half of a
word unchanged (Mihov and Schulz, 2004). Words are therefore halved until the segment that may
contain the edit (the ``stretch`` column) is short, and the rest of the word selects the root of a
small trie that stores only that segment.

Nodes are 64-bit hashes of their paths. Each pair is found in one direction only: from the longer
word by deletion, or from the lexicographically smaller word by substitution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkcast.llm.joins import filter_duplicate_keys
from linkcast.operators.frames import union_by_name
from linkcast.operators.skew import HotKeys, salted_join
from linkcast.sources.scratch import materialize, materialize_step, release

# Segment length after the edit: ``surplus`` is 1 if a code point is to be deleted, otherwise 0.
_RETAINED_LENGTH_SQL = "length(stretch) - surplus"
_SPLIT_HALVES_SQL = f"""inline(IF({_RETAINED_LENGTH_SQL} <= {{depth}}, array((node, stretch)), array(
    (xxhash64(node, 0, left(stretch, cut)) AS node, substring(stretch, cut + 1) AS stretch),
    (xxhash64(node, 1, substring(stretch, cut + surplus + 1)) AS node,
        left(stretch, cut + surplus) AS stretch))))"""


def one_edit_pairs(words: DataFrame, depth: int = 5) -> DataFrame:
    """Return each pair of ids whose spellings are at edit distance 1, once, as ``word, other``.

    ``words`` is a materialized table with a unique integer ``word`` and a unique, non-empty
    ``spelling``. ``depth`` is the maximum trie depth and does not affect the result.
    """
    if depth < 1:
        raise ValueError("a trie needs at least one level")
    return materialize_step(words.sparkSession, lambda: _traverse_trie(words, depth))


def _traverse_trie(words: DataFrame, depth: int) -> DataFrame:
    segments = materialize(_build_edit_segments(words, depth))
    candidate_segments = materialize(
        filter_duplicate_keys(segments, "node", "word").drop("holders")
    )
    release(segments)
    frontier = candidate_segments.selectExpr(
        "*", "0 AS position", "0 AS edits", "bigint(NULL) AS other"
    )
    matches = []
    hot_keys = HotKeys.of(frontier, "node")
    for level in range(depth):
        edges = _edges(candidate_segments.filter("surplus = 0"), level)
        joined = salted_join(
            frontier.drop("other"), edges, ["node"], hot_keys.split("node", by="word")
        )
        next_states = materialize(_advance_states(joined))
        # At a terminal node, any remaining code points in the segment count as deletions.
        matches.append(
            next_states.filter(
                "other IS NOT NULL AND edits + length(stretch) - position = 1"
            )
        )
        frontier = next_states.filter("other IS NULL")
        hot_keys = HotKeys.of(frontier, "node") if hot_keys.salts else hot_keys
    return union_by_name(*matches).select("word", "other").distinct()


def _build_edit_segments(words: DataFrame, depth: int) -> DataFrame:
    """Return the segments that may contain an edit, as ``word, surplus, node, stretch``.

    ``node`` is the trie root, derived by hashing the rest of the word.
    """
    max_length = words.agg(F.max(F.length("spelling"))).first()[0] or 1
    segments = words.selectExpr(
        "word", "spelling AS stretch", "explode(array(0, 1)) AS surplus"
    )
    segments = segments.filter(f"{_RETAINED_LENGTH_SQL} > 0").withColumn(
        "node", expr(f"xxhash64({_RETAINED_LENGTH_SQL})")
    )
    for _ in range(((max_length - 1) // depth).bit_length()):
        segments = segments.withColumn(
            "cut", expr(f"shiftright({_RETAINED_LENGTH_SQL}, 1)")
        )
        segments = segments.selectExpr(
            "word", "surplus", _SPLIT_HALVES_SQL.format(depth=depth)
        )
    return segments


def _edges(segments: DataFrame, level: int) -> DataFrame:
    """Return the edges of all tries at one level, as ``node, label, child, other``.

    ``other`` is the word whose segment ends at ``child``, or null if ``child`` is not terminal.
    """

    def prefix_node_sql(length: int) -> str:
        return f"xxhash64(node, left(stretch, {length}))" if length else "node"

    edges = segments.filter(F.length("stretch") > level).selectExpr(
        f"{prefix_node_sql(level)} AS node",
        f"substring(stretch, {level + 1}, 1) AS label",
        f"{prefix_node_sql(level + 1)} AS child",
        f"IF(length(stretch) = {level + 1}, word, NULL) AS other",
    )
    return edges.distinct()


def _advance_states(states: DataFrame) -> DataFrame:
    """Advance each state along its joined edge, by matching the label or using its one edit."""
    current_char, next_char = (
        f"substring(stretch, position + {offset}, 1)" for offset in (1, 2)
    )
    can_edit = (
        f"edits = 0 AND IF(surplus = 0, label > {current_char}, label = {next_char})"
    )
    return (
        states.filter(f"label = {current_char} OR {can_edit}")
        .withColumn("edit", expr(f"int(label != {current_char})"))
        .selectExpr(
            "word",
            "surplus",
            "stretch",
            "position + 1 + edit * surplus AS position",
            "child AS node",
            "edits + edit AS edits",
            "other",
        )
    )
