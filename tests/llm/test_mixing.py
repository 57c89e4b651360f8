"""Test hierarchical budget allocation and per-leaf sampling from seeded epochs."""

import random
from collections import Counter

import pytest

from linkcast.llm.mixing import MixtureLevel, allocate_budget, sample_mixture
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows


def compute_budgets(spark, supplies, levels, budget, max_epochs=1):
    rows = [(path.split("/"), supply) for path, supply in supplies.items()]
    supply_df = spark.createDataFrame(rows, "path array<string>, supply long")
    result = allocate_budget(supply_df, levels, budget, max_epochs).collect()
    return [row["budget"] for row in sorted(result)]


@pytest.mark.parametrize(
    "supplies, expected",
    [
        ([900, 900, 900, 900], [150, 150, 100, 400]),
        ([50, 900, 900, 900], [50, 250, 100, 400]),
        ([50, 100, 900, 900], [50, 100, 250, 400]),
        ([50, 100, 120, 900], [50, 100, 120, 530]),
        ([50, 100, 120, 130], [50, 100, 120, 130]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, supplies, expected
):
    leaves = dict(zip(["books/en/a", "books/en/b", "books/fr/c", "web/en/d"], supplies))
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("lang", {"en": 3}),
        MixtureLevel("source"),
    ]
    assert compute_budgets(spark, leaves, levels, 800) == expected


def test_budgets_sum_to_total_and_path_weights_override_value_weights(spark):
    leaves = dict.fromkeys(["a/x", "a/y", "a/z", "b/x", "b/y", "c/x"], 40)
    levels = [MixtureLevel("top"), MixtureLevel("leaf", {"x": 0, ("a", "x"): 1})]
    result = compute_budgets(spark, leaves, levels, 140, max_epochs=2)
    assert sorted(result[:3]) == [23, 23, 24] and result[3:] == [0, 70, 0]


def allocate_token_by_token(capacities, weights, budget):
    """Allocate each token top-down to the most under-allocated child with spare capacity."""
    allocated = Counter()
    for _ in range(min(budget, sum(capacities.values()))):
        path, eligible_leaves = (), [
            leaf for leaf, capacity in capacities.items() if allocated[leaf] < capacity
        ]
        for depth, level_weights in enumerate(weights):
            children = sorted(
                {leaf[: depth + 1] for leaf in eligible_leaves if leaf[:depth] == path}
            )
            path = min(
                children,
                key=lambda child: (allocated[child] + 0.5) / level_weights[child[-1]],
            )
            allocated[path] += 1
    return [allocated[leaf] for leaf in sorted(capacities)]


@pytest.mark.parametrize("seed", range(4))
def test_budgets_match_token_by_token_allocation(spark, seed):
    rng = random.Random(seed)
    supplies = {
        tuple(rng.choices("abc", k=3)): int(2 ** rng.uniform(2, 9)) for _ in range(18)
    }
    weights = [{name: rng.uniform(0.2, 3) for name in "abc"} for _ in range(3)]
    budget = sum(supplies.values()) * (seed + 1) // 3
    leaves = {"/".join(leaf): supply for leaf, supply in supplies.items()}
    result = compute_budgets(
        spark,
        leaves,
        [MixtureLevel("any", level_weights) for level_weights in weights],
        budget,
        max_epochs=2,
    )
    expected = allocate_token_by_token(
        {leaf: 2 * n for leaf, n in supplies.items()}, weights, budget
    )
    # Each of the three levels rounds to whole tokens.
    assert sum(result) == budget and result == pytest.approx(expected, abs=3)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), *[(None, "twice over", "en", "web")] * 2]
    result = sample_mixture(
        with_conflicting_columns(documents(spark, rows)),
        [MixtureLevel("lang"), MixtureLevel("source")],
        share=9,
    )
    expected = [
        (row[0], 0, len(split_words(row[1])), "own")
        for row in rows
        if split_words(row[1])
    ]
    assert_same_rows(result.select("doc_id", "epoch", "tokens_used", "_plan"), expected)


def test_duplicate_rows_split_remaining_budget(spark):
    result = sample_mixture(
        documents(spark, [(1, "a b c d")] * 2), [MixtureLevel("source")], budget=5
    )
    assert_same_rows(result.select("n_tokens", "tokens_used"), [(4, 3)] * 2)


@pytest.mark.parametrize("rows, budget", [([], None), ([], 5), ([(1, "a")], 0)])
def test_empty_input_or_zero_budget_returns_no_rows(spark, rows, budget):
    assert (
        sample_mixture(
            documents(spark, rows), [MixtureLevel("source")], budget
        ).collect()
        == []
    )
