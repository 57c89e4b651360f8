"""Sample a corpus to target mixture weights by allocating a token budget hierarchically.

The hierarchy has one level per column, such as domain, language and source. A node's capacity is
the token count of its leaves times the maximum number of epochs. Each node splits its budget among
its children by weight, and any excess over a child's capacity is redistributed to its siblings. A
node has a shortfall only when all its children are exhausted, in which case its own siblings cover
the difference.

A leaf fills its budget with full epochs followed by one partial epoch, each a seeded shuffle of its
documents. Only ids and counts are sorted to find the partial epoch's cutoff, and the sort is range
partitioned, so no leaf has to fit in one task. The same holds for a node's children, which may be
as numerous as the hosts in the corpus.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkcast.llm.joins import document_key, lookup, unused_column_name
from linkcast.operators.ordering import running_totals_with_skew, running_totals
from linkcast.operators.skew import HotKeys
from linkcast.settings import slice_rows
from linkcast.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the ``value`` to group documents by, and the node weights.

    Weights are relative among siblings. A key of ``weights`` is either a value or a tuple with the
    full path to one node; paths take precedence. All other nodes, including null, use ``default``.
    """

    value: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights cannot be negative")
        rules = []
        for key in sorted(self.weights, key=lambda key: isinstance(key, str)):
            matches = (
                element_at(path, -1) == key
                if isinstance(key, str)
                else path == lit([*key])
            )
            rules.append(when(matches, float(self.weights[key])))
        return coalesce(*rules, lit(float(self.default)))


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    identity: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with ``epoch``, ``n_tokens``, ``tokens_used``.

    The mixture has ``budget`` tokens (by default a ``share`` of the corpus), capped at the
    available capacity. ``tokens`` is a document's token count and defaults to its word count. The
    last document of a leaf is not truncated; its ``tokens_used`` says how much fits the budget.
    ``identity`` is the document key and defaults to the id and text. Passing both ``identity`` and
    ``tokens`` allows sampling from a table of precomputed counts without reading any text.

    Documents with no tokens, such as null and empty texts, are never sampled, nor are documents
    under a node of weight 0. Null values form their own nodes, and documents with null ids are
    shuffled by their text. Duplicate rows tie in the shuffle: they are sampled together and split
    the remaining budget evenly, rounded up. Existing columns with the three output names are
    overwritten, and all others pass through. Empty input gives empty output.
    """
    leaf_col, count_col, key_col, plan_col = (
        unused_column_name(docs, name) for name in ("leaf", "count", "key", "plan")
    )
    values = (
        col(level.value) if isinstance(level.value, str) else level.value
        for level in levels
    )
    keyed = docs.withColumns(
        {
            leaf_col: array(*(value.cast("string") for value in values)),
            count_col: (word_count() if tokens is None else tokens).cast("long"),
            key_col: document_key() if identity is None else identity,
        }
    )
    doc_sizes = materialize(
        keyed.select(leaf_col, count_col, key_col).toDF("path", "tokens", "document")
    )
    doc_sizes = doc_sizes.filter("tokens > 0")
    leaf_totals = materialize(
        doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply"))
    )
    if budget is None:
        budget = round(share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0))
    plans = _plan_epochs(
        doc_sizes, allocate_budget(leaf_totals, levels, budget, max_epochs), seed
    )

    plan = col(plan_col)
    num_tokens = col(count_col)
    sort_key = _place(seed, plan["whole"], col(key_col))
    num_epochs = plan["whole"] + when(sort_key <= plan["last"], 1).otherwise(0)
    is_cutoff = (col("epoch") == plan["whole"]) & (sort_key == plan["last"])
    epoch_ids = when(
        (num_epochs > 0) & (num_tokens > 0), sequence(lit(0), num_epochs - 1)
    )
    return (
        lookup(keyed, plans.toDF(leaf_col, plan_col), leaf_col, key_col)
        .withColumn("epoch", explode(epoch_ids))
        .withColumn("n_tokens", num_tokens)
        .withColumn(
            "tokens_used", when(is_cutoff, plan["last_tokens"]).otherwise(num_tokens)
        )
        .drop(leaf_col, count_col, key_col, plan_col)
    )


def allocate_budget(
    leaf_totals: DataFrame,
    levels: Sequence[MixtureLevel],
    budget: int,
    max_epochs: int = 1,
) -> DataFrame:
    """Add each leaf's integer token ``budget`` to a table of ``path, supply``."""
    if not levels or budget < 0 or max_epochs < 1:
        raise ValueError("a mixture needs a level, an epoch and a budget of 0 or more")
    nodes = leaf_totals.select("path", (col("supply") * max_epochs).alias("capacity"))
    level_dfs = []
    for depth, level in reversed(list(enumerate(levels))):
        level_df = nodes.withColumn("weight", level.weight(col("path"))).filter(
            "weight > 0"
        )
        level_dfs.insert(0, level_df.withColumn("parent", F.slice("path", 1, depth)))
        nodes = (
            level_dfs[0]
            .groupBy("parent")
            .agg(F.sum("capacity"))
            .toDF("path", "capacity")
        )

    budgets = nodes.select("path", least("capacity", lit(budget)))
    is_small = leaf_totals.count() <= slice_rows(leaf_totals.sparkSession)
    for level_df in level_dfs:
        child_counts = level_df.groupBy("parent").count()
        hot_parents = (
            HotKeys()
            if is_small
            else HotKeys.from_counts(child_counts, "parent", "count")
        )
        children = hot_parents.lookup(
            level_df, budgets.toDF("parent", "available"), "parent"
        )
        budgets = _split_parent_budgets(children, hot_parents)
    return leaf_totals.join(budgets.toDF("path", "budget"), "path", "left").fillna(
        0, "budget"
    )


def _split_parent_budgets(children: DataFrame, hot_parents: HotKeys) -> DataFrame:
    """Split each parent's budget among its children and return ``path, budget``.

    Siblings are processed by ascending capacity-to-weight ratio, the order in which they are
    exhausted. Children of ``hot_parents`` are range partitioned; all others use a window function.
    """
    capacity = col("capacity")
    weight = col("weight")
    available = col("available")

    def add_running_totals(
        df: DataFrame, up_to: int = 0, **aggs: Callable[[str], Column]
    ) -> DataFrame:
        order = [capacity / weight, "path"]
        return running_totals_with_skew(df, aggs, order, "parent", hot_parents, up_to)

    def add_parent_totals(df: DataFrame, **aggs: Column) -> DataFrame:
        if not hot_parents.salts:
            window = Window.partitionBy("parent")
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )
        df = materialize(df)
        per_parent = df.groupBy("parent").agg(*aggs.values()).toDF("parent", *aggs)
        return hot_parents.lookup(df, per_parent, "parent")

    df = add_running_totals(children, capacity=F.sum, weight=F.sum)
    df = add_parent_totals(df, all_weight=F.max("running_weight"))
    remaining_weight = col("all_weight") - col("running_weight")
    has_spare_capacity = (
        col("running_capacity") + remaining_weight * capacity / weight > available
    )
    df = add_running_totals(
        df.withColumn("claim", when(has_spare_capacity, weight)), claim=F.sum
    )
    is_exhausted = col("claim").isNull()
    exhausted_capacity = F.sum(when(is_exhausted, capacity).otherwise(0))
    df = add_parent_totals(
        df, given=exhausted_capacity, all_claims=F.max("running_claim")
    )
    # Round the running total rather than each share, so the shares sum exactly to the budget.
    cumulative_share = expr(
        "bigint(round((available - given) * (running_claim / all_claims)))"
    )
    df = add_running_totals(
        df.withColumn("mark", cumulative_share), up_to=-1, mark=F.max
    )
    share = expr("least(capacity, greatest(mark - zeroifnull(running_mark), 0))")
    return df.select("path", when(is_exhausted, capacity).otherwise(share))


def _plan_epochs(doc_sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Return ``path, plan`` with each leaf's ``whole`` epochs and partial-epoch cutoff, ``last``."""
    leaves = materialize(
        leaves.selectExpr(
            "path", "int(budget DIV supply) AS whole", "budget % supply AS rest"
        )
    )
    shuffled = (
        lookup(doc_sizes, leaves.filter("rest > 0"), "path", "document")
        .groupBy(
            "path", "rest", _place(seed, col("whole"), col("document")).alias("last")
        )
        .agg(F.sum("tokens").alias("tokens"), count("*").alias("copies"))
    )
    cutoffs = (
        running_totals(shuffled, {"tokens": F.sum}, ["last"], ["path"])
        .filter("running_tokens >= rest AND running_tokens - tokens < rest")
        .withColumn(
            "last_tokens", expr("ceil((rest - running_tokens + tokens) / copies)")
        )
        .select("path", "last", "last_tokens")
    )
    plans = leaves.join(cutoffs, "path", "left")
    return materialize(
        plans.select("path", struct("whole", "last", "last_tokens").alias("plan"))
    )


def _place(seed: int, epoch: Column, document: Column) -> Column:
    """Return a document's sort key in the seeded shuffle of an epoch."""
    shuffle_hash = xxhash64(lit(seed), epoch, document)
    return struct(shuffle_hash.alias("draw"), document.alias("document"))
