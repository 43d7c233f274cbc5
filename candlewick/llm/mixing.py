"""Sample a data mixture with target weights over a hierarchy, such as domain, language, source.

Only built-in DataFrame functions are used, and the texts are not shuffled as long as the table of
leaves is small enough to broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.llm.corpus import pack_row, mul_div_floor, exclusive_cumsum, unpack_row
from candlewick.operators.lookups import broadcast_if_small
from candlewick.session import materialize, written_out

# Sibling weights are scaled to integers up to this value so that budgets sum exactly.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. Rows are grouped by `by` cast to string, with null as its own group.

    A node's weight is `weights[name]` (or `default`) times its token count raised to `exponent`.
    An exponent of 0 treats the weights as target shares, 1 keeps siblings' natural proportions, and
    values in between flatten the distribution. A key may also be a node's full path, which takes
    precedence over its name. A node with weight 0 is excluded even if the budget cannot be met.
    """

    by: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (col(self.by) if isinstance(self.by, str) else self.by).cast("string")

    def stated_weight(self, path: Column) -> Column:
        by_path, by_name = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(when(path == lit(list(key)), float(weight)))
            else:
                by_name.append(
                    when(element_at(path, -1).eqNullSafe(key), float(weight))
                )
        return coalesce(*by_path, *by_name, lit(float(self.default)))


@dataclass(frozen=True)
class MixtureRecipe:
    """Settings for sampling `total_tokens` (default: the corpus size) in at most `max_epochs` epochs."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, some epochs and a total that is not negative"
            )


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a token count that needs no tokenizer."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    token_count: Column | None = None,
    sampling_key: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return each sampled row once per epoch it is in, with the zero-based epoch in `epoch_column`.

    Each epoch orders a leaf's documents by a hash of the seed, the epoch and `sampling_key`. A leaf
    contributes the shortest prefix of its epochs that fills its budget (see `allocate_leaf_budgets`),
    so it overshoots by less than one document. By default, `token_count` is the word count of `text`
    and `sampling_key` is a hash of `doc_id` and `text`.

    Null or negative token counts are treated as 0, and those rows are sampled like any other unless
    their leaf has no tokens at all. Texts are never truncated. Rows with the same `sampling_key` tie
    and are sampled together. Empty input gives empty output. An existing column with the name given
    by `epoch_column` is overwritten.
    """
    token_count = (
        word_count("text")
        if token_count is None
        else greatest(token_count.cast("long"), lit(0))
    )
    rows = pack_row(
        docs,
        array(*(level.name() for level in recipe.levels)).alias("path"),
        (xxhash64("doc_id", "text") if sampling_key is None else sampling_key).alias(
            "identity"
        ),
        token_count.alias("size"),
    )
    doc_sizes = written_out(rows.drop("row"))
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("size").alias("tokens"), count("*").alias("docs")
    )
    leaf_plans = materialize(
        allocate_leaf_budgets(materialize(leaves), recipe)
        .filter(col("budget") > 0)
        .select(
            "path",
            expr("budget div tokens").alias("whole_epochs"),
            (col("budget") % col("tokens")).alias("rest"),
            ceil(sqrt("docs")).alias("bands"),
        )
    )
    sort_key = xxhash64(lit(recipe.seed), "whole_epochs", "identity")
    cutoffs = leaf_plans.join(
        _find_partial_epoch_cutoffs(doc_sizes, leaf_plans, sort_key), "path", "left"
    )
    num_copies = col("whole_epochs") + when(sort_key <= col("last_turn"), 1).otherwise(
        0
    )
    with_cutoffs = rows.drop("size").join(broadcast_if_small(cutoffs), "path")
    epochs = posexplode(array_repeat(lit(True), num_copies.cast("int")))
    extra_columns = [epoch_column] if epoch_column else []
    return unpack_row(
        with_cutoffs.select("row", epochs.alias(epoch_column or "epoch", "drawn")),
        *extra_columns
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Add each leaf's `capacity` and `budget` to a DataFrame of `path` and `tokens`.

    Capacities are aggregated bottom-up, then the total budget is allocated top-down. A node's
    shortfall is redistributed to its siblings, and to its parent's siblings only once the parent's
    whole subtree is exhausted. Budgets sum to the requested total or the total capacity, whichever
    is smaller.
    """
    paths = [F.slice("path", 1, depth) for depth in range(len(recipe.levels) + 1)]
    weights = [
        level.stated_weight(path) for level, path in zip(recipe.levels, paths[1:])
    ]
    max_tokens = floor(
        col("tokens") * lit(str(recipe.max_epochs)).cast("decimal(15, 6)")
    )
    is_included = array_min(array(*weights)) > 0
    leaves = leaves.withColumn(
        "capacity", when(is_included, max_tokens).otherwise(0).cast("long")
    )

    def aggregate_nodes(depth: int) -> DataFrame:
        return (
            leaves.filter(col("capacity") > 0)
            .groupBy(paths[depth].alias("path"))
            .agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
        )

    total_tokens = (
        col("tokens") if recipe.total_tokens is None else lit(recipe.total_tokens)
    )
    budgets = aggregate_nodes(0).select(
        "path", least(total_tokens, "capacity").alias("budget")
    )
    for depth, level in enumerate(recipe.levels, 1):
        weight = level.stated_weight(col("path")) * F.pow("tokens", level.exponent)
        children = aggregate_nodes(depth).withColumns(
            {"parent": paths[depth - 1], "weight": weight}
        )
        budgets = _allocate_to_children(
            children.join(budgets.toDF("parent", "available"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each `parent`'s `available` budget by `weight`, capping each child at its capacity.

    Uses water-filling. In ascending order of capacity per unit of weight, a child is exhausted if
    its share of the budget left by earlier children reaches its capacity. The other children split
    the remainder.
    """
    parent_window = Window.partitionBy("parent")
    relative_weight = col("weight") / F.max("weight").over(parent_window)
    integer_weight = greatest(
        F.round(relative_weight * _WEIGHT_SCALE).cast("long"), lit(1)
    )
    weight = col("weight")
    capacity = col("capacity")

    ordered_window = parent_window.orderBy(capacity / weight, "path")
    remaining_budget = col("available") - exclusive_cumsum(capacity, ordered_window)
    remaining_weight = F.sum(weight).over(parent_window) - exclusive_cumsum(
        weight, ordered_window
    )
    flagged = children.withColumn("weight", integer_weight).withColumn(
        "exhausted",
        capacity <= mul_div_floor(remaining_budget, weight, remaining_weight),
    )

    is_exhausted = col("exhausted")
    remainder = col("available") - F.sum(
        when(is_exhausted, capacity).otherwise(0)
    ).over(parent_window)
    active_weight = when(is_exhausted, 0).otherwise(weight)
    preceding_weight = exclusive_cumsum(active_weight, ordered_window)
    total_weight = F.sum(active_weight).over(parent_window)
    # Round the running total instead of each share so that no tokens are lost to rounding.
    share = mul_div_floor(
        remainder, preceding_weight + weight, total_weight
    ) - mul_div_floor(remainder, preceding_weight, total_weight)
    return flagged.select(
        "path", when(is_exhausted, capacity).otherwise(share).alias("budget")
    )


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, leaf_plans: DataFrame, sort_key: Column
) -> DataFrame:
    """Return the `sort_key` of the last document sampled in each leaf's partial epoch.

    A leaf of n documents is range-bucketed by sort key into about sqrt(n) buckets. The bucket totals
    show where the budget runs out, and only that bucket is sorted, so this stays cheap even when one
    leaf holds most of the corpus.
    """
    high_bits = shiftright("turn", 32) + 2**31
    bucketed = (
        doc_sizes.join(broadcast_if_small(leaf_plans.filter(col("rest") > 0)), "path")
        .withColumn("turn", sort_key)
        .withColumn("band", shiftright(high_bits * col("bands"), 32))
    )
    cutoff_buckets = broadcast_if_small(_find_budget_cutoff(bucketed, "band"))
    cutoffs = _find_budget_cutoff(
        bucketed.drop("rest").join(cutoff_buckets, ["path", "band"]), "turn"
    )
    return cutoffs.select("path", col("turn").alias("last_turn"))


def _find_budget_cutoff(df: DataFrame, order_column: str) -> DataFrame:
    """Return the `order_column` value that exhausts each leaf's budget, `rest`.

    In the output, `rest` is the budget remaining just before that value.
    """
    totals = df.groupBy("path", "rest", order_column).agg(F.sum("size").alias("size"))
    preceding_tokens = exclusive_cumsum(
        "size", Window.partitionBy("path").orderBy(order_column)
    )
    with_remaining = totals.withColumn("rest", col("rest") - preceding_tokens)
    return with_remaining.filter(col("rest").between(1, col("size"))).select(
        "path", order_column, "rest"
    )
