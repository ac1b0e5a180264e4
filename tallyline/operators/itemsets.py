"""Frequent itemsets, association rules and cross-selling.

An order's *basket* is its SKUs with positive net units. An itemset's *support* is the fraction of
all baskets, including empty ones, that contain it. Threshold checks use exact integer arithmetic.

Mining is level-wise (Apriori-style): each pass extends only the frequent itemsets a basket already
contains, once per distinct basket, and counts map-side. MLlib's FP-growth would load all baskets
with a popular SKU into one in-memory tree in a single task, and generates only single-consequent
rules.

The output can grow exponentially: a frequent itemset of k SKUs has 2^k subsets and about 3^k rules.
Keep the minimum support above ``1 / n_baskets``, or every basket becomes a frequent itemset.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import as_written, comparable, snap_to_zero, ratio
from tallyline.operators.baskets import (
    find_frequent_skus,
    count_orders,
    filter_lines_by_skus,
    aggregate_order_items,
    count_lines_per_sku,
    format_sku_list,
)
from tallyline.stats.joins import broadcast_if_small
from tallyline.stats.ranking import add_top_rank, top_n_per_group, get_top_scores
from tallyline.storage.scratch import materialize

MIN_SUPPORT = 0.01
RULE_SIDES = ("antecedent", "consequent")
SPLITS_PER_CHUNK = 1024


@dataclass(frozen=True)
class ItemsetLevel:
    """Frequent itemsets of size k, with columns ``sku_1 < ... < sku_k`` and ``n_orders``."""

    sets: DataFrame
    n_sets: int

    def for_join(self) -> DataFrame:
        return broadcast_if_small(self.sets, self.n_sets)


@dataclass(frozen=True)
class FrequentItemsets:
    """The result of :func:`mine_frequent_itemsets`.

    ``baskets`` contains only the SKUs of each order that are common enough to be in a frequent
    itemset. The minimum support bounds their number, regardless of order and catalogue size.
    """

    n_baskets: int
    baskets: DataFrame
    by_size: Sequence[ItemsetLevel]

    @property
    def largest_set(self) -> int:
        return sum(level.n_sets > 0 for level in self.by_size)

    def counts(self) -> DataFrame:
        """Return every frequent itemset as a sorted ``skus`` array with its ``n_orders``."""
        level_counts = [
            level.sets.select(
                F.array(*_sku_column_names(size)).alias("skus"), "n_orders"
            )
            for size, level in enumerate(self.by_size, start=1)
        ]
        return reduce(DataFrame.union, level_counts)


def _sku_column_names(size: int) -> list[str]:
    return [f"sku_{position}" for position in range(1, size + 1)]


def _generate_candidates(
    baskets: DataFrame, size: int, levels: Sequence[ItemsetLevel] = ()
) -> DataFrame:
    """Generate each basket's itemsets of ``size`` SKUs, pruning infrequent prefixes of 2+ SKUs."""
    candidates = baskets.filter(F.size("basket") >= size).withColumn(
        "place_0", F.lit(0)
    )
    for prefix_len in range(size):
        if prefix_len > 1:
            candidates = candidates.join(
                levels[prefix_len - 1].for_join(),
                _sku_column_names(prefix_len),
                "left_semi",
            )
        # Baskets are sorted, so start after the previous position and leave room for the rest.
        positions_sql = (
            f"sequence(place_{prefix_len} + 1, size(basket) - {size - prefix_len - 1})"
        )
        candidates = candidates.selectExpr(
            "*", f"explode({positions_sql}) AS place_{prefix_len + 1}"
        )
        candidates = candidates.selectExpr(
            "*", f"element_at(basket, place_{prefix_len + 1}) AS sku_{prefix_len + 1}"
        )
    return candidates


def mine_frequent_itemsets(
    lines: DataFrame, min_support: float = MIN_SUPPORT, min_orders: int = 1
) -> FrequentItemsets:
    """Find itemsets of any size that meet both ``min_support`` and ``min_orders``."""
    spark = lines.sparkSession
    n_baskets, line_counts = run_concurrently(
        spark, lambda: count_orders(lines), lambda: count_lines_per_sku(lines)
    )
    threshold = max(min_orders, math.ceil(as_written(min_support) * n_baskets))
    baskets = (
        aggregate_order_items(
            filter_lines_by_skus(
                lines, *find_frequent_skus(lines, line_counts, threshold)
            )
        )
        .filter("quantity > 0")
        .repartition("order_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("sku_id")).alias("basket"))
    )
    distinct_baskets = materialize(
        baskets.groupBy("basket").agg(F.count("*").alias("copies"))
    )

    def mine_level(
        size: int, previous_levels: Sequence[ItemsetLevel] = ()
    ) -> ItemsetLevel:
        candidates = _generate_candidates(distinct_baskets, size, previous_levels)
        support_counts = candidates.groupBy(*_sku_column_names(size)).agg(
            F.sum("copies").alias("n_orders")
        )
        itemsets = materialize(support_counts.filter(F.col("n_orders") >= threshold))
        return ItemsetLevel(itemsets, itemsets.count())

    levels = run_concurrently(spark, lambda: mine_level(1), lambda: mine_level(2))
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while levels[-1].n_sets > len(levels):
        levels.append(mine_level(len(levels) + 1, levels))
    return FrequentItemsets(n_baskets, baskets, levels)


def format_itemsets(itemsets: FrequentItemsets) -> DataFrame:
    """Format each frequent itemset as a string, with its size, order count and support."""
    return itemsets.counts().select(
        format_sku_list("skus").alias("itemset"),
        F.size("skus").alias("n_skus"),
        "n_orders",
        ratio("n_orders", F.lit(itemsets.n_baskets)).alias("support"),
    )


def _ratio_at_least(numerator: str, denominator: str, threshold: float) -> Column:
    bound = as_written(threshold)
    return F.expr(
        f"cast({bound.denominator} AS decimal(38)) * {numerator}"
        f" >= cast({bound.numerator} AS decimal(38)) * {denominator}"
    )


def _enumerate_rule_splits(itemsets: FrequentItemsets) -> DataFrame:
    """Enumerate each itemset's rule splits, encoded as a bit ``mask`` of the consequent SKUs.

    The 2^k splits of a large itemset are generated in chunks, distributed across all partitions.
    """
    max_mask_sql = "shiftleft(1L, size(skus)) - 2"
    multi_sku_itemsets = itemsets.counts().filter("size(skus) > 1")
    chunks = multi_sku_itemsets.selectExpr(
        "*", f"explode(sequence(1L, {max_mask_sql}, {SPLITS_PER_CHUNK}L)) AS first"
    )
    if 2**itemsets.largest_set > SPLITS_PER_CHUNK:
        n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, "skus", "first")
    masks_sql = (
        f"sequence(first, least(first + {SPLITS_PER_CHUNK - 1}, {max_mask_sql}))"
    )
    return chunks.selectExpr("*", f"explode({masks_sql}) AS mask")


def _single_consequent_splits(itemsets: FrequentItemsets) -> DataFrame:
    masks_sql = "transform(skus, (sku, place) -> shiftleft(1L, place))"
    return (
        itemsets.counts()
        .filter("size(skus) > 1")
        .selectExpr("*", f"explode({masks_sql}) AS mask")
    )


def _build_rules(
    itemsets: FrequentItemsets,
    splits: DataFrame,
    min_confidence: float,
    min_lift: float,
) -> DataFrame:
    """Build rules from the splits that meet the thresholds, with both sides as SKU arrays."""
    counts = itemsets.counts()
    rules = splits.selectExpr(
        "filter(skus, (sku, place) -> getbit(mask, place) = 0) AS antecedent",
        "filter(skus, (sku, place) -> getbit(mask, place) = 1) AS consequent",
        "n_orders AS n_both",
        f"{itemsets.n_baskets}L AS n_all",
    )
    for side in RULE_SIDES:
        rules = rules.join(counts.toDF(side, f"n_{side}"), side)
    return rules.filter(
        _ratio_at_least("n_both", "n_antecedent", min_confidence)
        & _ratio_at_least("n_both * n_all", "n_antecedent * n_consequent", min_lift)
    ).selectExpr(
        *RULE_SIDES,
        "n_antecedent / n_all AS antecedent_support",
        "n_consequent / n_all AS consequent_support",
        "n_both / n_all AS support",
        "n_both / n_antecedent AS confidence",
        "double(n_both) * n_all / (double(n_antecedent) * n_consequent) AS lift",
    )


def association_rules(
    itemsets: FrequentItemsets, min_confidence: float = 0, min_lift: float = 1
) -> DataFrame:
    """Return association rules that meet both thresholds, with the standard rule metrics.

    Antecedents and consequents can be any size. Conviction is null when confidence is 1.
    """
    return _build_rules(
        itemsets, _enumerate_rule_splits(itemsets), min_confidence, min_lift
    ).withColumns(
        {
            **{side: format_sku_list(side) for side in RULE_SIDES},
            "leverage": snap_to_zero(
                F.expr("support - antecedent_support * consequent_support")
            ),
            "conviction": snap_to_zero(
                F.expr("try_divide(1 - consequent_support, 1 - confidence)")
            ),
        }
    )


def filtered_rules(
    itemsets: FrequentItemsets, min_confidence: float, min_lift: float
) -> DataFrame:
    """Return the rules that meet both thresholds, with only support, confidence and lift."""
    rules = association_rules(itemsets, min_confidence, min_lift)
    return rules.select(*RULE_SIDES, "support", "confidence", "lift")


def top_rules(itemsets: FrequentItemsets, n: int = 10) -> DataFrame:
    """Return the top ``n`` rules by lift, regardless of confidence."""
    return get_top_scores(association_rules(itemsets), "lift", RULE_SIDES, n)


def ranked_rules(itemsets: FrequentItemsets, n: int = 10) -> DataFrame:
    """Return all rules with a lift of at least 1, with ``top_rank`` on the top ``n`` by lift."""
    return add_top_rank(materialize(association_rules(itemsets)), "lift", RULE_SIDES, n)


def recommend_cross_sell(itemsets: FrequentItemsets, n: int = 3) -> DataFrame:
    """Recommend up to ``n`` SKUs not in each order's basket, ranked by best matching rule lift.

    Each antecedent's offers are sorted by descending lift, and only the first ``n`` not in the
    basket are kept. Any later offer ranks below those ``n``, so it cannot make the overall top ``n``.
    """
    offers = materialize(
        _build_rules(
            itemsets, _single_consequent_splits(itemsets), min_confidence=0, min_lift=1
        )
        .withColumns(
            {"weakness": -comparable("lift"), "sku_id": F.get("consequent", 0)}
        )
        .groupBy("antecedent")
        .agg(
            F.expr("sort_array(collect_list(struct(weakness, sku_id, lift))) AS offers")
        )
    )
    baskets = materialize(itemsets.baskets)
    candidate_antecedents = [
        _generate_candidates(baskets, size, itemsets.by_size).select(
            "order_id", "basket", F.array(*_sku_column_names(size)).alias("antecedent")
        )
        for size in range(1, max(2, itemsets.largest_set))
    ]
    eligible_offers_sql = f"""filter(
        slice(offers, 1, size(basket) + {n}), offer -> NOT array_contains(basket, offer.sku_id))"""
    n_offers = offers.selectExpr("coalesce(sum(size(offers)), 0)").first()[0]
    best_lifts = (
        reduce(DataFrame.union, candidate_antecedents)
        .join(broadcast_if_small(offers, n_offers), "antecedent")
        .selectExpr("order_id", f"inline(slice({eligible_offers_sql}, 1, {n}))")
        .groupBy("order_id", "sku_id")
        .agg(F.min("weakness").alias("weakness"), F.max("lift").alias("lift"))
    )
    ranked = top_n_per_group(best_lifts, ["order_id"], ["weakness", "sku_id"], n)
    return ranked.select("order_id", "rank", "sku_id", "lift")
