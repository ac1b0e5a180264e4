"""Sparse order-by-SKU matrix and correlations between SKUs that co-occur in an order.

A SKU's *series* is its net quantity in each of the N orders, 0 where it is absent. With S and Q the
sum and the sum of squares of a series, and P the sum of products over the orders two SKUs share::

    r = (N*P - Sa*Sb) / (spread_a * spread_b)        spread = sqrt(N*Q - S*S)

Only co-occurring pairs therefore need a join. For *disjoint* pairs, which share no order, r is
``-u_a * u_b`` with ``u = S / spread``.

An order of k SKUs has k^2 / 2 pairs. When only high correlations are needed, large orders are not
fully expanded into pairs, however many there are. By Cauchy-Schwarz, they change r by at most the
product of the two SKUs' ``reach``, the L2 norm of their scaled series within those orders.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import unit_sum
from tallyline.operators.pairs import (
    PAIR,
    OrderSizes,
    pair_totals_from_contents,
    explode_order_items,
    order_contents,
    pair_totals,
)
from tallyline.stats.joins import broadcast_or_shuffle_hash, size_weighted_count
from tallyline.storage.scratch import materialize


@dataclass(frozen=True)
class SkuSeries:
    """The ``contents`` of all orders, with an ``in_large`` flag, and each SKU's ``moments``.

    ``spread``, ``u`` and ``reach`` are null for a constant series.
    """

    contents: DataFrame
    sizes: OrderSizes
    moments: DataFrame
    moments_size: int

    @classmethod
    def of(cls, lines: DataFrame, sku_ids: Sequence | None = None) -> "SkuSeries":
        """Build the series for all SKUs or only ``sku_ids``. Series always span all orders."""
        selected_lines = (
            lines
            if sku_ids is None
            else lines.filter(F.col("sku_id").isin(list(sku_ids)))
        )
        sizes = OrderSizes.of(lines)
        contents = materialize(order_contents(selected_lines, sizes))
        items = explode_order_items(contents)
        n = sizes.n_orders
        is_constant = (
            f"min(quantity) = max(quantity) AND (count(*) = {n} OR max(quantity) = 0)"
        )
        scaled_variance = (
            f"{n} * sum(quantity * quantity) - sum(quantity) * sum(quantity)"
        )
        spread = f"if({scaled_variance} > 0, sqrt({scaled_variance}), NULL)"
        moments = items.groupBy("sku_id").agg(
            F.count("*").alias("n_items"),
            F.count_if("in_large").alias("n_large"),
            unit_sum().alias("total"),
            F.expr(f"if({is_constant}, NULL, {spread}) AS spread"),
            F.expr(f"sqrt({n} * sum(if(in_large, quantity * quantity, 0))) AS reach"),
        )
        scaled_cols = {"u": F.expr("total / spread"), "reach": F.expr("reach / spread")}
        moments = materialize(moments.withColumns(scaled_cols))
        return cls(contents, sizes, moments, size_weighted_count(moments))

    @property
    def items(self) -> DataFrame:
        return explode_order_items(self.contents)

    @property
    def n_orders(self) -> int:
        return self.sizes.n_orders

    @property
    def varying(self) -> DataFrame:
        """The moments of SKUs with non-zero variance, for which correlation is defined."""
        return self.moments.filter("spread IS NOT NULL")

    def items_of(self, skus: DataFrame) -> DataFrame:
        return self.items.join(skus, "sku_id", "left_semi")

    def with_r(self, totals: DataFrame, moments: DataFrame) -> DataFrame:
        """Join each SKU's ``moments`` to pair totals as structs ``a`` and ``b``, and add ``r``."""
        for side in "ab":
            side_moments = moments.select(
                F.col("sku_id").alias(f"sku_{side}"), F.struct("*").alias(side)
            )
            totals = totals.join(
                broadcast_or_shuffle_hash(side_moments, self.moments_size),
                f"sku_{side}",
            )
        r = f"({self.n_orders} * products - a.total * b.total) / (a.spread * b.spread)"
        return totals.withColumn("r", F.expr(r))

    def correlations(self, totals: DataFrame) -> DataFrame:
        """Compute ``shared_orders`` and ``r`` from pair totals that cover all orders."""
        return self.with_r(
            totals, self.moments.select("sku_id", "total", "spread")
        ).selectExpr(
            *PAIR, "n_orders AS shared_orders", "if(abs(r) > 1, sign(r), r) AS r"
        )

    def listed_pairs(self) -> DataFrame:
        """Return the :meth:`correlations` of all co-occurring pairs."""
        return self.correlations(
            pair_totals_from_contents(self.contents, self.sizes.large)
        )

    def ordinary_pairs(self, skus: DataFrame | None = None) -> DataFrame:
        """Return pair totals for all SKUs or only ``skus``, excluding large orders."""
        items = self.items if skus is None else self.items_of(skus)
        return pair_totals(items.filter("NOT in_large"))

    def ceiling(self) -> Column:
        """Return an upper bound on a SKU's r for pairs that never co-occur outside large orders."""
        min_u, max_u, max_norm = self.varying.selectExpr(
            "min(u)", "max(u)", "max(reach)"
        ).first()
        return F.col("reach") * max_norm - F.least(
            F.col("u") * min_u, F.col("u") * max_u
        )

    def pairs_reaching(
        self, threshold: float, ordinary_totals: DataFrame, skus: DataFrame
    ) -> DataFrame:
        """Return exact :meth:`correlations` for pairs that may reach ``threshold``.

        Covers qualifying pairs in ``ordinary_totals`` and all co-occurring pairs among the ``skus``
        flagged ``is_rival``. Only flagged SKUs are expanded into pairs within large orders. Other
        pairs are completed by looking up the large orders of their less frequent SKU.
        """
        pairs = self.with_r(ordinary_totals, skus).selectExpr(
            "*", "a.is_rival AND b.is_rival AS rivals"
        )
        candidates = materialize(
            pairs.filter(
                F.col("rivals") | (F.expr("r + a.reach * b.reach") >= threshold)
            ).selectExpr(
                *ordinary_totals.columns,
                "NOT rivals AND least(a.n_large, b.n_large) > 0 AS incomplete",
                "if(a.n_large < b.n_large, sku_a, sku_b) AS rarer",
                "if(a.n_large < b.n_large, sku_b, sku_a) AS other",
            )
        )
        large_order_items = self.items.filter("in_large").select(
            "order_id", "sku_id", "quantity"
        )
        large_order_pairs = (
            candidates.filter("incomplete")
            .join(large_order_items.toDF("order_id", "rarer", "units"), "rarer")
            .join(
                large_order_items.toDF("order_id", "other", "quantity"),
                ["order_id", "other"],
            )
            .selectExpr(*PAIR, "1L AS n_orders", "units * quantity AS products")
        )
        flagged_items = self.items_of(skus.filter("is_rival")).filter("in_large")
        flagged_totals = pair_totals(flagged_items, self.sizes.large)
        partial_totals = (
            candidates.select(*ordinary_totals.columns)
            .union(large_order_pairs)
            .union(flagged_totals)
        )
        sums = [F.sum(name).alias(name) for name in ("n_orders", "products")]
        return self.correlations(partial_totals.groupBy(*PAIR).agg(*sums))
