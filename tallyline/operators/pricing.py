"""Unit price statistics and price elasticity of demand.

A line's unit price is its amount divided by its quantity, including for free goods and returns.
It is null if the amount is null or the quantity is null or zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numeric import (
    ColumnOrName,
    cents,
    to_column,
    comparable,
    snap_to_zero,
    ratio,
    unit_price,
)
from tallyline.operators.skus import top_sku_ids
from tallyline.stats.histogram import BINS, histogram_with_density
from tallyline.stats.joins import lookup_join
from tallyline.stats.ordering import SLICE, slice_large_groups
from tallyline.stats.quantiles import quartiles, compute_cumulative_counts
from tallyline.stats.ranking import add_top_rank
from tallyline.storage.scratch import materialize

# Pricing advice for an elasticity below -1, below 0, and anything else.
HIGHLY_ELASTIC = "Highly elastic - consider lowering price"
INELASTIC = "Inelastic - potential for price increase"
INCONCLUSIVE = "Positive elasticity - investigate further"
# Prices within this absolute tolerance are treated as equal.
PRICE_TOLERANCE = 1e-6
# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5
# Relative floating-point error that multiplying by a fractional quantity can introduce.
FLOAT_EPSILON = 1e-15
# Sort key for a SKU's sales. The source partition id (origin) is only a tie-breaker for identical
# sales, which would otherwise all land in the same slice.
SALE_SORT_COLUMNS = ("order_date", "order_id", "quantity", "cents", "origin")
SALE_MEASURES = ("quantity", "cents")


def price_variability(skus: DataFrame, n: int = 10) -> DataFrame:
    """Return price statistics per SKU.

    ``top_rank`` is set for the ``n`` SKUs with the highest coefficient of variation.
    """
    stat_cols = ("mean_price", "min_price", "max_price", "std_price")
    prices = skus.select(
        "sku_id", "n_priced", *[snap_to_zero(name).alias(name) for name in stat_cols]
    )
    prices = materialize(
        prices.withColumn("cv", snap_to_zero(ratio("std_price", "mean_price")))
    )
    return add_top_rank(prices, "cv", ["sku_id"], n)


def price_distribution(lines: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute the histogram and density of line-level unit prices."""
    return histogram_with_density(lines, unit_price(), "n_lines", bins)


def price_points(lines: DataFrame, skus: DataFrame, n: int = 5) -> DataFrame:
    """Return the unit price and quantity of every line for the top ``n`` SKUs by units sold."""
    top_sku_lines = lines.filter(F.col("sku_id").isin(top_sku_ids(skus, "quantity", n)))
    return top_sku_lines.select("sku_id", unit_price().alias("unit_price"), "quantity")


def outlier_side(price: ColumnOrName) -> Column:
    """Label a price ``low`` or ``high`` if it is outside Tukey's fences, and null otherwise.

    The fences are computed from the ``p25`` and ``p75`` columns.
    """
    fence_offset = F.expr("p75 - p25") * IQR_MULTIPLIER
    too_low = F.col("p25") - fence_offset - to_column(price) > PRICE_TOLERANCE
    too_high = to_column(price) - (F.col("p75") + fence_offset) > PRICE_TOLERANCE
    return F.when(too_low, "low").when(too_high, "high")


def price_quartiles(lines: DataFrame) -> DataFrame:
    """Compute the count and exact quartiles of unit prices for each SKU with priced lines."""
    prices = lines.filter("sku_id IS NOT NULL").select(
        "sku_id", unit_price().alias("value")
    )
    cum_counts = compute_cumulative_counts(prices, ["sku_id"])
    return cum_counts.groupBy("sku_id").agg(F.sum("n").alias("n_lines"), *quartiles())


def price_box_stats(lines: DataFrame, classified_orders: DataFrame) -> DataFrame:
    """Compute unit price box-plot statistics for multi-item order lines and for all other lines.

    ``classified_orders`` is the materialized :func:`tallyline.operators.orders.order_types`.
    """
    order_flags = classified_orders.select("order_id", "n_lines", "is_multi_item")
    prices = lookup_join(
        lines.select("order_id", unit_price().alias("value")), order_flags, "order_id"
    )
    cum_counts = compute_cumulative_counts(
        prices.fillna({"is_multi_item": False}), ["is_multi_item"]
    )
    # Broadcast the quartiles, which have at most two rows.
    group_quartiles = F.broadcast(cum_counts.groupBy("is_multi_item").agg(*quartiles()))
    return (
        cum_counts.join(group_quartiles, "is_multi_item")
        .withColumn("is_outlier", outlier_side("value").isNotNull())
        .groupBy("is_multi_item")
        .agg(
            F.sum("n").alias("n_lines"),
            *[F.max(name).alias(name) for name in ("p25", "p50", "p75")],
            F.expr("min(if(is_outlier, NULL, value)) AS whisker_low"),
            F.expr("max(if(is_outlier, NULL, value)) AS whisker_high"),
            F.expr("sum(if(is_outlier, n, 0)) AS n_outliers"),
        )
    )


def _step_elasticity(prev_prefix: str, curr_prefix: str) -> Column:
    """Compute the elasticity between two sales (a *step*), identified by column prefix.

    This is the relative change in quantity divided by the relative change in price, or null if the
    price is unchanged or starts at 0. Prices are compared by cross-multiplying cents and units,
    because a floating-point rounding difference between two quotients would give a huge elasticity.
    """
    new = f"{curr_prefix}cents * {prev_prefix}quantity"
    old = f"{prev_prefix}cents * {curr_prefix}quantity"
    price_changed = f"{old} != 0 AND abs({new} - {old}) > abs({old}) * {FLOAT_EPSILON}"
    quantity_change = (
        f"({curr_prefix}quantity - {prev_prefix}quantity) / {prev_prefix}quantity"
    )
    return F.expr(
        f"if({price_changed}, {quantity_change} * ({old}) / ({new} - {old}), NULL)"
    )


def _aggregate_steps_by_slice(
    sales: DataFrame, sku_counts: DataFrame | None
) -> DataFrame:
    """Return the step count, elasticity sum and first and last sale for each SKU and slice."""
    sort_order = [F.asc_nulls_last(name) for name in SALE_SORT_COLUMNS]
    slice_window = Window.partitionBy("sku_id", SLICE).orderBy(*sort_order)
    window_cols = {
        f"previous_{name}": F.lag(name).over(slice_window) for name in SALE_MEASURES
    }
    window_cols["is_last"] = F.lead("cents").over(slice_window).isNull()
    boundary_aggs = [
        F.expr(f"max(if({is_boundary}, {name}, NULL)) AS {boundary}_{name}")
        for boundary, is_boundary in (
            ("first", "previous_cents IS NULL"),
            ("last", "is_last"),
        )
        for name in SALE_MEASURES
    ]
    return (
        slice_large_groups(sales, "sku_id", sort_order, sku_counts)
        .withColumns(window_cols)
        .withColumn("step", _step_elasticity("previous_", ""))
        .groupBy("sku_id", SLICE)
        .agg(
            F.count("step").alias("n_steps"),
            F.sum("step").alias("step_sum"),
            *boundary_aggs,
        )
    )


def elasticities(lines: DataFrame, sku_counts: DataFrame | None = None) -> DataFrame:
    """Compute the count and mean of the elasticities between each SKU's consecutive priced lines.

    To avoid skew, a high-volume SKU's lines are range-partitioned into evenly sized slices.
    Elasticities are computed within each slice, then across slice boundaries using each slice's
    first and last line. ``sku_counts`` optionally provides the number of priced lines per SKU.
    """
    priced_lines = lines.filter(
        "sku_id IS NOT NULL AND quantity != 0 AND placed_gmv IS NOT NULL"
    )
    sales = priced_lines.withColumns(
        {"cents": cents("placed_gmv"), "origin": F.spark_partition_id()}
    )
    sku_window = Window.partitionBy("sku_id").orderBy(SLICE)
    prev_slice_cols = {
        f"previous_{name}": F.lag(f"last_{name}").over(sku_window)
        for name in SALE_MEASURES
    }
    return (
        _aggregate_steps_by_slice(
            sales.select("sku_id", *SALE_SORT_COLUMNS), sku_counts
        )
        .withColumns(prev_slice_cols)
        .withColumn("seam", _step_elasticity("previous_", "first_"))
        .groupBy("sku_id")
        .agg(
            F.expr("sum(n_steps) + count(seam) AS n_steps"),
            F.expr("sum(coalesce(step_sum, 0) + coalesce(seam, 0)) AS step_sum"),
        )
        .select(
            "sku_id",
            "n_steps",
            snap_to_zero(ratio("step_sum", "n_steps")).alias("elasticity"),
        )
    )


def price_sensitivity(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return each SKU's mean price, total units, price elasticity and pricing advice.

    Elasticity is the relative change in quantity divided by the relative change in price, averaged
    over consecutive sales in date order. It is undefined for sales at an unchanged price, which
    are skipped.
    """
    elasticity = comparable("elasticity")
    label = F.when(elasticity < -1, HIGHLY_ELASTIC).when(elasticity < 0, INELASTIC)
    sku_elasticities = elasticities(lines, skus.select("sku_id", "n_priced"))
    return skus.join(sku_elasticities, "sku_id", "left").select(
        "sku_id",
        snap_to_zero("mean_price").alias("mean_unit_price"),
        F.col("quantity").alias("total_quantity"),
        F.expr("coalesce(n_steps, 0) AS n_steps"),
        "elasticity",
        label.otherwise(INCONCLUSIVE).alias("label"),
    )


def elasticity_distribution(sku_elasticities: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute the histogram and density of SKU elasticities."""
    return histogram_with_density(sku_elasticities, "elasticity", "n_skus", bins)


def demand_curves(lines: DataFrame) -> DataFrame:
    """Fit ``ln(quantity) = intercept + elasticity * ln(price)`` per SKU by least squares.

    Uses the lines with a positive quantity and amount, regardless of row order. A SKU with a
    constant price gets a null fit; one with a constant quantity gets zero slope and a null ``r2``.
    """
    fits = (
        lines.filter("sku_id IS NOT NULL AND quantity > 0 AND placed_gmv > 0")
        .select("sku_id", unit_price().alias("price"), F.ln("quantity").alias("y"))
        .withColumn("x", F.ln("price"))
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.expr(f"""CASE WHEN max(price) - min(price) <= {PRICE_TOLERANCE} THEN NULL
                         WHEN min(y) = max(y) THEN array(0D, min(y), NULL)
                         ELSE array(regr_slope(y, x), regr_intercept(y, x), regr_r2(y, x))
                    END AS fit"""),
        )
    )
    fit_fields = enumerate(("elasticity", "intercept", "r2"))
    return fits.select(
        "sku_id",
        "n_lines",
        *[snap_to_zero(F.get("fit", index)).alias(name) for index, name in fit_fields],
    )
