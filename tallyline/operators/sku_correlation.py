"""Correlations between SKU quantities, without a dense order-by-SKU or SKU-by-SKU matrix.

See :mod:`tallyline.operators.sku_series` for the terms *series*, *disjoint*, ``reach`` and ``u``.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import EPSILON, comparable, snap_to_zero, unit_sum
from tallyline.functions.reshape import create_single_row_df
from tallyline.operators.pairs import PAIR
from tallyline.operators.sku_series import SkuSeries
from tallyline.operators.skus import top_sku_ids
from tallyline.stats.components import connected_components
from tallyline.stats.correlation import pearson
from tallyline.stats.joins import broadcast_or_shuffle_hash, size_weighted_count
from tallyline.stats.key_sets import KeySet
from tallyline.stats.ordering import running_totals
from tallyline.stats.ranking import top_n_per_group, get_top_scores
from tallyline.storage.scratch import materialize

# Safety margin subtracted from lower bounds; exceeds any rounding and floating-point error.
BOUND_MARGIN = 2 * EPSILON
# Rank positions per bitmap word (a long), limited so that adding 1 cannot overflow.
PLACES_PER_WORD = 62
# Search key: a SKU and the end of the ranking from which to find its first disjoint SKU.
SEARCH = ["sku_a", "side"]


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    value_cols = [name for name in pairs.columns if name not in PAIR]
    mirrored = (
        "inline(array(struct(sku_a, sku_b), struct(sku_b AS sku_a, sku_a AS sku_b)))"
    )
    return pairs.selectExpr(mirrored, *value_cols)


def order_correlations(series: SkuSeries) -> DataFrame:
    """Return the sparse matrix, one row per co-occurring pair; ``r`` is null for constant SKUs."""
    return series.listed_pairs().withColumn("r", snap_to_zero("r"))


def order_moments(series: SkuSeries) -> DataFrame:
    """Return each SKU's mean and sample standard deviation over all orders.

    These determine any entry omitted from the sparse matrix:
    ``r = -n / (n - 1) * mean_a * mean_b / (std_a * std_b)``.
    """
    n = series.n_orders
    return series.moments.selectExpr(
        "sku_id",
        f"{n}L AS n_orders",
        f"try_divide(total, {n}) AS mean",
        f"try_divide(coalesce(spread, 0), sqrt({n * (n - 1)}D)) AS std",
    )


def _with_mean_std_ratio(moments: DataFrame) -> DataFrame:
    u = F.expr("try_divide(mean * sqrt(n_orders), std * sqrt(n_orders - 1))")
    return moments.withColumn("u", u)


def matrix_block(
    listed: DataFrame, moments: DataFrame, sku_ids: Sequence, against_all: bool = False
) -> DataFrame:
    """Return the dense correlation submatrix for a small set of SKUs, including the diagonal.

    With ``against_all``, return their full matrix columns instead. Reads only the outputs of
    :func:`order_correlations` and :func:`order_moments`.
    """
    ids = list(dict.fromkeys(sku_ids))
    skus = _with_mean_std_ratio(moments)
    a_selected = F.col("sku_a").isin(ids)
    b_selected = F.col("sku_b").isin(ids)
    selected = skus.filter(F.col("sku_id").isin(ids))
    rows, pair_filter = (
        (skus, a_selected | b_selected)
        if against_all
        else (selected, a_selected & b_selected)
    )
    columns = F.explode(
        F.lit(ids).cast(f"array<{skus.schema['sku_id'].dataType.simpleString()}>")
    )
    r = "if(sku_a = sku_b AND u_a IS NOT NULL, 1D, coalesce(r, -u_a * u_b))"
    return (
        rows.selectExpr("sku_id AS sku_a", "u AS u_a")
        .withColumn("sku_b", columns)
        .join(F.broadcast(selected.selectExpr("sku_id AS sku_b", "u AS u_b")), "sku_b")
        .join(_symmetrize_pairs(listed.filter(pair_filter)), list(PAIR), "left")
        .select(*PAIR, snap_to_zero(F.expr(r)).alias("r"))
    )


def correlation_block(lines: DataFrame, sku_ids: Sequence) -> DataFrame:
    """Compute :func:`matrix_block` for a small set of SKUs directly from order lines."""
    series = SkuSeries.of(lines, sku_ids)
    return matrix_block(series.listed_pairs(), order_moments(series), sku_ids)


def _find_first_free_position(
    searches: DataFrame, occupied: DataFrame, start: int
) -> DataFrame:
    """Find each search's first unoccupied ``place``, scanning from the bitmap word at ``start``."""
    width = PLACES_PER_WORD
    bitmap_exprs = (
        f"place div {width} AS word",
        f"shiftleft(1L, int(place % {width})) AS bits",
    )
    next_word = F.lead("word").over(Window.partitionBy(*SEARCH).orderBy("word"))
    return (
        occupied.selectExpr(*SEARCH, *bitmap_exprs)
        .union(searches.selectExpr(*SEARCH, f"{start // width}L", "0L"))
        .groupBy(*SEARCH, "word")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumns(
            {"n_taken": F.expr("bit_count(bits & ~(bits + 1))"), "next_word": next_word}
        )
        .filter(f"n_taken < {width} OR next_word IS DISTINCT FROM word + 1")
        .groupBy(*SEARCH)
        .agg(F.expr(f"min(word * {width} + n_taken) AS place"))
    )


def _disjoint_pair_extremes(skus: DataFrame, cooccurring: DataFrame) -> DataFrame:
    """Return each SKU's correlations with the disjoint ``skus`` of lowest and highest ``u``.

    These are its extreme correlations across all disjoint SKUs. With SKUs ranked by u, they are
    the first from each end that it is not paired with in ``cooccurring``. Most searches finish in
    the outermost positions; only the rest continue, over increasingly large rank ranges.
    """
    ranked = running_totals(
        skus.selectExpr("sku_id", "u", "1 AS sku"), ["u", "sku_id"], ["sku"]
    )
    positions = (
        "posexplode(array(sku_so_far - 1, sku_total - sku_so_far)) AS (side, place)"
    )
    ranked = materialize(ranked.selectExpr("sku_id AS sku_b", "u AS u_b", positions))
    neighbors = _symmetrize_pairs(cooccurring.select(*PAIR)).union(
        skus.selectExpr("sku_id", "sku_id AS itself")
    )
    searches = ranked.selectExpr("sku_b AS sku_a", "side")
    results = []
    start = 0
    while (n_searches := size_weighted_count(searches)) or not results:
        stop = max(start, 1) * PLACES_PER_WORD
        rank_range = ranked.filter(F.col("place").between(start, stop - 1))
        rank_range = broadcast_or_shuffle_hash(
            rank_range, size_weighted_count(rank_range)
        )
        if start:
            pending = neighbors.join(
                broadcast_or_shuffle_hash(searches, n_searches), "sku_a"
            )
            occupied = pending.join(rank_range, ["sku_b", "side"])
        else:
            occupied = neighbors.join(rank_range, "sku_b")
        first_free = materialize(_find_first_free_position(searches, occupied, start))
        results.append(first_free.filter(F.col("place") < stop))
        searches = first_free.filter(F.col("place") == stop).select(*SEARCH)
        start = stop
    return (
        reduce(DataFrame.union, results)
        .join(ranked, ["side", "place"])
        .join(skus.selectExpr("sku_id AS sku_a", "u"), "sku_a")
        .selectExpr(*PAIR, "greatest(least(-u * u_b, 1), -1) AS r")
    )


def matrix_row_stats(listed: DataFrame, moments: DataFrame) -> DataFrame:
    """Return the count, mean, min and max of each SKU's correlations with all other SKUs.

    Disjoint pairs are included. Reads only the outputs of :func:`order_correlations` and
    :func:`order_moments`, and cost scales with the number of ``listed`` pairs. The pairs are never
    sorted: one pass finds each SKU's min and max, and a second selects the few matching entries.
    """
    skus = _with_mean_std_ratio(moments)
    varying = skus.filter("u IS NOT NULL")
    cooccurring = listed.filter("r IS NOT NULL")
    n_varying, u_total = varying.selectExpr("count(*)", "sum(u)").first()
    entries = _symmetrize_pairs(cooccurring.select(*PAIR, "r"))
    u_lookup = varying.selectExpr("sku_id AS sku_b", "u")
    agg_exprs = (
        "count(*) n_met",
        "sum(u) u_met",
        "sum(r) r_met",
        "array(min(r), max(r)) ends",
    )
    with_u = entries.join(
        broadcast_or_shuffle_hash(u_lookup, size_weighted_count(u_lookup)), "sku_b"
    )
    totals = materialize(
        with_u.groupBy(F.col("sku_a").alias("sku_id")).agg(*map(F.expr, agg_exprs))
    )
    extreme_keys = KeySet(
        totals.selectExpr("sku_id AS sku_a", "explode(ends) AS r"), ["sku_a", "r"]
    )
    candidates = extreme_keys.keep(entries).unionByName(
        _disjoint_pair_extremes(varying, cooccurring)
    )
    extremes = candidates.groupBy(F.col("sku_a").alias("sku_id")).agg(
        F.expr("min(struct(r, sku_b)) AS least"),
        F.expr("max(struct(r, sku_b)) AS greatest"),
    )
    n_cells = F.when(F.isnull("u"), 0).otherwise(n_varying - 1).cast("long")
    r_total = F.col("r_met") - F.col("u") * (
        F.lit(u_total) - F.col("u") - F.col("u_met")
    )
    sku_stats = skus.join(totals, "sku_id", "left").fillna(
        0, ["n_met", "u_met", "r_met"]
    )
    return sku_stats.join(extremes, "sku_id", "left").select(
        "sku_id",
        snap_to_zero("mean").alias("mean_quantity"),
        snap_to_zero("std").alias("std_quantity"),
        n_cells.alias("n_cells"),
        (n_cells - F.col("n_met")).alias("n_unshared"),
        snap_to_zero(F.try_divide(r_total, n_cells)).alias("mean_r"),
        snap_to_zero("least.r").alias("min_r"),
        snap_to_zero("greatest.r").alias("max_r"),
        F.col("least.sku_b").alias("min_sku"),
        F.col("greatest.sku_b").alias("max_sku"),
    )


def _limit_proportional_skus(series: SkuSeries, skus: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` lowest ids in each group of SKUs with proportional series.

    SKUs in a group have identical correlations, so higher ids always lose the tie-break.
    """
    items = series.items.join(skus.select("sku_id", "spread"), "sku_id")
    normalized = f"rint(quantity * sqrt({series.n_orders}) / spread * 1e13)"
    fingerprints = items.groupBy("sku_id").agg(
        F.expr(f"bit_xor(xxhash64(order_id, {normalized})) AS shape")
    )
    return top_n_per_group(fingerprints, ["shape"], ["sku_id"], n).select("sku_id")


def _top_pair_candidates(series: SkuSeries, n: int) -> tuple[DataFrame, DataFrame]:
    """Return top-``n`` candidates: co-occurring pairs and SKUs whose disjoint pairs may qualify."""
    ordinary_totals, upper_bound = run_concurrently(
        series.items.sparkSession,
        lambda: materialize(series.ordinary_pairs()),
        series.ceiling,
    )
    imperfect_pairs = series.with_r(ordinary_totals, series.varying).filter(
        F.expr("r + a.reach * b.reach") < 1 - BOUND_MARGIN
    )
    n_pairs = math.ceil(n / 2)
    lower_bounds = (
        imperfect_pairs.selectExpr("r - a.reach * b.reach AS r")
        .orderBy(F.desc("r"))
        .take(n_pairs)
    )
    threshold = (
        lower_bounds[-1].r if lower_bounds[n_pairs - 1 :] else -1
    ) - BOUND_MARGIN
    candidates = _limit_proportional_skus(
        series, series.varying.filter(upper_bound >= threshold), n
    )
    flagged = series.varying.join(
        candidates.selectExpr("*", "true AS is_rival"), "sku_id", "left"
    )
    skus = materialize(flagged.fillna({"is_rival": False}))
    return series.pairs_reaching(threshold, ordinary_totals, skus), skus.filter(
        "is_rival"
    )


def top_correlated_pairs(
    series: SkuSeries, n: int = 30, listed: DataFrame | None = None
) -> DataFrame:
    """Return the exact top ``n`` correlations below 1, listing each pair in both directions.

    If large orders would more than double the pair count, ordinary orders set a lower bound, and
    large orders are read only for pairs that can still reach it. Alternatively, ``listed`` can
    supply all pairs precomputed. This is enough for typical sales data, where disjoint pairs
    correlate negatively. Otherwise, only the ``n`` SKUs with the highest disjoint-pair correlation
    can be ``sku_a`` of such a pair in the result, so only their matrix rows are computed.
    """
    if listed is None and series.sizes.large_dominate:
        cooccurring, skus = _top_pair_candidates(series, n)
    else:
        cooccurring = series.listed_pairs() if listed is None else listed
        skus = series.varying

    def get_top_pairs(pairs: DataFrame) -> DataFrame:
        return get_top_scores(
            pairs.filter(comparable("r") < 1).select(*PAIR, "r"), "r", PAIR, n
        )

    top_pairs = materialize(
        get_top_pairs(_symmetrize_pairs(get_top_pairs(cooccurring)))
    )
    nth_pair, (min_u, max_u) = run_concurrently(
        skus.sparkSession,
        top_pairs.filter(F.col("rank") == n).first,
        skus.selectExpr("min(u)", "max(u)").first,
    )
    if (
        min_u is None
        or nth_pair
        and -min(min_u * min_u, min_u * max_u, max_u * max_u)
        < nth_pair.r - BOUND_MARGIN
    ):
        return top_pairs
    cooccurring = materialize(cooccurring.select(*PAIR))
    max_disjoint_r = (
        _disjoint_pair_extremes(skus, cooccurring)
        .groupBy("sku_a")
        .agg(F.max("r").alias("r"))
    )
    top_ids = [
        row.sku_a for row in get_top_scores(max_disjoint_r, "r", ["sku_a"], n).collect()
    ]
    if not top_ids:
        return top_pairs
    top_skus = skus.filter(F.col("sku_id").isin(top_ids))
    disjoint_pairs = (
        skus.select(
            F.col("sku_id").alias("sku_b"),
            "u",
            F.explode(F.lit(top_ids)).alias("sku_id"),
        )
        .join(
            F.broadcast(top_skus.selectExpr("sku_id", "sku_id AS sku_a", "u AS u_a")),
            "sku_id",
        )
        .join(
            _symmetrize_pairs(cooccurring).filter(F.col("sku_a").isin(top_ids)),
            list(PAIR),
            "left_anti",
        )
        .filter("sku_a != sku_b")
        .selectExpr(*PAIR, "greatest(-u * u_a, -1) AS r")
    )
    return get_top_pairs(top_pairs.drop("rank").unionByName(disjoint_pairs))


def affinity_groups(
    series: SkuSeries, min_r: float = 0.2, min_shared: int = 2
) -> DataFrame:
    """Find bundle candidates as connected components of the SKU correlation graph.

    An edge requires at least ``min_shared`` shared orders and a correlation of at least ``min_r``.
    Each connected SKU is returned with its component's lowest id and size, and its own degree.
    """
    threshold = min_r - BOUND_MARGIN
    is_candidate = (F.col("n_large") >= min_shared) & (series.ceiling() >= threshold)
    skus = series.varying.filter(F.col("n_items") >= min_shared).withColumn(
        "is_rival", is_candidate
    )
    pairs = series.pairs_reaching(threshold, series.ordinary_pairs(skus), skus)
    is_edge = (F.col("shared_orders") >= min_shared) & (comparable("r") >= min_r)
    edges = materialize(pairs.filter(is_edge).select(*PAIR))
    members = connected_components(edges).toDF("sku_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    edges_by_sku = _symmetrize_pairs(edges).groupBy(F.col("sku_a").alias("sku_id"))
    return (
        members.join(materialize(sizes), "group_id")
        .join(edges_by_sku.agg(F.count("*").alias("n_links")), "sku_id")
        .select("sku_id", "group_id", "group_size", "n_links")
    )


def daily_correlations(lines: DataFrame, skus: DataFrame, n: int = 10) -> DataFrame:
    """Return the full correlation matrix of daily quantities for the top ``n`` SKUs by GMV.

    Only days with a line for at least one of them are used, each as one row of ``n`` quantities.
    """
    top_ids = top_sku_ids(skus, "gmv", n)
    id_array = F.lit(top_ids).cast(
        f"array<{skus.schema['sku_id'].dataType.simpleString()}>"
    )
    daily_quantities = (
        lines.filter(F.col("sku_id").isin(top_ids) & F.isnotnull("order_date"))
        .groupBy("order_date", "sku_id")
        .agg(unit_sum().alias("quantity"))
        .groupBy("order_date")
        .agg(F.expr("map_from_entries(collect_list(struct(sku_id, quantity))) AS sold"))
        .selectExpr("sold", "0D AS absent")
    )
    # An all-null row affects no correlation, but ensures every pair appears even for empty input.
    null_row = create_single_row_df(
        lines.sparkSession, F.expr("double(NULL) AS absent")
    )
    return (
        daily_quantities.unionByName(null_row, allowMissingColumns=True)
        .withColumn("sku_a", F.explode(id_array))
        .withColumn("sku_b", F.explode(id_array))
        .selectExpr(
            *PAIR, "coalesce(sold[sku_a], absent) x", "coalesce(sold[sku_b], absent) y"
        )
        .groupBy(*PAIR)
        .agg(snap_to_zero(pearson("x", "y")).alias("r"))
    )
