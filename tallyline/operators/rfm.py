"""Recency, frequency and monetary (RFM) scoring and customer segmentation.

The input is the materialized output of :func:`tallyline.operators.customers.customer_metrics`.
Ranking is used only to find the few cut points between scores; scoring itself needs no shuffle.
"""

from bisect import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import snap_to_zero, double, ratio
from tallyline.functions.reshape import stack_columns
from tallyline.operators.customers import customer_metrics
from tallyline.stats.correlation import correlation_matrix
from tallyline.stats.quantiles import bin_edges, bin_number, compute_cumulative_counts
from tallyline.stats.ranking import sample_rows
from tallyline.stats.sketches import (
    quantile_estimates,
    quantile_sketch,
    build_partial_sketches,
)

METRICS = ("recency", "frequency", "monetary")
SCORES = tuple(f"{metric}_score" for metric in METRICS)
TOP_SCORE = 5
# Segment names and their conditions on the three scores. The first match wins.
SEGMENT_RULES = {
    "Champion": "{r} <= 2 AND {f} >= 4 AND {m} >= 4",
    "Loyal Customer": "{f} >= 4 AND {m} >= 4",
    "Potential Loyalist": "{r} <= 2 AND {f} >= 3",
    "New Customer": "{r} <= 2",
    "At Risk": "{r} >= 3 AND {f} >= 2",
    "Lost": "true",
}
NOT_YET_CUSTOMER = "Not Yet Customer"
# Approximate cut points are picked from this many evenly spaced quantiles.
QUANTILE_GRID = 1000


def _score_customers(
    customers: DataFrame, bin_exprs: dict[str, Column], top_score: int
) -> DataFrame:
    return customers.select(
        "user_id",
        "recency",
        "frequency",
        double("monetary").alias("monetary"),
        (top_score + 1 - bin_exprs["recency"]).alias("recency_score"),
        bin_exprs["frequency"].alias("frequency_score"),
        bin_exprs["monetary"].alias("monetary_score"),
    )


def _frequency_cut_points(customers: DataFrame, bins: int) -> list[int]:
    """Return the frequency values at the boundaries between bins.

    Collecting the histogram is safe: n lines yield at most sqrt(2n) + 1 distinct frequencies.
    """
    histogram = sorted(customers.groupBy("frequency").count().collect())
    cum_counts = list(accumulate(n for _, n in histogram))
    positions = [
        cut * (total - 1) // bins for cut in range(1, bins) for total in cum_counts[-1:]
    ]
    return [histogram[bisect(cum_counts, position)].frequency for position in positions]


def scores(customers: DataFrame, top_score: int = TOP_SCORE) -> DataFrame:
    """Assign RFM scores from 1 to ``top_score`` using exact quantile bins.

    The most recent customers score highest on recency. Tied recency or monetary values share a
    score. Frequency ties are so common that they are broken by ``user_id``, which is ranked only
    within the frequencies that fall on a cut point.
    """
    unpivoted = customers.select("user_id", stack_columns(METRICS, "metric", "value"))
    is_cut_point = F.col("value").isin(_frequency_cut_points(customers, top_score))
    needs_tie_breaker = (F.col("metric") == "frequency") & is_cut_point
    unpivoted = unpivoted.withColumn("tie", F.when(needs_tie_breaker, F.col("user_id")))
    edges_df = (
        compute_cumulative_counts(unpivoted, ["metric"], tie_breakers=["tie"])
        .groupBy("metric")
        .agg(bin_edges(top_score, "struct(value, tie)"))
    )
    cut_points = dict.fromkeys(METRICS, ()) | dict(edges_df.collect())
    bin_exprs = {
        name: bin_number(name, [cut.value for cut in cut_points[name]])
        for name in ("recency", "monetary")
    }
    id_type = customers.schema["user_id"].dataType
    bin_exprs["frequency"] = bin_number(
        F.struct("frequency", "user_id"),
        [
            F.struct(F.lit(cut.value).cast("long"), F.lit(cut.tie).cast(id_type))
            for cut in cut_points["frequency"]
        ],
    )
    return _score_customers(customers, bin_exprs, top_score).withColumn(
        "rfm_score", F.concat(*SCORES)
    )


def approx_scores(customers: DataFrame, top_score: int = TOP_SCORE) -> DataFrame:
    """Assign RFM scores using quantile sketches instead of ranking. Ties always share a score."""
    probabilities = [(i + 0.5) / QUANTILE_GRID for i in range(QUANTILE_GRID)]
    partial_aggs = [
        F.struct(F.count(name), quantile_sketch(name)).alias(name) for name in METRICS
    ]
    final_aggs = [
        F.struct(
            F.sum(f"{name}.col1"), quantile_estimates(f"{name}.col2", probabilities)
        ).alias(name)
        for name in METRICS
    ]
    estimates = (
        build_partial_sketches(customers, *partial_aggs).agg(*final_aggs).first()
    )
    bin_exprs = {}
    for name in METRICS:
        n, quantiles = estimates[name]
        positions = (
            [cut * (n - 1) // top_score for cut in range(1, top_score)] if n else []
        )
        cut_points = [
            quantiles[int((position + 0.5) / n * QUANTILE_GRID)]
            for position in positions
        ]
        bin_exprs[name] = bin_number(double(name), cut_points)
    return _score_customers(customers, bin_exprs, top_score)


def _segment(recency_score: str) -> Column:
    cases = " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in SEGMENT_RULES.items()
    )
    cases = cases.format(r=recency_score, f="frequency_score", m="monetary_score")
    return F.expr(f"CASE {cases} END")


def segments(customers: DataFrame) -> DataFrame:
    """Return quintile :func:`scores` with a segment label under both recency conventions.

    The rules require a *low* recency score where their names suggest a recent buyer, although
    recent buyers score high. ``segment`` applies them as written, so its champions are high-value
    customers with no recent purchases; ``segment_recent_best`` reverses the recency score first.
    """
    return scores(customers).withColumns(
        {
            "segment": _segment("recency_score"),
            "segment_recent_best": _segment(f"{TOP_SCORE + 1} - recency_score"),
        }
    )


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Count customers per non-empty segment under each recency convention."""
    segment_cols = {"as_coded": "segment", "recent_is_best": "segment_recent_best"}
    return (
        segmented.select(stack_columns(segment_cols, "recency_rule", "segment"))
        .groupBy("recency_rule", "segment")
        .agg(F.count("*").alias("n_customers"))
    )


def sample_customers(segmented: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``n`` random customers, keeping the scores computed over all customers."""
    customer_scores = segmented.select("user_id", *METRICS, "rfm_score", "segment")
    return sample_rows(customer_scores, "user_id", n, seed)


def scaling(customers: DataFrame) -> dict[str, tuple[float | None, float]]:
    """Return each metric's mean and population standard deviation (exactly 0 if constant)."""
    moments = customers.selectExpr(
        *[
            f"struct(avg(double({name})), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
            for name in METRICS
        ]
    ).first()
    return {name: tuple(stats) for name, stats in zip(METRICS, moments)}


def z_scores(
    scaling_params: dict[str, tuple[float | None, float]],
) -> dict[str, Column]:
    """Build z-score expressions from the output of :func:`scaling`. Constant metrics map to 0."""
    return {
        name: snap_to_zero(
            (double(name) - mean) / stddev if stddev else double(name) * 0
        )
        for name, (mean, stddev) in scaling_params.items()
    }


def standardized(customers: DataFrame) -> DataFrame:
    """Return each customer's metrics as z-scores."""
    z_cols = [z.alias(f"{name}_z") for name, z in z_scores(scaling(customers)).items()]
    return customers.select("user_id", *z_cols)


def correlation(customers: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the RFM metrics, weighting customers by line count."""
    return correlation_matrix(customers, z_scores(scaling(customers)), weight="n_lines")


def segment_migration(lines: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Count customers by their previous and current segment.

    Previous segments are computed as of ``lookback_days`` before the latest order date. They use
    only the lines on or before that cutoff, with that subset's own latest date and ranks.
    """
    latest_date = lines.agg(F.max("order_date")).scalar()
    earlier_lines = lines.filter(F.datediff(latest_date, "order_date") >= lookback_days)
    previous_segments, current_segments = run_concurrently(
        lines.sparkSession,
        lambda: segments(customer_metrics(earlier_lines)),
        lambda: segments(customer_metrics(lines)),
    )
    transitions = (
        current_segments.selectExpr("user_id", "segment AS to_segment")
        .join(
            previous_segments.selectExpr("user_id", "segment AS from_segment"),
            "user_id",
            "left",
        )
        .fillna({"from_segment": NOT_YET_CUSTOMER})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("n_customers"))
    )
    from_segment_total = F.sum("n_customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn("share", ratio("n_customers", from_segment_total))
