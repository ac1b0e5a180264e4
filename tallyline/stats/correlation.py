"""Pearson correlation that returns null for a constant series, where Spark's ``corr`` raises."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, double
from tallyline.functions.reshape import create_single_row_df


def _coefficient(x: str, y: str, xy: str, xx: str, yy: str) -> Column:
    has_variance = (
        f"min({x}) < max({x}) AND min({y}) < max({y}) AND {xx} > 0 AND {yy} > 0"
    )
    return F.expr(
        f"if({has_variance}, greatest(-1D, least(1D, {xy} / sqrt({xx} * {yy}))), NULL)"
    )


def pearson(x: str, y: str) -> Column:
    """Return a correlation aggregate for two double columns that are null in the same rows."""
    return _coefficient(
        x, y, *[f"regr_{suffix}({y}, {x})" for suffix in ("sxy", "sxx", "syy")]
    )


def weighted_pearson(x: str, y: str, weight: str) -> Column:
    """Return a :func:`pearson` aggregate that uses ``weight`` as a frequency weight.

    It is computed from raw moments, so centre the columns first to avoid precision loss.
    """

    def comoment_sql(a: str, b: str) -> str:
        mean_correction = f"sum({weight} * {a}) * sum({weight} * {b}) / sum({weight})"
        return f"(sum({weight} * {a} * {b}) - {mean_correction})"

    return _coefficient(
        x, y, comoment_sql(x, y), comoment_sql(x, x), comoment_sql(y, y)
    )


def correlation_matrix(
    df: DataFrame, metrics: Mapping[str, ColumnOrName], weight: str | None = None
) -> DataFrame:
    """Compute ``(metric_a, metric_b, r)`` for all pairs in one pass, excluding nulls pairwise."""
    pairs_sql = ", ".join(
        f"named_struct('a', '{a}', 'b', '{b}', 'x', `{a}`, 'y', `{b}`)"
        for a, b in combinations_with_replacement(metrics, 2)
    )
    metrics_df = df.select(
        *[double(value).alias(name) for name, value in metrics.items()],
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    placeholder_df = create_single_row_df(df.sparkSession, F.lit(True).alias("_blank"))
    r = weighted_pearson("x", "y", "_weight") if weight else pearson("x", "y")
    return (
        metrics_df.unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr("_weight", "_blank", f"inline(array({pairs_sql}))")
        .filter("x IS NOT NULL AND y IS NOT NULL OR _blank")
        .groupBy("a", "b")
        .agg(r.alias("r"))
        .selectExpr(
            "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell", "r"
        )
        .selectExpr(
            "cell[0] AS metric_a",
            "cell[1] AS metric_b",
            "if(cell[0] = cell[1], sign(r), r) AS r",
        )
    )
