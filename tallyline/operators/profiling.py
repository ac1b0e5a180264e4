"""Data-quality profiles of the order lines. Nothing is cleaned or removed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyline.functions.numeric import unit_price
from tallyline.functions.reshape import padded
from tallyline.sources.order_lines import has_bad_date
from tallyline.stats.histogram import BINS, histogram
from tallyline.stats.quantiles import (
    QUARTILES,
    unpivot_metrics,
    summarize,
    summarize_cumulative_counts,
    compute_cumulative_counts,
)
from tallyline.stats.ranking import top_n
from tallyline.stats.sketches import (
    distinct_estimate,
    distinct_sketch,
    quantile_estimates,
    quantile_sketch,
    build_partial_sketches,
)

PREVIEW_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "sku_id",
    "quantity",
    "placed_gmv",
    "user_id",
    "warehouse_name",
)


def preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` lines in a deterministic order, regardless of storage layout."""
    return top_n(
        lines, [F.asc_nulls_last(name) for name in PREVIEW_SORT_COLUMNS], n, "row_no"
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Return one row with the number of duplicate rows, excluding first occurrences.

    Rows are compared on all columns with null-safe equality.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.selectExpr("coalesce(sum(_copies - 1), 0) AS duplicate_rows")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and exact null and distinct counts, plus table-level row counts.

    Each column is aggregated separately. With column pruning, columnar files are still read only
    once overall, and each shuffle carries the values of a single column.
    """
    profiles = [
        df.groupBy(F.col(name).alias("value"))
        .agg(F.count("*").alias("n"))
        .selectExpr(
            f"'{name}' AS column_name",
            f"'{data_type}' AS data_type",
            "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_nulls",
            "count(value) AS n_distinct",
            "coalesce(sum(n), 0) AS n_rows",
        )
        for name, data_type in df.dtypes
    ]
    n_duplicates = duplicate_row_count(df).scalar()
    return reduce(DataFrame.union, profiles).withColumn("duplicate_rows", n_duplicates)


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count and quartiles.

    Quartiles are computed for numeric columns only. The data is scanned once, and only mergeable
    sketches of bounded size are shuffled.
    """
    sketches, profiles = [], []
    for index, field in enumerate(df.schema):
        nulls_col = f"nulls_{index}"
        distinct_col = f"distinct_{index}"
        quantile_col = f"spread_{index}"
        sketches.append(F.count_if(F.isnull(field.name)).alias(nulls_col))
        sketches.append(distinct_sketch(field.name).alias(distinct_col))
        quartiles = F.lit(None).cast("array<double>")
        if isinstance(field.dataType, NumericType):
            sketches.append(quantile_sketch(field.name).alias(quantile_col))
            quartiles = quantile_estimates(quantile_col, QUARTILES.values())
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.coalesce(F.sum(nulls_col), F.lit(0)).alias("n_nulls"),
                distinct_estimate(distinct_col).alias("approx_distinct"),
                quartiles.alias("quartiles"),
            )
        )
    return (
        build_partial_sketches(df, *sketches)
        .agg(F.array(*profiles).alias("profiles"))
        .selectExpr("inline(profiles)")
        .withColumns(
            {name: F.get("quartiles", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("quartiles")
    )


def line_value_summary(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute exact summary statistics for three line-level and two order-level metrics.

    Orders are weighted by their line counts rather than joined back to the lines.
    """
    line_metrics = {
        "quantity": "quantity",
        "placed_gmv": "placed_gmv",
        "unit_price": unit_price(),
    }
    order_metrics = {"order_gmv": "total_gmv", "unique_skus": "unique_skus"}
    unpivoted = unpivot_metrics(
        lines, line_metrics, F.lit(1).alias("n_lines")
    ).unionByName(unpivot_metrics(orders, order_metrics, "n_lines"))
    cum_counts = compute_cumulative_counts(unpivoted, ["metric"], "n_lines")
    return summarize_cumulative_counts(
        padded(cum_counts, "metric", [*line_metrics, *order_metrics]), ["metric"]
    )


def date_summary(lines: DataFrame) -> DataFrame:
    """Return one row with the non-null count, mean, min, quartiles and max of ``order_date``."""
    day_stats = summarize(lines, {"order_date": F.unix_date("order_date")})
    stat_cols = ("mean", "min_value", *QUARTILES, "max_value")
    date_exprs = [
        f"date_from_unix_date(int(floor({name}))) AS {name}" for name in stat_cols
    ]
    return day_stats.selectExpr("n", *date_exprs)


def gmv_histogram(lines: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute the histogram of line-level GMV."""
    return histogram(lines, "placed_gmv", "n_lines", bins)


def bad_dates(raw_lines: DataFrame) -> DataFrame:
    """Return each date string that fails strict parsing, with its line and order counts."""
    return (
        raw_lines.filter(has_bad_date())
        .groupBy(F.col("order_date").cast("string").alias("bad_value"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


def date_verdict(invalid_dates: DataFrame) -> DataFrame:
    """Summarize :func:`bad_dates` as one pass/fail row with invalid value and line counts."""
    return invalid_dates.selectExpr(
        "if(count(*) = 0, 'pass', 'fail') AS verdict",
        "count(*) AS n_bad_values",
        "coalesce(sum(n_lines), 0) AS n_bad_lines",
    )
