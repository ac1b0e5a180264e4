"""Corrections to stored order lines.

A correction targets all lines with a given ``order_id`` and ``sku_id``: a delete removes them, and
an upsert replaces them with its own line. Only the latest correction per key applies, so the result
is independent of arrival order, batching and duplicate delivery.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.calendar import month_label
from tallyline.functions.numeric import money_sum, unit_sum
from tallyline.sources.order_lines import LINE_COLUMNS
from tallyline.stats.ranking import top_n_per_group

LINE_KEY = ["order_id", "sku_id"]
CELL_KEY = ["sku_id", "month"]
CHANGE_KINDS = ("upsert", "delete")


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("order_id"), "missing order_id")
        .when(F.isnull("sku_id"), "missing sku_id")
        .when(F.isnull("change_kind"), "missing change_kind")
        .when(~F.col("change_kind").isin(*CHANGE_KINDS), "unknown change_kind")
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return deduplicated invalid corrections with their rejection ``reason``."""
    return (
        corrections.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each key.

    Ordered by ``issued_at``, with ties within a second broken by the highest ``correction_id``.
    """
    latest_first = [F.desc("issued_at"), F.desc("correction_id")]
    valid = corrections.filter(_rejection_reason().isNull())
    return top_n_per_group(valid, LINE_KEY, latest_first, 1).select(
        *corrections.columns
    )


def filter_superseding_corrections(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep ``latest`` corrections whose key has no ``applied`` correction or an older one."""
    applied_versions = applied.selectExpr(
        *LINE_KEY, "struct(issued_at, correction_id) AS applied"
    )
    return (
        latest.join(applied_versions, LINE_KEY, "left")
        .filter("applied IS NULL OR struct(issued_at, correction_id) > applied")
        .select(*latest.columns)
    )


def get_upserted_lines(latest: DataFrame) -> DataFrame:
    """Return the order lines from upsert corrections, with their ``correction_id``."""
    return latest.filter("change_kind = 'upsert'").select(
        *LINE_COLUMNS, "correction_id"
    )


def aggregate_monthly_cells(lines: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate line count, units and GMV per SKU and month. Use ``sign=-1`` for removal deltas."""
    return (
        lines.filter("sku_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("sku_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            (F.count("*") * sign).alias("n_lines"),
            (unit_sum() * sign).alias("quantity"),
            (money_sum() * sign).cast("decimal(38,2)").alias("gmv"),
        )
        .withColumn("month", month_label("month"))
    )


def sum_monthly_cells(*tables: DataFrame | None) -> DataFrame:
    """Union and sum totals or deltas from :func:`aggregate_monthly_cells` per SKU and month."""
    return (
        reduce(DataFrame.unionByName, [table for table in tables if table is not None])
        .groupBy(*CELL_KEY)
        .agg(
            F.expr("sum(n_lines) n_lines"),
            unit_sum().alias("quantity"),
            F.expr("sum(gmv) gmv"),
        )
    )


def restatement_report(deltas: DataFrame, cells: DataFrame) -> DataFrame:
    """Report the cells that corrections inserted, deleted or updated, with old and new totals.

    ``cells`` holds the corrected totals, and ``deltas`` the net change from corrections to each.
    """
    changes = deltas.toDF(*CELL_KEY, "d_lines", "d_units", "d_gmv")
    old_totals_sql = "round(coalesce(quantity, 0) - d_units, 9) AS quantity, coalesce(gmv, 0) - d_gmv AS gmv"
    restated = changes.join(cells, CELL_KEY, "left").selectExpr(
        *CELL_KEY,
        f"if(coalesce(n_lines, 0) = d_lines, NULL, struct({old_totals_sql})) AS old",
        "if(n_lines IS NULL, NULL, struct(quantity, gmv)) AS new",
    )
    return restated.filter("old IS DISTINCT FROM new").selectExpr(
        *CELL_KEY,
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                ELSE 'updated' END AS restatement""",
        "old.quantity AS old_quantity",
        "double(old.gmv) AS old_gmv",
        "new.quantity AS new_quantity",
        "double(new.gmv) AS new_gmv",
    )
