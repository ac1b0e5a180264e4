"""Sales cube by month, warehouse, customer segment and ABC class, with all subtotals.

Sums roll up from the finest grain, but distinct order and customer counts are not additive.
``cube`` would compute them by shuffling every line 48 times. Segment and class have low
cardinality, so their combinations and subtotals are encoded in one bitmask instead. The bitmasks
are repartitioned by id once, then rolled up over months and warehouses within each partition.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.calendar import month_label
from tallyline.functions.numeric import double, money_mean, money_sum, unit_sum
from tallyline.operators import customers, rfm, skus
from tallyline.stats.joins import lookup_join
from tallyline.storage.scratch import materialize

DIMENSIONS = ("month", "warehouse_name", "segment", "abc_class")
MISSING, EVERY = "(none)", "(all)"
SEGMENTS = [*rfm.SEGMENT_RULES, MISSING]
CLASSES = [*skus.ABC_CLASSES, MISSING]
# Dimensions with unbounded cardinality.
UNBOUNDED_DIMENSIONS = DIMENSIONS[:2]


def with_dimensions(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order, customer and ``DIMENSIONS``; null dimensions become ``MISSING``."""

    def build_segment_lookup() -> DataFrame:
        metrics = customers.customer_metrics(lines)
        # Frequency counts only lines with an order id, which is enough to detect hot keys.
        return rfm.segments(metrics).selectExpr(
            "user_id", "segment", "frequency AS n_lines"
        )

    def build_class_lookup() -> DataFrame:
        totals = lines.filter("sku_id IS NOT NULL").groupBy("sku_id")
        totals = materialize(
            totals.agg(F.count("*").alias("n_lines"), money_sum().alias("gmv"))
        )
        return materialize(
            skus.with_abc_class(totals).select("sku_id", "abc_class", "n_lines")
        )

    segment_lookup, class_lookup = run_concurrently(
        lines.sparkSession, build_segment_lookup, build_class_lookup
    )
    totals = (
        lookup_join(
            lines.withColumn("month", month_label("order_date")), class_lookup, "sku_id"
        )
        .groupBy("order_id", "user_id", *UNBOUNDED_DIMENSIONS, "abc_class")
        .agg(
            F.count("*").alias("n_lines"),
            unit_sum().alias("quantity"),
            money_sum().alias("gmv"),
        )
    )
    return lookup_join(totals, segment_lookup, "user_id").fillna(MISSING, DIMENSIONS)


def _expand_grouping_sets(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Emit each row once per subset of ``dimensions``, with the other dimensions set to null."""
    grouping_sets = [
        F.struct(
            *[
                F.when(F.lit(name in subset), F.col(name)).alias(name)
                for name in dimensions
            ]
        )
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return df.select(F.inline(F.array(*grouping_sets)), *df.drop(*dimensions).columns)


def _partial_distinct_counts(totals: DataFrame) -> DataFrame:
    """Compute partial ``n_orders`` and ``n_customers`` per cell. Rolled-up dimensions are null."""
    unpivot_ids_sql = (
        "stack(2, true, string(order_id), false, string(user_id)) AS (is_order, id)"
    )
    # Segment s and class c map to bit s * width + c. Both are 1-based; index 0 is the subtotal.
    width = len(CLASSES) + 1
    index_columns = {
        "s": F.array_position(F.lit(SEGMENTS), F.col("segment")).cast("int"),
        "c": F.array_position(F.lit(CLASSES), F.col("abc_class")).cast("int"),
    }
    bitmasks = (
        totals.withColumns(index_columns)
        .selectExpr("*", unpivot_ids_sql)
        .filter("id IS NOT NULL")
        .groupBy("is_order", "id", *UNBOUNDED_DIMENSIONS)
        .agg(
            F.expr(
                f"bit_or((1 + shiftleft(1L, s * {width})) * (1 + shiftleft(1L, c))) AS bits"
            )
        )
    )
    return (
        _expand_grouping_sets(
            bitmasks.repartition("is_order", "id"), UNBOUNDED_DIMENSIONS
        )
        .groupBy("is_order", "id", *UNBOUNDED_DIMENSIONS)
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(*UNBOUNDED_DIMENSIONS, "bits")
        .agg(
            F.expr("count_if(is_order) n_orders"),
            F.expr("count_if(NOT is_order) n_customers"),
        )
        .selectExpr(
            "*", f"explode(sequence(0, {(len(SEGMENTS) + 1) * width - 1})) AS place"
        )
        .filter("getbit(bits, place) = 1")
        .withColumn(
            "segment", F.get(F.lit(SEGMENTS), F.expr(f"int(place div {width}) - 1"))
        )
        .withColumn("abc_class", F.get(F.lit(CLASSES), F.col("place") % width - 1))
        .drop("bits", "place")
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Compute lines, units, GMV, exact distinct orders and customers, and AOV per cube cell."""
    totals = materialize(with_dimensions(lines))
    sums = (
        F.expr("sum(n_lines) n_lines"),
        unit_sum().alias("quantity"),
        F.expr("sum(gmv) gmv"),
    )
    counts = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_orders", "n_customers")
    ]
    grouping_label = F.concat_ws(
        ",", *[F.when(F.isnotnull(name), name) for name in DIMENSIONS]
    )
    return (
        _expand_grouping_sets(totals.groupBy(*DIMENSIONS).agg(*sums), DIMENSIONS)
        .unionByName(_partial_distinct_counts(totals), allowMissingColumns=True)
        .groupBy(*DIMENSIONS)
        .agg(*sums, *counts)
        .select(
            F.when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            "*",
        )
        .fillna(EVERY, DIMENSIONS)
        .withColumns({"gmv": double("gmv"), "aov": money_mean("gmv", "n_orders")})
    )
