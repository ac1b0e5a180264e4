"""Sales by warehouse region. Names are not normalized, so each spelling is a separate warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.numeric import double, money_sum
from tallyline.operators.skus import with_abc_class
from tallyline.storage.scratch import materialize


def performance(lines: DataFrame) -> DataFrame:
    """Return sales per warehouse, rated ``high`` above mean GMV, ``low`` below, null if equal."""
    totals = materialize(
        lines.filter("warehouse_name IS NOT NULL")
        .groupBy("warehouse_name")
        .agg(F.count("*").alias("n_lines"), money_sum().alias("gmv"))
    )
    overall = totals.selectExpr("struct(count(*) AS n, sum(gmv) AS gmv)").scalar()
    scaled_deviation = F.col("gmv") * overall["n"] - overall["gmv"]
    return totals.select(
        "warehouse_name",
        "n_lines",
        double("gmv").alias("gmv"),
        F.when(scaled_deviation > 0, "high")
        .when(scaled_deviation < 0, "low")
        .alias("performance"),
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Return each SKU's ABC class per warehouse, along with its overall class."""
    sales = materialize(
        lines.filter("sku_id IS NOT NULL")
        .groupBy("warehouse_name", "sku_id")
        .agg(money_sum().alias("gmv"))
    )
    overall, local = run_concurrently(
        lines.sparkSession,
        lambda: with_abc_class(sales.groupBy("sku_id").agg(F.sum("gmv").alias("gmv"))),
        lambda: with_abc_class(
            sales.filter("warehouse_name IS NOT NULL"), by=["warehouse_name"]
        ),
    )
    return local.join(
        overall.selectExpr("sku_id", "abc_class overall_class"), "sku_id"
    ).selectExpr(
        "warehouse_name",
        "sku_id",
        "double(gmv) AS gmv",
        "cumulative_share",
        "abc_class AS local_class",
        "overall_class",
    )
