"""Customer value tiers and each tier's spend by SKU."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numeric import double, money_sum, ratio
from tallyline.stats.joins import lookup_join
from tallyline.stats.quantiles import bin_edges, bin_number, compute_cumulative_counts
from tallyline.stats.ranking import top_n_per_group
from tallyline.storage.scratch import materialize

TIERS = ("Low Value", "Medium Value", "High Value")


def customer_tiers(customers: DataFrame) -> DataFrame:
    """Assign each customer a spend tertile; ties share a tier. Reads ``customers`` twice."""
    spend_distribution = compute_cumulative_counts(
        customers.selectExpr("monetary AS value")
    )
    edges = spend_distribution.agg(bin_edges(len(TIERS))).first()[0]
    tier = F.element_at(F.lit(list(TIERS)), bin_number("monetary", edges))
    return customers.select(
        "user_id", "n_lines", double("monetary").alias("monetary"), tier.alias("tier")
    )


def tier_sku_shares(lines: DataFrame, tiers: DataFrame, n: int = 5) -> DataFrame:
    """Return each SKU's share of tier GMV, setting ``top_rank`` for the top ``n`` per tier."""
    sales = lines.filter("sku_id IS NOT NULL").select("user_id", "sku_id", "placed_gmv")
    tier_sales = materialize(
        lookup_join(
            sales, tiers.select("user_id", "n_lines", "tier"), "user_id", "inner"
        )
        .groupBy("tier", "sku_id")
        .agg(money_sum().alias("gmv"))
    )
    # Both broadcasts are bounded by the number of tiers.
    totals = tier_sales.groupBy("tier").agg(F.sum("gmv").alias("tier_gmv"))
    tier_sales = tier_sales.join(F.broadcast(totals), "tier")
    share_order = [F.expr("if(tier_gmv > 0, gmv, -gmv)").desc(), "sku_id"]
    top_skus = top_n_per_group(
        tier_sales.filter("tier_gmv != 0"), ["tier"], share_order, n, "top_rank"
    )
    top_skus = F.broadcast(top_skus.select("tier", "sku_id", "top_rank"))
    return tier_sales.join(top_skus, ["tier", "sku_id"], "left").select(
        "tier",
        "sku_id",
        double("gmv").alias("gmv"),
        ratio("gmv", "tier_gmv").alias("share"),
        "top_rank",
    )


def tier_top_skus(shares: DataFrame) -> DataFrame:
    """Filter :func:`tier_sku_shares` to each tier's top-ranked SKUs."""
    return shares.filter("top_rank IS NOT NULL")
