"""Build order lines from normalised order tables."""

from pyspark.sql import DataFrame

from tallyline.sources.order_lines import LINE_COLUMNS, typed_lines


def flatten_orders(
    lineitem: DataFrame, orders: DataFrame, supplier: DataFrame, nation: DataFrame
) -> DataFrame:
    """Return one line per item with a matching order, using the supplier's nation as warehouse.

    The amount is the extended price rounded to cents, before discount and tax. Orders and
    suppliers grow with the data, so no broadcast is forced: both sides of each join are plain
    shuffles, which lets adaptive query execution (AQE) broadcast a small side and split
    partitions skewed by an order or supplier key.
    """
    items = lineitem.selectExpr(
        "l_orderkey AS order_id",
        "l_partkey AS sku_id",
        "l_suppkey AS supplier_id",
        "l_quantity AS quantity",
        "l_extendedprice AS placed_gmv",
    )
    order_headers = orders.selectExpr(
        "o_orderkey AS order_id", "o_custkey AS user_id", "o_orderdate AS order_date"
    )
    warehouses = supplier.join(
        nation, supplier.s_nationkey == nation.n_nationkey
    ).selectExpr("s_suppkey AS supplier_id", "n_name AS warehouse_name")
    lines = items.join(order_headers, "order_id").join(
        warehouses, "supplier_id", "left"
    )
    return typed_lines(lines.select(*LINE_COLUMNS))
