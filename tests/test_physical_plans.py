"""Physical plan tests: no nested-loop joins, no Python UDFs, and column-pruned scans."""

import re

import pytest

from tallyline import TableStore
from tallyline.plans.registry import PLANS
from tallyline.sources.star_schema import flatten_orders

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_study_avoids_cartesian_joins_and_python_udfs(
    spark, messy_shop, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or write(df))
    )
    PLANS["sales_study_full"](spark, messy_shop)
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") > 80
    assert [node for node in UNSCALABLE_OPERATORS if node in plans] == []


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("top_customers", {"order_id", "user_id", "placed_gmv"}, 2),
        ("peak_sales_periods", {"order_date", "placed_gmv"}, 3),
        ("single_vs_multi_unit_orders", {"order_id", "quantity", "placed_gmv"}, 2),
        ("calendar_aov", {"order_id", "order_date", "placed_gmv"}, 3),
    ],
)
def test_scans_once_with_column_pruning(
    spark, messy_shop, capsys, name, columns, shuffles
):
    plan = get_physical_plan(PLANS[name](spark, messy_shop), capsys)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_rank_limit_is_applied_before_shuffle(spark, messy_shop, capsys):
    assert "row_number(), 10, Partial" in get_physical_plan(
        PLANS["top_skus"](spark, messy_shop), capsys
    )


class TestJoinsLeftToAdaptiveExecution:
    """These joins are not salted, so their plans must qualify for AQE skew join optimization."""

    @pytest.fixture
    def executed_plan(self, splitting_spark, capsys):
        for conf_key in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        ):
            splitting_spark.conf.set(f"spark.sql.adaptive.{conf_key}", "1kb")
        return lambda df: df.collect() and get_physical_plan(df, capsys)

    def test_hot_order_and_supplier_keys_use_skew_joins(
        self, splitting_spark, executed_plan
    ):
        large_df = splitting_spark.range(0, 20_000, 1, 8)
        small_df = splitting_spark.range(5)
        lines_df = flatten_orders(
            large_df.selectExpr(
                "sign(id)::long", "id", "sign(id)::long", "1D", "1D"
            ).toDF(
                "l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"
            ),
            small_df.selectExpr(
                "id o_orderkey", "id o_custkey", "DATE '2024-01-01' o_orderdate"
            ),
            small_df.selectExpr("id s_suppkey", "id % 2 s_nationkey"),
            small_df.selectExpr("id n_nationkey", "'North' n_name"),
        )
        assert executed_plan(lines_df).count("* SortMergeJoin(skew=true)") == 2

    def test_upserted_table_with_hot_key_uses_skew_join(
        self, splitting_spark, executed_plan
    ):
        store = TableStore(splitting_spark)
        with store.commit() as commit:
            commit.replace(
                "lines", splitting_spark.range(0, 20_000, 1, 8).selectExpr("9L k", "id")
            )
            commit.upsert(
                "lines", splitting_spark.range(3).selectExpr("id k", "id"), ["k"]
            )
        assert "SortMergeJoin(skew=true)" in executed_plan(store.read("lines"))
