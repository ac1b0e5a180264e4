"""Scalability tests: task size stays bounded and shuffles stay minimal as the input grows."""

import re

import pytest

from tallyline import session as session_module
from tallyline.operators import sku_correlation
from tallyline.plans.registry import PLANS
from tallyline.stats import joins
from tallyline.stats.key_sets import KeySet
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.shop import append_table_file, correction, line

ROWS = "numOutputRows"
SHUFFLED = "shuffleRecordsWritten"
LINES = [line(f"o{n // 4}", f"u{n // 100}", sku=f"s{n % 20}") for n in range(2000)]
CORRECTIONS = [
    correction(n, order=f"o{5 * n}", sku=f"s{n % 6}", gmv=n) for n in range(20)
]


@pytest.fixture
def watch_steps(spark, monkeypatch):
    """Register a callback that runs on each DataFrame before it is checkpointed or written."""

    def register(callback):
        df_class = type(spark.range(0))
        checkpoint = df_class.checkpoint
        write = df_class.write.fget
        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: callback(df) or checkpoint(df)
        )
        monkeypatch.setattr(
            df_class, "write", property(lambda df: callback(df) or write(df))
        )

    return register


@pytest.fixture
def shuffle_widths(spark, shop_with, watch_steps, monkeypatch, capsys):
    """Run a job on input sized for 12 tasks and return its distinct shuffle partition counts."""
    monkeypatch.setattr(session_module, "LINES_PER_TASK", 10)
    data_dir = shop_with(
        [line(f"o{n // 2}", f"u{n % 19}", sku=f"s{n % 7}") for n in range(120)]
    )

    def run_job(name, **options):
        original_conf = spark.conf.getAll
        watch_steps(lambda df: df.explain())
        result_df = PLANS[name](spark, data_dir, **options)
        assert spark.conf.getAll == original_conf
        if not options:
            assert_matches_sql(result_df, load_reference_sql(name), data_dir)
        plans = capsys.readouterr().out
        return set(
            re.findall(
                r"Exchange hashpartitioning.*, (\d+)\), ENSURE_REQUIREMENTS", plans
            )
        )

    return run_job


def get_plan_metric_values(node, metric, type_filter=""):
    """Collect a metric from executed plan nodes whose class name contains ``type_filter``."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_plan_metric_values(node.executedPlan(), metric, type_filter)
    if node_type.endswith("QueryStageExec"):
        return get_plan_metric_values(node.plan(), metric, type_filter)
    metrics = node.metrics()
    children = node.children()
    values = (
        [metrics.apply(metric).value()]
        if type_filter in node_type and metrics.contains(metric)
        else []
    )
    for index in range(children.size()):
        values += get_plan_metric_values(children.apply(index), metric, type_filter)
    return values


@pytest.fixture
def measure(spark, watch_steps, monkeypatch):
    """Run a job with broadcast joins disabled and return a metric's per-operator values."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)

    def run_job(metric, name, data_dir, *args):
        values = []

        def record_metric(df):
            (copy_df := df.select("*")).collect()
            values.extend(
                get_plan_metric_values(
                    copy_df._jdf.queryExecution().executedPlan(), metric
                )
            )

        watch_steps(record_metric)
        assert_matches_sql(
            PLANS[name](session, data_dir, *args), load_reference_sql(name), data_dir
        )
        return values

    return run_job


def test_dashboard_shuffle_partitions_scale_with_input(shuffle_widths):
    assert shuffle_widths("dashboard_refresh", pages=["time_based_page"]) == {"12"}
    assert shuffle_widths("time_based_page") == {"12"}


def test_scan_partitions_scale_with_row_count_unless_configured(
    spark, output, monkeypatch
):
    session = spark.newSession()
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(session_module, "LINES_PER_TASK", 1000)
    session.range(0, 1000 * n_tasks, 1, 1).write.parquet(output)
    for min_partitions in (None, 2):
        if min_partitions:
            session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
        with session_module.sized_tasks(lines_df := session.read.parquet(output)):
            # Leftover bytes can add one extra partition.
            assert lines_df.rdd.getNumPartitions() - (min_partitions or n_tasks) in (
                0,
                1,
            )


def test_study_shuffle_partitions_scale_with_input(shuffle_widths):
    assert shuffle_widths("sales_study_full") == {"12"}


def test_cube_does_not_expand_orders_per_grouping_set(measure, shop_with):
    assert max(measure(ROWS, "sales_drilldown_cube", shop_with(LINES))) < 1.5 * len(
        LINES
    )


@pytest.mark.parametrize("width", [5, 62])
def test_disjoint_pair_extremes_avoid_shuffling_all_pairs(
    spark, watch_steps, monkeypatch, width
):
    monkeypatch.setattr(sku_correlation, "PLACES_PER_WORD", width)
    n, shuffle_counts = 250, []
    cooccurring = {
        (a, b) for b in range(n) for a in range(b) if a + b < n or (a * b) % 7
    }
    skus_df = spark.range(n).selectExpr("id AS sku_id", "id / 1000 AS u")

    def record_shuffles(df):
        (copy_df := df.select("*")).collect()
        shuffle_counts.extend(
            get_plan_metric_values(
                copy_df._jdf.queryExecution().executedPlan(), SHUFFLED
            )
        )

    watch_steps(record_shuffles)
    pairs_df = spark.createDataFrame(sorted(cooccurring), "sku_a long, sku_b long")
    record_shuffles(
        actual_df := sku_correlation._disjoint_pair_extremes(skus_df, pairs_df)
    )
    expected = []
    for a in range(n):
        disjoint_skus = [
            b for b in range(n) if b != a and (min(a, b), max(a, b)) not in cooccurring
        ]
        expected += [
            (a, b, -a * b / 1e6) for b in disjoint_skus[:1] + disjoint_skus[-1:]
        ]
    assert_same_rows(actual_df.collect(), expected)
    assert sum(shuffle_counts) < len(cooccurring)


@pytest.mark.parametrize("kind", ["long", "int"])
def test_key_set_matches_semi_and_anti_joins(spark, monkeypatch, kind):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    df = spark.range(6000).selectExpr("id % 2 AS other", "nullif(id % 3000, 9) AS key")
    key_set = KeySet(
        spark.range(900).selectExpr(f"nullif(id % 600 * 3, 9)::{kind} AS key"), ["key"]
    )
    rows = df.collect()
    expected_keys = set(range(0, 1800, 3))
    assert_same_rows(
        key_set.keep(df).collect(), [row for row in rows if row.key in expected_keys]
    )
    assert_same_rows(
        key_set.drop(df).collect(),
        [row for row in rows if row.key not in expected_keys],
    )


def count_large_shuffles(row_counts):
    return sum(n_rows >= len(LINES) / 10 for n_rows in row_counts)


def test_consolidation_shuffles_all_lines_only_on_write(measure, shop_with):
    data_dir = shop_with(
        LINES, order_corrections=CORRECTIONS, order_exports=[], order_line_feed=[]
    )
    assert (
        count_large_shuffles(measure(SHUFFLED, "consolidate_order_sources", data_dir))
        == 1
    )


def test_restatement_joins_avoid_full_table_shuffles(measure, shop_with):
    lines = [line(f"o{n // 4}", sku=f"s{n}") for n in range(2000)]
    data_dir = shop_with(lines, order_corrections=CORRECTIONS)
    # One shuffle each to aggregate the monthly cells, write the cells and write the lines.
    assert (
        count_large_shuffles(measure(SHUFFLED, "restate_sku_monthly_sales", data_dir))
        == 3
    )


def test_matrix_row_stats_avoids_sorting_all_cells(spark):
    session, n = spark.newSession(), 700
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    moments_df = session.range(n).selectExpr(
        "string(id) sku_id", "9 n_orders", ".1D mean", "1D std"
    )
    cell_exprs = (
        f"string(id div {n}) AS sku_a",
        f"string(id % {n}) AS sku_b",
        "id / 1e6 AS r",
    )
    pairs_df = session.range(n * n).selectExpr(*cell_exprs).filter("sku_a < sku_b")
    stats_df = sku_correlation.matrix_row_stats(pairs_df, moments_df)
    first_row = min(stats_df.collect())
    assert (first_row.n_unshared, first_row.min_sku, first_row.max_sku) == (
        0,
        "1",
        str(n - 1),
    )
    plan = stats_df._jdf.queryExecution().executedPlan()
    assert max(get_plan_metric_values(plan, "peakMemory", "SortExec")) < 20 * n * n


def test_basket_shuffle_partitions_scale_with_input(shuffle_widths):
    assert shuffle_widths("order_totals_and_baskets") == {"12"}


def test_merge_shuffles_all_lines_only_on_write(measure, shop_with, output):
    data_dir = shop_with(LINES)
    for batch in (CORRECTIONS[:10], CORRECTIONS[10:]):
        append_table_file(data_dir, "order_corrections", batch)
        assert (
            count_large_shuffles(
                measure(SHUFFLED, "merge_order_corrections", data_dir, output)
            )
            == 1
        )


def test_correlation_shuffles_lines_once(measure, shop_with):
    *others, largest = sorted(
        measure(SHUFFLED, "sku_order_correlation", shop_with(LINES))
    )
    assert largest == len(LINES) and max(others) < len(LINES)


def test_skewed_order_is_preaggregated_before_shuffle(measure, shop_with, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    data_dir = shop_with(
        [*LINES[:40], *[line("crowded", sku=f"s{n % 4}") for n in range(2000)]]
    )
    assert max(measure(SHUFFLED, "sku_order_correlation", data_dir)) < 100


def test_recommendation_shuffle_partitions_scale_with_input(shuffle_widths):
    assert shuffle_widths("personal_sku_recommendations", holdout_days=0) == {"12"}
