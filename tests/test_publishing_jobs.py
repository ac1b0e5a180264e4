"""Dashboard pages and reports publish complete, consistent tables, even for degenerate input."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyline import TableStore
from tallyline.concurrency import run_concurrently
from tallyline.plans import catalog, dashboard, reports
from tallyline.plans.loading import strict_date_check
from tallyline.plans.registry import PLANS
from tallyline.sources.order_lines import read_raw_lines
from tests.comparing import assert_matches_sql, load_reference_sql
from tests.shop import (
    CSV_HEADER,
    LINE_FIELDS,
    append_table_file,
    line,
    generate_dirty_lines,
)

DEGENERATE_DATASETS = {
    "one line": [line()],
    "only nulls": [dict.fromkeys(LINE_FIELDS)] * 2,
    "only ids": [line(f"o{n}", f"u{n}", None, f"s{n}", None, None) for n in range(3)],
    "everything constant": [
        line(f"o{n}{day}", f"u{n}", day, units=3, gmv="0.10", warehouse=f"w{n}")
        for n in range(7)
        for day in ("2024-01-01", "2024-01-09")
    ],
    "only returns": [
        line(f"o{n % 4}", f"u{n % 5}", sku=f"s{n}", units=-n, gmv=-n * n)
        for n in range(9)
    ],
}
QUICK_PAGES = ["sales_trends_page", "time_based_page"]


def assert_tables_match_their_queries(spark, data_dir, output, table_names):
    catalog.publish_tables(spark, data_dir, output, table_names)
    store = TableStore(spark, output)
    checks = [
        partial(
            assert_matches_sql, store.read(name), load_reference_sql(name), data_dir
        )
        for name in table_names
        if name in PLANS and load_reference_sql(name)
    ]
    run_concurrently(spark, *checks)


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_published_tables_match_reference_sql(spark, shop_with, output, case):
    data_dir = shop_with(DEGENERATE_DATASETS[case])
    assert_tables_match_their_queries(spark, data_dir, output, list(catalog.TABLES))


def test_study_accepts_integer_ids(spark, shop_with, tmp_path, output):
    lines_df = read_raw_lines(
        spark, shop_with(generate_dirty_lines(random.Random(9), 300))
    )
    integer_ids = {
        name: F.crc32(name) % 9973 for name in ("order_id", "user_id", "sku_id")
    }
    lines_df.withColumns(integer_ids).write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    table_names = [
        name for name in reports.STUDY_TABLES if name != "data_overview_page"
    ]
    assert_tables_match_their_queries(spark, str(tmp_path), output, table_names)


def test_every_catalog_table_is_published_by_a_job():
    assert {
        *reports.STUDY_TABLES,
        *dashboard.page_table_names(*dashboard.PAGES),
    } == set(catalog.TABLES)


def test_interrupted_refresh_publishes_nothing_until_rerun(
    spark, shop_with, output, stop_at_commit
):
    def count_published_months():
        return TableStore(spark, output).read("time_based_page").count()

    data_dir = shop_with([line()])
    dashboard.dashboard_refresh(spark, data_dir, output, QUICK_PAGES)
    append_table_file(data_dir, "order_lines", [line(day="2024-02-01")])
    with stop_at_commit(1):
        dashboard.dashboard_refresh(spark, data_dir, output, QUICK_PAGES)
    assert count_published_months() == 1
    for _ in range(2):
        dashboard.dashboard_refresh(spark, data_dir, output, QUICK_PAGES)
        assert count_published_months() == 2


def test_partial_refresh_drops_stale_pages(spark, shop_with, output):
    data_dir = shop_with([line()])
    dashboard.dashboard_refresh(spark, data_dir, output, QUICK_PAGES)
    append_table_file(data_dir, "order_lines", [line(gmv=90)])
    dashboard.dashboard_refresh(spark, data_dir, output, ["time_based_page"])
    store = TableStore(spark, output)
    assert store.tables == ["dashboard_refresh", "time_based_page"]
    assert store.read("time_based_page").first().month_gmv == 100


def test_sku_page_applies_options_and_keeps_unfiltered_rules(spark, shop_with, output):
    baskets = ["ab", "a", "a", "c"]
    lines = [
        line(f"o{n}", sku=sku, gmv=ord(sku))
        for n, skus in enumerate(baskets)
        for sku in skus
    ]
    options = {
        "top_n": 2,
        "top_metric": "placed_gmv",
        "correlation_skus": 1,
        "min_confidence": 1,
    }
    dashboard.sku_performance_page(spark, shop_with(lines), output, **options)
    read = TableStore(spark, output).read
    assert [row.sku_id for row in sorted(read("selected_top_skus").collect())] == [
        "a",
        "c",
    ]
    assert read("top_sku_daily_correlation").count() == 1
    assert [row[:2] for row in read("filtered_association_rules").collect()] == [
        ("b", "a")
    ]
    assert read("market_basket_analysis").count() == 2


def test_refresh_excludes_lines_arriving_mid_run(spark, shop_with, output, monkeypatch):
    data_dir = shop_with([line()])

    def append_line_then_write(*args):
        append_table_file(data_dir, "order_lines", [line(day="2025-02-01")])
        return catalog.write_tables(*args)

    monkeypatch.setattr(dashboard, "write_tables", append_line_then_write)
    log_df = dashboard.dashboard_refresh(spark, data_dir, output, QUICK_PAGES)
    assert sorted(log_df.collect()) == [
        ("sales_trends_page", 4, 1),
        ("time_based_page", 1, 1),
    ]


def test_rejects_unknown_pages_and_metrics(spark, empty_shop):
    with pytest.raises(ValueError, match="Choose pages"):
        dashboard.dashboard_refresh(spark, empty_shop, pages=["front_page"])
    with pytest.raises(ValueError, match="top_metric"):
        catalog.Settings(top_metric="colour")


def test_schema_error_lists_missing_columns(spark, tmp_path):
    spark.range(1).toDF("order_id").write.parquet(str(tmp_path / "order_lines.parquet"))
    with pytest.raises(ValueError, match="lacks the columns: user_id, order_date"):
        dashboard.data_overview_page(spark, str(tmp_path))


def test_interrupted_batch_report_resumes(
    spark, tmp_path_factory, output, stop_at_commit
):
    landing_dir = tmp_path_factory.mktemp("landing")
    # The last CSV record is intentionally malformed.
    (landing_dir / "a.csv").write_text(
        f'{CSV_HEADER}\no,u,2024-05-01,s,w,1,2.50\no,u,,t,w,1,1\n"o'
    )
    with stop_at_commit(1, after=True):
        reports.sales_report_batch(spark, str(landing_dir), output, csv_files=True)
    summary_df = reports.sales_report_batch(
        spark, str(landing_dir), output, csv_files=True
    )
    assert summary_df.collect() == [
        (2, 0, 1, 1, 2, 3.5, 0.0, 0.0, "2024-05", "s", 100.0)
    ]
    store = TableStore(spark, output)
    assert set(reports.BATCH_TABLES) < set(store.tables)
    assert store.read("rejected_export_lines").count() == 1


@pytest.mark.parametrize(("day", "verdict"), [("", "pass"), ("2023-02-29", "fail")])
def test_publishes_typed_lines_only_if_date_check_passes(
    spark, shop_with, output, day, verdict
):
    violations_df = strict_date_check(
        spark, shop_with([line(), line(day=None), line(day=day)]), output
    )
    store = TableStore(spark, output)
    assert store.read("date_verdict").first().verdict == verdict
    assert violations_df.isEmpty() == ("order_lines" in store) == (verdict == "pass")
