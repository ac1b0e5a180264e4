"""Test incremental updates from appended or rewritten inputs, and small-batch data skipping."""

import pytest
from pyspark.sql import functions as F

from tallyline import TableStore, typed_lines
from tallyline.incremental import consolidation, corrections, exports
from tallyline.operators.corrections import aggregate_monthly_cells
from tallyline.plans.registry import PLANS
from tallyline.storage import lookup
from tallyline.storage import store as store_module
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.shop import (
    CSV_HEADER,
    append_table_file,
    correction,
    line,
    make_message,
    generate_dirty_tables,
)

MERGE = "merge_order_corrections"
RESTATE = "restate_sku_monthly_sales"
CONSOLIDATE_JOB = "consolidate_order_sources"


@pytest.fixture
def check_both_jobs(spark, tmp_path):
    """Return a function that checks both incremental correction jobs against a full rebuild."""

    def run_and_verify(data):
        merged_df, restated_df = (
            PLANS[name](spark, data, tmp_path / name) for name in (MERGE, RESTATE)
        )
        assert_matches_sql(merged_df, load_reference_sql(MERGE), data)
        assert_matches_sql(restated_df, load_reference_sql(RESTATE), data)
        cells = TableStore(spark, tmp_path / RESTATE).read(corrections.CELLS).collect()
        assert_same_rows(
            cells, aggregate_monthly_cells(typed_lines(merged_df)).collect()
        )
        return cells

    return run_and_verify


def test_corrections_apply_to_new_and_late_arriving_lines(shop_with, check_both_jobs):
    data = shop_with(
        [line()] * 2, order_corrections=[correction(1, "delete", order="late")]
    )
    check_both_jobs(data)
    append_table_file(
        data,
        "order_lines",
        [line("big", units=5, gmv=500), line("late"), line("o2", gmv=1)],
    )
    append_table_file(data, "order_corrections", [correction(2, "delete", order="big")])
    assert check_both_jobs(data) == [("a", "2024-01", 3, 3.0, 21)]


def test_rewritten_history_is_not_double_counted(shop_with, check_both_jobs):
    upserts = [correction(1, order="o2", gmv=7)]
    check_both_jobs(
        shop_with([line(), line("o2"), line("gone")], order_corrections=upserts)
    )
    cells = check_both_jobs(shop_with([line("o2"), line()], order_corrections=upserts))
    assert cells == [("a", "2024-01", 2, 2.0, 17)]


def test_consolidation_deduplicates_sources_and_applies_corrections(
    spark, shop_with, output
):
    # The last record of the export is intentionally malformed.
    csv_text = f'{CSV_HEADER}\ncsv,u,2024-01-05,a,w,1,20\n"broken'
    data = shop_with(
        [line(), line(), line("o2", day=None, gmv=1)],
        order_exports=[
            {"file_name": name, "csv_text": csv_text} for name in ("one", "copy")
        ],
        order_line_feed=[
            make_message(1, gmv=300),
            make_message(1, gmv=300),
            make_message(2, order="o3", gmv=4),
        ],
        order_corrections=[
            correction(1, day="2024-02-01", gmv=50),
            correction(2, "hold"),
        ],
    )
    assert sorted(PLANS[CONSOLIDATE_JOB](spark, data, output).collect()) == [
        ("2024-01", 5, 20.0, 20.0, 304.0, 3, 320.0, 0, 0.0, 2, 24.0),
        ("2024-02", 0, 0.0, 0.0, 0.0, 0, 0.0, 1, 50.0, 1, 50.0),
        ("undated", 1, 1.0, 0.0, 0.0, 0, 0.0, 0, 0.0, 1, 1.0),
    ]
    store = TableStore(spark, output)
    sources = dict(store.read("order_lines").select("order_id", "source").collect())
    assert sources == {
        "o1": "correction",
        "o2": "history",
        "csv": "export",
        "o3": "feed",
    }
    assert [
        store.read(name).count()
        for name in (exports.REJECTED, corrections.REJECTED_TABLE)
    ] == [1, 1]
    assert (
        sum(row.gmv for row in PLANS["warehouse_performance"](spark, output).collect())
        == 75
    )


class TestConsolidationLargeInputPath:
    def test_incremental_batches_with_failures_match_full_rebuild(
        self, splitting_spark, shop_with, output, stop_at_commit
    ):
        tables = generate_dirty_tables(seed=3)
        data = shop_with()

        def ingest_batch(batch_index):
            for name in consolidation.SOURCE_TABLES:
                append_table_file(data, name, tables[name][batch_index::3])
            return PLANS[CONSOLIDATE_JOB](splitting_spark, data, output)

        ingest_batch(0)
        with stop_at_commit(1):
            ingest_batch(1)
        with stop_at_commit(1, after=True):
            ingest_batch(2)
        result_df = PLANS[CONSOLIDATE_JOB](splitting_spark, data, output)
        assert_matches_sql(result_df, load_reference_sql(CONSOLIDATE_JOB), data)


def count_scanned_rows(df):
    """Run a shuffle-free query and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_key_filter_skips_row_groups_for_small_batch(spark, output, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_GROUP", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(200_000).select(
        F.md5(F.col("id").cast("string")).alias("key"), "id"
    )
    store = TableStore(session, output)
    with store.commit() as commit:
        commit.replace("large", df, ["key"])
    matched_df = store.read(
        "large", lookup.build_key_filter(df.filter("id < 15"), ["key"])
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(15))
    assert count_scanned_rows(matched_df.select("*")) < 20_000


def test_correction_rewrites_one_file_and_read_avoids_shuffle(
    spark, shop_with, output, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = shop_with([line(f"o{n}") for n in range(200)], order_corrections=[])
    files_before = set(PLANS[MERGE](session, data, output).inputFiles())
    append_table_file(data, "order_corrections", [correction(1, "delete", order="o7")])
    merged_df = PLANS[MERGE](session, data, output)

    assert merged_df.count() == 199 and len(files_before) >= 4
    assert len(files_before - set(merged_df.inputFiles())) == 1
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    unused = TableStore(session, output).unused_folders()
    assert not [
        path for path in merged_df.inputFiles() for folder in unused if folder in path
    ]


def test_appends_and_sum_upserts_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_WIDTH", 2)
    store = TableStore(spark, output)
    for batch_index in range(9):
        batch_df = spark.range(batch_index, batch_index + 1, 1, 1)
        with store.commit() as commit:
            commit.append("log", batch_df)
            commit.upsert_sums(
                "totals", batch_df.selectExpr("id % 2 AS key", "id"), ["key"]
            )
    assert sorted(row.id for row in store.read("log").collect()) == list(range(9))
    assert sorted(store.read("totals").collect()) == [(0, 20), (1, 16)]
    tables = store.manifest["tables"]
    assert len(tables["log"]["parts"]) == len(tables["totals"]["changes"]) == 2

    store.compact("totals")
    for _ in range(2):
        with store.commit() as commit:
            commit.upsert_sums(
                "totals", spark.range(1, 2).selectExpr("id AS key", "id"), ["key"]
            )
    assert sorted(store.read("totals").collect()) == [(0, 20), (1, 18)]
