"""Incremental results match a full rebuild regardless of batching, arrival order or failures."""

from pathlib import Path

import pytest

from tallyline import TableStore, typed_lines
from tallyline.incremental import cohorts, corrections
from tallyline.operators.corrections import aggregate_monthly_cells
from tallyline.plans.registry import PLANS
from tallyline.sources.feed import stream_feed
from tallyline.streaming.landing import ingest_order_lines
from tallyline.streaming.pair_counts import PAIR_COUNTS_TABLE
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.shop import (
    append_table_file,
    correction,
    line,
    make_message,
    generate_dirty_tables,
)

# Maps each job to the source table it reads incrementally.
JOBS = {
    "merge_order_corrections": "order_corrections",
    "restate_sku_monthly_sales": "order_corrections",
    "refresh_cohorts_incrementally": "order_line_feed",
    "stream_land_order_lines": "order_line_feed",
    "stream_daily_warehouse_sales": "order_line_feed",
    "stream_customer_metrics": "order_line_feed",
    "stream_sku_pair_counts": "order_line_feed",
    "stream_price_outliers": "order_line_feed",
}


class TestBatchesAndStops:
    @pytest.mark.parametrize(("name", "table"), JOBS.items())
    def test_processes_records_exactly_once(
        self, splitting_spark, shop_with, output, stop_at_commit, name, table
    ):
        tables = generate_dirty_tables(seed=2)
        data_dir = shop_with(tables["order_lines"])

        def run_job():
            return PLANS[name](splitting_spark, data_dir, output)

        append_table_file(data_dir, table, tables[table][0::3])
        run_job()
        append_table_file(data_dir, table, tables[table][1::3])
        with stop_at_commit(1, after=True):
            run_job()
        append_table_file(data_dir, table, tables[table][2::3] + tables[table][:40])
        with stop_at_commit(1):
            run_job()
        assert_matches_sql(run_job(), load_reference_sql(name), data_dir)


def test_out_of_order_correction_does_not_undo_delete(spark, shop_with, output):
    newer_delete = correction(1, "delete", "2025-10-02")
    data_dir = shop_with(
        [line(), line(), line(sku="b")], order_corrections=[newer_delete]
    )
    PLANS["merge_order_corrections"](spark, data_dir, output)

    invalid = [correction(3, "hold"), correction(3, "hold"), correction(4, sku=None)]
    late = [correction(2, "upsert", "2025-10-01"), *invalid]
    merged_df = PLANS["merge_order_corrections"](
        spark, shop_with(order_corrections=late), output
    )
    assert [row.sku_id for row in merged_df.collect()] == ["b"]
    rejected_df = TableStore(spark, output).read(corrections.REJECTED_TABLE)
    assert sorted(rejected_df.select("correction_id", "reason").collect()) == [
        (3, "unknown change_kind"),
        (4, "missing sku_id"),
    ]


def test_restatement_is_idempotent_and_matches_full_rebuild(spark, messy_shop, output):
    first_df, rerun_df = [
        PLANS["restate_sku_monthly_sales"](spark, messy_shop, output) for _ in range(2)
    ]
    assert_same_rows(rerun_df.collect(), first_df.collect())
    rebuilt_df = aggregate_monthly_cells(
        typed_lines(PLANS["merge_order_corrections"](spark, messy_shop))
    )
    assert_same_rows(
        TableStore(spark, output).read(corrections.CELLS).collect(),
        rebuilt_df.collect(),
    )


def test_late_line_reassigns_customer_and_removes_empty_cohort(
    spark, shop_with, output
):
    history = [line(day="2024-03-01"), line(day="2024-04-01")]
    data_dir = shop_with(
        history, order_line_feed=[make_message(1, day="2024-02-29")] * 2
    )
    PLANS["refresh_cohorts_incrementally"](spark, data_dir, output)
    cells_df = (
        TableStore(spark, output)
        .read(cohorts.CELLS_TABLE)
        .select("cohort", "period", "gmv")
    )
    assert sorted(cells_df.collect()) == [
        ("2024-02", period, 10) for period in range(3)
    ]


def test_batch_writes_only_changed_pairs(spark, shop_with, output):
    first_batch = [
        make_message(1, sku="b"),
        make_message(2, order="o2", sku="x"),
        make_message(3, order="o2", sku="y"),
    ]
    data_dir = shop_with(order_line_feed=first_batch)
    PLANS["stream_sku_pair_counts"](spark, data_dir, output)
    append_table_file(
        data_dir,
        "order_line_feed",
        [make_message(4, sku="a"), make_message(5, sku="b")],
    )
    counts_df = PLANS["stream_sku_pair_counts"](spark, data_dir, output)

    assert sorted(counts_df.collect()) == [("a", "b", 1), ("x", "y", 1)]
    last_change = TableStore(spark, output).manifest["tables"][PAIR_COUNTS_TABLE][
        "changes"
    ][-1]
    assert spark.read.parquet(f"{output}/{last_change}").count() == 1


def test_backlog_is_processed_in_bounded_batches(spark, shop_with, output):
    data_dir = shop_with(order_line_feed=[make_message(1)])
    append_table_file(data_dir, "order_line_feed", [make_message(1), make_message(2)])
    store = TableStore(spark, output)
    ingested_df = ingest_order_lines(
        stream_feed(spark, data_dir, bytes_per_batch=1), store
    )
    assert (ingested_df.count(), store.progress["order_lines"]) == (2, 1)


def test_uses_rocksdb_state_store_and_preserves_session_conf(spark, shop_with, output):
    session = spark.newSession()
    original_conf = session.conf.getAll
    PLANS["stream_land_order_lines"](
        session, shop_with(order_line_feed=[make_message(1)]), output
    )
    assert list(Path(output).glob("_streams/*/state/**/*.changelog"))
    assert session.conf.getAll == original_conf


def test_rejects_checkpoint_older_than_table(spark, shop_with, output):
    with TableStore(spark, output).commit(order_lines=5):
        pass
    with pytest.raises(Exception, match="older than its table"):
        PLANS["stream_land_order_lines"](
            spark, shop_with(order_line_feed=[make_message(1)]), output
        )


def test_feed_without_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "order_line_feed.parquet").mkdir()
    assert PLANS["stream_daily_warehouse_sales"](spark, str(tmp_path)).collect() == []
