"""Consolidate order lines from all sources into one table and reconcile it with them by month.

Each run reads only new input files and publishes all results in a single commit. If any input was
rewritten rather than appended to, all tables are rebuilt.
"""

from collections.abc import Mapping
from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.calendar import month_label
from tallyline.functions.numeric import double, money_sum
from tallyline.incremental import corrections, exports
from tallyline.incremental.arrivals import Arrivals, filter_new_rows
from tallyline.incremental.corrections import (
    CORRECTION_SOURCE,
    CorrectedLineTables,
    ChangeSet,
)
from tallyline.sources import csv_exports
from tallyline.sources.feed import FEED_TABLE
from tallyline.sources.order_lines import LINE_COLUMNS, ORDER_LINES, typed_lines
from tallyline.stats.joins import semi_join_filter
from tallyline.storage.scratch import materialize
from tallyline.storage.store import Commit, TableStore

SOURCE_TABLES = (ORDER_LINES, "order_exports", FEED_TABLE, "order_corrections")
POOLED_SOURCES = ("history", "export", "feed")
CONSOLIDATED_TABLES = CorrectedLineTables(ORDER_LINES, "consolidated_corrections")
EXPORT_TEXTS_TABLE = "consolidated_export_texts"
MESSAGES_TABLE = "consolidated_messages"
MOVEMENTS_TABLE = "source_movements"
RECONCILIATION_TABLE = "consolidate_order_sources"


def consolidate(store: TableStore, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Ingest new data from the four ``SOURCE_TABLES`` and return the reconciliation report."""
    checks = [
        partial(Arrivals.of, store, f"{name}_files", sources[name])
        for name in SOURCE_TABLES
    ]
    arrivals = run_concurrently(store.spark, *checks)
    full_refresh = any(source.rewritten for source in arrivals)
    history, export_texts, feed, correction_batch = (
        sources[name] if full_refresh else source.rows
        for name, source in zip(SOURCE_TABLES, arrivals)
    )
    with store.commit() as commit:
        if full_refresh:
            quarantine_tables = exports.REJECTED, corrections.REJECTED_TABLE
            commit.withdraw(
                *astuple(CONSOLIDATED_TABLES),
                EXPORT_TEXTS_TABLE,
                MESSAGES_TABLE,
                MOVEMENTS_TABLE,
                *quarantine_tables,
            )
        export_lines, feed_lines, *_ = run_concurrently(
            store.spark,
            lambda: _ingest_export_lines(commit, export_texts),
            lambda: _ingest_feed_lines(commit, feed),
            lambda: corrections.quarantine(commit, correction_batch),
            *[partial(source.record, commit) for source in arrivals],
        )
        new_lines = reduce(
            DataFrame.union,
            map(_tag_with_source, (history, export_lines, feed_lines), POOLED_SOURCES),
        )
        changes = CONSOLIDATED_TABLES.merge(
            commit, new_lines, correction_batch, anew=False
        )
        commit.upsert_sums(
            MOVEMENTS_TABLE,
            _compute_movements(new_lines, changes),
            ["month", "movement"],
        )
        current_totals = _aggregate_by_month(
            commit.staged.read(ORDER_LINES), F.lit("current")
        )
        totals = materialize(commit.staged.read(MOVEMENTS_TABLE).union(current_totals))
        _check_balance(totals)
        return commit.replace(RECONCILIATION_TABLE, _build_reconciliation(totals))


def _tag_with_source(lines: DataFrame, source: str) -> DataFrame:
    normalized = lines.withColumn("order_date", F.col("order_date").cast("string"))
    return normalized.select(*LINE_COLUMNS, F.lit(source).alias("source"))


def _ingest_export_lines(commit: Commit, texts: DataFrame) -> DataFrame:
    """Ingest new CSV exports and return their accepted lines.

    Exports are deduplicated by content hash, keeping the file name that sorts first.
    """
    digests = texts.groupBy(F.sha2("csv_text", 256).alias("digest"))
    digests = digests.agg(F.min("file_name").alias("file_name"))
    new_files = filter_new_rows(commit.staged, EXPORT_TEXTS_TABLE, digests, "digest")
    records = csv_exports.records_from_texts(
        texts.transform(semi_join_filter(new_files, ["file_name"]))
    )
    validated = materialize(csv_exports.validate_records(records))
    commit.append(EXPORT_TEXTS_TABLE, new_files, ["digest"])
    commit.append(exports.REJECTED, csv_exports.rejected_lines(validated))
    return csv_exports.accepted_lines(validated)


def _ingest_feed_lines(commit: Commit, feed: DataFrame) -> DataFrame:
    messages = feed.select("message_id", *LINE_COLUMNS).distinct()
    new_messages = filter_new_rows(
        commit.staged, MESSAGES_TABLE, messages, "message_id"
    )
    commit.append(MESSAGES_TABLE, new_messages.select("message_id"), ["message_id"])
    return new_messages


def _aggregate_by_month(lines: DataFrame, movement: Column, sign: int = 1) -> DataFrame:
    month = F.coalesce(month_label("order_date"), F.lit("undated"))
    return (
        typed_lines(lines)
        .groupBy(month.alias("month"), movement.alias("movement"))
        .agg(
            (F.count("*") * sign).alias("n_lines"),
            (money_sum() * sign).cast("decimal(38,2)").alias("gmv"),
        )
    )


def _compute_movements(new_lines: DataFrame, changes: ChangeSet) -> DataFrame:
    """Compute this run's monthly deltas. Superseded upserts are subtracted from ``added``."""
    is_upsert = F.col("source") == CORRECTION_SOURCE
    movements = (
        _aggregate_by_month(new_lines, F.col("source"))
        .union(
            _aggregate_by_month(
                changes.removed, F.when(is_upsert, "added").otherwise("removed"), -1
            )
        )
        .union(_aggregate_by_month(changes.added, F.lit("added")))
    )
    sums = [F.sum(name).alias(name) for name in ("n_lines", "gmv")]
    return movements.groupBy("month", "movement").agg(*sums)


def _check_balance(totals: DataFrame) -> None:
    mismatch_exprs = [
        f"sum(if(movement = 'current', -{name}, {name})) != 0"
        for name in ("n_lines", "gmv")
    ]
    months = totals.groupBy("month").agg(
        F.expr(" OR ".join(mismatch_exprs)).alias("differs")
    )
    if mismatch := months.filter("differs").first():
        raise RuntimeError(
            f"The lines written for {mismatch.month} do not match their sources."
        )


def _build_reconciliation(totals: DataFrame) -> DataFrame:
    def sum_movements(measure: str, *movements: str) -> Column:
        signed = F.when(F.col("movement") == "removed", -F.col(measure)).otherwise(
            F.col(measure)
        )
        return F.sum(F.when(F.col("movement").isin(*movements), signed).otherwise(0))

    columns = [sum_movements("n_lines", *POOLED_SOURCES).alias("pooled_lines")]
    for movement in (*POOLED_SOURCES, "removed", "added", "current"):
        if movement not in POOLED_SOURCES:
            columns.append(
                sum_movements("n_lines", movement).alias(f"{movement}_lines")
            )
        columns.append(double(sum_movements("gmv", movement)).alias(f"{movement}_gmv"))
    return totals.groupBy("month").agg(*columns)
