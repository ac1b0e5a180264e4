"""Update the cohort table incrementally without rescanning the history.

Each customer's monthly spend is stored alongside the cohort cells. A batch subtracts the affected
customers' previous contributions from the cells and adds their updated ones. This also reassigns
all of a customer's activity when a late-arriving order line moves them to an earlier cohort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.functions.calendar import month_number
from tallyline.functions.numeric import double
from tallyline.incremental.arrivals import Arrivals, filter_new_rows
from tallyline.operators import cohorts
from tallyline.storage.lookup import build_key_filter
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore

CELLS_TABLE = "cohort_cells"
ACTIVITY_TABLE = "cohort_customer_months"
APPLIED_MESSAGES_TABLE = "cohort_messages"
FEED_FILES_TABLE = "cohort_feed_files"
ACTIVITY_KEY = ["user_id", "month_no"]


def bootstrap_from_history(store: TableStore, lines: DataFrame) -> None:
    """Build the cohort tables from historical order lines if they do not exist yet."""
    if CELLS_TABLE not in store:
        with store.commit() as commit:
            activity = commit.replace(
                ACTIVITY_TABLE, _compute_monthly_activity(lines), ACTIVITY_KEY
            )
            commit.replace(
                CELLS_TABLE, _sum_cell_deltas(_compute_cell_deltas(activity, 1))
            )


def apply_feed(store: TableStore, feed: DataFrame) -> None:
    """Apply unprocessed feed messages, with one commit per calendar month of ``sent_at``."""
    arrivals = Arrivals.of(store, FEED_FILES_TABLE, feed)
    pending = arrivals.rows.select(
        "message_id",
        "user_id",
        "order_date",
        "quantity",
        "placed_gmv",
        month_number("sent_at").alias("sent_in"),
    )
    pending = filter_new_rows(
        store, APPLIED_MESSAGES_TABLE, pending.distinct(), "message_id"
    )
    for month in sorted(pending.agg(F.collect_set("sent_in")).first()[0]):
        _apply_batch(store, pending.filter(F.col("sent_in") == month))
    with store.commit() as commit:
        arrivals.record(commit)


def read_cohorts(store: TableStore) -> DataFrame:
    """Read the current cohort table."""
    return store.read(CELLS_TABLE).withColumn("gmv", double("gmv"))


def _compute_monthly_activity(lines: DataFrame) -> DataFrame:
    return cohorts.aggregate_customer_months(lines).selectExpr(
        *ACTIVITY_KEY, "cast(gmv AS decimal(38,2))"
    )


def _compute_cell_deltas(activity: DataFrame, sign: int) -> DataFrame:
    return cohorts.with_cohort(activity).selectExpr(
        "cohort", "period", f"{sign}L AS active_customers", f"{sign} * gmv AS gmv"
    )


def _sum_cell_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("cohort", "period")
        .agg(
            F.sum("active_customers").alias("active_customers"),
            F.sum("gmv").alias("gmv"),
        )
        .filter("active_customers > 0")
        .withColumn("retention", cohorts.retention())
        .select("cohort", "period", "active_customers", "retention", "gmv")
    )


def _apply_batch(store: TableStore, messages: DataFrame) -> None:
    batch_activity = materialize(_compute_monthly_activity(messages))
    stored_activity = store.read(
        ACTIVITY_TABLE, only=build_key_filter(batch_activity, ["user_id"])
    )
    merged = materialize(
        stored_activity.withColumn("stored", F.lit(True))
        .unionByName(batch_activity.withColumn("stored", F.lit(False)))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.sum("gmv").alias("gmv"),
            F.expr("max(if(stored, gmv, NULL)) AS old_gmv"),
            F.expr("NOT every(stored) AS changed"),
        )
    )
    previous = merged.filter("old_gmv IS NOT NULL").selectExpr(
        *ACTIVITY_KEY, "old_gmv AS gmv"
    )
    cells = (
        store.read(CELLS_TABLE)
        .drop("retention")
        .unionByName(_compute_cell_deltas(previous, -1))
        .unionByName(_compute_cell_deltas(merged, 1))
    )
    changed = merged.filter("changed").select(*ACTIVITY_KEY, "gmv")
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.replace(CELLS_TABLE, _sum_cell_deltas(cells)),
            lambda: commit.upsert(ACTIVITY_TABLE, changed, ACTIVITY_KEY),
            lambda: commit.append(
                APPLIED_MESSAGES_TABLE, messages.select("message_id"), ["message_id"]
            ),
        )
