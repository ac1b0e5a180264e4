"""Jobs that ingest and maintain the order lines.

They publish the lines as ``order_lines``, so their ``output_dir`` can be used as the ``data_dir``
of any analysis.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.incremental import consolidation, corrections, exports
from tallyline.operators import profiling
from tallyline.sources.order_lines import (
    ORDER_LINES,
    read_raw_lines,
    read_table,
    typed_lines,
)
from tallyline.sources.star_schema import flatten_orders
from tallyline.storage.store import TableStore, publish


def load_order_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: bool = False,
) -> DataFrame:
    """Load the shop's CSV exports as typed order lines.

    Export schemas vary and some rows are malformed, so each file is parsed using its own header and
    invalid rows are quarantined with a reason. By default, each row of ``order_exports`` holds one
    file; with ``csv_files``, ``data_dir`` is a CSV file or a directory of CSV files. Files already
    loaded into ``output_dir`` are skipped.
    """
    return load_exports_into(TableStore(spark, output_dir), data_dir, csv_files)


def load_exports_into(store: TableStore, data_dir: str, csv_files: bool) -> DataFrame:
    """Load CSV exports into ``store``, for jobs that also publish other tables to it."""
    if csv_files:
        return exports.load_files(store, str(data_dir))
    return exports.load_texts(store, read_table(store.spark, data_dir, "order_exports"))


def strict_date_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return date strings that are not valid ``yyyy-MM-dd`` dates. An empty result is a pass.

    Other jobs silently treat invalid dates as null, which drops those lines from cohorts and
    trends; run this check to catch that. The invalid values and check status are always published,
    but the typed lines only if the check passes. On failure, readers still see the lines from the
    last passing run.
    """
    raw_lines = read_raw_lines(spark, data_dir)
    with TableStore(spark, output_dir).commit() as commit:
        invalid_dates = commit.replace("bad_dates", profiling.bad_dates(raw_lines))
        commit.replace("date_verdict", profiling.date_verdict(invalid_dates))
        if invalid_dates.isEmpty():
            commit.replace(ORDER_LINES, typed_lines(raw_lines, strict_dates=True))
    return invalid_dates


def order_lines_from_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build order lines from ``lineitem``, ``orders``, ``supplier`` and ``nation``.

    This lets every analysis run on data from a normalised data warehouse. IDs remain integers, and
    the supplier's nation is used as ``warehouse_name``.
    """
    table_names = ("lineitem", "orders", "supplier", "nation")
    lines = flatten_orders(*[read_table(spark, data_dir, name) for name in table_names])
    return publish(ORDER_LINES, lines, output_dir)


def merge_order_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into a stored copy of the order lines and return the current lines.

    The latest valid correction for an order and SKU deletes or replaces all lines with that key,
    regardless of arrival order. Invalid corrections are quarantined. The first run creates the
    copy; later runs ingest new lines and corrections and rewrite only the affected files.
    """
    return corrections.merge_into_lines(
        TableStore(spark, output_dir),
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "order_corrections"),
    )


def restate_sku_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to the stored monthly sales per SKU and return the changed rows.

    Downstream consumers need to know which reported figures are outdated, so each inserted, updated
    or deleted row includes its old and new totals. Lines added to the history since the last run
    are also ingested.
    """
    return corrections.restate_monthly_sales(
        TableStore(spark, output_dir),
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "order_corrections"),
    )


def consolidate_order_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the history, CSV exports, feed and corrections into one order lines table.

    Each line records its source. Files with identical content and redelivered messages are
    deduplicated. Corrections apply to lines from any source, including late-arriving ones. Returns
    a monthly source-to-target reconciliation, which is validated before publishing.
    """
    sources = {
        name: read_table(spark, data_dir, name) for name in consolidation.SOURCE_TABLES
    }
    return consolidation.consolidate(TableStore(spark, output_dir), sources)
