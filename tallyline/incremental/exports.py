"""Load CSV exports incrementally, ingesting each file only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.sources import csv_exports
from tallyline.sources.order_lines import ORDER_LINES
from tallyline.storage.scratch import materialize
from tallyline.storage.store import TableStore

REJECTED = "rejected_export_lines"
LOADED_FILES_TABLE = "loaded_export_files"


def load_texts(store: TableStore, exports: DataFrame) -> DataFrame:
    """Load new files from ``(file_name, csv_text)`` rows and return all accepted lines."""
    return _load_records(
        store, csv_exports.records_from_texts(exports, store.get(LOADED_FILES_TABLE))
    )


def load_files(store: TableStore, path: str) -> DataFrame:
    """Load a CSV file or the new files in a landing directory and return all accepted lines."""
    return _load_records(
        store,
        csv_exports.records_from_files(
            store.spark, path, store.get(LOADED_FILES_TABLE)
        ),
    )


def _load_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Validate and store the records, then return all accepted lines.

    A file is marked as loaded only once it yields a data row, so empty files are read again.
    """
    validated = materialize(csv_exports.validate_records(records))
    file_stats = validated.groupBy("file_name").agg(
        F.expr("count_if(reason IS NULL) AS n_accepted"),
        F.count("reason").alias("n_rejected"),
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append(ORDER_LINES, csv_exports.accepted_lines(validated)),
            lambda: commit.append(REJECTED, csv_exports.rejected_lines(validated)),
            lambda: commit.append(LOADED_FILES_TABLE, file_stats),
        )
    return store.read(ORDER_LINES)
