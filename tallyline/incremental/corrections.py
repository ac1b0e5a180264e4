"""Apply correction batches to stored tables while new lines are appended to the history.

Each job keeps a ledger of the active correction for every key, including deletes. The ledger
prevents a late-arriving older correction from overwriting a newer one, and is used to correct lines
that arrive after their correction. If the history was rewritten rather than appended to, the job
rebuilds from it and replays the full ledger.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.concurrency import run_concurrently
from tallyline.incremental.arrivals import Arrivals
from tallyline.operators import corrections
from tallyline.operators.corrections import (
    CELL_KEY,
    LINE_KEY,
    aggregate_monthly_cells,
    sum_monthly_cells,
)
from tallyline.sources.order_lines import LINE_COLUMNS, ORDER_LINES, typed_lines
from tallyline.stats.key_sets import KeySet
from tallyline.storage.lookup import build_key_filter
from tallyline.storage.scratch import materialize
from tallyline.storage.store import Commit, TableStore

REJECTED_TABLE = "rejected_corrections"
CELLS = "sku_monthly_sales"
CELL_CHANGES_TABLE = "corrected_cell_changes"
CORRECTION_SOURCE = "correction"


class ChangeSet(NamedTuple):
    """The lines that corrections removed (stored or incoming) and added in one commit."""

    removed: DataFrame
    added: DataFrame


@dataclass(frozen=True)
class CorrectedLineTables:
    """Table names for the current order lines and their correction ledger."""

    lines: str
    ledger: str

    def merge(
        self, commit: Commit, new_lines: DataFrame, batch: DataFrame, anew: bool
    ) -> ChangeSet:
        """Merge raw ``new_lines`` and a correction batch, rebuilding the tables if ``anew`` is set.

        Only files containing a corrected key are rewritten, and reads of stored tables are limited
        to the incoming keys. The lines' ``source`` column is preserved if present.
        """
        if anew:
            if self.ledger in commit.store:
                batch = batch.unionByName(commit.store.read(self.ledger))
            commit.withdraw(self.lines, self.ledger)
        staged = commit.staged
        stored_lines = staged.get(self.lines)
        new_lines = new_lines.withColumn("correction_id", F.lit(None).cast("long"))
        latest = active = materialize(corrections.get_latest_corrections(batch))
        if self.ledger in staged:
            applied = staged.read(self.ledger, build_key_filter(latest, LINE_KEY))
            latest = materialize(
                corrections.filter_superseding_corrections(latest, applied)
            )
            prior_corrections = staged.read(
                self.ledger, build_key_filter(new_lines, LINE_KEY)
            )
            active = materialize(latest.unionByName(prior_corrections))
        corrected_keys = KeySet(active, LINE_KEY)
        added = corrections.get_upserted_lines(latest).withColumn(
            "source", F.lit(CORRECTION_SOURCE)
        )
        added = added.select(new_lines.columns)
        removed = corrected_keys.keep(new_lines)

        if stored_lines is not None:
            key_filter = build_key_filter(latest, LINE_KEY)
            commit.rewrite(self.lines, key_filter, KeySet(latest, LINE_KEY).drop)
            removed = removed.unionByName(key_filter(stored_lines))
        lines_to_append = added.unionByName(corrected_keys.drop(new_lines))
        run_concurrently(
            commit.store.spark,
            lambda: commit.append(self.lines, lines_to_append, LINE_KEY),
            lambda: commit.upsert(self.ledger, latest, LINE_KEY),
        )
        return ChangeSet(removed, added)


MERGED_TABLES = CorrectedLineTables(ORDER_LINES, "merged_corrections")
RESTATED_TABLES = CorrectedLineTables("restated_lines", "restated_corrections")


def quarantine(commit: Commit, batch: DataFrame) -> None:
    """Upsert invalid corrections and their rejection reasons, keyed by ``correction_id``."""
    commit.upsert(
        REJECTED_TABLE, corrections.get_invalid_corrections(batch), ["correction_id"]
    )


def _ingest_new_inputs(
    commit: Commit, tables: CorrectedLineTables, *inputs: DataFrame
) -> list[Arrivals]:
    """Return new history and correction data, marking the files as processed."""

    def ingest(input_name: str, df: DataFrame) -> Arrivals:
        arrivals = Arrivals.of(commit.store, f"{tables.lines}_{input_name}_files", df)
        arrivals.record(commit)
        return arrivals

    return list(map(ingest, ("history", "correction"), inputs))


def merge_into_lines(
    store: TableStore, raw_lines: DataFrame, batch: DataFrame
) -> DataFrame:
    """Merge new history and corrections into the stored order lines and return the result."""
    with store.commit() as commit:
        history, new_corrections = _ingest_new_inputs(
            commit, MERGED_TABLES, raw_lines, batch
        )
        new_lines = history.rows.select(*LINE_COLUMNS)
        run_concurrently(
            store.spark,
            lambda: MERGED_TABLES.merge(
                commit, new_lines, new_corrections.rows, history.rewritten
            ),
            lambda: quarantine(commit, new_corrections.rows),
        )
    return store.read(ORDER_LINES)


def restate_monthly_sales(
    store: TableStore, raw_lines: DataFrame, batch: DataFrame
) -> DataFrame:
    """Update the stored monthly SKU sales with new history and a correction batch.

    ``raw_lines`` must be the uncorrected history. Only new lines and lines replaced by the batch
    are aggregated. Returns every cell that now differs from the uncorrected history.
    """
    with store.commit() as commit:
        history, new_corrections = _ingest_new_inputs(
            commit, RESTATED_TABLES, raw_lines, batch
        )
        new_lines = history.rows.select(*LINE_COLUMNS)
        history_deltas = aggregate_monthly_cells(typed_lines(new_lines))
        if history.rewritten or CELLS not in store:
            commit.withdraw(CELL_CHANGES_TABLE)
            commit.replace(CELLS, history_deltas, CELL_KEY)
            history_deltas = None
        removed, added = RESTATED_TABLES.merge(
            commit, new_lines, new_corrections.rows, history.rewritten
        )
        correction_deltas = materialize(
            sum_monthly_cells(
                aggregate_monthly_cells(typed_lines(removed), -1),
                aggregate_monthly_cells(typed_lines(added)),
            )
        )
        deltas = (
            correction_deltas
            if history_deltas is None
            else materialize(sum_monthly_cells(correction_deltas, history_deltas))
        )
        stored_cells = commit.staged.read(CELLS, build_key_filter(deltas, CELL_KEY))
        cells = materialize(sum_monthly_cells(stored_cells, deltas))
        upserts = cells.filter("n_lines > 0")
        deletes = cells.filter("n_lines = 0")
        run_concurrently(
            store.spark,
            lambda: commit.upsert(CELLS, upserts, CELL_KEY, delete=deletes),
            lambda: commit.upsert_sums(CELL_CHANGES_TABLE, correction_deltas, CELL_KEY),
        )
    return corrections.restatement_report(
        store.read(CELL_CHANGES_TABLE), store.read(CELLS)
    )
