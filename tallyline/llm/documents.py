"""Helpers for selecting document text and row keys, and joining results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.tasks import checkpoint_and_clean_shuffle, get_unused_column_name

ROW_KEY = ["owner", "version"]
MAX_ID = 2**63 - 1


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def owner() -> Column:
    """Return ``doc_id`` as a long, replacing nulls with ``MAX_ID`` so that they sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def _version() -> Column:
    return F.xxhash64(sanitize_text())


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``text`` and the ``(owner, version)`` key, which distinguishes texts sharing an id."""
    keys = owner().alias("owner"), _version().alias("version")
    return docs.select(sanitize_text().alias("text"), *keys, *extra_cols)


def with_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Add a column with the set of ``findings`` rows matching each document's key, or null if none.

    Returns the DataFrame and the new column's name. Each set's size depends only on its document.
    """
    details = F.struct(
        *[col_name for col_name in findings.columns if col_name not in ROW_KEY]
    )
    # Checkpoint so that both join inputs are plain tables, which lets AQE split skewed keys.
    aggregated = checkpoint_and_clean_shuffle(
        findings.groupBy(*ROW_KEY).agg(F.collect_set(details).alias("found"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), owner().alias("owner"), _version().alias("version")
    )
    col_name = get_unused_column_name(docs)
    joined = keyed_docs.join(aggregated.hint("merge"), ROW_KEY, "left")
    return joined.select("row.*", F.col("found").alias(col_name)), col_name
