"""The order-line table that every analysis reads.

A row is one line of an order. ``placed_gmv`` is the line's total, not a unit price, and returns
have negative quantities and amounts. There is no primary key: all columns are nullable and rows
may be duplicated. IDs may be strings or integers, and are never trimmed or otherwise cleaned.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyline.functions.calendar import parse_date
from tallyline.functions.numeric import double, finite_or_null
from tallyline.storage.store import TableStore

ORDER_LINES = "order_lines"
MONEY = "decimal(18,2)"
RAW_LINE_TYPES = {
    "order_id": "string",
    "user_id": "string",
    "order_date": "string",
    "sku_id": "string",
    "warehouse_name": "string",
    "quantity": "double",
    "placed_gmv": MONEY,
}
LINE_COLUMNS = tuple(RAW_LINE_TYPES)
RAW_LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RAW_LINE_TYPES.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table published in ``data_dir``, falling back to the Parquet table of that name."""
    store = TableStore(spark, data_dir)
    return (
        store.read(name)
        if name in store
        else spark.read.parquet(table_path(data_dir, name))
    )


def require_columns(df: DataFrame, columns: Iterable[str] = LINE_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, failing fast if any required columns are missing."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}.")
    return df


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order lines without casting columns or parsing dates."""
    return require_columns(read_table(spark, data_dir, ORDER_LINES)).select(
        *LINE_COLUMNS
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored order lines and cast them to their analysis types."""
    return typed_lines(read_raw_lines(spark, data_dir))


def has_bad_date() -> Column:
    """Return a predicate for raw dates that are non-empty but not valid ``yyyy-MM-dd`` dates."""
    date_str = F.col("order_date").cast("string")
    return (date_str != "") & parse_date(date_str).isNull()


def typed_lines(raw_df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Cast raw lines to their analysis types, preserving all rows and any extra columns.

    Non-finite quantities and invalid dates become null. With ``strict_dates``, an invalid date
    instead fails the query that reads it.
    """
    order_date = F.col("order_date").cast("date")
    if isinstance(require_columns(raw_df).schema["order_date"].dataType, StringType):
        order_date = parse_date("order_date")
        if strict_dates:
            error_message = F.concat(F.lit("Not a yyyy-MM-dd date: "), "order_date")
            order_date = F.when(has_bad_date(), F.raise_error(error_message)).otherwise(
                order_date
            )
    return raw_df.withColumns(
        {
            "order_date": order_date,
            "quantity": finite_or_null(double("quantity")),
            "placed_gmv": F.col("placed_gmv").try_cast(MONEY),
        }
    )
