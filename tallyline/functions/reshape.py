"""Helpers for reshaping to long format, so that one aggregation can compute several metrics."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, to_column

# A mapping of names to expressions, or a sequence of column names.
NamedColumns = Mapping[str, ColumnOrName] | Sequence[str]


def to_named_columns(columns: NamedColumns) -> dict[str, Column]:
    if isinstance(columns, Mapping):
        return {name: to_column(column) for name, column in columns.items()}
    return {name: F.col(name) for name in columns}


def stack_columns(columns: NamedColumns, label_col: str, value_col: str) -> Column:
    """Return a generator expression that unpivots columns into ``(label_col, value_col)`` rows."""
    structs = [
        F.struct(F.lit(name).alias(label_col), column.alias(value_col))
        for name, column in to_named_columns(columns).items()
    ]
    return F.inline(F.array(*structs))


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from literals or scalar subqueries."""
    return spark.range(0, 1, 1, 1).select(*columns)


def padded(df: DataFrame, key: str, groups: Iterable) -> DataFrame:
    """Add a null placeholder row per group so that aggregating by ``key`` includes every group."""
    padding = create_single_row_df(
        df.sparkSession, F.explode(F.lit(list(groups))).alias(key)
    )
    return df.unionByName(padding, allowMissingColumns=True)
