"""Top-n queries. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numeric import ColumnOrName, comparable


def top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. The ranking window runs after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows without replacement, using a seeded hash of their unique ``key``.

    Unlike a random number, the hash is independent of row order and task retries.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key))
    return top_n(hashed, ["_lot", key], n, "draw").drop("_lot")


def get_top_scores(
    df: DataFrame, score: str, keys: Sequence[str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the ``n`` rows with the highest non-null scores.

    Ties within floating-point tolerance are broken by ``keys``.
    """
    scored = df.filter(F.col(score).isNotNull()).withColumn("_score", comparable(score))
    return top_n(scored, [F.desc("_score"), *keys], n, rank_col).drop("_score")


def add_top_rank(df: DataFrame, score: str, keys: Sequence[str], n: int) -> DataFrame:
    """Add ``top_rank``: the row's rank in :func:`get_top_scores`, or null. Reads ``df`` twice."""
    top_ranks = get_top_scores(
        df.select(*keys, score), score, keys, n, "top_rank"
    ).drop(score)
    return df.join(F.broadcast(top_ranks), list(keys), "left").select(
        *df.columns, "top_rank"
    )
