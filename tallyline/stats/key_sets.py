"""Semi and anti joins of a large table against the keys of a smaller one.

With too many keys to broadcast, a plain join would shuffle and sort the whole table. Instead, a
Bloom filter of the keys is broadcast as a table of 64-bit words, and only the rows that pass it
go through the exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.stats import joins

# Gives a false positive rate of about 1%, which rises once the filter reaches MAX_WORDS.
KEYS_PER_WORD = 4
MAX_WORDS = 2**20


class KeySet:
    """The join keys of a stored or materialized batch. As in a join, null keys never match."""

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._rows = batch.select(*keys)
        self._n_rows = joins.size_weighted_count(self._rows)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if not self._filters(df):
            return self._join(df, self._rows, "semi").select(*df.columns)
        return self._join_passing(df, "semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join). May scan ``df`` twice."""
        if not self._filters(df):
            return self._join(df, self._rows, "anti").select(*df.columns)
        unmatched_df = self._tested(df).filter("NOT _passes").select(*df.columns)
        return unmatched_df.union(self._join_passing(df, "anti"))

    def _filters(self, df: DataFrame) -> bool:
        # Equal keys of different types may hash differently.
        same_types = df.select(*self._keys).dtypes == self._rows.dtypes
        return same_types and self._n_rows > joins.MAX_BROADCAST_ROWS

    def _word(self) -> Column:
        n_words = min(self._n_rows // KEYS_PER_WORD + 1, MAX_WORDS)
        return F.pmod(F.shiftright(F.xxhash64(*self._keys), 18), F.lit(n_words)).alias(
            "_word"
        )

    def _bits(self) -> Column:
        """Build a mask of three bit positions from the 18 hash bits unused by the word index."""
        positions = [
            F.shiftright(F.xxhash64(*self._keys), n).bitwiseAND(63) for n in (0, 6, 12)
        ]
        a, b, c = (
            F.call_function("shiftleft", F.expr("1L"), n.cast("int")) for n in positions
        )
        return a.bitwiseOR(b).bitwiseOR(c)

    def _tested(self, df: DataFrame) -> DataFrame:
        mask = self._bits()
        bloom_filter = self._rows.groupBy(self._word()).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined = df.join(
            F.broadcast(bloom_filter), self._word() == F.col("_word"), "left"
        )
        return joined.withColumn(
            "_passes", F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        )

    def _join_passing(self, df: DataFrame, how: str) -> DataFrame:
        # Using the word index as a join key stops Spark pushing this join below the Bloom filter.
        keys_df = self._rows.select("*", self._word())
        return self._join(self._tested(df).filter("_passes"), keys_df, how).select(
            *df.columns
        )

    def _join(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            joins.broadcast_if_small(keys_df, self._n_rows), keys_df.columns, how
        )
