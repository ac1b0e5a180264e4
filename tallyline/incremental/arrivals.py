"""Detect files added to an input table since a job last read it."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.storage.lookup import build_key_filter
from tallyline.storage.scratch import materialize
from tallyline.storage.store import Commit, TableStore

FILE_IDENTITY_COLUMNS = ["file_path", "file_size", "file_modification_time"]


@dataclass(frozen=True)
class Arrivals:
    """The ``rows`` from an input's new files, and the file listing to record after applying them.

    If previously processed files were deleted or modified, ``rewritten`` is true and ``rows`` holds
    the full input. The same applies on the first run and to inputs that are not file-based. An
    empty input is treated as having no new data.
    """

    name: str
    rows: DataFrame
    listing: DataFrame | None
    rewritten: bool = False

    @classmethod
    def of(cls, store: TableStore, name: str, df: DataFrame) -> "Arrivals":
        """Compare the input files of ``df`` with the listing stored in table ``name``."""
        stored_listing = store.get(name)
        paths = df.inputFiles()
        if stored_listing is not None and df.isEmpty():
            return cls(name, df, stored_listing)
        if not paths:
            return cls(name, df, None, rewritten=not df.isEmpty())
        files = store.spark.read.format("binaryFile").load(
            list(map(_to_escaped_path, paths))
        )
        listing = files.select(
            *[f"_metadata.{column}" for column in FILE_IDENTITY_COLUMNS]
        )
        if stored_listing is None:
            return cls(name, df, listing, rewritten=True)
        # Collects only one row per file, comparable to Spark's own file index for any table.
        current = set(listing.collect())
        previous = set(stored_listing.collect())
        if not previous <= current:
            return cls(name, df, listing, rewritten=True)
        is_new = F.col("_metadata.file_path").isin(
            [file.file_path for file in current - previous]
        )
        return cls(name, df.filter(is_new), listing)

    def record(self, commit: Commit) -> None:
        """Mark the files as processed in the same commit that applies their rows."""
        if self.listing is None:
            commit.withdraw(self.name)
        else:
            commit.replace(self.name, self.listing)


def _to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def filter_new_rows(store: TableStore, name: str, df: DataFrame, key: str) -> DataFrame:
    """Materialize and return the rows of ``df`` whose key is not in the stored table ``name``."""
    df = materialize(df)
    if name not in store:
        return df
    return materialize(
        df.join(store.read(name, build_key_filter(df, [key])), key, "left_anti")
    )
