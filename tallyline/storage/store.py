"""Versioned Parquet tables with atomic multi-table commits.

Data is only ever written to new directories. A commit ends by adding one small JSON manifest that
lists the paths of every table, and readers use the latest manifest. A job that fails partway
therefore exposes no partial writes, and its rerun starts from the last committed state::

    <folder>/_manifests/00000002.json
    <folder>/<table>/00000002-<id>/part-*.parquet

A store supports one writer at a time. Nothing is deleted, so readers of an older version are
unaffected; :meth:`TableStore.unused_folders` lists the directories eligible for cleanup.
"""

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.concurrency import run_concurrently
from tallyline.storage import files
from tallyline.storage.lookup import KeyFilter, write_clustered
from tallyline.storage.scratch import new_scratch_path

# Tiered compaction fan-in: this many append or upsert parts are merged into one at each level.
# Reads then open few directories, and a row is rewritten only a logarithmic number of times.
FOLD_WIDTH = 8
PART_NAME = re.compile(r"\d{8}-[0-9a-f]{12}")


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


def _get_part_dir(part: str) -> str:
    """Return a part's directory. A part is a directory, or a file in a partially rewritten one."""
    return "/".join(part.split("/")[:2])


class TableStore:
    """A snapshot of the tables in one directory, as of the latest commit when it was opened."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.manifest = {"version": 0, "progress": {}, "tables": {}, "models": {}}
        names = files.list_names(spark, f"{self.folder}/_manifests")
        if manifest_names := [name for name in names if name.endswith(".json")]:
            latest_json = files.read_text(
                spark, f"{self.folder}/_manifests/{manifest_names[-1]}"
            )
            self.manifest = json.loads(latest_json)

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self.manifest["tables"])

    @property
    def progress(self) -> Mapping:
        """Input progress recorded by commits, such as a stream's last batch ID."""
        return self.manifest["progress"]

    def read(self, name: str, only: KeyFilter = _identity_filter) -> DataFrame:
        """Read the table's current rows, merging upserts and deletes into the base data.

        ``only`` filters rows by key immediately after the scan, before any shuffle.
        """
        if name not in self:
            raise ValueError(f"No table {name!r} is published in {self.folder}.")
        table = self.manifest["tables"][name]
        schema = StructType.fromJson(table["schema"])
        if not table["changes"]:
            return only(self.scan(table["parts"], schema))
        changes = self.latest_changes(table, table["changes"], only)
        changes = changes.filter("NOT _deleted").select(*schema.names)
        if not table["parts"]:
            return changes
        changed_keys = only(self.scan(table["changes"], schema)).select(*table["keys"])
        base_rows = only(self.scan(table["parts"], schema))
        return changes.unionByName(
            base_rows.join(changed_keys, table["keys"], "left_anti")
        )

    def get(self, name: str, only: KeyFilter = _identity_filter) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self.read(name, only) if name in self else None

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(name) if name in self else self.spark.createDataFrame([], schema)
        )

    def model_path(self, name: str) -> str:
        """Return the path of a saved MLlib model."""
        return f"{self.folder}/{self.manifest['models'][name]}"

    def compact(self, name: str) -> None:
        """Rewrite a table fragmented by appends or upserts into a single directory."""
        with self.commit() as commit:
            commit.replace(
                name, self.read(name), self.manifest["tables"][name].get("keys", ())
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions and failed runs."""
        referenced = set(self.manifest["models"].values())
        for table in self.manifest["tables"].values():
            referenced.update(map(_get_part_dir, table["parts"]), table["changes"])
        return [
            f"{self.folder}/{name}/{part}"
            for name in [*self.tables, *self.manifest["models"]]
            for part in files.list_names(self.spark, f"{self.folder}/{name}")
            if PART_NAME.fullmatch(part) and f"{name}/{part}" not in referenced
        ]

    @contextmanager
    def commit(self, **progress) -> Iterator["Commit"]:
        """Stage writes and commit them atomically with ``progress`` if the block succeeds."""
        commit = Commit(self)
        yield commit
        commit.manifest["progress"].update(progress)
        path = f"{self.folder}/_manifests/{commit.manifest['version']:08d}.json"
        files.create_text(self.spark, path, json.dumps(commit.manifest))
        self.manifest = commit.manifest

    def scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given Parquet parts, whose paths are relative to the store's root."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/{part}" for part in parts]
        )

    def latest_changes(
        self, table: Mapping, parts: Sequence[str], only: KeyFilter = _identity_filter
    ) -> DataFrame:
        """Return each key's latest upsert or delete in ``parts``, or totals for a summed table."""
        schema = StructType.fromJson(table["schema"]).add("_deleted", "boolean")
        changes = only(self.scan(parts, schema.add("_version", "long")))
        if len(parts) == 1:
            return changes
        if table.get("summed"):
            keys = [*table["keys"], "_deleted"]
            sums = [
                F.sum(name).alias(name) for name in changes.columns if name not in keys
            ]
            return changes.groupBy(*keys).agg(*sums)
        newest_first = Window.partitionBy(*table["keys"]).orderBy(F.desc("_version"))
        ranked = changes.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter("_age = 1").drop("_age")


class Commit:
    """A set of writes published atomically. Different tables may be written concurrently."""

    def __init__(self, store: TableStore):
        self.store = store
        self.manifest = copy.deepcopy(store.manifest)
        self.manifest["version"] += 1

    @property
    def staged(self) -> TableStore:
        """A view of the store that includes this commit's staged writes."""
        view = copy.copy(self.store)
        view.manifest = self.manifest
        return view

    def withdraw(self, *names: str) -> None:
        """Drop tables from the manifest, retaining their files for readers of earlier versions."""
        for name in names:
            self.manifest["tables"].pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the written data for reuse."""
        self.withdraw(name)
        return self.append(name, rows, keys)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently. Return a scan of each, keyed by name."""

        def write(name: str) -> DataFrame:
            return self.replace(name, builders[name]())

        written = run_concurrently(
            self.store.spark, *[partial(write, name) for name in builders]
        )
        return dict(zip(builders, written))

    def append(self, name: str, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Append ``rows``, clustered by ``keys`` for lookups, and return a scan of the new data."""
        table = self._table(name, rows.schema, keys)
        self._fold(
            name,
            "parts",
            "n_appends",
            lambda parts: self.store.scan(parts, rows.schema),
        )
        table["parts"].append(self._write(name, rows))
        return self.store.scan(table["parts"][-1:], rows.schema)

    def rewrite(self, name: str, key_filter: KeyFilter, transform: KeyFilter) -> None:
        """Rewrite files with a key matching ``key_filter``, applying ``transform`` to their rows.

        Unlike an upsert, this is copy-on-write: readers scan the files without merging changes.
        """
        table = self.manifest["tables"][name]
        folder = self.store.folder
        schema = StructType.fromJson(table["schema"])
        file_col = F.substring_index("_metadata.file_path", "/", -3).alias("_file")
        matched_rows = key_filter(
            self.store.scan(table["parts"], schema).select("*", file_col)
        )
        stale_files = {
            row[0] for row in matched_rows.select("_file").distinct().collect()
        }
        if not stale_files:
            return
        affected_dirs = set(map(_get_part_dir, stale_files)).intersection(
            table["parts"]
        )
        expanded_parts = []
        for part in table["parts"]:
            if part in affected_dirs:
                names = files.glob_names(self.store.spark, f"{folder}/{part}/part-*")
                expanded_parts += [f"{part}/{file_name}" for file_name in names]
            else:
                expanded_parts.append(part)
        rewritten = self._write(
            name, transform(self.store.scan(sorted(stale_files), schema))
        )
        # Keep the latest appends at the end of the list, where compaction picks them up.
        table["parts"] = [
            rewritten,
            *(part for part in expanded_parts if part not in stale_files),
        ]

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows for the keys in ``rows`` and delete the keys in ``delete``.

        Keys must be non-null and unique, and a commit may upsert into a table only once. Only the
        delta is written, so the cost does not scale with the size of the table.
        """
        table = self._table(name, rows.schema, keys)
        self._fold(
            name, "changes", "n_upserts", partial(self.store.latest_changes, table)
        )
        changes = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = F.lit(self.manifest["version"]).cast("long")
        table["changes"].append(
            self._write(name, changes.withColumn("_version", version))
        )

    def upsert_sums(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Like :meth:`upsert`, but increment the non-key columns without reading stored values."""
        stored = self.staged.get(name)
        if stored is not None and not self.manifest["tables"][name].get("summed"):
            # The table was overwritten, e.g. by compaction. Include its rows in the first delta.
            sums = [
                F.sum(column).alias(column)
                for column in rows.columns
                if column not in keys
            ]
            rows = stored.union(rows).groupBy(*keys).agg(*sums)
            self.withdraw(name)
        self._table(name, rows.schema, keys)["summed"] = True
        self.upsert(name, rows, keys)

    def save_model(self, name: str, model) -> None:
        """Save an MLlib model as part of this commit."""
        part = self._new_part(name)
        model.save(f"{self.store.folder}/{part}")
        self.manifest["models"][name] = part

    def _fold(
        self, name: str, kind: str, counter_key: str, read_parts: Callable
    ) -> None:
        """Increment the write counter and compact the newest parts when a level is full.

        One level is merged per trailing zero of the previous write count in base ``FOLD_WIDTH``.
        """
        table = self.manifest["tables"][name]
        n_parts, count = 1, table.get(counter_key, 0)
        table[counter_key] = count + 1
        while count and count % FOLD_WIDTH == 0:
            n_parts = n_parts + FOLD_WIDTH - 1
            count = count // FOLD_WIDTH
        if n_parts > 1:
            table[kind][-n_parts:] = [
                self._write(name, read_parts(table[kind][-n_parts:]))
            ]

    def _table(self, name: str, schema: StructType, keys: Sequence[str]) -> dict:
        empty_table = {"schema": schema.jsonValue(), "parts": [], "changes": []}
        table = self.manifest["tables"].setdefault(name, empty_table)
        table["keys"] = list(keys or table.get("keys", ()))
        stored_schema = StructType.fromJson(table["schema"]).simpleString()
        if stored_schema != schema.simpleString():
            raise ValueError(
                f"Table {name!r} holds {stored_schema}, not {schema.simpleString()}."
            )
        return table

    def _new_part(self, name: str) -> str:
        return f"{name}/{self.manifest['version']:08d}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame) -> str:
        part = self._new_part(name)
        write_clustered(
            rows, self.manifest["tables"][name]["keys"], f"{self.store.folder}/{part}"
        )
        return part


def publish(name: str, rows: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite one table in its own commit and return a scan of the written data."""
    with TableStore(rows.sparkSession, output_dir).commit() as commit:
        return commit.replace(name, rows)
