"""A directory of Parquet tables and published files with atomic commits.

Spark's overwrite mode deletes the old table before it writes the new one, so a failed job leaves nothing to
read. Here every write goes to a new folder, and a small versioned catalog file then records which folders make up
each table. One catalog file covers all the tables in a transaction, along with metadata (``notes``) such as the last
applied micro-batch ID. Nothing is ever deleted. Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainwatch.operators.joins import materialize_distinct_keys
from mainwatch.session import (
    materialize,
    run_concurrently,
    new_scratch_path,
    small_tasks,
)
from mainwatch.sources.filesystem import StoragePath

REPORTS_DIR = "reports"
FOLDERS_PER_TIER = 16
FILES_PER_PARTITION = 16

_CATALOG_DIR = "_catalog"
_PARTITION_COLUMN = "partition"
_UNPARTITIONED_KEY = ""

_commit_lock = threading.Lock()


class CommitConflictError(RuntimeError):
    """Raised on commit when a concurrent transaction has already changed the same table or note."""


class Snapshot:
    """A point-in-time view of a warehouse's tables, files and notes."""

    def __init__(self, spark: SparkSession, root: StoragePath) -> None:
        self.spark = spark
        self.root = root
        latest_version = _find_latest_version(root)
        catalog = (
            json.loads(_get_catalog_path(root, latest_version).read())
            if latest_version
            else {}
        )
        self.notes: dict = catalog.get("notes", {})
        self._number: int = catalog.get("number", 0)
        self._entries: dict[str, dict] = catalog.get("entries", {})

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def names(self, changed_since: Snapshot | None = None) -> list[str]:
        """List the tables and file sets, optionally only those that changed since an earlier snapshot."""
        previous_entries = changed_since._entries if changed_since else {}
        return sorted(
            name
            for name, entry in self._entries.items()
            if entry != previous_entries.get(name)
        )

    def folders(self, name: str, partitions: Iterable | None = None) -> list[str]:
        """Return the folder paths of a table, selected partitions of it, or a published file set."""
        if name not in self:
            raise LookupError(f"The warehouse {self.root} holds no {name}")
        partition_folders = self._entries[name]["folders"]
        selected = partition_folders if partitions is None else map(str, partitions)
        return [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in partition_folders.get(partition, [])
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        folders = self.folders(name, partitions)
        schema = StructType.fromJson(self._entries[name]["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def version(self, name: str) -> str:
        """Return a version string that changes whenever the table does."""
        return " ".join(self.folders(name))

    def built_from(self, name: str) -> str | None:
        """Return the input fingerprint recorded by the table's last writer, if any."""
        return self._entries.get(name, {}).get("built_from")


class Transaction(Snapshot):
    """A set of changes that commit atomically. Reads see the transaction's own writes.

    ``partition_by`` is a non-null expression; each distinct value is written to its own folder.
    """

    def __init__(
        self, spark: SparkSession, root: StoragePath, built_from: str | None
    ) -> None:
        super().__init__(spark, root)
        self._notes_at_start, self._entries_at_start = dict(self.notes), dict(
            self._entries
        )
        self._built_from = built_from
        self._deferred: list[Callable[[], object]] = []
        self._after_commit: list[Callable[[], object]] = []

    def replace(
        self, name: str, rows: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, without a shuffle, and return the stored copy."""
        self._record(
            name, self._write(name, rows, partition_by, rebalance=False), rows.schema
        )
        return self.read(name)

    def replace_at_commit(self, name: str, rows: DataFrame) -> None:
        """Defer an overwrite until commit, for a table the job does not read back. Deferred writes run concurrently."""
        self._deferred.append(partial(self.replace, name, rows))

    def report(self, **reports: DataFrame) -> None:
        """Store small, human-readable job summary tables as ``reports/<name>``."""
        for name, rows in reports.items():
            self.replace_at_commit(f"{REPORTS_DIR}/{name}", rows)

    def append(
        self, name: str, rows: DataFrame, partition_by: Column | None = None
    ) -> None:
        """Append ``rows`` to the table, creating it if it does not exist.

        Uses tiered compaction: every ``FOLDERS_PER_TIER`` folders in a partition's tier are merged into one folder in
        the next tier, so folder count and write amplification grow only logarithmically with the number of appends.
        """
        folders = self._stored_folders(name)
        append_counts = dict(self._entries.get(name, {}).get("appends", {}))
        for partition, new_folders in self._write(name, rows, partition_by).items():
            partition_folders = folders.get(partition, []) + new_folders
            count = append_counts[partition] = append_counts.get(partition, 0) + 1
            while count % FOLDERS_PER_TIER == 0:
                tier_paths = [
                    f"{self.root}/{folder}"
                    for folder in partition_folders[-FOLDERS_PER_TIER:]
                ]
                compacted_df = (
                    self.spark.read.schema(rows.schema)
                    .parquet(*tier_paths)
                    .hint("rebalance")
                )
                partition_folders[-FOLDERS_PER_TIER:] = self._write(
                    name, compacted_df, None
                )[_UNPARTITIONED_KEY]
                count //= FOLDERS_PER_TIER
            folders[partition] = partition_folders
        self._record(name, folders, rows.schema)
        self._entries[name]["appends"] = append_counts

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Column
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return their stored contents."""
        new_folders = self._write(name, rows, partition_by)
        self._record(name, self._stored_folders(name) | new_folders, rows.schema)
        return self.read(name, new_folders)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` with ``combine`` applied to their existing and new rows."""
        if name in self:
            rows = materialize(rows, self.spark)
            rows = rows.unionByName(
                self.read(name, get_partition_values(rows, partition_by))
            )
        return self.replace_partitions(name, combine(rows), partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: Column,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by ``keys`` and delete existing rows whose keys appear in ``removed``.

        Only affected partitions are rewritten, so ``partition_by`` must be derivable from the keys. Both DataFrames are
        read several times and should be materialized. Existing rows whose leading key appears in neither are
        copied without a shuffle, unless the partitions are fragmented into enough files to need compaction.
        """
        keys_df = (
            rows.select(*keys)
            if removed is None
            else rows.select(*keys).union(removed.select(*keys))
        )
        affected = set(map(str, get_partition_values(keys_df, partition_by)))
        existing_df = self.read(name, affected)
        leading_key_hash = F.xxhash64(keys[0])
        hashes_df = materialize_distinct_keys(keys_df, leading_key_hash.alias("_lead"))
        hash_matches = leading_key_hash == F.col("_lead")
        retained_df = existing_df.join(hashes_df, hash_matches, "left_semi").join(
            keys_df.hint("merge"), list(keys), "left_anti"
        )
        rebalanced_df = (
            rows.unionByName(retained_df)
            .withColumn(_PARTITION_COLUMN, partition_by)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        result_df = rebalanced_df.drop(_PARTITION_COLUMN).unionByName(
            existing_df.join(hashes_df, hash_matches, "left_anti")
        )
        needs_compaction = len(existing_df.inputFiles()) > FILES_PER_PARTITION * len(
            affected
        )
        with small_tasks(self.spark):
            new_folders = self._write(
                name, result_df, partition_by, rebalance=needs_compaction
            )
        unchanged_folders = {
            partition: folders
            for partition, folders in self._stored_folders(name).items()
            if partition not in affected
        }
        self._record(name, unchanged_folders | new_folders, rows.schema)

    def compact(self, name: str) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        folders = self._stored_folders(name)

        def compact_partition(partition: str) -> None:
            rows = self.read(name, [partition]).hint("rebalance")
            folders[partition] = self._write(name, rows, None)[_UNPARTITIONED_KEY]

        fragmented_partitions = [
            partition for partition, paths in folders.items() if len(paths) > 1
        ]
        run_concurrently(
            self.spark,
            [
                partial(compact_partition, partition)
                for partition in fragmented_partitions
            ],
        )
        self._entries[name] = self._entries[name] | {"folders": folders, "appends": {}}

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Replace a file set at commit time; ``write`` is called with the new output folder."""

        def write_files() -> None:
            folder = self._new_folder(name)
            write(f"{self.root}/{folder}")
            self._record(name, {_UNPARTITIONED_KEY: [folder]}, None)

        self._deferred.append(write_files)

    def after_commit(self, action: Callable[[], object]) -> None:
        """Register a callback that runs only after a successful commit."""
        self._after_commit.append(action)

    def withdraw(self, name: str) -> None:
        """Remove a table or file set from the catalog so that readers do not mistake stale output for current."""
        self._entries.pop(name, None)

    def commit(self) -> None:
        """Run the deferred writes and apply this transaction's changes on top of the latest committed catalog."""
        run_concurrently(self.spark, self._deferred)
        with _commit_lock:
            latest = Snapshot(self.spark, self.root)
            catalog = {
                "number": latest._number + 1,
                "notes": _apply_changes(self._notes_at_start, self.notes, latest.notes),
                "entries": _apply_changes(
                    self._entries_at_start, self._entries, latest._entries
                ),
            }
            _get_catalog_path(self.root, catalog["number"]).create(
                json.dumps(catalog).encode()
            )
        for action in self._after_commit:
            action()

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Column | None,
        rebalance: bool = True,
    ) -> dict[str, list[str]]:
        folder = self._new_folder(name)
        output_path = self.root / folder
        if partition_by is None:
            rows.write.parquet(str(output_path))
            return {_UNPARTITIONED_KEY: [folder]}
        output_df = rows.withColumn(_PARTITION_COLUMN, partition_by)
        if rebalance:
            # Rebalancing writes few files per partition while still splitting any partition too large for one task.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(output_path))
        partition_dirs = (
            child
            for child in output_path.names()
            if child.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            unquote(child.partition("=")[2]): [f"{folder}/{child}"]
            for child in partition_dirs
        }

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._number + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _stored_folders(self, name: str) -> dict[str, list[str]]:
        return dict(self._entries.get(name, {}).get("folders", {}))

    def _record(
        self, name: str, folders: dict[str, list[str]], schema: StructType | None
    ) -> None:
        schema_json = schema.jsonValue() if schema else None
        self._entries[name] = {
            "folders": folders,
            "schema": schema_json,
            "built_from": self._built_from,
        }


class Warehouse:
    """A transactional table store for job output, rooted at one directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = StoragePath(spark, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, for results needed only during the run."""
        return cls(spark, new_scratch_path(spark))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self, built_from: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits on normal exit; if the block raises, no changes become visible."""
        transaction = Transaction(self.spark, self.root, built_from)
        yield transaction
        transaction.commit()


def get_partition_values(rows: DataFrame, partition_by: Column) -> list:
    """Collect the distinct partition values in ``rows``, one per partition folder."""
    return [row[0] for row in rows.select(partition_by).distinct().collect()]


def _get_catalog_path(root: StoragePath, number: int) -> StoragePath:
    return root / f"{_CATALOG_DIR}/{number:012d}.json"


def _find_latest_version(root: StoragePath) -> int:
    """Find the latest catalog version by binary search. Versions are contiguous from 1, so no listing is needed."""
    upper_bound = 1
    while _get_catalog_path(root, upper_bound).exists():
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda version: not _get_catalog_path(root, version).exists(),
        )
        - 1
    )


def _apply_changes(base: dict, updated: dict, latest: dict) -> dict:
    changed_keys = {key for key in base | updated if base.get(key) != updated.get(key)}
    if conflicts := sorted(
        key for key in changed_keys if base.get(key) != latest.get(key)
    ):
        raise CommitConflictError(
            f"Another transaction changed {', '.join(conflicts)} meanwhile"
        )
    unchanged = {key: value for key, value in latest.items() if key not in changed_keys}
    return unchanged | {
        key: value for key, value in updated.items() if key in changed_keys
    }
