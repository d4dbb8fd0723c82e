"""Report which warehouse data is in use and which was orphaned by rebuilds, merges and aborted jobs.

No inspected data is modified or deleted. An in-progress write is indistinguishable from an aborted one, and a reader
may still be using an older table version, so only delete the listed folders while no jobs are running.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mainwatch.operators.frames import create_local_df
from mainwatch.session import run_concurrently
from mainwatch.sources.filesystem import StoragePath
from mainwatch.sources.warehouse import REPORTS_DIR, Transaction, Warehouse

_WRITE_FOLDER_PATTERN = re.compile(r"\d{6,}-[0-9a-f]{12}")
_USAGE_SCHEMA = "table_name string, current_rows bigint, leftover_rows bigint, current_bytes bigint, leftover_bytes bigint"


def inspect_storage(tx: Transaction, inspected: Warehouse) -> DataFrame:
    """Write orphaned folder paths to ``leftover_paths`` and return each table's current and orphaned rows and bytes.

    A folder is orphaned if no current table references it. If later merges replaced part of a write, only the replaced
    partitions are orphaned. Row counts cover complete Parquet files; bytes include published and partial files.
    """
    # Read the catalog after listing folders, so that anything committed in between counts as current.
    write_folders = list(_iter_write_folders(inspected.root))
    snapshot = inspected.snapshot()
    spark = inspected.spark
    current = {name: snapshot.folders(name) for name in snapshot.names()}
    referenced = {folder for folders in current.values() for folder in folders}
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
    orphaned = defaultdict(list)
    for table, write_folder in write_folders:
        candidates = (
            write_folder.subfolders()
            if str(write_folder) in referenced_parents
            else [write_folder]
        )
        orphaned[table] += [
            str(folder) for folder in candidates if str(folder) not in referenced
        ]

    all_folders = [
        *referenced,
        *(folder for folders in orphaned.values() for folder in folders),
    ]
    sizes = dict(
        zip(
            all_folders,
            run_concurrently(
                spark, [StoragePath(spark, folder).size for folder in all_folders]
            ),
            strict=True,
        )
    )

    def compute_usage(table: str) -> tuple:
        folder_groups = current.get(table, []), orphaned.get(table, [])
        row_counts = _count_rows(spark, folder_groups[0], damaged=False), _count_rows(
            spark, folder_groups[1], damaged=True
        )
        return (
            table,
            *row_counts,
            *(sum(map(sizes.get, folders)) for folders in folder_groups),
        )

    orphaned_path_rows = [
        (table, folder, sizes[folder])
        for table, folders in orphaned.items()
        for folder in folders
    ]
    tx.replace_at_commit(
        "leftover_paths",
        create_local_df(
            spark, orphaned_path_rows, "table_name string, path string, bytes bigint"
        ),
    )
    usage_rows = run_concurrently(
        spark,
        [
            partial(compute_usage, table)
            for table in sorted(current.keys() | orphaned.keys())
        ],
    )
    return tx.replace(
        f"{REPORTS_DIR}/storage_usage",
        create_local_df(spark, usage_rows, _USAGE_SCHEMA).coalesce(1),
    )


def _iter_write_folders(
    folder: StoragePath, table_parts: tuple[str, ...] = ()
) -> Iterator[tuple[str, StoragePath]]:
    """Yield ``(table name, folder)`` for every write, committed or not, skipping nested warehouses."""
    for child in folder.subfolders():
        name = str(child).rpartition("/")[2]
        if table_parts and _WRITE_FOLDER_PATTERN.fullmatch(name):
            yield "/".join(table_parts), child
        elif not name.startswith("_") and not (child / "_catalog").exists():
            yield from _iter_write_folders(child, (*table_parts, name))


def _count_rows(spark: SparkSession, folders: Collection[str], damaged: bool) -> int:
    """Count Parquet rows without reading any columns, so the files' schemas may differ."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", ignoreCorruptFiles=damaged
    )
    return reader.schema("absent int").parquet(*folders).count() if folders else 0
