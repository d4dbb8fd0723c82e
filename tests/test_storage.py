"""Tests for orphaned data reporting and the row counts stored in table metadata."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F
from mainwatch.plans.storage import inspect_storage
from mainwatch.sources.warehouse import Warehouse


def test_inspect_storage_lists_only_orphaned_paths_without_modifying_files(
    spark, warehouse, tmp_path
):
    partition_expr = F.col("id") % 3
    root = Path(urlparse(str(warehouse.root)).path)
    with warehouse.transaction() as tx:
        tx.replace("state/merged", spark.range(30), partition_expr)
        tx.append("appended", spark.range(5))
    with warehouse.transaction() as tx:
        tx.upsert("state/merged", spark.range(30, 31), ["id"], partition_expr)
        tx.append("appended", spark.range(2))
    with Warehouse(spark, str(root / "inner")).transaction() as tx:
        tx.replace("theirs", spark.range(1))
    # Simulate partially written files left by a crash.
    failed_write_dir = root / "crashed/000003-0123456789ab"
    (failed_write_dir / "_temporary").mkdir(parents=True)
    for name in ("_temporary/part-0.parquet", "part-1.parquet"):
        (failed_write_dir / name).write_bytes(b"PAR1" * 5)

    mtimes_before = {file: file.stat().st_mtime_ns for file in root.rglob("*")}
    with Warehouse(spark, str(tmp_path / "reports")).transaction() as tx:
        usage = sorted(inspect_storage(tx, warehouse).collect())
    assert [row[:3] for row in usage] == [
        ("appended", 7, 0),
        ("crashed", 0, 0),
        ("state/merged", 31, 10),
    ]
    failed_write, stale_partition = sorted(tx.read("leftover_paths").collect())
    assert (
        failed_write == ("crashed", f"file:{failed_write_dir}", 40)
        and stale_partition.bytes == usage[2].leftover_bytes > 0
    )
    assert "/000001-" in stale_partition.path and stale_partition.path.endswith(
        "/partition=0"
    )
    assert mtimes_before == {file: file.stat().st_mtime_ns for file in root.rglob("*")}
