"""Check that table writes are atomic and intermediate data stays in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from mainwatch.session import materialize, get_checkpoint_dir, short_lived_scratch
from mainwatch.sources import warehouse as warehouses
from mainwatch.sources.filesystem import StoragePath
from mainwatch.sources.warehouse import CommitConflictError


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("one", spark.range(2))
        tx.replace("two", spark.range(3))
    with pytest.raises(Exception, match="disk full"), warehouse.transaction() as tx:
        tx.replace("one", spark.range(9))
        tx.notes["progress"] = 1
        tx.replace_at_commit(
            "two",
            spark.range(9).select(F.raise_error("disk full").cast("long").alias("id")),
        )
    assert (ids(warehouse.read("one")), ids(warehouse.read("two"))) == (
        [0, 1],
        [0, 1, 2],
    )
    assert warehouse.snapshot().notes == {}


def test_uncommitted_writes_are_visible_only_within_transaction(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("one", spark.range(2))
        assert "one" in tx and "one" not in warehouse.snapshot()
    with pytest.raises(LookupError):
        warehouse.read("other")


def test_replace_does_not_affect_existing_readers(spark, warehouse):
    with warehouse.transaction() as tx:
        original_df = tx.replace("one", spark.range(2))
    with warehouse.transaction() as tx:
        tx.replace("one", original_df.select((F.col("id") + 5).alias("id")))
    assert (ids(original_df), ids(warehouse.read("one"))) == ([0, 1], [5, 6])


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as outer_tx, warehouse.transaction() as inner_tx:
        outer_tx.replace("one", spark.range(1))
        inner_tx.replace("two", spark.range(2))
    with pytest.raises(
        CommitConflictError, match="two"
    ), warehouse.transaction() as outer_tx, warehouse.transaction() as inner_tx:
        outer_tx.withdraw("one")
        outer_tx.append("two", spark.range(9))
        inner_tx.replace("two", spark.range(3))
    assert (ids(warehouse.read("one")), ids(warehouse.read("two"))) == ([0], [0, 1, 2])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    partition_expr = F.expr("id div 10")
    with warehouse.transaction() as initial_tx:
        initial_tx.replace(
            "one", spark.range(30).withColumn("value", F.lit("old")), partition_expr
        )
    with warehouse.transaction() as upsert_tx:
        upsert_tx.upsert(
            "one",
            spark.range(28, 32).withColumn("value", F.lit("new")),
            ["id"],
            partition_expr,
        )
    assert upsert_tx.folders("one", [0, 1]) == initial_tx.folders("one", [0, 1])
    assert ids(warehouse.read("one")) == list(range(32))
    assert ids(warehouse.read("one").filter("value = 'new'")) == [28, 29, 30, 31]


def test_compaction_preserves_rows_and_partitions(spark, warehouse):
    for start_id in (0, 5, 20):
        with warehouse.transaction() as tx:
            tx.append("one", spark.range(start_id, start_id + 5), F.expr("id div 10"))
    with warehouse.transaction() as compaction_tx:
        compaction_tx.compact("one")
    assert len(compaction_tx.folders("one")) == 2 and compaction_tx.folders(
        "one", [2]
    ) == tx.folders("one", [2])
    assert ids(warehouse.snapshot().read("one", [0])) == list(range(10))


def test_upsert_can_delete_rows_and_entire_partitions(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("one", spark.range(20), F.expr("id div 10"))
        tx.upsert(
            "one",
            spark.range(1),
            ["id"],
            F.expr("id div 10"),
            removed=spark.range(3, 20),
        )
    assert ids(warehouse.read("one")) == [0, 1, 2]


def test_appends_trigger_tiered_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouses, "FOLDERS_PER_TIER", 2)
    for append_count in range(1, 6):
        with warehouse.transaction() as tx:
            tx.append("one", spark.range(append_count - 1, append_count))
        assert len(tx.folders("one")) == append_count.bit_count()
    assert ids(warehouse.read("one")) == list(range(5))


def test_snapshot_does_not_scan_full_commit_history(warehouse, monkeypatch):
    for commit_count in range(1, 34):
        with warehouse.transaction() as tx:
            tx.notes["commits"] = tx.notes.get("commits", 0) + 1
    original_exists = StoragePath.exists
    probed_paths = []
    monkeypatch.setattr(
        StoragePath,
        "exists",
        lambda path: probed_paths.append(path) or original_exists(path),
    )
    assert (
        warehouse.snapshot().notes["commits"] == commit_count and len(probed_paths) < 14
    )


def test_empty_partitioned_table_preserves_schema(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("one", spark.range(0), F.col("id"))
    assert warehouse.read("one").columns == ["id"] and warehouse.read("one").isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scratch_files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files) and retained_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_upsert_writes_unchanged_rows_separately_until_file_limit(
    spark, warehouse, monkeypatch
):
    def collect_ids_per_file():
        grouped_by_file = (
            tx.read("one")
            .select("id", F.input_file_name().alias("file"))
            .groupBy("file")
        )
        return sorted(
            sorted(row[1])
            for row in grouped_by_file.agg(F.collect_list("id")).collect()
        )

    partition_expr = F.expr("id div 10")
    with warehouse.transaction() as tx:
        tx.replace("one", spark.range(5).coalesce(1), partition_expr)
        tx.upsert("one", spark.range(4, 6), ["id"], partition_expr)
        assert collect_ids_per_file() == [[0, 1, 2, 3], [4, 5]]
        monkeypatch.setattr(warehouses, "FILES_PER_PARTITION", 1)
        tx.upsert("one", spark.range(5, 7), ["id"], partition_expr)
        assert collect_ids_per_file() == [[0, 1, 2, 3, 4, 5, 6]]
