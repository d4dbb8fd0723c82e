"""Spark session setup, and shared scratch storage that lets jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mainwatch.sources.filesystem import TemporaryStorageDir

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
SMALL_TASK_SIZE = "8m"

_setup_lock = threading.RLock()
_scratch_roots: weakref.WeakKeyDictionary[SparkContext, str] = (
    weakref.WeakKeyDictionary()
)
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def create_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Options not set here come from ``spark-submit`` and the cluster defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if master and _is_local_master(master):
        # Over TCP, short Python tasks spend most of their time waiting on delayed ACKs.
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.appName("mainwatch").config(
        map={**defaults, **(extra_conf or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys in JSON objects, keeping the last value. By default Spark rejects such documents."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. If overrides overlap, the last to exit restores the original."""
    with _setup_lock:
        ref_count, original_value = _active_conf_overrides.get(
            (spark, key), (0, spark.conf.get(key))
        )
        _active_conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _setup_lock:
            ref_count, original_value = _active_conf_overrides.pop((spark, key))
            if ref_count > 1:
                _active_conf_overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce partition sizes, for sorting rows that are much larger in memory than on disk."""
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", SMALL_TASK_SIZE),
        setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SMALL_TASK_SIZE
        ),
    ):
        yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not _is_local_master(sc.master):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="mainwatch-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_run_scratch_dir(spark: SparkSession) -> str:
    with _setup_lock:
        if spark.sparkContext not in _scratch_roots:
            _scratch_roots[spark.sparkContext] = str(
                TemporaryStorageDir(spark, get_checkpoint_dir(spark))
            )
        return _scratch_roots[spark.sparkContext]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory, which is deleted when the run ends."""
    return f"{_scoped_scratch_root.get() or _get_run_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within the block on exit, so that long-running jobs do not accumulate it."""
    scratch_dir = TemporaryStorageDir(spark, _get_run_scratch_dir(spark))
    token = _scoped_scratch_root.set(str(scratch_dir))
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, using ``spark`` if given or else its own session.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed.

    Spark distributes the zip archive to all current and future executors, like any other file added to the application.
    If the package was itself imported from an archive, it has already been distributed and this is a no-op.
    """
    package_dir = Path(__file__).parent
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        zip_path = (
            Path(SparkFiles.getRootDirectory()) / f"mainwatch-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(zip_path, "x", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(zip_path))
        _contexts_with_package.add(spark.sparkContext)
