"""File operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def subfolders(self) -> list[StoragePath]:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [
            self / status.getPath().getName()
            for status in statuses
            if status.isDirectory()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[StoragePath]:
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return [
            StoragePath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def signature(self) -> str:
        """Return a fingerprint that changes when this file, or the set of files in this directory, is rewritten."""
        summary = self._files.getContentSummary(self._path)
        mtime = self._files.getFileStatus(self._path).getModificationTime()
        return f"{self} files={summary.getFileCount()} bytes={summary.getLength()} modified={mtime}"

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a new file, so that readers never see a partial write."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def replace(self, content: bytes) -> None:
        """Atomically create or overwrite this file, so that readers see either the old or the new content in full."""
        jvm, fs = self._spark._jvm, self._files
        # Bypass the local file system's checksum sidecar, which cannot be replaced atomically with the data file.
        fs = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, self._path):
            hadoop = jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, self._path, options
            )

    def rename(self, target: StoragePath) -> None:
        """Rename this file to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def rename_matches(self, pattern: str, new_name: str) -> None:
        """Rename each file matching ``pattern`` to ``new_name`` in its own directory, failing if the target exists.

        Resolving a path is much more expensive than renaming it, so the paths returned by the glob are used directly.
        """
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        path_cls = hadoop.Path
        relative_target = hadoop.Path(f"../{new_name}")
        for source in hadoop.FileUtil.stat2Paths(
            self._files.globStatus(self._path.suffix(f"/{pattern}"))
        ):
            target = path_cls(source, relative_target)
            if self._files.exists(target):
                raise FileExistsError(f"{target} already exists")
            if not self._files.rename(source, target):
                raise OSError(f"Could not rename {source} to {target}")


class TemporaryStorageDir(StoragePath):
    """A unique temporary directory under ``parent``. Only this directory is deleted, by ``remove()`` or at exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/mainwatch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
