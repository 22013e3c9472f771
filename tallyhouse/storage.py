"""Hadoop file system utilities for listings, small metadata files and temporary folders."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Storage:
    """Metadata operations on any file system accessible with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including its scheme, as in Spark's file listings."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def folder_values(self, path: str, column: str, pattern: str) -> list[str]:
        """Return the partition values matching `pattern` from ``column=value`` subfolders."""
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing as a single string to avoid three JVM calls per entry.
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_string = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString
        listing = to_string(to_paths(fs.listStatus(hadoop_path)))
        return re.findall(rf"/{re.escape(column)}=({pattern})[,}}]", listing)

    def numbered_folders(self, path: str, column: str) -> list[int]:
        """Return the integer partition values of ``column=N`` subfolders in ascending order."""
        return sorted(map(int, self.folder_values(path, column, r"-?\d+")))

    def files(self, path: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, size in bytes, mtime in epoch ms) for each file."""
        fs, hadoop_path = self._open(path)
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if status.isDirectory():
                for relative_path, *metadata in self.files(f"{path}/{name}"):
                    yield f"{name}/{relative_path}", *metadata
            else:
                yield name, status.getLen(), status.getModificationTime()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged folder to `path`, so that readers see all of its files or none."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._new_path(staging_path), hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Return the content of a small file."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file. The file must not already exist."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. The file must not already exist."""
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary folder under `parent`, and delete it if the block succeeds.

        The folder is retained on failure because its contents may be needed for recovery.
        """
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(path)
        yield path
        fs, hadoop_path = self._open(path)
        fs.delete(hadoop_path, True)


class ManagedFolders(Storage):
    """Storage that tracks the folders it claims or publishes and only allows removing those."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._made: set[str] = set()

    def __contains__(self, path: str) -> bool:
        return path in self._made

    def claim(self, path: str) -> bool:
        """Create and track a folder if it does not exist. Return whether it was created."""
        if self.exists(path):
            return False
        self.make_folder(path)
        self._made.add(path)
        return True

    def publish(self, staging_path: str, path: str) -> None:
        super().publish(staging_path, path)
        self._made.add(path)

    def remove(self, path: str) -> None:
        if path not in self:
            raise ValueError(f"{path} was not made by this run")
        fs, hadoop_path = self._open(path)
        fs.delete(hadoop_path, True)
        self._made.remove(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine gets a temporary folder if it names none.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path in the shared folder."""
    return Storage(spark).qualified(
        f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
