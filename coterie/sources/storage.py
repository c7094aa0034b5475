"""Shared storage utilities: the cluster's scratch directory and Hadoop file system operations."""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, set up for checkpoints.

    Only a local session may do without the setting. On a cluster, a temporary folder would be
    invisible to other machines and vanish with its own.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coterie-")
    if not current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/coterie/{prefix}-{uuid4().hex}"


def scratch_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary directory on shared storage. It is deleted on exit, so results must not depend on it."""
    scratch_path = make_scratch_path(spark, "workspace")
    return FileSystem(spark, scratch_path).workspace(scratch_path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"path already exists: {path}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list_files(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted paths in ``directory`` whose names start with ``prefix``, or ``[]`` if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(
            f"{directory}/{name}" for name in names if name.startswith(prefix)
        )

    def hidden_files(self, pattern: str) -> list[str]:
        """Return the names of non-empty files that directly match a path or glob but that Spark's readers skip."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        names = (
            status.getPath().getName()
            for status in matches
            if status.isFile() and status.getLen()
        )
        return [name for name in names if _is_hidden(name)]

    def openings(self, pattern: str, n_bytes: int) -> Iterator[bytes]:
        """Yield the first ``n_bytes`` of each file that Spark would read for a file, directory or glob."""
        pending = list(self._fs.globStatus(self._path(pattern)) or [])
        while pending:
            status = pending.pop()
            if status.isFile():
                with closing(self._fs.open(status.getPath())) as stream:
                    yield bytes(stream.readNBytes(n_bytes))
            else:
                children = self._fs.listStatus(status.getPath())
                pending += [
                    child
                    for child in children
                    if not _is_hidden(child.getPath().getName())
                ]

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = _make_staging_path(path)
        with closing(self._fs.create(self._path(staging_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        self.require_absent(path)
        if not self._fs.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not rename {staging_path} to {path}")

    @contextmanager
    def workspace(self, beside: str) -> Iterator[str]:
        """Create a hidden staging directory next to the given path and delete it recursively on exit."""
        staging_dir = _make_staging_path(beside)
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _make_staging_path(path: str) -> str:
    """Return a unique hidden path in the parent directory of ``path``."""
    return posixpath.join(posixpath.dirname(path.rstrip("/")), f"_draft-{uuid4().hex}")
