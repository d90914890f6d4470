"""Utilities for the cluster's shared file system and for scratch space under ``spark.checkpoint.dir``."""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Folder:
    """A directory on a Hadoop-compatible file system. Handles only path operations and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``hdfs`` or ``file``."""
        return self._file_system.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, for use with other libraries."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def modified_at(self) -> datetime:
        modified_ms = self._file_system.getFileStatus(
            self._location
        ).getModificationTime()
        return datetime.fromtimestamp(modified_ms // 1000, UTC)

    def touch(self) -> None:
        self._file_system.setTimes(self._location, time.time_ns() // 1_000_000, -1)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def largest_file_bytes(self) -> int:
        return max(
            (
                status.getLen()
                for status in self._file_system.listStatus(self._location)
            ),
            default=0,
        )

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of the ``<column>=<number>`` subdirectories in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def move_to(self, target: Folder) -> None:
        """Move this directory to ``target`` with a single rename. Raises if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def replace(self, name: str, staging_dir: Folder) -> None:
        """Move ``staging_dir`` to the subdirectory ``name``, backing up any existing version under ``_replaced``."""
        target = self / name
        if target.exists():
            target.move_to(self / "_replaced" / name / f"{time.time_ns()}")
        staging_dir.move_to(target)

    def discard(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created during this run."""
        self._file_system.delete(self._location, True)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir.discard()

    def write_note(self, name: str, metadata: dict[str, Any]) -> None:
        """Write a small JSON metadata file to this directory."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(json.dumps(metadata, indent=2).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict[str, Any]:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def _get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Falls back to a temp directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillstream-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def resolve_work_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the directory at ``path``, defaulting to a unique one in the shared scratch space."""
    return Folder(
        spark,
        path or f"{_get_shared_root(spark).rstrip('/')}/tillstream-{uuid.uuid4().hex}",
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared scratch space so the result survives executor loss."""
    _get_shared_root(frame.sparkSession)
    return frame.checkpoint()
