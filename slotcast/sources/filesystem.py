"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

COPY_BUFFER_BYTES = 1 << 20


class FileSystemClient:
    """Hadoop file system client that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, so that it resolves the same way on every node."""
        filesystem, hadoop_path = self._resolve(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        filesystem, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString()
            for status in filesystem.globStatus(hadoop_path) or ()
        )

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        filesystem, hadoop_path = self._resolve(pattern)
        return len(filesystem.globStatus(hadoop_path) or ())

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        filesystem, hadoop_path = self._resolve(path)
        filesystem.mkdirs(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory within one file system. ``new_path`` must not exist."""
        filesystem, source_path = self._resolve(path)
        if not filesystem.rename(source_path, self._path(new_path)):
            raise OSError(f"could not move {path} to {new_path}")

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        filesystem, hadoop_path = self._resolve(path)
        if not filesystem.exists(hadoop_path):
            return None
        with closing(filesystem.open(hadoop_path)) as source:
            return bytes(source.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file. Readers never see a partial write."""
        with self._publishing(path) as sink:
            sink.write(text.encode())

    def concatenate(self, header: str, part_paths: Sequence[str], path: str) -> None:
        """Stream ``header`` and the part files into one file, visible only once complete."""
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with self._publishing(path) as sink:
            sink.write(header.encode())
            for part_path in part_paths:
                filesystem, hadoop_path = self._resolve(part_path)
                with closing(filesystem.open(hadoop_path)) as source:
                    copy_bytes(source, sink, COPY_BUFFER_BYTES)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    @contextmanager
    def _publishing(self, path: str) -> Iterator[Any]:
        """Yield an output stream to a hidden temp file, then rename it to ``path`` on success."""
        filesystem, target_path = self._resolve(self.qualified(path))
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(filesystem.create(temp_path)) as sink:
            yield sink
        rename_option = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            filesystem, temp_path, target_path, options
        )
