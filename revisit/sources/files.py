"""File operations built on the Hadoop FileSystem API, so they work on every file system Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def unique_name(prefix: str) -> str:
    """Return a file or directory name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Files:
    """Hadoop FileSystem wrapper for listing, moving and writing small files. Never reads or writes table data."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def parent(self, path: str) -> str:
        """Return the parent directory of ``path``."""
        return self._path(self.qualified(path)).getParent().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        fs, hadoop_path = self._locate(join(folder, pattern))
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matched_paths)

    def hidden(self, folder: str, pattern: str) -> list[str]:
        """Like :meth:`matching`, but recursively list hidden paths (prefixed _ or .) under the pattern's matches."""
        fs, hadoop_path = self._locate(join(folder, pattern, "*"))
        if not len(fs.globStatus(hadoop_path) or ()):
            return []
        return self.matching(folder, f"{pattern}/[_.]*") + self.hidden(
            folder, f"{pattern}/[^_.]*"
        )

    def scratch_folder(self, parent: str) -> str:
        """Create a uniquely named temporary directory in ``parent`` that is deleted when the application exits."""
        path = join(parent, unique_name("scratch"))
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def draft(self, parent: str) -> Iterator[str]:
        """Yield an unused staging path in a new hidden directory under ``parent``; delete that directory on exit."""
        staging_dir = join(parent, unique_name("_draft"))
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield join(staging_dir, "draft")
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising :class:`FileExistsError` if ``target`` already exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Atomically rename ``source`` over ``target``, so that readers never see a partial file."""
        target_path = self._path(self.qualified(target))
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._conf
        )
        file_context.rename(self._path(self.qualified(source)), target_path, options)

    def write_bytes(self, path: str, content: bytes, replace: bool = False) -> None:
        """Write a file atomically. Fails if ``path`` already exists, unless ``replace`` is set."""
        with self.draft(self.parent(path)) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(content)
            (self.replace_file if replace else self.move)(staging_path, path)

    def write_json(self, path: str, value: Any, replace: bool = False) -> None:
        self.write_bytes(path, json.dumps(value, indent=2).encode(), replace)

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))
