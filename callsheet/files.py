"""Directory listing and metadata file I/O on any Hadoop file system (HDFS, S3 or local).

Table data never passes through this module.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/") or "/"

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"StoragePath({self._location!r})"

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{child}")

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self.spark, self.absolute()._path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self._location)

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers skip files with this name."""
        return self.name.startswith(("_", "."))

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, including its scheme."""
        return StoragePath(
            self.spark, self._system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path)

    def children(self) -> list[StoragePath]:
        """List the directory's entries sorted by name, or return [] if it is not a directory."""
        if not self.is_folder():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return [self / name for name in sorted(names)]

    def data_files(self) -> list[StoragePath]:
        """List the non-hidden entries of a directory, or just this path if it is a file."""
        if self.is_folder():
            return [child for child in self.children() if not child.is_hidden]
        return [self]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def session_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self) -> Iterator[StoragePath]:
        """Yield a hidden, uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / f"_working-{uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._path, True)

    @contextmanager
    def lines(self) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._system.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(stream_reader)) as reader:
            yield iter(reader.readLine, None)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        if not self.exists():
            raise FileNotFoundError(self._location)
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, text: str, *, replace: bool = False) -> None:
        """Write a small UTF-8 file atomically."""
        self.write_bytes(text.encode("utf-8"), replace=replace)

    def write_bytes(self, content: bytes, *, replace: bool = False) -> None:
        """Write a small file atomically by renaming a temporary file into place."""
        with self.parent.working_folder() as temp_dir:
            temp_file = temp_dir / self.name
            with closing(temp_file._system.create(temp_file._path, False)) as stream:
                stream.write(content)
            temp_file.move_to(self, replace=replace)

    def move_to(self, target: StoragePath, *, replace: bool = False) -> None:
        """Rename within one file system. Raise if the target exists, unless ``replace`` is set."""
        if not replace and target.exists():
            raise FileExistsError(str(target))
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def copy_to(self, target: StoragePath) -> None:
        """Copy a file or directory, leaving the original in place."""
        # Bypass local checksums: Hadoop cannot build a checksum path for a file name with a colon.
        is_local = self._system.getScheme() == "file"
        source_fs = self._system.getRawFileSystem() if is_local else self._system
        self._java("org.apache.hadoop.fs.FileUtil").copy(
            source_fs,
            self._path,
            target._system,
            target._path,
            False,
            source_fs.getConf(),
        )


# A path argument accepted by jobs: a URI, a local path or a StoragePath.
Location = str | Path | StoragePath
