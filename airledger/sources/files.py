"""File system operations that Spark's readers and writers do not provide.

Output is written to a hidden staging path and renamed when complete, so readers never see partial
results on file systems with atomic rename (HDFS, local and hierarchical cloud file systems).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        fs = self._path_class(self.path).getFileSystem(self._conf)
        # Bypass local checksum sidecar files, which cannot be renamed atomically with the data.
        self._files = fs.getRawFileSystem() if fs.getScheme() == "file" else fs

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)

    def _array(
        self, element_class: JavaClass, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_class, len(elements))
        array[:] = elements
        return array

    def _at(self, name: str) -> JavaObject:
        return self._path_class(self.locate(name))

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether the entry (by default, the folder itself) exists."""
        return self._files.exists(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of the entry (by default, the whole folder)."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._at(pattern)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        paths = (status.getPath().toString().split("/") for status in statuses or [])
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def create(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._at(name))) as source:
            return self._java("org.apache.commons.io.IOUtils").toString(source, "UTF-8")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file via a staging path, overwriting any existing file."""
        with self.draft() as staging_name:
            with closing(self._files.create(self._at(staging_name))) as sink:
                sink.write(bytearray(text.encode()))
            self.publish(staging_name, name)

    def _copy_into(self, sink: JavaObject, name: str) -> None:
        with closing(self._files.open(self._at(name))) as source:
            self._java("org.apache.commons.io.IOUtils").copyLarge(source, sink)

    def concatenate(self, parts: Sequence[str], target_name: str) -> None:
        """Concatenate part files into a new file in the same folder. The parts may be removed.

        HDFS and some other file systems concatenate natively, without copying data. Otherwise
        the bytes are streamed in constant memory.
        """
        target = self._at(target_name)
        supports_concat = self._files.hasPathCapability(
            target, "fs.capability.paths.concat"
        )
        with closing(self._files.create(target, False)) as sink:
            for part in () if supports_concat else parts:
                self._copy_into(sink, part)
        if supports_concat:
            self._files.concat(
                target, self._array(self._path_class, [*map(self._at, parts)])
            )

    def move(self, name: str, target_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._at(target_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise FileExistsError(f"Cannot publish {self.locate(target_name)}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name and delete anything left under it on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file to its final name, overwriting any existing file."""
        source = self._at(staging_name)
        target = self._at(name)
        if self._files.isDirectory(target):
            raise IsADirectoryError(self.locate(name))
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            # Some file systems, including HDFS, require an explicit overwrite option.
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            context_class = self._java("org.apache.hadoop.fs.FileContext")
            context = context_class.getFileContext(self._files.getUri(), self._conf)
            context.rename(
                source, target, self._array(rename_enum, [rename_enum.OVERWRITE])
            )
