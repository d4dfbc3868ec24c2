"""Small-file access through the Hadoop FileSystem API, which supports any path Spark can read."""

import codecs
import json
import posixpath
import re
import uuid
from typing import Any

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore files with this name."""
    return name.startswith(("_", "."))


def uri_decode_expr(uri_expr: str) -> str:
    """Return a SQL expression that decodes a percent-encoded file name or path from a Spark scan."""
    return f"url_decode(replace({uri_expr}, '+', '%2B'))"


def glob_escaped(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory path, with helpers for listing and for small metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether this path is missing or an empty directory."""
        return not (self.exists() and len(self._system.listStatus(self._path)))

    def matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._system.globStatus(self._path))

    def names(self, include_hidden: bool = False) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if include_hidden or not is_hidden(name))

    def fingerprints(self) -> dict[str, str]:
        """Map each file in the directory to its size and modification time, for detecting overwrites."""
        files = (
            status for status in self._system.listStatus(self._path) if status.isFile()
        )
        return {
            file.getPath().getName(): f"{file.getLen()}@{file.getModificationTime()}"
            for file in files
        }

    def first_line(self) -> bytes | None:
        """Return the raw bytes of the first line as Spark's text reader sees it, or None if the file is empty."""
        stream_reader = self._java("java.io.InputStreamReader")(
            self._system.open(self._path), "ISO-8859-1"
        )
        reader = self._java("java.io.BufferedReader")(stream_reader)
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return (
            None
            if line is None
            else line.encode("ISO-8859-1").removeprefix(codecs.BOM_UTF8)
        )

    def read_record(self) -> Any:
        """Read the JSON value written by ``write_record``."""
        return json.loads(self.first_line())

    def write_record(self, value: Any) -> None:
        """Atomically create this file with ``value`` serialized as JSON."""
        temp_file = Location(
            self.spark,
            posixpath.join(posixpath.dirname(self.path), f"_{uuid.uuid4().hex}"),
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_to(self, target: "Location") -> None:
        """Stream a copy of this file to ``target``, which may be on another file system."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(self._system, self._path, target._system, target._path, False, hadoop_conf)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller created in the current run."""
        self._system.delete(self._path, True)
