"""Directory operations and JSON sidecar files on Spark's Hadoop file system. Nothing here deletes files."""

import json
from contextlib import closing
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop ``FileSystem`` API. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._locate("").getFileSystem(hadoop_conf)

    def exists(self, path: str = "") -> bool:
        return self._file_system.exists(self._locate(path))

    def any_entry(self, directory: str) -> str | None:
        """Return the path of an arbitrary entry in ``directory``, or ``None`` if it is empty or missing."""
        if not self.exists(directory):
            return None
        entries = self._file_system.listStatusIterator(self._locate(directory))
        return (
            f"{directory}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def names(self, directory: str = "") -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._locate(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self, directory: str) -> str:
        """Return a fingerprint that changes when Spark adds or replaces files in ``directory``. Opens no files."""
        summary = self._file_system.getContentSummary(self._locate(directory))
        return f"{summary.getFileCount()} {summary.getLength()} {self.any_entry(directory)}"

    def newest_first(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, most recently modified first."""
        matches = self._file_system.globStatus(self._locate(pattern)) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in sorted(matches, key=lambda match: -match.getModificationTime())
        ]

    def move(self, source: str, target: str) -> None:
        self._file_system.mkdirs(self._locate(target).getParent())
        if not self._file_system.rename(self._locate(source), self._locate(target)):
            raise OSError(f"Could not move {source} to {target} under {self._root}.")

    def write_note(self, path: str, value: Any) -> None:
        """Write a small value to a JSON sidecar file."""
        with closing(self._file_system.create(self._locate(path))) as stream:
            stream.write(json.dumps(value).encode())

    def read_note(self, path: str) -> Any:
        """Read a JSON sidecar file, returning ``None`` if it is missing or only partially written."""
        if not self.exists(path):
            return None
        try:
            with closing(self._file_system.open(self._locate(path))) as stream:
                return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if "ChecksumException" not in error.java_exception.toString():
                raise
            return None

    def _locate(self, path: str):
        return self._path_class(f"{self._root}/{path}")
