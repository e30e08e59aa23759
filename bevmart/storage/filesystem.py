"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import time
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._root = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden ones that Spark also ignores."""
        return [entry.getPath().getName() for entry in self._entries()]

    def last_name(self) -> str | None:
        """Return the last visible entry name, without fetching the others from the JVM."""
        entries = self._entries()
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def count(self) -> int:
        """Return the number of visible entries, without fetching their names from the JVM."""
        return len(self._entries())

    def date_in_name_order(self) -> None:
        """Set modification times so that a file stream, which reads oldest first, uses name order."""
        for mtime_ms, name in enumerate(self.names(), time.time_ns() // 10**6):
            self._files.setTimes(self._child(name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so that readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names generated in the same run."""
        self._files.delete(self._child(name), True)

    def _entries(self):
        """List the visible entries. Hadoop returns glob matches sorted by name."""
        return self._files.globStatus(self._child("[^_.]*"))

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")
