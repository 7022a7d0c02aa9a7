"""Lightweight metadata operations on any file system Spark is configured for (HDFS, object stores, local)."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether a glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in lexicographic order."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or ``None`` if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the paths matching a glob pattern, including subdirectories."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def move(self, source: str, destination: str) -> None:
        """Rename ``source`` to ``destination``, raising ``FileExistsError`` instead of overwriting."""
        if self.exists(destination):
            raise FileExistsError(destination)
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str, skipping: str) -> str | None:
        """Return the first line containing a character not in ``skipping``, without reading the whole file."""
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(
            self._system.open(self._path(path)), "UTF-8"
        )
        reader = getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
        try:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(skipping)), None)
        finally:
            reader.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
