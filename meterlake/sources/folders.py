"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folders:
    """Lists directories and handles small text files. Deletes only its own `staging` directories."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a new staging directory, hidden from ``parent_dir`` readers and deleted on exit."""
        staging_dir = f"{parent_dir}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(staging_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield staging_dir
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._locate(source)[1], target_path
        ):
            error_class = FileExistsError if fs.exists(target_path) else OSError
            raise error_class(f"cannot move {source} to {target}")
