"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.sizing import estimate_size_bytes
from meterlake.session import new_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_FILE_BYTES = 512 << 10


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, cleaning up the now unused shuffle files."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` and keep the files, since the returned DataFrame reads from them."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, purpose))


class ScratchDir:
    """A temporary directory for one computation's intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            new_scratch_path(spark, purpose)
        )
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(path)
        self._numbers = count()
        self.uri: str = self._path.toUri().toASCIIString()

    def __enter__(self) -> Self:
        self._system.mkdirs(self._path)
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._path, True)

    def table(self, rows: DataFrame, size_of: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` in this directory and read them back.

        To avoid small files, pass a materialized table at least as large as ``size_of``.
        """
        if size_of is not None:
            rows = rows.coalesce(estimate_size_bytes(size_of) // _MIN_FILE_BYTES + 1)
        return _materialize(rows, f"{self._path.toString()}/{next(self._numbers)}")
