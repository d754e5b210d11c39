"""Size estimates and partitioning helpers for choosing between a cheap plan and a scalable one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

TASK_ROWS_SETTING = "spark.meterlake.taskRows"
DEFAULT_TASK_ROWS = 500_000

_SPLIT_BYTES = 8 << 20
_SMALL_INPUT_BYTES = 64 << 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without running a job.

    The estimate tracks file sizes for a scan, but is far too high after a join or an aggregation.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` to approximate their in-memory size as text length plus 8 bytes per field."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps the cores busy and bounds the rows per task.

    This triggers a count, so pass a plain scan whose row count is available from Parquet metadata.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(rows.count() // rows_per_task + 1, min_partitions)


def repartition_for_parsing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores when the compressed input has fewer splits than cores.

    Parsing text costs far more than shuffling it. Large inputs already have enough splits.
    Rows with the same ``keys`` are colocated for a downstream aggregation.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not _SMALL_INPUT_BYTES < estimate_size_bytes(rows) < cores * _SPLIT_BYTES
    ):
        return rows
    return rows.repartition(cores, *keys)


def spread_for_expansion(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before each row expands into many rows or a long string.

    Adaptive execution sizes partitions before the expansion, so it would use too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))
