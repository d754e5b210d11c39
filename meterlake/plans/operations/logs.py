"""Collector logs, read from log files with a fallback to the text stored with each run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    row_number,
    size,
    split,
)

from meterlake.functions.text import base_name, non_blank
from meterlake.plans.operations.runs import newest_first

# Number of recent runs per collector that the catalog searches for log names.
MAX_RUNS_SEARCHED = 400

_LOG_KEY = ["collector", "log_name"]


def _top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark also limits before shuffling."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _reversed_rank(keys: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(desc("rank")))


def _get_runs_with_logs(exec_logs: DataFrame) -> DataFrame:
    runs = exec_logs.filter(
        col("collector").isNotNull() & non_blank("log_file").isNotNull()
    )
    return runs.withColumn("log_name", base_name("log_file"))


def _list_log_files(log_lines: DataFrame) -> DataFrame:
    return log_lines.select("collector", col("file_name").alias("log_name")).distinct()


def build_log_catalog(
    log_lines: DataFrame, exec_logs: DataFrame, keep: int = 200
) -> DataFrame:
    """List each collector's log files, followed by logs referenced only by its runs.

    Only the last ``keep`` entries per collector are returned.
    """
    files = _list_log_files(log_lines).filter(col("log_name").endswith(".log"))
    from_runs = (
        _top_n_per_key(
            _get_runs_with_logs(exec_logs),
            ["collector"],
            newest_first(),
            MAX_RUNS_SEARCHED,
        )
        .filter(col("log_name") != "")
        .groupBy(*_LOG_KEY)
        .agg(min_by("log_file", "rank").alias("log_path"), F.min("rank").alias("place"))
        .join(files, _LOG_KEY, "left_anti")
        .withColumn("origin", lit("db"))
    )
    entries = files.withColumns(
        {"log_path": col("log_name"), "place": lit(0), "origin": lit("file")}
    ).unionByName(from_runs)
    retained = _top_n_per_key(
        entries, ["collector"], [desc("place"), desc("log_name")], keep
    )
    return retained.select(
        *_LOG_KEY, _reversed_rank(["collector"]).alias("list_no"), "log_path", "origin"
    )


def get_log_tails(
    log_lines: DataFrame, exec_logs: DataFrame, lines: int = 400
) -> DataFrame:
    """Return each log's last ``lines`` lines, using its latest run's text if there is no file."""
    file_lines = log_lines.withColumnRenamed("file_name", "log_name")
    from_files = _top_n_per_key(
        file_lines, _LOG_KEY, [desc("line_no"), desc("line_id")], lines
    ).select(
        *_LOG_KEY,
        _reversed_rank(_LOG_KEY).alias("tail_no"),
        lit("file").alias("origin"),
        "line_text"
    )

    runs = _get_runs_with_logs(exec_logs).filter(col("log_name") != "")
    tail_start = greatest(size("all_lines") - lines + 1, lit(1))
    from_runs = (
        _top_n_per_key(runs, _LOG_KEY, newest_first(), 1)
        .join(_list_log_files(log_lines), _LOG_KEY, "left_anti")
        .filter(col("log_text") != "")
        .withColumn("all_lines", split(regexp_replace("log_text", r"\n\z", ""), "\n"))
        .select(*_LOG_KEY, posexplode(F.slice("all_lines", tail_start, lines)))
        .select(*_LOG_KEY, col("pos") + 1, lit("db"), "col")
    )
    return from_files.union(from_runs)


def get_log_tails_by_name(
    log_lines: DataFrame, exec_logs: DataFrame, name: str, lines: int = 400
) -> DataFrame:
    """Return the log tails for one file name. The name filter is pushed down to both scans."""
    name = name.rpartition("/")[2]
    runs = exec_logs.filter(
        col("log_file").endswith(name) & (base_name("log_file") == name)
    )
    return get_log_tails(log_lines.filter(col("file_name") == name), runs, lines)
