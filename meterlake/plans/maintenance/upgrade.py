"""Migration of readings from legacy schemas to the current schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct, when
from pyspark.sql.types import StructField, StructType

from meterlake.operators.sizing import compute_partition_count
from meterlake.plans.identifiers import invalidate_max_ids
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store, partition_expr
from meterlake.tables import ADDRESS_KEY, READINGS, Table

# Backfill values for rows that predate a column. Legacy schemas stored only successful polls.
COLUMN_DEFAULTS = {"ok": 1}
# Columns added in later schemas, each with a sentinel SQL literal that no real reading contains.
_MISSING_COLUMN_SENTINELS = {
    "ok": "-2147483647",
    "error": "'<no error column in this file>'",
}

UPGRADED_READINGS = Table(
    READINGS.name,
    f"{READINGS.schema}, was_old boolean",
    time_column=READINGS.time_column,
)


def read_with_current_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of readings, backfill missing columns and flag those rows as ``was_old``.

    Defaults apply only to columns missing from a file; existing nulls are preserved. To distinguish
    the two across mixed file schemas, the Parquet reader fills missing columns with a sentinel.
    """

    def with_sentinel_default(field: StructField) -> StructField:
        sentinel = _MISSING_COLUMN_SENTINELS.get(field.name)
        return StructField(
            field.name,
            field.dataType,
            metadata=sentinel and {"EXISTS_DEFAULT": sentinel},
        )

    merged_schema = spark.read.parquet(str(path), mergeSchema=True).schema
    df = spark.read.schema(
        StructType(list(map(with_sentinel_default, merged_schema)))
    ).parquet(str(path))
    backfill_exprs, was_old = {}, lit(False)
    for name in StructType.fromDDL(READINGS.schema).names:
        default = lit(COLUMN_DEFAULTS.get(name))
        if name not in merged_schema.names:
            backfill_exprs[name], was_old = default, lit(True)
        elif name in _MISSING_COLUMN_SENTINELS:
            is_missing = col(name).eqNullSafe(expr(_MISSING_COLUMN_SENTINELS[name]))
            backfill_exprs[name] = when(is_missing, default).otherwise(col(name))
            was_old |= is_missing
    if "was_old" in merged_schema.names:
        was_old = coalesce("was_old", was_old)
    return UPGRADED_READINGS.conformed(
        df.withColumns({**backfill_exprs, "was_old": was_old})
    )


def _exclude_superseded(stored: DataFrame, upgraded: DataFrame) -> DataFrame:
    """Return stored readings whose IDs are not in ``upgraded``, raising on an ID conflict.

    A single join of IDs and natural keys finds both unmatched rows and conflicts. Full rows are
    shuffled only for days that have readings to retain.
    """
    natural_key = struct("ts_utc", *ADDRESS_KEY)
    day = partition_expr(UPGRADED_READINGS)
    num_partitions = compute_partition_count(stored.unionByName(upgraded))
    stored_keys, incoming_keys = (
        df.select("reading_id", "ts_utc", *ADDRESS_KEY).repartition(
            num_partitions, "reading_id"
        )
        for df in (stored, upgraded)
    )
    unmatched = checkpoint_reliably(
        stored_keys.join(
            incoming_keys.select("reading_id", natural_key.alias("incoming")),
            "reading_id",
            "left",
        )
        .filter(~col("incoming").eqNullSafe(natural_key))
        .select(
            "reading_id", day.alias("day"), col("incoming").isNotNull().alias("clashes")
        )
    )
    conflicting_id = when(col("clashes"), col("reading_id"))
    min_conflicting_id, days = unmatched.agg(
        F.min(conflicting_id), collect_set("day")
    ).first()
    if min_conflicting_id is not None:
        raise ValueError(
            f"the id {min_conflicting_id} belongs to another reading in the store"
        )
    retained_ids = unmatched.select(col("reading_id").alias("staying_id"))
    join_condition = col("reading_id").eqNullSafe(col("staying_id"))
    return stored.filter(day.isin(days) | day.isNull()).join(
        retained_ids, join_condition, "left_semi"
    )


def upgrade_readings(store: Store, paths: Sequence[str]) -> DataFrame:
    """Upsert readings from Parquet directories into the store and return the full table.

    Stored readings missing from the input are retained. If the input reuses a stored ID for a
    different reading, the upgrade fails without writing, since one of the two would be lost.
    """
    upgraded = reduce(
        DataFrame.union, (read_with_current_schema(store.spark, path) for path in paths)
    )
    retained = _exclude_superseded(store.read(UPGRADED_READINGS), upgraded).fillna(
        {"was_old": False}
    )
    with store.transaction():
        store.replace(UPGRADED_READINGS, upgraded.unionByName(retained))
        invalidate_max_ids(store)
    return store.read(UPGRADED_READINGS)
