"""Identity resolution for meter records linked by replacements, renumbering or duplicate entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, explode, lit

from meterlake.functions.amounts import coalesce_zero
from meterlake.operators.components import connected_components
from meterlake.operators.joins import salted_join
from meterlake.plans.dimensions import has_address, distinct_serials
from meterlake.session import checkpoint_reliably
from meterlake.tables import ADDRESS_KEY

_TOKEN_KEY = ["is_address", "token"]


def _get_meter_tokens(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row for each distinct address or serial of each meter."""
    columns = ["meter_id", *ADDRESS_KEY]
    address_tokens = (
        readings.select(*columns)
        .union(meters.select(*columns))
        .filter(has_address())
        .distinct()
        .join(meters.select("meter_id"), "meter_id")
        .select("meter_id", lit(True), concat_ws("|", *ADDRESS_KEY))
    )
    serial_tokens = meters.select("meter_id", lit(False), explode(distinct_serials()))
    return address_tokens.union(serial_tokens).toDF("meter_id", *_TOKEN_KEY)


def find_identity_groups(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Group meters into connected components based on shared addresses and serials."""
    meter_tokens = checkpoint_reliably(_get_meter_tokens(meters, readings))
    # Linking each meter to the token's minimum meter ID connects them without generating all pairs.
    tokens = meter_tokens.groupBy(*_TOKEN_KEY).agg(
        F.min("meter_id").alias("lowest_holder")
    )
    edges = salted_join(
        meter_tokens, tokens, _TOKEN_KEY, "inner", spread_by=["meter_id"]
    )
    components = connected_components(edges.select("meter_id", "lowest_holder"))
    meter_groups = meters.join(components, col("meter_id") == col("node"), "left")
    meter_groups = meter_groups.select(
        "meter_id", coalesce("component", "meter_id").alias("group_id")
    )

    # Meters that share an address are in the same group, so count it once, under the minimum meter ID.
    address_counts = (
        tokens.filter("is_address")
        .groupBy(col("lowest_holder").alias("meter_id"))
        .count()
    )
    group_sizes = (
        meter_groups.join(address_counts, "meter_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_meters"),
            coalesce_zero(F.sum("count")).alias("group_addresses"),
        )
    )
    with_sizes = salted_join(
        meter_groups, group_sizes, ["group_id"], "inner", spread_by=["meter_id"]
    )
    return with_sizes.select("meter_id", *group_sizes.columns)
