"""The pre-billing validation panel: four checks, their findings, and a summary per address."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from meterlake.functions.amounts import coalesce_zero
from meterlake.plans.dimensions import (
    is_successful_poll,
    row_count_subquery,
    add_gateway_name,
)
from meterlake.plans.quality.counters import check_counters
from meterlake.plans.quality.gaps import find_polling_gaps
from meterlake.plans.quality.mapping import filter_consumers
from meterlake.session import run_concurrently
from meterlake.sources.store import Store
from meterlake.tables import ADDRESS_KEY, GATEWAYS, METERS, READINGS, Table

UNMAPPED_FINDINGS = Table(
    "findings_unmapped",
    """gateway_id bigint, unit_id int, consumed_kwh decimal(24,2), readings bigint,
    first_seen timestamp_ntz, last_seen timestamp_ntz""",
)
GAP_FINDINGS = Table(
    "findings_gaps",
    """gateway_id bigint, unit_id int, gap_start timestamp_ntz, gap_end timestamp_ntz,
    meter_id bigint, missing_polls bigint""",
)
INCONSISTENT_FINDINGS = Table(
    "findings_inconsistent",
    """gateway_id bigint, unit_id int, bill_year int, bill_month int, first_kwh decimal(14,2),
    last_kwh decimal(14,2), span_kwh decimal(15,2), steps_kwh decimal(24,2),
    difference_kwh decimal(24,2)""",
)
RESET_FINDINGS = Table(
    "findings_resets",
    """reading_id bigint, gateway_id bigint, unit_id int, meter_id bigint,
    before_ts timestamp_ntz, ts_utc timestamp_ntz, before_kwh decimal(14,2),
    after_kwh decimal(14,2), drop_kwh decimal(15,2)""",
)


def validate(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Write the findings of all four checks and return their counts per affected address.

    ``start`` and ``end`` apply only to gap detection; the other checks cover the full history.
    """
    readings, meters, gateways = store.read_all(READINGS, METERS, GATEWAYS)
    period_readings = store.read_between(READINGS, start, end)
    counter_results = check_counters(readings)
    unmapped = counter_results.address_totals.join(meters, ADDRESS_KEY, "left_anti")
    checks = {
        "unmapped": (UNMAPPED_FINDINGS, filter_consumers(unmapped)),
        "gaps": (GAP_FINDINGS, find_polling_gaps(period_readings, meters, start, end)),
        "inconsistent_months": (
            INCONSISTENT_FINDINGS,
            counter_results.inconsistent_months,
        ),
        "resets": (RESET_FINDINGS, counter_results.resets),
    }
    with store.transaction():
        run_concurrently(
            store.spark, *(partial(store.replace, *check) for check in checks.values())
        )

    findings = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            store.read(table).withColumn("check", lit(name))
            for name, (table, _) in checks.items()
        ),
    )
    counts = findings.groupBy(*ADDRESS_KEY).agg(
        *(count_if(col("check") == name).alias(name) for name in checks),
        coalesce_zero(F.sum("missing_polls")).alias("missing_polls"),
    )
    return add_gateway_name(counts, gateways).select(
        *ADDRESS_KEY,
        "gateway",
        (col("unmapped") > 0).alias("unmapped"),
        "gaps",
        "missing_polls",
        "inconsistent_months",
        "resets",
    )


def get_store_counts(gateways: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row with the counts of gateways, readings and successful readings."""
    success_count = count_if(is_successful_poll())
    counts = readings.agg(
        count("*").alias("readings"), success_count.alias("readings_ok")
    )
    return counts.select(row_count_subquery(gateways).alias("gateways"), "*")
