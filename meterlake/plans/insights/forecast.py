"""Hourly load forecasts per gateway, using a seasonal profile with shrinkage.

A gateway's forecast is its mean load for the local hour and day type, shrunk towards that hour's
mean over all days, which is in turn shrunk towards the gateway's overall mean. Hours with sparse
history therefore fall back smoothly, and fitting is a single aggregation.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    when,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.tariff import is_day_off, with_tariff
from meterlake.plans.dimensions import has_address, is_successful_poll, mean_power
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store
from meterlake.tables import ADDRESS_KEY, Table

LOAD_MODEL = Table(
    "gateway_load_model",
    """gateway_id bigint, baseline_kw double,
    hours map<int, struct<workday_kw: double, day_off_kw: double>>""",
)
FORECAST_ERRORS = Table(
    "gateway_forecast_errors",
    "hours bigint, forecast_rmse_kw double, baseline_rmse_kw double",
)

# Weight of the prior (the coarser-grained mean), in pseudo-observations.
HOUR_PRIOR_WEIGHT = 4
DAY_TYPE_PRIOR_WEIGHT = 20


def _with_local_hour(hourly_df: DataFrame) -> DataFrame:
    return with_tariff(hourly_df, "hour_utc").select(
        *hourly_df.columns, "local_hour", is_day_off("local_date").alias("is_day_off")
    )


def compute_hourly_loads(readings: DataFrame) -> DataFrame:
    """Return ``actual_kw`` per gateway and UTC hour, as the sum of each unit's mean power."""
    loads = (
        readings.filter(
            is_successful_poll() & has_address() & col("power_kw").isNotNull()
        )
        .groupBy(*ADDRESS_KEY, clock.floor_time("ts_utc", clock.HOUR).alias("hour_utc"))
        .agg(mean_power().alias("unit_kw"))
        .groupBy("gateway_id", "hour_utc")
        .agg(F.sum("unit_kw").alias("actual_kw"))
    )
    return _with_local_hour(loads)


def _shrink_to_prior(prefix: str, prior: Column, weight: int) -> Column:
    return (col(f"{prefix}_sum") + weight * prior) / (col(f"{prefix}_count") + weight)


def fit(loads: DataFrame) -> DataFrame:
    """Fit the seasonal model and return one `LOAD_MODEL` row per gateway."""
    day_filters = {
        "all": lit(True),
        "workday": ~col("is_day_off"),
        "day_off": col("is_day_off"),
    }
    load = col("actual_kw")
    hourly_stats = loads.groupBy("gateway_id", "local_hour").agg(
        *(
            coalesce_zero(F.sum(when(cond, load))).alias(f"{name}_sum")
            for name, cond in day_filters.items()
        ),
        *(count_if(cond).alias(f"{name}_count") for name, cond in day_filters.items()),
    )
    gateway_window = Window.partitionBy("gateway_id")
    baseline = F.sum("all_sum").over(gateway_window) / F.sum("all_count").over(
        gateway_window
    )
    hour_mean = _shrink_to_prior("all", col("baseline_kw"), HOUR_PRIOR_WEIGHT)
    day_type_means = struct(
        _shrink_to_prior("workday", hour_mean, DAY_TYPE_PRIOR_WEIGHT).alias(
            "workday_kw"
        ),
        _shrink_to_prior("day_off", hour_mean, DAY_TYPE_PRIOR_WEIGHT).alias(
            "day_off_kw"
        ),
    )
    return (
        hourly_stats.withColumn("baseline_kw", baseline)
        .groupBy("gateway_id")
        .agg(
            F.max("baseline_kw").alias("baseline_kw"),
            map_from_entries(collect_list(struct("local_hour", day_type_means))).alias(
                "hours"
            ),
        )
    )


def predict(model: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Add ``baseline_kw`` and ``forecast_kw`` to hourly rows, dropping gateways not in the model."""
    day_type_means = col("hours")[col("local_hour")]
    seasonal = when(col("is_day_off"), day_type_means["day_off_kw"]).otherwise(
        day_type_means["workday_kw"]
    )
    forecast = coalesce(seasonal, "baseline_kw")
    return (
        hourly_df.join(model, "gateway_id")
        .withColumn("forecast_kw", forecast)
        .drop("hours")
    )


def outlook(model: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast each modelled gateway's hourly load for ``days`` UTC days from ``first_day``."""
    if days < 1:
        raise ValueError(f"a forecast covers at least one day, got {days}")
    hour_offsets = explode(sequence(lit(0), lit(24 * days - 1)))
    hour_utc = clock.timestamp_literal(first_day) + clock.interval_seconds(
        col("hour_no") * clock.HOUR
    )
    hourly_df = model.select("gateway_id", hour_offsets.alias("hour_no"))
    hourly_df = _with_local_hour(hourly_df.withColumn("hour_utc", hour_utc))
    return predict(model, hourly_df).select("gateway_id", "hour_utc", "forecast_kw")


def backtest(store: Store, readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit on the hours before ``cutoff``, forecast the rest, and save the model and error metrics."""
    loads = checkpoint_reliably(compute_hourly_loads(readings))
    is_training = col("hour_utc") < clock.timestamp_literal(cutoff)
    with store.transaction():
        store.replace(LOAD_MODEL, fit(loads.filter(is_training)))
        forecasts = predict(store.read(LOAD_MODEL), loads.filter(~is_training))
        rmse_columns = (
            sqrt(avg((col(f"{name}_kw") - col("actual_kw")) ** 2)).alias(
                f"{name}_rmse_kw"
            )
            for name in ("forecast", "baseline")
        )
        store.replace(
            FORECAST_ERRORS, forecasts.agg(count("*").alias("hours"), *rmse_columns)
        )
    return forecasts.select(
        "gateway_id", "hour_utc", "actual_kw", "baseline_kw", "forecast_kw"
    )
