"""Tests for sketches and ML models against brute-force results and held-out data."""

import math
import re
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from meterlake import Store
from meterlake.functions.clock import timestamp_literal
from meterlake.plans.insights import (
    anomalies,
    forecast,
    phases,
    profiles,
    sessions,
    sketches,
)
from meterlake.tables import METERS, READINGS
from tests.rows import (
    meter,
    make_meters_df,
    get_physical_plan,
    reading,
    make_readings_df,
    values,
)

START = datetime(2026, 3, 2)
CUTOFF = datetime(2026, 3, 31)


@pytest.fixture(scope="module")
def fleet(spark, fleet_dir):
    return Store.open(spark, fleet_dir).read(READINGS)


@pytest.fixture(scope="module")
def table(fleet_dir):
    """The fleet readings as a pandas DataFrame, with a local timestamp column."""
    pdf = pd.read_parquet(f"{fleet_dir}/readings.parquet")
    local_ts = pdf.ts_utc.dt.tz_localize("UTC").dt.tz_convert("Europe/Madrid")
    return pdf.astype({"volt_v": float, "power_kw": float}).assign(local=local_ts)


def test_session_spans_midnight_and_ends_at_long_gap(spark):
    times = ["01 23:00", "01 23:30", "02 01:00", "02 02:30:01"]
    readings = [
        reading(f"2026-03-{time}", kwh, power_kw=kw)
        for time, kw, kwh in zip(times, (0.5, 3, 7, 4), (10, 11, 15, 23))
    ]
    sessions_df = sessions.sessionize_readings(
        make_readings_df(spark, *readings), make_meters_df(spark, meter(multiplier=2))
    )
    columns = ["first_reading_id", "readings", "peak_kw", "energy_kwh"]
    assert values(sessions_df, *columns) == [(2, 2, 7, 10), (4, 1, 4, 16)]


def test_voltage_quantile_rank_error_is_within_one_percent(fleet, table):
    valid = table[table.ok == 1].dropna(subset=["gateway_id", "volt_v"])
    groups = valid.groupby(
        [valid.gateway_id, valid.local.dt.year, valid.local.dt.month]
    ).volt_v
    actual = sketches.estimate_voltage_quantiles(fleet).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        volts = np.sort(
            groups.get_group((row.gateway_id, row.bill_year, row.bill_month))
        )
        assert row.samples == len(volts)
        assert (float(row.volt_min), float(row.volt_max)) == (volts[0], volts[-1])
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(volts == float(row[name])) + 1
            assert np.abs(ranks - quantile * len(volts)).min() <= 0.01 * len(volts) + 1


def test_charger_counts_are_within_five_percent_and_merge_across_days(spark):
    readings_df = spark.range(90_000).selectExpr(
        "TIMESTAMP_NTZ '2026-01-29 23:30:00' + make_dt_interval(id DIV 30000) AS ts_utc",
        "id % 50000 DIV 20 AS gateway_id",
        "int(id % 20) AS unit_id",
        "7.0 AS power_kw",
    )
    counts = dict.fromkeys(
        ["2026-01-30", "2026-01-31", "2026-02-01", "2026-02"], (30_000, 30_000)
    )
    exact = counts | {"2026-01": (60_000, 50_000), "all": (90_000, 50_000)}
    actual = values(
        sketches.estimate_active_chargers(readings_df),
        "span",
        "charging_readings",
        "chargers",
    )
    expected = [
        (span, n, pytest.approx(k, rel=0.05)) for span, (n, k) in sorted(exact.items())
    ]
    assert actual == expected
    excluded_readings = [
        reading(START, power_kw=0.5),
        reading(START, power_kw=9, unit_id=None),
    ]
    excluded_df = make_readings_df(spark, *excluded_readings)
    assert values(sketches.estimate_active_chargers(excluded_df)) == [
        ("all", "all", 0, 0)
    ]


def test_clustering_converges_and_is_no_worse_than_peak_hour_baseline(
    store, fleet, table
):
    valid = table[table.ok == 1].dropna(subset=["meter_id", "power_kw"])
    valid = valid[valid.groupby("meter_id").power_kw.transform("max") > 0.5]
    means = (
        valid.power_kw.clip(lower=0)
        .groupby([valid.meter_id, valid.local.dt.hour])
        .mean()
    )
    features = means.unstack(fill_value=0)
    features = features.div(features.sum(axis=1), axis=0)

    result = profiles.cluster_meters(store, fleet).toPandas().sort_values("meter_id")
    assert list(result.meter_id) == list(features.index)
    assert list(result.readings) == list(valid.groupby("meter_id").size())
    labels = result.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = features.groupby(labels).mean().to_numpy()
    distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(result.distance, distances[np.arange(len(labels)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    baseline_residuals = features - features.groupby(
        features.idxmax(axis=1) // 6
    ).transform("mean")
    assert result.distance.sum() <= (baseline_residuals**2).to_numpy().sum() + 1e-9
    stored_profiles = values(
        store.read(profiles.MEAN_PROFILES), "cluster_no", "profile"
    )
    assert np.allclose([profile for _, profile in stored_profiles], centroids)


@pytest.mark.parametrize(
    "hours, clusters", [([0, 1, 2, 3, 3], 4), ([1, 1, 2], 2), ([], 0)]
)
def test_cluster_count_matches_distinct_profile_count(spark, store, hours, clusters):
    times = [START.replace(hour=hour) for hour in hours]
    readings = [
        reading(time, meter_id=n, power_kw=n + 1) for n, time in enumerate(times)
    ]
    clusters_df = profiles.cluster_meters(store, make_readings_df(spark, *readings))
    assert len(set(values(clusters_df, "cluster_no"))) == clusters
    assert values(clusters_df, "distance") == [0] * len(hours)


def test_forecast_outperforms_mean_baseline_on_held_out_days(store, fleet, table):
    valid = table[table.ok == 1].dropna(subset=["gateway_id", "unit_id", "power_kw"])
    keys = [valid.gateway_id, valid.ts_utc.dt.floor("h"), valid.unit_id]
    loads = (
        valid.power_kw.clip(lower=0).groupby(keys).mean().groupby(level=[0, 1]).sum()
    )
    is_train = loads.index.get_level_values(1) < CUTOFF
    baselines = loads[is_train].groupby(level=0).mean()
    held_out = loads[~is_train & loads.index.get_level_values(0).isin(baselines.index)]

    result = forecast.backtest(store, fleet, CUTOFF).toPandas()
    result = result.sort_values(["gateway_id", "hour_utc"])
    assert np.allclose(result.actual_kw, held_out)
    assert np.allclose(result.baseline_kw, baselines[result.gateway_id])
    assert result.forecast_kw.between(0, 1e6).all()
    metrics = store.read(forecast.FORECAST_ERRORS).first()
    assert metrics.forecast_rmse_kw == pytest.approx(
        math.sqrt(((result.forecast_kw - result.actual_kw) ** 2).mean())
    )
    assert metrics.forecast_rmse_kw < metrics.baseline_rmse_kw


def test_forecast_has_no_data_leakage_past_cutoff(store, fleet):
    is_held_out = col("ts_utc") >= timestamp_literal(CUTOFF)
    perturbed_df = fleet.withColumn(
        "power_kw", col("power_kw") + is_held_out.cast("int") * 50
    )
    expected = values(forecast.backtest(store, fleet, CUTOFF), "forecast_kw")
    actual = values(forecast.backtest(store, perturbed_df, CUTOFF), "forecast_kw")
    assert actual == pytest.approx(expected)


def test_forecast_keeps_local_evening_peak_across_dst_transition(spark):
    hours = [START + timedelta(hours=offset) for offset in range(24 * 14)]
    readings = [reading(hour, power_kw=7 if hour.hour == 19 else 0) for hour in hours]
    model = forecast.fit(
        forecast.compute_hourly_loads(make_readings_df(spark, *readings))
    )
    forecast_df = forecast.outlook(model, CUTOFF.date(), days=2)
    assert forecast_df.count() == 48
    expected_peaks = [datetime(2026, 3, 31, 18), datetime(2026, 4, 1, 18)]
    assert values(forecast_df.where("forecast_kw > 1"), "hour_utc") == expected_peaks


def make_three_phase_site(spark, mislabelled_gateway=None):
    """Build four gateways of six meters, two per phase, with independently varying voltages."""
    rng, readings, meters = Random(4), [], []
    for gateway_id in range(4):
        phase_voltages = [[rng.gauss(230, 2) for _ in range(60)] for _ in phases.PHASES]
        for unit in range(6):
            label = (
                " l1 " if gateway_id == mislabelled_gateway else phases.PHASES[unit % 3]
            )
            meters.append(meter(gateway_id=gateway_id, unit_id=unit, phase=label))
            readings += [
                reading(
                    START + timedelta(hours=n),
                    meter_id=len(meters),
                    volt_v=round(volts + rng.random(), 2),
                )
                for n, volts in enumerate(phase_voltages[unit % 3])
            ]
    meters += [meter(gateway_id=0, phase="L1"), meter(gateway_id=None)]
    readings += readings[:5] + [{**row, "meter_id": 25} for row in readings[:49]]
    return make_readings_df(spark, *readings), make_meters_df(spark, *meters)


def test_phase_model_is_trained_without_labels_of_scored_gateway(spark, store):
    scored_df = phases.evaluate_phase_model(store, *make_three_phase_site(spark))
    assert values(scored_df, "shared_instants") == [60] * 4 * 15
    assert values(store.read(phases.PHASE_ACCURACY)) == [(60, 1, 0.8)]

    relabelled_df = phases.score_pairs(
        *make_three_phase_site(spark, mislabelled_gateway=2)
    )
    expected_df, actual_df = (
        df.where("gateway_id = 2") for df in (scored_df, relabelled_df)
    )
    columns = ["meter_a", "meter_b", "score"]
    assert values(actual_df, *columns) == values(expected_df, *columns)
    assert values(actual_df, "labelled_same") == [True] * 15


@pytest.mark.parametrize("block_size", [2, 64])
def test_pair_features_match_brute_force(spark, block_size):
    rng = Random(6)
    readings = [
        reading(
            START + timedelta(days=day),
            meter_id=meter_id,
            volt_v=rng.randrange(225, 235),
        )
        for meter_id in range(1, 8)
        for day in range(80)
        if rng.random() < 0.8
    ]
    volts = pd.DataFrame(readings).pivot(
        index="ts_utc", columns="meter_id", values="volt_v"
    )
    delta_signs = volts.apply(lambda series: np.sign(series.dropna().diff()))
    expected = [
        (
            a,
            b,
            overlap_count,
            volts[a].corr(volts[b]),
            (delta_signs[a] * delta_signs[b]).mean(),
        )
        for a, b in combinations(volts.columns, 2)
        if (overlap_count := (volts[a] + volts[b]).count())
        >= phases.MIN_SHARED_INSTANTS
    ]
    assert 0 < len(expected) < 21

    meters_df = make_meters_df(spark, *[meter()] * 7)
    features_df = phases.compute_pair_features(
        make_readings_df(spark, *readings), meters_df, block_size
    )
    assert np.allclose(values(features_df.drop("gateway_id")), expected, atol=1e-6)


def test_phase_score_is_zero_without_labels_from_other_gateways(spark):
    readings_df, meters_df = make_three_phase_site(spark)
    assert (
        values(
            phases.score_pairs(readings_df, meters_df.where("gateway_id = 1")), "score"
        )
        == [0] * 15
    )


def test_phase_model_outperforms_majority_baseline_on_fleet(
    spark, store, fleet, fleet_dir
):
    phases.evaluate_phase_model(store, fleet, Store.open(spark, fleet_dir).read(METERS))
    metrics = store.read(phases.PHASE_ACCURACY).first()
    assert metrics.accuracy > metrics.majority_accuracy


def test_detects_injected_faults_without_false_positives(spark):
    rng, readings, counter = Random(8), [], 100.0
    # Reading ID -> (expected finding, field overrides, extra counter delta).
    faults = {
        20: ("voltage_deviation", {"volt_v": 195, "current_a": 35.9}, 0),
        40: ("excess_power", {"power_kw": 14, "current_a": 60.9}, 0),
        60: ("reversed_power", {"power_kw": -7}, 0),
        80: ("power_mismatch", {"current_a": 10}, 0),
        100: ("counter_fall", {}, -50),
        120: ("counter_jump", {}, 500),
        140: ("counter_stalled", {}, -1.75),
        160: (None, {"volt_v": None, "power_kw": None, "kwh_import": None}, 0),
    }
    for i in range(200):
        _, overrides, extra_delta = faults.get(i, (None, {}, 0))
        counter += 1.75 + extra_delta
        normal = {
            "volt_v": round(rng.gauss(230, 1), 2),
            "current_a": 30.4,
            "power_kw": 7,
            "pf": 1,
        }
        row = reading(
            START + timedelta(minutes=15 * i), counter, reading_id=i, **normal
        )
        readings.append(row | overrides)

    scores_df = anomalies.score_anomalies(
        make_readings_df(spark, *readings), make_meters_df(spark)
    )
    assert scores_df.count() == 200
    expected = [(i, finding) for i, (finding, *_) in faults.items() if finding]
    assert values(scores_df.where("score >= 1"), "reading_id", "finding") == expected


@pytest.mark.parametrize("instants", [50, 100])
def test_pair_features_partition_count_scales_with_input_size(
    small_task_spark, instants
):
    rows = [
        reading(START + timedelta(hours=hour), meter_id=meter_id, volt_v=230 + hour % 7)
        for hour in range(instants)
        for meter_id in (1, 2)
    ]
    meters_df = make_meters_df(small_task_spark, meter(), meter())
    features_df = phases.compute_pair_features(
        make_readings_df(small_task_spark, *rows), meters_df
    )
    shuffles = re.findall(
        r"partitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(features_df),
    )
    assert set(shuffles) == {
        (key, str(len(rows) // 10 + 1)) for key in ("meter_id", "gateway_id")
    }
    assert values(features_df) == [(1, 2, 1, instants, 1, 1)]
