"""Tests for skew-safe operators against brute-force results, using small- and large-table plans."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from meterlake.operators import ordering, series
from meterlake.operators.components import connected_components
from meterlake.operators.counters import summarize_slices, aggregate_steps
from meterlake.operators.joins import lookup
from meterlake.operators.slices import (
    SLICE_COLUMN,
    SLICE_ROWS_SETTING,
    assign_slices,
    assign_slices_by_reading_id,
    sliced_by_time,
)
from tests.rows import get_physical_plan, reading, make_readings_df, values

KEY = ["meter_id"]


@pytest.fixture(scope="module")
def rows():
    """Skewed readings (half from one meter) with duplicate timestamps, null keys and counters."""
    rng = Random(11)
    return [
        reading(
            datetime(2026, 1, 1) + timedelta(hours=3 * rng.randrange(40)),
            rng.choice([None, *range(6)]),
            reading_id=i * 7,
            meter_id=rng.choice([1, 1, 1, 2, 3, None]),
            ok=rng.choice([0, 1, 1, 1]),
        )
        for i in range(400)
    ]


def group_sorted_by_meter(rows):
    by_meter = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["ts_utc"], row["reading_id"])):
        by_meter[row["meter_id"]].append(row)
    return by_meter.values()


def consecutive_pairs(rows, deduplicate_first_timestamp):
    for first, *rest in group_sorted_by_meter(rows):
        if deduplicate_first_timestamp:
            rest = [row for row in rest if row["ts_utc"] > first["ts_utc"]]
        yield from pairwise([first, *rest])


@pytest.mark.parametrize("once", [False, True])
def test_add_previous_reading_matches_brute_force(any_spark, rows, once):
    expected = dict.fromkeys(row["reading_id"] for row in rows)
    expected |= {
        row["reading_id"]: prev["reading_id"]
        for prev, row in consecutive_pairs(rows, once)
    }
    result_df = series.add_previous_reading(
        make_readings_df(any_spark, *rows), KEY, ["reading_id"], once
    )
    assert values(result_df, "reading_id", "previous.reading_id") == sorted(
        expected.items()
    )


@pytest.mark.parametrize("once", [False, True])
def test_previous_reading_filter_applies_across_slice_boundaries(any_spark, rows, once):
    expected = [
        (row["reading_id"], prev["reading_id"])
        for prev, row in consecutive_pairs(rows, once)
        if row["ok"] < prev["ok"]
    ]
    is_new_failure = col("ok") < col("previous.ok")
    df = make_readings_df(any_spark, *rows)
    result_df = series.add_previous_reading(
        df, KEY, ["reading_id", "ok"], once, where=is_new_failure
    )
    assert values(result_df, "reading_id", "previous.reading_id") == sorted(expected)


@pytest.mark.parametrize("once", [False, True])
def test_aggregate_steps_matches_brute_force(any_spark, rows, once):
    expected = {(row["meter_id"], row["ok"]): (0, 0, 0) for row in rows}
    for prev, row in consecutive_pairs(rows, once):
        if None not in (prev["kwh_import"], row["kwh_import"]):
            delta = row["kwh_import"] - prev["kwh_import"]
            total, steps, decreases = expected[key := (row["meter_id"], row["ok"])]
            expected[key] = (
                total + max(delta, 0),
                steps + (delta >= 0),
                decreases + (delta < 0),
            )
    totals = aggregate_steps(
        make_readings_df(any_spark, *rows), KEY, ["ok"], first_instant_once=once
    )
    assert {
        (r.meter_id, r.ok): (r.rise, r.steps, r.falls) for r in totals.collect()
    } == expected


@pytest.mark.parametrize("max_gap", [None, 3 * 3600])
def test_consecutive_runs_span_slice_boundaries(any_spark, rows, max_gap):
    expected = []
    for meter_rows in group_sorted_by_meter(rows):
        times = [None, *(row["ts_utc"] for row in meter_rows), None]
        run_ids = [0]
        for prev, row in pairwise(meter_rows):
            exceeds_gap = (
                max_gap and (row["ts_utc"] - prev["ts_utc"]).total_seconds() > max_gap
            )
            run_ids.append(run_ids[-1] + bool(exceeds_gap or row["ok"] != prev["ok"]))
        for _, group in groupby(range(len(meter_rows)), run_ids.__getitem__):
            indices = list(group)
            first, last = indices[0], indices[-1]
            if meter_rows[first]["ok"]:
                boundary_times = (
                    times[first],
                    times[first + 1],
                    times[last + 1],
                    times[last + 2],
                )
                expected.append(
                    (meter_rows[first]["reading_id"], len(indices), *boundary_times)
                )
    df = make_readings_df(any_spark, *rows)
    runs_df = series.find_consecutive_runs(
        df, KEY, col("ok") == 1, {"ok": F.sum}, max_gap
    )
    columns = ["first_reading_id", "ok", "before_ts", "first_ts", "last_ts", "after_ts"]
    assert values(runs_df, *columns) == sorted(expected)


def test_running_max_follows_arrival_order(any_spark, rows):
    keyed_rows = [row for row in rows if row["meter_id"]]
    max_ts, expected = {}, []
    for row in keyed_rows:
        expected.append((row["reading_id"], max_ts.get(row["meter_id"])))
        max_ts[row["meter_id"]] = max(
            row["ts_utc"], max_ts.get(row["meter_id"], datetime.min)
        )
    sliced_df = assign_slices_by_reading_id(
        make_readings_df(any_spark, *keyed_rows), KEY
    )
    result_df = series.with_max_so_far(
        sliced_df, KEY, ["reading_id"], "ts_utc", "newest"
    )
    assert values(result_df, "reading_id", "newest") == expected


def test_skewed_day_is_split_into_even_slices(large_scale_spark):
    burst = [reading(datetime(2026, 1, 1) + timedelta(seconds=n)) for n in range(300)]
    sliced_df = sliced_by_time(make_readings_df(large_scale_spark, *burst), KEY)
    assert max(Counter(values(sliced_df, SLICE_COLUMN)).values()) == 3


def test_burst_within_sparse_day_is_split_into_slices(large_scale_spark):
    seconds = [*range(0, 86_400, 7200), *range(40_000, 40_300)]
    readings = [reading(datetime(2026, 1, 1) + timedelta(seconds=n)) for n in seconds]
    sliced_df = sliced_by_time(make_readings_df(large_scale_spark, *readings), KEY)
    assert max(Counter(values(sliced_df, SLICE_COLUMN)).values()) == 3


def test_duplicate_timestamps_are_sliced_and_reduced_to_boundary_rows(spark):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "100")
    df = make_readings_df(session, *[reading("2026-01-01 10:00", 5)] * 1000)
    sizes_df = sliced_by_time(df, KEY).groupBy(SLICE_COLUMN).count()
    assert max(values(sizes_df, "count")) == 100
    assert (
        summarize_slices(df, KEY, [], first_instant_once=True).count()
        <= 3 * sizes_df.count()
    )
    assert (
        sliced_by_time(df, KEY, tie_break=None).select(SLICE_COLUMN).distinct().count()
        == 1
    )


def test_sampled_boundaries_split_skewed_key_evenly(spark):
    skewed_df = spark.range(300_000).selectExpr("id", "if(id < 100000, 0, id) AS key")
    sliced_df = assign_slices(skewed_df, ["key"], lit(0), col("id"), slice_rows=20_000)
    ranges_df = (
        sliced_df.filter("key = 0").groupBy(SLICE_COLUMN).agg(F.min("id"), F.max("id"))
    )
    starts, ends = zip(*(row[1:] for row in values(ranges_df)))
    assert starts == (0, *(end + 1 for end in ends[:-1])) and ends[-1] == 99_999
    assert max(end - start for start, end in zip(starts, ends)) < 22_000
    assert values(sliced_df.filter("key > 0").select(SLICE_COLUMN).distinct()) == [0]


@pytest.mark.parametrize("keys, is_broadcast", [(10, True), (100_000, False)])
def test_derived_dimension_is_broadcast_based_on_measured_size(
    spark, keys, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    facts = session.range(200_000).selectExpr(
        "id AS reading_id", f"least(id, {keys}) AS meter_id"
    )
    joined_df = lookup(facts, facts.groupBy(*KEY).count(), KEY)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.filter("count > 0").count() == 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(any_spark, rows, how):
    facts = make_readings_df(any_spark, *rows).select("meter_id", "reading_id")
    dimension = any_spark.range(1, 3).selectExpr("id AS meter_id", "id * 10 AS name")
    assert values(lookup(facts, dimension, KEY, how)) == values(
        facts.join(dimension, KEY, how)
    )


def test_global_row_numbers_are_consecutive_across_partitions(any_spark):
    df = any_spark.range(1000).repartition(5)
    actual = values(ordering.add_global_row_number(df, [desc("id")], "place", start=10))
    assert actual == [(i, 1009 - i) for i in range(1000)]
    assert ordering.add_global_row_number(
        df.filter("id < 0"), ["id"], "place"
    ).isEmpty()


def test_row_numbers_per_key_are_consecutive_across_partitions(any_spark):
    df = (
        any_spark.range(500)
        .selectExpr("id", "least(id DIV 10, 2) AS key")
        .repartition(5)
    )
    actual = values(
        ordering.add_row_number_per_key(df, ["key"], ["id"], "place"), "id", "place"
    )
    assert actual == [(i, i - 10 * min(i // 10, 2) + 1) for i in range(500)]


@pytest.mark.parametrize("largest", [90, 2**62])
def test_increasing_ids_preserve_order_of_sparse_sort_keys(spark, largest):
    sort_keys = [(-largest, 2), (5, 1), (5, 3), (largest, 1)]
    df = spark.createDataFrame(sort_keys, "post bigint, item int")
    result_df, next_id = ordering.add_increasing_ids(
        df, ["post", "item"], "id", start=100
    )
    ids = [row[2] for row in values(result_df)]
    assert ids == sorted(set(ids))
    assert 100 <= ids[0] <= ids[-1] < next_id


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = list(range(100, 400))
    Random(2).shuffle(chain)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 700))]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (50, 50)]
    actual = dict(
        values(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    star_component = dict.fromkeys([*range(501, 700), 999], 500)
    assert actual == {2: 1, 3: 1} | dict.fromkeys(range(101, 400), 100) | star_component
