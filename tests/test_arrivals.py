"""Tests for the jobs that compare readings with earlier arrivals, on multi-partition batches."""

import re
from datetime import date, datetime, timedelta

import pytest

from meterlake import Store
from meterlake.operators.series import with_max_so_far
from meterlake.streaming import arrivals
from tests.rows import get_physical_plan, reading, make_readings_df, values

START = datetime(2026, 4, 6)


@pytest.fixture
def sorting_tasks(monkeypatch):
    """Record the number of partitions used to sort each batch."""
    partition_counts = []

    def spy_with_max_so_far(*args):
        df = with_max_so_far(*args)
        partition_counts.extend(
            map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)))
        )
        return df

    monkeypatch.setattr(arrivals, "with_max_so_far", spy_with_max_so_far)
    return partition_counts


def test_large_counter_batch_uses_more_sort_partitions(
    small_task_spark, tmp_path, sorting_tasks
):
    store = Store.create(small_task_spark, tmp_path / "store")
    reading_rows = [
        reading(START + timedelta(minutes=minute), minute) for minute in range(150)
    ]
    arrivals.LIVE_ENERGY.apply(store, make_readings_df(small_task_spark, *reading_rows))
    assert values(store.read(arrivals.DAILY_ENERGY)) == [
        (1, 1, date(2026, 4, 6), 149, 149, 0, 0)
    ]
    assert sorting_tasks == [16]


def test_detects_late_reading_across_partitions(
    small_task_spark, tmp_path, sorting_tasks
):
    store = Store.create(small_task_spark, tmp_path / "store")
    reading_rows = [
        reading(START + timedelta(minutes=minute)) for minute in [*range(199), 0]
    ]
    arrivals.LATE_ARRIVALS.apply(
        store, make_readings_df(small_task_spark, *reading_rows)
    )
    assert values(store.read(arrivals.LATE_READINGS), "reading_id", "lag_sec") == [
        (200, 198 * 60)
    ]
    assert sorting_tasks == [21]
