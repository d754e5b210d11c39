"""Predict which meters of a gateway are connected to the same phase, based on their voltages.

Meters on the same phase have matching, correlated voltages. A naive Bayes classifier with pooled
variance is trained on the manually entered phase labels. Training needs only sums, so each gateway
can be scored by a leave-one-gateway-out model: the global sums minus its own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    upper,
    when,
    xxhash64,
)

from meterlake.functions import clock
from meterlake.functions.amounts import coalesce_zero, total
from meterlake.functions.text import trimmed
from meterlake.operators.joins import lookup, salted_join
from meterlake.operators.series import add_previous_reading
from meterlake.operators.sizing import compute_partition_count
from meterlake.operators.slices import SLICE_COLUMN, assign_slices
from meterlake.plans.dimensions import is_successful_poll
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store
from meterlake.tables import READING_ORDER, Table, to_ddl

PHASE_ACCURACY = Table(
    "phase_accuracy", "labelled_pairs bigint, accuracy double, majority_accuracy double"
)

PHASES = ("L1", "L2", "L3")
MIN_SHARED_INSTANTS = 50

_FEATURES = ("correlation", "agreement")
_CLASSES = {"same": True, "other": False}
# Variance smoothing: stops a feature that is constant in a small sample from dominating the score.
_VARIANCE_FLOOR = 0.001
_PAIR_KEY = ["meter_a", "meter_b", "gateway_id"]
_TILE_KEY = ["gateway_id", SLICE_COLUMN, "low_block", "high_block"]
_SUM_COLUMNS = (
    "instants",
    "sum_a",
    "sum_b",
    "squares_a",
    "squares_b",
    "products",
    "moves",
    "same_moves",
)
# Together these limit a matrix to about 100 MB, even if no two meters share a timestamp.
_BLOCK_METERS, _SLICE_ROWS = 64, 100_000


def _assign_meter_blocks(meters: DataFrame, block_size: int) -> DataFrame:
    """Hash each gateway's meters into blocks of about ``block_size``. Most gateways need only one."""
    gateway_meters = meters.where(col("gateway_id").isNotNull()).select(
        "meter_id", "gateway_id"
    )
    block_counts = gateway_meters.groupBy("gateway_id").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    block = pmod(xxhash64("meter_id"), col("blocks"))
    with_counts = salted_join(
        gateway_meters, block_counts, ["gateway_id"], "inner", spread_by=["meter_id"]
    )
    return with_counts.withColumn("block", block)


def _prepare_voltages(
    readings: DataFrame, meter_blocks: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``millivolts`` and the ``direction`` of change for each meter and timestamp."""
    millivolts = (col("volt_v") * 1000).cast("double")
    voltages = readings.where(is_successful_poll() & col("volt_v").isNotNull())
    voltages = voltages.select(
        "meter_id", *READING_ORDER, millivolts.alias("millivolts")
    )
    with_blocks = lookup(voltages, meter_blocks, ["meter_id"], "inner")
    month = unix_date(trunc(clock.utc_day(), "month"))
    deduplicated = (
        assign_slices(
            with_blocks,
            ["gateway_id"],
            month,
            clock.epoch_micros("ts_utc"),
            _SLICE_ROWS,
        )
        # Duplicates are rare, so partial aggregation before the shuffle would only waste memory.
        .repartition(num_partitions, "meter_id", SLICE_COLUMN)
        .groupBy(*meter_blocks.columns, SLICE_COLUMN, "ts_utc")
        .agg(
            F.min("reading_id").alias("reading_id"),
            min_by("millivolts", "reading_id").alias("millivolts"),
        )
    )
    direction = signum(col("millivolts") - col("previous.millivolts"))
    return add_previous_reading(deduplicated, ["meter_id"], ["millivolts"]).withColumn(
        "direction", direction
    )


def _compute_pair_sums(voltages: DataFrame, num_partitions: int) -> DataFrame:
    """Compute `_SUM_COLUMNS` over each meter pair's shared timestamps, per gateway time slice.

    A tile holds one slice's voltages for two blocks of meters as a timestamps-by-meters matrix.
    Matrix products compute all its sums at once, without materializing a row per pair of readings.
    """
    sum_names = _SUM_COLUMNS
    schema = to_ddl(
        dict.fromkeys(_PAIR_KEY, "bigint") | dict.fromkeys(_SUM_COLUMNS, "double")
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def compute_tile_sums(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        gateway_id, _, low_block, high_block = key
        meter_ids, col_idx = np.unique(pdf.meter_id, return_inverse=True)
        timestamps, row_idx = np.unique(pdf.ts_utc, return_inverse=True)

        def to_matrix(values: pd.Series | int) -> np.ndarray:
            matrix = np.zeros((len(timestamps), len(meter_ids)))
            matrix[row_idx, col_idx] = values
            return matrix

        observed = to_matrix(1)
        millivolts = to_matrix(pdf.millivolts)
        has_direction = to_matrix(pdf.direction.notna())
        direction = to_matrix(pdf.direction.fillna(0))
        counts = observed.T @ observed
        totals = millivolts.T @ observed
        squares = (millivolts * millivolts).T @ observed
        sums = (counts, totals, totals.T, squares, squares.T, millivolts.T @ millivolts)
        sums += (has_direction.T @ has_direction, direction.T @ direction)

        block_ids = pdf.groupby("meter_id").block.first().to_numpy()
        in_tile = block_ids[:, None] + block_ids == low_block + high_block
        a, b = np.nonzero(np.triu((counts > 0) & in_tile, 1))
        pairs = {
            "meter_a": meter_ids[a],
            "meter_b": meter_ids[b],
            "gateway_id": gateway_id,
        }
        return pd.DataFrame(
            pairs | {name: values[a, b] for name, values in zip(sum_names, sums)}
        )

    return (
        voltages.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *(
                "gateway_id",
                SLICE_COLUMN,
                "block",
                "meter_id",
                "ts_utc",
                "millivolts",
                "direction",
            ),
            least("block", "other").alias("low_block"),
            greatest("block", "other").alias("high_block"),
        )
        .repartition(num_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInPandas(compute_tile_sums, schema)
    )


def compute_pair_features(
    readings: DataFrame, meters: DataFrame, block_size: int = _BLOCK_METERS
) -> DataFrame:
    """Compute voltage correlation and direction agreement for pairs with enough shared timestamps.

    Features are cast to decimal so that their sums are exact.
    """
    count = col("instants")
    sum_a = col("sum_a")
    sum_b = col("sum_b")
    covariance = count * col("products") - sum_a * sum_b
    variance_a = count * col("squares_a") - sum_a * sum_a
    variance_b = count * col("squares_b") - sum_b * sum_b
    has_variance = (variance_a > 0) & (variance_b > 0)
    features = {
        "correlation": when(has_variance, covariance / sqrt(variance_a * variance_b)),
        "agreement": try_divide("same_moves", "moves"),
    }
    num_partitions = compute_partition_count(readings)
    return (
        _compute_pair_sums(
            _prepare_voltages(
                readings, _assign_meter_blocks(meters, block_size), num_partitions
            ),
            num_partitions,
        )
        .groupBy(*_PAIR_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .where(count >= MIN_SHARED_INSTANTS)
        .select(
            *_PAIR_KEY,
            count.cast("bigint").alias("shared_instants"),
            *(
                coalesce_zero(features[name]).cast("decimal(8,6)").alias(name)
                for name in _FEATURES
            ),
        )
    )


def _with_labels(pairs: DataFrame, meters: DataFrame) -> DataFrame:
    phase = upper(trimmed("phase"))
    phases = meters.select("meter_id", when(phase.isin(*PHASES), phase))
    for side in "ab":
        pairs = pairs.join(
            phases.toDF(f"meter_{side}", f"phase_{side}"), f"meter_{side}"
        )
    return pairs.withColumn("labelled_same", col("phase_a") == col("phase_b"))


def _build_training_aggregates() -> dict[str, Column]:
    aggregates = {}
    for label, value in _CLASSES.items():
        in_class = col("labelled_same") == value
        aggregates[f"{label}_count"] = count_if(in_class)
        for name in _FEATURES:
            feature = when(in_class, col(name))
            aggregates[f"{label}_{name}"] = coalesce_zero(F.sum(feature))
            aggregates[f"{label}_{name}_squared"] = coalesce_zero(
                F.sum(feature * feature)
            )
    return aggregates


def _same_phase_probability() -> Column:
    """Return a pair's same-phase probability from its features and `_build_training_aggregates`."""
    same_count, other_count = (col(f"{label}_count") for label in _CLASSES)

    def log_likelihood_ratio(name: str) -> Column:
        means = [col(f"{label}_{name}") / col(f"{label}_count") for label in _CLASSES]
        within_class_scatter = total(
            col(f"{label}_{name}_squared") - col(f"{label}_{name}") * mean
            for label, mean in zip(_CLASSES, means)
        )
        pooled_variance = (
            within_class_scatter / (same_count + other_count) + _VARIANCE_FLOOR
        )
        return (means[0] - means[1]) * (col(name) - total(means) / 2) / pooled_variance

    log_odds = log(same_count / other_count) + total(
        map(log_likelihood_ratio, _FEATURES)
    )
    return when(
        (same_count > 0) & (other_count > 0), 1 / (1 + exp(-log_odds))
    ).otherwise(0.0)


def score_pairs(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Score each meter pair with a model trained only on labels from other gateways."""
    pairs = checkpoint_reliably(
        _with_labels(compute_pair_features(readings, meters), meters)
    )
    aggregates = [
        expr.alias(name) for name, expr in _build_training_aggregates().items()
    ]
    leave_one_out_sums = {
        name: (col("everywhere")[name] - col(name)).cast("double")
        for name in _build_training_aggregates()
    }
    models = (
        pairs.groupBy("gateway_id")
        .agg(*aggregates)
        .withColumn("everywhere", pairs.agg(struct(*aggregates)).scalar())
        .withColumns(leave_one_out_sums)
    )
    return (
        salted_join(pairs, models, ["gateway_id"], "inner", spread_by=_PAIR_KEY)
        .select(
            *_PAIR_KEY,
            "shared_instants",
            "labelled_same",
            _same_phase_probability().alias("score"),
        )
        .withColumn("predicted_same", col("score") >= 0.5)
    )


def evaluate_phase_model(
    store: Store, readings: DataFrame, meters: DataFrame
) -> DataFrame:
    """Return the `score_pairs` result and save its accuracy alongside a majority-class baseline."""
    predictions = score_pairs(readings, meters)
    same_phase_ratio = avg(col("labelled_same").cast("int"))
    metrics = predictions.agg(
        F.count("labelled_same").alias("labelled_pairs"),
        avg((col("labelled_same") == col("predicted_same")).cast("int")).alias(
            "accuracy"
        ),
        greatest(same_phase_ratio, 1 - same_phase_ratio).alias("majority_accuracy"),
    )
    store.replace(PHASE_ACCURACY, metrics)
    return predictions
