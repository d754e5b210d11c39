"""K-means clustering of meters by their hourly load profile in local time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from meterlake.functions.amounts import coalesce_zero
from meterlake.functions.tariff import with_tariff
from meterlake.plans.dimensions import is_charging, is_successful_poll, mean_power
from meterlake.session import checkpoint_reliably
from meterlake.sources.store import Store
from meterlake.tables import Table

MEAN_PROFILES = Table(
    "mean_load_profiles", "cluster_no int, meters bigint, profile array<double>"
)

NUM_CLUSTERS = 4
# Stop iterating once at most this fraction of meters would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01

_HOURS = range(24)

Centroids = dict[int, list[float]]


def _sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Return mean power by local hour, normalized to sum to 1, for each meter that has charged."""
    valid_readings = readings.filter(
        is_successful_poll() & col("meter_id").isNotNull() & col("power_kw").isNotNull()
    )
    hourly_stats = (
        with_tariff(valid_readings)
        .groupBy("meter_id", "local_hour")
        .agg(
            mean_power().alias("mean_kw"),
            count("*").alias("readings"),
            F.max("power_kw").alias("power_kw"),
        )
    )
    power_by_hour = map_from_entries(collect_list(struct("local_hour", "mean_kw")))
    hours = sequence(lit(_HOURS[0]), lit(_HOURS[-1]))
    return (
        hourly_stats.groupBy("meter_id")
        .agg(
            power_by_hour.alias("by_hour"),
            F.sum("readings").alias("readings"),
            F.max("power_kw").alias("power_kw"),
        )
        .filter(is_charging())
        .withColumn(
            "means", transform(hours, lambda hour: coalesce_zero(col("by_hour")[hour]))
        )
        .withColumn("day_total", _sum("means"))
        .select(
            "meter_id",
            "readings",
            transform("means", lambda mean: mean / col("day_total")).alias("profile"),
        )
    )


def _squared_distance(centroid: list[float]) -> Column:
    centroid_col = expr(f"array({', '.join(f'{value!r}D' for value in centroid)})")
    return _sum(zip_with("profile", centroid_col, lambda x, y: (x - y) * (x - y)))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` and ``cluster_no`` of the nearest centroid."""
    candidates = (
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in centroids.items()
    )
    return array_min(array(*candidates))


def _compute_centroids(
    profiles: DataFrame, assignment: Column, *extra_aggregates: Column
) -> DataFrame:
    centroid = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
    clusters = profiles.groupBy(assignment.alias("cluster_no"))
    return clusters.agg(
        count("*").alias("meters"), centroid.alias("profile"), *extra_aggregates
    )


def _seed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Seed each empty cluster with the profile farthest from its nearest centroid.

    Stops early if every profile already coincides with a centroid.
    """
    centroids = dict(centroids)
    for cluster_no in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        farthest = profiles.agg(F.max(struct(distance, "profile"))).first()[0]
        if farthest.distance < 1e-24:
            break
        centroids[cluster_no] = farthest.profile
    return centroids


def _fit_kmeans(profiles: DataFrame) -> tuple[Column, Centroids]:
    """Run Lloyd's algorithm, initially assigning meters by the quarter of the day they peak in.

    This initialization is deterministic and interpretable, and no iteration can increase the
    cost. Each iteration is one aggregation that collects only per-cluster results.
    """
    peak_hour = array_position("profile", array_max("profile")) - 1
    assignment = floor(peak_hour * NUM_CLUSTERS / len(_HOURS)).cast("int")
    centroids = {
        row.cluster_no: row.profile
        for row in _compute_centroids(profiles, assignment).collect()
    }
    while centroids:
        seeded_centroids = _seed_empty_clusters(profiles, centroids)
        new_assignment = _nearest_centroid(seeded_centroids)["cluster_no"]
        reassigned_count = count_if(new_assignment != assignment).alias("moved")
        rows = _compute_centroids(profiles, new_assignment, reassigned_count).collect()
        meter_count = sum(row.meters for row in rows)
        has_converged = (
            sum(row.moved for row in rows) <= CONVERGENCE_THRESHOLD * meter_count
        )
        if has_converged and len(seeded_centroids) == len(centroids):
            break
        assignment, centroids = new_assignment, {
            row.cluster_no: row.profile for row in rows
        }
    return assignment, centroids


def cluster_meters(store: Store, readings: DataFrame) -> DataFrame:
    """Save the centroids and return each meter's cluster and squared distance to its centroid."""
    profiles = checkpoint_reliably(compute_load_profiles(readings))
    assignment, centroids = _fit_kmeans(profiles)
    store.replace(MEAN_PROFILES, _compute_centroids(profiles, assignment))
    distances = (
        when(col("cluster_no") == n, _squared_distance(centroid))
        for n, centroid in centroids.items()
    )
    return profiles.withColumn("cluster_no", assignment).select(
        "meter_id",
        "readings",
        "cluster_no",
        coalesce(*distances, lit(0.0)).alias("distance"),
    )
