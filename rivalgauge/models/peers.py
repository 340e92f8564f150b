"""Cluster companies by the seasonality of their traffic."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    forall,
    get,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
    zip_with,
)

from rivalgauge.functions.arrays import array_sum
from rivalgauge.functions.dates import shift_month
from rivalgauge.functions.measures import sum_or_zero
from rivalgauge.operators.filters import having, filter_by_months
from rivalgauge.operators.series import period_sums, single_months
from rivalgauge.periods import MonthRange, RunCalendar
from rivalgauge.session import checkpoint
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table

YEAR = 12

# K-means has converged once at most this fraction of companies would be reassigned.
SETTLED_SHARE = 0.005
MAX_PASSES = 1000

# A clustering is a poor fit if within-cluster variance exceeds this fraction of total variance.
LOOSE_SHARE = 0.75

# Round the centroids so that results do not depend on the summation order across tasks.
MEAN_DECIMALS = 13
SAME_PROFILE = 1e-24

Profile = list[float]


def seasonal_peer_groups(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE, groups: int = 4
) -> DataFrame:
    """Cluster companies with similar seasonality, so that growth can be compared among peers.

    A company's profile is each month's share of its annual visits; all twelve months must have
    visits. `distance` is the Euclidean distance from the profile to its cluster's centroid.
    """
    months = MonthRange.ending(RunCalendar(run_date).report_month, YEAR)
    traffic = having(
        filter_by_months(read_table(spark, inputs, "traffic_data"), months), "company"
    )
    profiles = checkpoint(
        period_sums(traffic, ["company"], "visits", single_months(months))
        .filter(forall("sums", lambda visits: visits > 0))
        .withColumn("visits", array_sum(col("sums"), "bigint"))
        .select(
            "company",
            "visits",
            (array_position("sums", array_max("sums")) - 1).cast("int").alias("peak"),
            transform("sums", lambda visits: visits / col("visits")).alias("profile"),
        )
    )
    return _cluster_profiles(profiles, groups).select(
        "company",
        "visits",
        shift_month(lit(months.first), col("peak")).alias("peak_month"),
        (col("group") + 1).alias("peer_group"),
        sqrt("squared_distance").alias("distance"),
    )


def _cluster_profiles(profiles: DataFrame, groups: int) -> DataFrame:
    """Run k-means with deterministic initialization, so results do not depend on partitioning.

    Clusters are first initialized by each company's peak season. If the fit is poor, as when
    spikes outweigh seasonality, farthest-point initialization is also tried and the result with
    the lower inertia is returned.
    """

    def compute_inertia(clustered: DataFrame) -> float:
        return clustered.select(sum_or_zero("squared_distance")).first()[0]

    by_season = _k_means(profiles, (col("peak") * groups / YEAR).cast("int"), groups)
    variance = sum(var_pop(col("profile")[month]) for month in range(YEAR))
    is_poor_fit = by_season.select(
        avg("squared_distance") > LOOSE_SHARE * variance
    ).first()[0]
    if not is_poor_fit:
        return by_season
    return min(by_season, _k_means(profiles, lit(0), groups), key=compute_inertia)


def _k_means(profiles: DataFrame, group: Column, groups: int) -> DataFrame:
    """Run Lloyd's algorithm from the initial assignment `group`.

    Adds each row's final `group` and its `squared_distance` to that cluster's centroid.
    """
    centroids, _ = _compute_centroids(profiles, group, group)
    iteration = 0
    while centroids:
        iteration += 1
        if iteration > MAX_PASSES:
            raise RuntimeError(
                f"the peer groups have not settled in {MAX_PASSES} passes"
            )
        reseeded = _reseed_empty_clusters(profiles, centroids, groups)
        next_group = _nearest_centroid(reseeded)["group"]
        next_centroids, reassigned_share = _compute_centroids(
            profiles, next_group, group
        )
        if reassigned_share <= SETTLED_SHARE and len(reseeded) == len(centroids):
            break
        group, centroids = next_group, next_centroids
    distances = array(
        *(_squared_distance(centroids.get(cluster_id)) for cluster_id in range(groups))
    )
    clustered = profiles.withColumn("group", group)
    return clustered.withColumn("squared_distance", get(distances, "group"))


def _compute_centroids(
    profiles: DataFrame, group: Column, before: Column
) -> tuple[dict, float]:
    """Return each cluster's centroid and the share of rows where `group` differs from `before`."""
    mean = array(*(avg(col("profile")[month]) for month in range(YEAR)))
    rows = (
        profiles.withColumn("group", group)
        .groupBy("group")
        .agg(
            mean.alias("mean"),
            count("*").alias("size"),
            count_if(col("group") != before).alias("moved"),
        )
        .collect()
    )
    centroids = {
        row.group: [round(share, MEAN_DECIMALS) for share in row.mean] for row in rows
    }
    return centroids, sum(row.moved for row in rows) / max(
        1, sum(row.size for row in rows)
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: dict[int, Profile], groups: int
) -> dict[int, Profile]:
    """Reseed each empty cluster with the profile farthest from its nearest centroid.

    A cluster stays empty if every profile already coincides with a centroid.
    """
    reseeded = dict(centroids)
    for cluster_id in sorted(set(range(groups)) - set(centroids)):
        distance = _nearest_centroid(reseeded)["distance"]
        farthest = profiles.select(
            F.max(struct(distance.alias("gap"), "profile"))
        ).first()[0]
        if farthest.gap > SAME_PROFILE:
            reseeded[cluster_id] = farthest.profile
    return reseeded


def _nearest_centroid(centroids: dict[int, Profile]) -> Column:
    candidates = [
        struct(
            _squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("group"),
        )
        for cluster_id, centroid in sorted(centroids.items())
    ]
    return array_min(array(*candidates))


def _squared_distance(centroid: Profile | None) -> Column:
    centroid_col = lit(centroid).cast("array<double>")
    return array_sum(
        zip_with("profile", centroid_col, lambda x, y: (x - y) ** 2), "double"
    )
