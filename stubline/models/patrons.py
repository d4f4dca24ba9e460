"""VIP purchase propensity and patron segmentation models based on order history."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    nullif,
    stddev_pop,
    to_date,
    zeroifnull,
)

from stubline import policy
from stubline.functions.dates import is_under_age
from stubline.models.fitting import (
    Features,
    as_vector,
    clamp,
    fit_logistic,
    predict_probability,
    save_row,
    round_fitted_value,
)
from stubline.operators.joins import attach, with_counts
from stubline.plans.sales import orders_with_vip_flag, tickets_per_order
from stubline.session import map_concurrently
from stubline.sources.scratch import checkpoint, materialize
from stubline.sources.tables import Source, Tables, open_tables
from stubline.sources.warehouse import StoredTable, Warehouse

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_KMEANS_SEEDS = (1, 2, 3)

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 1_000_000


def _order_features() -> Features:
    order_date = to_date("ordered_at")
    age = (
        datediff(order_date, nullif("cust_dob", lit(policy.PLACEHOLDER_BIRTH_DATE)))
        / 365.25
    )
    num_vip = col("other_vip")
    num_non_vip = col("other_orders") - col("other_vip")
    return {
        "age_in_decades": clamp(age, 0, 100) / 10,
        "age_unknown": age.isNull(),
        "under_vip_age": coalesce(
            is_under_age("cust_dob", policy.VIP_AGE, order_date), lit(False)
        ),
        # Smooth with a prior of one VIP and three non-VIP orders to down-weight short histories.
        "log_vip_odds": log((num_vip + 1) / (num_non_vip + 3)),
    }


def predict_vip_order(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = policy.TRAINING_CUTOFF,
) -> DataFrame:
    """Return the VIP/VVIP probability and actual outcome for each order on or after ``cutoff``.

    Fits a logistic regression on the patron's age and order history before the cutoff, and saves
    it to ``model/vip_order``. Gender and names are not used. Each training order is excluded from
    its own history features to avoid target leakage.
    """
    tables = open_tables(spark, source)
    is_training = col("ordered_at") < lit(cutoff).cast("timestamp_ntz")
    orders = orders_with_vip_flag(tables).filter(col("ordered_at").isNotNull())
    order_counts = (
        orders.filter(is_training)
        .groupBy("cust_id")
        .agg(F.count("*").alias("orders"), count_if("is_vip").alias("vip"))
    )
    patrons = with_counts(
        tables["patron"].select("cust_id", "cust_dob"), "cust_id", order_counts
    )

    def count_other_orders(count_col: str, includes_current: Column) -> Column:
        return zeroifnull(col(count_col) - includes_current.cast("int"))

    orders = materialize(
        attach(orders, patrons, "cust_id", "left").select(
            "order_id",
            "ordered_at",
            "is_vip",
            "cust_dob",
            count_other_orders("orders", is_training).alias("other_orders"),
            count_other_orders("vip", is_training & col("is_vip")).alias("other_vip"),
        )
    )
    features = _order_features()
    model_table = Warehouse(spark, out_dir).table("model/vip_order")
    fit_logistic(orders.filter(is_training), features, col("is_vip"), model_table)
    return orders.filter(~is_training).select(
        "order_id",
        "is_vip",
        predict_probability(model_table, features).alias("vip_probability"),
    )


def build_purchase_profiles(tables: Tables) -> DataFrame:
    """Return ``cust_id, num_orders, num_tickets, vip_share`` per existing patron with an order."""
    return (
        with_counts(orders_with_vip_flag(tables), "order_id", tickets_per_order(tables))
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("num_orders"),
            F.sum("num_tickets").alias("num_tickets"),
            (count_if("is_vip") / F.count("*")).alias("vip_share"),
        )
        .join(tables["patron"], "cust_id", "left_semi")
    )


def _segment_features() -> Features:
    return {
        "orders": log1p("num_orders"),
        "tickets": log1p("num_tickets"),
        "vip_share": col("vip_share"),
    }


def _standardize_features(means: list[float], stddevs: list[float]) -> Features:
    return {
        name: (value - mean) / stddev if stddev else lit(0.0)
        for (name, value), mean, stddev in zip(
            _segment_features().items(), means, stddevs
        )
    }


def _fit_centroids(
    profiles: DataFrame, features: Features, num_segments: int
) -> list[list[float]]:
    """Return sorted k-means centroids, treating identical profiles as one weighted point."""
    profile_cols = ["num_orders", "num_tickets", "vip_share"]
    distinct_profiles = materialize(profiles.groupBy(profile_cols).count())
    num_partitions = max(
        _MIN_PARTITIONS, distinct_profiles.count() // _POINTS_PER_PARTITION
    )
    # Seeded initialization is reproducible only with deterministic partitioning and row order.
    points = checkpoint(
        distinct_profiles.repartition(num_partitions, *profile_cols)
        .sortWithinPartitions(profile_cols)
        .select(as_vector(features).alias("features"), "count")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, weightCol="count", solver="row").fit(
            points
        )

    models = map_concurrently(profiles.sparkSession, fit_kmeans, _KMEANS_SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        [round_fitted_value(x) for x in centroid]
        for centroid in best_model.clusterCenters()
    )


def _fit_segments(
    profiles: DataFrame, num_segments: int, model_table: StoredTable
) -> None:
    """Fit and save the feature means, standard deviations and segment centroids."""
    feature_cols = _segment_features().values()
    num_patrons, *stats = profiles.select(
        F.count("*"),
        array(*map(avg, feature_cols)),
        array(*map(stddev_pop, feature_cols)),
    ).first()
    means, stddevs = (
        [round_fitted_value(value or 0) for value in values] for values in stats
    )
    centroids = [[0.0] * len(feature_cols)]
    if num_patrons:
        centroids = _fit_centroids(
            profiles, _standardize_features(means, stddevs), num_segments
        )
    save_row(model_table, {"means": means, "deviations": stddevs, "centres": centroids})


def assign_segments(profiles: DataFrame, model_table: StoredTable) -> DataFrame:
    """Assign each new or existing profile to the ``segment`` with the nearest saved centroid."""
    model = model_table.read().first()
    scaled_cols = _standardize_features(model.means, model.deviations).values()
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_cols, centroid))
            for centroid in model.centres
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("segment", nearest_index.cast("int"))


def segment_patrons(
    spark: SparkSession, source: Source, out_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Cluster patrons with orders into segments by order count, ticket count and VIP order share.

    Segments are numbered by ascending order count. The scaling parameters and centroids are saved
    to ``model/patron_segments``, which :func:`assign_segments` uses to score new patrons.
    """
    profiles = materialize(build_purchase_profiles(open_tables(spark, source)))
    model_table = Warehouse(spark, out_dir).table("model/patron_segments")
    _fit_segments(profiles, count, model_table)
    return assign_segments(profiles, model_table)
