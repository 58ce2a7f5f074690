"""Customer scoring and segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.customers.star import Star
from tallyhouse.functions.numbers import money_sum, zero_if_null
from tallyhouse.operators.quantiles import order_statistics
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize

# Maps each metric to its score column and the sign that makes higher values better.
_RFM_SCORE_SPECS = {
    "recency_days": ("recency_score", -1),
    "frequency": ("frequency_score", 1),
    "monetary": ("monetary_score", 1),
}
_KMEANS_SEEDS = (1, 2, 3)


def compute_rfm_metrics(star: Star, as_of: date | None = None) -> DataFrame:
    """Compute each customer's days since last order, distinct order count and total spend up to ``as_of``."""
    as_of = as_of or date.today()
    orders = star.with_customer(star.orders.filter(F.col("order_date") <= as_of))
    return orders.groupBy("customer_id").agg(
        F.date_diff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        zero_if_null(money_sum("price_paid")).alias("monetary"),
    )


def compute_rfm_scores(
    star: Star, as_of: date | None = None, num_bins: int = 5
) -> DataFrame:
    """Return the RFM metrics, each with a score of ``1 + floor(num_bins * share of customers strictly worse)``.

    A score exceeds ``i`` exactly when the value is better than the one at rank ``ceil(i * n / num_bins)``.
    Only those few thresholds need to be computed, which avoids a global sort of the customers.
    """
    customers = materialize(compute_rfm_metrics(star, as_of))
    signed_metrics = {
        metric: F.col(metric) * sign for metric, (_, sign) in _RFM_SCORE_SPECS.items()
    }
    unpivoted = customers.withColumns(signed_metrics).unpivot(
        [], list(signed_metrics), "measure", "merit"
    )
    bin_indices = {f"grade_{i}": i for i in range(1, num_bins)}

    def get_threshold_ranks(count: Column) -> dict[str, Column]:
        return {name: F.ceil(count * i / num_bins) for name, i in bin_indices.items()}

    threshold_rows = order_statistics(
        unpivoted, ["measure"], "merit", get_threshold_ranks
    ).collect()
    thresholds = {
        row.measure: [row[name] for name in bin_indices] for row in threshold_rows
    }

    def compute_score(metric: str) -> Column:
        exceeded = [
            (signed_metrics[metric] > threshold).cast("int")
            for threshold in thresholds.get(metric, [])
        ]
        return sum(exceeded, F.lit(1))

    return customers.withColumns(
        {name: compute_score(metric) for metric, (name, _) in _RFM_SCORE_SPECS.items()}
    )


def assign_rfm_segments(
    star: Star, as_of: date | None = None, num_segments: int = 5
) -> DataFrame:
    """Return the RFM metrics with a k-means ``segment``, numbered in ascending order of centroid spend.

    Metrics are log-transformed and standardised. Centroids are fitted on all customers, with identical
    feature vectors deduplicated and weighted by their count.
    """
    customers = materialize(compute_rfm_metrics(star, as_of))
    log_metrics = [
        F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))
        for metric in _RFM_SCORE_SPECS
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*map(F.avg, log_metrics)),
        F.array(*map(F.stddev_pop, log_metrics)),
    ).first()
    features = [
        (x - mean) / sd if sd else F.lit(0.0)
        for x, mean, sd in zip(log_metrics, means, stddevs)
    ]
    centroids = (
        _fit_centroids(
            customers.groupBy(F.array(*features).alias("point")).count(), num_segments
        )
        if count
        else []
    )
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        ]
    )
    distances = distances.cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means with several seeds and return the lowest-cost model's centroids, sorted by last coordinate."""
    points = materialize(
        points.select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    estimators = [
        KMeans(k=k, weightCol="count", seed=seed, maxIter=50, tol=0.005)
        for seed in _KMEANS_SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
