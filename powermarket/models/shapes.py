"""K-means clustering of daily price shapes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    expr,
    get,
    lit,
    rint,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from powermarket.functions import utc
from powermarket.sources.scratch import create_application_scratch

# Treat shapes that differ only by floating-point noise as equal, or they could be split across clusters.
_SHAPE_DECIMALS = 10
_SAME_SHAPE_DISTANCE = 1e-15

_CENTRE_TOLERANCE = 2e-3
_MAX_MISPLACED_FRACTION = 0.005
_MAX_ITERATIONS = 100

Shape = list[float]


def compute_daily_shapes(hourly_prices: DataFrame) -> DataFrame:
    """Convert the 24 prices of each complete country-day to z-scores, excluding days with a constant price."""
    price = col("price_eur_mwh")
    daily = hourly_prices.groupBy(
        "country", utc.date("hour_utc").alias("date_day")
    ).agg(
        sort_array(collect_list(struct("hour_utc", price))).price_eur_mwh.alias(
            "prices"
        ),
        avg(price).alias("mean"),
        stddev_pop(price).alias("deviation"),
    )
    is_valid_day = (size("prices") == utc.HOURS_PER_DAY) & (
        array_max("prices") > array_min("prices")
    )
    scale = 10.0**_SHAPE_DECIMALS
    shape = transform(
        "prices", lambda x: rint((x - col("mean")) / col("deviation") * scale) / scale
    )
    return daily.filter(is_valid_day).select(
        "country", "date_day", shape.alias("shape")
    )


def cluster_daily_shapes(
    hourly_prices: DataFrame, k: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each country-day to one of ``k`` clusters and compute its squared distance to the cluster mean.

    All ``k`` clusters are used if there are at least that many distinct shapes.
    """
    shapes = create_application_scratch(hourly_prices.sparkSession).keep(
        compute_daily_shapes(hourly_prices)
    )
    centres = _fit_initial_centres(shapes, k, seed)
    if not centres:
        return shapes.drop("shape").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    return _refine_clusters(shapes, centres, k).select(
        "country", "date_day", "cluster_id", "distance"
    )


def _fit_initial_centres(shapes: DataFrame, k: int, seed: int) -> list[Shape]:
    """Fit centres with MLlib, or return the distinct shapes if there are at most ``k`` (MLlib fails on fewer)."""
    distinct_shapes = [
        row.shape for row in shapes.select("shape").distinct().take(k + 1)
    ]
    if len(distinct_shapes) <= k:
        return sorted(distinct_shapes)
    kmeans = KMeans(
        k=k, seed=seed, initSteps=k - 1, maxIter=_MAX_ITERATIONS, tol=_CENTRE_TOLERANCE
    )
    model = kmeans.fit(shapes.select(array_to_vector("shape").alias("features")))
    return [centre.tolist() for centre in model.clusterCenters()]


def _refine_clusters(shapes: DataFrame, centres: list[Shape], k: int) -> DataFrame:
    """Assign shapes to clusters and compute their squared distances to the actual cluster means.

    One iteration is normally enough. If k-means leaves a cluster empty, it is reinitialised with the
    shape farthest from its cluster mean, and iteration continues until the assignments are stable.
    """
    hourly_means = array(
        *(avg(col("shape")[hour]) for hour in range(utc.HOURS_PER_DAY))
    )
    for _ in range(_MAX_ITERATIONS):
        assigned = shapes.withColumn(
            "distances", _squared_distances(centres)
        ).withColumn("cluster_id", _nearest_centre_index())
        means = [
            mean
            for _, mean in sorted(
                assigned.groupBy("cluster_id").agg(hourly_means).collect()
            )
        ]
        if len(means) == len(centres):
            scored = assigned.withColumn("distances", _squared_distances(means))
            scored = scored.withColumn("distance", get("distances", col("cluster_id")))
            misplaced_fraction, farthest = scored.agg(
                avg((_nearest_centre_index() != col("cluster_id")).cast("int")),
                F.max(struct("distance", "shape")),
            ).first()
            if len(means) < k and farthest.distance > _SAME_SHAPE_DISTANCE:
                means.append(farthest.shape)
            elif misplaced_fraction <= _MAX_MISPLACED_FRACTION:
                return scored
        centres = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _squared_distances(centres: list[Shape]) -> Column:
    """Return the squared distances from ``shape`` to each centre, using plain arithmetic to allow Spark codegen."""
    distance_exprs = (
        " + ".join(
            f"pow(shape[{hour}] - ({value!r}D), 2)" for hour, value in enumerate(centre)
        )
        for centre in centres
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre_index() -> Column:
    return (array_position("distances", array_min("distances")) - 1).cast("int")
