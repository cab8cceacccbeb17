"""K-means segmentation of applicants, as an alternative to income quartiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    lit,
    sqrt,
)
from pyspark.sql.types import DoubleType

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import StarSchema
from loanloom.models.scaling import Scaling
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.frames import create_literal_df
from loanloom.operators.sampling import DEFAULT_SEED
from loanloom.schemas import ID, INT, struct
from loanloom.scratch import checkpoint
from loanloom.sources.warehouse import Warehouse

MEASURES = (
    "income",
    "total_credit_amount",
    "total_overdue_amount",
    "previous_loan_count",
)

Point = list[float]

_POINT_COL = "point"


def segment_borrowers(
    star: StarSchema, output: Warehouse, k: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each applicant to one of ``k`` segments and compute their ``distance`` from the segment mean.

    Segments are k-means clusters of the standardized measures, numbered by descending size. Publishes
    ``segment_scaling`` and ``segment_means`` to ``output`` so that new borrowers can be assigned a segment.
    """
    applicants_df = checkpoint(star.applicants(*MEASURES))
    scaling = Scaling.fit(applicants_df, MEASURES)
    points_df = applicants_df.select(
        BORROWER_KEY, scaling.standardized().alias(_POINT_COL)
    )
    clusters = _fit_clusters(
        checkpoint(collapse_duplicates(points_df.select(_POINT_COL))), k, seed
    )

    means = [
        (segment, size, *mean)
        for segment, (size, _, mean) in enumerate(clusters, start=1)
    ]
    schema = struct(segment=INT, borrowers=ID, **dict.fromkeys(MEASURES, DoubleType()))
    output.publish("segment_scaling", scaling.as_table(output.spark))
    output.publish("segment_means", create_literal_df(output.spark, means, schema))

    distances = array(*(sqrt(_squared_distance(mean)) for _, _, mean in clusters)).cast(
        "array<double>"
    )
    return points_df.withColumn(
        "segment", _nearest_centre([centre for _, centre, _ in clusters])
    ).select(
        BORROWER_KEY, "segment", element_at(distances, col("segment")).alias("distance")
    )


def _fit_clusters(
    points_df: DataFrame, k: int, seed: int
) -> list[tuple[int, Point, Point]]:
    """Fit up to ``k`` clusters to distinct weighted points and return (size, centre, mean) tuples, largest first.

    k-means can leave a cluster empty. In that case, the point farthest from its nearest centre is added
    as a new centre, repeating until there are ``k`` clusters.
    """
    first_points = points_df.take(k + 1)
    if len(first_points) <= k:
        return sorted(
            ((size, point, point) for point, size in first_points), reverse=True
        )
    # With an outlier, an initialization step may add only one centre, and the fit fails with fewer than k.
    k_means = KMeans(k=k, initSteps=k, seed=seed, weightCol=COPIES_COLUMN, maxIter=100)
    model = k_means.fit(
        points_df.withColumn("features", array_to_vector(col(_POINT_COL)))
    )
    clusters = _summarize_clusters(
        points_df, [centre.tolist() for centre in model.clusterCenters()]
    )
    for _ in range(k):
        if len(clusters) == k:
            break
        centres = [centre for _, centre, _ in clusters]
        min_sq_distance = array_min(array(*map(_squared_distance, centres)))
        clusters = _summarize_clusters(
            points_df,
            [
                *centres,
                points_df.orderBy(min_sq_distance.desc(), _POINT_COL).first()[
                    _POINT_COL
                ],
            ],
        )
    return clusters


def _summarize_clusters(
    points_df: DataFrame, centres: list[Point]
) -> list[tuple[int, Point, Point]]:
    size = F.sum(COPIES_COLUMN)
    mean = array(
        *(
            F.sum(col(_POINT_COL)[i] * col(COPIES_COLUMN)) / size
            for i in range(len(MEASURES))
        )
    )
    cluster_stats = (
        points_df.groupBy(_nearest_centre(centres)).agg(size, mean).collect()
    )
    return sorted(
        (
            (size, centres[cluster_id - 1], mean)
            for cluster_id, size, mean in cluster_stats
        ),
        reverse=True,
    )


def _nearest_centre(centres: list[Point]) -> Column:
    """Return the 1-based index of the nearest centre. Ties are broken by coordinates, not by list order."""
    sorted_indices = sorted(range(len(centres)), key=centres.__getitem__)
    distances = array(*(_squared_distance(centres[i]) for i in sorted_indices)).cast(
        "array<double>"
    )
    cluster_ids = lit([i + 1 for i in sorted_indices]).cast("array<int>")
    return element_at(
        cluster_ids, array_position(distances, array_min(distances)).cast("int")
    )


def _squared_distance(centre: Point) -> Column:
    return sum((col(_POINT_COL)[i] - value) ** 2 for i, value in enumerate(centre))
