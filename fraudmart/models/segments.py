"""Behavioural segmentation of cards using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from fraudmart.scratch import materialize

BEHAVIOUR_FEATURES = {
    "mean_log_amount": "ln(amount)",
    "cash_share": "if(oper_type IN ('WITHDRAW', 'DEPOSIT'), 1, 0)",
    "night_share": "if(hour(transaction_date) BETWEEN 6 AND 21, 0, 1)",
}

_MAX_STARTS = 5
# Floor on the standard deviation, to avoid scaling up floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-6


def compute_card_features(
    transactions: DataFrame, min_operations: int = 5
) -> DataFrame:
    """Average the ``BEHAVIOUR_FEATURES`` for each card with enough positive-amount transactions."""
    return (
        transactions.filter("card_num IS NOT NULL AND amount > 0")
        .groupBy("card_num")
        .agg(
            F.expr("count(*) AS operations"),
            *(
                F.expr(f"avg({expr}) AS {name}")
                for name, expr in BEHAVIOUR_FEATURES.items()
            ),
        )
        .filter(f"operations >= {min_operations}")
        .drop("operations")
    )


def with_segments(card_features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add each card's ``segment``. Features are scaled to unit variance for equal weighting."""
    card_features = materialize(card_features)
    num_segments = (
        card_features.select(*BEHAVIOUR_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return card_features.withColumn("segment", lit(0))

    stddevs = card_features.selectExpr(
        *(f"stddev_pop({name})" for name in BEHAVIOUR_FEATURES)
    ).first()
    scaled = [
        col(name) / max(stddev, _CONSTANT_FEATURE_TOLERANCE)
        for name, stddev in zip(BEHAVIOUR_FEATURES, stddevs)
    ]
    points = card_features.withColumn("features", array_to_vector(array(*scaled)))
    # Collapse identical vectors into one weighted point, so they cannot seed several centroids.
    distinct_points = materialize(points.groupBy("features").count())
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        weightCol="count",
        maxIter=100,
        tol=0.005,
    )
    for attempt in range(1, _MAX_STARTS + 1):
        model = kmeans.setSeed(attempt).setInitSteps(2**attempt).fit(distinct_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"Each of {_MAX_STARTS} starts left one of the {num_segments} segments empty"
    )
