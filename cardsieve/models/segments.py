"""Cluster cards by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import exprs
from cardsieve.functions.numbers import double
from cardsieve.models.features import LOG_AMOUNT
from cardsieve.operators.relational import create_literal_df
from cardsieve.storage import scratch

_FEATURES = {"activity": "ln(transactions)", "level": "level", "spread": "spread"}
# A feature with a standard deviation below this is constant up to floating-point error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_CENTROID_SCHEMA = "segment int, axis string, mean double, stddev double, centre double"


def segment_cards(
    ledger: DataFrame, num_segments: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster cards with k-means.

    Returns each card's ``segment``, and the scaling parameters and standardized centroid per segment and feature.
    """
    agg_exprs = exprs(
        "count(*) AS transactions",
        f"avg({LOG_AMOUNT}) AS level",
        f"stddev_pop({LOG_AMOUNT}) AS spread",
    )
    cards_df, feature_stats = scratch.materialize_with_metrics(
        ledger.groupBy("card_id").agg(*agg_exprs),
        *(f"avg({expr}) AS mean_{feature}" for feature, expr in _FEATURES.items()),
        *(
            f"stddev_pop({expr}) AS stddev_{feature}"
            for feature, expr in _FEATURES.items()
        ),
    )
    if feature_stats["mean_level"] is None:
        return cards_df.selectExpr("*", "0 AS segment"), create_literal_df(
            ledger.sparkSession, _CENTROID_SCHEMA, []
        )

    scaling_params = {
        feature: (feature_stats[f"mean_{feature}"], feature_stats[f"stddev_{feature}"])
        for feature in _FEATURES
    }
    scaled_features_sql = ", ".join(
        (
            f"({_FEATURES[feature]} - {double(mean)}) / {double(stddev)}"
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else "0D"
        )
        for feature, (mean, stddev) in scaling_params.items()
    )
    features_df = cards_df.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_features_sql})"))
    )
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    ).fit(features_df)
    centroid_rows = [
        (segment, feature, *scaling_params[feature], float(value))
        for segment, centroid in enumerate(model.clusterCenters())
        for feature, value in zip(_FEATURES, centroid)
    ]
    return model.transform(features_df).drop("features"), create_literal_df(
        ledger.sparkSession, _CENTROID_SCHEMA, centroid_rows
    ).coalesce(1)
