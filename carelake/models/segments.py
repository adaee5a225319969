"""Segment patients by utilization and cost using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import total
from carelake.operators.grouping import aggregate
from carelake.sources.scratch import materialize

UTILIZATION_FEATURES = {
    "encounters": "count(*)",
    "inpatient_stays": "count_if(encounter_class = 'inpatient')",
    "er_visits": "count_if(encounter_class = 'emergency')",
    "total_cost": f"greatest({total('total_claim_cost')}, 0)",
}


def patient_segments(
    encounters: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each patient's utilization, cost and `segment`, numbered from 0 by ascending centroid cost.

    The four features are log-transformed and standardized so that a few high utilizers don't dominate
    the clusters. Fewer segments are used if there are fewer distinct feature vectors than `num_segments`.
    """
    patients = materialize(
        aggregate(encounters, ["patient_id"], **UTILIZATION_FEATURES)
    )
    stats = patients.selectExpr(
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})))"
            for name in UTILIZATION_FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in stats):
        return patients.selectExpr("*", "0 AS segment")

    z_scores = [
        f"(log1p({name}) - {mean}D) / {stddev or 1.0}D"
        for name, (mean, stddev) in zip(UTILIZATION_FEATURES, stats)
    ]
    features_df = patients.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)

    centroid_costs = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_cost = sorted(
        range(len(centroid_costs)), key=centroid_costs.__getitem__
    )
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_cost))}), prediction)) - 1 AS segment"
    return model.transform(features_df).selectExpr(*patients.columns, segment_expr)
