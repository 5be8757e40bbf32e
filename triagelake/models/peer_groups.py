"""K-means clustering of organisations into peer groups by patient age mix."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lit, when

from triagelake.functions.measures import total
from triagelake.operators.eras import drop_overlapping_sheets
from triagelake.operators.metrics import aggregate_by_raw_label
from triagelake.session import run_concurrently
from triagelake.sources.scratch import materialise

# Maps each life stage to its published age bands.
LIFE_STAGES = {
    "children": ("0_4", "5_14"),
    "young": ("15_24",),
    "working": ("25_44", "45_64"),
    "older": ("65_79", "80"),
}
SHARE_COLUMNS = [f"share_{stage}" for stage in LIFE_STAGES]


def compute_age_mix(breakdown_df: DataFrame) -> DataFrame:
    """Compute each organisation's share of attendances in each of the four life stages."""

    def sum_attendances(stage: str) -> Column:
        metrics = [f"attendances_{band}_years" for band in LIFE_STAGES[stage]]
        return total(when(col("metric").isin(metrics), col("total_value"))).alias(stage)

    age_df = drop_overlapping_sheets(breakdown_df).filter(
        (col("breakdown_type") == "age") & isnotnull("org_code")
    )
    total_attendances = reduce(add, map(col, LIFE_STAGES))
    return (
        aggregate_by_raw_label(age_df, "org_code")
        .groupBy("org_code")
        .agg(*map(sum_attendances, LIFE_STAGES))
        .filter(total_attendances > 0)
        .select(
            "org_code",
            *(
                (col(stage) / total_attendances).alias(f"share_{stage}")
                for stage in LIFE_STAGES
            ),
        )
    )


def assign_peer_groups(
    age_mix_df: DataFrame, num_groups: int = 4, attempts: int = 4
) -> DataFrame:
    """Add ``peer_group`` to the output of `compute_age_mix`, numbered from 1 by each group's minimum ``org_code``.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded attempts is used.
    Initialisation depends on row order, so the training data is sorted to make reruns deterministic.
    """
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(materialise(age_mix_df))
    if len(features_df.select(*SHARE_COLUMNS).distinct().take(2)) < 2:
        return features_df.drop("features").withColumn("peer_group", lit(1))

    num_partitions = int(
        age_mix_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    training_df = features_df.repartition(
        num_partitions, "org_code"
    ).sortWithinPartitions("org_code")

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_groups, seed=seed).fit(training_df)

    models = run_concurrently(age_mix_df.sparkSession, fit_kmeans, range(attempts))
    clustered_df = min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).transform(features_df)

    min_codes = (
        clustered_df.groupBy("prediction")
        .agg(F.min("org_code").alias("code"))
        .take(num_groups)
    )
    sorted_cluster_ids = [
        cluster.prediction
        for cluster in sorted(min_codes, key=lambda cluster: cluster.code)
    ]
    peer_group = array_position(lit(sorted_cluster_ids), col("prediction")).cast("int")
    return clustered_df.select(*age_mix_df.columns, peer_group.alias("peer_group"))
