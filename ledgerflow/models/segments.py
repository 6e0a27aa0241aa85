"""Value-based player segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.valuation import measure_sums, convert_to_usd
from ledgerflow.runtime import run_concurrently, materialize
from ledgerflow.sources.tables import Tables, union_facts

_FEATURE_COLUMNS = {
    "log_deposits": "deposits_usd",
    "log_withdrawals": "withdrawals_usd",
    "log_bets": "bets_usd",
}
_CELL_WIDTH = 0.1
_NUM_KMEANS_RUNS = 4


def player_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster active players by their log-transformed USD deposits, withdrawals and bets.

    Segments are numbered in ascending order of value. K-means runs on the cell means of a fine grid, weighted
    by player count. The grid barely grows with the number of players, so multiple restarts are cheap.
    """
    tables = Tables(spark, data_dir)
    totals = (
        convert_to_usd(union_facts(tables), tables["exchange_rates"])
        .groupBy("player_id")
        .agg(*measure_sums())
    )
    matched_totals = totals.join(
        tables["players"].selectExpr("id AS player_id"), "player_id"
    )
    log_features = (
        F.log1p(F.greatest(F.col(usd_col).cast("double"), F.lit(0.0))).alias(feature)
        for feature, usd_col in _FEATURE_COLUMNS.items()
    )
    features_df = materialize(
        matched_totals.select("player_id", *log_features), "player-points"
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment_no", F.lit(0))

    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (F.col(feature) - value) ** 2
            for feature, value in zip(_FEATURE_COLUMNS, centre, strict=True)
        )

    centres = sorted(_fit_cluster_centres(features_df, segments), key=sum)
    distances = (
        F.struct(squared_distance(centre), F.lit(i).alias("number"))
        for i, centre in enumerate(centres)
    )
    return features_df.withColumn("segment_no", F.array_min(F.array(*distances)).number)


def _fit_cluster_centres(features_df: DataFrame, segments: int) -> list[list[float]]:
    cells = features_df.groupBy(
        *(F.floor(F.col(feature) / _CELL_WIDTH) for feature in _FEATURE_COLUMNS)
    ).agg(
        array_to_vector(F.array(*map(F.avg, _FEATURE_COLUMNS))).alias("features"),
        F.count("*").alias("players"),
    )
    cells = materialize(cells.select("features", "players"), "player-grid")
    estimators = (
        KMeans(k=segments, seed=seed, weightCol="players", maxIter=40, tol=0.01)
        for seed in range(_NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, cells) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
