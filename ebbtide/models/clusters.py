"""K-means segmentation of churned accounts, so that each segment can get its own win-back campaign."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.billing import Billing
from ebbtide.models.features import build_account_profiles
from ebbtide.models.training import GIVE_UP_AFTER, warn_if_not_converged
from ebbtide.operators.frames import labelled
from ebbtide.session import materialize, materialize_and_count, run_concurrently

# Clustering features, each mapped to the labels for a centroid with a low or high value.
FEATURE_LABELS = {
    "tenure_days": ("short stay", "long stay"),
    "latest_price": ("low price", "high price"),
    "on_monthly_plan": ("annual plan", "monthly plan"),
    "seats_opened": ("few seats", "many seats"),
    "plan_changes": ("one plan", "changed plans"),
    "came_back": ("never came back", "came back"),
}
FEATURES_PER_LABEL = 2
# Candidate values of k, limited to the number of campaigns a team could run.
CLUSTER_COUNTS = range(2, 9)
# A fit has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

_OUTPUT_COLUMNS = (
    "account_id",
    "cluster",
    "cluster_label",
    "silhouette",
    *FEATURE_LABELS,
)


class _ClusteringResult(NamedTuple):
    silhouette: float
    model: KMeansModel


def cluster_churned_accounts(
    billing: Billing,
    as_of: datetime,
    cluster_counts: Iterable[int] = CLUSTER_COUNTS,
    seed: int = 0,
) -> DataFrame:
    """Return each customer that churned before `as_of`, with its features and k-means `cluster`.

    Selects the first k in `cluster_counts` with the highest mean `silhouette`. This score is the same in every
    row: 1 for perfectly separated clusters, and 0 for no structure or a single cluster. `cluster_label` describes
    the features in which the cluster deviates most from the mean. Features (see `FEATURE_LABELS`) are
    log-transformed and standardised so that an outlier, such as a huge reseller, does not dominate the scale.
    """
    accounts, account_count = materialize_and_count(_build_features(billing, as_of))
    if not account_count:
        return labelled(accounts, cluster=0, cluster_label="", silhouette=0.0).select(
            *_OUTPUT_COLUMNS
        )
    log_columns = {
        f"log_{name}": F.log1p(F.col(name).cast("double")) for name in FEATURE_LABELS
    }
    stages = [
        VectorAssembler(inputCols=list(log_columns), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
    ]
    scaled = (
        Pipeline(stages=stages)
        .fit(accounts.withColumns(log_columns))
        .transform(accounts.withColumns(log_columns))
    )
    features_df = materialize(scaled.select(*accounts.columns, "features"))
    results = run_concurrently(
        features_df.sparkSession,
        lambda k: _fit_kmeans(features_df, k, seed),
        cluster_counts,
    )
    silhouette, model = max(results, key=lambda result: result.silhouette)
    label = F.lit([_label_centroid(centroid) for centroid in model.clusterCenters()])[
        F.col("cluster")
    ]
    return labelled(
        model.transform(features_df), cluster_label=label, silhouette=silhouette
    ).select(*_OUTPUT_COLUMNS)


def _build_features(billing: Billing, as_of: datetime) -> DataFrame:
    churned = build_account_profiles(billing, as_of).filter(F.col("churn_rows") > 0)
    tenure = F.col("days_since_first_start") - F.col("days_since_churn")
    return churned.select(
        "account_id",
        F.greatest(F.floor(tenure), F.lit(0)).alias("tenure_days"),
        F.greatest("latest_price", F.lit(0.0)).alias("latest_price"),
        F.col("latest_is_monthly").alias("on_monthly_plan"),
        (F.col("subscription_rows") - F.col("plan_changes")).alias("seats_opened"),
        "plan_changes",
        "came_back",
    )


def _fit_kmeans(features_df: DataFrame, k: int, seed: int) -> _ClusteringResult:
    # Spark's default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k,
        seed=seed,
        tol=TOLERANCE,
        maxIter=GIVE_UP_AFTER,
        predictionCol="cluster",
        solver="row",
    )
    model = kmeans.fit(features_df)
    warn_if_not_converged(model.summary.numIter, f"k-means with {k} clusters")
    if len(model.clusterCenters()) < 2:
        return _ClusteringResult(0.0, model)
    return _ClusteringResult(
        round(
            ClusteringEvaluator(predictionCol="cluster").evaluate(
                model.transform(features_df)
            ),
            4,
        ),
        model,
    )


def _label_centroid(centroid: Sequence[float]) -> str:
    top_features = sorted(
        zip(centroid, FEATURE_LABELS.values()), key=lambda pair: -abs(pair[0])
    )[:FEATURES_PER_LABEL]
    return ", ".join(
        high if deviation > 0 else low for deviation, (low, high) in top_features
    )
