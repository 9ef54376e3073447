"""Helpers for fitting, saving, loading and applying models."""

import warnings

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import materialize
from ebbtide.sources.tables import Warehouse

# Maximum number of iterations. Fits stop early on convergence; reaching this limit triggers a warning.
GIVE_UP_AFTER = 1000
TOLERANCE = 1e-5


class ConvergenceWarning(UserWarning):
    """A fit reached the iteration limit without converging."""


def warn_if_not_converged(iterations: int, model_description: str) -> None:
    """Emit a `ConvergenceWarning` if a fit reached the iteration limit."""
    if iterations >= GIVE_UP_AFTER:
        warnings.warn(
            f"The {model_description} has not converged in {iterations} passes",
            ConvergenceWarning,
            stacklevel=3,
        )


def fit_classifier(
    examples: DataFrame,
    featurizer: Estimator | Transformer,
    l2_penalty: float,
    copies: str | None = None,
) -> PipelineModel:
    """Fit a logistic regression to the boolean `label` of `examples`, using the `features` from `featurizer`.

    `l2_penalty` is divided by the number of examples, so regularisation weakens as the training set grows.
    If only one class is present, returns a constant model that always predicts that class.
    `copies` optionally names a weight column holding the number of identical examples each row represents.
    """
    examples = materialize(examples.withColumn("label", F.col("label").cast("double")))
    weight = F.col(copies) if copies else F.lit(1)
    total_weight, positive_rate = examples.agg(
        F.sum(weight), F.zeroifnull(F.sum(weight * F.col("label")) / F.sum(weight))
    ).first()
    if 0 < positive_rate < 1:
        estimator = LogisticRegression(
            regParam=l2_penalty / total_weight, standardization=False, tol=TOLERANCE
        )
        if copies:
            estimator.setWeightCol(copies)
        model = Pipeline(stages=[featurizer, estimator.setMaxIter(GIVE_UP_AFTER)]).fit(
            examples
        )
        warn_if_not_converged(
            model.stages[-1].summary.totalIterations, "logistic regression"
        )
        return model
    constant_predictor = SQLTransformer(
        statement=f"SELECT *, {1 - positive_rate}D AS chance_no, {positive_rate}D AS chance_yes FROM __THIS__"
    )
    return PipelineModel(
        [
            constant_predictor,
            VectorAssembler(
                inputCols=["chance_no", "chance_yes"], outputCol="probability"
            ),
        ]
    )


def with_probability(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Add the predicted probability of the positive class as column `name`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(name)
    )


def save_model(model: PipelineModel, target: Warehouse, name: str) -> None:
    """Save a model to a new folder, and publish it as the current version of `name` once the write succeeds."""
    with target.new_edition(name) as version:
        model.save(version.folder)


def load_model(target: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under `name`."""
    return PipelineModel.load(target.edition(name).folder)
