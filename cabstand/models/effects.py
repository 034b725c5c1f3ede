"""Shared training pipeline for per-trip models: L2-regularized regression on hashed categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.frames import create_small_df
from cabstand.workspace import checkpoint

# Feature hashing bounds model size regardless of id cardinality, and null or unseen ids have no effect.
_NUM_EFFECTS = 1 << 15
# Shrink each coefficient towards zero with a prior worth this many average trips, to regularize rare categories.
_PRIOR_TRIPS = 3.0
# Iterate until the relative loss improvement falls below the tolerance, with effectively no iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}


def fit_and_save(
    aggregated_trips: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    default_labels: Sequence[float],
    path: str,
) -> PipelineModel:
    """Fit the regression and save it to ``path``, which must not exist. Load it with ``PipelineModel.load``.

    ``aggregated_trips`` holds trips grouped by their categorical columns, with a ``label`` and the trip count as
    ``weight``. Pre-aggregating means trips are scanned once and the cost per iteration is independent of their count.
    One low-weight example for each of ``default_labels`` allows the model to be fitted on empty input.
    """
    feature_cols = [
        name for name in aggregated_trips.columns if name not in ("label", "weight")
    ]
    defaults = create_small_df(
        aggregated_trips.sparkSession,
        [(label, 0.01) for label in default_labels],
        "label double, weight double",
    )
    training_data = checkpoint(
        aggregated_trips.unionByName(defaults.coalesce(1), allowMissingColumns=True)
    )
    [(total_weight,)] = training_data.agg(F.sum("weight")).collect()
    hasher = FeatureHasher(
        numFeatures=_NUM_EFFECTS,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    estimator.setParams(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / total_weight,
        standardization=False,
        **_CONVERGENCE_PARAMS,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(training_data)
    model.save(path)
    return model
