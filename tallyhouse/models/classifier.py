"""Logistic regression on named feature columns, shared by the conversion and churn models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize
from tallyhouse.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_REGULARIZATION = 0.001


@dataclass(frozen=True)
class Classifier:
    """Binary classifier that predicts the boolean `label` from `features` into `probability`."""

    features: Sequence[str]
    label: str
    probability: str

    def train(
        self, examples: DataFrame, path: str, weight: Column | int = 1
    ) -> DataFrame:
        """Fit a model, save it to `path` (which must not exist) and return its coefficients.

        Identical examples are aggregated into one weighted row to speed up each optimiser
        iteration. One all-zero example per class keeps the fit defined when a class is missing or
        the training set is empty.
        """
        spark = examples.sparkSession
        feature_cols = [F.col(name).cast("double") for name in self.features]
        observed = examples.select(
            F.array(*feature_cols), F.col(self.label).cast("long"), F.lit(weight)
        )
        synthetic = spark.range(0, 2, 1, 1).select(
            F.lit([0.0] * len(feature_cols)), "id", F.lit(1)
        )
        weighted_examples = (
            observed.union(synthetic)
            .toDF("values", "label", "weight")
            .groupBy("values", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        estimator = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION)
        model = estimator.fit(
            materialize(weighted_examples).withColumn(
                "features", array_to_vector("values")
            )
        )
        model.save(path)
        log.info("saved the model for %s at %s", self.label, path)
        coefficients = model.coefficients.toArray().tolist()
        coefficient_rows = [
            ("intercept", model.intercept),
            *zip(self.features, coefficients),
        ]
        return create_literal_df(
            spark, coefficient_rows, "feature string, coefficient double"
        )

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Replace the feature columns with the probability predicted by the model at `path`."""
        features_df = df.withColumn(
            "features", array_to_vector(F.array(*self.features))
        )
        predictions = LogisticRegressionModel.load(path).transform(features_df)
        passthrough_cols = [name for name in df.columns if name not in self.features]
        return predictions.select(
            *passthrough_cols, vector_to_array("probability")[1].alias(self.probability)
        )

    def quality(self, predictions: DataFrame, baseline_col: str) -> DataFrame:
        """Return one row with the ROC AUC of the model and of `baseline_col`.

        Both AUCs are null unless both classes are present.
        """
        row_count, positive_count = predictions.agg(
            F.count("*"), F.count_if(self.label)
        ).first()

        def compute_auc(score_col: str) -> float | None:
            if positive_count in (0, row_count):
                return None
            scores_and_labels = predictions.select(
                F.col(score_col).cast("double"), F.col(self.label).cast("double")
            )
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=score_col, labelCol=self.label, numBins=0
            )
            return evaluator.evaluate(scores_and_labels)

        return create_literal_df(
            predictions.sparkSession,
            [
                (
                    row_count,
                    positive_count,
                    compute_auc(self.probability),
                    compute_auc(baseline_col),
                )
            ],
            "scored_rows bigint, positives bigint, model_auc double, baseline_auc double",
        )
