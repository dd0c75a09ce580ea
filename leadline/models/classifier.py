"""Train, save and apply a logistic regression over categorical features.

Models with few weights are fitted with MLlib. Binary models with many weights, such as one per ad,
minimise the same loss with the weights in a DataFrame that is never collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.sql import exprs
from leadline.models.logistic import fit_weights, with_probabilities
from leadline.operators.rows import union_by_name
from leadline.session import checkpoint

_BUCKETS_PER_VALUE = 8
_MIN_BUCKETS = 1 << 11
# Each MLlib iteration sends eight bytes per hash bucket to the driver.
_MAX_DRIVER_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Classifier:
    """A classifier defined by its features (name to SQL expression) and hyperparameters.

    Features are hashed into a space that grows with their cardinality, so unseen values need no
    special handling. Null is treated as its own category. ``prior_precision`` is the precision of
    a Gaussian prior on each weight, which shrinks rare values towards the mean regardless of the
    training set size. Training stops at ``tolerance`` and raises an error if it has not converged
    after ``max_iterations``.
    """

    features: Mapping[str, str]
    classes: int = 2
    prior_precision: float = 10.0
    tolerance: float = 1e-5
    max_iterations: int = 1000

    def train(self, examples: DataFrame, label: str, model_path: str) -> None:
        """Train on labels from 0 to ``classes - 1`` and save the model to a new directory."""
        counts = examples.groupBy(
            *exprs(*self._categories(), f"double({label}) AS label")
        ).agg(*exprs("double(count(*)) AS weight"))
        # Add one featureless example per class so the fit is well defined with little or no data.
        prior = examples.sparkSession.range(self.classes, numPartitions=1)
        prior = prior.selectExpr("double(id) AS label", "1D AS weight")
        counts = checkpoint(union_by_name([counts, prior]))
        distinct = (
            f"hll_sketch_estimate(hll_sketch_agg({name}))" for name in self._names()
        )
        total_weight, *cardinalities = counts.selectExpr(
            "sum(weight)", *distinct
        ).first()
        buckets = max(_BUCKETS_PER_VALUE * sum(cardinalities), _MIN_BUCKETS)
        hasher = FeatureHasher(
            inputCols=self._names(), outputCol="_features", numFeatures=buckets
        )
        if self.classes == 2 and buckets > _MAX_DRIVER_BUCKETS:
            sort_column = self._names()[cardinalities.index(max(cardinalities))]
            hashed = hasher.transform(counts.sort(sort_column, F.hash(*self._names())))
            weights = fit_weights(
                hashed, self.prior_precision, self.tolerance, self.max_iterations
            )
            PipelineModel([hasher]).save(model_path)
            weights.write.parquet(f"{model_path}/weights")
            return
        regression = LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_chances",
            rawPredictionCol="",
            predictionCol="",
            regParam=self.prior_precision / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = regression.fit(hasher.transform(counts))
        if model.summary.totalIterations >= self.max_iterations:
            raise RuntimeError(
                f"the fit did not converge in {self.max_iterations} iterations"
            )
        PipelineModel([hasher, model]).save(model_path)

    def score(self, rows: DataFrame, model_path: str) -> DataFrame:
        """Load the saved model and add a ``chances`` column of class probabilities."""
        model = PipelineModel.load(model_path)
        scored = model.transform(rows.selectExpr("*", *self._categories()))
        if isinstance(model.stages[-1], FeatureHasher):
            weights = rows.sparkSession.read.parquet(f"{model_path}/weights")
            return with_probabilities(
                scored.select(*rows.columns, "_features"), weights
            )
        return scored.select(
            *rows.columns, vector_to_array("_chances").alias("chances")
        )

    def _names(self) -> list[str]:
        return [f"_{name}" for name in self.features]

    def _categories(self) -> list[str]:
        return [
            f"coalesce('=' || string({expression}), '') AS {name}"
            for name, expression in zip(
                self._names(), self.features.values(), strict=True
            )
        ]
