"""Classifier that predicts whether a buyer will rate a garment as small, fitting or large."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.fitting.purchases import ERROR_COLUMNS
from hemwise.operators.joins import lookup
from hemwise.schemas import VERDICTS
from hemwise.sources.outputs import Run
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import create_local_df

# The error columns that determine a verdict, in fallback order.
_KEY_ERROR_COLUMNS = ("chest_error", "waist_error", "hip_error")
# Features have fewer distinct values than the tree has bins, so splits do not depend on row order.
_STEP_CM, _MAX_STEPS, _TREE_BINS = 0.5, 30, 64


@dataclass(frozen=True)
class VerdictModel:
    """A decision tree over each error's deviation from the category median for fitting purchases.

    A coat needs more room than a shirt. Centring per category lets all categories share one tree.
    """

    usual_errors: DataFrame
    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, purchases: DataFrame) -> "VerdictModel":
        """Train on purchases whose verdict is one of ``VERDICTS``.

        A fitting purchase with no measurements is added as a prior. If the input is empty, that
        row determines the prediction.
        """
        medians = F.struct(
            *(F.percentile_approx(name, 0.5).alias(name) for name in ERROR_COLUMNS)
        )
        fitting = purchases.where(F.col("verdict") == "fit")
        baselines = materialize(fitting.groupBy("category").agg(medians.alias("usual")))
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(VERDICTS)}}
        label = F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1.0
        prior = create_local_df(purchases.sparkSession, [("fit",)], "verdict string")
        examples = _with_features(
            purchases.unionByName(prior, allowMissingColumns=True), baselines
        )
        examples = examples.select(
            "features", label.alias("label", metadata=label_metadata)
        )
        tree = DecisionTreeClassifier(
            maxDepth=4, maxBins=_TREE_BINS, minInstancesPerNode=20, seed=0
        )
        return cls(baselines, tree.fit(examples))

    @classmethod
    def load(cls, run: Run) -> "VerdictModel":
        """Load the model from a job's output."""
        return cls(
            run.read("usual_errors"),
            DecisionTreeClassificationModel.load(run.path("tree")),
        )

    def save(self, run: Run) -> None:
        """Save the model to a job's output."""
        run.write("usual_errors", self.usual_errors)
        self.tree.save(run.path("tree"))

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add ``predicted_verdict``, which is never null."""
        verdict = F.get(F.lit(list(VERDICTS)), F.col("prediction").cast("int"))
        scored = self.tree.transform(_with_features(purchases, self.usual_errors))
        return scored.select(*purchases.columns, verdict.alias("predicted_verdict"))


def _with_features(purchases: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``features``, imputing zero deviation for a null error or an unknown category."""
    deviations = {name: F.col(name) - F.col(f"usual.{name}") for name in ERROR_COLUMNS}
    deviations["decisive"] = F.coalesce(
        *(deviations[name] for name in _KEY_ERROR_COLUMNS)
    )
    inputs = {
        f"excess_{name}": _to_clipped_steps(value) for name, value in deviations.items()
    }
    df = lookup(purchases, baselines, ["category"], "left").withColumns(inputs)
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(df)


def _to_clipped_steps(deviation: Column) -> Column:
    steps = F.rint(F.coalesce(deviation, F.lit(0.0)) / _STEP_CM) + 0.0
    return F.least(F.greatest(steps, F.lit(-_MAX_STEPS)), F.lit(_MAX_STEPS))
