"""Numeric top size prediction from body measurements, for cold-start users with no purchases."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.schemas import CM_PER_INCH
from hemwise.sources.outputs import Run
from hemwise.sources.tables import create_local_df

TOP_SIZES = range(80, 120, 5)
DEFAULT_TOP_SIZE = "95"
# Plausible (min, max) range of each adult body measurement, in centimetres.
PLAUSIBLE_CM = {
    "shoulder": (55, 130),
    "chest": (60, 160),
    "waist": (45, 160),
    "hip": (60, 170),
    "thigh": (30, 100),
}


def filter_fitting_tops(purchases: DataFrame) -> DataFrame:
    """Return fitting purchases with a numeric top size and a non-null chest error."""
    return purchases.where(
        (F.col("verdict") == "fit")
        & F.col("chest_error").isNotNull()
        & F.col("bought_size").isin(*map(str, TOP_SIZES))
    )


@dataclass(frozen=True)
class TopSizeModel:
    """A linear regression of top size on the five body measurements and gender.

    Top sizes are circumferences, so regression suits them better than eight unordered classes.
    """

    line: LinearRegressionModel

    @classmethod
    def fit(cls, tops: DataFrame) -> "TopSizeModel":
        """Train on the output of :func:`filter_fitting_tops`.

        A default-size row with no measurements is added as a prior. If the input is empty, that
        row determines the prediction.
        """
        prior = create_local_df(
            tops.sparkSession, [(DEFAULT_TOP_SIZE,)], "bought_size string"
        )
        examples = _with_features(
            tops.unionByName(prior, allowMissingColumns=True)
        ).select("features", F.col("bought_size").try_cast("double").alias("label"))
        return cls(LinearRegression(solver="normal", regParam=0.01).fit(examples))

    @classmethod
    def load(cls, run: Run) -> "TopSizeModel":
        """Load the model from a job's output."""
        return cls(LinearRegressionModel.load(run.path("line")))

    def save(self, run: Run) -> None:
        """Save the model to a job's output."""
        self.line.save(run.path("line"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_size`` from ``body`` and ``gender``, rounded to the nearest top size."""
        rounded = F.round(F.col("prediction") / TOP_SIZES.step) * TOP_SIZES.step
        size = F.least(F.greatest(rounded, F.lit(TOP_SIZES[0])), F.lit(TOP_SIZES[-1]))
        scored = self.line.transform(_with_features(df))
        return scored.select(
            *df.columns, size.cast("int").cast("string").alias("predicted_size")
        )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``, converting inches and millimetres to cm and flagging missing values."""
    inputs = {"is_male": F.col("gender").eqNullSafe("male")}
    for measure, bounds in PLAUSIBLE_CM.items():
        candidates_cm = (
            F.col(f"body.{measure}") * factor for factor in (1, CM_PER_INCH, 0.1)
        )
        value = F.coalesce(*(F.when(cm.between(*bounds), cm) for cm in candidates_cm))
        inputs |= {
            f"{measure}_cm": F.coalesce(value, F.lit(0.0)),
            f"no_{measure}": value.isNull(),
        }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(df.withColumns(inputs))
