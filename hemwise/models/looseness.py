"""Regression models of garment looseness for purchases that buyers rated as fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.functions.measures import snap_to_zero
from hemwise.operators.additive import Factor, fit_additive_offsets
from hemwise.schemas import BODY_MEASURES

# Larger errors come from measurements in the wrong unit.
MAX_ERROR_CM = 50

_NOISE, _RELATIVE_NOISE = 1e-5, 1e-14


def fit_linear_regressions(purchases: DataFrame) -> DataFrame:
    """Regress garment on body size for fitting purchases, per category, gender and measure."""
    points = (
        F.struct(
            F.col(f"body.{name}").alias("x"), F.col(f"garment.{name}").alias("y")
        ).alias(name)
        for name in BODY_MEASURES
    )
    x, y = F.col("point.x"), F.col("point.y")
    residual_var = F.var_pop(y) - F.regr_slope(y, x) * F.covar_pop(y, x)
    # For collinear points, the residual variance is only floating-point error, so treat it as 0.
    mse = F.when(residual_var > F.var_pop(y) * _RELATIVE_NOISE, residual_var).otherwise(
        0.0
    )
    return (
        purchases.where((F.col("verdict") == "fit") & F.col("category").isNotNull())
        .unpivot(["category", "gender"], list(points), "measure", "point")
        .where(F.abs(y - x) <= MAX_ERROR_CM)
        .groupBy("category", "gender", "measure")
        .agg(
            F.count("*").alias("purchases"),
            snap_to_zero(F.regr_slope(y, x), _NOISE).alias("slope"),
            snap_to_zero(F.regr_intercept(y, x), _NOISE).alias("intercept"),
            snap_to_zero(F.sqrt(mse), _NOISE).alias("rmse_cm"),
            (F.min(x) < F.max(x)).alias("is_line"),
        )
        .where("is_line")
        .drop("is_line")
    )


def fit_brand_and_user_offsets(
    purchases: DataFrame, penalty: float = 5.0, tolerance_cm: float = 0.005
) -> DataFrame:
    """Estimate each brand's and each user's offset from the mean chest looseness.

    The offsets are fitted jointly, so a brand's cut is not confounded with its buyers' preferences.
    The L2 penalty shrinks offsets based on few purchases towards 0.
    """
    fitting = purchases.where(
        (F.col("verdict") == "fit")
        & F.col("brand").isNotNull()
        & (F.abs("chest_error") <= MAX_ERROR_CM)
    )
    users, brands = fit_additive_offsets(
        fitting.withColumn("y", F.col("chest_error")),
        Factor("user_id", penalty),
        Factor("brand", penalty),
        tolerance_cm,
    )

    def format_offsets(offsets: DataFrame, kind: str, key: str) -> DataFrame:
        projected = offsets.select(
            F.lit(kind), F.col(key).cast("string"), "rows", "offset"
        )
        return projected.toDF("kind", "subject", "purchases", "offset_cm")

    return format_offsets(brands, "brand", "brand").union(
        format_offsets(users, "user", "user_id")
    )
