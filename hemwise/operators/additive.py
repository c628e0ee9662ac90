"""Ridge regression of a value on two categorical keys of arbitrary cardinality.

The model is ``y = left offset + right offset``. Given the right offsets, the left ones have a
closed form. Substituting it leaves a symmetric system in the right offsets alone, which is solved
by the preconditioned conjugate gradient variant of Chronopoulos and Gear (1989), with one query per
iteration. All vectors are DataFrame columns, so neither factor has to fit in memory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators.joins import lookup
from hemwise.operators.running import find_hot_keys, with_group_totals
from hemwise.sources.scratch import LoopState, materialize_with_metrics


class Factor(NamedTuple):
    """A categorical factor: its non-null key column and the positive L2 penalty on its offsets."""

    key: str
    penalty: float


def fit_additive_offsets(
    df: DataFrame, left: Factor, right: Factor, tolerance: float, max_iter: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Fit the left and right offsets to the mean-centred column ``y``.

    Each result has the factor's key, ``rows`` and ``offset``. Every offset is within ``tolerance``
    of the exact solution. Pass the higher-cardinality factor as ``left``.
    """
    cells = _build_centred_cells(df, left, right)
    system = _LinearSystem(cells, left, right, find_hot_keys(cells, [left.key]))
    right_offsets = _solve(system, tolerance, max_iter).select(
        right.key, "rows", "offset"
    )
    return system.left_offsets(right_offsets), right_offsets


class _LinearSystem(NamedTuple):
    """The reduced linear system for the right offsets.

    ``cells`` has one row per pair of levels, with its row count ``n`` and centred sum ``y``.
    """

    cells: DataFrame
    left: Factor
    right: Factor
    hot_left_keys: dict[int, int]

    def start(self) -> DataFrame:
        """Return each right level's ``residual`` at offset 0 and diagonal dominance ``margin``."""
        n = F.col("n")
        return (
            self._with_left_fit(self.cells, offset=F.col("y"), kept=n)
            .groupBy(self.right.key)
            .agg(
                F.sum(n).alias("rows"),
                F.sum(F.col("y") - n * F.col("offset")).alias("residual"),
                (F.sum(n * (1 - F.col("kept"))) + self.right.penalty).alias("margin"),
            )
        )

    def with_probe(self, levels: DataFrame) -> DataFrame:
        """Add the preconditioned residual z (``probe``) and the matrix product Az (``image``)."""
        z = F.col("residual") / (F.col("rows") + self.right.penalty)
        levels = levels.withColumn("probe", z)
        n = F.col("n")
        joined = lookup(
            self.cells, levels.select(self.right.key, "probe"), [self.right.key]
        )
        fitted_sums = (
            self._with_left_fit(joined, fitted=n * F.col("probe"))
            .groupBy(self.right.key)
            .agg(F.sum(n * F.col("fitted")).alias("absorbed"))
        )
        az = F.col("residual") - F.col("absorbed")
        return (
            levels.join(fitted_sums, self.right.key)
            .withColumn("image", az)
            .drop("absorbed")
        )

    def left_offsets(self, right_offsets: DataFrame) -> DataFrame:
        """Compute the optimal left offsets for the given right offsets."""
        cells = lookup(self.cells, right_offsets.drop("rows"), [self.right.key])
        offset = F.sum(F.col("y") - F.col("n") * F.col("offset")) / (
            F.sum("n") + self.left.penalty
        )
        return cells.groupBy(self.left.key).agg(
            F.sum("n").alias("rows"), offset.alias("offset")
        )

    def _with_left_fit(self, cells: DataFrame, **totals: Column) -> DataFrame:
        """Add each total's regularized mean per left level: sum / (row count + penalty)."""
        values = {"left_rows": F.col("n"), **totals}
        summed = with_group_totals(cells, [self.left.key], values, self.hot_left_keys)
        denominator = F.col("left_rows") + self.left.penalty
        return summed.withColumns({name: F.col(name) / denominator for name in totals})


def _build_centred_cells(df: DataFrame, left: Factor, right: Factor) -> DataFrame:
    cells, metrics = materialize_with_metrics(
        df.groupBy(left.key, right.key).agg(
            F.count("*").alias("n"), F.sum("y").alias("y")
        ),
        mean=F.try_divide(F.sum("y"), F.sum("n")),
    )
    return cells.withColumn("y", F.col("y") - F.col("n") * (metrics["mean"] or 0.0))


def _solve(system: _LinearSystem, tolerance: float, max_iter: int) -> DataFrame:
    """Solve for ``offset`` using preconditioned conjugate gradients.

    In standard notation, with system matrix A, ``probe`` is the preconditioned residual z,
    ``image`` is Az, ``direction`` is the search direction p and ``effect`` is Ap.
    """
    residual = F.col("residual")
    z = F.col("probe")
    az = F.col("image")
    zeros = dict.fromkeys(["offset", "direction", "effect"], F.lit(0.0))
    state = LoopState()
    levels = state.advance(system.start()).withColumns(zeros)
    r_dot_z = curvature = 0.0
    for _ in range(max_iter):
        levels, metrics = state.advance_with(
            system.with_probe(levels),
            energy=F.sum(residual * z),
            curvature=F.sum(az * z),
            # In a diagonally dominant system, this is an upper bound on every offset's error.
            error=F.max(F.abs(residual) / F.col("margin")),
        )
        if (metrics["error"] or 0.0) <= tolerance:
            return levels
        beta = metrics["energy"] / r_dot_z if r_dot_z else 0.0
        r_dot_z = metrics["energy"]
        curvature = metrics["curvature"] - beta**2 * curvature
        alpha = r_dot_z / curvature
        p = z + beta * F.col("direction")
        ap = az + beta * F.col("effect")
        levels = levels.withColumns(
            {
                "offset": F.col("offset") + alpha * p,
                "residual": residual - alpha * ap,
                "direction": p,
                "effect": ap,
            }
        )
    raise RuntimeError(
        f"The offsets did not come within {tolerance} in {max_iter} steps."
    )
