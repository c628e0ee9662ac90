"""Score and select a product's sizes with array expressions, which avoids a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemwise.functions.measures import sum_columns

SCORE_TOLERANCE = 1e-9


def non_null_bitmask(values: Sequence[Column]) -> Column:
    """Return a bitmask in which bit ``i`` is set if ``values[i]`` is not null."""
    return sum_columns(
        F.nvl2(value, F.lit(1 << i), F.lit(0)) for i, value in enumerate(values)
    )


def build_size_offer(size_label: Column, measures: Mapping[str, Column]) -> Column:
    """Build a struct of a size label, its target body measurements and their non-null bitmask.

    Unknown measurements are null.
    """
    return F.struct(
        size_label.alias("size_label"),
        *(value.alias(name) for name, value in measures.items()),
        non_null_bitmask(list(measures.values())).alias("known"),
    )


def score_sizes(
    offers: Column, body: Mapping[str, Column], body_mask: Column, mean: bool
) -> Column:
    """Return each offer's ``size_label`` and ``score``, its total or ``mean`` absolute error.

    Only measurements present in both the offer and the body count; if there are none, the score is
    null. ``body_mask`` is the body's :func:`non_null_bitmask` and must use the offers' bit order.
    """

    def score_offer(offer: Column) -> Column:
        abs_errors = (
            F.coalesce(F.abs(offer[name] - body_cm), F.lit(0.0))
            for name, body_cm in body.items()
        )
        total_error = sum_columns(abs_errors)
        shared_count = F.bit_count(offer["known"].bitwiseAND(body_mask))
        score = F.when(
            shared_count > 0, total_error / shared_count if mean else total_error
        )
        return F.struct(offer["size_label"].alias("size_label"), score.alias("score"))

    return F.transform(offers, score_offer)


def select_best_size(scored_sizes: Column) -> Column:
    """Return the lowest-scoring size from :func:`score_sizes`, or null if none has a score.

    Scores within :data:`SCORE_TOLERANCE` of the minimum count as ties, broken by the lowest label,
    so that the order of floating-point additions cannot change the result.
    """
    threshold = F.array_min(scored_sizes["score"]) + SCORE_TOLERANCE
    tied_sizes = F.zip_with(
        scored_sizes,
        F.array_repeat(threshold, F.size(scored_sizes)),
        lambda size, max_score: F.when(size["score"] <= max_score, size),
    )
    return F.array_min(tied_sizes)
