"""Find the best-fitting sizes and garments for each known wearer, regardless of stated size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemwise.catalog.feed import GARMENT_KEY, zip_size_entries
from hemwise.fitting.errors import get_comparable_measures
from hemwise.fitting.wearers import stated_size
from hemwise.functions.measures import is_measured, measured
from hemwise.functions.size_choice import (
    select_best_size,
    non_null_bitmask,
    score_sizes,
    build_size_offer,
)
from hemwise.functions.text import first_letter
from hemwise.operators.joins import join_panel
from hemwise.operators.ranking import top_n_per_group
from hemwise.operators.reshape import select_with_pushdown_barrier
from hemwise.schemas import GARMENT_MEASURES
from hemwise.sources.scratch import materialize

# Log-scale grid cells are 4% wide, which keeps the cell count low for any unit of measurement.
_CELLS_PER_LOG_UNIT = 25


def find_best_sizes(products: DataFrame, wearers: DataFrame) -> DataFrame:
    """Return the size with the lowest total absolute error per product and wearer of its sex."""

    def to_offer(entry: Column) -> Column:
        values = {
            name: measured(value)
            for name, value in get_comparable_measures(entry).items()
        }
        return build_size_offer(entry["size_label"], values)

    labelled_sizes = F.filter(
        zip_size_entries(), lambda entry: entry["size_label"].isNotNull()
    )
    offers = products.select(
        "product_id",
        first_letter("gender").alias("sex"),
        F.transform(labelled_sizes, to_offer).alias("offers"),
    )
    body_measures = {name: F.col(name) for name in GARMENT_MEASURES}
    panel = wearers.select(
        "wearer_id",
        "sex",
        stated_size("top_size").alias("top_size"),
        *(measured(value).alias(name) for name, value in body_measures.items()),
    ).withColumn("known", non_null_bitmask(list(body_measures.values())))
    scored_sizes = score_sizes(
        F.col("offers"), body_measures, F.col("known"), mean=False
    )
    best_sizes = select_with_pushdown_barrier(
        join_panel(offers, panel, ["sex"]).withColumn("scored", scored_sizes),
        ["product_id", "wearer_id", "top_size"],
        best=select_best_size(F.col("scored")),
    )
    return best_sizes.where(F.col("best").isNotNull()).select(
        "product_id",
        "wearer_id",
        "best.size_label",
        F.col("best.score").alias("total_error"),
        F.col("best.size_label").eqNullSafe(F.col("top_size")).alias("is_known_size"),
    )


def find_closest_garments(
    garments: DataFrame, wearers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` garments with the least shoulder and chest slack per wearer and category.

    Neither measurement may be smaller than the wearer's. Garments are binned into a grid on the two
    measurements, and each wearer is joined only to cells that could contain a top match.
    """
    has_both_measures = is_measured(F.col("shoulder")) & is_measured(F.col("chest"))
    tie_breakers = [F.asc_nulls_last(name) for name in GARMENT_KEY]
    offers = garments.where(F.col("category").isNotNull() & has_both_measures).select(
        first_letter("gender").alias("sex"),
        "category",
        *GARMENT_KEY,
        (F.col("shoulder") * 2).alias("shoulder"),
        "chest",
    )
    # Among garments with equal measurements, only the first top_n in tie-break order can qualify.
    offers = top_n_per_group(
        offers, ["sex", "category", "shoulder", "chest"], tie_breakers, top_n
    )
    cell = F.array(
        *(F.floor(F.log(name) * _CELLS_PER_LOG_UNIT) for name in ("shoulder", "chest"))
    )
    offers = materialize(offers.drop("rank_no").withColumn("cell", cell))
    panel = wearers.where(has_both_measures).select(
        "wearer_id", "sex", F.struct("shoulder", "chest").alias("body")
    )
    candidates = (
        offers.join(
            _find_candidate_cells(offers, panel, top_n), ["sex", "category", "cell"]
        )
        .where(_fits_body("shoulder", "chest"))
        .withColumn("slack_cm", _total_slack("shoulder", "chest"))
    )
    return top_n_per_group(
        candidates, ["wearer_id", "category"], ["slack_cm", *tie_breakers], top_n
    ).select("wearer_id", "category", "rank_no", *GARMENT_KEY, "slack_cm")


def _find_candidate_cells(offers: DataFrame, panel: DataFrame, top_n: int) -> DataFrame:
    """Return the grid cells to search for each wearer.

    A cell is pruned if at least ``top_n`` garments in other cells are guaranteed to fit better.
    """
    cell_stats = offers.groupBy("sex", "category", "cell").agg(
        F.count("*").alias("garments"),
        *(F.min(name).alias(f"min_{name}") for name in ("shoulder", "chest")),
        *(F.max(name).alias(f"max_{name}") for name in ("shoulder", "chest")),
    )
    min_slack = _total_slack("min_shoulder", "min_chest")
    max_slack = _total_slack("max_shoulder", "max_chest")
    window = Window.partitionBy("wearer_id", "category")
    guaranteed_fit_count = F.when(
        _fits_body("min_shoulder", "min_chest"), F.col("garments")
    )
    return (
        join_panel(cell_stats, panel, ["sex"])
        .where(_fits_body("max_shoulder", "max_chest"))
        .withColumn("sure", F.sum(guaranteed_fit_count).over(window.orderBy(max_slack)))
        .withColumn(
            "enough", F.min(F.when(F.col("sure") >= top_n, max_slack)).over(window)
        )
        .where(F.col("enough").isNull() | (min_slack <= F.col("enough")))
        .select("sex", "category", "cell", "wearer_id", "body")
    )


def _fits_body(shoulder_col: str, chest_col: str) -> Column:
    return (F.col(shoulder_col) >= F.col("body.shoulder")) & (
        F.col(chest_col) >= F.col("body.chest")
    )


def _total_slack(shoulder_col: str, chest_col: str) -> Column:
    return (F.col(shoulder_col) - F.col("body.shoulder")) + (
        F.col(chest_col) - F.col("body.chest")
    )
