"""Size prediction from purchase history alone.

Size labels use different scales, such as 90-95-100, S-M-L, 44-55-66 and 28-30-32. To make them
comparable, each is converted to size steps from the mean purchase on its scale. The centred size of
a fitting purchase is then modelled as a user offset (how large the user is) plus a product offset
(how small the product runs), fitted jointly over all users and products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.catalog.standards import LETTER_SIZES
from hemwise.fitting.requests import is_fitting_purchase
from hemwise.functions.text import trim
from hemwise.operators.additive import Factor, fit_additive_offsets
from hemwise.operators.joins import lookup
from hemwise.sources.scratch import materialize

# L2 penalties: users differ by several sizes, but products rarely run a whole size off.
USER_PENALTY = 0.2
PRODUCT_PENALTY = 5.0
TOLERANCE_STEPS = 0.05
# Weight of a size's log purchase count relative to its squared error in size steps.
POPULARITY_WEIGHT = 0.1

_SIZE_NUMBER = r"(?<![0-9])[0-9]{2,3}(?![0-9])"


def get_fitting_purchases(requests: DataFrame) -> DataFrame:
    """Return deduplicated fitting purchases with non-null user and product ids."""
    return (
        requests.where(is_fitting_purchase())
        .dropna(subset=["user_id", "product_id"])
        .distinct()
    )


def predict_from_history(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests whose user and product are both in ``history``, with ``predicted_size``.

    Among the sizes in which the product was bought, picks the one closest to the model's estimate,
    with a bonus for popularity. A label with no scale, such as ``FREE``, has an error of one step.
    """
    centred = materialize(_with_centred_size_steps(history))
    user_offsets, product_offsets = fit_additive_offsets(
        centred.where(F.col("y").isNotNull()),
        Factor("user_id", USER_PENALTY),
        Factor("product_id", PRODUCT_PENALTY),
        TOLERANCE_STEPS,
    )
    buyers = centred.select("user_id").distinct().join(user_offsets, "user_id", "left")
    candidates = (
        centred.groupBy("product_id", F.col("bought_size").alias("size"))
        .agg(F.max("y").alias("steps"), F.count("*").alias("purchases"))
        .groupBy("product_id")
        .agg(F.collect_list(F.struct("size", "steps", "purchases")).alias("choices"))
        .join(product_offsets, "product_id", "left")
    )
    offset = F.coalesce("offset", F.lit(0.0))
    buyers = buyers.select("user_id", offset.alias("user_steps"))
    candidates = candidates.select(
        "product_id", "choices", offset.alias("product_steps")
    )
    matched = lookup(lookup(requests, buyers, ["user_id"]), candidates, ["product_id"])

    def score_size(size: Column) -> Column:
        error = F.coalesce(
            size["steps"] - F.col("user_steps") - F.col("product_steps"), F.lit(1.0)
        )
        cost = error**2 - POPULARITY_WEIGHT * F.log(size["purchases"])
        return F.struct(cost.alias("cost"), size["size"].alias("size"))

    best_size = F.array_min(F.transform("choices", score_size))["size"]
    return matched.select(*requests.columns, best_size.alias("predicted_size"))


def _with_centred_size_steps(history: DataFrame) -> DataFrame:
    """Return each purchase with ``y``, its size step minus the mean for purchases on its scale."""
    sizes = materialize(_with_size_scale(history.groupBy("bought_size").count()))
    mean_step = F.sum(F.col("step") * F.col("count")) / F.sum("count")
    scale_means = sizes.groupBy("ladder").agg(mean_step.alias("average"))
    steps = lookup(sizes, scale_means, ["ladder"]).select(
        "bought_size", (F.col("step") - F.col("average")).alias("y")
    )
    purchases = history.select("user_id", "product_id", "bought_size")
    return lookup(purchases, steps, ["bought_size"], "left")


def _with_size_scale(sizes: DataFrame) -> DataFrame:
    """Add each size's scale (``ladder``) and ``step``. In ``M(95)`` the number takes precedence."""
    parsed_cols = {
        "number": F.regexp_extract("bought_size", _SIZE_NUMBER, 0).try_cast("int"),
        "letter": F.array_position(
            F.lit(list(LETTER_SIZES)), F.upper(trim("bought_size"))
        ),
    }
    number, letter = map(F.col, parsed_cols)

    def to_struct(scale: str, step: Column) -> Column:
        return F.struct(F.lit(scale).alias("ladder"), step.cast("double").alias("step"))

    position = (
        F.when(
            number.between(44, 99) & (number % 11 == 0), to_struct("dress", number / 11)
        )
        .when(number < 60, to_struct("waist", number / 2))
        .when(number.isNotNull(), to_struct("chest", number / 5))
        .when(letter > 0, to_struct("letter", letter))
    )
    return (
        sizes.withColumns(parsed_cols)
        .withColumn("rung", position)
        .select(*sizes.columns, "rung.*")
    )
