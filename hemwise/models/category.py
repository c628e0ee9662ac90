"""Product title category classifier: naive Bayes over hashed term frequencies."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.functions.text import WHITE_SPACE_PATTERN
from hemwise.sources.outputs import get_latest_run, publish
from hemwise.sources.scratch import materialize_with_metrics

NUM_FEATURES = 10_000
# Bounds the model size, since it stores a weight for every (feature, label) pair.
MAX_LABELS = 5_000

_MODEL_NAME = "category_model"
_log = logging.getLogger(__name__)


def build_term_vectors(titles: DataFrame) -> DataFrame:
    """Return each title's token count, sorted non-empty hash buckets and bucket counts."""
    hashed = PipelineModel(_build_featurizers()).transform(
        titles.where(F.col("title").isNotNull())
    )
    vector = F.unwrap_udt("features")
    return hashed.select(
        "title_id",
        F.size("tokens").alias("token_count"),
        vector["indices"].alias("buckets"),
        vector["values"].cast("array<int>").alias("bucket_counts"),
    )


def filter_labelled(titles: DataFrame) -> DataFrame:
    """Return the rows that have both a title and a label."""
    return titles.dropna(subset=["title", "label_id"])


def train(titles: DataFrame) -> PipelineModel:
    """Fit the classifier as a plain MLlib pipeline that includes the label id mapping."""
    examples = filter_labelled(titles)
    return _fit(
        examples,
        [label_id for label_id, _ in _aggregate_by_label(examples, F.count("*"))],
    )


def save(model: PipelineModel, spark: SparkSession, model_path: str) -> None:
    """Publish the classifier under ``model_path``, superseding any previous version."""
    with publish(spark, model_path) as run:
        model.save(run.path(_MODEL_NAME))


def load(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the latest classifier published under ``model_path``."""
    return PipelineModel.load(get_latest_run(spark, model_path).path(_MODEL_NAME))


def with_predicted_label(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``predicted_label`` of each row's ``title``, null for a null title."""
    return _score_titles(rows, model).select(*rows.columns, "predicted_label")


def training_summary(titles: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each label's title, token and correct prediction counts and smoothed log prior."""
    counts, metrics = materialize_with_metrics(
        _score_titles(filter_labelled(titles), model)
        .groupBy("label_id")
        .agg(
            F.count("*").alias("titles"),
            F.sum(F.size("tokens")).alias("tokens"),
            F.count_if(F.col("predicted_label") == F.col("label_id")).alias("hits"),
        ),
        smoothed_titles=F.sum(F.col("titles") + 1),
    )
    log_prior = F.log((F.col("titles") + 1) / metrics["smoothed_titles"]).alias(
        "log_prior"
    )
    return counts.select("label_id", "titles", "tokens", log_prior, "hits")


def cross_validate(titles: DataFrame, folds: int = 5) -> DataFrame:
    """Return the fold number and out-of-fold prediction for each labelled title."""
    fold_no = F.col("fold_no")
    df = filter_labelled(titles).withColumn(
        "fold_no", F.pmod("title_id", F.lit(folds)).cast("int")
    )
    folds_by_label = _aggregate_by_label(df, F.collect_set("fold_no"))

    def predict_fold(fold: int) -> DataFrame:
        label_ids = [
            label_id
            for label_id, label_folds in folds_by_label
            if label_folds != [fold]
        ]
        model = _fit(df.where(fold_no != fold), label_ids)
        return with_predicted_label(df.where(fold_no == fold), model)

    with ThreadPoolExecutor(folds) as pool:
        dfs = pool.map(
            inheritable_thread_target(titles.sparkSession)(predict_fold), range(folds)
        )
    return reduce(DataFrame.union, dfs).select(
        "title_id", fold_no, "label_id", "predicted_label"
    )


def _build_featurizers() -> list[Transformer]:
    delimiter = f"{WHITE_SPACE_PATTERN}+"
    return [
        RegexTokenizer(
            inputCol="title", outputCol="tokens", pattern=delimiter, toLowercase=False
        ),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
    ]


def _aggregate_by_label(titles: DataFrame, agg_expr: Column) -> list[tuple]:
    """Collect (label id, aggregate) pairs, sorted by label id."""
    label_rows = (
        titles.groupBy("label_id")
        .agg(agg_expr)
        .orderBy("label_id")
        .take(MAX_LABELS + 1)
    )
    if len(label_rows) > MAX_LABELS:
        raise ValueError(f"The titles have more than {MAX_LABELS} different labels.")
    return label_rows


def _fit(titles: DataFrame, label_ids: list[int]) -> PipelineModel:
    """Fit the pipeline, indexing classes in ``label_ids`` order. Ties go to the lowest index."""
    featurizers = _build_featurizers()
    if not label_ids:
        _log.warning(
            "There are no labelled titles to learn from; the model will predict null."
        )
        fallback = SQLTransformer(
            statement="SELECT *, string(NULL) AS predicted FROM __THIS__"
        )
        return PipelineModel([*featurizers, fallback])
    class_index = F.array_position(F.lit(label_ids), F.col("label_id")) - 1
    examples = (
        PipelineModel(featurizers).transform(titles).withColumn("label", class_index)
    )
    nb_model = NaiveBayes(smoothing=1.0, rawPredictionCol="", probabilityCol="").fit(
        examples
    )
    label_decoder = IndexToString(inputCol="prediction", outputCol="predicted")
    return PipelineModel(
        [*featurizers, nb_model, label_decoder.setLabels([*map(str, label_ids)])]
    )


def _score_titles(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the model, passing null titles as empty strings since the tokenizer fails on null."""
    original_title = F.col("_given")
    filled = rows.withColumns(
        {"_given": F.col("title"), "title": F.ifnull("title", F.lit(""))}
    )
    label = F.when(original_title.isNotNull(), F.col("predicted").cast("bigint"))
    return model.transform(filled).withColumns(
        {"title": original_title, "predicted_label": label}
    )
