"""Evaluate models trained on purchases against simple baselines on a holdout set."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hemwise.catalog.feed import extract_feed_garments
from hemwise.fitting.purchases import compute_purchase_fit_errors
from hemwise.models.top_size import TOP_SIZES, TopSizeModel
from hemwise.models.verdict import VerdictModel
from hemwise.plans import purchases
from hemwise.plans.purchases_sql import MEASURED_PURCHASES_SQL
from hemwise.schemas import VERDICTS
from hemwise.sources.outputs import get_latest_run
from hemwise.sources.tables import read_table
from tests.rows import day, entry, pull, request, write_tables
from tests.support import assert_rows, sample_tables_path, fetch_sql_rows

HOLDOUT_PREDICATE = "requested_at >= '2024-06-01'"
TOP_LABELS = tuple(map(str, TOP_SIZES))


@pytest.fixture(scope="module")
def data_dir():
    return sample_tables_path("sf0.01")


def check_against_baseline(
    spark, predictions, output_dir, examples, default_label, order=str
):
    """Check the predictions and stored accuracy, and return the accuracy gain over a baseline.

    Each example is ``(request_id, label, is_held_out, *group_key)``. The baseline predicts the
    most frequent training label in each group.
    """
    label_counts = defaultdict(Counter)
    for _, label, is_held_out, *group_key in examples:
        if not is_held_out:
            label_counts[tuple(group_key)][label] += 1
    baseline = {
        group_key: max(sorted(counts, key=order), key=counts.get)
        for group_key, counts in label_counts.items()
    }
    holdout, predictions = [
        example for example in examples if example[2]
    ], predictions.collect()
    assert_rows([row[:2] for row in predictions], [example[:2] for example in holdout])
    accuracy = np.mean([actual == predicted for _, actual, predicted in predictions])
    overall_metrics = (
        get_latest_run(spark, output_dir)
        .read("accuracy")
        .where("label IS NULL")
        .first()
    )
    assert overall_metrics.accuracy == pytest.approx(accuracy)
    return accuracy - np.mean(
        [baseline.get(example[3:], default_label) == example[1] for example in holdout]
    )


def assert_saved_model_agrees(spark, data_dir, model, predictions_df):
    purchases_df = compute_purchase_fit_errors(
        read_table(spark, data_dir, "fit_requests").join(
            predictions_df, "request_id", "left_semi"
        ),
        read_table(spark, data_dir, "user_sizes"),
        extract_feed_garments(read_table(spark, data_dir, "garment_feed")),
    )
    assert_rows(
        model.predict(purchases_df).select(predictions_df.columns), predictions_df
    )


def test_verdict_model_is_comparable_to_binned_error_baseline(
    spark, data_dir, tmp_path
):
    examples = fetch_sql_rows(
        f"""SELECT request_id, verdict, {HOLDOUT_PREDICATE}, category,
                   floor(coalesce(chest_error, waist_error) / 4)
            FROM ({MEASURED_PURCHASES_SQL}) WHERE verdict IN {VERDICTS}""",
        data_dir,
    )
    output_dir = str(tmp_path)
    predictions_df = purchases.fit_verdict_model(spark, data_dir, output_dir)
    assert (
        check_against_baseline(spark, predictions_df, output_dir, examples, "fit")
        >= -0.05
    )
    assert_saved_model_agrees(
        spark,
        data_dir,
        VerdictModel.load(get_latest_run(spark, output_dir)),
        predictions_df,
    )


def test_top_size_model_is_comparable_to_binned_chest_baseline(
    spark, data_dir, tmp_path
):
    examples = fetch_sql_rows(
        f"""SELECT request_id, bought_size, {HOLDOUT_PREDICATE}, gender, floor(chest_m / 5)
            FROM ({MEASURED_PURCHASES_SQL})
            WHERE verdict = 'fit' AND chest_error IS NOT NULL AND bought_size IN {TOP_LABELS}""",
        data_dir,
    )
    output_dir = str(tmp_path)
    predictions_df = purchases.top_size_model(spark, data_dir, output_dir)
    assert (
        check_against_baseline(
            spark, predictions_df, output_dir, examples, "95", order=int
        )
        >= -0.05
    )
    assert_saved_model_agrees(
        spark,
        data_dir,
        TopSizeModel.load(get_latest_run(spark, output_dir)),
        predictions_df,
    )


def test_collaborative_model_beats_most_frequent_size_baseline(
    spark, data_dir, tmp_path
):
    examples = fetch_sql_rows(
        f"""WITH fitting AS (
                SELECT DISTINCT * FROM fit_requests
                WHERE verdict = 'fit' AND COLUMNS(*) IS NOT NULL),
            history AS (FROM fitting WHERE NOT {HOLDOUT_PREDICATE})
            SELECT request_id, bought_size, {HOLDOUT_PREDICATE}, product_id FROM fitting
            SEMI JOIN history AS of_user USING (user_id)
            SEMI JOIN history AS of_product USING (product_id)""",
        data_dir,
    )
    predictions_df = purchases.collaborative_size_predict(
        spark, data_dir, str(tmp_path)
    )
    assert (
        check_against_baseline(spark, predictions_df, str(tmp_path), examples, None) > 0
    )
    product_by_request = {request_id: product for request_id, _, _, product in examples}
    training_pairs = {
        (product, size) for _, size, is_held_out, product in examples if not is_held_out
    }
    assert all(
        (product_by_request[row[0]], row.predicted_size) in training_pairs
        for row in predictions_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "labels"),
    [(purchases.fit_verdict_model, VERDICTS), (purchases.top_size_model, TOP_LABELS)],
)
def test_predicts_valid_labels_for_edge_case_purchases(spark, odd_dir, query, labels):
    predicted_labels = {row[-1] for row in query(spark, odd_dir).collect()}
    assert predicted_labels and predicted_labels <= set(labels)


def test_predicts_default_label_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        garment_feed=[pull(1, size_label="110")],
        user_sizes=[entry(1)],
        fit_requests=[request(1, bought_size="110", requested_at=day(170))],
    )
    assert_rows(purchases.fit_verdict_model(spark, data_dir), [(1, "fit", "fit")])
    assert_rows(purchases.top_size_model(spark, data_dir), [(1, "110", "95")])


def test_brand_and_user_offsets_match_closed_form_solution(spark, odd_dir):
    examples = fetch_sql_rows(
        f"""SELECT brand, user_id::VARCHAR, chest_error FROM ({MEASURED_PURCHASES_SQL})
            WHERE verdict = 'fit' AND brand IS NOT NULL AND abs(chest_error) <= 50""",
        odd_dir,
    )
    pairs = [{("brand", brand), ("user", user)} for brand, user, _ in examples]
    factor_levels = sorted(set.union(*pairs))
    y = np.array([example[2] for example in examples])
    design = np.array(
        [[level in pair for level in factor_levels] for pair in pairs], float
    )
    normal_matrix = design.T @ design + 5 * np.eye(len(factor_levels))
    expected = np.linalg.solve(normal_matrix, design.T @ (y - y.mean()))
    actual = sorted(purchases.brand_user_offsets(spark, odd_dir).collect())
    assert [row[:2] for row in actual] == factor_levels
    assert [row.purchases for row in actual] == design.sum(axis=0).tolist()
    assert [row.offset_cm for row in actual] == pytest.approx(expected, abs=0.01)
