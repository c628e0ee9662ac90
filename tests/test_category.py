"""Tests for the category classifier against a reference naive Bayes over unhashed tokens."""

import pytest

from hemwise.functions.text import WHITE_SPACE
from hemwise.models import category
from hemwise.plans import titles
from hemwise.sources.outputs import get_latest_run
from hemwise.sources.tables import read_table
from tests.plain_bayes import LABELLED_SQL, ReferenceNaiveBayes, words
from tests.rows import create_table_df
from tests.support import assert_rows, sample_tables_path, fetch_sql_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_tables_path(request.param)


@pytest.fixture(scope="module")
def model_path(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    category.save(
        category.train(read_table(spark, data_dir, "study_titles")), spark, path
    )
    return path


def test_term_vectors_count_every_token(spark, data_dir):
    titles_sql = "SELECT title_id, title FROM study_titles WHERE title IS NOT NULL"
    titles_by_id = dict(fetch_sql_rows(titles_sql, data_dir))
    vectors = {}
    actual = titles.title_term_vectors(spark, data_dir).collect()
    assert len(actual) == len(titles_by_id)
    for title_id, token_count, buckets, counts in actual:
        tokens = tuple(sorted(words(titles_by_id[title_id])))
        assert token_count == len(tokens) == sum(counts)
        assert buckets == sorted(set(buckets)) and len(counts) == len(buckets)
        assert vectors.setdefault(tokens, (buckets, counts)) == (buckets, counts)
    used_buckets = {bucket for row in actual for bucket in row.buckets}
    assert used_buckets <= set(range(category.NUM_FEATURES))
    assert 2 * len(used_buckets) >= len(
        {token for tokens in vectors for token in tokens}
    )


def test_training_summary_matches_reference_model(spark, data_dir, model_path):
    rows = fetch_sql_rows(LABELLED_SQL, data_dir)
    reference = ReferenceNaiveBayes(rows)
    model = category.load(spark, model_path)
    summary_df = category.training_summary(
        read_table(spark, data_dir, "study_titles"), model
    )
    assert_rows(
        summary_df.drop("hits"),
        [
            (
                label,
                reference.titles[label],
                reference.tokens[label],
                reference.log_prior(label),
            )
            for label in reference.titles
        ],
    )
    assert abs(
        sum(row.hits for row in summary_df.collect()) - reference.hits(rows)
    ) <= 0.03 * len(rows)


def test_crawl_predictions_match_reference_model(spark, data_dir, model_path):
    reference = ReferenceNaiveBayes(fetch_sql_rows(LABELLED_SQL, data_dir))
    predictions = {}
    labels_by_category = dict(sorted(fetch_sql_rows("FROM category_labels", data_dir)))
    titles_sql = "SELECT line_id, title, category FROM raw_garments WHERE title IS NOT NULL ORDER BY 1"
    actual = sorted(
        titles.category_predict(spark, data_dir, model_path=model_path).collect()
    )
    for row, (line_id, title, category_name) in zip(
        actual, fetch_sql_rows(titles_sql, data_dir), strict=True
    ):
        predicted = predictions.setdefault(title, row.predicted_label)
        source_label = labels_by_category.get(
            category_name and category_name.strip(WHITE_SPACE)
        )
        assert row == (
            line_id,
            predicted,
            source_label,
            None if source_label is None else source_label != predicted,
        )
    assert reference.hits((None, *entry) for entry in predictions.items()) >= 0.9 * len(
        predictions
    )


def test_streaming_predictions_match_batch(spark, data_dir, model_path):
    charts_df = read_table(spark, data_dir, "size_charts").select("chart_id", "title")
    stream_rows = titles.stream_category_predict(
        spark, data_dir, model_path=model_path
    ).collect()
    assert_rows(
        stream_rows,
        category.with_predicted_label(charts_df, category.load(spark, model_path)),
    )
    assert all(
        (row.title is None) == (row.predicted_label is None) for row in stream_rows
    )


def test_cross_validation_holds_out_each_fold(spark, data_dir, tmp_path):
    rows = fetch_sql_rows(LABELLED_SQL, data_dir)
    reference_hits = 0
    for fold in range(5):
        reference = ReferenceNaiveBayes(row for row in rows if row[0] % 5 != fold)
        reference_hits += reference.hits(row for row in rows if row[0] % 5 == fold)
    predictions_df = titles.category_cross_validation(spark, data_dir, str(tmp_path))
    assert_rows(
        predictions_df.drop("predicted_label"),
        [(title_id, title_id % 5, label) for title_id, _, label in rows],
    )
    overall = (
        get_latest_run(spark, str(tmp_path))
        .read("accuracy")
        .where("label IS NULL")
        .first()
    )
    assert overall.hits == predictions_df.where("predicted_label = label_id").count()
    assert overall.accuracy == pytest.approx(reference_hits / len(rows), abs=0.05)


def test_cross_validation_does_not_leak_held_out_labels(spark):
    def get_predictions(*title_ids):
        rows = [
            {"title_id": title_id, "title": str(title_id), "label_id": title_id}
            for title_id in title_ids
        ]
        predictions_df = category.cross_validate(
            create_table_df(spark, "study_titles", rows)
        )
        return predictions_df.select("label_id", "predicted_label")

    assert_rows(get_predictions(1, 2), [(1, 2), (2, 1)])
    assert_rows(get_predictions(1, 6), [(1, None), (6, None)])


def test_retraining_overwrites_saved_model(spark, tmp_path):
    for label_id in (3, 2**40):
        train_df = create_table_df(
            spark, "study_titles", [{"title": "tee", "label_id": label_id}]
        )
        category.save(category.train(train_df), spark, str(tmp_path))
    predictions_df = category.with_predicted_label(
        train_df, category.load(spark, str(tmp_path))
    )
    assert predictions_df.first().predicted_label == 2**40


def test_train_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(category, "MAX_LABELS", 2)
    train_df = create_table_df(
        spark, "study_titles", [{"title": "tee", "label_id": i} for i in range(3)]
    )
    with pytest.raises(ValueError, match="more than 2 different labels"):
        category.train(train_df)
