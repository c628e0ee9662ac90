"""Tests that evaluate the quality, toxicity and language classifiers on held-out texts."""

from itertools import compress
from random import Random

import pytest
from pyspark.sql import functions as F

from hemwise.llm import language
from hemwise.llm.language import fit_language_model, identify_language
from hemwise.llm.quality import fit_quality_model, score_quality
from hemwise.llm.toxicity import fit_toxicity_model, score_toxicity
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    LANGUAGES,
    LONG_TEXT,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: f"{text[:30]}\n" * 12,
)
# Made-up placeholders for abusive words.
TOXIC_WORDS = {"insult": ("blorp", "snargle", "dweep"), "threat": ("zap", "krunk")}


def split(df):
    is_held_out = F.col("doc_id") % 3 == 0
    return df.where(~is_held_out), df.where(is_held_out)


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_quality_model_distinguishes_corrupted_text_from_prose(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(400)]
    rows = [
        (
            (doc_id, text, 1)
            if doc_id % 4
            else (doc_id, rng.choice(TEXT_CORRUPTIONS)(text), 0)
        )
        for doc_id, text in enumerate(texts)
    ]
    train_df, test_df = split(
        create_local_df(spark, rows, "doc_id bigint, text string, quality int")
    )
    scored_df = score_quality(test_df, fit_quality_model(train_df, train_df))
    assert share(scored_df, "predicted = quality") >= 0.97


def test_quality_model_learns_structure_and_metadata_interaction(spark):
    # Tables are high quality on one site and prose on the other, so no single feature is predictive.
    rng, rows = Random(2), []
    for doc_id in range(400):
        is_table = rng.random() < 0.5
        site = rng.choice(["sheets", None])
        text = generate_text(rng, 50).replace(" ", " | " if is_table else " ")
        rows.append(
            (doc_id, text, site, rng.random(), int(is_table == (site == "sheets")))
        )
    schema = "doc_id bigint, text string, site string, rank double, quality int"
    train_df, test_df = split(create_local_df(spark, rows, schema))
    scored_df = score_quality(
        test_df, fit_quality_model(train_df, train_df, metadata=["site", "rank"])
    )
    assert share(scored_df, "predicted = quality") >= 0.97


def test_detects_each_toxicity_category(spark):
    rng, rows = Random(3), []
    for doc_id in range(900):
        labels = [int(rng.random() < 0.15) for _ in TOXIC_WORDS]
        toxic_words = [
            rng.choices(words, k=2) for words in compress(TOXIC_WORDS.values(), labels)
        ]
        text = " ".join(
            [generate_text(rng, rng.randint(40, 120)), *sum(toxic_words, [])]
        )
        rows.append((doc_id, text, *labels, max(labels)))
    schema = "doc_id bigint, text string, insult int, threat int, abuse int"
    train_df, test_df = split(create_local_df(spark, rows, schema))
    scored_df = score_toxicity(
        test_df, fit_toxicity_model(train_df, train_df, [*TOXIC_WORDS, "abuse"])
    )
    all_correct = " AND ".join(
        f"rint({name}_score) = {name}" for name in (*TOXIC_WORDS, "abuse")
    )
    assert share(scored_df, f"{all_correct} AND toxic = (abuse = 1)") >= 0.98


def test_scores_are_neutral_without_labels(spark):
    docs_df = create_documents_df(spark, ["some text", None])
    labels_df = docs_df.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert collect_by_doc_id(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
    ) == [0.5, 0.5]
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, ["quality"])
    )
    assert collect_by_doc_id(scored_df, "quality_score", "toxic") == [(0.5, False)] * 2


def test_single_class_model_always_predicts_that_class(spark):
    docs_df = create_documents_df(
        spark, [generate_text(Random(seed), 30) for seed in range(20)]
    )
    labels_df = docs_df.withColumns(
        {"quality": F.lit(1), "rude": F.lit(0), "loud": F.lit(1)}
    )
    assert (
        share(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "predicted"
        )
        == 1
    )
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, ["rude", "loud"])
    )
    assert share(scored_df, "rude_score < 0.1 AND loud_score > 0.9") == 1


def test_identifies_language_of_short_texts(spark, language_model):
    rng, expected = Random(4), [*LANGUAGES] * 50
    docs_df = create_documents_df(
        spark, [generate_text(rng, rng.randint(3, 60), lang) for lang in expected]
    )
    assert (
        collect_by_doc_id(identify_language(docs_df, language_model), "lang_pred")
        == expected
    )


def test_language_prediction_uses_full_text(spark, language_model):
    mixed_text = f"{generate_text(Random(5), 30_000, 'de')} {LONG_TEXT}"
    result = identify_language(
        create_documents_df(spark, [mixed_text]), language_model
    ).first()
    assert result.lang_pred == "en"
    assert result.score == pytest.approx(
        len(LONG_TEXT) / len(mixed_text.encode()), abs=0.01
    )


def test_language_is_undetermined_for_texts_without_letters(spark, language_model):
    docs_df = create_documents_df(spark, [None, "", "12 + 3 = 15 😀", "한"])
    *undetermined, hangul = collect_by_doc_id(
        identify_language(docs_df, language_model), "lang_pred", "score"
    )
    assert undetermined == [("und", 0.0)] * 3
    assert language_model.languages == ("de", "en", "es") and hangul[0] in LANGUAGES


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_model_supports_zero_or_one_language(spark, label, expected):
    docs_df = create_documents_df(spark, ["some text"]).withColumn(
        "lang", F.lit(label).cast("string")
    )
    result_df = identify_language(docs_df, fit_language_model(docs_df))
    assert collect_by_doc_id(result_df, "lang_pred", "score") == [expected]


def test_sampling_balances_rare_and_common_languages(spark):
    rng = Random(6)
    rows = [
        (generate_text(rng, 30, lang), lang) for lang in ["en"] * 1000 + ["es"] * 10
    ]
    labelled_df = create_local_df(spark, rows, "text string, lang string")
    model = fit_language_model(labelled_df, max_windows_per_language=10)
    assert share(identify_language(labelled_df, model), "lang_pred = lang") == 1


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(create_documents_df(spark, "abc"), label="text")
