"""Pipeline tests on a corpus with injected bad records. The credential in the corpus is fake."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hemwise.llm.language import identify_language
from hemwise.llm.spelling import spelling_familiarity, fit_spelling_model
from hemwise.sources.scratch import materialize
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LANGUAGES,
    LONG_TEXT,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan

BENCHMARK_ITEM = generate_text(Random(1), 30)
CLEAN_DOC_IDS = range(90)
UNREADABLE = {100, 101, 102}
COPIES = {103, 104}
LEAK = 105
WITH_SECRET = 106
LONG = 107


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = Random(2)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 30)
    ]
    injected_texts = [
        None,
        "",
        "12345 !!",
        rows[0][1].upper(),
        replace_random_words(rng, rows[3][1], 1),
    ]
    injected_texts += [
        f"{generate_text(rng, 50)} {BENCHMARK_ITEM}",
        f"{generate_text(rng, 50)} token=abcd1234",
        LONG_TEXT,
    ]
    rows += [(doc_id, text, None) for doc_id, text in enumerate(injected_texts, 100)]
    rows += [rows[1], (None, generate_text(rng, 50), "en")]
    rows = [
        (*row, rng.choice([*"abcd", None]), row[1] and len(row[1]) or None)
        for row in rows
    ]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_records(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    colliding_columns = [
        "score",
        "lang_pred",
        "kept",
        "contaminated",
        "spans",
        "original",
        "shard",
    ]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df.withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
        output_df = materialize(stage(spark, input_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        docs_df = output_df
        dropped_ids = [*dropped_ids, {row.doc_id for row in dropped_df.collect()}]
    assert dropped_ids == [UNREADABLE, COPIES | {1}, {LEAK}, set()]
    (redacted,) = docs_df.where(F.col("text").contains("REDACTED")).collect()
    assert redacted.text.endswith(" token=<REDACTED>") and redacted.n_chars == len(
        redacted.text
    )


@pytest.mark.parametrize("learned", [["en"], ["en", "de"], ["en", "de", "es"]])
def test_drops_languages_not_seen_in_training(spark, learned):
    rng = Random(3)
    known_samples = [(generate_text(rng, 100, lang), lang) for lang in learned * 40]
    known_samples += [
        (generate_text(rng, rng.randint(2, 80), lang), None) for lang in learned * 40
    ]
    known_samples += [
        (f"{generate_text(rng, 60)} {generate_text(rng, 40, 'es')}", None)
    ]
    known_samples += [(generate_text(rng, 40).upper().replace(" ", "!! 😀 "), None)]
    unknown_texts = [
        generate_text(rng, 60, lang)
        for lang in [*LANGUAGES] * 10
        if lang not in learned
    ]
    # These sentences are synthetic test data.
    unknown_texts += [
        "Сегодня утром мы долго гуляли по старому городу и пили чай.",
        "今天早上我们在老城区散步了很久。",
        "Tänä aamuna kävelimme pitkään vanhassa kaupungissa ja joimme teetä.",
    ]
    samples = known_samples + [(text, None) for text in unknown_texts]
    rows = [
        (doc_id, text, lang, "a", len(text))
        for doc_id, (text, lang) in enumerate(samples)
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(known_samples))
    )


def test_language_stage_uses_one_python_worker_per_task(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = get_physical_plan(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir), "simple"
    )
    assert plan.count("EvalPython") == 1


def test_single_pass_and_two_pass_spelling_scores_match(
    spark, data_dir, language_model
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    spelling_model = fit_spelling_model(docs_df.where("lang != 'de'"))
    docs_df = docs_df.withColumn(
        "text", F.expr("if(doc_id % 2 = 0, text, reverse(text))")
    )
    single_pass_df = identify_language(
        docs_df, language_model, ratings={"share": spelling_model.familiar_shares}
    )
    familiarity = spelling_familiarity(spelling_model, "lang_pred")
    expected = (
        identify_language(docs_df, language_model)
        .withColumn("share", familiarity)
        .collect()
    )
    assert_rows(single_pass_df, expected)
    assert min(row.share for row in expected) < 0.4 < max(row.share for row in expected)


def test_pipeline_packs_documents_that_pass_all_stages(spark, data_dir):
    packed = (
        corpus_pipeline.run_pipeline(spark, data_dir)
        .select(F.explode("doc_ids"))
        .collect()
    )
    assert {doc_id for (doc_id,) in packed} == {*CLEAN_DOC_IDS, WITH_SECRET, LONG, None}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_rows(spark, data_dir, name, stage):
    assert (
        stage(spark, create_local_df(spark, [], DOCUMENT_SCHEMA), data_dir).collect()
        == []
    )
    output_rows = stage(
        spark, create_local_df(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA), data_dir
    ).collect()
    assert len(output_rows) == (0 if name == "language_id" else 2)
