"""Edge-case contract tests shared by all operators that add columns to their input."""

from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from hemwise.llm.decontamination import find_contamination
from hemwise.llm.duplicates.spot_signatures import fingerprint
from hemwise.llm.language import identify_language
from hemwise.llm.quality import fit_quality_model, score_quality
from hemwise.llm.secrets.scan import find_secrets
from hemwise.llm.toxicity import fit_toxicity_model, score_toxicity
from hemwise.llm.url_rules import judge_urls, compile_pattern_rules
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support import get_physical_plan

OPERATORS = (
    "quality",
    "toxicity",
    "language",
    "contamination",
    "secrets",
    "fingerprint",
    "urls",
)


@pytest.fixture(scope="module", params=OPERATORS)
def operator(request, spark, language_model, secret_model):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS[:-1],
            *(generate_text(Random(seed), 20) for seed in range(20)),
        ],
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    match request.param:
        case "quality":
            return partial(score_quality, model=fit_quality_model(docs_df, labels_df))
        case "toxicity":
            return partial(
                score_toxicity,
                model=fit_toxicity_model(docs_df, labels_df, ["quality"]),
            )
        case "language":
            return partial(identify_language, model=language_model)
        case "contamination":
            return partial(
                find_contamination, benchmark=docs_df.limit(7), item_id="doc_id"
            )
        case "secrets":
            return partial(find_secrets, model=secret_model)
        case "fingerprint":
            return lambda df: df.withColumn("spots", fingerprint("text"))
    rules_df = compile_pattern_rules(
        create_local_df(spark, [("x", "block")], "pattern string, action string")
    )
    return partial(judge_urls, rules=rules_df, url="text")


def get_added_columns(spark, operator):
    return operator(create_documents_df(spark, [])).columns[2:]


def test_preserves_rows_and_results_depend_only_on_text(spark, operator):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    output_rows = operator(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(1)
    ).collect()
    assert sorted(map(repr, rows)) == sorted(repr(row[:2]) for row in output_rows)
    results_by_text = {row.text: row[2:] for row in output_rows}
    assert results_by_text[None] == results_by_text[""]
    for row in output_rows:
        for value, expected in zip(row[2:], results_by_text[row.text], strict=True):
            assert value == (
                pytest.approx(expected) if isinstance(value, float) else expected
            )


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_overwrites_colliding_columns_and_preserves_others(spark, operator):
    docs_df = create_documents_df(spark, ["the x of y", None])
    added_columns = get_added_columns(spark, operator)
    extra_columns = dict.fromkeys(
        ["a.b", "address", "token", "found", "count", "_route"], F.lit("kept")
    )
    result_df = operator(
        docs_df.withColumns(
            dict.fromkeys(map(str.upper, added_columns), F.lit(-1)) | extra_columns
        )
    )
    assert len(result_df.columns) == 2 + len(added_columns) + len(extra_columns)
    assert collect_by_doc_id(result_df, *added_columns) == collect_by_doc_id(
        operator(docs_df), *added_columns
    )
    assert (
        collect_by_doc_id(result_df, *(f"`{name}`" for name in extra_columns))
        == [("kept",) * len(extra_columns)] * 2
    )


def test_treats_invalid_utf8_as_replacement_characters(spark, operator):
    # The text is deliberately invalid UTF-8.
    invalid_df = create_documents_df(spark, [""]).withColumn(
        "text", F.unhex(F.lit("61FF62")).cast("string")
    )
    added_columns = get_added_columns(spark, operator)
    sanitized_df = create_documents_df(spark, ["a\ufffdb"])
    assert collect_by_doc_id(operator(invalid_df), *added_columns) == collect_by_doc_id(
        operator(sanitized_df), *added_columns
    )


def test_filtering_on_result_evaluates_udf_at_most_once(spark, operator):
    result_df = operator(create_documents_df(spark, ["some text"]))
    filtered_df = result_df.where(F.hash(result_df.columns[-1]) > 0)
    assert get_physical_plan(filtered_df, "simple").count("ArrowEvalPython") <= 1
