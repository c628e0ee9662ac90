"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hemwise.llm.secrets.candidates import list_candidates
from hemwise.llm.secrets.model import calibrate, fit_secret_model, fit_platt_scaling
from hemwise.llm.secrets.scan import find_secrets, redact_secrets
from hemwise.llm.secrets.weak_labels import (
    NON_SECRET_FORMATS,
    KEY_FORMATS,
    fill_template,
    build_weak_labels,
)
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    collect_by_doc_id,
    generate_text,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "before string, value string, after string, is_secret boolean"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", r"()(AKIA[A-Z0-9]+)", 16),
    ("hex", r"()([0-9a-f]+)", 32),
)


def base_spans(text, group=2):
    spans = sorted(
        (match.start(group), rule_index, kind, match.end(2))
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def collect_secrets(spark, model, texts):
    return collect_by_doc_id(
        find_secrets(create_documents_df(spark, texts).coalesce(2), model), "secrets"
    )


def generate_texts_from_template(rng, template, count):
    return [
        f"{generate_text(rng, 4)} {fill_template(template, rng)} {generate_text(rng, 4)}"
        for _ in range(count)
    ]


def compute_detection_rate(spark, model, texts):
    return sum(map(bool, collect_secrets(spark, model, texts))) / len(texts)


def test_base_rules_match_reference_regexes(spark, secret_model):
    fragments = "Token secret ſecret API_KEY apikey = : ' \" AKIA é😀 . x".split() + [
        " ",
        "\n",
    ]
    fragments += [
        "passwd=",
        "0123456789abcdef",
        "ABCDEF",
        "1234567",
        "AKIA01234567890",
    ] * 2
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, f"{LONG_TEXT} password: 12345678"]
    actual = [
        [span[:3] for span in spans if span.kind != "learned"]
        for spans in collect_secrets(spark, secret_model, texts)
    ]
    assert actual == list(map(base_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_whole_matches_are_sorted_by_match_start(spark, secret_model):
    text = f"token=AKIA{'B' * 16} {'0' * 31}api_key=12345678"
    result_df = find_secrets(
        create_documents_df(spark, [text]), secret_model, whole_matches=True
    )
    (spans,) = collect_by_doc_id(result_df, "secrets")
    expected = [
        ("assign", 0, 26),
        ("access", 6, 26),
        ("hex", 27, 59),
        ("assign", 58, 74),
    ]
    assert [span[:3] for span in spans if span.kind != "learned"] == expected


@pytest.mark.parametrize(
    "formats, fewest, most",
    [
        (KEY_FORMATS, 0.97, 1),
        (("npm_{base62 36}", "SG.{url64 22}.{url64 43}", "{base64 900}"), 0.95, 1),
        (("mysql://root:{base62 12}@db",), 0.95, 1),
        ((*NON_SECRET_FORMATS, "{lower 3-9}.{digit 2}@mail.org"), 0, 0.03),
    ],
)
def test_detection_rate_on_unseen_values_is_within_bounds(
    spark, secret_model, formats, fewest, most
):
    rng = Random(2)
    texts = [
        f"{generate_text(rng, 6)} {fill_template(rng.choice(formats), rng)} {generate_text(rng, 6)}"
        for _ in range(500)
    ]
    assert (
        fewest
        <= np.mean(list(map(bool, collect_secrets(spark, secret_model, texts))))
        <= most
    )


def test_calibration_lowers_thresholds_to_meet_target_recall(spark, secret_model):
    # The model scores plain numbers as non-secrets, but here they are labelled as secrets.
    rng = Random(3)
    values = [
        fill_template(f"{{digit {length}}}", rng)
        for length in (10, 20, 40)
        for _ in range(100)
    ]
    labelled_df = create_local_df(
        spark, [("pin ", value, "", True) for value in values], LABELLED_SCHEMA
    )
    batch = labelled_df.toArrow().to_struct_array().combine_chunks()
    assert secret_model.judge(batch)[1][:200].mean() < 0.2
    recalls = (
        calibrate(secret_model, labelled_df, 0.8)
        .judge(batch)[1]
        .reshape(3, -1)
        .mean(axis=1)
    )
    assert (recalls >= 0.8).all() and (recalls < 0.95).all()


def test_recall_stays_high_when_training_corpus_has_many_leaked_keys(spark):
    rng = Random(8)
    secret_templates = [
        "ghp_{base62 36}",
        "sk_live_{base62 24}",
        "mysql://root:{base62 12}@db",
    ]
    secret_templates += ["eyJ{url64 20}.eyJ{url64 40}.{url64 43}"]
    texts = [
        text
        for template in secret_templates
        for text in generate_texts_from_template(rng, template, 10_000)
    ]
    texts += generate_texts_from_template(
        rng, "token={hex 40}", 40_000
    ) + generate_texts_from_template(rng, "{digit 12}", 40_000)
    model = fit_secret_model(build_weak_labels(create_documents_df(spark, texts)))
    recalls = [
        compute_detection_rate(
            spark, model, generate_texts_from_template(rng, template, 200)
        )
        for template in secret_templates
    ]
    assert min(recalls) >= 0.97
    non_secret_texts = [
        text
        for template in NON_SECRET_FORMATS
        for text in generate_texts_from_template(rng, template, 40)
    ]
    assert compute_detection_rate(spark, model, non_secret_texts) <= 0.03


def test_calibration_excludes_rule_matches_from_recall(spark, secret_model):
    rng = Random(9)
    pins = [
        ("pin ", fill_template("{digit 10}", rng), "", True, "learned")
        for _ in range(50)
    ]
    rule_matches = [
        ("passwd=", fill_template("{base62 12}", rng), "", True, "assign")
        for _ in range(2000)
    ]
    labelled_df = create_local_df(
        spark, pins + rule_matches, f"{LABELLED_SCHEMA}, kind string"
    )
    batch = (
        labelled_df.where("kind = 'learned'")
        .toArrow()
        .to_struct_array()
        .combine_chunks()
    )
    assert calibrate(secret_model, labelled_df, 0.8).judge(batch)[1].mean() >= 0.8


def test_detects_alphabetic_secrets(spark, secret_model):
    rng = Random(10)
    secret_templates = [
        "pwd=correcthorsebattery",
        "mysql://root:Supersecret@db",
        "ASIA{upper 16}",
    ]
    secret_templates += ["--pass {lower 12}"]
    recalls = [
        compute_detection_rate(
            spark, secret_model, generate_texts_from_template(rng, template, 200)
        )
        for template in secret_templates
    ]
    assert min(recalls) >= 0.95


@pytest.mark.parametrize(
    "phrase",
    [
        "note: everything",
        "mode=automatic",
        "the secret ingredient",
        "the password is required",
        "https://example.org/about",
    ],
)
def test_ordinary_phrases_have_low_false_positive_rate(spark, secret_model, phrase):
    assert (
        compute_detection_rate(
            spark, secret_model, generate_texts_from_template(Random(11), phrase, 200)
        )
        <= 0.03
    )


def test_prefix_context_does_not_cross_document_boundaries(spark):
    texts = ["pwd=", "extraordinary", "understanding: (x)", "pwd="]
    assert_rows(list_candidates(create_documents_df(spark, texts).coalesce(1)), [])


def test_calibration_counts_non_candidate_secrets_as_false_negatives(
    spark, secret_model
):
    rng = Random(12)
    kinds = ["learned"] * 100 + ["overlooked"] * 50
    rows = [
        ("pin ", fill_template("{digit 10}", rng), "", True, kind) for kind in kinds
    ]
    labelled_df = create_local_df(spark, rows, f"{LABELLED_SCHEMA}, kind string")
    batch = (
        labelled_df.where("kind = 'learned'")
        .toArrow()
        .to_struct_array()
        .combine_chunks()
    )
    assert calibrate(secret_model, labelled_df, 0.6).judge(batch)[1].sum() >= 0.6 * len(
        rows
    )


def test_platt_scaling_recovers_true_parameters():
    logits = np.linspace(-20, 20, 41)
    totals = np.full(41, 1e6)
    positives = totals / (1 + np.exp(-(0.4 * logits - 1.5)))
    assert fit_platt_scaling(logits, positives, totals) == pytest.approx(
        (0.4, -1.5), abs=0.02
    )


def test_detects_secret_at_end_of_long_token(secret_model):
    path = "/archive/report-2024" * 40
    values = [path, f"{path}/{fill_template('ghp_{base62 36}', Random(4))}"]
    candidates = pa.array(
        [{"before": " ", "value": value, "after": " "} for value in values]
    )
    assert secret_model.judge(candidates)[1].tolist() == [False, True]


def test_detects_secret_among_many_candidates(spark, secret_model):
    numbers = " ".join(map(str, range(10**9, 10**9 + 30_000)))
    text = f"{numbers} {fill_template('ghp_{base62 36}', Random(7))}"
    ((span,),) = collect_secrets(spark, secret_model, [text])
    assert span[:3] == ("learned", len(numbers) + 1, len(text))


def test_candidates_are_unusual_tokens_with_same_document_context(spark):
    texts = [
        "An extraordinarily WORDY sentence, 1234.",
        "né: someValue1. token=12345678",
        "x",
    ]
    assert_rows(
        list_candidates(create_documents_df(spark, texts).coalesce(1)),
        [
            ("learned", "né: ", "someValue1", ". token=12345678"),
            ("assign", "né: someValue1. token=", "12345678", ""),
        ],
    )


def test_redaction_removes_all_detected_secrets(spark, secret_model):
    key, digest = (
        fill_template(template, Random(5))
        for template in ("sk_live_{base62 24}", "{hex 40}")
    )
    cases = {
        f'é token = "{digest}" and {key}.': 'é token = "<REDACTED>" and <REDACTED>.',
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted = collect_by_doc_id(
        redact_secrets(create_documents_df(spark, cases), secret_model), "text"
    )
    assert redacted == list(cases.values())
    assert collect_secrets(spark, secret_model, redacted) == [[]] * 4


@pytest.mark.parametrize(
    "rows", [[], [(None, "a1", None, False), ("", None, "", True)] * 2]
)
def test_falls_back_to_rules_when_training_data_lacks_a_class(spark, rows):
    model = fit_secret_model(create_local_df(spark, rows, LABELLED_SCHEMA))
    text = f"secret=12345678 {fill_template('ghp_{base62 36}', Random(6))}"
    assert collect_secrets(spark, model, [text]) == [[("assign", 7, 15, 0.5)]]
