"""Tests for spot signature extraction and matching against brute-force references."""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemwise.llm.duplicates import linking, spot_signatures
from hemwise.llm.duplicates.spot_signatures import (
    DEFAULT_SCHEME,
    SpotScheme,
    fingerprint,
    is_match,
    jaccard_similarity,
    match_fingerprints,
)
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    collect_by_doc_id,
    brute_force_components,
    generate_text,
)
from tests.support import assert_rows


def compute_signature_sets(texts, scheme=DEFAULT_SCHEME):
    return list(map(set, scheme.fingerprints(pa.array(texts, pa.string())).to_pylist()))


def count_pairwise_overlaps(sets):
    return [len(left & right) for left in sets for right in sets]


def reference_spot_signatures(text, scheme):
    words = re.findall(r"\w+", text.lower())
    anchors = scheme.anchors.split()
    step = scheme.spot_distance

    def build_chain(anchor_index):
        content_words = [
            word for word in words[anchor_index + 1 :] if word not in anchors
        ]
        return content_words[step - 1 :: step][: scheme.chain_length]

    return {
        (word, *build_chain(i))
        for i, word in enumerate(words)
        if word in anchors or i == 0
    }


@pytest.mark.parametrize("chain_length, spot_distance", [(2, 1), (3, 2)])
def test_spot_signatures_match_reference(chain_length, spot_distance):
    rng = Random(1)
    scheme = SpotScheme("the a", chain_length, spot_distance, max_gap=99)
    words = "The a cat dog, sat ran.".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(15))) for _ in range(60)]
    actual = compute_signature_sets(texts, scheme)
    expected = [reference_spot_signatures(text, scheme) for text in texts]
    assert count_pairwise_overlaps(actual) == count_pairwise_overlaps(expected)


def test_tolerates_boilerplate_and_distinguishes_texts_without_anchors(spark):
    rng = Random(2)
    article = generate_text(rng, 200)
    menu = "Home | News | Sport | Weather | Contact | Login"
    anchorless_texts = [
        " ".join(f"item{rng.random()}" for _ in range(200)) for _ in range(2)
    ]
    pairs = [
        (article, f"{menu}\n{article.upper()}\n{menu}"),
        (f"{menu} {article}", f"{menu} {generate_text(rng, 200)}"),
        (f"{menu} {anchorless_texts[0]}", f"{menu} {anchorless_texts[1]}"),
        (anchorless_texts[0], f"{anchorless_texts[0]} more"),
        (None, ""),
        (article, None),
    ]
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = fingerprints_df.select(
        F.round(jaccard_similarity("a", "b")), is_match("a", "b", 0.9)
    ).collect()
    assert actual == [
        (similarity, bool(similarity)) for similarity in (1, 0, 0, 1, 1, 0)
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.75, 1.0])
def test_pruning_preserves_all_matches(spark, similarity):
    rng = Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for article in (generate_text(rng, n_words) for n_words in (10, 20, 40, 80, 160)):
        for _ in range(40):
            truncated = article[: int(len(article) * rng.uniform(0.3, 1))]
            texts.append(
                replace_random_words(
                    rng, f"{truncated} the end of it", rng.randrange(5)
                )
            )
    rng.shuffle(texts)
    signature_sets = compute_signature_sets(texts)
    result_df = match_fingerprints(
        create_documents_df(spark, texts), similarity=similarity
    )
    expected = zip(
        map(len, signature_sets),
        brute_force_components(signature_sets, similarity),
        strict=True,
    )
    assert collect_by_doc_id(result_df, "n_spots", "component_id") == list(expected)


def test_ranks_spots_only_for_match_candidates(spark, monkeypatch):
    rng = Random(4)
    ranked_ids = set()
    original_lookup = spot_signatures.lookup

    def lookup_spy(df, table, on, how="inner"):
        if "spot" in on:
            ranked_ids.update(row.doc_id for row in df.collect())
        return original_lookup(df, table, on, how)

    monkeypatch.setattr(spot_signatures, "lookup", lookup_spy)
    footer = generate_text(rng, 40)
    texts = [f"{generate_text(rng, 200)} {footer}" for _ in range(30)]
    result_df = match_fingerprints(
        create_documents_df(
            spark, [*texts, replace_random_words(rng, texts[0], 3), texts[1]]
        )
    )
    assert collect_by_doc_id(result_df, "component_id") == [*range(30), 0, 1]
    assert ranked_ids == {0, 30}


def test_pair_with_many_shared_keys_is_compared_once(spark, monkeypatch):
    rng = Random(5)
    candidate_rows = []
    original_confirmed = linking._confirmed

    def confirmed_spy(cells_df, threshold):
        candidate_rows.extend(cells_df.select("doc_id", "partners").collect())
        return original_confirmed(cells_df, threshold)

    monkeypatch.setattr(linking, "_confirmed", confirmed_spy)
    # Sets this large saturate their sketches, so only an exact comparison can distinguish them.
    parts = [generate_text(rng, 5000) for _ in range(3)]
    result_df = match_fingerprints(
        create_documents_df(spark, [parts[i] + parts[i - 1] for i in range(3)])
    )
    assert collect_by_doc_id(result_df, "component_id") == [0, 1, 2]
    pairs = [
        (doc_id, partner) for doc_id, partners in candidate_rows for partner in partners
    ]
    assert len(candidate_rows) <= 6 and sorted(pairs) == [(0, 1), (0, 2), (1, 2)]


def test_finds_match_when_unrelated_text_shares_doc_id(spark):
    rng = Random(6)
    article = generate_text(rng, 200)
    rows = [
        (1, replace_random_words(rng, article, 3)),
        (2, article),
        (2, generate_text(rng, 2000)),
    ]
    result_df = match_fingerprints(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    assert collect_by_doc_id(result_df, "component_id") == [1, 1, 1]


def test_handles_duplicate_ids_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A, b"), (None, "a b"), (3, None)]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").withColumn(
        "size", F.lit(-1)
    )
    expected = [(1, 1, 1, True)] * 2 + [
        (2, 1, 1, False),
        (None, 1, None, True),
        (3, 0, 3, True),
    ]
    assert_rows(match_fingerprints(docs_df), expected)
    assert match_fingerprints(docs_df.limit(0)).collect() == []
