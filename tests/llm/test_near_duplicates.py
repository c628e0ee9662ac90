"""Tests for MinHash deduplication against a brute-force pairwise Jaccard reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hemwise.llm.duplicates import linking
from hemwise.llm.duplicates.minhash import (
    drop_duplicates,
    find_near_duplicates,
    build_shingle_sets,
    compute_signatures,
)
from hemwise.llm.duplicates.multi_index import MultiIndex
from hemwise.operators import joins
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    collect_by_doc_id,
    brute_force_components,
    generate_text,
)
from tests.support import assert_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.fixture(scope="module")
def tangled_texts():
    """Return exact duplicates, near-threshold variants, a transitive chain and partial overlaps."""
    rng = Random(1)
    borderline_base, similar_base, passage = (generate_text(rng, 80) for _ in range(3))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        None,
        "",
        "X",
        "a b",
        "A\tb ",
        "b a",
        *[generate_text(rng, 30)] * 60,
    ]
    texts += [
        replace_random_words(rng, borderline_base, rng.randint(1, 3))
        for _ in range(120)
    ]
    texts += [f"{similar_base} {i}" for i in range(80)] + [
        replace_random_words(rng, similar_base, 2) for _ in range(10)
    ]
    texts += [numbered_words("link", 4 * i, 4 * i + 40) for i in range(25)]
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 30))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("is_large", [False, True])
def test_components_match_brute_force(
    spark, tangled_texts, configure, monkeypatch, is_large
):
    if is_large:
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 20)
        monkeypatch.setattr(linking, "CROWDED_BLOCKS", 3)
    shingle_sets = list(map(shingles, tangled_texts))
    roots = brute_force_components(shingle_sets)
    expected = [(len(shingle_sets[i]), root, root == i) for i, root in enumerate(roots)]
    result_df = find_near_duplicates(create_documents_df(spark, tangled_texts))
    assert (
        collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == expected
    )


def test_avoids_all_pairs_comparison_when_outlier_has_lowest_id(spark, monkeypatch):
    avg_cell_counts = []
    original_cells = linking._cells

    def cells_spy(members):
        avg_cell_counts.append(
            original_cells(members)
            .groupBy("key", "doc_id")
            .count()
            .agg(F.avg("count"))
            .first()
        )
        return original_cells(members)

    monkeypatch.setattr(linking, "_cells", cells_spy)
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 4)
    outlier = numbered_words("w", 0, 70)
    base_text = numbered_words("w", 0, 100)
    texts = [outlier, *(f"{base_text} {i}" for i in range(200))]
    assert (
        collect_by_doc_id(
            find_near_duplicates(create_documents_df(spark, texts)), "component_id"
        )
        == [0] + [1] * 200
    )
    # Each near-duplicate is compared only with the outlier's block, not the 50 blocks of duplicates.
    assert avg_cell_counts[0][0] < 2


def test_links_pairs_at_threshold_but_not_below(spark):
    # Each text has 70 shingles. In each triple, the first two share 60 and the last two share 59.
    texts = [
        numbered_words(f"w{group}_", start, start + 74)
        for group in range(300)
        for start in (0, 10, 21)
    ]
    assert (
        collect_by_doc_id(
            find_near_duplicates(create_documents_df(spark, texts)), "kept"
        )
        == [True, False, True] * 300
    )


def test_compares_long_texts_without_truncation(spark):
    different_ending = f"{LONG_TEXT[:1_000_000]} {generate_text(Random(2), 60_000)}"
    docs_df = create_documents_df(
        spark,
        [LONG_TEXT, different_ending, f"{generate_text(Random(3), 9_000)} {LONG_TEXT}"],
    )
    assert collect_by_doc_id(find_near_duplicates(docs_df), "component_id") == [0, 1, 0]


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (4, None),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "count", "size", "pivot", "row", "a.b"], F.lit("mine")
    )
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        colliding_columns
    )
    groups_df = find_near_duplicates(docs_df)
    duplicate_id_rows = [(1, 1, True), (3, 1, False), (4, 4, True)]
    assert_rows(
        groups_df.drop("n_shingles"),
        [(2, 1, False), (None, None, True), *duplicate_id_rows * 2],
    )
    deduplicated_df = drop_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(*row, *["mine"] * 6) for row in [(1, "a"), (None, "a"), (4, None)]],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert drop_duplicates(docs_df, find_near_duplicates(docs_df)).collect() == []


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(8, 4, 7), MultiIndex(5, 7, 14)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(4)
    signatures = rng.integers(2**16, size=(500, index.length), dtype=np.uint16)
    # Worst case: mismatches are spread as evenly as possible across the chunks.
    chunk_ranks = rng.random((500, index.chunks, index.chunk_length)).argsort(axis=2)
    flip_order = (
        (chunk_ranks + rng.random(chunk_ranks.shape))
        .reshape(500, -1)
        .argsort(axis=1)
        .argsort(axis=1)
    )

    def shares_key(distance):
        return (
            index.keys(signatures) == index.keys(signatures ^ (flip_order < distance))
        ).any(axis=1)

    assert shares_key(index.max_distance).all()
    assert not shares_key(index.max_distance + 1).any()


def test_signature_match_counts_have_binomial_mean_and_variance():
    texts = [
        numbered_words(f"w{pair}_", start, start + 74)
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = compute_signatures(
        *build_shingle_sets(pa.array(texts), 5), length=96, bits=16
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(96 * 0.75, abs=0.4)
    assert match_counts.var() == pytest.approx(96 * 0.75 * 0.25, rel=0.15)
    assert MultiIndex().miss_chance(0.75) < 1e-5
