"""Tests for sequence packing, using a brute-force best-fit reference and round-trip decoding."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemwise.llm.kernels.tokenizer import Tokenizer
from hemwise.llm.packing import END_OF_TEXT, pack_best_fit, pack_sequences
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

BITS = st.sampled_from([0, 1, 2, 4])
SCHEMA = "doc_id bigint, text string, source string, family bigint"


def reference_best_fit(pieces, capacity, max_per_source):
    bins, assignments = [], {}
    for i, (length, source, cluster) in sorted(
        enumerate(pieces), key=lambda item: -item[1][0]
    ):
        candidates = [
            (remaining, bin_index)
            for bin_index, bin_pieces in enumerate([*bins, []])
            if (remaining := capacity - sum(piece[0] for piece in bin_pieces)) >= length
            and not (
                source
                and sum(piece[1] == source for piece in bin_pieces) >= max_per_source
            )
            and not (cluster and any(piece[2] == cluster for piece in bin_pieces))
        ]
        assignments[i] = min(candidates)[1]
        if assignments[i] == len(bins):
            bins.append([])
        bins[assignments[i]].append(pieces[i])
    return [assignments[i] for i in range(len(pieces))]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 12), BITS, BITS), min_size=1), st.integers(1, 3)
)
def test_best_fit_matches_brute_force(pieces, max_per_source):
    actual = pack_best_fit(*zip(*pieces, strict=True), 12, max_per_source)
    assert actual == reference_best_fit(pieces, 12, max_per_source)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS[:-2], END_OF_TEXT, generate_text(rng, 20_000)]
    texts += [generate_text(rng, rng.randint(1, 150)) for _ in range(600)]
    sources = ["hot"] * 5 + list("abcdefghi") + [None]
    return [
        (doc_id, text, rng.choice(sources), rng.choice([None, doc_id // 3]))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_sequences_satisfy_constraints_and_round_trip(
    spark, vocabulary, rows, max_per_source
):
    options = {"capacity": 256, "cluster": "family", "shard_bytes": 400_000}
    options |= {"max_per_source": max_per_source}
    packed = pack_sequences(
        create_local_df(spark, rows, SCHEMA), vocabulary, **options
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in packed:
        assert (
            len(sequence.token_ids)
            == sum(sequence.piece_tokens)
            == sequence.n_tokens
            <= 256
        )
        _, _, sources, families = zip(
            *(rows[doc_id] for doc_id in sequence.doc_ids), strict=True
        )
        assert list(sources) == sequence.sources
        for keys, max_count in ((sources, max_per_source), (families, 1)):
            assert all(
                count <= max_count
                for key, count in Counter(keys).items()
                if key is not None
            )
        pieces = np.split(
            sequence.token_ids, list(accumulate(sequence.piece_tokens))[:-1]
        )
        for doc_id, piece_no, piece in zip(
            sequence.doc_ids, sequence.piece_nos, pieces, strict=True
        ):
            assert pieces_by_doc[doc_id].setdefault(piece_no, piece) is piece

    decode = Tokenizer(vocabulary, [END_OF_TEXT]).decode
    for doc_id, text, _, _ in rows:
        pieces = [
            pieces_by_doc[doc_id][piece_no]
            for piece_no in range(len(pieces_by_doc[doc_id]))
        ]
        assert decode(np.concatenate(pieces)) == (text or "") + END_OF_TEXT
        assert all(len(piece) == 256 for piece in pieces[:-1])
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    assert sum(sequence.n_tokens for sequence in packed) > 0.95 * 256 * len(packed)


def test_packing_is_independent_of_partitioning_and_extra_columns(
    spark, vocabulary, rows
):
    docs_df = create_local_df(spark, rows, SCHEMA)
    colliding_columns = dict.fromkeys(
        ["shard", "cluster", "row_hash", "bytes"], F.rand()
    )
    repartitioned_df = docs_df.withColumns(colliding_columns).repartition(7)
    packed_dfs = (
        pack_sequences(df, vocabulary, shard_bytes=200_000)
        for df in (docs_df, repartitioned_df)
    )
    assert_rows(*packed_dfs)


def test_packs_duplicate_rows_separately_across_shards(spark, vocabulary):
    duplicates_df = create_local_df(
        spark, [(None, "same text", None, None)] * 200, SCHEMA
    ).repartition(8)
    packed = pack_sequences(duplicates_df, vocabulary, shard_bytes=10_000).collect()
    assert [sequence.doc_ids for sequence in packed] == [[None]] * 200
    assert len({sequence.sequence_id >> 32 for sequence in packed}) > 3


@pytest.mark.parametrize("source, sequences", [("source", 5), (None, 1)])
def test_source_limit_can_be_disabled(spark, vocabulary, source, sequences):
    docs_df = create_local_df(
        spark, [(i, str(i), "only", None) for i in range(10)], SCHEMA
    )
    assert pack_sequences(docs_df, vocabulary, source=source).count() == sequences


def test_handles_long_character_runs_and_empty_input(spark, vocabulary):
    docs_df = create_local_df(
        spark, [(1, "w" * 100_000 + " " * 100_000, "a", 1)], SCHEMA
    )
    packed = pack_sequences(docs_df, vocabulary).orderBy("piece_nos").collect()
    tokens = np.concatenate([sequence.token_ids for sequence in packed])
    assert Tokenizer(vocabulary).decode(tokens[:-1]) == docs_df.first().text
    assert pack_sequences(docs_df.limit(0), vocabulary).collect() == []
