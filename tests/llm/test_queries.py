"""Tests for the corpus queries on the sample tables."""

import hashlib
import zlib

import pytest

from hemwise.llm import queries, queries_sql
from hemwise.llm.queries import read_corpus_table
from tests.llm.corpus import create_documents_df, collect_by_doc_id
from tests.llm.test_secrets import base_spans
from tests.support import assert_matches_sql, sample_tables_path

STATEMENTS = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture
def data_dir():
    return sample_tables_path("sf0.01")


def join_query_with_table(spark, data_dir, query, table):
    table_df = read_corpus_table(spark, data_dir, table)
    return query(spark, data_dir).join(table_df, "doc_id").collect()


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@pytest.mark.parametrize(
    "query, table, truth, guess, folds, fold",
    [
        (queries.quality_scores, "labels", "quality", "predicted", 5, 0),
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2),
    ],
)
def test_holdout_accuracy_meets_threshold(
    spark, data_dir, query, table, truth, guess, folds, fold
):
    rows = join_query_with_table(spark, data_dir, query, table)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    is_correct = [row[truth] == row[guess] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_secret_digests_match_reference_regexes(spark, data_dir):
    rows = join_query_with_table(spark, data_dir, queries.secret_spans, "documents")
    for row in rows:
        spans = [":".join(map(str, span)) for span in base_spans(row.text, group=0)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert 0 < sum(bool(row.spans) for row in rows) < 0.03 * len(rows)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    cases = {
        f'é😀 Token = "{"0a" * 16}"': (1, 0, 1, "assign:3:44,hex:12:44"),
        "passwd=short API_KEY:AKIAABCDEFGHIJKL": (1, 1, 0, "assign:13:37,access:21:37"),
        None: (0, 0, 0, ""),
    }
    create_documents_df(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    expected = [
        (*row, hashlib.sha256(row[-1].encode()).hexdigest()) for row in cases.values()
    ]
    assert (
        collect_by_doc_id(
            result_df, "n_assign", "n_access", "n_hex", "spans", "base_sha256"
        )
        == expected
    )
