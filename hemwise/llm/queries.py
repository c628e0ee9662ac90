"""Queries that run the operators on a directory of corpus tables, each taking ``(spark, data_dir)``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.llm import url_rules
from hemwise.llm.decontamination import find_contamination
from hemwise.llm.duplicates.minhash import find_near_duplicates
from hemwise.llm.duplicates.spot_signatures import match_fingerprints
from hemwise.llm.kernels.tokenizer import Vocabulary
from hemwise.llm.language import fit_language_model, identify_language
from hemwise.llm.packing import pack_sequences
from hemwise.llm.quality import fit_quality_model, score_quality
from hemwise.llm.secrets.candidates import BASE_RULES, LEARNED
from hemwise.llm.secrets.model import fit_secret_model
from hemwise.llm.secrets.scan import find_secrets
from hemwise.llm.secrets.weak_labels import build_weak_labels
from hemwise.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
# Crawl policy rules as (host, path, action).
SITE_RULES = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with 20% ``held_out`` from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    model = fit_quality_model(documents_df, train_labels_df, metadata=["n_chars"])
    scored_df = score_quality(documents_df, model, threshold=QUALITY_THRESHOLD)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and spans."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by crawl policy ``rule``, falling back to a spam ``pattern``."""
    sites_df = _literal_rows(spark, SITE_RULES).toDF("host", "path", "action")
    spam_rules = [(pattern, url_rules.BLOCK) for pattern in url_rules.SPAM_PATTERNS]
    patterns_df = _literal_rows(spark, spam_rules).toDF("pattern", "action")
    rules_df = url_rules.compile_prefix_rules(sites_df).union(
        url_rules.compile_pattern_rules(patterns_df)
    )

    def get_matched_rule(kind: str) -> Column:
        return F.when(F.col("rule_kind") == kind, F.col("rule"))

    return url_rules.judge_urls(
        read_corpus_table(spark, data_dir, "pages"), rules_df
    ).select(
        "page_id",
        "host",
        "path",
        get_matched_rule(url_rules.PREFIX).alias("rule"),
        "verdict",
        get_matched_rule(url_rules.PATTERN).alias("pattern"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with near-identical prose by fingerprint."""
    return match_fingerprints(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, with 25% ``held_out`` from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        documents_df, fit_language_model(documents_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, each with distinct texts and at most two pieces per source."""
    return pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load()
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document, with counts and a digest of the base rule matches."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_secret_model(build_weak_labels(documents_df))

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_rule_spans = F.filter("secrets", lambda span: span["kind"] != LEARNED)
    return find_secrets(documents_df, model, whole_matches=True).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(_format_spans(base_rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def _literal_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.tvf.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted_spans, ",")
