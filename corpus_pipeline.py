"""From raw documents to packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory. All
stages except the last return exactly the columns of ``documents``. Empty input produces empty
output, and texts are never truncated.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemwise.llm.decontamination import find_contamination
from hemwise.llm.duplicates.minhash import drop_duplicates, find_near_duplicates
from hemwise.llm.kernels.tokenizer import Vocabulary
from hemwise.llm.language import UNDETERMINED, fit_language_model, identify_language
from hemwise.llm.packing import pack_sequences
from hemwise.llm.queries import read_corpus_table
from hemwise.llm.secrets.model import fit_secret_model
from hemwise.llm.secrets.scan import redact_secrets
from hemwise.llm.secrets.weak_labels import build_weak_labels
from hemwise.llm.spelling import fit_spelling_model
from hemwise.session import get_session
from hemwise.sources.outputs import publish_table
from hemwise.sources.scratch import LoopState, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A bilingual text can still meet this threshold through its dominant language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages that the classifier learns from the ``lang`` column.

    The classifier can only predict those languages, so the spelling score is used to reject others.

    Texts that are null, empty or have no letters are dropped. Rows with a null ``lang`` are scored
    normally, and duplicates get the same result. If no row has a language, the output is empty.
    """
    scorers = {"familiar": fit_spelling_model(docs).familiar_shares}
    predictions = identify_language(docs, fit_language_model(docs), ratings=scorers)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("familiar") >= MIN_LANGUAGE_SCORE
    )
    return predictions.where(is_known).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one row per id.

    Rows with a null id, null text or no words are not clustered and are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_duplicates(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Nulls in other columns have no effect.
    """
    flagged = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.where(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` where the text changes.

    No rows are dropped. Rows without secrets, including null or empty texts, are unchanged.
    """
    with scratch_scope(spark):
        model = fit_secret_model(build_weak_labels(docs))
    redacted = redact_secrets(docs.withColumn("original", F.col("text")), model)
    is_changed = F.col("text") != F.col("original")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, each with no duplicate texts and at most two rows per source.

    A null or empty text yields only the end token. Null sources are exempt from the source limit.
    """
    return pack_sequences(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_for_training),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, stage in STAGES:
        docs = loop_state.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder under which to publish the table 'sequences'"
    )
    args = parser.parse_args()
    with get_session("corpus pipeline") as spark:
        publish_table(run_pipeline(spark, args.data_dir), args.output, "sequences")


if __name__ == "__main__":
    main()
