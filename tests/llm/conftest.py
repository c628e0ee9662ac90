"""Shared model and vocabulary fixtures."""

from random import Random

import pytest

from hemwise.llm.kernels.tokenizer import Vocabulary
from hemwise.llm.language import fit_language_model
from hemwise.llm.secrets.model import fit_secret_model
from hemwise.llm.secrets.weak_labels import build_weak_labels
from hemwise.sources.tables import create_local_df
from tests.llm.corpus import LANGUAGES, create_documents_df, generate_text


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def language_model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in LANGUAGES
        for _ in range(60)
    ]
    rows += [
        (None, "en"),
        ("", "de"),
        ("1234", "digits"),
        (generate_text(rng, 40), None),
    ]
    return fit_language_model(create_local_df(spark, rows, "text string, lang string"))


@pytest.fixture(scope="session")
def secret_model(spark):
    rng = Random(2)
    texts = [
        f"{generate_text(rng, 8)} {rng.getrandbits(40)} {generate_text(rng, 8)}"
        for _ in range(100)
    ]
    return fit_secret_model(build_weak_labels(create_documents_df(spark, texts)))
