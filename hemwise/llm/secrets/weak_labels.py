"""Weak labels for a corpus with no manually reviewed findings.

The base rules label the corpus's candidates. Training on those alone would only reproduce the
rules, and real credentials must not be collected for training. Synthetic values in published
credential formats, and in similar non-secret formats, are therefore inserted into corpus contexts.

An unmatched candidate is labelled negative only if it is neither key-like nor in a password
context. Otherwise real secrets in the corpus would train the network to miss them.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.learning.sampling import hash_uniform
from hemwise.llm.secrets.candidates import (
    TRAILING_PUNCTUATION,
    KINDS,
    SECRET_PREFIX_PATTERN,
    LEARNED,
    MISSED,
    PROSE_WORDS,
    Candidates,
    list_candidates,
)
from hemwise.sources.scratch import materialize_with_metrics
from hemwise.sources.tables import create_local_df

# Template syntax: {name} draws one random item from an alphabet, {name 8} 8, {name 8-12} 8 to 12.
ALPHABETS = {
    "digit": digits,
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url64": ascii_letters + digits + "-_",
    "typed": ascii_letters + digits * 3 + "!#$%&*",
    "word": """
        account archive backup build cache client config data default event export file get graph
        handler home image index item json key list main make model name node open page query read
        report request result search server set size source string table test update user value
        view web window work zone
    """.split(),
    "remark": PROSE_WORDS,
}
ALPHABETS["WORD"] = [word.upper() for word in ALPHABETS["word"]]
ALPHABETS["Word"] = [word.title() for word in ALPHABETS["word"]]

# Values that are secrets in any context.
KEY_FORMATS = (
    "ghp_{base62 36}",
    "glpat-{url64 20}",
    "xoxb-{digit 12}-{digit 12}-{base62 24}",
    "sk_live_{base62 24}",
    "sk-{base62 32-48}",
    "AIza{url64 35}",
    "AKIA{base32 16}",
    "ASIA{base32 16}",
    "eyJ{url64 17-33}.eyJ{url64 30-80}.{url64 43}",
    "{base62 20-64}",
    "{base64 32-64}",
    "{hex 32-64}",
    "{HEX 32-64}",
)
# Values that are secrets only in a credential context.
PASSWORD_FORMATS = (
    "{typed 8-20}",
    "{base62 8-20}",
    "{Word 1-2}{digit 4}",
    "{word 2}{digit 2-4}",
)
# Alphabetic values: passwords in a credential context, ordinary words elsewhere.
WORD_FORMATS = ("{lower 8-20}", "{upper}{lower 7-14}", "{word 3-4}", "{Word}{word 2}")
NON_SECRET_FORMATS = (
    "{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}",
    "{digit 8-19}",
    "{digit 3}-{digit 3}-{digit 4}",
    "{digit 1-3}.{digit 1-3}.{digit 1-3}.{digit 2-3}",
    "20{digit 2}-{digit 2}-{digit 2}",
    "20{digit 2}-{digit 2}-{digit 2}T{digit 2}",
    "v{digit}.{digit 1-2}.{digit 1-2}-{lower 2-5}{digit}",
    "{upper 2-4}-{digit 5-8}",
    "{word}{Word 1-4}",
    "{Word 2-5}{digit 0-2}",
    "{word}_{word}_{digit 1-4}",
    "{word}{digit 1-2}.{word}.{lower 2-3}",
    "/{word}/{word}{Word}/{word}-{digit 1-6}.{lower 2-4}",
)
USER_FORMATS = (
    "{lower 5-12}.{digit 1-4}",
    "{word 1-2}{digit 2-4}",
    "{Word}.{lower 4-9}{digit}",
)
# Context templates; "|" marks where the value is inserted.
GENERIC_CONTEXTS = (
    " | ",
    " |. ",
    "\n|\n",
    " (|) ",
    " {lower 2-9} | ",
    " {word} is | ",
    " --{word} | ",
    " {lower 2-9}: | ",
    " {lower 2-9}=|; ",
    ' {word}: "|" ',
    ' {word} = "|" ',
)
SECRET_CONTEXTS = (
    " {lower 4-8}://{word}:|@{word}.",
    " Authorization: Bearer | ",
    " pwd=|; ",
    " --pass | ",
    ' passphrase: "|" ',
    " the password is | ",
    ' credential = "|" ',
)
USER_CONTEXTS = (" |@{lower 4-8}.{lower 2-3} ", " <|@{word}.com> ", " @| ", " user: | ")
UPPERCASE_CONTEXTS = (
    " {upper 3-12} | {upper 3-12} ",
    " {upper 3-12}!! |!! {upper 3-12} ",
)
PROSE_CONTEXTS = tuple(
    f" {word} | " for word in "key pass password secret token credentials".split()
)

# Each spec is (sampling weight, value formats, context templates, is_secret).
_TOKEN_EXAMPLE_SPECS = (
    (4, KEY_FORMATS, GENERIC_CONTEXTS + SECRET_CONTEXTS, True),
    (2, PASSWORD_FORMATS, SECRET_CONTEXTS, True),
    (5, NON_SECRET_FORMATS, GENERIC_CONTEXTS, False),
    (1, USER_FORMATS, USER_CONTEXTS, False),
)
_WORD_EXAMPLE_SPECS = (
    (6, WORD_FORMATS, SECRET_CONTEXTS, True),
    (
        2,
        ("{remark}",),
        tuple(context for context in SECRET_CONTEXTS if " is " not in context),
        True,
    ),
    (9, (*WORD_FORMATS, "{remark}"), GENERIC_CONTEXTS + PROSE_CONTEXTS, False),
    (1, ("{remark}",), (" the password is | ", " the password is |. "), False),
    (1, ("{WORD 4-5}",), GENERIC_CONTEXTS, False),
    (1, ("{upper 16-19}",), UPPERCASE_CONTEXTS, False),
    (1, ("//{word 1-2}.{lower 2-3}/{word 0-2}",), (" https:| ", " http:| "), False),
)
# Fractions of examples placed at the start or end of a text, and surrounded by other values.
_AT_EDGE, _AMONG_VALUES = 0.15, 0.25
_FIELD_PATTERN = re.compile(r"\{(\w+)(?: (\d+)(?:-(\d+))?)?\}")
_LABELLED_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)
# Matches a long run of key characters that includes a letter, or a mixed-case value with a digit.
_KEY_LIKE_PATTERN = (
    r"(?=[0-9+/_-]{0,15}[A-Za-z])[A-Za-z0-9+/_-]{16}|^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
)


def build_weak_labels(
    rows: DataFrame, *, text: str = "text", examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Label all corpus candidates and add ``examples`` synthetic rows flagged with ``is_example``.

    Another ``examples // 2`` synthetic rows cover words, both as passwords and as prose.
    ``is_secret`` is null for candidates that match no base rule but might still be secrets.
    """
    candidates, metrics = materialize_with_metrics(
        list_candidates(rows, text=text), rows=F.count("*")
    )
    is_matched = F.col("kind") != LEARNED
    has_secret_prefix = F.col("before").rlike(rf"{SECRET_PREFIX_PATTERN}\z")
    is_ambiguous = has_secret_prefix | F.col("value").rlike(_KEY_LIKE_PATTERN)
    is_secret = F.when(is_matched, True).when(~is_ambiguous, False)
    sample_key = hash_uniform("before", "after")
    contexts = (
        candidates.where(
            ~is_matched
            & ~has_secret_prefix
            & (sample_key * metrics["rows"] < 2 * examples)
        )
        .select("before", "after")
        .distinct()
        .orderBy(sample_key)
        .limit(examples)
    )
    rng = Random(seed)
    context_pairs = [("", ""), *contexts.collect()]
    example_specs = [_TOKEN_EXAMPLE_SPECS] * examples + [_WORD_EXAMPLE_SPECS] * (
        examples // 2
    )
    generated = [
        _generate_example(rng, specs, *rng.choice(context_pairs))
        for specs in example_specs
    ]
    labelled = [
        (kind, *example)
        for kind, example in zip(
            _detect_candidate_kinds(generated), generated, strict=True
        )
    ]
    synthetic_rows = create_local_df(rows.sparkSession, labelled, _LABELLED_SCHEMA)
    corpus_rows = candidates.withColumns(
        {"is_secret": is_secret, "is_example": F.lit(False)}
    )
    return corpus_rows.unionByName(synthetic_rows.withColumn("is_example", F.lit(True)))


def fill_template(template: str, rng: Random) -> str:
    """Fill the template's fields with random values."""

    def fill_field(field: re.Match) -> str:
        min_count = int(field[2] or 1)
        count = rng.randint(min_count, int(field[3] or min_count))
        return "".join(rng.choices(ALPHABETS[field[1]], k=count))

    return _FIELD_PATTERN.sub(fill_field, template)


def _detect_candidate_kinds(examples: list[tuple[str, str, str, bool]]) -> list[str]:
    """Return the candidate kind a scan assigns to each example's value, or ``MISSED`` if none."""
    candidates = Candidates.of(
        pa.array(["".join(example[:3]) for example in examples], pa.string())
    )
    names = *KINDS, MISSED
    kinds = [names.index(MISSED)] * len(examples)
    for example_idx, start, kind, end, _ in zip(
        candidates.owners, *candidates[1:], strict=True
    ):
        before, value, *_ = examples[example_idx]
        value_start = candidates.text.offsets[example_idx] + len(before.encode())
        if (
            start <= value_start
            and value_start + len(value.encode().rstrip(TRAILING_PUNCTUATION)) <= end
        ):
            kinds[example_idx] = min(kinds[example_idx], kind)
    return [names[kind] for kind in kinds]


def _generate_example(
    rng: Random, specs: tuple, before: str, after: str
) -> tuple[str, str, str, bool]:
    _, formats, contexts, is_secret = rng.choices(
        specs, [weight for weight, *_ in specs]
    )[0]
    prefix, suffix = fill_template(rng.choice(contexts), rng).split("|")
    if rng.random() < _AMONG_VALUES:
        neighbor_formats = rng.choices(KEY_FORMATS + NON_SECRET_FORMATS, k=2)
        before, after = (
            " ".join(fill_template(fmt, rng) for _ in range(3))
            for fmt in neighbor_formats
        )
    before = prefix.lstrip() if rng.random() < _AT_EDGE else before.rstrip() + prefix
    after = suffix.rstrip() if rng.random() < _AT_EDGE else suffix + after.lstrip()
    return before, fill_template(rng.choice(formats), rng), after, is_secret
