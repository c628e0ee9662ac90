"""Extract secret candidates: base rule matches, non-word tokens and words after a secret prefix."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import to_struct_array, text_udf, valid_text
from hemwise.llm.kernels.segments import to_list_array
from hemwise.llm.kernels.words import Texts, byte_class

CONTEXT_BEFORE, CONTEXT_AFTER = 24, 16
FINDING_FIELDS = "kind: string, before: string, value: string, after: string"


class Rule(NamedTuple):
    """A regex whose capture group is a secret if it has at least ``min_length`` characters."""

    pattern: str
    min_length: int


BASE_RULES = {
    "assign": Rule(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        8,
    ),
    "access": Rule(r"(AKIA[A-Z0-9]+)", 16),
    "hex": Rule(r"([0-9a-f]{32,})", 32),
}
LEARNED = "learned"
KINDS = (*BASE_RULES, LEARNED)
# Kind for a labelled value that candidate extraction misses, so no scan can report it.
MISSED = "overlooked"
TRAILING_PUNCTUATION = b".!"
# Prefixes that make the following value a candidate based on context alone.
SECRET_PREFIX_PATTERN = (
    r"""(?i)(?:(?:=>|[:=])[ \t"'`]*"""
    r"""|(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|bearer)(?: is)?[ \t"'`]+)"""
)
# Words that describe a password in ordinary prose, e.g. "the password is required".
PROSE_WORDS = """
    accepted available changing compromised considered different displayed encrypted essential
    forgotten generated important incorrect mandatory necessary optional outdated protected
    provided rejected required something temporary transmitted typically unchanged verified
""".split()

_MIN_TOKEN_BYTES, _MIN_CAPITALS = 8, 16
_TOKEN = byte_class(rb"[A-Za-z0-9+/_.~!#$%^&*-]")
_DIGIT, _LOWER, _UPPER = map(byte_class, (rb"[0-9]", rb"[a-z]", rb"[A-Z]"))


class Candidates(NamedTuple):
    """Byte ranges in ``text`` and their indices into ``KINDS``, sorted by start and kind.

    Each range covers only the value. ``match_starts`` precedes ``starts`` when a rule also matches
    a prefix, such as the variable name in an assignment.
    """

    text: Texts
    starts: np.ndarray
    kinds: np.ndarray
    ends: np.ndarray
    match_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Candidates":
        """Extract candidates from full texts, skipping tokens already covered by base rule matches."""
        text = Texts.of(texts)
        rule_matches = list(_find_rule_matches(texts, text))
        is_matched = np.zeros(len(text.data), bool)
        for start, _, end, _ in rule_matches:
            is_matched[start:end] = True
        token_candidates = [
            (start, KINDS.index(LEARNED), end, start)
            for start, end in _find_candidate_tokens(texts, text)
            if not is_matched[start:end].all()
        ]
        return cls(
            text,
            *np.array(sorted(rule_matches + token_candidates), np.int64)
            .reshape(-1, 4)
            .T,
        )

    @property
    def owners(self) -> np.ndarray:
        """Index of the text containing each candidate."""
        return np.searchsorted(self.text.offsets, self.starts, "right") - 1

    @property
    def offsets(self) -> np.ndarray:
        """Offsets delimiting each text's candidates."""
        return np.searchsorted(self.starts, self.text.offsets)

    def where(self, mask: np.ndarray) -> "Candidates":
        """Filter the candidates with a boolean mask."""
        return Candidates(self.text, *(field[mask] for field in self[1:]))

    def findings(self) -> pa.StructArray:
        """Return a struct of ``FINDING_FIELDS`` for each candidate."""
        data, text_offsets = self.text

        def decode_ranges(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            ranges = zip(starts.tolist(), ends.tolist(), strict=True)
            return pa.array(
                [data[start:end].decode(errors="ignore") for start, end in ranges],
                pa.string(),
            )

        return to_struct_array(
            kind=pa.array(KINDS).take(self.kinds),
            before=decode_ranges(
                np.maximum(self.starts - CONTEXT_BEFORE, text_offsets[self.owners]),
                self.starts,
            ),
            value=decode_ranges(self.starts, self.ends),
            after=decode_ranges(
                self.ends,
                np.minimum(self.ends + CONTEXT_AFTER, text_offsets[self.owners + 1]),
            ),
        )


def list_candidates(df: DataFrame, *, text: str = "text") -> DataFrame:
    """Return one row of ``kind``, ``before``, ``value`` and ``after`` per candidate, for labelling."""

    def extract_findings(texts: pa.Array) -> pa.Array:
        candidates = Candidates.of(texts)
        return to_list_array(candidates.findings(), candidates.offsets)

    findings = text_udf(extract_findings, f"array<struct<{FINDING_FIELDS}>>")(
        valid_text(text)
    )
    return df.select(findings.alias("found")).select(F.inline("found"))


def is_word_like(values: pa.Array) -> np.ndarray:
    """Check whether each value looks like a plain word, so only context can make it a candidate."""
    non_word_pattern = f"[0-9]|[a-z][A-Z]|[A-Z]{{{_MIN_CAPITALS}}}"
    return ~np.asarray(
        pc.match_substring_regex(values, non_word_pattern).fill_null(False)
    )


def _find_matches(pattern: str, texts: pa.Array, text: Texts) -> Iterator[re.Match]:
    """Prefilter texts with Arrow's much faster regex engine, then locate matches with ``re``."""
    regex = re.compile(pattern.encode())
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield from regex.finditer(
            text.data, text.offsets[row_index], text.offsets[row_index + 1]
        )


def _find_rule_matches(
    texts: pa.Array, text: Texts
) -> Iterator[tuple[int, int, int, int]]:
    for kind_index, rule in enumerate(BASE_RULES.values()):
        for match in _find_matches(rule.pattern, texts, text):
            if len(match[1]) >= rule.min_length:
                yield match.start(1), kind_index, match.end(1), match.start()


def _find_candidate_tokens(texts: pa.Array, text: Texts) -> Iterator[tuple[int, int]]:
    """Yield byte ranges of long tokens that follow ``SECRET_PREFIX_PATTERN`` or are not word-like.

    Non-word tokens contain a digit, a lowercase-to-uppercase transition or a long uppercase run.
    """
    tokens = text.words(_TOKEN)
    is_case_transition = np.zeros(len(text.data) + 1, bool)
    is_case_transition[1:-1] = text.marks(_LOWER)[:-1] & text.marks(_UPPER)[1:]
    is_case_transition[text.offsets] = False
    is_suspicious = text.marks(_DIGIT) | is_case_transition[:-1]
    uppercase_runs = text.words(_UPPER)
    is_suspicious[
        uppercase_runs.starts[
            uppercase_runs.ends - uppercase_runs.starts >= _MIN_CAPITALS
        ]
    ] = True
    prefix_ends = [
        match.end()
        for match in _find_matches(SECRET_PREFIX_PATTERN, texts, text)
        if match.end() < match.endpos
    ]
    is_suspicious[[offset for offset in prefix_ends if _TOKEN[text.data[offset]]]] = (
        True
    )
    token_indices = np.unique(
        np.searchsorted(tokens.starts, np.flatnonzero(is_suspicious), "right") - 1
    )
    token_indices = token_indices[
        tokens.ends[token_indices] - tokens.starts[token_indices] >= _MIN_TOKEN_BYTES
    ]
    for start, end in zip(
        tokens.starts[token_indices].tolist(),
        tokens.ends[token_indices].tolist(),
        strict=True,
    ):
        length = len(text.data[start:end].rstrip(TRAILING_PUNCTUATION))
        if length >= _MIN_TOKEN_BYTES:
            yield start, start + length
