"""Detect and redact secrets in full texts, in a single pass with no shuffle."""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemwise.llm.batches import to_struct_array, text_udf, valid_text
from hemwise.llm.kernels.segments import to_list_array
from hemwise.llm.secrets.candidates import KINDS, LEARNED, Candidates
from hemwise.llm.secrets.model import SecretModel

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)


def find_secrets(
    rows: DataFrame,
    model: SecretModel,
    *,
    text: str = "text",
    whole_matches: bool = False
) -> DataFrame:
    """Add or replace ``secrets``, an array of (``kind``, ``start``, ``end``, ``probability``).

    Each base rule's leftmost non-overlapping matches are always reported. Other candidates are
    reported as ``learned`` if they reach the model's threshold. Spans use zero-based, end-exclusive
    code point offsets and are sorted by start, with ties broken by the order of ``KINDS``.

    A span covers the secret value. With ``whole_matches`` it covers the full rule match, so an
    assignment's span starts at the variable name, such as ``token``.

    All rows are kept, including duplicates, and scanned in full. Null or empty texts have no spans.
    """
    scan_udf = text_udf(
        partial(_detect_spans, model, whole_matches=whole_matches), _SPANS_SCHEMA
    )
    return rows.withColumn("secrets", scan_udf(valid_text(text)))


def redact_secrets(
    rows: DataFrame,
    model: SecretModel,
    *,
    text: str = "text",
    placeholder: str = "<REDACTED>"
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``placeholder``, merging overlaps.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    redacted = text_udf(partial(_redact_texts, model, placeholder), "string")(
        valid_text(text)
    )
    return rows.withColumn(text, F.coalesce(redacted, text))


def _detect_spans(
    model: SecretModel, texts: pa.Array, *, whole_matches: bool = False
) -> pa.ListArray:
    candidates = Candidates.of(texts)
    probabilities, is_reported = model.judge(candidates.findings())
    is_reported |= candidates.kinds != KINDS.index(LEARNED)
    reported = candidates.where(is_reported)
    starts = reported.match_starts if whole_matches else reported.starts
    start, end = reported.text.code_points(
        reported.owners, np.stack([starts, reported.ends])
    )
    kind = pa.array(KINDS).take(reported.kinds)
    spans = to_struct_array(
        kind=kind, start=start, end=end, probability=probabilities[is_reported]
    )
    return to_list_array(
        spans.take(np.lexsort((reported.kinds, starts))), reported.offsets
    )


def _redact_texts(model: SecretModel, placeholder: str, texts: pa.Array) -> pa.Array:
    """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
    redacted = [
        _replace(text.as_py(), spans, placeholder) if spans else None
        for text, spans in zip(
            texts, _detect_spans(model, texts).to_pylist(), strict=True
        )
    ]
    return pa.array(redacted, pa.string())


def _replace(text: str, spans: Iterable[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], placeholder
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
