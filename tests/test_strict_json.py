"""Test strict JSON parsing against Python's parser. The malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hemwise.functions import strict_json
from hemwise.sources.tables import create_local_df

TRICKY_TEXTS = [
    "",
    "null",
    '""',
    "[]",
    " [ {} ] ",
    '{"a": 1}',
    '{"a": 1} x',
    '{"a": {"b": tru}}',
    '[{"a": 1}] x',
    '[{"a": 1}]]',
    '[{"a": 1}], [1]',
    '[{"a": 1}], [1]] x',
    '[{"a": 1},]',
    '[{"a": 1}',
    "[{'a': 1}]",
    "[{a: 1}]",
    '[{"a": NaN}]',
    '[{"a": 01}]',
    '[{"a": 1} /* note */]',
    '[{"a": "line\nbreak"}]',
    '[{"a": "\\q"}]',
    '[{"a": 1, "b": 2, "\\u0061": "3"}]',
    '[{"a"\n: "x\\":", "\\\\": "{\\"b\\": 1}"}, "{\\"c\\": 1}", null, 5]',
]
_texts = st.text('as5":,\\ \n{[가👕', max_size=5)
_scalars = (
    st.none() | st.booleans() | st.integers(-99, 99) | st.floats(-99, 99) | _texts
)
_objects = st.dictionaries(
    _texts, _scalars | st.lists(_scalars, max_size=2), max_size=3
)


@st.composite
def damaged_documents(draw):
    document = draw(_objects | st.lists(_objects | _scalars, max_size=3))
    text = json.dumps(document, ensure_ascii=draw(st.booleans()))
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", "", "", '"', "]", ",", "'"]))
        + text[index:]
    )


def parse_json_or_none(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def strings_of(value):
    """Return a dict with its non-string values replaced by None, or None for non-dict input."""
    if isinstance(value, dict):
        return {
            key: item if isinstance(item, str) else None for key, item in value.items()
        }
    return None


def test_array_and_object_parsing_matches_python_json(spark):
    texts = list(TRICKY_TEXTS)

    @settings(max_examples=600, derandomize=True, database=None)
    @given(damaged_documents())
    def collect_examples(text):
        # Corrupting an escaped surrogate pair leaves a lone surrogate, which UTF-8 cannot encode.
        if "\\ud83d" not in text.replace("\\ud83d\\udc55", ""):
            texts.append(text)

    def extract_strings(members):
        return F.transform_values(
            members, lambda _, node: strict_json.string_value(node)
        )

    collect_examples()
    parsed_df = create_local_df(
        spark, [(text,) for text in texts], "text string"
    ).select(
        "text",
        F.transform(
            strict_json.parse_array("text"),
            lambda node: extract_strings(strict_json.members(node)),
        ),
        extract_strings(strict_json.parse_object("text")),
    )
    for text, as_array, as_object in parsed_df.collect():
        value = parse_json_or_none(text)
        assert as_array == (
            list(map(strings_of, value)) if isinstance(value, list) else None
        ), text
        assert as_object == strings_of(value), text


def test_parses_numbers_and_numeric_strings(spark):
    text = (
        '[52, -1.5e1, "52.5", " 52　", "-1", "5e1", "52cm", true, null, {"a": 1}, [1]]'
    )
    nodes = strict_json.parse_array(F.lit(text))
    numbers, padded_numbers, labels = (
        spark.range(1)
        .select(
            F.transform(nodes, lambda node: strict_json.numeric_value(node)),
            F.transform(
                nodes, lambda node: strict_json.numeric_value(node, padded=True)
            ),
            F.transform(nodes, strict_json.label_value),
        )
        .first()
    )
    assert numbers == [52, -15, 52.5] + [None] * 8
    assert padded_numbers == [52, -15, 52.5, 52] + [None] * 7
    assert labels == ["52", None, "52.5", " 52　", "-1", "5e1", "52cm"] + [None] * 4


def test_parses_large_document_without_truncation(spark):
    text = json.dumps([{"a": 1, "b": 2}] * 20_000 + [{"last": 'x\\"' * 20_000}])
    nodes = strict_json.parse_array("text")
    last_value = strict_json.string_value(
        strict_json.members(F.element_at(nodes, -1))["last"]
    )
    result_df = create_local_df(spark, [(text,)], "text string").select(
        F.size(nodes), F.length(last_value)
    )
    assert result_df.first() == (20_001, 60_000)
