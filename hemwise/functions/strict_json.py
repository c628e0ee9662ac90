"""Strict parsing of free-form JSON in string columns, built on ``from_json``.

``from_json`` alone accepts single quotes, ignores trailing content and does not distinguish the
number ``5`` from the string ``"5"``. :func:`parse_array` and :func:`parse_object` handle all three
cases. The values in their results are *nodes*: strings whose first character identifies the JSON
type, or null for JSON null. The other functions inspect nodes and extract their values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemwise.functions.text import trim

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PREFIX = "s"
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Group 1 matches through the opening quote of the next non-key string; group 2 matches the rest of it.
_NEXT_STRING_VALUE_PATTERN = (
    rf'(?s)\G((?:[^"]++|"{_STRING_BODY_PATTERN}"\s*+:)*+")({_STRING_BODY_PATTERN}")'
)
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"


def parse_array(text: Column | str) -> Column:
    """Parse a JSON array into nodes; return null unless the entire text is one array."""
    return _parse_strict("array<string>", text)


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object into its :func:`members`; return null unless the entire text is one object."""
    return members(_parse_strict("string", text))


def is_object(node: Column) -> Column:
    """Check whether the node is a JSON object. Never returns null."""
    return F.substring(node, 1, 1).eqNullSafe("{")


def members(node: Column) -> Column:
    """Return an object node as a map from key to node, or null for any other node.

    Duplicate keys keep their last value.
    """
    return _evaluate_once(
        F.from_json(node, "map<string,string>"), _deduplicate_map_keys
    )


def string_value(node: Column) -> Column:
    """Return the decoded text of a string node, or null for any other node."""
    return F.when(node.startswith(_STRING_PREFIX), _strip_string_prefix(node))


def label_value(node: Column) -> Column:
    """Return the text of a string or integer node, or null for any other node."""
    return F.coalesce(string_value(node), F.when(node.rlike(r"\A-?[0-9]++\z"), node))


def numeric_value(node: Column, *, padded: bool = False) -> Column:
    """Cast a number node, or a string of ASCII digits with an optional fraction, to double.

    With ``padded``, whitespace around the digits is allowed. Anything else returns null.
    """
    text = trim(_strip_string_prefix(node)) if padded else _strip_string_prefix(node)
    decimal_text = F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
    return (
        F.when(node.startswith(_STRING_PREFIX), decimal_text)
        .otherwise(node)
        .try_cast("double")
    )


def _parse_strict(data_type: str, text: Column | str) -> Column:
    # Prefix every string value so that strings can be distinguished from other types after decoding.
    prefixed = F.regexp_replace(
        text, _NEXT_STRING_VALUE_PATTERN, f"$1{_STRING_PREFIX}$2"
    )
    # Append the text's hash as a sentinel. It parses as the second element only if the text is
    # exactly one JSON value.
    sentinel = F.array(F.xxhash64(text)).cast("string")
    wrapped = F.concat(F.lit("["), prefixed, F.lit(","), sentinel, F.lit("]"))
    return _evaluate_once(
        F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(F.get(pair, 1).cast("string") == sentinel, F.get(pair, 0)),
    )


def _strip_string_prefix(node: Column) -> Column:
    return F.substr(node, F.lit(len(_STRING_PREFIX) + 1))


def _deduplicate_map_keys(parsed: Column) -> Column:
    """Keep the last entry for each key, since ``from_json`` retains duplicate map keys."""
    keys = F.map_keys(parsed)
    entry_count = F.size(parsed)
    last_entries = F.filter(
        F.map_entries(parsed),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, entry_count), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < entry_count
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(parsed)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)
