"""DuckDB fragments that the SQL statements of the queries share.

The statements are written for clarity and use no library code: they form all pairs and use plain
windows wherever the queries take a shorter way.
"""

BODY_MEASURE_NAMES = ("shoulder", "chest", "waist", "hip", "thigh")
GARMENT_MEASURE_NAMES = ("shoulder", "chest", "waist", "pelvis", "hip", "thigh")
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_template(
    template: str, names: tuple[str, ...], separator: str = ", "
) -> str:
    """The template once per name, with the name in place of every ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def trim_whitespace(text: str) -> str:
    """The text without Unicode white space at its ends."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_finite_positive(value: str) -> str:
    """Whether a value is finite and positive."""
    return f"(isfinite({value}) AND {value} > 0)"


def scale_shoulder(value: str) -> str:
    """For :func:`each`: a garment's value, doubled if the name is the shoulder."""
    return f"({value} * if('@' = 'shoulder', 2, 1))"


def normalize_worn_size(size: str) -> str:
    """A wearer's size without a trailing ``.0``."""
    return rf"regexp_replace({size}, '\.0$', '')"


def fit_error(garment: str, body: str) -> str:
    """Garment minus body, or 0 for an unmeasured garment."""
    return f"if({garment} = 0, 0::DOUBLE, {garment} - {body})"


def try_parse_json(text: str, kind: str) -> str:
    """The text as JSON if it is valid and an ``ARRAY`` or an ``OBJECT``, else null."""
    return f"if(json_type(try_cast({text} AS JSON)) = '{kind}', try_cast({text} AS JSON), NULL)"


def parse_json_number(value: str, digits: str) -> str:
    """A JSON number's value, or that of a string whose ``digits`` are a plain decimal."""
    return rf"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({value} AS DOUBLE)
        WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({digits}, '[0-9]+(\.[0-9]+)?')
        THEN try_cast({digits} AS DOUBLE) END"""
