r"""Chat template that formats each turn as ``<turn>role<text>text</turn>``.

Roles and texts are escaped by doubling backslashes and inserting a backslash after a marker's
``<``, as in ``<\/turn>``. This prevents content from injecting a turn and is fully reversible.
"""

import re

OPEN, TEXT, CLOSE = MARKERS = "<turn>", "<text>", "</turn>"

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){TEXT}(.*?){CLOSE}", re.DOTALL)


def escape(content: str) -> str:
    """Escape backslashes and template markers so that the result contains no marker."""
    content = content.replace("\\", "\\\\")
    for marker in MARKERS:
        content = content.replace(marker, f"<\\{marker[1:]}")
    return content


def unescape(escaped: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", escaped)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
