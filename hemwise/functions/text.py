"""Column expressions for Korean and Latin catalogue text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; SQL ``trim`` strips only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_letter(text: Column | str) -> Column:
    """Return the first character, used to map a garment's gender to a wearer's sex code."""
    return F.substring(text, 1, 1)


def zero_padded(number: Column | str, width: int = 3) -> Column:
    """Zero-pad a number to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    return F.when(F.isnotnull(number), F.format_string(f"%0{width}d", number))


def literal_map(mapping: Mapping[str, object]) -> Column:
    """Build a map literal from a small mapping. Looking up a missing key returns null."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def last_two_words(text: Column | str) -> Column:
    """Return the last two space-delimited tokens, counting empty ones; null if there is no space."""
    return F.when(F.contains(text, F.lit(" ")), F.substring_index(text, " ", -2))
