"""String functions. They operate on Unicode code points, so an emoji counts as one character."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.split() treats as whitespace.
WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    # The negative lookahead quickly skips visible ASCII characters and single spaces that precede them.
    return F.trim(F.regexp_replace(text, f"(?![!-~]| [!-~])[{WHITE_SPACE}]++", " "))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text, returning false for null."""
    return F.coalesce(text.rlike(pattern), F.lit(False))


def rotate_right(text: Column) -> Column:
    """Move the last character to the front."""
    return F.concat(F.right(text, F.lit(1)), F.left(text, F.length(text) - 1))
