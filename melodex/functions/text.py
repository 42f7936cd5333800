"""Tokenizing lines of text.

A line is trimmed of every character from U+0000 to U+0020 at both ends and
then split on runs of the six ASCII white-space characters. Case, punctuation
and all other characters (the no-break space U+00A0 included) are kept, so
``"x\\u00a0y"`` is one word. A line that is empty after trimming yields one
empty word, as a plain ``split`` of an empty string does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: control characters and the space.
BLANK_CHARS = "".join(chr(code) for code in range(0x21))

# Runs of the six ASCII white-space characters: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blank(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.trim(_col(c), F.lit(BLANK_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds only characters U+0000 to U+0020."""
    col = _col(c)
    return col.isNull() | (trim_blank(col) == F.lit(""))


def tokens(c: Column | str) -> Column:
    """The words of a line as an array; a blank line gives ``[""]``."""
    return F.split(trim_blank(c), WHITESPACE_RUN)


def nonempty_tokens(c: Column | str) -> Column:
    """The words of a line without the empty word."""
    return F.filter(tokens(c), lambda w: w != F.lit(""))


def split_lines(c: Column | str) -> Column:
    """Split a text at every LF; a trailing LF gives a final empty line."""
    return F.split(_col(c), "\n")
