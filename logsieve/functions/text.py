"""Line decoding and whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when a line is stripped: tab, LF, VT,
# FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
_WS_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
UNICODE_WHITESPACE = "".join(chr(c) for c in _WS_CODE_POINTS)


def decode_utf8(value: Column) -> Column:
    """Binary payload to text; NULL stays NULL."""
    return value.cast("string")


def encode_utf8(line: Column) -> Column:
    return F.encode(line, "UTF-8")


def strip_whitespace(line: Column) -> Column:
    """Remove leading and trailing whitespace (the set above); inner text is kept."""
    return F.btrim(line, F.lit(UNICODE_WHITESPACE))


def is_blank(line: Column) -> Column:
    """True when the line is empty or holds only whitespace."""
    return strip_whitespace(line) == F.lit("")


def strip_line_ending(line: Column) -> Column:
    """Drop trailing CR and LF characters only; leading blanks and tabs stay."""
    return F.regexp_replace(line, r"[\r\n]+\z", "")


def drop_one_trailing_cr(line: Column) -> Column:
    """What a text-mode reader of a CR LF file yields: the line minus one final CR."""
    return F.regexp_replace(line, r"\r\z", "")
