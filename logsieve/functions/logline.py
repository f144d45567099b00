"""Field extraction from storage-node log lines.

A well-formed line reads ``ddMMyy HHmmss pid LEVEL component: message``.
Each field is found on its own, so partial lines keep what can be read and
give ``''`` for the rest (``NULL`` when the line itself is ``NULL``).
The patterns are Java regular expressions evaluated by ``regexp_extract``;
``\\d``, ``\\w`` and ``\\s`` are ASCII classes there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six header patterns of the streaming parser, one capture group each.
DATE_PATTERN = r"^(\d{6})"
TIME_PATTERN = r"^\d{6}\s+(\d{6})"
PID_PATTERN = r"^\d{6}\s+\d{6}\s+(\d+)"
LEVEL_PATTERN = r"\s(INFO|WARN|ERROR)"
COMPONENT_PATTERN = r"^\d{6}\s+\d{6}\s+\d+\s+\w+\s+([\w\.\$\*]+):"
MESSAGE_PATTERN = r"^[^:]*:\s+(.*)"

HEADER_PATTERNS = {
    "date": DATE_PATTERN,
    "time": TIME_PATTERN,
    "pid": PID_PATTERN,
    "level": LEVEL_PATTERN,
    "component": COMPONENT_PATTERN,
    "message": MESSAGE_PATTERN,
}

# The bulk loader's looser grammar: three digit runs, a word and the rest,
# separated by whitespace, matched from the first character. Digits, word
# characters and whitespace are Unicode classes here, and "." is any
# character but LF (the (?d) flag).
_LOOSE_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
_LOOSE_DIGITS = r"(\p{Nd}+)"
_LOOSE_WORD = r"([\p{L}\p{N}_]+)"
LOOSE_PATTERN = (
    r"(?d)^"
    + _LOOSE_DIGITS + _LOOSE_WS
    + _LOOSE_DIGITS + _LOOSE_WS
    + _LOOSE_DIGITS + _LOOSE_WS
    + _LOOSE_WORD + _LOOSE_WS
    + r"(.+)"
)
LOOSE_GROUPS = {"date": 1, "time": 2, "pid": 3, "level": 4, "message": 5}

# Numeric code of each known level.
LEVEL_CODES = {"INFO": 0, "WARN": 1, "ERROR": 2}


def header_field(line: Column, field: str) -> Column:
    """One header field of a line (see HEADER_PATTERNS)."""
    return F.regexp_extract(line, HEADER_PATTERNS[field], 1)


def header_fields(line: Column) -> list[Column]:
    """The six header fields of a line, aliased by name."""
    return [header_field(line, name).alias(name) for name in HEADER_PATTERNS]


def loose_match(line: Column) -> Column:
    """Whether a line matches the bulk loader's grammar."""
    return line.rlike(LOOSE_PATTERN)


def loose_fields(line: Column) -> list[Column]:
    """date, time, pid, level and message of a line under the loose grammar."""
    return [
        F.regexp_extract(line, LOOSE_PATTERN, group).alias(name)
        for name, group in LOOSE_GROUPS.items()
    ]


def level_num(level: Column) -> Column:
    """INFO 0, WARN 1, ERROR 2, anything else NULL."""
    expr = F.lit(None).cast("int")
    for name, code in reversed(list(LEVEL_CODES.items())):
        expr = F.when(level == F.lit(name), F.lit(code)).otherwise(expr)
    return expr


def message_length(message: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(message)


def numeric_pid(pid: Column) -> Column:
    """The pid read as a decimal number ('007' is 7); NULL when not numeric."""
    return F.when(pid.rlike(r"^[0-9]+\z"), pid.try_cast("double"))
