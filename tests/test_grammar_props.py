"""The Spark parsers against plain Python regular expressions with the same
meaning, on real file lines and on generated ones."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsieve.operators.parse import parse_logs, parse_logs_loose
from logsieve.plans.common import tables

# The loose grammar as a Python pattern over a line read in text mode (with its "\n").
LOOSE = re.compile(r"(\d+)\s+(\d+)\s+(\d+)\s+(\w+)\s+(.+)")
# The header patterns with ASCII classes; "." also stops at CR, NEL and the
# Unicode line and paragraph separators, as Java's does.
_ANY = "[^\\n\\r\\x85\u2028\u2029]"
HEADER = {
    "date": re.compile(r"^(\d{6})", re.ASCII),
    "time": re.compile(r"^\d{6}\s+(\d{6})", re.ASCII),
    "pid": re.compile(r"^\d{6}\s+\d{6}\s+(\d+)", re.ASCII),
    "level": re.compile(r"\s(INFO|WARN|ERROR)", re.ASCII),
    "component": re.compile(r"^\d{6}\s+\d{6}\s+\d+\s+\w+\s+([\w\.\$\*]+):", re.ASCII),
    "message": re.compile(r"^[^:]*:\s+(" + _ANY + "*)", re.ASCII),
}


def loose_expected(line):
    m = LOOSE.match(line[:-1] + "\n" if line.endswith("\r") else line + "\n")
    return None if m is None else m.groups()


def header_expected(line):
    out = []
    for name, pattern in HEADER.items():
        m = pattern.search(line)
        out.append(m.group(1) if m else "")
    return tuple(out)


def _loose_rows(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, log_line string")
    got = {r["i"]: (r["date"], r["time"], r["pid"], r["level"], r["message"]) for r in parse_logs_loose(df).collect()}
    return [got.get(i) for i in range(len(lines))]


def _header_rows(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, log_line string")
    got = {r["i"]: tuple(r[c] for c in HEADER) for r in parse_logs(df).collect()}
    return [got[i] for i in range(len(lines))]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_loose_grammar_on_file_lines(spark, tables_root, table_set):
    lines = [r["log_line"] for r in tables(spark, f"{tables_root}/{table_set}", "log_file_lines").collect()]
    assert _loose_rows(spark, lines) == [loose_expected(line) for line in lines]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_header_fields_on_file_lines(spark, tables_root, table_set):
    lines = [r["log_line"] for r in tables(spark, f"{tables_root}/{table_set}", "log_file_lines").collect()]
    assert _header_rows(spark, lines) == [header_expected(line) for line in lines]


# Pieces of made-up log lines, including Unicode digits and whitespace.
PIECES = st.sampled_from([
    "150124", "103000", "7", "007", "\u0663\u0664", "\uff11\uff12", "INFO", "WARN", "ERROR", "WARNING",
    "info", "DEBUG", "a.B$C", "web-1", "host:80", ":", ": ", " ", "  ", "\t", "\x0b", "\x0c", "\r", "\x1c",
    "\xa0", "\u2003", "\u3000", "\x85", "\u2028", "\u2029", "\xe9", "\U0001f600", "msg", "x", "_", "0",
    "12345678",
])
LINES = st.lists(PIECES, min_size=0, max_size=12).map("".join)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(LINES, min_size=1, max_size=40))
def test_generated_lines(spark, batch):
    assert _loose_rows(spark, batch) == [loose_expected(line) for line in batch]
    assert _header_rows(spark, batch) == [header_expected(line) for line in batch]
