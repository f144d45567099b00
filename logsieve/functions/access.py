"""Common Log Format parsing for web server access logs.

``host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "request" status size``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host, ident and user hold no spaces; the request holds no double quote;
# status is three digits; size is digits or '-'.
ACCESS_PATTERN = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) '
    r'\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^"]*)" ([0-9]{3}) ([0-9]+|-)\z'
)
ACCESS_GROUPS = {"host": 1, "ident": 2, "user": 3, "time": 4, "request": 5, "status": 6, "size": 7}
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def access_group(line: Column, name: str) -> Column:
    """One capture group of the Common Log Format pattern."""
    return F.regexp_extract(line, ACCESS_PATTERN, ACCESS_GROUPS[name])


def access_event_ts(time_text: Column) -> Column:
    """The request time as a UTC instant; the zone offset in the text is applied."""
    return F.try_to_timestamp(time_text, F.lit(ACCESS_TIME_FORMAT))


def request_parts(request: Column) -> list[Column]:
    """method, path and protocol from a request split on single spaces.

    Three parts give all three, two give method and path, any other count
    gives three NULLs.
    """
    parts = F.split(request, " ", -1)
    n = F.size(parts)
    method = F.when((n == 2) | (n == 3), F.get(parts, 0))
    path = F.when((n == 2) | (n == 3), F.get(parts, 1))
    protocol = F.when(n == 3, F.get(parts, 2))
    return [method.alias("method"), path.alias("path"), protocol.alias("protocol")]


def size_bytes(size: Column) -> Column:
    """The response size as a number; '-' gives NULL."""
    return F.when(size != F.lit("-"), size.try_cast("long"))
