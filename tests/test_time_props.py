"""Event times against Python's own calendar parsing of the same strings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logsieve.functions.timefmt import log_event_ts

OFFSET = dt.timedelta(hours=5, minutes=30)


def python_event_ts(date, time_, order="dmy"):
    if not (len(date) == 6 and date.isascii() and date.isdigit() and len(time_) == 6
            and time_.isascii() and time_.isdigit()):
        return None
    fmt = "%d%m%y%H%M%S" if order == "dmy" else "%y%m%d%H%M%S"
    try:
        return dt.datetime.strptime(date + time_, fmt) - OFFSET
    except ValueError:
        return None


TWO = st.integers(0, 99).map(lambda v: f"{v:02d}")
DATES = st.one_of(st.tuples(TWO, TWO, TWO).map("".join), st.text("0123456789 a", min_size=0, max_size=7))
TIMES = st.one_of(
    st.tuples(st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)).map(lambda t: "%02d%02d%02d" % t),
    st.text("0123456789", min_size=5, max_size=7),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(DATES, TIMES), min_size=1, max_size=60))
def test_event_times_match_python(spark, pairs):
    df = spark.createDataFrame([(i, d, t) for i, (d, t) in enumerate(pairs)], "i long, d string, t string")
    got = df.select("i", log_event_ts(F.col("d"), F.col("t")).alias("a"),
                    log_event_ts(F.col("d"), F.col("t"), "ymd").alias("b")).collect()
    by_i = {r["i"]: (r["a"], r["b"]) for r in got}
    for i, (d, t) in enumerate(pairs):
        assert by_i[i] == (python_event_ts(d, t), python_event_ts(d, t, "ymd")), (d, t)
