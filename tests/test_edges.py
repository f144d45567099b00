"""Line endings, odd requests and tables stored as folders of part files."""

import json

from pyspark.sql import functions as F

from logsieve.functions import access, logline, text, timefmt
from logsieve.plans.streams import stream_level_counts
from logsieve.sources.tables import read_table


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v")).alias("out")).first()["out"]


def test_patterns_end_at_the_end_of_the_text(spark):
    assert one(spark, "line\r\r", text.drop_one_trailing_cr) == "line\r"
    assert one(spark, "123\n", logline.numeric_pid) is None
    assert one(spark, "010125\n", lambda v: timefmt.log_event_ts(v, F.lit("101010"))) is None
    line = 'h - - [01/Mar/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
    assert one(spark, line, lambda v: access.access_group(v, "host")) == "h"
    assert one(spark, line + "\r", lambda v: access.access_group(v, "host")) == ""


def test_only_whole_instants_are_times(spark):
    for value in ("2025", "12:30", "2025-03", "now"):
        assert one(spark, value, timefmt.parse_instant) is None
    for value in ("2025-03-01T10:00:00Z", "2025-03-01T10:00:00.123+05:30", "2025-03-01 10:00"):
        assert one(spark, value, timefmt.parse_instant) is not None


# Request bodies made up for the test.
def body(start="2025-03-01T00:00:00Z", end="2025-04-02T00:00:00Z", **filters):
    listed = [{"key": k, "value": v} for k, v in filters.items()]
    return json.dumps({"range": {"from": start, "to": end}, "targets": [{"target": "msg_len"}], "adhocFilters": listed})


def test_topic_stored_as_part_files_gives_the_same_counts(spark, tables_root, tmp_path):
    source = f"{tables_root}/sf0.001"
    read_table(spark, source, "log_messages").repartition(3).write.parquet(f"{tmp_path}/log_messages.parquet")
    read_table(spark, source, "anomaly_forest").write.parquet(f"{tmp_path}/anomaly_forest.parquet")
    expected = sorted(map(tuple, stream_level_counts(spark, source).collect()))
    assert expected and sorted(map(tuple, stream_level_counts(spark, str(tmp_path)).collect())) == expected
