"""JSON text encoding of records in the live tail.

Writers of the tail have produced float levels (``2.0``), ``NaN`` and the
text ``NaT``; decoding copes with all three. Encoding writes true JSON nulls
and UTC times with an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.timefmt import iso_utc

STRING_FIELDS = ["date", "time", "pid", "level", "component", "message"]
INT_FIELDS = ["msg_len", "level_num", "is_anomaly"]

# Integers are read as doubles so that 2, 2.0 and NaN all parse.
PAYLOAD_READ_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in STRING_FIELDS]
    + [T.StructField(name, T.DoubleType()) for name in INT_FIELDS]
    + [T.StructField("timestamp", T.StringType())]
)

_JSON_READ_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}
_HAS_OFFSET = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def whole_int(value: Column) -> Column:
    """A JSON number with a whole value as int; NaN, fractions and NULL give NULL."""
    ok = value.isNotNull() & ~F.isnan(value) & (value == F.floor(value))
    return F.when(ok, value.try_cast("int"))


def tail_time(text: Column) -> Column:
    """ISO text without an offset is UTC; with one, that instant; ``NaT`` is NULL."""
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def decode_payload(payload: Column) -> list[Column]:
    """The ten record fields of a JSON payload, typed."""
    parsed = F.from_json(payload, PAYLOAD_READ_SCHEMA, _JSON_READ_OPTIONS)
    cols = [parsed[name].alias(name) for name in ["date", "time", "pid", "level", "component", "message"]]
    cols += [whole_int(parsed["msg_len"]).alias("msg_len"), whole_int(parsed["level_num"]).alias("level_num")]
    cols += [tail_time(parsed["timestamp"]).alias("timestamp"), whole_int(parsed["is_anomaly"]).alias("is_anomaly")]
    return cols


def encode_payload(record_cols: dict[str, Column]) -> Column:
    """A record as JSON text with every key present and NULLs as JSON null."""
    fields = []
    for name in ["date", "time", "pid", "level", "component", "message",
                 "msg_len", "level_num", "timestamp", "is_anomaly"]:
        col = record_cols[name]
        if name == "timestamp":
            col = iso_utc(col)
        fields.append(col.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
