"""JSON trip messages: tolerant decoding and explicit-null encoding.

Producers differ: integers may arrive as ``1.0`` or ``"2"``, missing numbers
as bare ``NaN``, ``"NaN"``, ``null`` or an absent field, and bad times as junk
text. A typed ``from_json`` would null a whole row for one such field, so
decoding reads every field as text (Spark keeps the raw text of non-string
tokens) and converts each with a ``try_`` cast. A body is kept when it is
UTF-8 text holding one JSON object (``{}`` included); anything else is
flagged, never raised, so one bad message cannot stop a job.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streakwise.functions.numbers import nan_to_null, text_to_double, text_to_int
from streakwise.functions.times import text_to_millis_timestamp

# Follows each body in the array that is parsed, to show that the body was one whole value.
_END = "end of message"

# How each trip field is typed when decoded.
TRIP_FIELD_KINDS = {
    "lpep_pickup_datetime": "time",
    "lpep_dropoff_datetime": "time",
    "PULocationID": "int",
    "DOLocationID": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "tip_amount": "double",
}

_CONVERT = {"time": text_to_millis_timestamp, "int": text_to_int, "double": text_to_double}


def message_text(value: Column, value_type: T.DataType) -> tuple[Column, Column]:
    """The body as text, and whether it is valid UTF-8 text (null is not)."""
    text = value.cast("string")
    return text, F.coalesce(F.is_valid_utf8(text), F.lit(False))


def parse_messages(
    df: DataFrame, value_col: str = "value", kinds: dict[str, str] = TRIP_FIELD_KINDS
) -> DataFrame:
    """Append ``kept`` (boolean, never null) and the typed fields to ``df``.

    Fields are matched by exact name; absent fields are null, extra fields
    ignored. Times: ``YYYY-MM-DD HH:MM:SS[.fraction]`` cut to milliseconds;
    ints: a whole number or numeric text; doubles: a number or numeric text;
    NaN and anything else is null. Rows that are not kept carry null fields.
    """
    text, utf8 = message_text(F.col(value_col), df.schema[value_col].dataType)
    # The parser stops at the end of the first value. In an array with a marker after
    # it, a body that is not exactly one object breaks the array, or moves the marker.
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*kinds, _END]]))
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"{_END}"}}]')),
        schema,
        {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"},
    )
    # JSON parsing dominates decoding. The parsed struct is produced by a
    # one-row generator so that filters on ``kept`` are not pushed below it,
    # which would copy the parse into the filter and run it twice per row.
    with_parsed = df.select(*df.columns, F.inline(F.array(F.struct(F.when(utf8, parsed).alias("_parsed")))))
    body, end = F.get("_parsed", F.lit(0)), F.get("_parsed", F.lit(1))[_END]
    kept = F.coalesce((F.size("_parsed") == 2) & body.isNotNull() & (end == _END), F.lit(False))
    fields = [F.when(F.col("kept"), _CONVERT[kind](body[name])).alias(name) for name, kind in kinds.items()]
    return with_parsed.withColumn("kept", kept).select(*df.columns, "kept", *fields)


def decode_messages(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Kept messages as typed trip rows, with the ``keep`` columns in front."""
    parsed = parse_messages(df, value_col)
    return parsed.where("kept").select(*keep, *TRIP_FIELD_KINDS)


def rejected_messages(df: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Messages that decoding discards, with ``value_length`` in bytes."""
    parsed = parse_messages(df, value_col)
    length = F.octet_length(F.col(value_col)).cast("int")
    return parsed.where(~F.col("kept")).select(*keep, length.alias("value_length"))


def time_text(c: Column, always_millis: bool = False) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, with ``.SSS`` when there are milliseconds."""
    seconds = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    millis = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    if always_millis:
        return millis
    return F.when(F.date_format(c, "SSS") == "000", seconds).otherwise(millis)


def encode_trips(df: DataFrame) -> DataFrame:
    """One JSON message per trip, in column ``value`` (string).

    The object holds exactly the seven trip fields, each present: null where
    missing and for NaN, integers as JSON integers, doubles as JSON numbers
    and times as text cut to milliseconds.
    """
    fields = []
    for name, kind in TRIP_FIELD_KINDS.items():
        c = F.col(name)
        if kind == "time":
            c = time_text(F.date_trunc("MILLISECOND", c.cast("timestamp")))
        elif kind == "int":
            c = c.cast("int")
        else:
            c = nan_to_null(c.cast("double"))
        fields.append(c.alias(name))
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))


def encode_rows(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS") -> DataFrame:
    """Any rows as JSON messages in ``value``: all columns, nulls explicit.

    NaN doubles are written as null, since JSON has no NaN.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
    }
    return df.select(F.to_json(F.struct(*cols), options).alias("value"))
