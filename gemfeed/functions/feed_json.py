"""Decoding and encoding of feed lines.

A feed line is one JSON object such as
``{"userID": 3, "gemPackID": 2, "price": 3.0, "time": 1772409600.125}``.
A line with a ``price`` key is a purchase, one without it an ad impression.

Decoding parses every line once, with an explicit schema.  Each wire field is
read as a ``variant``, which keeps the JSON type of the value (integer,
decimal, double, string, null) and tells a missing key (SQL null) from an
explicit ``null``.  The line is wrapped in ``[...]`` before parsing, so text
after the first JSON value makes the parse fail instead of being silently
ignored.  JSON white space around the object needs no trimming: the parser
skips it between array tokens, and a line of white space only parses as an
empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gemfeed.functions.time import epoch_seconds_to_timestamp, timestamp_to_epoch_seconds

# Wire keys, exact case.
USER_KEY, PACK_KEY, TIME_KEY, PRICE_KEY = "userID", "gemPackID", "time", "price"

WIRE_RECORD = T.StructType([
    T.StructField(USER_KEY, T.VariantType()),
    T.StructField(PACK_KEY, T.VariantType()),
    T.StructField(TIME_KEY, T.VariantType()),
    T.StructField(PRICE_KEY, T.VariantType()),
    T.StructField("~end", T.StringType()),
])

# Strict JSON: no single quotes, NaN/Infinity literals, leading zeros or comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Defect reasons, in the order they are tested.
EMPTY, NOT_JSON, NOT_OBJECT, MISSING_FIELD, BAD_TYPE, OK = (
    "empty", "not_json", "not_object", "missing_field", "bad_type", "ok")
REASONS = (EMPTY, NOT_JSON, NOT_OBJECT, MISSING_FIELD, BAD_TYPE, OK)


def _end_mark(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def wrapped(line: Column) -> Column:
    """The line as first element of a JSON array that ends with a mark.

    The mark holds the line's hash, which no line can contain.  If the line
    closes the array itself, or holds several values, the mark is not second.
    """
    return F.concat(F.lit("["), line, F.lit(',{"~end":"'), _end_mark(line), F.lit('"}]'))


def parse_wrapped(line: Column) -> Column:
    """``array<struct>`` of the line wrapped in brackets; null when it does not parse as objects."""
    return F.from_json(wrapped(line), T.ArrayType(WIRE_RECORD), STRICT_JSON)


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer(v: Column) -> Column:
    return _json_type(v) == F.lit("BIGINT")


def _is_number(v: Column) -> Column:
    kind = _json_type(v)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def defect_reason(line: Column, parsed: Column) -> Column:
    """The first defect of a line, or ``'ok'``.

    ``parsed`` is :func:`parse_wrapped` of ``line``.  The slower validity
    check that tells non-JSON text from JSON that is not an object runs only
    for lines whose strict parse failed.
    """
    rec = F.get(parsed, 0)
    mark = F.try_variant_get(F.try_parse_json(wrapped(line)), "$[1]['~end']", "string")
    one_value = F.coalesce(mark == _end_mark(line), F.lit(False))
    one_object = (F.size(parsed) == 2) & F.get(parsed, 1)["~end"].eqNullSafe(_end_mark(line))
    price = rec[PRICE_KEY]
    return (
        F.when(line.rlike(r"^[ \t\r\n]*$"), F.lit(EMPTY))
        .when(parsed.isNull(), F.when(one_value, F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)))
        .when(~one_object, F.lit(NOT_JSON))
        .when(rec.isNull(), F.lit(NOT_OBJECT))
        .when(rec[USER_KEY].isNull() | rec[PACK_KEY].isNull() | rec[TIME_KEY].isNull(),
              F.lit(MISSING_FIELD))
        .when(~_is_integer(rec[USER_KEY]) | ~_is_integer(rec[PACK_KEY]) | ~_is_number(rec[TIME_KEY])
              | (price.isNotNull() & ~F.is_variant_null(price) & ~_is_number(price)),
              F.lit(BAD_TYPE))
        .otherwise(F.lit(OK))
    )


def decoded_fields(parsed: Column, valid: Column) -> dict[str, Column]:
    """Typed columns of a parsed line; all null unless ``valid``."""
    rec = F.get(parsed, 0)

    def keep(c: Column) -> Column:
        return F.when(valid, c)

    time_s = F.variant_get(rec[TIME_KEY], "$", "double")
    return {
        "is_purchase": keep(rec[PRICE_KEY].isNotNull()),
        "user_id": keep(F.variant_get(rec[USER_KEY], "$", "bigint")),
        "gem_pack_id": keep(F.variant_get(rec[PACK_KEY], "$", "bigint")),
        "price": keep(F.variant_get(rec[PRICE_KEY], "$", "double")),
        "event_time": keep(epoch_seconds_to_timestamp(time_s)),
    }


def encode_event(user_id: Column, gem_pack_id: Column, is_purchase: Column, price: Column,
                 event_time: Column) -> Column:
    """One canonical feed line per event.

    Purchases carry a ``price`` key (``null`` when the price is unknown); ads
    have no ``price`` key at all.  ``time`` is the event time in epoch seconds.
    """
    time_s = timestamp_to_epoch_seconds(event_time).alias(TIME_KEY)
    user = user_id.alias(USER_KEY)
    pack = gem_pack_id.alias(PACK_KEY)
    purchase = F.to_json(F.struct(user, pack, price.cast("double").alias(PRICE_KEY), time_s),
                         {"ignoreNullFields": "false"})
    ad = F.to_json(F.struct(user, pack, time_s))
    return F.when(is_purchase, purchase).otherwise(ad)
