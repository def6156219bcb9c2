"""Column expressions that turn one raw log line into event fields.

A line is meant to hold exactly one JSON object:

    {"id": ..., "type": "message" | "status", "from": ..., "site_id": "123",
     "timestamp": 1429026448.5, "data": {"status": "online"}}

Every function here is a built-in Spark expression, so decoding stays inside
whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: event times must
# fall in the years 1 to 9999.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTION_TYPES = ("FLOAT", "DOUBLE")
# Text that names a site: optional white space around an optional sign and digits.
_SITE_TEXT = r"^[ \t\n\r\f\u000B]*([+-]?[0-9]+)[ \t\n\r\f\u000B]*$"


# Members of an event, read in one pass; keys are matched case-sensitively.
EVENT_MEMBERS = ("type", "id", "from", "site_id", "timestamp", "data")
_MEMBERS_TYPE = "struct<" + ",".join(f"`{m}`:variant" for m in EVENT_MEMBERS) + ">"


# Bare words that stand for numbers; they are outside strings, so whole strings follow up to the end of the line.
_OUTSIDE_STRINGS = r'(?![\w.])(?=(?:[^"\\]|"(?:[^"\\]|\\.)*+")*+$)'
_NOT_A_NUMBER = r"(?<![\w.+-])NaN" + _OUTSIDE_STRINGS
_NUMBER = r"(?<![\w.+-])(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)" + _OUTSIDE_STRINGS
_INFINITE = r"(?<![\w.+-])(-?Infinity)" + _OUTSIDE_STRINGS


def plain_json(value: Column) -> Column:
    """The line with bare NaN read as null and bare infinities as text: neither can be a site or a time."""
    plain = F.regexp_replace(F.regexp_replace(value, _NOT_A_NUMBER, "null"), _INFINITE, '"$1"')
    return F.when(F.contains(value, F.lit("NaN")) | F.contains(value, F.lit("Infinity")), plain).otherwise(value)


def parse_marked(value: Column) -> Column:
    """The line parsed as JSON, for ``only_object``.

    ``try_parse_json`` stops after the first JSON value and ignores whatever
    follows, so ``{"a":1}x`` or two objects run together would pass.  The line is
    therefore parsed as the first of two elements of an array, the second being
    the line's MD5.  If anything follows the line's first value, the second
    element is not the digest, and no line can contain its own.  White space
    around the object is allowed, as in JSON.
    """
    return F.try_parse_json(F.concat(F.lit("["), plain_json(value), F.lit(',"'), F.md5(value), F.lit('"]')))


def only_object(marked: Column, value: Column) -> Column:
    """The line's members when it is exactly one JSON object, else null.

    The result is a struct with one variant field per member of EVENT_MEMBERS:
    SQL null when the key is absent, a variant null when it holds JSON null.

    ``marked`` is a column that holds ``parse_marked`` of the line.  It is read twice, so it
    must be computed in a step before, or each line would be parsed twice.  Reading the
    first element as a struct both checks that it is an object and extracts every member in
    a single traversal.
    """
    complete = F.try_variant_get(marked, "$[1]", "string") == F.md5(value)
    return F.when(complete, F.try_variant_get(marked, "$[0]", _MEMBERS_TYPE))


def object_member(value: Column, name: str) -> Column:
    """Member ``name`` of a JSON object value; null when the value is not an object
    (JSON null included) or lacks the key, a variant null when the member is JSON null.

    ``is_object`` tells the two null cases apart.
    """
    return F.try_variant_get(value, "$", f"struct<`{name}`:variant>")[name]


def is_object(value: Column) -> Column:
    """True when the variant holds a JSON object (not null, not an array or scalar)."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'DECIMAL(p,s)', 'VOID', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(value)


def is_number(type_name: Column) -> Column:
    return (type_name.isin(*_INTEGER_TYPES, *_FRACTION_TYPES)
            | F.startswith(type_name, F.lit("DECIMAL")))


def as_text(value: Column) -> Column:
    """A string member unchanged; any other JSON value as its JSON text (1 gives '1')."""
    return F.try_variant_get(value, "$", "string")


def is_fraction(type_name: Column) -> Column:
    """True for a JSON number written with a fraction or an exponent."""
    return type_name.isin(*_FRACTION_TYPES) | F.startswith(type_name, F.lit("DECIMAL"))


def id_text(value: Column, line: Column, name: str) -> Column:
    """``as_text`` of the line's member ``name``, but a number with a fraction or exponent is
    taken as written: 1.50 stays 1.50 and 1e3 stays 1e3.

    Reading such a number would lose its text, so the line is read again with all its numbers
    in quotes.  Few lines have such ids, and only these pay for it.
    """
    written = F.try_variant_get(F.try_parse_json(plain_json(F.regexp_replace(line, _NUMBER, '"$1"'))), f"$.{name}", "string")
    return F.when(is_fraction(json_type(value)), written).otherwise(as_text(value))


def site_number(site: Column) -> Column:
    """The site as a 64-bit integer, or null when it is not one.

    Text must be optional white space around an optional sign and digits
    (" 7 ", "007" and "+7" are 7; "7.5" and "site-7" are not sites).  A JSON
    number is truncated toward zero (7.9 is 7).  Anything outside 64 bits,
    booleans, null, objects and arrays are not sites.
    """
    kind = json_type(site)
    digits = F.regexp_extract(as_text(site), _SITE_TEXT, 1)
    return (
        F.when(kind == "STRING", F.when(digits != "", digits.try_cast("bigint")))
        .when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(site, "$", "bigint"))
        # A decimal's text has no exponent; cutting it there truncates without rounding first.
        .when(F.startswith(kind, F.lit("DECIMAL")),
              F.regexp_extract(as_text(site), r"^(-?[0-9]+)", 1).try_cast("bigint"))
        .when(kind.isin(*_FRACTION_TYPES), F.try_variant_get(site, "$", "decimal(38,18)").try_cast("bigint"))
    )


def event_seconds(ts: Column) -> Column:
    """Epoch seconds to the microsecond, or null unless a finite JSON number within years 1-9999.

    Quoted numbers, null and booleans are not times; millisecond epochs fall past
    the year 9999 and are rejected by the range check.
    """
    seconds = F.try_variant_get(ts, "$", "decimal(38,6)")
    return F.when(
        is_number(json_type(ts))
        & (seconds >= F.lit(MIN_EPOCH_SECONDS))
        & (seconds < F.lit(END_EPOCH_SECONDS)),
        seconds,
    )


def seconds_to_timestamp(seconds: Column) -> Column:
    """Exact conversion of decimal epoch seconds to a timestamp (microsecond precision)."""
    return F.timestamp_micros((seconds * F.lit(1_000_000)).cast("bigint"))


def event_kind(type_value: Column) -> Column:
    """'message' when type is exactly the string "message", else 'status'; null if type is absent.

    Only a JSON string reads back as the text ``message``; numbers, booleans,
    objects and arrays read back as their JSON text.
    """
    return (F.when(type_value.isNull(), F.lit(None).cast("string"))
            .when(F.coalesce(as_text(type_value) == "message", F.lit(False)), F.lit("message"))
            .otherwise(F.lit("status")))


def is_online(status_value: Column) -> Column:
    """True exactly when the status member is the string "online"."""
    return F.coalesce(as_text(status_value) == "online", F.lit(False))
