"""Camera-event JSON fields and row keys.

An event is one JSON object with at least ``camera`` and ``time``; other fields
are carried along unread.  Field names may be unquoted, and of a repeated field
the last one counts.  A non-string ``camera`` (a number, say) is kept as its
JSON text, digit for digit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.timefmt import epoch_millis

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# The fields of an event that jobs read; everything else stays in the raw text.
EVENT_FIELDS = ("camera", "time", "plate")

_LAST_ITEM = "last item"
_RENDERED_NUMBER = r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"


def json_fields(text: Column | str, fields=EVENT_FIELDS, variants=()) -> Column:
    """Parse JSON object text into a struct of string ``fields``, and ``variants`` that keep their JSON type.

    Null unless the text is exactly one object.  The parser by itself ignores
    whatever follows a value, so the text is read as the first of two items of
    a list: anything that closes the list early also cuts off the second.
    """
    text = F.col(text) if isinstance(text, str) else text
    item = T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(f, T.VariantType()) for f in variants])
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{fields[0]}":"{_LAST_ITEM}"}}]')), T.ArrayType(item), JSON_OPTIONS)
    # The list is the one item of another, so that it is parsed once however often it is looked at.
    alone = lambda x: F.when((F.size(x) == 2) & (x[1][fields[0]] == _LAST_ITEM), x[0])
    return F.transform(F.array(items), alone)[0]


def json_shape(text: Column | str) -> Column:
    """The fields and types of a text that is exactly one JSON object, as Spark describes a variant; else null.

    Needs :func:`cellar.session.last_repeated_field` when it runs.
    """
    text = F.col(text) if isinstance(text, str) else text
    items = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST_ITEM}"]')), T.ArrayType(T.VariantType()), JSON_OPTIONS)
    alone = lambda x: F.when((F.size(x) == 2) & (F.try_variant_get(x[1], "$", "string") == _LAST_ITEM), F.schema_of_variant(x[0]))
    shape = F.transform(F.array(items), alone)[0]
    return F.when(shape.startswith("OBJECT<"), shape)


# A field's name (in backticks where it isn't a plain word), its type and the start of what it holds; or an end.
_SHAPE_PARTS = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(?:\([\d,]+\))?(<)?|(>)")
#: What stands for a missing camera.
NO_CAMERA = "null"
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def shape_fields(shape: str) -> list[tuple[str, str]]:
    """The JSON Pointer and JSON type of every field in a shape, except those of objects inside arrays."""
    fields: list[tuple[str, str]] = []
    inside: list[str | None] = []  # the pointer of each object around this place; None from an array on
    for name, kind, opens, ends in _SHAPE_PARTS.findall(shape):
        if ends:
            inside.pop()
            continue
        pointer = inside[-1] if inside else ""
        if name and pointer is not None:
            plain = name[1:-1].replace("``", "`") if name.startswith("`") else name
            pointer += "/" + plain.replace("~", "~0").replace("/", "~1")
            fields.append((pointer, _JSON_TYPES.get(kind, "number")))
        if opens:
            inside.append(pointer if kind == "OBJECT" else None)
    return fields


def json_number(value: Column) -> Column:
    """A variant as a double if it is a JSON number, else null."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))


def is_json_object(parsed: Column) -> Column:
    """True when :func:`json_fields` saw a JSON object."""
    return parsed.isNotNull()


def number_as_written(value: Column, text: Column, field: str) -> Column:
    """``value`` of ``field`` with the digits of ``text`` where it is an unquoted fraction or power.

    The JSON reader gives such numbers in a form of its own (1.50 as 1.5).
    """
    written = F.regexp_extract_all(text, F.lit(rf'[{{,]\s*"?{field}"?\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda w: w.try_cast("double") == value.try_cast("double"))
    fraction = value.rlike(_RENDERED_NUMBER) & value.rlike("[.eE]")
    return F.when(fraction, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def camera_text(camera: Column) -> Column:
    """The camera as stored in row keys: its text, or ``'null'`` when missing."""
    return F.coalesce(camera, F.lit(NO_CAMERA))


def event_row_key(camera: Column, event_time: Column) -> Column:
    """Row key ``camera + '_' + epoch milliseconds`` of the event time."""
    return F.concat(camera_text(camera), F.lit("_"), epoch_millis(event_time).cast("string"))


def camera_time_range(prefix: str, start_ms: int, end_ms: int, key: Column | str = "row_key") -> Column:
    """Row keys of one camera (``prefix`` is ``camera + '_'``) whose time part,
    the integer after the last ``_``, lies in [``start_ms``, ``end_ms``).

    The prefix test reaches the Parquet scan as a pushed filter.
    """
    key = F.col(key) if isinstance(key, str) else key
    millis = F.regexp_extract(key, "_([^_]*)\\z", 1).try_cast("bigint")
    return key.startswith(prefix) & (millis >= start_ms) & (millis < end_ms)
