"""Decoding of raw feed messages with Spark's VARIANT type.

A message body is parsed once with ``try_parse_json``; fields are then read
from the variant with their JSON type checked, so ``{"text": 5}`` has no text
rather than the text "5". Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(value: Column | str) -> Column:
    """The message as a VARIANT, or null when it is not exactly one JSON document.

    The parser stops after the first document and ignores what follows. So the message is
    parsed as the first item of a list, whose second item must then be the hash of the whole
    message. No message can contain its own hash, so none can close the list itself.
    """
    raw = F.col(value) if isinstance(value, str) else value
    mark = F.xxhash64(raw)
    both = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == mark,
                  F.variant_get(both, "$[0]", "variant"))


def is_valid_json(doc: Column) -> Column:
    """True when the body parsed as some JSON value (object, array or scalar)."""
    return doc.isNotNull()


def is_object(value: Column | str, doc: Column) -> Column:
    """True when the body parsed and its root is a JSON object.

    A valid document whose first non-blank character is ``{`` is an object;
    this avoids computing the schema of the whole document.
    """
    raw = F.col(value) if isinstance(value, str) else value
    return doc.isNotNull() & raw.rlike(r"^[ \t\r\n]*\{")


def _type_of(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def string_at(doc: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(_type_of(doc, path) == F.lit("STRING"), F.variant_get(doc, path, "string"))


def integer_at(doc: Column, path: str) -> Column:
    """The integer at ``path`` when it is a JSON integer that fits 64 bits."""
    t = _type_of(doc, path)
    return F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                  F.variant_get(doc, path, "bigint"))


def has_key(doc: Column, key: str) -> Column:
    """True when the root object holds ``key``, whatever its value (null too)."""
    return F.variant_get(doc, f"$.{key}", "variant").isNotNull()


def string_list_at(doc: Column, path: str, field: str) -> Column:
    """``path[*].field`` as an array of strings.

    Null when ``path`` is missing, null or not a list; an element whose
    ``field`` is not a string gives a null element.
    """
    items = F.try_variant_get(doc, path, "array<variant>")
    return F.transform(
        items,
        lambda e: F.when(_type_of(e, f"$.{field}") == F.lit("STRING"),
                         F.variant_get(e, f"$.{field}", "string")),
    )


def first_string_in_list(doc: Column, path: str, field: str) -> Column:
    """``path[0].field`` when ``path`` is a non-empty list and it is a string."""
    return string_at(doc, f"{path}[0].{field}")


def ascii_json(value: Column | str) -> Column:
    """A JSON text with every non-ASCII character written as a ``\\u`` escape.

    In a valid JSON document non-ASCII characters occur only inside strings,
    so escaping them gives a document with the same value. Characters beyond
    the Basic Multilingual Plane become a UTF-16 surrogate pair. Texts that
    are already ASCII pass through unchanged.
    """
    raw = F.col(value) if isinstance(value, str) else value
    chunks = F.regexp_extract_all(raw, F.lit(r"[^\x00-\x7F]|[\x00-\x7F]+"), F.lit(0))

    def escape(chunk: Column) -> Column:
        cp = F.ascii(chunk)
        bmp = F.format_string("\\u%04x", cp)
        off = cp - F.lit(0x10000)
        pair = F.format_string("\\u%04x\\u%04x",
                               F.lit(0xD800) + F.shiftright(off, 10),
                               F.lit(0xDC00) + F.pmod(off, F.lit(1024)))
        return (F.when(cp < 128, chunk).when(cp < 0x10000, bmp).otherwise(pair))

    escaped = F.array_join(F.transform(chunks, escape), "")
    return F.when(raw.rlike(r"[^\x00-\x7F]"), escaped).otherwise(raw)
