"""The log envelope: each message is published as a UTF-8 JSON string literal.

The publisher encodes a feed line twice: the line is already JSON, and it is
written to the log as a JSON *string* holding that text.  ``wrap_line`` builds
that literal and ``unwrap_text`` undoes it exactly, resolving every escape
(``\\"``, ``\\\\``, ``\\n``, ``\\uXXXX`` and surrogate pairs).  Text that is not one
complete string literal (raw JSON, a truncated literal, ``ping``) passes
through unchanged, so the law ``unwrap(wrap(x)) == x`` holds for every line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rsvpkit.schema import JSON_OPTIONS

# Options for decoding one literal: strict JSON, no corrupt-record column.
_LITERAL_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}


# Closes the array in which a text is parsed.  The parser stops at the first closing bracket, so
# a text that brings its own leaves this out.
_CLOSING = "end of value"


def as_json_array(text: Column) -> Column:
    """Parse ``[text, closing mark]`` as an array of strings; see :func:`holds_one_value`.

    A string value comes out decoded, any other value as its JSON text.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_CLOSING}"]')), "array<string>", _LITERAL_OPTIONS)


def holds_one_value(parsed: Column) -> Column:
    """True when the text of ``parsed = as_json_array(text)`` is exactly one JSON value."""
    return F.coalesce((F.size(parsed) == 2) & (F.get(parsed, 1) == _CLOSING), F.lit(False))


def is_string_literal(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON string literal."""
    return text.startswith('"') & text.endswith('"') & (F.length(text) >= 2) & holds_one_value(as_json_array(text))


def literal_content(text: Column, parsed: Column) -> Column:
    """``unwrap_text`` given ``parsed = as_json_array(text)`` computed once elsewhere."""
    is_literal = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2) & holds_one_value(parsed)
    return F.when(is_literal, parsed.getItem(0)).otherwise(text)


def unwrap_text(text: Column) -> Column:
    """Decoded content of a JSON string literal, or ``text`` unchanged otherwise."""
    return F.when(is_string_literal(text), as_json_array(text).getItem(0)).otherwise(text)


def payload_text(value: Column) -> Column:
    """Message text of a log payload: UTF-8 decode, then remove the literal wrapping."""
    return unwrap_text(value.cast("string"))


def wrap_line(line: Column) -> Column:
    """UTF-8 bytes of a JSON string literal whose decoded content is ``line``."""
    # to_json of a one-element array is ["..."]; the literal sits between the brackets.
    as_array = F.to_json(F.array(line))
    literal = F.substring(as_array, F.lit(2), F.length(as_array) - 2)
    return F.encode(literal, "UTF-8")
