"""JSON text checks and host-list parsing.

Validity is decided in the JVM.  ``try_parse_json`` rejects malformed text,
repeated keys, NaN and Infinity, single quotes and raw control characters in
strings, but it stops after the first value and ignores what follows.  Two
token scans close that gap: a single JSON value ``v`` is the only text for
which ``[v]`` is an array of one element and ``[v,0]`` an array of two.  If
anything follows the first value, one of the two scans fails or ends early.

The JVM's parser also refuses very long numbers and very deep nesting.  Where
that matters, :func:`is_json_beyond_limits` reads the refused texts again.
"""

from __future__ import annotations

import ast
import json
import re
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading JSON whitespace followed by the opening character of a value.
_OBJECT_START = r"^[ \t\r\n]*\{"
_ARRAY_START = r"^[ \t\r\n]*\["


def is_valid_json(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is exactly one RFC 8259 value with JSON whitespace around it.

    Repeated keys, NaN and Infinity are invalid; empty and null text are
    invalid.  ``parsed`` may pass ``try_parse_json(text)`` when it is
    computed anyway.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    parsed = F.try_parse_json(text) if parsed is None else parsed
    return F.coalesce(parsed.isNotNull() & (one == 1) & (two == 2), F.lit(False))


# One token after any white space: a mark, a string, or a number or literal.
JSON_TOKEN = re.compile(
    r"[ \t\r\n]*+(?:([\[\]{},:])"
    r'|("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null))"
)


def is_one_json_value(text: str) -> bool:
    """True when ``text`` is exactly one RFC 8259 value without repeated keys, however deep or long it is."""
    opened: list[set[str] | None] = []  # the keys so far of each open object, None for an open array
    expected, at = "value", 0
    while found := JSON_TOKEN.match(text, at):
        (mark, string, scalar), at = found.groups(), found.end()
        if expected in ("value", "first value"):
            if mark == "[":
                opened.append(None)
                expected = "first value"
            elif mark == "{":
                opened.append(set())
                expected = "first key"
            elif string or scalar:
                expected = "next"
            elif mark == "]" and expected == "first value":
                opened.pop()
                expected = "next"
            else:
                return False
        elif expected in ("key", "first key"):
            if string:
                key = json.loads(string)
                if key in opened[-1]:
                    return False
                opened[-1].add(key)
                expected = "colon"
            elif mark == "}" and expected == "first key":
                opened.pop()
                expected = "next"
            else:
                return False
        elif expected == "colon":
            if mark != ":":
                return False
            expected = "value"
        elif opened and mark == ",":
            expected = "value" if opened[-1] is None else "key"
        elif opened and mark == ("]" if opened[-1] is None else "}"):
            opened.pop()
        else:
            return False
    return expected == "next" and not opened and not text[at:].strip(" \t\r\n")


@F.pandas_udf(T.BooleanType())
def is_json_beyond_limits(text: pd.Series) -> pd.Series:
    """True for JSON of any depth and length; null text gives false.

    Meant for the few texts that :func:`is_valid_json` refuses.  Pass null for the others.
    """
    return text.map(lambda found: found is not None and is_one_json_value(found)).astype(bool)


def starts_as_object(text: Column) -> Column:
    """True when ``text`` opens with ``{`` after JSON whitespace; never null.

    Valid JSON that does is an object.
    """
    return F.coalesce(text.rlike(_OBJECT_START), F.lit(False))


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is valid JSON whose value is an object."""
    return starts_as_object(text) & is_valid_json(text, parsed)


def is_json_array(text: Column, parsed: Column | None = None) -> Column:
    """True when ``text`` is valid JSON whose value is an array."""
    return F.coalesce(text.rlike(_ARRAY_START), F.lit(False)) & is_valid_json(text, parsed)


def stored_document(body: Column, valid: Column | None = None) -> Column:
    """The text stored for one webhook body; ``valid`` may pass whether it is JSON.

    A valid body is kept with raw CR and LF turned into spaces; in valid JSON
    they can only be whitespace, so the value is unchanged and the document
    fits on one line.  Anything else is wrapped as ``{"raw_body": <text>}``,
    with JSON null for a null body.
    """
    wrapped = F.to_json(F.struct(body.alias("raw_body")), {"ignoreNullFields": "false"})
    valid = is_valid_json(body) if valid is None else valid
    return F.when(valid, F.regexp_replace(body, "[\r\n]", " ")).otherwise(wrapped)


def names_of_members(members: Column) -> Column:
    """Non-null ``user_name`` values of a typed ``array<struct<user_name:string>>``, in order.

    Never null: a null array gives an empty list.
    """
    names = F.transform(members, lambda m: m["user_name"])
    return F.coalesce(F.filter(names, lambda n: n.isNotNull()), F.array().cast("array<string>"))


def _text_of(member: Column, name: str) -> Column:
    """The field ``name`` of a variant object if it is a string, else null."""
    value = F.try_variant_get(member, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(member, f"$.{name}", "string"))


def _of_members(doc: Column, path: str, pick: Callable[[Column], Column]) -> Column:
    members = F.try_variant_get(doc, path, "array<variant>")
    return F.coalesce(F.filter(F.transform(members, pick), lambda n: n.isNotNull()), F.array().cast("array<string>"))


def texts_of_members(doc: Column, path: str, name: str) -> Column:
    """The string fields ``name`` of the objects in the array at ``path`` of a variant, in order; never null."""
    return _of_members(doc, path, lambda m: _text_of(m, name))


def host_names_of(doc: Column, path: str) -> Column:
    """Host names from the membership array at ``path`` of a parsed document (a variant).

    Lists, in order, the ``user_name`` of each element that is an object
    whose ``user_name`` is a string; other elements are skipped.  Empty
    when the value is absent, null or not an array.
    """
    return texts_of_members(doc, path, "user_name")


def host_users_of(doc: Column, path: str) -> Column:
    """Accounts (``user``) of the hosts that :func:`host_names_of` names, where that is a string too."""
    return _of_members(doc, path, lambda m: F.when(_text_of(m, "user_name").isNotNull(), _text_of(m, "user")))


def dashboard_host_names(text: Column) -> Column:
    """Host names as the dashboard reads list text: every ``'`` becomes ``"``, then strict JSON.

    One apostrophe inside a name, or a ``None`` or ``True`` anywhere, makes
    the text invalid and the row loses all its hosts.
    """
    swapped = F.translate(text, "'", '"')
    parsed = F.try_parse_json(swapped)
    return F.when(is_json_array(swapped, parsed), host_names_of(parsed, "$")).otherwise(
        F.array().cast("array<string>")
    )


def _names_from_text(text: str | None) -> list[str]:
    if text is None:
        return []
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
            return []
    if not isinstance(value, list):
        return []
    return [
        m["user_name"]
        for m in value
        if isinstance(m, dict) and isinstance(m.get("user_name"), str)
    ]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _names_read_in_python(text: pd.Series) -> pd.Series:
    return text.map(_names_from_text)


def export_host_names(text: Column) -> Column:
    """Host names from an export's membership text, read faithfully.

    The old export wrote Python list text (single or double quotes, None,
    True, False); newer ones write JSON.  Both are read exactly; null or
    unreadable text gives an empty list.

    Without double quotes and backslashes, every single quote in list text is a
    delimiter, so the JVM reads it as JSON with the quotes swapped.  Only text
    that needs a Python reader, with an apostrophe or a None, is sent to one.
    """
    swaps = ~text.rlike(r'["\\]|true|false|null')
    json_text = F.when(swaps, F.translate(text, "'", '"')).otherwise(text)
    parsed = F.try_parse_json(json_text)
    readable = is_json_array(json_text, parsed)
    rest = _names_read_in_python(F.when(~readable, text))
    return F.when(readable, host_names_of(parsed, "$")).otherwise(rest)


# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
