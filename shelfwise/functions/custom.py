"""The semi-structured `custom` attribute object.

`custom` arrives as JSON text. It is used only when it is a single JSON object whose own keys are pairwise distinct;
anything else (malformed text, text after the object, an array, a scalar, JSON null, a repeated key) yields no custom
attributes. Objects inside a value may repeat keys.

Values are read as text the way the report shows them: JSON strings without quotes, every other value as compact JSON
with its numbers exactly as written (so `12.50` stays `12.50`), JSON null as SQL NULL. Where the audit must tell `5`
from `"5"` it uses the value's compact JSON text.

Spark's JSON reader rewrites numbers and doesn't tell a string from other values. So the text is marked before it is
parsed: every string that isn't a key starts with one mark, and each number becomes a string that starts with another.
As all strings of the text are marked, none of them can pass for a number. The marks are taken away afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import json_quote

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_MARK, STRING_MARK = "\ue000#", "\ue000$"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: From one value to the next, everything else is skipped whole. Possessive quantifiers keep long texts off the regex stack.
_STRING_VALUE = rf'(?s)\G((?:[^"]++|{_STRING}\s*+:)*+")((?:[^"\\]++|\\.)*+")'
_NUMBER = (rf'(?s)\G((?:[^"\-0-9]++|{_STRING})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![\w.+\-]|\s*+:)')
#: A reader ignores what follows a value. An unmarked string after the value shows that the value was all of the text.
_END = "end"


def _marked(custom: Column) -> Column:
    strings = F.regexp_replace(custom, _STRING_VALUE, STRING_MARK.replace("$", r"\$").join(("$1", "$2")))
    return F.regexp_replace(strings, _NUMBER, rf'$1"{NUMBER_MARK}$2"')


def json_values(custom: Column, item: str) -> Column:
    """The JSON values of a text as an array of `item`; NULL if the text isn't values between commas."""
    wrapped = F.concat(F.lit('{"values":['), _marked(custom), F.lit(f'],"end":"{_END}"}}'))
    read = F.from_json(wrapped, f"struct<values:array<{item}>,end:string>", STRICT)
    # An array of one lets the result be read several times while the text is marked and parsed once.
    whole = F.filter(F.array(read), lambda r: r["end"] == _END)
    return F.try_element_at(F.transform(whole, lambda r: r["values"]), F.lit(1))


def _value_text(value: Column) -> Column:
    """A value without its mark: strings and numbers as written, everything else as compact JSON.

    Inside nested values, quotes that belong to a string follow a backslash, so marks are only taken from whole values.
    """
    numbers = F.regexp_replace(value, rf'(?<!\\)"{NUMBER_MARK}([^"]*+)"', "$1")
    nested = F.regexp_replace(numbers, r'(?<!\\)"' + STRING_MARK.replace("$", r"\$"), '"')
    return (F.when(value.startswith(NUMBER_MARK[0]), F.substring(value, len(NUMBER_MARK) + 1, 2**31 - 1))
            .when(value.startswith("{") | value.startswith("["), nested).otherwise(value))


def starts_object(custom: Column) -> Column:
    return F.ltrim(custom, F.lit(" \t\r\n")).startswith("{")


def is_json(custom: Column) -> Column:
    """Whether the text is one JSON value."""
    return F.coalesce(F.size(json_values(custom, "string")) == 1, F.lit(False))


def object_fields(custom: Column) -> Column:
    """An array with the key -> marked value text of a JSON object, repeated keys included; NULL or empty for other texts."""
    found = F.when(starts_object(custom), json_values(custom, "map<string,string>"))
    return F.try_element_at(F.filter(F.array(found), lambda v: F.size(v) == 1), F.lit(1))


def has_distinct_keys(fields: Column) -> Column:
    return F.size(F.map_keys(fields)) == F.size(F.array_distinct(F.map_keys(fields)))


def _read_values(custom: Column, read) -> Column:
    valid = F.filter(object_fields(custom), has_distinct_keys)
    return F.try_element_at(F.transform(valid, lambda found: F.transform_values(found, lambda k, v: read(v))), F.lit(1))


def custom_json_map(custom: Column) -> Column:
    """key -> struct(text, json) for a valid object; NULL otherwise.

    `text` is the value as text (NULL for JSON null); `json` is its compact
    JSON text, quoted for strings and `null` for JSON null.
    """
    def read(value: Column) -> Column:
        text = _value_text(value)
        json = F.when(value.isNull(), F.lit("null")).when(value.startswith(STRING_MARK), json_quote(text)).otherwise(text)
        return F.struct(text.alias("text"), json.alias("json"))

    return _read_values(custom, read)


def custom_text_map(custom: Column) -> Column:
    """key -> value text for a valid object; NULL otherwise."""
    return _read_values(custom, _value_text)


def holds_object(json: Column) -> Column:
    """Whether a compact JSON text is an object or an array with one anywhere in it; braces in strings don't count."""
    structure = F.regexp_replace(json, f"(?s){_STRING}", "")
    return F.coalesce(json.startswith("{") | (json.startswith("[") & structure.contains("{")), F.lit(False))


def array_texts(json: Column) -> Column:
    """The strings, numbers and booleans that stand directly in a JSON array, as text; NULL for anything else."""
    items = F.transform(F.from_json(_marked(json), "array<string>", STRICT), lambda v: F.when(~v.startswith("{") & ~v.startswith("["), _value_text(v)))
    return F.when(json.startswith("["), F.filter(items, lambda v: v.isNotNull()))


def custom_value(custom: Column, key: str) -> Column:
    """One key read case-sensitively as text; missing key and JSON null give NULL."""
    return F.try_element_at(custom_text_map(custom), F.lit(key))


def custom_value_json(custom: Column, key: str) -> Column:
    """One key's compact JSON text ('null' for JSON null); NULL when absent."""
    return F.try_element_at(custom_json_map(custom), F.lit(key)).getField("json")


def is_json_true(custom: Column, key: str) -> Column:
    """JSON true, or a string reading true/t/yes/y/1 after trimming, ignoring case."""
    entry = F.try_element_at(custom_json_map(custom), F.lit(key))
    text = entry.getField("text")
    is_string = entry.getField("json").startswith('"')
    truthy = F.lower(F.trim(text)).isin("true", "t", "yes", "y", "1")
    return F.coalesce(
        F.when(is_string, truthy).otherwise(entry.getField("json") == F.lit("true")),
        F.lit(False),
    )
