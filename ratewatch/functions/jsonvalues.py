"""Typed access to JSON values parsed into VARIANT columns.

A VARIANT keeps the JSON type of each value, so a number can be told apart from
numeric text and from null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_STRICT = {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"}


def variant_type(v: Column) -> Column:
    """JSON type of a variant value: 'STRING', 'BIGINT', 'VOID' (null), ...; NULL when absent."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    return F.coalesce(variant_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_json_integer(v: Column) -> Column:
    return F.coalesce(variant_type(v).rlike(_INTEGER_TYPES), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == "STRING", F.lit(False))


def is_json_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(variant_type(v) == "VOID", F.lit(False))


def as_double(v: Column) -> Column:
    """Number or decimal text as a double; other values, `true` and "1d" among them, give NULL."""
    numeric = is_json_number(v) | as_string(v).rlike(_NUMBER_TEXT)
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_long(v: Column) -> Column:
    """JSON integer as a bigint; other values and those out of range give NULL."""
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_string(v: Column) -> Column:
    """Text of a JSON string; NULL for any other type."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def is_json_object_text(text: Column) -> Column:
    """True when the text is one JSON object and nothing else, repeated keys allowed at any depth, else False."""
    # the first test finds an object at the start, the others that nothing follows it
    wrapped = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & wrapped.isNotNull() & alone, F.lit(False))


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """The text as a struct of is_object and `j`, which holds the named fields as variants."""
    schema = ", ".join([f"`{name}` variant" for name in fields] + ["_malformed string"])
    parsed = F.from_json(text, schema, _STRICT)
    # one test finds text after the object, the other what JSON doesn't allow within it
    whole = is_json_object_text(text) & parsed.isNotNull() & parsed["_malformed"].isNull()
    return F.struct(whole.alias("is_object"), parsed.alias("j"))
