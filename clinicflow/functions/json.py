"""Lenient JSON parsing and value coercion as column expressions.

Messages are parsed once with ``from_json`` into a struct of VARIANT fields.
That keeps three cases apart that plain typed fields merge: a key that is
missing (SQL NULL field), a key holding JSON null (a VARIANT null), and a key
holding a value of an unexpected type.  Trailing text after the first complete
JSON value is ignored and a repeated key resolves to its last occurrence.
Single quotes, NaN/Infinity literals and other non-standard JSON are
malformed; a malformed value sets the corrupt-record field.

The coercions reproduce how the consumers of the messages read a value:
``jackson_text``/``jackson_long`` as the analytics consumer does, ``js_text``
as the billing consumer writes it to the database, and ``template_text`` as a
JavaScript template literal renders it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

CORRUPT_FIELD = "__malformed__"

# Standard JSON only.
STRICT = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_JSON_OPTIONS = STRICT | {"columnNameOfCorruptRecord": CORRUPT_FIELD}


def object_schema(keys: Sequence[str]) -> StructType:
    """Struct of VARIANT fields for ``keys`` plus the corrupt-record field."""
    return StructType(
        [StructField(k, VariantType()) for k in keys] + [StructField(CORRUPT_FIELD, StringType())]
    )


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``text`` as a JSON object, keeping ``keys`` as VARIANT fields.

    The result is NULL for SQL NULL, empty or blank text; otherwise a struct
    whose corrupt field is set when the text is not a JSON object.
    """
    return F.from_json(text, object_schema(keys), _JSON_OPTIONS)


def with_parsed_column(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated once per row.

    A filter on a projected column is pushed below the projection with the
    column's expression inlined at every reference, which would parse the
    same text once per reference.  Producing the column from a one-element
    ``explode`` (a generator) keeps filters above it, so the parse runs once.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def is_object(parsed: Column) -> Column:
    """True when ``parsed`` (from ``parse_object``) holds a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def vtype(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), OBJECT<..>..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def _is_container(v: Column) -> Column:
    t = vtype(v)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def _is_string(v: Column) -> Column:
    return vtype(v) == F.lit("STRING")


def _is_boolean(v: Column) -> Column:
    return vtype(v) == F.lit("BOOLEAN")


def _is_float(v: Column) -> Column:
    return vtype(v).isin("DOUBLE", "FLOAT")


def _is_decimal(v: Column) -> Column:
    return vtype(v).startswith("DECIMAL")


def _is_plain(v: Column) -> Column:
    """True for a string, a whole number or a boolean: their text is the same to all consumers.

    Nearly all values are plain.  Asking this first spares the other questions,
    each of which works out the value's type anew.
    """
    return vtype(v).isin("STRING", "BIGINT", "BOOLEAN")


def as_string(v: Column) -> Column:
    """The string held by a VARIANT, or NULL when it holds anything else."""
    return F.when(_is_string(v), v.cast("string"))


def jackson_text(v: Column) -> Column:
    """Text as the analytics consumer reads it.

    Strings as they are, numbers and booleans as their text, JSON null as the
    text ``null``, objects and arrays as empty text; a missing key stays NULL.
    """
    return (
        F.when(_is_plain(v), v.cast("string"))
        .when(v.isNull(), F.lit(None).cast("string"))
        .when(is_json_null(v), F.lit("null"))
        .when(_is_container(v), F.lit(""))
        .otherwise(v.cast("string"))
    )


def text_to_long(s: Column) -> Column:
    """Numeric text to a long, truncating fractions; NULL when not numeric."""
    t = F.regexp_replace(s, r"^\s+|\s+$", "")
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    # The digits before the point, once the exponent has moved it.
    whole, fraction = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), F.regexp_extract(t, r"\.([0-9]*)", 1)
    digits = F.concat(whole, fraction)
    exponent = F.regexp_extract(t, r"[eE]([+-]?[0-9]+)$", 1)
    places = F.length(whole) + F.when(exponent == "", 0).otherwise(exponent.try_cast("bigint"))
    places = F.least(places, F.length(digits) + 20).cast("int")
    moved = F.when(places > 0, F.rpad(F.substring(digits, F.lit(1), places), places, F.lit("0"))).otherwise("0")
    return F.when(numeric, F.concat(F.regexp_extract(t, "^-?", 0), moved).try_cast("bigint"))


def jackson_long(v: Column) -> Column:
    """Long as the analytics consumer reads it.

    Integral numbers as they are; fractional numbers and numeric text
    (surrounding white space ignored) truncated toward zero; true gives 1;
    anything else (false, JSON null, objects, arrays, other text) gives 0.
    """
    numeric = ~_is_string(v) & ~_is_boolean(v) & ~_is_container(v) & ~is_json_null(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("bigint"))
        .when(_is_boolean(v), F.when(v.cast("boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(numeric, F.coalesce(F.try_variant_get(v, "$", "bigint"), F.lit(0).cast("bigint")))
        .when(_is_string(v), F.coalesce(text_to_long(v.cast("string")), F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint"))
    )


def js_number_text(v: Column) -> Column:
    """A JSON number in its shortest decimal form, always without an exponent."""
    raw = v.cast("string")
    dec = F.regexp_replace(F.regexp_replace(raw, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    d = F.try_variant_get(v, "$", "double")
    # Formatting appends zeros to the shortest digits; doubles reach down to 324 decimals.
    fraction = F.when(F.abs(d) < F.lit(1e-10), F.format_string("%.345f", d)).otherwise(F.format_string("%.30f", d))
    flt = F.when(d == F.rint(d), F.format_string("%.0f", d)).otherwise(F.rtrim(fraction, F.lit("0")))
    return F.when(_is_decimal(v), dec).when(_is_float(v), flt).otherwise(raw)


def js_text(v: Column) -> Column:
    """Text of a value as the billing consumer stores it.

    Strings as they are, numbers in shortest decimal form, booleans as
    true/false, objects and arrays as compact JSON; missing or JSON null
    gives NULL.
    """
    return (
        F.when(_is_plain(v), v.cast("string"))
        .when(v.isNull() | is_json_null(v), F.lit(None).cast("string"))
        .when(_is_container(v), F.to_json(v))
        .otherwise(js_number_text(v))
    )


def template_text(v: Column) -> Column:
    """Text of a value inside a JavaScript template literal.

    Missing gives ``undefined``, JSON null ``null``, objects
    ``[object Object]``, arrays their elements joined by commas (nested
    containers rendered as compact JSON), numbers in shortest form.
    """
    t = vtype(v)
    array_text = F.regexp_replace(
        F.regexp_replace(F.to_json(v), r'^\[|\]$', ""), r'"([^"\\]*)"', "$1"
    )
    return (
        F.when(_is_plain(v), v.cast("string"))
        .when(v.isNull(), F.lit("undefined"))
        .when(is_json_null(v), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("[object Object]"))
        .when(t.startswith("ARRAY"), array_text)
        .otherwise(js_number_text(v))
    )


def is_number(v: Column) -> Column:
    """True when the VARIANT holds a JSON number."""
    t = vtype(v)
    return (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")) & ~is_json_null(v)


def number_as_long(v: Column) -> Column:
    """A JSON number truncated toward zero to a long; NULL for non-numbers."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "bigint"))


def number_as_double(v: Column) -> Column:
    """A JSON number as a double; NULL for non-numbers."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))
