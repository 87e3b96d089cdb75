"""Strict parsing and casting of JSON bodies using Spark's variant type.

Spark's built-in casts are too lenient for ingestion: they accept ``true`` as 1, ``"yes"`` as a
boolean and ``"2024"`` as a date. Here, a value that doesn't match its column's type becomes null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    greatest,
    is_variant_null,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_like,
    regexp_replace,
    rpad,
    schema_of_variant,
    split_part,
    str_to_map,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
)

_WHITESPACE = r"[ \t\r\n]*+"
_ZERO = r"-?0(\.0+)?([eE][+-]?\d+)?"
_EMPTY_BODY = rf'\A({_WHITESPACE}(null|false|{_ZERO}|""|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}){_WHITESPACE})?\z'
_INTEGER = r"\A-?\d++\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
# Variant type names for strings and integers. Integers beyond 64 bits are reported as decimals.
_TEXT_COMPATIBLE_TYPES = r"\A(?:STRING|BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"
# How variant renders a number that overflows a double.
_INFINITY_LITERALS = ("Infinity", "-Infinity")

# Variant stores a number with an exponent or a very long fraction as a double. To preserve its
# precision, such a number is rewritten before parsing as a tagged array holding its original text.
_INEXACT_NUMBER = (
    r"-?(?:0|[1-9]\d*+)(?:(?:\.\d++)?+[eE][+-]?\d{1,4}+|\.\d{20,}+)(?![\d.eE+-])"
)
_INEXACT_NUMBER_HINT = r"\d(?:[eE]|\.\d{20})"
_NEXT_INEXACT_NUMBER = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER})[\d.eE+-]++)*+)({_INEXACT_NUMBER})'
_RAW_NUMBER_PREFIX = '["#digits","'


def is_empty_body(body: Column) -> Column:
    """Check whether a body is missing, or is JSON null, false, zero, ``""``, ``[]`` or ``{}``."""
    return body.isNull() | body.rlike(_EMPTY_BODY)


def decode_json(body: Column | str, as_type: str = "variant") -> Column:
    """Parse a body as ``as_type``, returning null if it isn't valid JSON of that type.

    Spark ignores anything after the first value. To detect trailing content, the body is wrapped in
    an array, followed by its own hash as a sentinel. A body can't contain its own hash, so the
    sentinel is the second element only if the body is exactly one value.
    """

    def parse_with_sentinel(text: Column, sentinel: Column) -> Column:
        document = try_parse_json(
            concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
        )
        return _let(document, lambda wrapper: unwrap_if_valid(wrapper, sentinel))

    def unwrap_if_valid(wrapper: Column, sentinel: Column) -> Column:
        is_single_value = try_variant_get(wrapper, "$[1]", "string") == sentinel
        return when(is_single_value, try_variant_get(wrapper, "$[0]", as_type))

    return _let(
        body,
        lambda text: _let(
            md5(text), lambda sentinel: parse_with_sentinel(text, sentinel)
        ),
    )


def decode_records(
    body: Column | str, key_types: Mapping[str, DataType], first_only: bool = False
) -> Column:
    """Parse a JSON array into structs holding the ``raw`` and ``typed`` values of the given keys.

    Non-object elements become null, and the result is null if the body isn't an array.
    Casts run inside a lambda because a projection would generate a method too large for the JIT.
    """

    def restore_raw_numbers(element: Column) -> Column:
        def unwrap_number(key: str) -> Column:
            text = element[key]
            number_text = split_part(text, lit('"'), lit(-2))
            return when(text.startswith(_RAW_NUMBER_PREFIX), number_text).otherwise(
                text
            )

        values = (
            (
                unwrap_number(key) if isinstance(dtype, NumericType) else element[key]
            ).alias(key)
            for key, dtype in key_types.items()
        )
        return when(element.isNotNull(), struct(*values))

    def add_typed_values(raw: Column) -> Column:
        typed = struct(
            *(
                _cast_raw_value(raw[key], dtype).alias(key)
                for key, dtype in key_types.items()
            )
        )
        return when(raw.isNotNull(), struct(raw.alias("raw"), typed.alias("typed")))

    fields_ddl = ", ".join(
        f"`{key}` {'variant' if _needs_source_type(dtype) else 'string'}"
        for key, dtype in key_types.items()
    )
    tagged_body = regexp_replace(
        body, _NEXT_INEXACT_NUMBER, f'$1{_RAW_NUMBER_PREFIX}$2"]'
    )
    lossless_body = coalesce(
        when(regexp_like(body, lit(_INEXACT_NUMBER_HINT)), tagged_body), body
    )
    elements = decode_json(lossless_body, f"array<struct<{fields_ddl}>>")
    selected = F.slice(elements, 1, 1) if first_only else elements
    return transform(transform(selected, restore_raw_numbers), add_typed_values)


def violation_reason(
    raw: Column, typed: Column, data_type: DataType, max_length: int | None
) -> Column:
    """Return why a value from :func:`decode_records` is invalid for its column, or null if valid."""
    if _needs_source_type(data_type):
        type_error = when(
            typed.isNull() & raw.isNotNull() & ~is_variant_null(raw), "wrong_type"
        )
        has_max_length = isinstance(data_type, StringType) and max_length is not None
        return (
            type_error.when(length(typed) > max_length, "too_long")
            if has_max_length
            else type_error
        )
    reason = lit("wrong_type")
    if isinstance(data_type, NumericType):
        is_number = raw.rlike(_NUMBER) | raw.isin(*_INFINITY_LITERALS)
        reason = when(is_number, "out_of_range").otherwise(reason)
    return when(typed.isNull() & raw.isNotNull(), reason)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_mapping = "STR:string,VOI:null,BOO:boolean,ARR:array,OBJ:object,BIG:number,DEC:number,DOU:number"
    return str_to_map(lit(type_mapping))[substring(schema_of_variant(value), 1, 3)]


def _let(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def _integer_part(number: Column) -> Column:
    """Truncate a numeric string to its integer part, taking the exponent into account."""
    sign, int_digits, frac_digits, exponent = (
        regexp_extract(number, r"([+-]?)(\d*)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    int_length = greatest(
        length(int_digits) + zeroifnull(exponent.try_cast("int")), lit(0)
    )
    return concat(
        sign, lit("0"), rpad(concat(int_digits, frac_digits), int_length, "0")
    )


def _needs_source_type(data_type: DataType) -> bool:
    """Check whether a cast needs the source JSON type, as string and boolean casts do."""
    return isinstance(data_type, StringType | BooleanType)


def _cast_raw_value(raw: Column, data_type: DataType) -> Column:
    """Cast a raw value to ``data_type``, returning null if it is invalid for that type.

    Numbers may be quoted. A ``bigint`` is truncated toward zero and a decimal is rounded half away
    from zero. Strings accept a JSON string or integer, dates only ``yyyy-MM-dd``, and booleans only
    ``true`` or ``false``.
    """
    match data_type:
        case StringType():
            return when(
                schema_of_variant(raw).rlike(_TEXT_COMPATIBLE_TYPES), raw.cast("string")
            )
        case BooleanType():
            return when(schema_of_variant(raw) == "BOOLEAN", raw.try_cast("boolean"))
        case DateType():
            return when(raw.rlike(_ISO_DATE), raw.try_cast("date"))
        case LongType():
            integer = when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
            return integer.when(
                raw.rlike(_NUMBER), _integer_part(raw).try_cast("bigint")
            )
        case DoubleType():
            number = raw.try_cast("double")
            return when(raw.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)
        case _:
            return when(raw.rlike(_NUMBER), raw.try_cast(data_type.simpleString()))
