"""Strict field-level parsing of JSON objects.

On its own, ``from_json`` accepts trailing content and parses both ``"7"`` and ``7`` as the
string 7. Validation must distinguish these cases, so each field is parsed into a *token*: ``~``
followed by the content for a string, the JSON text for any other value, and null for a missing
field or JSON null. A single pass yields both value and type, and a type mismatch in one field
does not affect the others. Tokens are passed as SQL expressions, such as ``tokens.name``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyhouse.frames import quoted, sql_literal
from tallyhouse.functions.times import from_epoch_millis

# A JSON string after its opening quote. The closing quote may be missing in truncated input.
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'
# Match from the previous match up to the next unquoted number, then the number unless it is a key.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
# A plain object is valid single-line JSON containing only integers and strings without escapes.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_FIELD = rf"{_PLAIN_STRING}: ?(?:{_PLAIN_STRING}|-?[1-9][0-9]*+|0)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_FIELD}(?:, ?{_PLAIN_FIELD})*+\}}\n?\z"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'syntax_error'
)"""


def _add_type_markers(text: str) -> str:
    """Prefix every string in the JSON `text` with ``~``, including field names.

    Numbers become strings prefixed with ``#`` so that the parser does not reformat them.
    """
    marked_strings = f"""regexp_replace({text}, r'(?s)"{_STRING_REST}', '"~$1')"""
    return f"""regexp_replace({marked_strings}, r'(?s){_UP_TO_NUMBER}{_NUMBER}', '$1"#$2"')"""


def _to_token(marked_value: str) -> str:
    return f"trim(LEADING '#' FROM {marked_value})"


def _marked_name(field: str) -> str:
    return quoted(f"~{field}")


def _strip_type_markers(text: str) -> str:
    return (
        f"""regexp_replace({text}, r'(?s)"#([^"]*+)"|(")~{_STRING_REST}', '$1$2$3')"""
    )


def _is_string(token: str) -> str:
    return f"startswith({token}, '~')"


def _has_no_trailing_content(text: str) -> str:
    """Build a SQL predicate checking that `text` is one JSON value with no trailing content.

    Wrapped in an array, it must yield exactly one element. The second length check catches input
    that closes the array itself.
    """
    return f"""
        json_array_length('[' || {text} || ']') = 1
        AND json_array_length('[' || {text} || ',0]') = 2
    """


def _extract_plain_field(text: str, field: str) -> str:
    """Extract the token for `field` from a `_PLAIN_OBJECT`, where key matches are unambiguous."""
    key_literal = f"""'"{field}":'"""
    value_expr = f"""regexp_extract(substring_index({text}, {key_literal}, -1), '"[^"]*|[-0-9]+', 0)"""
    return f"""if(contains({text}, {key_literal}), replace({value_expr}, '"', '~'), NULL)"""


def _parse_json_fields(text: str, fields: Sequence[str]) -> str:
    """Build SQL that parses `text` into a struct of marked `fields` and syntax_error, or null."""
    columns = [*map(_marked_name, fields), "syntax_error"]
    schema = sql_literal(", ".join(f"{column} string" for column in columns))
    return f"if({_has_no_trailing_content(text)}, from_json({_add_type_markers(text)}, {schema}, {_STRICT_JSON_OPTIONS}), NULL)"


def _build_token_struct(
    fields: Sequence[str], build_token: Callable[[str], str]
) -> str:
    field_exprs = (f"{build_token(field)} AS {quoted(field)}" for field in fields)
    return f"struct({', '.join(field_exprs)})"


def with_tokens(df: DataFrame, text: Column, fields: Sequence[str]) -> DataFrame:
    """Add ``tokens``, a struct of the top-level `fields`, null unless `text` is one JSON object.

    Keys are case-sensitive, and duplicate keys use the last value. Most messages contain only
    integers and strings without escapes, so a fast path extracts their fields without parsing.
    """
    is_plain, fast_path_expr = "false", "NULL"
    if all(field.isidentifier() for field in fields):
        is_plain = f"_text RLIKE r'{_PLAIN_OBJECT}'"
        fast_path_expr = _build_token_struct(
            fields, lambda field: _extract_plain_field("_text", field)
        )
    parsed_expr = _build_token_struct(
        fields, lambda field: _to_token(f"_parsed.{_marked_name(field)}")
    )
    is_valid = "_parsed IS NOT NULL AND _parsed.syntax_error IS NULL"
    parsed_df = df.withColumn("_text", text).selectExpr(
        "*",
        f"{is_plain} AS _is_plain",
        f"if(_is_plain, NULL, {_parse_json_fields('_text', fields)}) AS _parsed",
        f"CASE WHEN _is_plain THEN {fast_path_expr} WHEN {is_valid} THEN {parsed_expr} END AS _tokens",
    )
    # The generator blocks predicate pushdown, which would reparse the text for every filter.
    return parsed_df.selectExpr(
        "* EXCEPT (_text, _is_plain, _parsed, _tokens)",
        "explode(array(_tokens)) AS tokens",
    )


def object_token(text: str) -> Column:
    """Convert `text`, which must be a valid JSON object, to a single token."""
    return F.expr(f"regexp_replace({_add_type_markers(text)}, r'\\A\\s+', '')")


def object_members(token: str) -> Column:
    """Return an object token's fields as an array of (name, token), including duplicate keys."""
    entries = (
        f"map_entries(from_json({token}, 'map<string,string>', {_STRICT_JSON_OPTIONS}))"
    )
    member = f"struct(substr(e.key, 2) AS name, {_to_token('e.value')} AS token)"
    return F.expr(f"transform({entries}, e -> {member})")


def elements(token: str) -> Column:
    """Return the elements of an array token as tokens."""
    return F.expr(
        f"transform(from_json({token}, 'array<string>'), e -> {_to_token('e')})"
    )


def parse_members(text: str) -> Column:
    """Return the `object_members` of `text`, which must be a valid JSON object."""
    return object_members(_add_type_markers(text))


def as_text(token: str) -> Column:
    """Return a string's content, or the JSON text of any other value."""
    return F.expr(
        f"if({_is_string(token)}, substr({token}, 2), {_strip_type_markers(token)})"
    )


def as_number(token: str, data_type: str = "bigint") -> Column:
    """Cast a token to `data_type`, returning null unless it is an unquoted number that fits."""
    return F.expr(f"try_cast(if({_is_string(token)}, NULL, {token}) AS {data_type})")


def json_type(token: str) -> Column:
    """Return a token's JSON type. An ``integer`` is a number with no fraction or exponent."""
    return F.expr(f"""
        CASE WHEN {token} IS NULL THEN 'null'
            WHEN {_is_string(token)} THEN 'string'
            WHEN startswith({token}, '{{') THEN 'object'
            WHEN startswith({token}, '[') THEN 'array'
            WHEN {token} IN ('true', 'false') THEN 'boolean'
            WHEN {token} RLIKE '^-?[0-9]+$' THEN 'integer'
            ELSE 'number' END
    """)


def as_declared_type(token: str, data_type: DataType) -> Column:
    """Convert a token to `data_type`, returning null on a JSON type mismatch.

    Any value can be read as a string. TIMESTAMP_NTZ values are parsed from epoch milliseconds.
    """
    if isinstance(data_type, StringType):
        return as_text(token)
    if isinstance(data_type, NumericType):
        return as_number(token, data_type.simpleString())
    if isinstance(data_type, TimestampNTZType):
        return from_epoch_millis(as_number(token))
    if isinstance(data_type, BooleanType):
        return F.expr(f"CASE {token} WHEN 'true' THEN true WHEN 'false' THEN false END")
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.from_json(
            F.expr(f"if({_is_string(token)}, NULL, {_strip_type_markers(token)})"),
            data_type,
        )
    raise ValueError(f"JSON fields cannot be declared as {data_type.simpleString()}")


def declared_fields(schema: StructType) -> list[Column]:
    """Return the fields of `schema` as typed columns to select from `with_tokens` output."""
    return [
        as_declared_type(f"tokens.{quoted(field.name)}", field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def _token_type_ddl(data_type: DataType, format_name: Callable[[int, str], str]) -> str:
    """Return DDL for `data_type` with every leaf as a string and fields named by `format_name`."""
    if isinstance(data_type, ArrayType):
        return f"array<{_token_type_ddl(data_type.elementType, format_name)}>"
    if not isinstance(data_type, StructType):
        return "string"
    fields = (
        f"{format_name(index, field.name)}: {_token_type_ddl(field.dataType, format_name)}"
        for index, field in enumerate(data_type)
    )
    return f"struct<{', '.join(fields)}>"


def _convert_value(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {_convert_value('element', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = (
            _convert_value(f"{value}.f{index}", field.dataType)
            for index, field in enumerate(data_type)
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    return f"if({_is_string(value)}, substr({value}, 2), {_strip_type_markers(_to_token(value))})"


def with_document(df: DataFrame, token: str, schema: StructType) -> DataFrame:
    """Add ``document`` by parsing an object token, which must conform to the nested `schema`.

    Fields are resolved by position, since their names may differ only in case.
    """
    marked_schema = sql_literal(
        _token_type_ddl(schema, lambda _, name: _marked_name(name))
    )
    positional_schema = _token_type_ddl(schema, lambda index, _: f"f{index}")
    parsed_expr = F.expr(
        f"explode(array(CAST(from_json({token}, {marked_schema}) AS {positional_schema})))"
    )
    typed_expr = F.expr(_convert_value("document", schema)).cast(schema)
    return df.withColumn("document", parsed_expr).withColumn("document", typed_expr)
