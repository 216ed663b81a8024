"""Strict JSON object parsing and serialization using only built-in Spark functions.

`from_json` alone is too permissive for validation: it ignores text after the first value, and a
string field accepts any value, so `true` and `"true"` are indistinguishable. The exact parse
therefore prefixes every string with a marker to distinguish it from other types, and wraps the
input in an array whose end sentinel is in the right position only after exactly one value.

Two limits of Spark's parser are not configurable: field name length and the nesting depth of a
parsed value. Before a long input is parsed, its long field names are rewritten as values and its
nested values are moved under an unused key. The parser still validates both as it skips them.
"""

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from kerbline.functions.numeric import finite_or
from kerbline.schemas import DOUBLE, INT, LONG, STRING, struct


class FieldType(Enum):
    """The JSON values that a field accepts. Any other value is parsed as null."""

    TEXT = "a string"
    NAME = "a string, or an integer literal read as its digits"
    INT32 = "an integer literal of 32 bits"
    INT64 = "an integer literal of 64 bits"
    NUMBER = "a number that is finite as a double"


_SPARK_TYPES = {
    FieldType.TEXT: STRING,
    FieldType.NAME: STRING,
    FieldType.INT32: INT,
    FieldType.INT64: LONG,
    FieldType.NUMBER: DOUBLE,
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_STRING_MARKER = "~"
# Possessive quantifiers and an optional closing quote keep matching linear-time on any input.
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Input of at most this many bytes cannot exceed any parser limit.
_MAX_SHORT_STRING_LENGTH = 1000
_SHORT_STRING_PATTERN = rf'"(?:[^"\\]|\\.){{0,{_MAX_SHORT_STRING_LENGTH}}}+"'
# Both patterns are anchored to the end of the previous match, so they never start inside a string.
_UP_TO_NESTED_VALUE = (
    rf'(?s)\G(?:[^"]++|{_STRING_PATTERN}(?!\s*+:\s*+[\[{{]))*+{_STRING_PATTERN}\s*+:'
)
_UP_TO_LONG_NAME = rf'(?s)\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|{_SHORT_STRING_PATTERN})*+)({_STRING_PATTERN})'
# Matches a field name (capturing its value's first character), any other string, or a bracket.
_STRUCTURAL_TOKEN = rf"(?s)({_STRING_PATTERN})(?:\s*+:\s*+(?=(.)))?|[\[\]{{}}]"
_FIRST_CHARS_BY_TYPE = {
    "string": '"',
    "object": "{",
    "array": "[",
    "null": "n",
    "boolean": "tf",
}
# Matches a simple string value, any other string, or a number. Groups capture what `shape` keeps.
_VALUE_CONTENT = (
    r'(?s)(")[^"\\\x00-\x1f]*+(")(?=\s*+[,}])'
    r'|("(?:[^"\\]++|\\.)*+"?)'
    r"|(?<=[:\s])-?(?:(0)|([1-9])[0-9]*+)(?:\.[0-9]++)?(?=\s*+[,}])"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_ENDS_AT_FIRST_BRACE = r"\A[^}]*+\}[ \t\r\n]*+\z"
# Used to detect values of the wrong JSON type that `from_json` may have coerced to strings.
_NON_STRING_FIRST_CHARS = '-0123456789{["tf'
_AMBIGUOUS_VALUE_PATTERNS = {
    FieldType.TEXT: r'\A(?:[{\["]|true\z|false\z|-?[0-9]+(?:[.eE]|\z))',
    FieldType.NAME: r'\A(?:[{\["]|true\z|false\z|-?[0-9]+[.eE])',
}


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, FieldType], output_col: str
) -> DataFrame:
    """Parse the given top-level fields of `json_col` into the struct column `output_col`.

    The struct is null unless the input is exactly one strict JSON object. Field names are
    case-sensitive, duplicate keys take the last value, and an invalid field does not affect the
    others. Flat, well-typed objects need only one typed parse; all other rows fall back to the
    slower exact parse.
    """
    text, typed, marked, use_fast_path = map(
        col, (json_col, "_typed", "_marked", "_plain")
    )
    typed_schema = struct(
        **{field: _SPARK_TYPES[field_type] for field, field_type in fields.items()},
        malformed=STRING,
    )
    token_schema = struct(
        **{_STRING_MARKER + field: STRING for field in fields}, end=STRING
    )

    typed_cols = [
        (
            finite_or(typed[field]) if field_type is FieldType.NUMBER else typed[field]
        ).alias(field)
        for field, field_type in fields.items()
    ]
    members = _members(marked)
    fallback_cols = [
        _cast_token(members[_STRING_MARKER + field], field_type).alias(field)
        for field, field_type in fields.items()
    ]
    record = when(use_fast_path, F.struct(*typed_cols)).when(
        _is_object(marked), F.struct(*fallback_cols)
    )
    return (
        df.withColumn("_typed", from_json(text, typed_schema, _STRICT_JSON_OPTIONS))
        .withColumn("_plain", _is_typed_parse_exact(text, typed, fields))
        .withColumn("_marked", when(~use_fast_path, _parse_marked(text, token_schema)))
        .select(*df.columns, _evaluate_once(record).alias(output_col))
    )


def shape(json_col: str) -> Column:
    """Normalize simple string and number values, preserving validity, field names and types."""
    return regexp_replace(json_col, _VALUE_CONTENT, "$1$2$3$4$5")


def explode_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each valid object into one `field_name`, `json_type` row per unique top-level key."""
    parsed = _parse_marked(col(json_col), struct(end=STRING))
    members = col("_members")
    names = col("_members.name")
    deduplicated_members = F.filter(
        members, lambda member, index: array_position(names, member["name"]) > index
    )
    has_unique_names = size(array_distinct(names)) == size(names)
    return (
        df.withColumn("_marked", _evaluate_once(parsed))
        .filter(_is_object(col("_marked")))
        .withColumn("_members", _evaluate_once(_parse_members_reversed(col(json_col))))
        .withColumn(
            "_member",
            explode(when(has_unique_names, members).otherwise(deduplicated_members)),
        )
        .select(
            *df.columns,
            col("_member.name").alias("field_name"),
            _json_type(col("_member.start")).alias("json_type"),
        )
    )


def to_json_object(schema: StructType) -> Column:
    """Serialize the columns in `schema` as a JSON object, writing NaN and infinities as null."""
    values = [
        (
            finite_or(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType)
            else col(field.name)
        )
        for field in schema
    ]
    return to_json(F.struct(*values), {"ignoreNullFields": "false"})


def _is_typed_parse_exact(
    text: Column, typed: Column, fields: Mapping[str, FieldType]
) -> Column:
    first_brace_pos = octet_length(substring_index(text, "}", 1)) + 1
    ends_at_first_brace = (first_brace_pos == octet_length(text)) | text.rlike(
        _ENDS_AT_FIRST_BRACE
    )
    is_exact = typed.isNotNull() & typed["malformed"].isNull() & ends_at_first_brace
    for field, field_type in fields.items():
        if field_type in _AMBIGUOUS_VALUE_PATTERNS:
            value = typed[field]
            # Check the first character to skip the more expensive regex for most values.
            may_be_coerced = lit(_NON_STRING_FIRST_CHARS).contains(
                substring(value, 1, 1)
            )
            is_exact &= value.isNull() | ~(
                may_be_coerced & value.rlike(_AMBIGUOUS_VALUE_PATTERNS[field_type])
            )
    return is_exact


def _parse_marked(text: Column, item_schema: DataType) -> Column:
    # Every field name gets the marker, so the input cannot spoof the unmarked "end" sentinel.
    marked = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    shallow = regexp_replace(marked, _UP_TO_NESTED_VALUE, '$0[],"":')
    within_limits = regexp_replace(shallow, _UP_TO_LONG_NAME, '$1"":$2,""')
    marked = when(
        octet_length(text) > _MAX_SHORT_STRING_LENGTH, within_limits
    ).otherwise(marked)
    wrapped = concat(lit('{"items":['), marked, lit(',{"end":""}]}'))
    return from_json(
        wrapped,
        struct(items=ArrayType(item_schema), malformed=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _members(marked: Column) -> Column:
    return get(marked["items"], 0)


def _is_object(marked: Column) -> Column:
    items = marked["items"]
    return (
        marked["malformed"].isNull()
        & (size(items) == 2)
        & _members(marked).isNotNull()
        & get(items, 1)["end"].isNotNull()
    )


def _strip_marker(token: Column) -> Column:
    return substr(token, lit(len(_STRING_MARKER) + 1))


def _cast_token(token: Column, field_type: FieldType) -> Column:
    text = when(token.startswith(_STRING_MARKER), _strip_marker(token))
    digits = when(token.rlike(_INTEGER_PATTERN), token)
    if field_type is FieldType.TEXT:
        return text
    if field_type is FieldType.NAME:
        return coalesce(text, digits)
    if field_type is FieldType.NUMBER:
        return finite_or(token.try_cast(DOUBLE))
    return digits.try_cast(_SPARK_TYPES[field_type])


def _parse_members_reversed(text: Column) -> Column:
    """Return the top-level members of a valid JSON object in reverse order.

    Each element holds the decoded `name` and, as `start`, the first character of its value.
    """
    groups = enumerate(("whole", "name", "start"))
    tokens = [
        regexp_extract_all(text, lit(_STRUCTURAL_TOKEN), index).alias(group_name)
        for index, group_name in groups
    ]

    def build_state(depth: Column, members: Column) -> Column:
        return F.struct(depth.alias("depth"), members.alias("members"))

    def consume_token(acc: Column, token: Column) -> Column:
        opens, closes = (
            token["whole"].isin(*brackets).cast("int") for brackets in ("[{", "]}")
        )
        name_array_json = concat(lit("["), token["name"], lit("]"))
        name = get(
            from_json(name_array_json, ArrayType(STRING), _STRICT_JSON_OPTIONS), 0
        )
        member = F.struct(name.alias("name"), token["start"].alias("start"))
        is_member = (acc["depth"] == 1) & (token["start"] != "")
        members = when(is_member, array_prepend(acc["members"], member))
        return build_state(
            acc["depth"] + opens - closes, members.otherwise(acc["members"])
        )

    initial_state = build_state(
        lit(0), array().cast(ArrayType(struct(name=STRING, start=STRING)))
    )
    return aggregate(arrays_zip(*tokens), initial_state, consume_token)["members"]


def _json_type(first_char: Column) -> Column:
    type_cases = [
        when(first_char.isin(*chars), type_name)
        for type_name, chars in _FIRST_CHARS_BY_TYPE.items()
    ]
    return coalesce(*type_cases, lit("number"))


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so predicate pushdown cannot re-evaluate it."""
    return explode(array(value))
