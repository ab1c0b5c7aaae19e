"""Parse raw ``{"data": {name: value, ...}}`` scoring request bodies into feature values.

Only built-in JSON and array functions are used, so parsing runs in the JVM, supports both batch
and streaming, and a malformed body affects only its own row.

``from_json`` alone is too permissive: it ignores trailing text and parses ``1`` and ``"1"`` to the
same string. Every JSON string in a body is therefore prefixed with a one-letter tag to distinguish
it from other types. The body is then parsed inside an array that ends with an untagged sentinel.
A body cannot forge the sentinel, so reaching it proves the body was exactly one JSON value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.names import clean_key, clean_name
from riskframe.functions.numeric import parse_number
from riskframe.functions.sql import aliased_columns, is_in, text, texts
from riskframe.operators.columns import with_columns_evaluated_once

BAD_SHAPE, BAD_VALUE = "bad_shape", "bad_value"
IS_WELL_FORMED = "payload IS NOT NULL"

_TAG = "s"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_TAGGED_STRING = f'"{_TAG}$1'
_TAGGED_NUMBER = rf"\A{_TAG}-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_END_MARKER = '{"end":1}'
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# Preserves field order and duplicate keys; non-string values are returned as JSON text.
_PAYLOAD_MAP_EXPR = "from_json(payload, 'map<string,string>')"


def with_shape(requests_df: DataFrame) -> DataFrame:
    """Add each body's ``shape`` and, when the shape is ``ok``, its unparsed ``payload``.

    The other shapes are ``invalid_json``, ``not_object``, ``no_data`` and ``data_not_object``. If
    ``data`` is duplicated, the last occurrence is used. Spark's parser also rejects nesting deeper
    than about 1,000 levels, numbers over 1,000 digits and keys over 50,000 characters.
    """
    tagged_body = f"regexp_replace(body, {text(_JSON_STRING)}, {text(_TAGGED_STRING)})"
    wrapped_body = f"concat('[', {tagged_body}, ',', {text(_END_MARKER)}, ']')"
    parsed_objects = (
        f"from_json({wrapped_body}, 'array<map<string,string>>', {_STRICT})"
    )
    parsed_values = f"from_json({wrapped_body}, 'array<string>', {_STRICT})"
    has_end_marker = "size(objects) = 2 AND map_contains_key(get(objects, 1), 'end')"
    data_entries = (
        f"filter(map_entries(objects[0]), member -> member.key = '{_TAG}data')"
    )
    data_expr = "try_element_at(candidates, -1).value"
    shape_expr = f"""CASE WHEN startswith({data_expr}, '{{') THEN 'ok'
                     WHEN size(candidates) > 0 THEN 'data_not_object'
                     WHEN candidates IS NOT NULL THEN 'no_data'
                     WHEN slice({parsed_values}, 2, 2) = array({text(_END_MARKER)}) THEN 'not_object'
                     ELSE 'invalid_json' END"""
    return (
        with_columns_evaluated_once(requests_df, objects=parsed_objects)
        .selectExpr("*", f"if({has_end_marker}, {data_entries}, NULL) AS candidates")
        .select(
            *requests_df.columns,
            *aliased_columns(
                shape=shape_expr,
                payload=f"if(startswith({data_expr}, '{{'), {data_expr}, NULL)",
            ),
        )
    )


def field_count() -> str:
    """Build an expression counting distinct raw keys in ``data``. Use after :func:`with_shape`."""
    return (
        f"if({IS_WELL_FORMED}, size(array_distinct(json_object_keys(payload))), NULL)"
    )


def _strip_tag(value: str) -> str:
    return f"substr({value}, 2)"


def _json_type_expr(value: str) -> str:
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN '{_TAG}' THEN 'string'
        WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN '[' THEN 'array'
        WHEN '{{' THEN 'object'
        ELSE 'number' END"""


def _numeric_value_expr(value: str) -> str:
    quoted_number = (
        f"if({value} RLIKE {text(_TAGGED_NUMBER)}, {_strip_tag(value)}, NULL)"
    )
    return parse_number(f"""CASE WHEN startswith({value}, '{_TAG}') THEN {quoted_number}
                                 WHEN {value} = 'true' THEN '1'
                                 WHEN {value} = 'false' THEN '0'
                                 ELSE {value} END""")


def request_fields(requests_df: DataFrame, key: str) -> DataFrame:
    """Return one row per well-formed request and cleaned key, deduplicating requests by ``key``.

    When several fields have the same cleaned key, the last is kept and ``occurrences`` counts
    them. ``numeric_value`` holds the number, quoted or unquoted, or 1 or 0 for a boolean. Exactly
    one row per request has ``is_last`` set; a request with empty data produces only that row,
    with a null ``clean_key``.
    """
    fields_df = (
        with_shape(requests_df.select(key, "body").dropDuplicates([key]))
        .filter(IS_WELL_FORMED)
        .selectExpr(
            key,
            f"posexplode_outer(reverse(map_entries({_PAYLOAD_MAP_EXPR}))) AS (age, member)",
        )
    )
    deduplicated_df = fields_df.groupBy(
        key, *aliased_columns(clean_key=clean_key(_strip_tag("member.key")))
    ).agg(
        *aliased_columns(
            winner="min_by(member, age)",
            occurrences="int(count(*))",
            is_last="coalesce(min(age), 0) = 0",
        )
    )
    return deduplicated_df.select(
        key,
        "clean_key",
        *aliased_columns(raw_key=_strip_tag("winner.key")),
        "occurrences",
        *aliased_columns(
            value_kind=_json_type_expr("winner.value"),
            numeric_value=_numeric_value_expr("winner.value"),
        ),
        "is_last",
    )


def validate_requests(
    requests_df: DataFrame, features: Sequence[str], wanted: Sequence[str] | None = None
) -> DataFrame:
    """Validate requests against a feature list, without a shuffle.

    Adds ``error``, ``bad_feature`` and the columns that :func:`request_values` reads. The error is
    ``bad_shape`` for a malformed body, and ``bad_value`` if the last value sent for a feature is
    neither null nor a number; ``bad_feature`` is then the first such feature by name. Unknown
    keys are ignored regardless of value. If ``wanted`` is given, all features are still validated,
    but :func:`request_values` can look up only that subset, which makes lookups faster.
    """
    # Most keys are feature names already, and a set lookup is much cheaper than cleaning them.
    is_clean = is_in("key", {_TAG + clean_name(name) for name in features})
    cleaned_key = f"if({is_clean}, {_strip_tag('key')}, {clean_key(_strip_tag('key'))})"
    # Reverse the arrays so that a lookup finds the last occurrence of a duplicate key.
    fields_df = with_columns_evaluated_once(
        with_columns_evaluated_once(with_shape(requests_df), members=_PAYLOAD_MAP_EXPR),
        sent_keys=f"reverse(transform(map_keys(members), key -> {cleaned_key}))",
        sent_values="reverse(map_values(members))",
        sent_numbers=f"reverse(transform(map_values(members), value -> {_numeric_value_expr('value')}))",
    )
    invalid_features = f"""filter(sent_keys, (key, place) ->
        sent_numbers[place] IS NULL AND sent_values[place] IS NOT NULL
        AND {is_in("key", features)} AND array_position(sent_keys, key) = place + 1)"""
    error_expr = f"""CASE WHEN sent_keys IS NULL THEN '{BAD_SHAPE}'
                     WHEN bad_feature IS NOT NULL THEN '{BAD_VALUE}' END"""
    # Searching a delimited string is much faster than searching an array. Cleaned keys contain no
    # commas or dashes, so a comma is a safe delimiter and a dash a placeholder for unused keys.
    is_selected = is_in("key", features if wanted is None else wanted)
    delimited_keys = (
        f"array_join(transform(sent_keys, key -> if({is_selected}, key, '-')), ',')"
    )
    validated_df = with_columns_evaluated_once(
        fields_df,
        bad_feature=f"array_min({invalid_features})",
        sent_list=delimited_keys,
    )
    lookup_cols = ("sent_keys", "sent_list", "sent_numbers")
    return validated_df.select(
        *requests_df.columns,
        *aliased_columns(error=error_expr),
        "bad_feature",
        *lookup_cols,
    )


def request_values(features: Sequence[str]) -> str:
    """Build a SQL array of feature values, null where missing. Use after :func:`validate_requests`."""
    lookup_expr = "get(sent_numbers, find_in_set(name, sent_list) - 1)"
    return f"transform({texts(features)}, name -> {lookup_expr})"
