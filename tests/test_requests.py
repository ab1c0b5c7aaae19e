"""Test request parsing against Python's JSON parser on synthetic, often malformed, bodies."""

import json
import random
import re

import pytest

from riskframe.functions.names import clean_name
from riskframe.operators.requests import (
    validate_requests,
    field_count,
    request_fields,
    request_values,
    with_shape,
)
from tests.helpers import make_df, physical_plan
from tests.hostile_data import EDGE_CASE_BODIES

JSON_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
FEATURES = ["days_birth", "amt_credit", "amt_annuity", "flag_email", "cnt_children"]
EDGE_BODIES = [
    None,
    "",
    " ",
    "null",
    "1,2",
    "[]",
    "{}",
    "{'data': {}}",
    '{"data": {}}]',
    '{"data": {}},{"end":1}]',
    '{"data": {}}{"data": {}}',
    '{"data": "{}"}',
    '{"Data": {}}',
    '{"d\\u0061ta": {"amt_credit": "01"}}',
    '\n {"data": {"amt_credit": " 1", "amt_annuity": "1d", "days_birth": "NaN"}}\t',
    '{"data": {"amt_credit": "true", "flag_email": "Infinity"}}',
    '{"data": {"amt_credit": 123456789012345678901234567890, "amt_annuity": 1e-400}}',
    '{"data": {"amt_credit": 1,}}',
    json.dumps({"data": {"note": '\\"}, é\n' * 20_000, "amt_credit": 3}}),
    '{"data": {"note": "' + '\\"' * 50_000,
]


class JsonObjectPairs(list):
    """A JSON object stored as (key, value) pairs, preserving duplicate keys."""


def refuse(constant):
    raise ValueError(constant)


def parse(body):
    """Return the body's shape status and its data object's (key, value) pairs, if any."""
    try:
        document = json.loads(
            body or "", object_pairs_hook=JsonObjectPairs, parse_constant=refuse
        )
    except ValueError:
        return "invalid_json", None
    if not isinstance(document, JsonObjectPairs):
        return "not_object", None
    if "data" not in dict(document):
        return "no_data", None
    data = dict(document)["data"]
    return (
        ("ok", data) if isinstance(data, JsonObjectPairs) else ("data_not_object", None)
    )


def as_number(value):
    if isinstance(value, str):
        return float(value) if JSON_NUMBER.fullmatch(value) else None
    return float(value) if isinstance(value, int | float) else None


def json_type(value):
    type_names = {
        bool: "boolean",
        str: "string",
        JsonObjectPairs: "object",
        list: "array",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(11)
    fuzzed_bodies = []
    for body in rng.choices(EDGE_CASE_BODIES, k=4_000):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body))
            replacement = rng.choice(["", *"{}[]\",:\\ 0.e-+tn\t'/"])
            body = body[:position] + replacement + body[position + rng.randint(0, 1) :]
        if "\\ud" not in body:
            fuzzed_bodies.append(body)
    return [*EDGE_CASE_BODIES, *EDGE_BODIES, *fuzzed_bodies]


@pytest.fixture(scope="module")
def requests(spark, bodies):
    return make_df(spark, "request_id bigint, body string", list(enumerate(bodies)))


def test_shape_and_field_count_match_python_parser(requests, bodies):
    rows = (
        with_shape(requests).selectExpr("request_id", "shape", field_count()).collect()
    )
    assert len(rows) == len(bodies)
    for request_id, *actual in rows:
        shape, fields = parse(bodies[request_id])
        count = None if fields is None else len(dict(fields))
        assert actual == [shape, count], bodies[request_id]


def test_field_extraction_deduplicates_redelivered_requests(requests, bodies):
    expected = {}
    for request_id, body in enumerate(bodies):
        for key, value in parse(body)[1] or []:
            field_key = request_id, clean_name(key)
            previous_count = expected[field_key][1] if field_key in expected else 0
            expected[field_key] = (
                key,
                previous_count + 1,
                json_type(value),
                as_number(value),
            )

    rows = request_fields(requests.union(requests), "request_id").collect()
    assert {row[:2]: row[2:6] for row in rows if row.clean_key is not None} == expected
    assert sum(row.is_last for row in rows) == sum(
        parse(body)[0] == "ok" for body in bodies
    )


def test_feature_alignment_and_validation_errors(requests, bodies):
    validated_df = validate_requests(requests, FEATURES)
    result_df = validated_df.selectExpr(
        "request_id", "error", "bad_feature", request_values(FEATURES)
    )
    for request_id, error, bad_feature, values in result_df.collect():
        _, fields = parse(bodies[request_id])
        payload = {clean_name(key): value for key, value in fields or []}
        invalid_features = [
            name
            for name in FEATURES
            if payload.get(name) is not None and as_number(payload[name]) is None
        ]
        if fields is None:
            assert (error, bad_feature) == ("bad_shape", None)
        elif invalid_features:
            assert (error, bad_feature) == ("bad_value", min(invalid_features))
        else:
            assert (error, values) == (
                None,
                [as_number(payload.get(name)) for name in FEATURES],
            )


def test_bodies_exceeding_spark_parser_limits_are_invalid(spark):
    def make_fields(size):
        return [
            f'"a": {"[" * size}{"]" * size}',
            f'"a": {"1" * size}',
            f'"{"a" * 50 * size}": 1',
        ]

    rows = [
        (size, f'{{"data": {{{field}}}}}')
        for size in (900, 1200)
        for field in make_fields(size)
    ]
    shapes = with_shape(make_df(spark, "size int, body string", rows)).select(
        "size", "shape"
    )
    assert sorted(shapes.distinct().collect()) == [(900, "ok"), (1200, "invalid_json")]


def test_feature_lookup_uses_single_unambiguous_key_string(spark):
    payloads = [
        '"a,b": 1, "b": 2',
        '"": 3, "ab": 4, "a": 5, "a": 6',
        '"año": 7, ",": 8',
        "",
    ]
    rows = [
        (index, '{"data": {' + payload + "}}") for index, payload in enumerate(payloads)
    ]
    features = ["a", "b", "a_b", "año", ""]
    validated_df = validate_requests(
        make_df(spark, "request_id bigint, body string", rows), features
    )
    aligned_df = validated_df.selectExpr(
        "request_id", f"{request_values(features)} AS sent"
    )
    plan = physical_plan(aligned_df)
    assert dict(aligned_df.collect()) == {
        0: [None, 2, 1, None, None],
        1: [6, None, None, None, 3],
        2: [None, None, None, 7, None],
        3: [None] * 5,
    }
    [feature_projection] = [line for line in plan.splitlines() if " AS sent#" in line]
    assert not re.search("array_position|array_join", feature_projection)


def test_unselected_features_are_validated_but_excluded_from_lookup(spark):
    payloads = [
        '"unused": 1, "a": 2, "-": 3, "a": "4"',
        '"a": 5, "unused": "no"',
        '"b": 6, "": 7',
    ]
    rows = [
        (index, '{"data": {' + payload + "}}") for index, payload in enumerate(payloads)
    ]
    requests = make_df(spark, "request_id bigint, body string", rows)
    selected = ["a", "_", ""]
    validated_df = validate_requests(requests, ["unused", *selected], selected)
    result_df = validated_df.selectExpr(
        "request_id", "bad_feature", "sent_list", request_values(selected)
    )
    assert sorted(result_df.collect()) == [
        (0, None, "a,_,a,-", [4, 3, None]),
        (1, "unused", "-,a", [5, None, None]),
        (2, None, ",-", [None, None, 7]),
    ]
