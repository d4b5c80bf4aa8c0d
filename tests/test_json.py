"""Tests for strict JSON decoding. The malformed inputs are synthetic."""

import json
from random import Random

import pytest

from devtide.plans.qa.messages import decode_joined, decode_leniently
from devtide.schemas import JOIN_USER, MESSAGE
from devtide.sources.dumps import parse_profiles
from devtide.streaming.logs import parse_requests

JSON_LITERALS = [
    "1.50",
    "1e3",
    "-0",
    "12345678.0",
    "12345678901234567890.5",
    "123456789012345678901234567890",
    "true",
    '{"a": 1}',
    '[ 1.0, {"login": "]\\"}\\u00e9"},\n[] ]',
]


def parse_profile_lines(spark, lines):
    return parse_profiles(
        spark.createDataFrame([(line,) for line in lines], "line string")
    ).collect()


def create_messages_df(spark, values):
    return spark.createDataFrame([{"msg_value": value} for value in values], MESSAGE)


def test_profile_string_fields_preserve_non_string_values_as_raw_json(spark):
    getters_by_template = {
        '{"id":1,"bio":"a: 1.0","l\\u006fgin" : @ }': lambda row: row.login,
        '{"id":1,"follower_list":[7,"]",@]}': lambda row: row.follower_list[2],
        '{"repo_list":[null,{"size":-0,"license":@}],"id":1}': lambda row: row.repo_list[
            1
        ].license,
    }
    for template, get_field in getters_by_template.items():
        rows = parse_profile_lines(
            spark, [template.replace("@", literal) for literal in JSON_LITERALS]
        )
        assert [(row.id, get_field(row)) for row in rows] == [
            (1, literal) for literal in JSON_LITERALS
        ]


def test_message_string_fields_preserve_non_string_values_as_raw_json(spark):
    values = [
        f'{{"USERID":1.5,"USERLOCATION":{literal},"id":"4","LOCATION":{literal}}}'
        for literal in JSON_LITERALS
    ]
    joined_df = decode_joined(create_messages_df(spark, values))
    users_df = decode_leniently(create_messages_df(spark, values), JOIN_USER)
    assert [(row.user_id, row.user_location) for row in joined_df.collect()] == [
        (None, literal) for literal in JSON_LITERALS
    ]
    assert [(row.id, row.location) for row in users_df.collect()] == [
        (4, literal) for literal in JSON_LITERALS
    ]


def test_strings_that_look_like_json_are_unchanged(spark):
    texts = [f'x": {literal}, "y' for literal in JSON_LITERALS]
    assert [
        row.bio
        for row in parse_profile_lines(
            spark, [json.dumps({"bio": text}) for text in texts]
        )
    ] == texts


@pytest.mark.parametrize(
    "lines",
    [
        [
            '{"id":1}],"x":[',
            '{"id":1}],"closed":true} junk',
            '{"id":1}],"values":[{"id":2}',
            '{},0],"values":[{}',
        ],
        ['{"id":1}}', '{"id":1},"x":1', '{"id":1},{"id":2}', '{"id":1} junk'],
        [
            '{"login":{oops}}',
            '{"login":[1}}',
            '{"login":1.5x}',
            '{"login":01.5}',
            '{"login":[1',
            "{\"login\":{'a':1}}",
        ],
        ["{1.5 :2}", '{"login":"a",1.5 :2}', '{"login":"a",[]:2}'],
        [
            '{"id":1.0}',
            '{"hirable":1.5}',
            '{"follower_list":{"a":1.5}}',
            '{"repo_list":[1.5]}',
        ],
    ],
)
def test_malformed_json_and_type_mismatches_are_marked_bad(spark, lines):
    assert [row.status for row in parse_profile_lines(spark, lines)] == ["bad"] * len(
        lines
    )


def test_parse_requests_rejects_json_injection_and_numeric_body(spark):
    payloads = ['[{"body":"inj"}]],"x":[', '[{"body":1.5}]', '[{"body":"fine]"}]']
    requests_df = parse_requests(
        spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    )
    assert [row.events is not None for row in requests_df.collect()] == [
        False,
        False,
        True,
    ]


def test_fuzzed_message_validation_matches_reference_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, values = Random(0), []
    tokens = '{ "Id" : 1 , "Location" : [ 1.50 , { "a" : "]" } ] , "x" : 2e1 }'.split()
    for _ in range(3000):
        mutated_tokens = list(tokens)
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(mutated_tokens))
            mutated_tokens[index : index + rng.randint(0, 4)] = rng.choices(
                tokens, k=rng.randint(0, 1)
            )
        values.append(rng.choice(["", " "]).join(mutated_tokens))
    messages_df = spark.createDataFrame(
        [{"seq": seq, "msg_value": value} for seq, value in enumerate(values)], MESSAGE
    )
    accepted = {
        values[row.seq]: row.location
        for row in decode_leniently(messages_df, JOIN_USER).collect()
    }
    assert set(accepted) == set(filter(is_json_object, values))
    assert all(location in value for value, location in accepted.items() if location)
