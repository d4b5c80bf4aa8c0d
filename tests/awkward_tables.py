"""Small seeded tables covering the edge cases the schemas allow. All data, including malformed lines, is synthetic."""

import json
import random
from xml.sax.saxutils import quoteattr

from devtide.schemas import POST, USER, attribute_name
from tests.support import make_timestamp

HOT_ID = 17
INFINITY, NAN = float("inf"), float("nan")

TEXTS = [
    None,
    "",
    "null",
    " padded ",
    'a,"b"',
    "back\\slash",
    "two\nlines\r\n",
    "tab\t",
    "Émile 😀",
    "<p>x & y</p>",
]
LOCATIONS = [
    None,
    "",
    "Norland",
    "norland",
    "Oby, Norland\n",
    " Südmark ",
    "SÜDMARK",
    "Oby,",
    "oby",
    "Farpole",
    "Afar",
]
TAGS = [
    None,
    "",
    "|",
    "|go|",
    "|go|go|",
    "|Go|sql|",
    "|go|sql|c++|",
    "|sql|go|",
    "<a><b>",
    "| go |",
    "|c-sharp|😀|￮|",
]
LANGUAGES = [None, "", "Go", "go", "C Sharp", "SQL", "C++", "Émile", "😀", "￮"]
BAD_DATES = [
    None,
    "",
    "unknown",
    "2023-02-30T01:02:03.000",
    "0000-00-00T00:00:00.000",
    "2023-1-2",
    "2023-05-06",
]

EDGE_CASE_XML = [
    '\ufeff<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    "",
    '  <!-- <row Id="1" /> -->',
    "<row/>",
    "\t<row Id='3' PostTypeId='1' OwnerUserId='3' Tags='|a\"b|' Location=''></row>\r",
    '<row id="4" ID="5" Score="n/a" Reputation="" ViewCount="99999999999999999999" Views="1.0" AccountId="0" />',
    '<row Id="6" id="7" Body=" x id=\'8\' " DisplayName="&amp;lt;&#xD;&#xA;" Note="a > b" />',
    '<row Id="9" Body="cut',
    '<row Id="9">',
    '<row Id="9" Body="a & b" />',
    '<row Id="9" Id="9" />',
    '<row Id="9" Note="1" Note="2" />',
    '<row Id="9" /> trailing',
    '<row Id="9" /><row Id="10" />',
    '<row Id="9"></row><row Id="10"></row>',
]
EDGE_CASE_JSON = [
    "",
    " ",
    "ping",
    "null",
    "7",
    "{}",
    " {} \r",
    '[{"Id":1,"USERID":1,"id":1}]',
    '{"Id":1,"USERID":1,"id":1',
    '{"Id":1,"USERID":1,"id":1}}',
    '{"Id":1,"USERID":1,"id":1} trailing',
    '{"Id":1,"USERID":1,"id":1},{"Id":2}',
    "{'Id':1,'USERID':1,'id':1}",
    '{"ID":"17","OWNERUSERID":"17","location":7,"tags":true,"Reputation":1.5,"ViewCount":"many"}',
    '{"USERID":"5","QUESTIONID":[1],"POSTTYPEID":99999999999999999999,"USERLOCATION":7,"QUESTIONTAGS":"|go|"}',
    '{"userlocation":"Norland","QUESTIONTAGS":{"a":[1,2]}}',
]
EDGE_CASE_PROFILES = [
    '{"id":"1"}',
    '{"id":1.0}',
    '{"id":1,"hirable":"yes"}',
    '{"id":1,"repo_list":{"id":1}}',
    '{"id":1,"repo_list":[7]}',
    '{"id":1,"commit_list":[{"repo_id":"gone"}]}',
    '{"id":1,"follower_list":"2"}',
    '{"ID":1,"login":"\\u00e9","plan":{"seats":1}}',
    '{"id":900,"login":12,"follower_list":[12345678901234567890,null,"x",true],"repo_list":[null,{}]}',
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "[]",
    "[{}]",
    "[null]",
    '["x",1]',
    '{"body":"x"}',
    '[{"body":"x"}',
    '[{"body":"x"}] trailing',
    '[{"body":"x"},{"body":7}]',
    '[{"headers":{"level":3}}]',
    '[{"headers":{"level":null}}]',
    '[{"headers":["x"]}]',
    '[{"headers":null,"body":null,"extra":1}]',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    posts = _make_rows_with_duplicates(rng, _random_post, 300)
    users = _make_rows_with_duplicates(rng, _random_user, 120)
    messages = _make_rows_with_duplicates(rng, _random_message, 240) + [
        {"record_ts": _random_timestamp(rng), "topic": topic, "msg_value": value}
        for topic in ("Users", "Question", "JOINED_STREAM")
        for value in [None, *EDGE_CASE_JSON]
    ]
    requests = _make_rows_with_duplicates(rng, _random_request, 40) + [
        {"record_ts": make_timestamp(), "payload": payload}
        for payload in EDGE_CASE_PAYLOADS
    ]
    return {
        "qa_posts": _number_rows(rng, "seq", posts),
        "qa_users": _number_rows(rng, "seq", users),
        "post_lines": _make_dump_lines(
            rng, [_to_xml_row(post, POST.names) for post in posts[:80]] + EDGE_CASE_XML
        ),
        "user_lines": _make_dump_lines(
            rng, [_to_xml_row(user, USER.names) for user in users[:40]] + EDGE_CASE_XML
        ),
        "location_lines": _make_dump_lines(
            rng,
            rng.choices(
                ["", "Norland", " Oby \r", "Südmark\r\r", "a\rb", "null"], k=30
            ),
        ),
        "topic_messages": _number_rows(rng, "seq", messages),
        "dev_profiles": _number_rows(
            rng, "line_no", _make_rows_with_duplicates(rng, _random_profile, 90)
        ),
        "profile_lines": _make_dump_lines(
            rng,
            [json.dumps(_random_profile(rng)) for _ in range(40)]
            + EDGE_CASE_JSON
            + EDGE_CASE_PROFILES,
        ),
        "log_requests": _number_rows(rng, "seq", requests),
        "map_points": _make_rows_with_duplicates(rng, _random_point, 400),
        "countries": [
            {"country": "Norland", "lat": 56.0, "lng": 10.0},
            {"country": "NORLAND", "lat": 57.0, "lng": 11.0},
            {"country": "Südmark", "lat": -20.0, "lng": -154.6875},
            {"country": "Farpole", "lat": -90.0, "lng": 0.0},
        ],
        "region_boxes": [
            {
                "region_name": "West",
                "lat_low": 0.0,
                "lat_high": 10.0,
                "lng_low": -10.0,
                "lng_high": 0.0,
            },
            {
                "region_name": "East",
                "lat_low": 0.0,
                "lat_high": 10.0,
                "lng_low": 0.0,
                "lng_high": 10.0,
            },
            {
                "region_name": "Over",
                "lat_low": 0.1,
                "lat_high": 500.0,
                "lng_low": -0.2,
                "lng_high": INFINITY,
            },
            {
                "region_name": "Inverted",
                "lat_low": 10.0,
                "lat_high": -10.0,
                "lng_low": -10.0,
                "lng_high": 10.0,
            },
        ],
    }


def _make_rows_with_duplicates(rng, make_row, count):
    rows = [make_row(rng) for _ in range(count)]
    return rows + rng.choices(rows, k=count // 5)


def _number_rows(rng, column, rows):
    sequence_numbers = rng.sample(range(-(2**40), 2**60), len(rows))
    return [{**row, column: number} for row, number in zip(rows, sequence_numbers)]


def _make_dump_lines(rng, lines):
    return _number_rows(rng, "line_no", [{"line": line} for line in lines])


def _random_user_id(rng):
    return HOT_ID if rng.random() < 1 / 3 else rng.choice([0, -5, 2**40, *range(1, 12)])


def _random_timestamp(rng):
    """Sample a timestamp from a coarse grid so that ties and exact window boundaries are common."""
    days = rng.choice([-200, -95, 0, 0, 1, 5, 7, 8, 14])
    return make_timestamp(
        days,
        minutes=rng.choice([0, 0, 30, 60, 150]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_date(rng):
    if rng.random() < 0.2:
        return rng.choice(BAD_DATES)
    return f"{rng.randint(2020, 2023)}-{rng.choice([1, 2, 4, 12]):02}-01T00:00:0{rng.randint(0, 3)}.250"


def _maybe_null(rng, value):
    return None if rng.random() < 0.12 else value


def _random_post(rng):
    return {
        "record_ts": _random_timestamp(rng),
        "id": rng.randint(0, 150),
        "post_type_id": rng.choice([1, 1, 1, 2, 2, 2, 5, None]),
        "parent_id": _maybe_null(rng, rng.randint(0, 40)),
        "accepted_answer_id": rng.choice([None, rng.randint(0, 150)]),
        "creation_date": _random_date(rng),
        "score": _maybe_null(rng, rng.randint(-2, 2)),
        "view_count": _maybe_null(rng, rng.randint(0, 50)),
        "body": rng.choice(TEXTS),
        "owner_user_id": _maybe_null(
            rng, rng.choice([_random_user_id(rng)] * 9 + [999])
        ),
        "tags": rng.choice(TAGS),
    }


def _random_user(rng):
    return {
        "record_ts": _random_timestamp(rng),
        "id": _random_user_id(rng),
        "reputation": _maybe_null(rng, rng.randint(0, 9)),
        "display_name": rng.choice(TEXTS),
        "last_access_date": _random_date(rng),
        "account_id": rng.choice([None, 0, 2**40]),
        "website_url": rng.choice([None, "", "https://site.example"]),
        "location": rng.choice(LOCATIONS + [None, "Norland"] * 3),
    }


def _to_xml_row(row, columns):
    non_null_columns = [name for name in columns if row.get(name) is not None]
    return f"  <row {' '.join(f'{attribute_name(name)}={quoteattr(str(row[name]))}' for name in non_null_columns)} />"


def _random_message(rng):
    topic = rng.choice(
        ["Users", "Question", "JOINED_STREAM", "JOINED_STREAM", "joined_stream"]
    )
    if topic.upper() == "JOINED_STREAM":
        value = {
            "USERID": _random_user_id(rng),
            "QUESTIONTAGS": rng.choice(TAGS),
            "USERLOCATION": rng.choice(LOCATIONS),
        }
    else:
        convert_case = rng.choice([str, str, str.upper, str.lower])
        row = _random_user(rng) if topic == "Users" else _random_post(rng)
        value = {
            convert_case(attribute_name(name)): field
            for name, field in row.items()
            if name != "record_ts"
        }
    return {
        "record_ts": _random_timestamp(rng),
        "topic": topic,
        "msg_key": rng.choice([None, "k"]),
        "msg_value": json.dumps(value),
    }


def _random_profile(rng):
    def random_nullable_list(make_item, max_length):
        return _maybe_null(
            rng,
            [_maybe_null(rng, make_item()) for _ in range(rng.randint(0, max_length))],
        )

    def random_follow_id():
        return rng.choice(
            [str(rng.randint(-3, 70))] * 6 + ["login", "07", "+7", " 7", "7.0"]
        )

    def random_commit():
        return {
            "repo_id": _maybe_null(rng, rng.choice([1, rng.randint(1, 9)])),
            "commit_at": _random_date(rng),
            "committer_id": _maybe_null(rng, _random_user_id(rng)),
            "author_id": _maybe_null(rng, _random_user_id(rng)),
            "message": rng.choice(TEXTS[:3] * 5 + TEXTS),
        }

    def random_repo():
        return {
            "id": _maybe_null(rng, rng.randint(1, 60)),
            "fork": rng.choice([None, False, False, True]),
            "license": rng.choice([None, "open"]),
            "language": rng.choice(LANGUAGES + ["Go"] * 4),
            "created_at": _random_date(rng),
            "full_name": rng.choice(TEXTS),
            "stargazers_count": _maybe_null(rng, rng.randint(0, 3)),
            "owner_id": _maybe_null(rng, _random_user_id(rng)),
            "size": _maybe_null(rng, rng.choice([-4, 0, 1, 2, 10**12, 10**12 + 1])),
        }

    return {
        "id": _maybe_null(rng, rng.randint(-3, 65)),
        **{
            name: rng.choice([None, True, False])
            for name in ("hirable", "is_suspicious")
        },
        **{
            name: _maybe_null(rng, rng.randint(-1, 4))
            for name in ("public_repos", "followers", "following", "commits")
        },
        **{name: rng.choice(TEXTS) for name in ("login", "bio", "company")},
        "location": rng.choice(LOCATIONS),
        "created_at": _random_date(rng),
        "follower_list": random_nullable_list(random_follow_id, 2),
        "following_list": random_nullable_list(random_follow_id, 4),
        "commit_list": random_nullable_list(random_commit, 14),
        "repo_list": random_nullable_list(random_repo, 8),
    }


def _random_request(rng):
    def random_event():
        headers = {
            "basename": rng.choice(
                [
                    None,
                    "",
                    "a.log",
                    "A.log",
                    "../../up",
                    "übung.log",
                    "x=1/%2F",
                    "long" * 100,
                ]
            ),
            "Host": "ignored",
            "level": rng.choice([None, "ERROR", "error", "INFO", "ERROR "]),
            "timestamp": rng.choice(
                [
                    None,
                    "0",
                    "1710037800000",
                    "9999999999999",
                    "17100378000000",
                    "-1",
                    "1\n",
                ]
            ),
        }
        return {
            "headers": {k: v for k, v in headers.items() if v is not None},
            "body": rng.choice(TEXTS),
        }

    return {
        "record_ts": _random_timestamp(rng),
        "payload": json.dumps([random_event() for _ in range(rng.randint(0, 4))]),
    }


def _random_point(rng):
    def random_coordinate(limit):
        if rng.random() < 0.7:
            return rng.randint(-5, 6) / 8 + rng.choice([0.0, 0.01])
        return rng.choice(
            [
                None,
                NAN,
                0.0,
                10.0,
                limit,
                -limit,
                limit + 20,
                rng.uniform(-limit, limit),
            ]
        )

    return {
        "point_id": rng.randint(0, 300),
        "record_ts": _random_timestamp(rng),
        "lat": random_coordinate(90.0),
        "lng": random_coordinate(180.0),
        "weight": rng.choice([None, None, 0.5, 3.0, 5000.0, 0.0, -1.0, NAN, INFINITY]),
        "language": rng.choice(LANGUAGES),
    }
