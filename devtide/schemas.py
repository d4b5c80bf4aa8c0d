"""Explicit schemas for all record types. Schemas are never inferred.

Columns are snake_case throughout the library; other naming conventions appear only in files and messages.
"""

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map field names to data types, for extending a schema with `build_struct`."""
    return {field.name: field.dataType for field in schema}


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def rename_fields(schema: StructType, rename: Callable[[str], str]) -> StructType:
    """Return a schema with `rename` applied to each field name."""
    return build_struct(**{rename(field.name): field.dataType for field in schema})


def attribute_name(column: str) -> str:
    """Return a column's name in XML dumps and post and user messages, e.g. owner_user_id -> OwnerUserId."""
    return "".join(word.capitalize() for word in column.split("_"))


def joined_key(column: str) -> str:
    """Return a column's JSON key in joined messages, e.g. user_location -> USERLOCATION."""
    return column.replace("_", "").upper()


POST = build_struct(
    id=LONG,
    post_type_id=LONG,
    parent_id=LONG,
    accepted_answer_id=LONG,
    creation_date=TEXT,
    score=LONG,
    view_count=LONG,
    body=TEXT,
    owner_user_id=LONG,
    owner_display_name=TEXT,
    last_editor_user_id=LONG,
    last_editor_display_name=TEXT,
    last_edit_date=TEXT,
    last_activity_date=TEXT,
    answer_count=LONG,
    comment_count=LONG,
    favorite_count=LONG,
    community_owned_date=TEXT,
    content_license=TEXT,
    tags=TEXT,
)

# Values of post_type_id.
QUESTION_TYPE = 1
ANSWER_TYPE = 2

USER = build_struct(
    id=LONG,
    reputation=LONG,
    creation_date=TEXT,
    display_name=TEXT,
    last_access_date=TEXT,
    about_me=TEXT,
    views=LONG,
    up_votes=LONG,
    down_votes=LONG,
    account_id=LONG,
    website_url=TEXT,
    location=TEXT,
)

# Input and output schemas of the user/question join.
JOIN_QUESTION = select_fields(
    POST, "id", "post_type_id", "creation_date", "view_count", "owner_user_id", "tags"
)
JOIN_USER = select_fields(USER, "id", "reputation", "last_access_date", "location")
JOINED = build_struct(
    user_id=LONG,
    question_id=LONG,
    post_type_id=LONG,
    question_creation_date=TEXT,
    question_view_count=LONG,
    question_tags=TEXT,
    user_reputation=LONG,
    user_last_access_date=TEXT,
    user_location=TEXT,
)

COMMIT = build_struct(
    repo_id=LONG,
    repo_owner_id=LONG,
    commit_at=TEXT,
    committer_id=LONG,
    message=TEXT,
    repo_description=TEXT,
    generate_at=TEXT,
    author_id=LONG,
    repo_name=TEXT,
)

REPO = build_struct(
    fork=BOOL,
    license=TEXT,
    has_wiki=BOOL,
    description=TEXT,
    language=TEXT,
    default_branch=TEXT,
    created_at=TEXT,
    forks_count=LONG,
    updated_at=TEXT,
    pushed_at=TEXT,
    full_name=TEXT,
    open_issues=LONG,
    stargazers_count=LONG,
    owner_id=LONG,
    id=LONG,
    size=LONG,
)

PROFILE = build_struct(
    hirable=BOOL,
    public_repos=LONG,
    is_suspicious=BOOL,
    updated_at=TEXT,
    id=LONG,
    blog=TEXT,
    followers=LONG,
    location=TEXT,
    follower_list=ArrayType(TEXT),
    type=TEXT,
    commit_list=ArrayType(COMMIT),
    bio=TEXT,
    commits=LONG,
    company=TEXT,
    following_list=ArrayType(TEXT),
    public_gists=LONG,
    name=TEXT,
    created_at=TEXT,
    email=TEXT,
    following=LONG,
    login=TEXT,
    repo_list=ArrayType(REPO),
)

# Metadata on every feed row: arrival sequence number and send timestamp.
ARRIVAL = build_struct(seq=LONG, record_ts=UTC_TIME)

# `topic` is last because stored topics are partitioned by it, and Spark puts partition columns last.
MESSAGE = build_struct(
    **get_field_types(ARRIVAL),
    msg_key=TEXT,
    msg_value=TEXT,
    headers=MapType(TEXT, TEXT),
    topic=TEXT
)

DUMP_LINE = build_struct(line_no=LONG, line=TEXT)

TABLES = {
    "qa_posts": build_struct(**get_field_types(ARRIVAL), **get_field_types(POST)),
    "qa_users": build_struct(**get_field_types(ARRIVAL), **get_field_types(USER)),
    "post_lines": DUMP_LINE,
    "user_lines": DUMP_LINE,
    "location_lines": DUMP_LINE,
    "topic_messages": MESSAGE,
    "dev_profiles": build_struct(line_no=LONG, **get_field_types(PROFILE)),
    "profile_lines": DUMP_LINE,
    "log_requests": build_struct(**get_field_types(ARRIVAL), payload=TEXT),
    "map_points": build_struct(
        point_id=LONG,
        record_ts=UTC_TIME,
        lat=DOUBLE,
        lng=DOUBLE,
        weight=DOUBLE,
        language=TEXT,
    ),
    "countries": build_struct(country=TEXT, lat=DOUBLE, lng=DOUBLE),
    "region_boxes": build_struct(
        region_name=TEXT,
        lat_low=DOUBLE,
        lat_high=DOUBLE,
        lng_low=DOUBLE,
        lng_high=DOUBLE,
    ),
}
