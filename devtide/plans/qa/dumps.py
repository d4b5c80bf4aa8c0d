"""Reading the XML dumps of posts and users, and converting their records to messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from devtide.operators.ranking import last_rows
from devtide.operators.scans import number_rows
from devtide.plans.qa.feeds import is_question
from devtide.schemas import LONG, POST, USER, attribute_name
from devtide.sources.dumps import is_ok, parse_xml_records
from devtide.sources.tables import read_table
from devtide.sources.topics import QUARANTINE_TOPIC, to_messages

# Number of lines read from the end of a dump per load.
LOAD_SIZE = 100_000
# User fields omitted from a message when they are 0 or empty.
OPTIONAL_USER_FIELDS = ("account_id", "website_url", "location")


def fill_defaults(records: DataFrame, schema: StructType) -> DataFrame:
    """Fill null numbers with 0 and null strings with '', for consumers that expect every field."""
    return records.fillna({field.name: _get_default_value(field) for field in schema})


def serialize_record(schema: StructType, optional_fields: Sequence[str] = ()) -> Column:
    """Serialize a record as JSON keyed by attribute name, omitting nulls and `optional_fields` that are 0 or empty."""

    def to_json_field(field: StructField) -> Column:
        value = (
            F.nullif(field.name, F.lit(_get_default_value(field)))
            if field.name in optional_fields
            else F.col(field.name)
        )
        return value.alias(attribute_name(field.name))

    return F.to_json(
        F.struct(*map(to_json_field, schema)), {"ignoreNullFields": "true"}
    )


def build_post_messages(
    records: DataFrame, question_topic: str, other_topic: str
) -> DataFrame:
    """Convert parsed posts to messages: questions go to `question_topic`, the rest (even null types) to `other_topic`."""
    return _build_record_messages(
        records,
        F.when(is_question(), question_topic).otherwise(other_topic),
        serialize_record(POST),
    )


def build_user_messages(records: DataFrame, topic: str) -> DataFrame:
    """Convert parsed user records to messages."""
    return _build_record_messages(
        records, F.lit(topic), serialize_record(USER, OPTIONAL_USER_FIELDS)
    )


def _build_record_messages(
    records: DataFrame, topic: Column, value: Column
) -> DataFrame:
    """Build messages, routing raw malformed lines to the quarantine topic so one commit covers valid and invalid records."""
    return to_messages(
        records,
        topic=F.when(is_ok(), topic).otherwise(QUARANTINE_TOPIC),
        msg_value=F.when(is_ok(), value).otherwise(F.col("line")),
        headers=F.when(~is_ok(), F.create_map(F.lit("source"), "source")),
    )


def _get_default_value(field: StructField) -> int | str:
    return 0 if field.dataType == LONG else ""


def zip_locations(users: DataFrame, location_lines: DataFrame) -> DataFrame:
    """Join users to locations by row number counted from the end. Unmatched users get a null location.

    Both inputs must have the `split` and `place` columns from `read_lines`, and each is read twice.
    """

    def with_reverse_row_number(df: DataFrame) -> DataFrame:
        return number_rows(df, ["place"], F.col("split"), "from_end", descending=True)

    locations = with_reverse_row_number(location_lines).select(
        "from_end", F.rtrim("line", F.lit("\r\n")).alias("location")
    )
    return (
        with_reverse_row_number(users.drop("location"))
        .join(locations, "from_end", "left")
        .select(*users.columns)
    )


def posts_xml_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the post dump into typed rows. Malformed records are flagged, or fail the job if `strict`."""
    return parse_xml_records(
        read_table(spark, data_dir, "post_lines"), POST, strict
    ).drop("line")


def users_xml_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the user dump into typed rows. Malformed records are flagged, or fail the job if `strict`."""
    return parse_xml_records(
        read_table(spark, data_dir, "user_lines"), USER, strict
    ).drop("line")


def last_n_records(spark: SparkSession, data_dir: str, n: int = LOAD_SIZE) -> DataFrame:
    """Return one load batch from the post dump: its last `n` lines, numbered from the end."""
    return last_rows(read_table(spark, data_dir, "post_lines"), "line_no", n).select(
        "line_no", "from_end", "line"
    )
