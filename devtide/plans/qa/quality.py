"""Data quality reports for the Q&A inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from devtide.functions.text import decimal_integer
from devtide.functions.xml_rows import parse_attributes, is_row_line
from devtide.operators.skew_join import skew_join
from devtide.plans.qa.feeds import (
    get_latest_records,
    find_hot_question_keys,
    is_answer,
    is_question,
)
from devtide.schemas import ANSWER_TYPE, LONG, POST, QUESTION_TYPE, USER, attribute_name
from devtide.sources.tables import read_table


def profile_attributes(lines: DataFrame, schema: StructType) -> DataFrame:
    """For each attribute of an XML dump, count usable values and break down unusable ones by reason."""
    names = [attribute_name(name) for name in schema.names]
    records = lines.filter(is_row_line(F.col("line"))).select(
        parse_attributes(F.col("line"), names).alias("record")
    )

    def classify_attribute(name: str, field: StructField) -> Column:
        text = F.col("record")[name]
        state = (
            F.when(F.col("record").isNull(), "in_bad_record")
            .when(text.isNull(), "absent")
            .when(text == "", "empty")
            .when(
                decimal_integer(text).isNull() & F.lit(field.dataType == LONG),
                "not_a_number",
            )
            .otherwise("usable")
        )
        return F.struct(F.lit(name).alias("attribute"), state.alias("state"))

    states = records.select(F.inline(F.array(*map(classify_attribute, names, schema))))
    state_names = ("usable", "absent", "empty", "not_a_number", "in_bad_record")
    return states.groupBy("attribute").agg(
        *(F.count_if(F.col("state") == name).alias(name) for name in state_names)
    )


def dump_attribute_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per XML dump and attribute, how many values would load as nulls or zeros."""

    def profile_dump(dump_name: str, table: str, schema: StructType) -> DataFrame:
        return profile_attributes(read_table(spark, data_dir, table), schema).select(
            F.lit(dump_name).alias("dump"), "*"
        )

    return profile_dump("posts", "post_lines", POST).unionByName(
        profile_dump("users", "user_lines", USER)
    )


def post_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of parent and accepted-answer links, which answer statistics rely on."""
    feed = read_table(spark, data_dir, "qa_posts")
    posts = get_latest_records(feed, "post_type_id", "parent_id", "accepted_answer_id")
    target_id = F.when(is_question(), F.col("accepted_answer_id")).when(
        is_answer(), F.col("parent_id")
    )
    links = posts.select("id", "post_type_id", target_id.alias("target")).dropna(
        subset="target"
    )
    targets = posts.select("id", "post_type_id", "parent_id").toDF(
        "target", "target_type", "target_parent"
    )

    expected_type = F.when(is_question(), ANSWER_TYPE).otherwise(QUESTION_TYPE)
    link_status = (
        F.when(F.col("found").isNull(), "missing")
        .when(~F.col("target_type").eqNullSafe(expected_type), "wrong_type")
        .when(
            is_question() & ~F.col("target_parent").eqNullSafe(F.col("id")),
            "other_thread",
        )
        .otherwise("sound")
    )
    return (
        skew_join(
            links,
            targets.withColumn("found", F.lit(True)),
            "target",
            how="left",
            hot=find_hot_question_keys(feed),
        )
        .groupBy(
            F.when(is_question(), "accepted_answer").otherwise("parent").alias("link"),
            link_status.alias("verdict"),
        )
        .agg(F.count("*").alias("posts"), F.min("id").alias("example_id"))
    )
