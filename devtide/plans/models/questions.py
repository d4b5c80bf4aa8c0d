"""Question-level classifiers."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import millisecond_time
from devtide.functions.text import tag_occurrences, tag_set, strip_html, words
from devtide.operators.token_classifier import predict_labels
from devtide.plans.models.training import held_out, with_probability
from devtide.plans.qa.feeds import get_latest_questions
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

# Features are hashed into this many buckets, so the model size does not depend on the number of tags.
_NUM_HASH_FEATURES = 2**14


def question_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's first tag from its body tokens, so that untagged questions can be counted too."""
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"), "tags", "body"
    ).select(
        "id",
        held_out(F.col("id")),
        F.get(tag_occurrences(F.col("tags")), 0).alias("label"),
        F.array_distinct(words(strip_html(F.col("body")))).alias("tokens"),
    )
    questions = materialize(questions, "question-words")
    predictions = predict_labels(
        questions.filter(~F.col("held_out")).dropna(subset="label"), questions
    )
    return (
        questions.drop("tokens")
        .join(predictions, "id")
        .toDF("id", "held_out", "first_tag", "predicted_tag")
    )


def build_question_features() -> Column:
    """Encode the features available at question creation as `name=value` strings. Nulls form their own category."""
    body = F.col("body")
    created_at = millisecond_time(F.col("creation_date"))
    tags = F.coalesce(tag_set(F.col("tags")), F.array())

    def to_log_bucket(count: Column) -> Column:
        return F.floor(2 * F.log1p(count))

    features = {
        "code": body.contains("<code>"),
        "link": body.contains("<a "),
        "question_mark": body.contains("?"),
        "words": to_log_bucket(F.size(words(strip_html(body)))),
        "paragraphs": to_log_bucket(F.regexp_count(body, F.lit("<p>"))),
        "tags": F.size(tags),
        "weekday": F.dayofweek(created_at),
        "daytime": F.floor(F.hour(created_at) / 4),
    }
    feature_tokens = F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
    return F.concat(
        feature_tokens, F.transform(tags, lambda tag: F.concat(F.lit("tag="), tag))
    )


def accepted_answer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's probability of getting an accepted answer from its body, tags and creation time."""
    has_accepted_answer = F.col("accepted_answer_id").isNotNull().alias("accepted")
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"),
        has_accepted_answer,
        "body",
        "tags",
        "creation_date",
    )
    tokens_df = questions.select(
        "id",
        held_out(F.col("id")),
        "accepted",
        build_question_features().alias("traits"),
    )
    hashing_tf = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(materialize(tokens_df, "question-traits"))
    return with_probability(features_df, "accepted", 0.001).select(
        "id", "held_out", "accepted", "score"
    )
