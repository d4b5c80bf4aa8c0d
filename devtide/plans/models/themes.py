"""Topic modeling of question bodies with latent Dirichlet allocation (LDA), without using tags."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import parse_leading_month, month_start
from devtide.functions.text import strip_html, words
from devtide.operators.ranking import top_per_group
from devtide.operators.skew_join import skew_join
from devtide.operators.topic_model import with_topic_distribution
from devtide.plans.models.training import SEED
from devtide.plans.qa.feeds import get_latest_questions
from devtide.sources.scratch import Scratch, materialize
from devtide.sources.tables import read_table

NUM_THEMES = 12
WORDS_PER_THEME = 8

# Every task holds the model's topics-by-features matrix, so words are hashed into a fixed number of features.
_NUM_HASH_FEATURES = 2**16
_TRAINING_ITERATIONS = 20


def question_topics(
    spark: SparkSession, data_dir: str, themes: int = NUM_THEMES
) -> DataFrame:
    """Return per topic and month the top words, the number of questions where it is dominant, and its share of the text.

    Each month's shares sum to 1. Questions with no words other than those found in every question get a null `theme`.
    """
    month = F.coalesce(
        parse_leading_month(F.col("creation_date")), month_start(F.col("record_ts"))
    ).alias("month_start")
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"), month, "body"
    )
    with Scratch(spark, "question-words") as scratch:
        documents = scratch.save(
            questions.select(
                "month_start", words(strip_html(F.col("body"))).alias("words")
            )
        )
        distributions = materialize(
            with_theme_distribution(documents, themes), "theme-mixes"
        )
    monthly_topics = _compute_monthly_shares(distributions).join(
        _get_top_words(distributions, themes), "theme", "left"
    )
    top_words = F.when(F.col("theme").isNotNull(), F.coalesce("top_words", F.lit("")))
    return monthly_topics.select(
        "theme", top_words.alias("top_words"), "month_start", "questions", "month_share"
    )


def with_theme_distribution(documents: DataFrame, themes: int) -> DataFrame:
    """Add the topic distribution `mix` to documents that have a `words` column.

    All words are used, weighted by inverse document frequency. Each training iteration scales with the full table.
    """
    if documents.isEmpty():
        return documents.withColumn("mix", F.array_repeat(F.lit(0.0), themes))
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="features"),
    ]
    tfidf = (
        Pipeline(stages=stages)
        .fit(documents)
        .transform(documents)
        .select(*documents.columns, "features")
    )
    return with_topic_distribution(
        tfidf, "features", themes, _TRAINING_ITERATIONS, SEED
    )


def _get_top_words(distributions: DataFrame, themes: int) -> DataFrame:
    """Return each topic's most distinctive words: those frequent in it, and more frequent than in other topics."""
    topic_sums = F.array(*(F.sum(F.col("mix")[topic]) for topic in range(themes)))
    weights = (
        distributions.select(F.explode(F.array_distinct("words")).alias("word"), "mix")
        .groupBy("word")
        .agg(F.count("*").alias("questions"), topic_sums.alias("weights"))
        .select("word", "questions", F.posexplode("weights").alias("theme", "weight"))
    )
    shares = (
        distributions.select(F.posexplode("mix").alias("theme", "part"))
        .groupBy("theme")
        .agg(F.avg("part").alias("share"))
    )
    relevance = F.col("weight") * F.log(
        F.try_divide("weight", F.col("questions") * F.col("share"))
    )
    scored_words = (
        skew_join(weights, shares, "theme")
        .withColumn("marking", relevance)
        .filter(F.col("marking") > 0)
    )
    top_words = top_per_group(
        scored_words, ["theme"], [F.desc("marking"), "word"], WORDS_PER_THEME
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )


def _compute_monthly_shares(distributions: DataFrame) -> DataFrame:
    max_weight = F.array_max("mix")
    topic_weights = distributions.select(
        "month_start",
        F.when(max_weight > 0, F.array_position("mix", max_weight) - 1).alias(
            "main_theme"
        ),
        F.posexplode_outer(F.when(max_weight > 0, F.col("mix"))).alias("theme", "part"),
    )
    totals = topic_weights.groupBy("month_start", "theme").agg(
        F.count_if(F.col("theme").eqNullSafe(F.col("main_theme"))).alias("questions"),
        F.sum(F.coalesce("part", F.lit(1.0))).alias("part"),
    )
    return totals.withColumn(
        "month_share",
        F.col("part") / F.sum("part").over(Window.partitionBy("month_start")),
    )
