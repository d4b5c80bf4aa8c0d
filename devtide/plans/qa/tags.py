"""Question tag usage and trends."""

from datetime import timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devtide.functions.dates import parse_leading_month, month_number
from devtide.functions.text import tag_set
from devtide.operators.ranking import top_overall
from devtide.operators.skew_join import skew_join
from devtide.plans.maps.countries import with_country
from devtide.plans.qa.feeds import (
    explode_distinct_tags,
    get_latest_questions,
    get_latest_records,
    get_first_question_versions,
)
from devtide.schemas import DOUBLE, INT, LONG, TEXT, build_struct
from devtide.session import shuffle_partitions
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

RISING_PERIOD = timedelta(days=90)
RISING_TAGS = 50
# Additive smoothing for both counts in the growth ratio, so low-volume jumps (e.g. 1 to 5) do not dominate.
GROWTH_DAMPING = 10

# A frequent tag set must meet both a relative (1 in N questions) and an absolute support threshold.
MIN_SUPPORT_ONE_IN = 1000
MIN_SUPPORT_COUNT = 2
TAG_SET = build_struct(
    tag_set=TEXT, set_size=INT, questions=LONG, support=DOUBLE, lift=DOUBLE
)

VIEW_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _materialize_tag_counts(questions: DataFrame, period_col: str) -> DataFrame:
    """Materialize question counts per period and `tag`. The row with a null tag holds the period total."""
    tags_with_null = F.array_append(
        F.coalesce(tag_set(F.col("tags")), F.array()), F.lit(None).cast("string")
    )
    counts = (
        questions.withColumn("tag", F.explode(tags_with_null))
        .groupBy("tag", period_col)
        .count()
    )
    return materialize(counts.withColumnRenamed("count", "questions"), "tag-tallies")


def tag_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per tag and month, with monthly share, previous month's count and rolling three-month total."""
    month = parse_leading_month(F.col("creation_date")).alias("month_start")
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"), "tags", month
    ).dropna(subset="month_start")
    monthly_counts = _materialize_tag_counts(questions, "month_start")
    month_totals = monthly_counts.filter(F.col("tag").isNull()).select(
        "month_start", F.col("questions").alias("all_questions")
    )
    tag_counts = monthly_counts.dropna(subset="tag")
    month_window = Window.partitionBy("tag").orderBy(month_number(F.col("month_start")))
    return skew_join(tag_counts, month_totals, "month_start").select(
        "tag",
        "month_start",
        "questions",
        (F.col("questions") / F.col("all_questions")).alias("month_share"),
        F.coalesce(
            F.sum("questions").over(month_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("previous_questions"),
        F.sum("questions")
        .over(month_window.rangeBetween(-2, 0))
        .alias("three_month_questions"),
    )


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 tags by question growth, comparing the feed's last 90 days with the previous 90."""
    posts = read_table(spark, data_dir, "qa_posts")
    questions = get_first_question_versions(
        posts, "tags", F.to_date("record_ts").alias("day")
    )
    daily_counts = _materialize_tag_counts(questions, "day")
    age_days = F.date_diff(daily_counts.agg(F.max("day")).scalar(), "day")
    recent_count = F.sum(
        F.when(F.col("age") < RISING_PERIOD.days, F.col("questions")).otherwise(0)
    )
    tag_growth = (
        daily_counts.withColumn("age", age_days)
        .filter(F.col("tag").isNotNull() & (F.col("age") < 2 * RISING_PERIOD.days))
        .groupBy("tag")
        .agg(
            recent_count.alias("recent"),
            (F.sum("questions") - recent_count).alias("earlier"),
        )
        .filter(F.col("recent") > 0)
        .withColumn(
            "growth",
            (F.col("recent") + GROWTH_DAMPING) / (F.col("earlier") + GROWTH_DAMPING),
        )
    )
    top_tags = top_overall(
        tag_growth, [F.desc("growth"), F.desc("recent"), "tag"], RISING_TAGS
    )
    return top_tags.select("place", "tag", "recent", "earlier", "growth")


def country_tag_specialities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per country and tag, with a location quotient (above 1 if the tag exceeds its global share)."""
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"), "owner_user_id", "tags"
    )
    users = get_latest_records(read_table(spark, data_dir, "qa_users"), "location")
    owners = with_country(users, read_table(spark, data_dir, "countries")).select(
        "id", "country"
    )
    by_owner = (
        explode_distinct_tags(questions)
        .groupBy(F.col("owner_user_id").alias("id"), "tag")
        .count()
    )
    counts = (
        by_owner.join(owners, "id")
        .groupBy("country", "tag")
        .agg(F.sum("count").alias("questions"))
    )
    counts = materialize(counts, "country-tags")

    global_total = counts.agg(F.sum("questions")).scalar()
    country_totals = counts.groupBy("country").agg(
        F.sum("questions").cast("double").alias("in_country")
    )
    tag_total = F.sum("questions").over(Window.partitionBy("tag"))
    quotient = (
        F.col("questions").cast("double")
        * global_total
        / (F.col("in_country") * tag_total)
    )
    return skew_join(counts, country_totals, "country").select(
        "country", "tag", "questions", quotient.alias("quotient")
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of question view counts per tag, using mergeable quantile summaries."""
    questions = get_latest_questions(
        read_table(spark, data_dir, "qa_posts"), "tags", "view_count"
    )
    quantiles = F.percentile_approx(
        "view_count", list(VIEW_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        explode_distinct_tags(questions.dropna(subset="view_count"))
        .groupBy("tag")
        .agg(F.count("*").alias("questions"), quantiles.alias("quantiles"))
        .select(
            "tag",
            "questions",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(VIEW_QUANTILES)
            )
        )
    )


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent tag sets (technology stacks) of any size, with their support and lift."""
    questions = get_latest_questions(read_table(spark, data_dir, "qa_posts"), "tags")
    baskets = questions.select(tag_set(F.col("tags")).alias("items")).filter(
        F.size("items") > 0
    )
    baskets = materialize(baskets, "tag-baskets")
    total = baskets.count()
    if total < MIN_SUPPORT_COUNT:
        return spark.createDataFrame([], TAG_SET).limit(0)

    # FP-growth requires ceil(minSupport * total) questions; subtract 0.5 so rounding cannot raise the threshold.
    min_count = max(MIN_SUPPORT_COUNT, -(-total // MIN_SUPPORT_ONE_IN))
    model = FPGrowth(
        minSupport=(min_count - 0.5) / total, numPartitions=shuffle_partitions(spark)
    ).fit(baskets)
    itemsets = model.freqItemsets.select(
        F.array_join(F.sort_array("items"), "|").alias("tag_set"), "items", "freq"
    )

    tag_supports = (
        baskets.select(F.explode("items").alias("tag"))
        .groupBy("tag")
        .agg(F.count("*") / total)
    )
    itemset_tags = skew_join(
        itemsets.withColumn("tag", F.explode("items")),
        tag_supports.toDF("tag", "tag_support"),
        "tag",
    )
    support = F.max("freq") / total
    return itemset_tags.groupBy("tag_set").agg(
        F.count("*").cast("int").alias("set_size"),
        F.max("freq").alias("questions"),
        support.alias("support"),
        (support / F.product("tag_support")).alias("lift"),
    )
