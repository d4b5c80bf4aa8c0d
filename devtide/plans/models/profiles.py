"""Classifiers for profiles and their repositories."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.dates import leading_date
from devtide.functions.text import words
from devtide.operators.token_classifier import predict_labels
from devtide.plans.models.training import held_out, with_probability
from devtide.plans.profiles.crawl import get_latest_profiles, get_latest_repos
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table


def build_suspicion_features() -> dict[str, Column]:
    """Build numeric features from a profile's activity, popularity, self-reported fields and account age."""

    def log_scale(count: Column) -> Column:
        return F.log1p(F.greatest(count, F.lit(0)))

    count_cols = ("followers", "following", "public_repos", "public_gists", "commits")
    text_cols = ("name", "company", "blog", "location", "email", "bio")
    features = {
        **{f"log_{name}": log_scale(F.col(name)) for name in count_cols},
        **{f"has_{name}": F.col(name) != "" for name in text_cols},
        "bio_has_link": F.col("bio").rlike("(?i)https?://|www\\."),
        "login_has_serial_number": F.col("login").rlike(r"\p{L}\d{3,}\z"),
        "follow_excess": F.greatest(
            log_scale(F.col("following")) - log_scale(F.col("followers")), F.lit(0.0)
        ),
        "states_hirable": F.col("hirable").isNotNull(),
        "is_person": F.col("type") == "User",
        "log_original_repos": log_scale(
            F.array_size(F.filter("repo_list.fork", lambda is_fork: ~is_fork))
        ),
        "log_best_stars": log_scale(F.array_max("repo_list.stargazers_count")),
        "log_active_days": log_scale(
            F.date_diff(
                leading_date(F.col("updated_at")), leading_date(F.col("created_at"))
            )
        ),
    }
    return {
        name: F.coalesce(expr.cast("double"), F.lit(0.0))
        for name, expr in features.items()
    }


def suspicious_profile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each profile's probability of being suspicious with a model trained on labelled profiles."""
    features = build_suspicion_features()
    profiles = get_latest_profiles(
        read_table(spark, data_dir, "dev_profiles"),
        "id",
        held_out(F.col("id")),
        "is_suspicious",
        *(expr.alias(name) for name, expr in features.items()),
    )
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(materialize(profiles, "signals"))
    return with_probability(features_df, "is_suspicious", 0.001).select(
        "id", "held_out", "is_suspicious", "score"
    )


def repo_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's language from its owner and the tokens in its name and description."""
    profile_repos = get_latest_repos(
        read_table(spark, data_dir, "dev_profiles"),
        "id",
        "language",
        "full_name",
        "description",
        "owner_id",
    )
    repos = (
        profile_repos.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.min("language").alias("label"),
            F.max("full_name").alias("full_name"),
            F.max("description").alias("description"),
            F.min(F.coalesce("owner_id", "profile_id")).alias("owner"),
        )
    )
    text = F.concat_ws(" ", F.substring_index("full_name", "/", -1), "description")
    tokens = F.array_union(words(text), F.array(F.concat(F.lit("owner:"), "owner")))
    repos = materialize(
        repos.select("id", held_out(F.col("id")), "label", tokens.alias("tokens")),
        "repo-tokens",
    )
    predictions = predict_labels(
        repos.filter(~F.col("held_out")).dropna(subset="label"), repos
    )
    return (
        repos.drop("tokens")
        .join(predictions, "id")
        .toDF("repo_id", "held_out", "language", "predicted_language")
    )
