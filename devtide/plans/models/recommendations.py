"""Recommend languages based on co-occurrence with the languages a developer already uses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.operators.cooccurrence import (
    count_pairs,
    to_bidirectional_edges,
    single_item_counts,
)
from devtide.operators.ranking import top_overall, top_per_group
from devtide.operators.skew_join import find_hot_keys, skew_join
from devtide.plans.models.training import held_out
from devtide.plans.profiles.crawl import get_latest_profiles, project_list_fields
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table

NUM_RECOMMENDATIONS = 3
# Smoothing pseudocount of average users added to each language, so rare languages fall back to overall popularity.
PRIOR_USERS = 20


def get_known_languages(profiles: DataFrame) -> DataFrame:
    """Return `id` and the sorted `known` languages for each profile with at least one language.

    For held-out profiles with multiple languages, the newest repository's language is withheld for evaluation.
    """

    def has_id_and_language(repo: Column) -> Column:
        return repo["id"].isNotNull() & repo["language"].isNotNull()

    latest_profiles = get_latest_profiles(
        profiles,
        F.filter(
            project_list_fields("repo_list", "id", "language"), has_id_and_language
        ).alias("repos"),
    )
    languages = F.sort_array(F.array_distinct("repos.language"))
    newest_first_keys = F.transform(
        "repos", lambda repo: repo.withField("id", F.bitwise_not(repo["id"]))
    )
    should_withhold = held_out(F.col("profile_id")) & (F.size(languages) > 1)
    known_languages = F.when(
        should_withhold,
        F.array_remove(languages, F.array_min(newest_first_keys)["language"]),
    ).otherwise(languages)
    return latest_profiles.filter(F.size("repos") > 0).select(
        F.col("profile_id").alias("id"), known_languages.alias("known")
    )


def recommend_languages(
    developers: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top `k` new languages per developer. `developers` (`id`, `known`) is scanned multiple times.

    A candidate's score is the smoothed share of a known language's users who also use it, averaged over the known
    languages. Without co-occurrence the score depends only on popularity, so only co-occurring languages and the few
    most popular need to be scored. Scores are computed once per distinct set of known languages.
    """
    num_developers, max_known_languages = (
        developers.agg(F.count("*"), F.max(F.size("known"))).fillna(0).first()
    )
    pair_counts = materialize(count_pairs(developers, "known"), "language-pairs")
    user_counts = single_item_counts(pair_counts, "language", "users")
    popular_languages = top_overall(
        user_counts, [F.desc("users"), "language"], max_known_languages + k
    ).select("place", "language")

    source_weights = (
        developers.select("known")
        .distinct()
        .withColumn("src", F.explode("known"))
        .transform(skew_join, user_counts.toDF("src", "users"), "src")
        .select(
            "known",
            "src",
            (1 / ((F.col("users") + PRIOR_USERS) * F.size("known"))).alias("vote"),
        )
    )
    prior_weights = source_weights.groupBy("known").agg(
        (PRIOR_USERS * F.sum("vote")).alias("prior_weight")
    )
    scored_candidates = (
        _generate_candidates(
            source_weights, to_bidirectional_edges(pair_counts), popular_languages, k
        )
        .transform(skew_join, user_counts, "language")
        .join(prior_weights, "known")
        .withColumn(
            "score",
            F.round(
                F.col("share")
                + F.col("prior_weight") * F.col("users") / max(num_developers, 1),
                12,
            ),
        )
    )
    top_candidates = top_per_group(
        scored_candidates, ["known"], [F.desc("score"), "language"], k
    )
    recommendations = skew_join(
        developers,
        top_candidates,
        "known",
        hot=find_hot_keys(developers.select("known")),
    )
    return recommendations.select("id", "place", "language", "score")


def _generate_candidates(
    source_weights: DataFrame, edges: DataFrame, popular_languages: DataFrame, k: int
) -> DataFrame:
    """Return co-occurring and at least `k` popular new languages per `known` set, with weighted co-occurrence sums."""
    cooccurrence_candidates = skew_join(source_weights, edges, "src").select(
        "known",
        F.col("dst").alias("language"),
        (F.col("vote") * F.col("weight")).alias("share"),
    )
    ranks = (
        source_weights.select("known")
        .distinct()
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.size("known") + k)))
    )
    popularity_candidates = skew_join(ranks, popular_languages, "place").select(
        "known", "language", F.lit(0.0).alias("share")
    )
    return (
        cooccurrence_candidates.unionByName(popularity_candidates)
        .filter(~F.array_contains("known", F.col("language")))
        .groupBy("known", "language")
        .agg(F.sum("share").alias("share"))
    )


def language_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three new languages each developer is most likely to adopt, ranked by score."""
    developers = get_known_languages(read_table(spark, data_dir, "dev_profiles"))
    return recommend_languages(materialize(developers, "known-languages"))
