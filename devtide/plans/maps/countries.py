"""Developer aggregates by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.mercator import Viewport
from devtide.functions.text import stated_country
from devtide.operators.ranking import top_per_group
from devtide.operators.skew_join import skew_join
from devtide.plans.maps.heat import filter_to_viewport, with_intensity
from devtide.plans.profiles.crawl import (
    LIST_SEPARATOR,
    get_latest_profiles,
    get_profile_languages,
)
from devtide.plans.qa.feeds import get_latest_records
from devtide.sources.files import replace_output
from devtide.sources.scratch import new_folder
from devtide.sources.tables import read_table

LANGUAGES_PER_COUNTRY = 3


def with_country(df: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """Add `country` by case-insensitive lookup of the `location` suffix. Use a "left" join to keep unmatched rows."""
    country_lookup = countries.groupBy(F.lower("country").alias("folded")).agg(
        F.min("country").alias("country")
    )
    keyed_df = df.withColumn("folded", F.lower(stated_country(F.col("location"))))
    return skew_join(keyed_df, country_lookup, "folded", how=how).drop("folded")


def count_by_country(
    df: DataFrame, countries: DataFrame, *group_cols: str
) -> DataFrame:
    """Count rows per `country` and `group_cols`, pre-aggregating by location to shrink the lookup join's input."""
    location_counts = df.groupBy("location", *group_cols).count()
    return (
        with_country(location_counts, countries)
        .groupBy("country", *group_cols)
        .agg(F.sum("count").alias("count"))
    )


def summarise_countries(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each `country` with its `developers` count and top three `languages` by descending developer count."""
    latest_profiles = get_latest_profiles(
        profiles, "location", get_profile_languages().alias("used")
    )
    developer_counts = count_by_country(latest_profiles, countries).toDF(
        "country", "developers"
    )
    language_counts = count_by_country(
        latest_profiles.withColumn("language", F.explode("used")), countries, "language"
    )
    top_languages = (
        top_per_group(
            language_counts,
            ["country"],
            [F.desc("count"), "language"],
            LANGUAGES_PER_COUNTRY,
        )
        .groupBy("country")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "language")))[
                "language"
            ].alias("languages")
        )
    )
    return developer_counts.join(top_languages, "country", "left").withColumn(
        "languages", F.coalesce("languages", F.array())
    )


def build_country_heat_points(
    profiles: DataFrame, countries: DataFrame, view: Viewport
) -> DataFrame:
    """Return countries in the viewport with coordinates, pixels, developer count (`value`) and relative `intensity`."""
    counts = count_by_country(
        get_latest_profiles(profiles, "location"), countries
    ).toDF("country", "value")
    return with_intensity(
        filter_to_viewport(countries, view).join(counts, "country"), "value"
    )


def publish_json(layer: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the layer's JSON Lines files loaded by the map page, and return a DataFrame that reads them."""
    replace_output(layer.sparkSession, layer.write.format("json"), output_dir)
    return layer.sparkSession.read.schema(layer.schema).json(output_dir)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each country's developer count and top languages, and return the published rows."""
    profiles, countries = (
        read_table(spark, data_dir, name) for name in ("dev_profiles", "countries")
    )
    published = publish_json(
        summarise_countries(profiles, countries), new_folder(spark, "country-summary")
    )
    return published.withColumn("languages", F.array_join("languages", LIST_SEPARATOR))


def country_heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country heatmap layer for the default viewport, and return the published rows."""
    profiles, countries = (
        read_table(spark, data_dir, name) for name in ("dev_profiles", "countries")
    )
    published = publish_json(
        build_country_heat_points(profiles, countries, Viewport()),
        new_folder(spark, "country-heat"),
    )
    return published.withColumnRenamed("value", "developers")


def country_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per stated country and add coordinates. Unmatched names are kept to expose gaps in the lookup."""
    users = get_latest_records(
        read_table(spark, data_dir, "qa_users"),
        stated_country(F.col("location")).alias("country"),
    )
    counts = (
        users.filter(F.col("country") != "")
        .groupBy("country")
        .agg(F.count("*").alias("developers"))
    )
    return counts.join(read_table(spark, data_dir, "countries"), "country", "left")
