"""Infer the country of developers whose location contains only a city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devtide.functions.text import extract_city
from devtide.operators.skew_join import skew_join
from devtide.plans.maps.countries import with_country
from devtide.plans.profiles.crawl import get_latest_profiles
from devtide.plans.qa.feeds import get_latest_records
from devtide.sources.scratch import materialize
from devtide.sources.tables import read_table


def resolve_locations(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country` and the resolution `method` to distinct locations with a `developers` count.

    A location that ends with a country is 'stated'. One without a comma is resolved 'by_city' if a strict majority of
    the developers who list that city as "city, country" agree on the country. All others are 'unresolved'.
    """
    has_comma = F.col("location").contains(",")
    city = F.nullif(F.lower(extract_city(F.col("location"))), F.lit(""))
    parsed_locations = with_country(
        locations.withColumn("city", city), countries, how="left"
    )
    votes = (
        parsed_locations.filter(has_comma)
        .dropna()
        .groupBy("city", "country")
        .agg(F.sum("developers").alias("votes"))
    )
    city_lookup = (
        votes.groupBy("city")
        .agg(
            F.max_by("country", "votes").alias("city_country"),
            (2 * F.max("votes") > F.sum("votes")).alias("agreed"),
        )
        .filter("agreed")
    )
    inferred_country = F.when(~has_comma, F.col("city_country"))
    method = F.when(F.col("country").isNotNull(), "stated").when(
        inferred_country.isNotNull(), "by_city"
    )
    return skew_join(parsed_locations, city_lookup, "city", how="left").select(
        *locations.columns,
        F.coalesce("country", inferred_country).alias("country"),
        method.otherwise("unresolved").alias("method"),
    )


def location_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user and profile locations to countries, using a city lookup built from locations that include both."""
    users = get_latest_records(
        read_table(spark, data_dir, "qa_users"), "location"
    ).select("location")
    profiles = get_latest_profiles(
        read_table(spark, data_dir, "dev_profiles"), "location"
    ).select("location")
    locations = (
        users.unionByName(profiles)
        .dropna()
        .groupBy("location")
        .agg(F.count("*").alias("developers"))
    )
    return resolve_locations(
        materialize(locations, "locations"), read_table(spark, data_dir, "countries")
    )
