"""Streaming sources: declared schemas and folder readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Raw listing rows as landed: keys and load time typed, every attribute text.
RAW_LISTING_SCHEMA = (
    "id bigint, scrape_id bigint, last_scraped string, source_file string, ingested_at timestamp_ntz, "
    "city string, name string, description string, host_id bigint, host_name string, host_since string, "
    "host_response_rate string, host_acceptance_rate string, host_is_superhost string, "
    "host_listings_count string, host_total_listings_count string, neighbourhood_cleansed string, "
    "latitude string, longitude string, property_type string, room_type string, accommodates string, "
    "bathrooms string, bathrooms_text string, bedrooms string, beds string, amenities string, price string, "
    "minimum_nights string, maximum_nights string, minimum_minimum_nights string, "
    "maximum_minimum_nights string, minimum_maximum_nights string, maximum_maximum_nights string, "
    "minimum_nights_avg_ntm string, maximum_nights_avg_ntm string, has_availability string, "
    "availability_30 string, availability_60 string, availability_90 string, availability_365 string, "
    "number_of_reviews string, number_of_reviews_ltm string, number_of_reviews_l30d string, "
    "review_scores_rating string, review_scores_accuracy string, review_scores_cleanliness string, "
    "review_scores_checkin string, review_scores_communication string, review_scores_location string, "
    "review_scores_value string, instant_bookable string, calculated_host_listings_count string, "
    "calculated_host_listings_count_entire_homes string, calculated_host_listings_count_private_rooms string, "
    "calculated_host_listings_count_shared_rooms string, reviews_per_month string"
)

FEATURE_SCHEMA = (
    "feature_id bigint, listing_id bigint, city string, room_type string, snapshot_date date, price double, "
    "accommodates double, bedrooms double, number_of_reviews double, reviews_per_month double, "
    "review_scores_rating double, number_of_reviews_l30d double, number_of_reviews_ltm double, beds double, "
    "availability_30 double, availability_60 double, availability_90 double, availability_365 double, "
    "bathrooms_text double, minimum_nights double, maximum_nights double"
)

SCORED_SCHEMA = ("run_id bigint, listing_id bigint, model string, label double, prediction double, "
                 "scored_at timestamp_ntz")


def read_folder_stream(spark: SparkSession, folder: str, schema: str | StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files landing in ``folder``, oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
