"""The listing preset: which raw columns are parsed how, and what the model table holds."""

from __future__ import annotations

# Label and fifteen features of the model table, in order (label first).
MODEL_COLUMNS = [
    "price", "accommodates", "bedrooms", "number_of_reviews", "reviews_per_month",
    "review_scores_rating", "number_of_reviews_l30d", "number_of_reviews_ltm", "beds",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "bathrooms_text", "minimum_nights", "maximum_nights",
]
LABEL = "price"
FEATURES = MODEL_COLUMNS[1:]

# Raw listing columns read as numbers, in the order the legacy cleaning job cast them.
NUMBER_COLUMNS = [
    "bathrooms_text", "host_id", "host_response_rate", "host_acceptance_rate",
    "host_listings_count", "host_total_listings_count", "accommodates", "bathrooms",
    "bedrooms", "beds", "price", "minimum_nights", "maximum_nights",
    "minimum_minimum_nights", "maximum_minimum_nights", "minimum_maximum_nights",
    "maximum_maximum_nights", "minimum_nights_avg_ntm", "maximum_nights_avg_ntm",
    "has_availability", "availability_30", "availability_60", "availability_90",
    "availability_365", "number_of_reviews", "number_of_reviews_ltm",
    "number_of_reviews_l30d", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "instant_bookable",
    "calculated_host_listings_count", "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms", "reviews_per_month",
]
MONEY_COLUMNS = ["price"]
PERCENT_COLUMNS = ["host_response_rate", "host_acceptance_rate"]
QUANTITY_COLUMNS = ["bathrooms_text"]

# Exclusive bounds a model row must satisfy: 0 < price < 900000000 and bedrooms > 0.
MODEL_BOUNDS = {"price": (0.0, 900000000.0), "bedrooms": (0.0, None)}

SPLIT_SEED = 24
SPLIT_WEIGHTS = (0.7, 0.3)
FOLDS = 2
