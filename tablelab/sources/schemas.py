"""Input table schemas. Nullable double columns may contain NaN, which represents a missing value."""

SCHEMAS = {
    # Raw, manually entered checkout export; may contain duplicate rows.
    "purchases": """
        transaction_id bigint NOT NULL, customer_id bigint NOT NULL, age string, gender string,
        product_category string, purchase_amount string, purchase_date string, rating double,
        email string, city string, items_purchased string""",
    # One row per subscriber; churn is null while the outcome is unknown.
    "subscribers": """
        subscriber_id bigint NOT NULL, monthly_charges double NOT NULL, total_charges double,
        tenure double, contract string NOT NULL, online_security string, tech_support string,
        gender string, senior_citizen bigint NOT NULL, churn bigint""",
    # One row per employee; churn is null while the outcome is unknown.
    "employees": """
        employee_id bigint NOT NULL, age bigint NOT NULL, years_at_company bigint NOT NULL,
        monthly_hours double, salary double, last_promotion bigint NOT NULL, satisfaction_score double,
        department string NOT NULL, job_role string NOT NULL, education string,
        business_travel string NOT NULL, gender string, marital_status string, churn bigint""",
    # Review feed; rows with the same review_id are duplicates.
    "reviews": """
        review_id bigint NOT NULL, product_id bigint NOT NULL, posted_at timestamp_ntz NOT NULL,
        review_text string""",
    # A second review feed, in colloquial English and with its own ID space.
    "forum_reviews": """
        review_id bigint NOT NULL, product_id bigint NOT NULL, posted_at timestamp_ntz NOT NULL,
        review_text string""",
    # Small static lookup table; kind is idiom or dampener, and only idioms have a valence.
    "sentiment_phrases": "phrase string NOT NULL, kind string NOT NULL, valence double",
    # One row per token; kind is word, booster, dampener or negator, and only words have a valence.
    "sentiment_lexicon": "token string NOT NULL, kind string NOT NULL, valence double",
    # Payment feed; rows with the same payment_id are duplicates, and is_fraud is null until the payment is reviewed.
    "card_payments": """
        payment_id bigint NOT NULL, merchant_id bigint NOT NULL, time_s bigint NOT NULL,
        amount double NOT NULL, v1 double, v2 double, v3 double, location_type string, is_fraud bigint""",
    # Movie catalogue, one row per movie.
    "movies": "movie_id bigint NOT NULL, title string NOT NULL",
    # Change log; rows with the same rating_id are duplicates, and a missing rating retracts the previous one.
    "movie_ratings": """
        rating_id bigint NOT NULL, user_id bigint NOT NULL, movie_id bigint NOT NULL, rating double,
        rated_at timestamp_ntz NOT NULL""",
    # One row per movie selected in a recommendation request.
    "liked_movies": "request_id bigint NOT NULL, movie_id bigint NOT NULL",
    # One row per measurement.
    "ab_observations": """
        observation_id bigint NOT NULL, experiment_id bigint NOT NULL, variant string,
        metric_value double, observed_at timestamp_ntz NOT NULL""",
    # One row per order.
    "shop_orders": """
        order_id bigint NOT NULL, store_id bigint NOT NULL, ordered_at timestamp_ntz,
        product_category string, region string, sales double, profit double, units_sold bigint,
        customer_age bigint, payment_method string, customer_segment string""",
    # End-of-day reports; a higher report_id supersedes a lower one for the same store and date.
    "daily_sales": """
        report_id bigint NOT NULL, store_id bigint NOT NULL, sales_date date NOT NULL, sales double""",
}
