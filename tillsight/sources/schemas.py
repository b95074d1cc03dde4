"""Input table schemas and column groups shared across jobs."""

from __future__ import annotations

SHOPPER_DATES = (
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
)
SHOPPER_TOTALS = ("orders_online", "orders_offline", "spend_online", "spend_offline")

PATIENT_MEASURES = (
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
)

SUBSCRIBER_ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

HOUSE_CATEGORIES = (
    "neighborhood",
    "zoning",
    "street",
    "alley",
    "fence",
    "bsmt_qual",
    "garage_type",
    "kitchen_qual",
    "central_air",
)
HOUSE_GRADES_AND_YEARS = (
    "overall_qual",
    "overall_cond",
    "year_built",
    "year_remod",
    "year_sold",
    "garage_year",
)
HOUSE_SIZES = (
    "lot_frontage",
    "lot_area",
    "living_area",
    "floor1_area",
    "floor2_area",
    "bsmt_area",
    "bsmt_fin1",
    "bsmt_fin2",
    "garage_area",
    "veneer_area",
    "open_porch",
    "enclosed_porch",
    "screen_porch",
    "season_porch",
    "deck_area",
)
HOUSE_MEASURES = HOUSE_GRADES_AND_YEARS + HOUSE_SIZES

# Tables with text columns that may contain line breaks.
FREE_TEXT_TABLES = ("movies", "movie_reviews")


def _columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


SCHEMAS = {
    "invoice_lines": """
        invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz,
        price double, customer_id bigint, country string""",
    "shoppers": f"""
        master_id string, order_channel string, last_order_channel string, {_columns_ddl(SHOPPER_DATES, "string")},
        {_columns_ddl(SHOPPER_TOTALS, "double")}, interests string, store_type string""",
    "service_orders": """
        user_id bigint, service_id bigint, category_id bigint, create_date timestamp_ntz, price double,
        device string, sex string, country string, age int""",
    "movies": """
        movie_id bigint, title string, genres string, overview string, vote_average double, vote_count bigint,
        ten_star_votes array<bigint>, store_rating double, purchase_count bigint, comment_count bigint,
        five_star_votes array<bigint>""",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "movie_reviews": """
        review_id bigint, movie_id bigint, reviewer_id string, reviewer_name string, rating double,
        progress double, reviewed_at timestamp_ntz, day_diff bigint, helpful_yes bigint, total_vote bigint,
        summary string, review_text string""",
    "ad_trials": """
        experiment_id bigint, arm string, trial_date date, impression bigint, click bigint, purchase bigint,
        earning double""",
    "patients": """
        patient_id bigint, pregnancies int, glucose double, blood_pressure double, skin_thickness double,
        insulin double, bmi double, pedigree double, age int, outcome int""",
    "subscribers": f"""
        subscriber_id string, gender string, senior_citizen int, partner string, dependents string,
        tenure int, phone_service string, multiple_lines string, internet_service string,
        {_columns_ddl(SUBSCRIBER_ADD_ONS, "string")}, contract string, paperless_billing string,
        payment_method string, monthly_charges double, total_charges string, churn string""",
    "houses": f"""
        house_id bigint, {_columns_ddl(HOUSE_CATEGORIES, "string")}, {_columns_ddl(HOUSE_GRADES_AND_YEARS, "int")},
        {_columns_ddl(HOUSE_SIZES, "double")}, sale_price double""",
    "passengers": """
        passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, sib_sp int,
        parch int, ticket string, fare double, cabin string, embarked string""",
    "scout_lines": "line_id bigint, file_kind string, line_text string",
}
