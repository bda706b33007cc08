"""Schema definitions for the raw tables."""

# Attributes populated for nearly every business, and the only ones exported for unrated businesses.
CORE_ATTRIBUTES = (
    "alcohol",
    "bikeparking",
    "businessacceptscreditcards",
    "goodforkids",
    "hastv",
    "outdoorseating",
    "parking_lot",
    "parking_street",
    "restaurantsdelivery",
    "restaurantspricerange",
    "restaurantsreservations",
    "restaurantstakeout",
    "wifi",
)

COMPLIMENTS = (
    "cool",
    "cute",
    "funny",
    "hot",
    "list",
    "more",
    "note",
    "photos",
    "plain",
    "profile",
    "writer",
)

# User profile metrics reported by the site.
PROFILE_METRIC_COLUMNS = {
    "review_count": "bigint",
    "average_stars": "double",
    "fans": "bigint",
    "useful": "bigint",
    "funny": "bigint",
    "cool": "bigint",
    **{f"compliment_{kind}": "bigint" for kind in COMPLIMENTS},
}

BUSINESS_SCHEMA = {
    "row_id": "bigint",
    "business_id": "string",
    "name": "string",
    "address": "string",
    "neighborhood": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "categories": "string",
    "hours": "string",
    "is_open": "int",
    "review_count": "bigint",
    "stars": "double",
}

REVIEW_SCHEMA = {
    "row_id": "bigint",
    "review_id": "string",
    "business_id": "string",
    "user_id": "string",
    "stars": "int",
    "review_date": "date",
    "text": "string",
    "cool": "int",
    "useful": "int",
    "funny": "int",
}


def _without_stars(columns: dict[str, str]) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name != "stars"}


TABLE_SCHEMAS = {
    "business_train": BUSINESS_SCHEMA,
    "business_test": _without_stars(BUSINESS_SCHEMA),
    "attributes_train": {
        "row_id": "bigint",
        **dict.fromkeys(CORE_ATTRIBUTES, "string"),
    },
    "attributes_test": {
        "business_id": "string",
        **dict.fromkeys(CORE_ATTRIBUTES, "string"),
    },
    "review_train": REVIEW_SCHEMA,
    "review_test": _without_stars(REVIEW_SCHEMA),
    "tips": {
        "business_id": "string",
        "user_id": "string",
        "text": "string",
        "tip_date": "date",
        "likes": "int",
    },
    "checkins": {"business_id": "string", "time_slots": "string"},
    "reviewers": {
        "user_id": "string",
        "name": "string",
        "member_since": "date",
        "elite": "string",
        "friends": "string",
        **PROFILE_METRIC_COLUMNS,
    },
    "csv_files": {
        "file_id": "bigint",
        "entity": "string",
        "exported_at": "timestamp_ntz",
        "body": "string",
    },
    "sentiment_lexicon": {"word": "string", "score": "int"},
    "stop_words": {"word": "string"},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
