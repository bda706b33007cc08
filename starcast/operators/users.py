"""User rating deviations from business ratings, and the profile features used to model them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnotnull, lit

from starcast.functions.lists import count_elite_years, count_friends
from starcast.functions.missing import all_of, all_present, is_finite
from starcast.operators.encoding import Scaling
from starcast.operators.joins import join_dimension
from starcast.sources.schemas import PROFILE_METRIC_COLUMNS

# Reference date for computing membership duration.
AS_OF_DATE = date(2017, 4, 22)

PREDICTORS = (*PROFILE_METRIC_COLUMNS, "elite_count", "friend_count", "day_count")


def compute_author_deviations(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute each author's ``n_reviews`` of rated businesses and mean absolute ``deviation`` from their ratings.

    Also supports a streaming ``reviews`` DataFrame.
    """
    valid_reviews = reviews.select("row_id", "user_id", "business_id", "stars").dropna()
    ratings = businesses.where(is_finite("stars")).select(
        "business_id", col("stars").alias("rating")
    )
    return (
        join_dimension(valid_reviews, ratings, "business_id", "inner")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_reviews"),
            avg(F.abs(col("stars") - col("rating"))).alias("deviation"),
        )
    )


def user_deviations(
    users: DataFrame, reviews: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Left-join ``users`` to ``compute_author_deviations``. Users with no qualifying reviews get a null deviation."""
    user_deviations = users.select("user_id").join(
        compute_author_deviations(reviews, businesses), "user_id", "left"
    )
    return user_deviations.fillna({"n_reviews": 0})


def build_user_features(
    users: DataFrame,
    deviations: DataFrame,
    as_of: date = AS_OF_DATE,
    parsed: bool = False,
) -> DataFrame:
    """Return ``deviation`` and the ``PREDICTORS`` columns for users with no missing values."""
    complete_users = users.where(
        all_present(["name", "elite", "friends"])
        & isnotnull("member_since")
        & all_of(map(is_finite, PROFILE_METRIC_COLUMNS))
    )
    profiles = complete_users.select(
        "user_id",
        *PROFILE_METRIC_COLUMNS,
        count_elite_years("elite", parsed).alias("elite_count"),
        count_friends("friends", parsed).alias("friend_count"),
        datediff(lit(as_of), "member_since").alias("day_count"),
    )
    non_null_deviations = deviations.where(isnotnull("deviation"))
    return profiles.join(non_null_deviations, "user_id").select(
        "user_id", "deviation", *PREDICTORS
    )


def with_deviation_z(
    reviews: DataFrame, train: DataFrame, deviations: DataFrame
) -> DataFrame:
    """Add the author's deviation as a z-score fitted on the ``train`` reviews, or 0 if the deviation is missing."""
    user_deviations = deviations.select("user_id", "deviation")
    scaling = Scaling.fit(
        join_dimension(
            train.select("row_id", "user_id"), user_deviations, "user_id", "inner"
        ),
        "deviation",
    )
    joined = join_dimension(reviews, user_deviations, "user_id")
    return joined.withColumn("deviation_z", scaling.apply(col("deviation"))).drop(
        "deviation"
    )
