"""Check least squares, Huber regression and their diagnostics against dense reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from starcast.models.huber import huber_regression
from starcast.models.least_squares import DIAGNOSTICS, least_squares, terms_from_columns
from starcast.models.one_way import fit_one_way_regression
from starcast.operators.users import PREDICTORS
from starcast.runtime import create_local_df
from starcast.sources.schemas import CORE_ATTRIBUTES
from tests.support import plain
from tests.support.comparing import query, rows, run_sql_statement

LENGTH_MODELS = {
    "linear": {"length": 1},
    "quadratic": {"length": 1, "length2": 2},
    "cubic": {"length": 1, "length2": 2, "length3": 3},
    "sqrt": {"sqrt_length": 0.5},
}


def assert_coefficients(actual: pd.DataFrame, terms: pd.DataFrame, labels: pd.Series):
    expected = plain.fit_ols(
        plain.with_intercept(terms.to_numpy()), labels.to_numpy(float)
    )
    assert sorted(actual.index) == sorted(["intercept", *terms.columns])
    for metric, values in actual.loc[["intercept", *terms.columns]].items():
        np.testing.assert_allclose(
            values,
            expected[metric],
            1e-6,
            1e-7 if metric == "p_value" else 0,
            err_msg=metric,
        )


def assert_diagnostics(actual: pd.DataFrame, terms: pd.DataFrame, labels: pd.Series):
    expected = plain.fit_ols(
        plain.with_intercept(terms.to_numpy()), labels.to_numpy(float)
    )
    assert len(actual) == len(labels)
    for metric in DIAGNOSTICS:
        np.testing.assert_allclose(
            actual.loc[labels.index, metric],
            expected[metric],
            1e-7,
            1e-10,
            err_msg=metric,
        )


@pytest.fixture
def rated(made_up):
    return (
        query(made_up, "FROM business_train WHERE isfinite(stars)")
        .to_pandas()
        .set_index("business_id")
    )


@pytest.fixture
def stack_inputs(made_up):
    return (
        run_sql_statement(made_up, "ideal_stack_inputs")
        .to_pandas()
        .set_index("business_id")
    )


def test_city_regression(job, rated):
    with_city = rated[rated.city.fillna("") != ""]
    terms = pd.get_dummies(with_city[["city"]], prefix_sep="=", drop_first=True)
    assert_coefficients(
        job("city_rating_regression").frame("term"), terms, with_city.stars
    )


def test_hours_and_status_regressions(job, made_up, rated):
    actual = job("hours_and_status_regressions").frame("model", "term")
    hours = run_sql_statement(made_up, "hours_regression_diagnostics").to_pandas()
    with_status = rated.dropna(subset="is_open")
    assert_coefficients(actual.loc["hours"], hours[["hours"]], hours.stars)
    assert_coefficients(
        actual.loc["is_open"], with_status[["is_open"]], with_status.stars
    )


def test_attribute_regression_drops_collinear_term(job, made_up):
    join_sql = "FROM (FROM business_train ORDER BY row_id) POSITIONAL JOIN (FROM attributes_train ORDER BY row_id)"
    joined = query(
        made_up, f"SELECT * EXCLUDE (row_id) {join_sql} WHERE isfinite(stars)"
    ).to_pandas()
    complete = joined[
        (joined[list(CORE_ATTRIBUTES)].fillna("") != "").all(axis=1)
    ].set_index("business_id")
    terms = pd.get_dummies(
        complete[list(CORE_ATTRIBUTES)], prefix_sep="=", drop_first=True
    )
    actual = job("attribute_rating_regression").frame("term")
    assert (
        actual.loc[
            "twin_of_hastv=True", ["estimate", "std_error", "t_value", "p_value"]
        ]
        .isna()
        .all()
    )
    assert_coefficients(actual.drop("twin_of_hastv=True"), terms, complete.stars)
    assert_diagnostics(
        job("attribute_regression_diagnostics").frame("business_id"),
        terms,
        complete.stars,
    )


@pytest.mark.parametrize("model", LENGTH_MODELS)
def test_length_regressions_and_residuals(job, tables, model):
    reviews = pd.DataFrame(tables["review_train"]).dropna(subset="stars")
    lengths = reviews.text.map(lambda text: float(len(plain.words(text))))
    terms = pd.DataFrame(
        {name: lengths**power for name, power in LENGTH_MODELS[model].items()}
    )
    actual = job("review_length_regressions").frame("model", "term").loc[model]
    assert_coefficients(actual, terms, reviews.stars)
    points = (
        job("review_length_residuals").frame("model", "n_words", "stars").loc[model]
    )
    assert points.n_reviews.sum() == len(reviews)
    assert (points.n_reviews * points.residual**2).sum() == pytest.approx(
        actual.deviance.iloc[0]
    )


@pytest.mark.parametrize("vote", ["cool", "useful"])
def test_vote_regressions(job, tables, vote):
    reviews = pd.DataFrame(tables["review_train"]).dropna(subset=["stars", vote])
    actual = job("vote_flag_regressions").frame("model", "term").loc[vote]
    assert_coefficients(
        actual, pd.DataFrame({"voted": reviews[vote] > 0}), reviews.stars
    )


@pytest.mark.parametrize("vote", ["cool", "useful"])
def test_vote_residuals_equal_deviations_from_group_means(job, tables, vote):
    reviews = pd.DataFrame(tables["review_train"]).dropna(subset=["stars", vote])
    points = (
        job("vote_flag_residuals")
        .frame("model", "voted", "stars")
        .loc[vote]
        .reset_index()
    )
    assert list(points.n_reviews) == list(
        reviews.groupby([reviews[vote] > 0, "stars"]).size()
    )
    means = reviews.stars.groupby(reviews[vote] > 0).mean()
    np.testing.assert_allclose(points.stars - points.residual, points.voted.map(means))


def test_user_regression_and_diagnostics(job, made_up):
    users = (
        run_sql_statement(made_up, "reviewer_features").to_pandas().set_index("user_id")
    )
    terms = users[list(PREDICTORS)]
    assert_coefficients(
        job("reviewer_deviation_regression").frame("term"), terms, users.deviation
    )
    assert_diagnostics(
        job("reviewer_regression_diagnostics").frame("user_id"), terms, users.deviation
    )


def test_least_squares_stack_and_diagnostics(job, stack_inputs):
    complete = stack_inputs.dropna(subset="review_count")
    assert_coefficients(
        job("rating_stack_least_squares").frame("term"),
        complete.drop(columns="stars"),
        complete.stars,
    )
    diagnostics = job("rating_stack_diagnostics").frame("business_id")
    assert_diagnostics(
        diagnostics, stack_inputs[["mean_pred", "sentiment"]], stack_inputs.stars
    )


def test_added_variable_slopes_match_joint_coefficients(job, stack_inputs):
    complete = stack_inputs.dropna(subset="review_count")
    joint = np.linalg.lstsq(
        plain.with_intercept(complete.mean_pred, complete.review_count), complete.stars
    )[0]
    actual = job("review_count_added_variable_residuals").frame(
        "feature", "business_id"
    )
    for feature, coefficient in zip(["mean_pred", "review_count"], joint[1:]):
        line = np.polyfit(
            actual.loc[feature].feature_residual, actual.loc[feature].stars_residual, 1
        )
        assert list(line) == pytest.approx([coefficient, 0], abs=1e-10)


def test_huber_stack_matches_reference_irls(job, stack_inputs):
    design = plain.with_intercept(stack_inputs.mean_pred, stack_inputs.sentiment)
    stars = stack_inputs.stars.to_numpy()
    estimates, scale = plain.fit_huber(design, stars)
    actual = job("rating_stack_huber").frame("term")
    np.testing.assert_allclose(actual.estimate, estimates, atol=1e-7)
    expected_metrics = [len(stars), scale, np.mean((stars - design @ estimates) ** 2)]
    np.testing.assert_allclose(
        actual[["n", "scale", "mse"]], [expected_metrics] * 3, rtol=1e-7
    )


def test_huber_is_robust_to_outliers_and_drops_collinear_term(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=400)
    y = 1 + 2 * x + rng.normal(0, 0.1, 400) + np.where(np.arange(400) < 30, 50, 0)
    df = create_local_df(spark, zip(x, 3 * x, y), "x double, triple double, y double")
    fit = huber_regression(df, "y", terms_from_columns(["x", "triple"]))
    np.testing.assert_allclose(fit.estimates, [1, 2, np.nan], atol=0.05)
    np.testing.assert_allclose(
        fit.estimates[:2], plain.fit_huber(plain.with_intercept(x), y)[0], atol=1e-7
    )


def test_huber_terminates_when_most_rows_fit_exactly(spark):
    df = create_local_df(
        spark,
        [(x, 2.0 * x + (40 if x == 9 else 0)) for x in range(20)],
        "x double, y double",
    )
    fit = huber_regression(df, "y", terms_from_columns(["x"]))
    assert fit.scale == 0
    np.testing.assert_allclose(fit.estimates, [0, 2], atol=1e-6)


@pytest.mark.parametrize(
    ("points", "estimates", "std_error"),
    [
        ([], [math.nan, math.nan], math.nan),
        ([(1, 5)], [5, math.nan], math.nan),
        ([(1, 5), (2, 8)], [2, 3], math.nan),
        ([(1, 5), (2, 8), (3, 11)], [2, 3], 0),
    ],
)
def test_significance_is_undefined_without_residuals(
    spark, points, estimates, std_error
):
    fit = least_squares(
        create_local_df(spark, points, "x double, y double"),
        "y",
        terms_from_columns(["x"]),
    )
    np.testing.assert_allclose(fit.estimates, estimates)
    np.testing.assert_allclose(
        [*fit.term_rows()[0][2:], fit.deviance, fit.aic],
        [std_error, np.nan, np.nan, 0, np.nan],
    )


def test_one_way_regression_handles_empty_input_and_single_level(spark):
    def fit_points(points):
        return rows(
            fit_one_way_regression(
                create_local_df(spark, points, "city string, y double"), "y", "city"
            )
        )

    assert fit_points([]) == []
    assert fit_points([("a", 3)]) == [
        ("intercept", 3.0, None, None, None, 1, None, None)
    ]
