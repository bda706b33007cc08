"""Tests for business preparation and rating models, on data where ratings depend on city, review count and wifi."""

import numpy as np
import pandas as pd
import pytest

from starcast.sources.schemas import CORE_ATTRIBUTES
from tests.support.comparing import assert_tables_equal, run_sql_statement
from tests.support.made_up import write_tables

KEY_COLUMNS = ["source", "business_id"]


@pytest.fixture
def basic(job):
    """Return the rated businesses used by the models without attribute features."""
    rated = job("business_feature_table").frame(*KEY_COLUMNS).loc["train"]
    return rated[np.isfinite(rated.stars) & rated.review_count.notna()]


@pytest.fixture
def attributed(basic):
    return basic[basic.has_attributes]


def build_one_hot_matrix(businesses: pd.DataFrame, *extra_columns: str) -> pd.DataFrame:
    return pd.get_dummies(
        businesses[["review_count", "hours", "city", "category", *extra_columns]],
        prefix_sep="=",
    )


def test_reports_neighborhood_imputation_counts(job, tables):
    businesses = tables["business_train"] + tables["business_test"]
    assert job("combined_business_table").outputs.read_report(
        "combined_business_report"
    ) == {
        "repeated_row_ids": 0,
        "missing_neighborhoods_before": sum(
            not business["neighborhood"] for business in businesses
        ),
        "missing_neighborhoods_after": sum(
            not business["neighborhood"]
            and business["postal_code"] in (None, "", "lonely")
            for business in businesses
        ),
    }


def test_reports_row_count_mismatch_and_incomplete_attributes(job):
    outputs = job("clean_business_attributes").outputs
    expected = {"businesses": 260, "attribute_rows": 261, "counts_match": False}
    assert outputs.read_report("attribute_pairing_report") == expected
    incomplete_df = outputs.read_table("incomplete_attributes")
    assert (
        sorted(incomplete_df.collect())
        == job("incomplete_attribute_businesses").tuples()
    )


@pytest.mark.parametrize(
    ("name", "file", "schema", "condition"),
    [
        (
            "business_weekly_hours",
            "weekly_hours_test",
            "row_no long, business_id string, hours double",
            "source == 'test'",
        ),
        (
            "missing_hours_imputation",
            "predicted_hours",
            "business_id string, hours double",
            "is_imputed",
        ),
        (
            "checkin_totals",
            "business_checkins",
            "business_id string, total_checkins long",
            "index >= 0",
        ),
        (
            "reviewer_deviation",
            "user_deviations",
            "user_id string, deviation double",
            "index >= 0",
        ),
        (
            "business_forest_holdout",
            "forest_predictions",
            "business_id string, prediction double",
            "split != 'train'",
        ),
        (
            "business_forest_holdout",
            "forest_training_businesses",
            "business_id string",
            "split == 'train'",
        ),
    ],
)
def test_csv_outputs_match_returned_rows(job, name, file, schema, condition):
    written = job(name).outputs.read_csv(file, schema).toPandas()
    returned = job(name).frame().query(condition)[written.columns]
    sorted_dfs = [
        df.sort_values(list(df.columns), ignore_index=True)
        for df in (written, returned)
    ]
    pd.testing.assert_frame_equal(*sorted_dfs, check_exact=True)


def test_imputation_preserves_observed_hours_and_predicts_by_category(job, made_up):
    hours = job("missing_hours_imputation").frame(*KEY_COLUMNS)
    expected_hours = (
        run_sql_statement(made_up, "business_weekly_hours")
        .to_pandas()
        .set_index(KEY_COLUMNS)
        .hours
    )
    observed = hours[~hours.is_imputed]
    imputed = hours[hours.is_imputed]
    by_category = imputed.groupby("category", dropna=False).hours
    assert len(hours) == 301 and imputed.observed_hours.isna().all()
    assert (
        observed.hours.to_dict()
        == observed.observed_hours.to_dict()
        == expected_hours.to_dict()
    )
    assert (by_category.nunique() == 1).all()
    assert imputed.hours.between(
        expected_hours["train"].min(), expected_hours["train"].max()
    ).all()
    assert (
        imputed.hours.corr(
            imputed.category.map(observed.loc["train"].groupby("category").hours.mean())
        )
        > 0.9
    )


def test_feature_table_joins_inputs_without_dropping_businesses(job, made_up, tables):
    features = job("business_feature_table").frame(*KEY_COLUMNS)
    ids = features.index.get_level_values("business_id")
    businesses = (
        job("combined_business_table")
        .frame(*KEY_COLUMNS)
        .drop(columns=["postal_code", "neighborhood"])
    )
    hours = job("missing_hours_imputation").frame(*KEY_COLUMNS)[
        ["observed_hours", "hours"]
    ]
    test_attributes = (
        pd.DataFrame(tables["attributes_test"])
        .set_index("business_id")
        .replace("", None)
        .dropna()
    )
    attributes = pd.concat(
        {
            "train": job("clean_business_attributes").frame("business_id"),
            "test": test_attributes,
        }
    )
    tip_counts = pd.DataFrame(tables["tips"]).business_id.value_counts()
    pd.testing.assert_frame_equal(
        features[[*businesses, *hours]], businesses.join(hours), check_exact=True
    )
    assert list(features.tip_count) == list(tip_counts.reindex(ids, fill_value=0))
    checkins = job("checkin_totals").frame("business_id").total_checkins
    assert list(features.total_checkins) == list(checkins.reindex(ids).fillna(0))
    assert list(features.has_attributes) == list(features.index.isin(attributes.index))
    for name in CORE_ATTRIBUTES:
        assert list(features[name].fillna("")) == list(
            attributes[name].reindex(features.index, fill_value="")
        )


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("business_forest_holdout", "forest_holdout_report"),
        ("subsampled_forest_ratings", "subsampled_forest_report"),
        ("conditional_inference_forest", "conditional_forest_report"),
    ],
)
def test_forests_outperform_mean_baseline_on_holdout(
    job, basic, attributed, name, report
):
    predictions = job(name).frame("business_id")
    train = predictions.query("split == 'train'")
    holdout = predictions.query("split == 'holdout'")
    holdout_mse = ((holdout.prediction - holdout.stars) ** 2).mean()
    assert predictions.stars.equals(
        (basic if name == "subsampled_forest_ratings" else attributed).stars
    )
    assert (
        len(train) == (7 * len(predictions) + 5) // 10 and train.prediction.isna().all()
    )
    assert holdout.prediction.between(train.stars.min(), train.stars.max()).all()
    assert holdout_mse < 0.7 * ((holdout.stars - train.stars.mean()) ** 2).mean()
    assert job(name).outputs.read_report(report)["holdout_mse"] == pytest.approx(
        holdout_mse
    )


@pytest.mark.parametrize("name", ["business_forest_holdout", "business_lasso_holdout"])
def test_holdout_labels_do_not_leak_into_split_or_predictions(
    job, tables, tmp_path, name
):
    before = job(name).frame("business_id")
    for business in tables["business_train"]:
        if before.split.get(business["business_id"]) == "holdout":
            business["stars"] = 1.0
    after = job(name, write_tables(tmp_path, tables, files=2)).frame("business_id")
    assert after.split.equals(job("business_forest_holdout").frame("business_id").split)
    np.testing.assert_allclose(after.prediction, before.prediction, rtol=1e-8)


def test_lasso_predicts_with_best_coefficients_on_regularisation_path(job, attributed):
    predictions = job("business_lasso_holdout").frame("business_id")
    best_coefs = (
        job("business_lasso_path").frame().query("is_min").set_index("term").coefficient
    )
    design = build_one_hot_matrix(
        attributed, "tip_count", "total_checkins", *CORE_ATTRIBUTES
    ).assign(intercept=1)
    train = predictions.query("split == 'train'")
    np.testing.assert_allclose(
        predictions.prediction, design[best_coefs.index].to_numpy(float) @ best_coefs
    )
    assert train.prediction.mean() == pytest.approx(train.stars.mean())
    assert (
        best_coefs["review_count"] == pytest.approx(1 / 50, rel=0.3)
        and (best_coefs == 0).any()
    )


def test_model_comparison_uses_one_split_per_feature_set(job, basic, attributed):
    metrics = job("business_model_comparison").frame("feature_set", "model")
    forest_result = job("subsampled_forest_ratings")
    stars_by_split = forest_result.frame().groupby("split").stars
    assert metrics.n_rows.groupby("feature_set").agg(list).to_dict() == {
        "attributes": [len(attributed)] * 4,
        "basic": [len(basic)] * 4,
        "state": [len(basic)] * 4,
    }
    assert (metrics.n_train == (7 * metrics.n_rows + 5) // 10).all() and (
        metrics.holdout_mse < metrics.baseline_mse
    ).all()
    assert list(
        metrics.loc["basic", "subsampled_forest"][["holdout_mse", "baseline_mse"]]
    ) == pytest.approx(
        [
            forest_result.outputs.read_report("subsampled_forest_report")[
                "holdout_mse"
            ],
            (
                (stars_by_split.get_group("holdout") - stars_by_split.mean()["train"])
                ** 2
            ).mean(),
        ]
    )


@pytest.mark.parametrize(
    "name",
    [
        "forest_rating_classes",
        "subsampled_forest_classes",
        "conditional_forest_classes",
    ],
)
def test_confusion_matrix_is_complete_and_predictions_correlate_with_labels(
    job, attributed, name
):
    cells = job(name).frame("actual", "predicted")
    classes = sorted(set(attributed.stars))
    assert list(cells.index) == [
        (actual, predicted) for actual in classes for predicted in classes
    ]
    assert (
        set(cells.n_rows) == {len(attributed)}
        and abs(cells.n.sum() - 0.3 * len(attributed)) <= 0.5
    )
    np.testing.assert_allclose(
        cells.row_share, cells.n / cells.n.groupby("actual").transform("sum")
    )
    assert cells.index.repeat(cells.n).to_frame().corr().iloc[0, 1] > 0.4


def test_activity_ablation_reproduces_forest_and_detects_injected_signal(
    job, tables, tmp_path
):
    full_variant = (
        job("tip_and_checkin_ablation").frame("variant", "business_id").loc["both"]
    )
    forest = job("business_forest_holdout").frame("business_id")
    pd.testing.assert_frame_equal(full_variant[forest.columns], forest)
    tables["tips"] = [
        tables["tips"][0] | {"business_id": business_id}
        for business_id, stars in forest.stars.items()
        for _ in range(int(2 * stars))
    ]
    ablation = job("tip_and_checkin_ablation", write_tables(tmp_path, tables)).frame()
    mse = ablation.groupby("variant").holdout_mse.first()
    np.testing.assert_allclose(
        mse,
        ((ablation.prediction - ablation.stars) ** 2).groupby(ablation.variant).mean(),
    )
    assert mse[["tips", "both"]].max() < 0.5 * mse[["neither", "checkins"]].min()


def test_previews_contain_first_six_businesses(spark, job, made_up):
    for name in ("business_train", "business_test"):
        source_df = spark.read.parquet(f"{made_up}/{name}.parquet").replace(
            ["", "NA"], None
        )
        preview_df = job("raw_table_profile").outputs.read_csv(
            f"{name}_preview", source_df.schema
        )
        assert_tables_equal(
            preview_df.toArrow(), source_df.toArrow().sort_by("row_id")[:6]
        )


def test_screened_table_contains_selected_attributes_of_complete_rows(job, made_up):
    result = job("attribute_screening")
    raw = pd.read_parquet(f"{made_up}/attributes_train.parquet").set_index("row_id")
    summary = result.frame("attribute")
    screened = (
        result.outputs.read_table("screened_attributes")
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )
    assert set(screened) == set(summary.index[summary.verdict == "keep"])
    assert len(screened) == summary.n_complete.max() and screened.fillna("").ne("").all(
        axis=None
    )
    pd.testing.assert_frame_equal(screened, raw.loc[screened.index, screened.columns])
