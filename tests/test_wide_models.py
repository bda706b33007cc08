"""Tests for models with high-dimensional or high-cardinality features, and for fits that do not converge."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, var_pop, when
from starcast.models import huber, panels, spectrum
from starcast.models.gram import Gram
from starcast.models.multinomial import lasso, softmax
from starcast.models.spectrum import Spectrum
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.level_forest import fit_by_level, predict_by_level
from starcast.models.trees.settings import ForestSettings
from starcast.models.trees.training import train_forests
from starcast.operators.metrics import mse
from starcast.runtime import checkpoint
from starcast.sources.outputs import OutputFolder
from tests.support import plain
from tests.support.vectors import VECTOR_TYPE, make_sparse_features_df

N_FEATURES = 12_000


@pytest.fixture(scope="module")
def counts():
    """A count matrix with increasingly sparse columns, and class labels that depend on the first three columns."""
    rng = np.random.default_rng(12)
    matrix = rng.poisson(2 / np.arange(1, 301) ** 0.8, (1500, 300)).astype(float)
    return matrix, np.argmax(matrix[:, :3] + rng.gumbel(size=(1500, 3)), axis=1)


@pytest.fixture(scope="module")
def places(spark):
    """Sample data where half the rows share ten cities that predict the label and the rest each have a unique city."""
    is_common = col("id") % 2 == 0
    size = pmod(F.hash("id"), lit(10))
    city = when(is_common, col("id") % 20).otherwise(col("id")).cast("string")
    stars = size / 4 + when(col("id") % 4 == 2, 2).otherwise(0)
    return checkpoint(
        spark.range(2 * N_FEATURES).select(
            "id", size.alias("size"), city.alias("city"), stars.alias("stars")
        )
    )


def make_coo_df(spark, matrix):
    row_indices, col_indices = np.nonzero(matrix)
    return spark.createDataFrame(
        pa.table(
            {
                "row": row_indices,
                "column": col_indices,
                "value": matrix[row_indices, col_indices],
            }
        )
    )


def test_spectrum_matches_dense_svd_after_basis_expansion(spark, counts, monkeypatch):
    monkeypatch.setattr(spectrum, "FIRST_DIRECTIONS", 8)
    svd = Spectrum.of(Gram.of(make_sparse_features_df(spark, counts[0]), 300))
    expected = plain.compute_principal_components(counts[0])
    np.testing.assert_allclose(
        svd.singular_values,
        np.linalg.svd(counts[0], compute_uv=False)[: expected.shape[1]],
    )
    np.testing.assert_allclose(
        svd.directions @ svd.directions.T, expected @ expected.T, atol=1e-5
    )


def test_high_rank_spectrum_avoids_square_matrix_on_driver(spark, monkeypatch):
    n_features = 900
    monkeypatch.setattr(panels, "PANEL_CELLS", n_features * n_features // 3)
    matrix = (
        np.random.default_rng(15)
        .poisson(0.5 / np.arange(1, n_features + 1) ** 0.5, (2000, n_features))
        .astype(float)
    )
    gram = Gram.of(make_sparse_features_df(spark, matrix), n_features)
    tracemalloc.start()
    svd = Spectrum.of(gram)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = plain.compute_principal_components(matrix)
    assert (
        n_features / 2 < svd.k == expected.shape[1]
        and peak_bytes < matrix.itemsize * n_features**2 / 4
    )
    np.testing.assert_allclose(
        svd.singular_values, np.linalg.norm(matrix @ expected, axis=0)
    )
    np.testing.assert_allclose(
        svd.directions @ svd.directions.T, expected @ expected.T, atol=1e-7
    )


def test_low_rank_spectrum_of_selected_columns_matches_reference_across_panels(
    spark, monkeypatch
):
    monkeypatch.setattr(spectrum, "FIRST_DIRECTIONS", 12)
    monkeypatch.setattr(panels, "PANEL_CELLS", 3 * 300)
    rng = np.random.default_rng(16)
    selected_cols = list(range(599, 0, -2))
    matrix = rng.poisson(1, (200, 4)) @ rng.poisson(0.05, (4, 600)) * 1.0
    svd = Spectrum.of(
        Gram.of(make_sparse_features_df(spark, matrix), 600).choose(0, selected_cols)
    )
    expected = plain.compute_principal_components(matrix[:, selected_cols])
    np.testing.assert_allclose(
        svd.singular_values, np.linalg.norm(matrix[:, selected_cols] @ expected, axis=0)
    )
    np.testing.assert_allclose(
        svd.directions @ svd.directions.T, expected @ expected.T, atol=1e-7
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_projection_matches_reference_with_broadcast_or_join(
    spark, counts, monkeypatch, broadcast
):
    matrix = np.vstack([counts[0][:400], np.zeros(300)])
    df = make_sparse_features_df(spark, matrix)
    weights = np.arange(300.0)
    svd = Spectrum.of(Gram.of(df, 300))
    components = plain.compute_principal_components(matrix)
    if not broadcast:
        monkeypatch.setattr(spectrum, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(panels, "PANEL_CELLS", 300 * 40)
    projected_df = svd.with_measures(
        svd.with_projection(df, ["id"]), ["id"], {"reading": weights}
    )
    projected_pdf = projected_df.toPandas().sort_values("id")
    expected = matrix @ components @ components.T
    assert ("directions" in vars(svd)) == broadcast
    np.testing.assert_allclose(np.stack(projected_pdf.projected), expected, atol=1e-8)
    expected_measures = [
        np.linalg.norm(matrix, axis=1),
        np.linalg.norm(expected, axis=1),
        expected @ weights,
    ]
    np.testing.assert_allclose(
        projected_pdf[["input_norm", "projected_norm", "reading"]].T,
        expected_measures,
        atol=1e-7,
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_saved_model_scores_match_with_and_without_broadcast(
    spark, counts, monkeypatch, tmp_path, broadcast
):
    matrix = counts[0][:400]
    rng = np.random.default_rng(17)
    outputs = OutputFolder(spark, str(tmp_path))
    df = make_sparse_features_df(spark, matrix)
    components = plain.compute_principal_components(matrix)
    Spectrum.of(Gram.of(df, 300)).save(outputs, "directions")
    loaded_svd = Spectrum.load(outputs, "directions")
    loaded_svd = replace(loaded_svd, table=loaded_svd.table.repartition(20))
    if not broadcast:
        monkeypatch.setattr(spectrum, "BROADCAST_BYTES", 0)
    model = lasso.MultinomialModel(
        [1, 2, 3], rng.normal(size=(3, 300)), rng.normal(size=3), 1.0, {}
    )
    probabilities = [
        row[1]
        for row in sorted(
            df.select("id", model.probabilities(loaded_svd.project)).collect()
        )
    ]
    exp_logits = np.exp(
        matrix @ components @ components.T @ model.weights.T + model.intercepts
    )
    assert ("directions" in vars(loaded_svd)) == broadcast
    np.testing.assert_allclose(
        probabilities, exp_logits / exp_logits.sum(axis=1, keepdims=True), atol=1e-6
    )


def test_classifier_is_invariant_to_hessian_block_size(spark, counts, monkeypatch):
    df = checkpoint(make_sparse_features_df(spark, counts[0][:, :20], y=counts[1]))
    single_block_model = lasso.fit_multinomial_lasso(df, "id", "y", np.eye(20), 3)
    monkeypatch.setattr(softmax, "DIRECTIONS_PER_BLOCK", 8)
    multi_block_model = lasso.fit_multinomial_lasso(df, "id", "y", np.eye(20), 3)
    np.testing.assert_allclose(
        multi_block_model.weights, single_block_model.weights, atol=0.01
    )


def test_spectrum_and_classifier_avoid_square_matrix_of_all_features(
    spark, counts, monkeypatch
):
    monkeypatch.setattr(spectrum, "FIRST_DIRECTIONS", 64)
    common_features = 10 * counts[0][:, :8]
    labels = counts[1]
    rare_indices = np.arange(8, N_FEATURES + 8).reshape(len(common_features), -1)
    vectors = [
        ([*range(8), *indices], [*values, *np.ones(len(indices))])
        for indices, values in zip(rare_indices, common_features)
    ]
    table = pa.table(
        {
            "id": range(len(common_features)),
            "y": labels,
            "features": pa.array(vectors, VECTOR_TYPE),
        }
    )
    df = checkpoint(spark.createDataFrame(table))
    tracemalloc.start()
    svd = Spectrum.of(Gram.of(df, N_FEATURES + 8))
    model = lasso.fit_multinomial_lasso(df, "id", "y", svd.directions, 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected_eigenvalues = (
        np.linalg.svd(common_features, compute_uv=False) ** 2 + rare_indices.shape[1]
    )
    probabilities = [
        row[1]
        for row in sorted(df.select("id", model.probabilities(svd.project)).collect())
    ]
    np.testing.assert_allclose(svd.singular_values**2, expected_eigenvalues[: svd.k])
    assert (
        np.mean(np.argmax(probabilities, axis=1) == labels) > 0.65
        and peak_bytes < N_FEATURES**2
    )


def test_forest_handles_high_cardinality_feature(places):
    grid = FeatureGrid.fit(places, ["size"], ["city"])
    forest = train_forests(places, "id", "stars", grid, [ForestSettings(trees=25)])
    relative_mse_df = forest.predict(places, "id", ["stars"], out_of_bag=True).agg(
        mse("prediction") / var_pop("stars")
    )
    assert len(grid.names) > N_FEATURES and relative_mse_df.first()[0] < 0.3


def test_level_forest_handles_high_cardinality_feature(places):
    forest = fit_by_level(
        places, "id", "stars", "city", ForestSettings(trees=50, candidates="all")
    )
    means_df = (
        predict_by_level(places, forest, "city")
        .groupBy(col("id") % 4 == 2)
        .avg("prediction")
    )
    assert dict(means_df.collect()) == pytest.approx(
        {True: 3.125, False: 1.125}, abs=0.05
    )
