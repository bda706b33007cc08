"""Iterative fits produce the same model when executors lose their cached blocks between passes."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.models.multinomial import softmax
from starcast.models.multinomial.lasso import fit_multinomial_lasso
from starcast.models.trees import training
from starcast.models.trees.grid import FeatureGrid
from starcast.models.trees.settings import ForestSettings
from starcast.runtime import checkpoint
from tests.support.vectors import make_sparse_features_df


@pytest.fixture
def lose_cache_before(spark, monkeypatch):
    """Patch a function to evict all cached blocks before each call, and assert at teardown that some were evicted."""
    jvm, evictions = spark._jvm.org.apache.spark, []
    block_manager = jvm.SparkEnv.get().blockManager()

    def evict_rdd(rdd_id: int) -> bool:
        first_block = jvm.storage.RDDBlockId(rdd_id, 0)
        was_cached = block_manager.getStatus(first_block).isDefined()
        block_manager.removeRdd(rdd_id)
        return was_cached and block_manager.getStatus(first_block).isEmpty()

    def install_patch(module, name: str) -> None:
        original = getattr(module, name)

        def evict_and_call(*args):
            evictions.extend(map(evict_rdd, list(spark._jsc.getPersistentRDDs())))
            return original(*args)

        monkeypatch.setattr(module, name, evict_and_call)

    yield install_patch
    assert any(evictions)


def test_forest_training_recovers_from_cache_loss(spark, lose_cache_before):
    df = checkpoint(
        spark.range(500).select(
            "id", (col("id") % 17).alias("x"), (col("id") % 34).alias("y")
        )
    )
    args = (
        df,
        "id",
        "y",
        FeatureGrid.fit(df, ["x"], []),
        [ForestSettings(trees=50, max_depth=3)],
    )
    baseline = training.train_forests(*args, rows_per_task=200)
    lose_cache_before(type(df), "toArrow")
    recovered = training.train_forests(*args, rows_per_task=200)
    assert sorted(recovered.pieces.collect()) == sorted(baseline.pieces.collect())


def test_classifier_training_recovers_from_cache_loss(spark, lose_cache_before):
    rng = np.random.default_rng(11)
    matrix = rng.poisson(0.5, (400, 4)).astype(float)
    df = checkpoint(
        make_sparse_features_df(
            spark,
            matrix,
            y=np.argmax(matrix[:, :3] + rng.gumbel(size=(400, 3)), axis=1),
        )
    )
    baseline = fit_multinomial_lasso(df, "id", "y", np.eye(4), 3)
    lose_cache_before(softmax, "losses_and_gradients")
    np.testing.assert_allclose(
        fit_multinomial_lasso(df, "id", "y", np.eye(4), 3).weights,
        baseline.weights,
        atol=1e-9,
    )
