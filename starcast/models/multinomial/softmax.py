"""Distributed aggregation of losses, gradients and Hessians for multinomial regression.

Input rows, which may be serialized in batches, have ``features`` (with a constant last column), ``label`` (a zero-based
class index) and ``fold``. A batch containing a single fold may have been converted with ``to_padded_layout``.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.models.gram import Gram
from starcast.models.padded import PaddedRows, read_feature_rows
from starcast.models.sparse import MIN_ROWS_TO_SPLIT, SparseRows
from starcast.operators.summaries import add_each, aggregate_batches
from starcast.runtime import shared_value

# Clipping logits here does not affect the probabilities, and avoids exponentials that are slow subnormal floats.
MIN_LOGIT = -50
DIRECTIONS_PER_BLOCK = 768


def probabilities(
    rows: SparseRows, weights: np.ndarray, intercepts: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return each row's class probabilities for ``weights`` of shape (classes, features)."""
    logits = (
        np.column_stack([rows.dot(class_weights) for class_weights in weights])
        + intercepts
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def losses_and_gradients(
    df: DataFrame, weights: np.ndarray, held_out_folds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Evaluate multiple models, with ``weights`` of shape (models, classes, features), in a single pass.

    Returns each model's total training log loss, its total held-out log loss, and the gradient of the training loss.
    """
    n_models, n_classes, width = weights.shape
    with shared_value(df.sparkSession, _to_feature_major(weights)) as shared_weights:

        def evaluate_batch(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows = read_feature_rows(batch)
            train_mask = batch["fold"].to_numpy()[:, None] != held_out_folds
            losses, gradient = _compute_loss_and_gradients(
                rows, batch["label"].to_numpy(), shared_weights.value, train_mask
            )
            return (
                np.vecdot(losses, train_mask, axis=0),
                np.vecdot(losses, ~train_mask, axis=0),
                gradient,
            )

        train_loss, held_out_loss, gradients = aggregate_batches(
            df, evaluate_batch, add_each
        )
    return (
        train_loss,
        held_out_loss,
        gradients.reshape(width, n_classes, n_models).transpose(2, 1, 0),
    )


def losses_and_gradients_by_fold(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's total log loss and gradient on the rows of its own fold.

    ``weights`` has shape (folds, models, classes, features).
    """
    n_folds, n_models, n_classes, width = weights.shape
    with shared_value(
        df.sparkSession, np.vstack(list(map(_to_feature_major, weights)))
    ) as shared_weights:

        def evaluate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            rows = read_feature_rows(batch)
            folds = batch["fold"].to_numpy().astype(np.intp)
            # Offset the feature indices by fold, so each row is scored only by the models of its fold.
            offset_rows = rows.shifted(folds * width)
            train_mask = np.ones((len(batch), n_models), bool)
            losses, gradient = _compute_loss_and_gradients(
                offset_rows, batch["label"].to_numpy(), shared_weights.value, train_mask
            )
            return (
                np.column_stack(
                    [
                        np.bincount(folds, model_losses, n_folds)
                        for model_losses in losses.T
                    ]
                ),
                gradient,
            )

        losses, gradients = aggregate_batches(df, evaluate_batch, add_each)
    return losses, gradients.reshape(n_folds, width, n_classes, n_models).transpose(
        0, 3, 2, 1
    )


def _to_feature_major(weights: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(weights.transpose(2, 1, 0), np.float32).reshape(
        weights.shape[2], -1
    )


def _compute_loss_and_gradients(
    batch: SparseRows | PaddedRows,
    labels: np.ndarray,
    weights_by_feature: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's loss under each model, and each model's gradient over the rows selected by ``train_mask``."""
    losses = np.zeros(train_mask.shape)

    def compute_errors(rows: slice | np.ndarray, logits: np.ndarray) -> np.ndarray:
        # Put the class axis first so that the operations below run over contiguous memory.
        errors = (
            logits.reshape(len(logits), -1, train_mask.shape[1])
            .transpose(1, 0, 2)
            .copy()
        )
        flat_errors = errors.reshape(-1, train_mask.shape[1])
        label_indices = labels[rows].astype(np.intp) * len(logits) + np.arange(
            len(logits)
        )
        errors -= errors.max(axis=0)
        label_logits = flat_errors.take(label_indices, axis=0)
        if errors.min() < MIN_LOGIT:
            np.maximum(errors, MIN_LOGIT, out=errors)
        exp_sums = np.exp(errors, out=errors).sum(axis=0)
        losses[rows] = np.log(exp_sums) - label_logits
        flat_errors[label_indices] = flat_errors.take(label_indices, axis=0) - exp_sums
        errors *= train_mask[rows] / exp_sums
        return errors.transpose(1, 0, 2).copy().reshape(len(logits), -1)

    return losses, batch.there_and_back(weights_by_feature, compute_errors)


def compute_hessian_blocks(
    df: DataFrame, weights: np.ndarray, contrasts: np.ndarray, basis: np.ndarray
) -> list[tuple]:
    """Compute the Hessian of one model's total log loss along class ``contrasts`` and feature directions ``basis``.

    Only diagonal blocks of bounded size are computed, so the result grows linearly with the number of directions. Each
    block is returned with its indices in the full matrix. The approximation affects the solver's steps but not the
    solution it converges to.
    """
    pairs = list(combinations_with_replacement(range(contrasts.shape[1]), 2))

    def compute_covariances(_: pa.RecordBatch, rows: SparseRows) -> np.ndarray:
        if len(rows) >= MIN_ROWS_TO_SPLIT:
            return _contrast_covariances_float32(rows, weights, contrasts, pairs)
        probs = probabilities(rows, weights)
        means = probs @ contrasts
        return np.array(
            [
                probs @ (contrasts[:, a] * contrasts[:, b]) - means[:, a] * means[:, b]
                for a, b in pairs
            ]
        )

    gram = Gram.of(df, weights.shape[1], compute_covariances)
    blocks = []
    indices = np.arange(contrasts.shape[1] * basis.shape[1]).reshape(
        contrasts.shape[1], -1
    )
    for block_indices in np.array_split(
        indices, math.ceil(basis.shape[1] / DIRECTIONS_PER_BLOCK), axis=1
    ):
        hessian = np.zeros(block_indices.shape * 2, basis.dtype)
        for pair_index, sub_block in gram.along(basis[:, block_indices[0]]).items():
            a, b = pairs[pair_index]
            hessian[a, :, b, :] = hessian[b, :, a, :] = sub_block
        blocks.append((block_indices.ravel(), hessian.reshape(block_indices.size, -1)))
    return blocks


def _contrast_covariances_float32(
    rows: SparseRows, weights: np.ndarray, contrasts: np.ndarray, pairs: list[tuple]
) -> np.ndarray:
    """Return each row's covariances for the given contrast pairs, in float32 to match the Hessian's precision."""
    logits, (first, second) = (
        rows.times(np.ascontiguousarray(weights.T, np.float32)).T.copy(),
        np.array(pairs).T,
    )
    probs = np.exp(np.maximum(logits - logits.max(axis=0), MIN_LOGIT))
    probs /= probs.sum(axis=0)
    means = contrasts.T @ probs
    return (contrasts[:, first] * contrasts[:, second]).T @ probs - means[
        first
    ] * means[second]
