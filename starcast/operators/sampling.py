"""Exact-size train/holdout splits and balanced cross-validation folds.

Rows are ordered by a seeded hash of their unique key, so results do not depend on storage order, partitioning or
task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64

from starcast.operators.joins import join_dimension
from starcast.operators.ordering import (
    BUCKET_COL,
    choose_bucket_count,
    collect_bucket_offsets,
    with_row_number_by_bucket,
)

SEED = 200
TRAIN_FRACTION = 0.7
TRAIN, HOLDOUT = "train", "holdout"


def seeded_hash(key: str, seed: int, namespace: str) -> Column:
    """Return a deterministic 64-bit hash of ``key``. Hashes in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), key)


def is_train() -> Column:
    return col("split") == TRAIN


def is_holdout() -> Column:
    return col("split") == HOLDOUT


def _bucket_by_hash(df: DataFrame, key_hash: Column) -> DataFrame:
    return df.withColumn(
        BUCKET_COL, shiftright(key_hash, 64 - choose_bucket_count(df).bit_length())
    )


def with_random_position(
    df: DataFrame, key: str, output_col: str, namespace: str, seed: int = SEED
) -> DataFrame:
    """Add 1-based row numbers in a reproducible random order."""
    key_hash = seeded_hash(key, seed, namespace)
    return with_row_number_by_bucket(
        _bucket_by_hash(df, key_hash), [key_hash, key], output_col
    )


def with_folds(
    df: DataFrame, key: str, folds: dict[str, int], seed: int = SEED
) -> DataFrame:
    """Add one column per ``{name: k}`` entry that assigns rows to folds 1 to k. Fold sizes differ by at most one."""
    shuffled = with_random_position(df, key, "_position", "folds", seed)
    fold_exprs = {
        name: ((col("_position") - 1) % n_folds + 1).cast("int")
        for name, n_folds in folds.items()
    }
    return shuffled.withColumns(fold_exprs).drop("_position")


def with_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    n_train: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that labels exactly ``n_train`` rows "train" and the rest "holdout".

    ``n_train`` defaults to ``train_fraction`` of the rows, rounded to the nearest integer. Only the bucket containing
    the last training row is sorted. Every row is then compared with that cutoff, so the table is not shuffled.
    """
    key_hash = seeded_hash(key, seed, "split")
    bucketed = _bucket_by_hash(df.select(key), key_hash)
    offsets, total = collect_bucket_offsets(bucketed)
    train_size = (
        math.floor(Fraction(str(train_fraction)) * total + Fraction(1, 2))
        if n_train is None
        else min(n_train, total)
    )
    if train_size == 0:
        return df.withColumn("split", lit(HOLDOUT))
    bucket, offset = max(
        (bucket, offset) for bucket, offset in offsets if offset < train_size
    )
    position = row_number().over(Window.partitionBy(BUCKET_COL).orderBy(key_hash, key))
    ranked = bucketed.where(col(BUCKET_COL) == bucket).select(
        key_hash.alias("draw"), key, position.alias("position")
    )
    cutoff_hash, cutoff_key, _ = ranked.where(
        col("position") == train_size - offset
    ).first()
    in_train = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (col(key) <= cutoff_key)
    )
    return df.withColumn("split", when(in_train, TRAIN).otherwise(HOLDOUT))


def propagate_split(facts: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Add each entity's ``split`` to its fact rows. Rows with a null or unmatched key default to "holdout"."""
    return join_dimension(facts, entities.select(key, "split"), key).fillna(
        {"split": HOLDOUT}
    )
