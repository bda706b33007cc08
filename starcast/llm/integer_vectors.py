"""Integer quantisation of embeddings, which makes inner products exact and reproducible across machines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    floor,
    forall,
    transform,
    when,
)

from starcast.llm.corpus import deduplicate_by_key

SCALE = 256


def quantise_embeddings(
    embeddings: DataFrame, scale: int = SCALE, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``vec_id``, ``required_cols`` and ``vector``, quantising each ``embedding`` value x to floor(scale * x).

    Rows with a null id, embedding or required column, or with a null or non-finite component, are dropped.
    Rows are deduplicated by id, keeping the one with the greatest embedding. Other columns are never read.
    """
    non_null_df = embeddings.select(
        col("vec_id").cast("bigint"), "embedding", *required_cols
    ).dropna()
    finite_df = non_null_df.where(
        forall("embedding", lambda value: F.abs(value) < float("inf"))
    )
    vector = transform("embedding", lambda value: floor(value.cast("double") * scale))
    return deduplicate_by_key(finite_df, "vec_id", "embedding").select(
        "vec_id", *required_cols, vector.alias("vector")
    )


def to_sparse_columns(vector_col: str) -> list[Column]:
    """Return ``terms`` and ``weights`` columns holding the indices and values of a vector's non-zero components."""
    indices = transform(
        vector_col, lambda value, index: when(value != 0, index.cast("bigint"))
    )
    return [
        array_compact(indices).alias("terms"),
        array_remove(vector_col, 0).alias("weights"),
    ]
