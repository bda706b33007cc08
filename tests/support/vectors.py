"""Conversions between dense matrices and the library's sparse feature vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

VECTOR_TYPE = pa.struct(
    [("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))]
)


def to_sparse_column(matrix: np.ndarray) -> pa.Array:
    return pa.array(
        [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix],
        VECTOR_TYPE,
    )


def make_sparse_features_df(
    spark: SparkSession, matrix: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame with an ``id``, the matrix rows as sparse ``features``, and any extra columns."""
    return spark.createDataFrame(
        pa.table(
            {
                "id": np.arange(len(matrix)),
                "features": to_sparse_column(matrix),
                **columns,
            }
        )
    )


def to_dense(vector: Row, n_features: int) -> np.ndarray:
    return np.bincount(vector["indices"], vector["values"], n_features)
