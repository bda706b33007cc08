"""Helpers for building Arrow array columns inside vectorised UDFs."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a dense matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def replace_list_values(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Return the lists with ``lists.values`` replaced by ``values``, dropping null elements."""
    cumulative_valid = np.cumulative_sum(
        values.is_valid().to_numpy(zero_copy_only=False), include_initial=True
    )
    return pa.ListArray.from_arrays(
        cumulative_valid[lists.offsets.to_numpy()], values.drop_null()
    )


def encode_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode the slices of a numeric array delimited by ``offsets`` as raw bytes.

    Spark copies binary values in bulk, whereas it converts arrays element by element.
    """
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_binary_array(
    encoded: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_binary_array`` into the flat values and the number of values per row."""
    _, offsets, data = encoded.cast(pa.large_binary()).buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
        // dtype.itemsize
    )
    return np.frombuffer(data, dtype, offsets[-1])[offsets[0] :], np.diff(offsets)


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of an integer matrix in order of first appearance, and the inverse indices."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    encoded = pa.Array.from_buffers(
        row_type, len(matrix), [None, buffer]
    ).dictionary_encode()
    distinct = np.empty((len(encoded.dictionary), matrix.shape[1]), np.intp)
    inverse = encoded.indices.to_numpy()
    distinct[inverse] = matrix
    return distinct, inverse


def serialize_array(array: np.ndarray) -> bytes:
    """Serialise a numeric array in ``.npy`` format, downcasting it if that is lossless."""
    with np.errstate(over="ignore"):
        downcasts = (
            array.astype(dtype)
            for dtype in (
                [np.float32] if array.dtype.kind == "f" else [np.int16, np.int32]
            )
        )
        np.save(
            buffer := io.BytesIO(),
            next(
                (
                    candidate
                    for candidate in downcasts
                    if np.array_equal(candidate, array)
                ),
                array,
            ),
        )
    return buffer.getvalue()


def deserialize_array(data: bytes) -> np.ndarray:
    """Load the output of ``serialize_array`` as a float64 or int64 array."""
    array = np.load(io.BytesIO(data))
    return array.astype(np.float64 if array.dtype.kind == "f" else np.int64, copy=False)
