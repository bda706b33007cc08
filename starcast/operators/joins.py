"""Broadcast and salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starcast.operators.layout import estimate_size_bytes
from starcast.runtime import checkpoint

# File sizes and the estimates based on them reflect compressed data; in-memory rows are uncompressed.
BROADCAST_FILE_BYTES = 10 << 20
BROADCAST_BYTES = 64 << 20
FIELD_BYTES = 8
ROWS_PER_SALT = 500_000
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, checking file sizes first and then the sum of row sizes."""
    if estimate_size_bytes(df) <= BROADCAST_FILE_BYTES:
        return True
    return (
        df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it for a shuffle join."""
    df = _materialize_for_sizing(df)
    return broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` with one row per key, using a broadcast or salted join.

    ``how`` may also be a semi or anti join. Key frequencies of a stream cannot be computed up front, so a stream is
    salted only when it is joined per micro-batch.
    """
    keys = [key] if isinstance(key, str) else key
    dimension = _materialize_for_sizing(dimension)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    if facts.isStreaming:
        return facts.join(dimension, keys, how)
    # Checkpoint to truncate the lineage; otherwise each chained lookup would triple the size of the query plan.
    hot_keys = checkpoint(_find_hot_keys(facts, keys, ROWS_PER_SALT))
    # Hash the partition ID too, so duplicate rows (e.g. words) spread across salts. It is stable across task retries.
    return _join_by_salts(
        facts.withColumn("_task", spark_partition_id()), dimension, keys, how, hot_keys
    ).drop("_task")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a left or inner shuffle join, salting hot keys to avoid skewed tasks.

    Each hot key, including null, gets a salt count proportional to its number of fact rows, and only the dimension
    rows of hot keys are replicated. ``facts`` is read twice, so a stream must be joined per micro-batch.
    """
    return _join_by_salts(
        facts, dimension, keys, how, _find_hot_keys(facts, keys, rows_per_salt)
    )


def _join_by_salts(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str, hot: DataFrame
) -> DataFrame:
    row_hash = xxhash64(*facts.columns)
    key_hash = xxhash64(*keys)
    facts, dimension = (
        _with_salt_count(side, key_hash, hot) for side in (facts, dimension)
    )
    salted = facts.withColumn("_salt", pmod(row_hash, "_salts")).drop("_salts")
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _materialize_for_sizing(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is a bare scan or is already estimated to be small.

    Spark greatly overestimates the size of aggregates and joins, so they are computed once for both sizing and joining.
    """
    is_bare_scan = df._jdf.queryExecution().optimizedPlan().children().isEmpty()
    return (
        df
        if is_bare_scan or estimate_size_bytes(df) <= BROADCAST_FILE_BYTES
        else checkpoint(df)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    size = lit(FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return size + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            size,
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            size,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(total, size)
    return size


def _find_hot_keys(facts: DataFrame, keys: list[str], rows_per_salt: int) -> DataFrame:
    """Return the hashes and salt counts of the most frequent keys with more than ``rows_per_salt`` rows.

    A key excluded by the ``MAX_HOT_KEYS`` limit cannot exceed 1 / MAX_HOT_KEYS of the rows.
    """
    counts = (
        facts.groupBy(xxhash64(*keys).alias("_hot_key"))
        .count()
        .where(col("count") > rows_per_salt)
    )
    top_keys = counts.orderBy(desc("count"), "_hot_key").limit(MAX_HOT_KEYS)
    return top_keys.select(
        "_hot_key", ceil(col("count") / rows_per_salt).alias("_salts")
    )


def _with_salt_count(df: DataFrame, key_hash: Column, hot: DataFrame) -> DataFrame:
    joined = df.join(broadcast(hot), key_hash == col("_hot_key"), "left")
    return joined.drop("_hot_key").fillna({"_salts": 1})
